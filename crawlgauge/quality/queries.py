"""Queries that run the data quality checks on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.defaults import CRAWL_MONTH
from crawlgauge.functions.dates import EVERY_MONTH
from crawlgauge.metrics.compute import compute_reports
from crawlgauge.metrics.observations import PAGES
from crawlgauge.metrics.registry import Registry
from crawlgauge.metrics.reports import HISTOGRAM
from crawlgauge.metrics.tables import read_reports
from crawlgauge.quality import field, published, staging
from crawlgauge.quality.drift import compute_histogram_drift
from crawlgauge.sources.inputs import Inputs, read_tables
from crawlgauge.sources.report_files import (
    explode_histogram_entries,
    parse_histogram_files,
)
from crawlgauge.sources.schemas import (
    FIELD_COUNTRIES,
    FIELD_DEVICES,
    REPORT_FILES,
    STAGED_PAGES,
    STAGED_REQUESTS,
    TECH_CATALOG,
    TECH_CATEGORIES,
)
from crawlgauge.sources.store import Store
from crawlgauge.technologies.segments import read_worldwide_visits


def check_pages_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each crawl meets the minimum page count for each client."""
    return staging.pages_per_client(*read_tables(spark, folder, STAGED_PAGES))


def check_corrupted_technologies(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each crawl is within the limit for pages with corrupted technology detections."""
    tables = read_tables(spark, folder, STAGED_PAGES, TECH_CATALOG, TECH_CATEGORIES)
    return staging.corrupted_technologies(*tables)


def corrupted_technology_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise corrupted detections by technology and problem type, with sample pages."""
    tables = read_tables(spark, folder, STAGED_PAGES, TECH_CATALOG, TECH_CATEGORIES)
    return staging.summarise_corrupted_detections(*tables)


def check_page_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check page key uniqueness and referential integrity between each crawl's requests and pages."""
    return staging.validate_page_keys(
        *read_tables(spark, folder, STAGED_PAGES, STAGED_REQUESTS)
    )


def check_json_values(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the page summary and payload JSON to identify keys with non-numeric values."""
    return staging.profile_json_values(*read_tables(spark, folder, STAGED_PAGES))


def check_country_coverage(
    spark: SparkSession, folder: str, awaited: date = CRAWL_MONTH
) -> DataFrame:
    """Check that each month of field data, including ``awaited``, meets the minimum country count."""
    return field.country_coverage(
        *read_tables(spark, folder, FIELD_COUNTRIES), expected=[awaited]
    )


def check_device_coverage(
    spark: SparkSession, folder: str, awaited: date = CRAWL_MONTH
) -> DataFrame:
    """Check that each month of field data, including ``awaited``, has all devices and ranks."""
    return field.device_coverage(
        *read_tables(spark, folder, FIELD_DEVICES), expected=[awaited]
    )


def check_crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of visited origins that were crawled, per month, client and rank group."""
    inputs = Inputs(spark, folder)
    return field.compute_crawl_coverage(
        read_worldwide_visits(inputs, EVERY_MONTH),
        inputs.read(STAGED_PAGES, EVERY_MONTH),
    )


def check_histogram_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the histograms of all page metrics and check them for month-over-month drift."""
    reports = tuple(
        r for r in Registry().reports if r.kind == HISTOGRAM and r.source == PAGES
    )
    store = Store.temporary(spark)
    compute_reports(Registry(reports), Inputs(spark, folder), store, EVERY_MONTH)
    return compute_histogram_drift(read_reports(store, reports))


def check_report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the crawl dates for which a histogram file is missing, empty or corrupt."""
    return published.find_report_gaps(*read_tables(spark, folder, REPORT_FILES))


def check_quantile_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published timeseries entries whose percentiles are out of order."""
    return published.find_unordered_percentiles(
        *read_tables(spark, folder, REPORT_FILES)
    )


def check_cdf_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each published histogram's CDF is non-decreasing and ends at 1."""
    (files,) = read_tables(spark, folder, REPORT_FILES)
    return published.validate_cdf_integrity(
        explode_histogram_entries(parse_histogram_files(files))
    )


def check_volume_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each published page histogram sums to the published page count."""
    return published.reconcile_volume_totals(*read_tables(spark, folder, REPORT_FILES))
