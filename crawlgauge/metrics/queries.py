"""Metric report queries, run over all months in a folder of input tables.

Each query writes its report tables to a temporary store and reads them back as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.functions.dates import EVERY_MONTH
from crawlgauge.functions.lenses import ALL_PAGES, Lens
from crawlgauge.functions.literals import is_in
from crawlgauge.functions.numbers import positive_or_null, non_negative_or_null
from crawlgauge.metrics import builtin, history
from crawlgauge.metrics.compute import compute_reports
from crawlgauge.metrics.export import export_reports
from crawlgauge.metrics.registry import Registry, build_report
from crawlgauge.metrics.reports import HISTOGRAM, TIMESERIES, Report
from crawlgauge.metrics.tables import read_reports
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.report_files import (
    TIMESERIES_KEY_FIELDS,
    read_report_folder,
    with_entries,
)
from crawlgauge.sources.schemas import REPORT_FILES
from crawlgauge.sources.store import Store


def _compute_and_read_reports(
    spark: SparkSession, folder: str, reports: tuple[Report, ...]
) -> DataFrame:
    store = Store.temporary(spark)
    compute_reports(Registry(reports), Inputs(spark, folder), store, EVERY_MONTH)
    return read_reports(store, reports)


def _published(spark: SparkSession, folder: str, registry: Registry) -> Store:
    inputs = Inputs(spark, folder)
    store = Store.temporary(spark)
    export_reports(
        registry,
        store,
        store.root,
        compute_reports(registry, inputs, store, EVERY_MONTH),
    )
    return store


def _read_exported_entries(store: Store, fields: str) -> DataFrame:
    entries_sql = f"posexplode(from_json(content, 'array<struct<{fields}>>')) AS (position, entry)"
    return (
        read_report_folder(store.spark, store.root)
        .selectExpr("path", entries_sql)
        .selectExpr("path", "bigint(position) AS position", "entry.*")
    )


def page_bytes_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of home page weight, in total and per resource type."""
    return _compute_and_read_reports(spark, folder, builtin.PAGE_BYTES_HISTOGRAMS)


def request_count_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of request and connection counts per home page."""
    return _compute_and_read_reports(spark, folder, builtin.REQUEST_COUNT_HISTOGRAMS)


def load_timing_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of lab paint and load times for home pages."""
    return _compute_and_read_reports(spark, folder, builtin.LOAD_TIMING_HISTOGRAMS)


def script_timing_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of script compile time, boot-up time and time to interactive for home pages."""
    return _compute_and_read_reports(spark, folder, builtin.SCRIPT_TIMING_HISTOGRAMS)


def byte_savings_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of potential home page byte savings from compression and image optimisation."""
    return _compute_and_read_reports(spark, folder, builtin.BYTE_SAVINGS_HISTOGRAMS)


def script_eval_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of per-script evaluation time on home pages, rounded to the nearest 20 ms."""
    return _compute_and_read_reports(spark, folder, builtin.SCRIPT_EVAL_HISTOGRAMS)


def field_timing_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of real-user paint and load times for crawled sites, in 100 ms bins."""
    return _compute_and_read_reports(spark, folder, builtin.FIELD_TIMING_HISTOGRAMS)


def field_layout_shift_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of real-user layout shift for crawled sites, in bins of 0.01."""
    return _compute_and_read_reports(
        spark, folder, builtin.FIELD_LAYOUT_SHIFT_HISTOGRAMS
    )


def field_response_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of real-user request and input latency for crawled sites."""
    return _compute_and_read_reports(spark, folder, builtin.FIELD_RESPONSE_HISTOGRAMS)


def page_bytes_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly percentiles of home page weight in kilobytes."""
    return _compute_and_read_reports(spark, folder, builtin.PAGE_BYTES_SERIES)


def request_count_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly percentiles of request and connection counts per home page."""
    return _compute_and_read_reports(spark, folder, builtin.REQUEST_COUNT_SERIES)


def load_timing_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly percentiles of lab paint and load times."""
    return _compute_and_read_reports(spark, folder, builtin.LOAD_TIMING_SERIES)


def script_timing_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly percentiles of script processing time per home page."""
    return _compute_and_read_reports(spark, folder, builtin.SCRIPT_TIMING_SERIES)


def byte_savings_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly percentiles of potential savings per home page in kilobytes."""
    return _compute_and_read_reports(spark, folder, builtin.BYTE_SAVINGS_SERIES)


def accessibility_score_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly percentiles of the accessibility score (0 to 100)."""
    return _compute_and_read_reports(spark, folder, builtin.ACCESSIBILITY_SCORE_SERIES)


def url_count_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of home page tests per month."""
    return _compute_and_read_reports(spark, folder, builtin.URL_COUNT_SERIES)


def audit_pass_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of home pages that pass each tracked audit."""
    return _compute_and_read_reports(spark, folder, builtin.AUDIT_PASS_SERIES)


def feature_adoption_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number and percentage of home pages that use each tracked browser feature."""
    return _compute_and_read_reports(spark, folder, builtin.FEATURE_ADOPTION_SERIES)


def page_practice_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentages of home pages with a valid llms.txt and with lazy-loaded images."""
    return _compute_and_read_reports(spark, folder, builtin.PAGE_PRACTICE_SERIES)


def request_protocol_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentages of home page requests that use HTTPS and that use HTTP/2."""
    return _compute_and_read_reports(spark, folder, builtin.REQUEST_PROTOCOL_SERIES)


def http3_support_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of home page requests where HTTP/3 is used or advertised."""
    return _compute_and_read_reports(spark, folder, builtin.HTTP3_SUPPORT_SERIES)


def field_threshold_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentages of crawled origins rated good and rated poor on each field metric."""
    return _compute_and_read_reports(spark, folder, builtin.FIELD_THRESHOLD_SERIES)


def field_vitals_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of crawled origins rated good on all Core Web Vitals."""
    return _compute_and_read_reports(spark, folder, builtin.FIELD_VITALS_SERIES)


def export_histogram_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the bytesTotal histogram and return the exported entries in file order."""
    store = _published(spark, folder, Registry().only(["bytesTotal"], HISTOGRAM))
    return _read_exported_entries(
        store, "client:string, volume:long, bin:long, pdf:double, cdf:double"
    )


def export_timeseries_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the numUrls timeseries and return the exported entries in file order."""
    store = _published(spark, folder, Registry().only(["numUrls"], TIMESERIES))
    return _read_exported_entries(
        store, "timestamp:string, date:string, client:string, urls:long"
    )


def _build_histogram_history(spark: SparkSession, folder: str) -> Store:
    inputs = Inputs(spark, folder)
    store = Store.temporary(spark)
    registry = Registry(
        (*builtin.PAGE_BYTES_HISTOGRAMS, *builtin.REQUEST_COUNT_HISTOGRAMS)
    )
    history.publish_history(
        registry, inputs.read(REPORT_FILES), inputs, store, store.root
    )
    return store


def publish_histogram_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all historical histograms plus computed page weights and request counts, and read the files back."""
    store = _build_histogram_history(spark, folder)
    return _read_exported_entries(
        store, "client:string, volume:double, bin:double, pdf:double, cdf:double"
    )


def check_published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the histogram history and report whether each file exactly matches its stored rows."""
    store = _build_histogram_history(spark, folder)
    return history.audit_site(store, store.root)


def publish_timeseries_history(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the historical timeseries with all computed ones and return one row per exported entry and field."""
    inputs = Inputs(spark, folder)
    store = Store.temporary(spark)
    history.publish_timeseries_history(
        Registry(), inputs.read(REPORT_FILES), inputs, store, store.root
    )
    key_columns = (f"entry.{name}" for name in ("timestamp", "date", "client"))
    return (
        with_entries(read_report_folder(spark, store.root))
        .selectExpr("path", "posexplode(entries) AS (position, entry)")
        .selectExpr("*", "explode(entry) AS (field, value)")
        .where(f"NOT {is_in('field', TIMESERIES_KEY_FIELDS)}")
        .selectExpr(
            "path",
            "bigint(position) AS position",
            "field",
            *key_columns,
            "double(value) AS value",
        )
    )


def custom_metric_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a custom metric, JavaScript's share of page weight, with custom lenses.

    The bins are five percentage points wide. Use this as a template for new reports.
    """
    js_bytes = non_negative_or_null(builtin.SUMMARY["bytesJS"].number())
    total_bytes = positive_or_null(builtin.SUMMARY["bytesTotal"].number())
    report = build_report(
        "jsShare",
        HISTOGRAM,
        bin=f"floor(20 * {js_bytes} / {total_bytes}) * 5D",
        whole_bins=True,
    )
    lenses = (
        ALL_PAGES,
        Lens("secure", "startswith(page, 'https://')"),
        Lens("tail", "rank > 1000000"),
    )
    return read_reports(
        _published(spark, folder, Registry((report,), lenses)), [report]
    )
