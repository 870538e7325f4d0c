"""Completeness and consistency checks within and across published report files."""

from pyspark.sql import DataFrame

from crawlgauge.functions.dates import crawl_dates
from crawlgauge.functions.literals import literal
from crawlgauge.metrics.reports import PERCENTILES
from crawlgauge.operators.frames import aggregate
from crawlgauge.sources.report_files import (
    CHART_KEY,
    explode_histogram_entries,
    parse_histogram_files,
    select_histogram_paths,
    explode_timeseries_entries,
    parse_timeseries_files,
)

# Matches histograms that include every page, whose volumes should sum to the page count.
COMPLETE_HISTOGRAM_FILTER = "startswith(metric, 'bytes') OR startswith(metric, 'req')"

_NON_WHITESPACE_PATTERN = r"\S"


def find_report_gaps(files: DataFrame) -> DataFrame:
    """Return the histograms to regenerate because their file is ``missing``, ``empty`` or ``corrupt``.

    Each metric and lens with at least one file is expected to have a file for every crawl
    between the earliest and latest dates across all histogram files.
    """
    paths = select_histogram_paths(files)
    calendar = paths.selectExpr("min(date) AS first", "max(date) AS last").selectExpr(
        crawl_dates("first", "last")
    )
    expected = (
        paths.select("metric", "lens")
        .distinct()
        .withColumn("calendar", calendar.scalar())
        .selectExpr("metric", "lens", "explode(calendar) AS date")
    )
    status_expr = f"""CASE
        WHEN array_size(entries) > 0 THEN 'usable'
        WHEN array_size(entries) = 0 OR NOT content RLIKE {literal(_NON_WHITESPACE_PATTERN)} THEN 'empty'
        ELSE 'corrupt' END"""
    actual = parse_histogram_files(files).selectExpr(
        "metric", "lens", "date", f"{status_expr} AS reason"
    )
    return (
        expected.join(actual, ["metric", "lens", "date"], "left")
        .fillna({"reason": "missing"})
        .where("reason <> 'usable'")
    )


def find_unordered_percentiles(files: DataFrame) -> DataFrame:
    """Return the timeseries entries in which a lower percentile exceeds a higher one."""
    non_null_percentiles = f"array_compact(array({', '.join(PERCENTILES)}))"
    return (
        explode_timeseries_entries(parse_timeseries_files(files))
        .selectExpr(*CHART_KEY, *(f"numbers.{name} AS {name}" for name in PERCENTILES))
        .where(f"{non_null_percentiles} <> sort_array({non_null_percentiles})")
    )


def validate_cdf_integrity(entries: DataFrame) -> DataFrame:
    """Check that each chart's CDF is non-decreasing and ends at exactly 1.

    ``entries`` are histogram rows, from files or from a report table.
    """
    previous_cdf = f"lag(cdf) IGNORE NULLS OVER (PARTITION BY {', '.join(CHART_KEY)} ORDER BY bin, cdf)"
    return aggregate(
        entries.selectExpr("*", f"{previous_cdf} AS cdf_before"),
        CHART_KEY,
        bins="count(*)",
        decreases="count_if(cdf < cdf_before)",
        last_cdf="max(if(cdf IS NULL, NULL, struct(bin, cdf))).cdf",
    ).selectExpr("*", "decreases = 0 AND last_cdf <=> 1 AS passed")


def reconcile_volume_totals(files: DataFrame) -> DataFrame:
    """Reconcile each page histogram's total volume with the published page count.

    A ``short`` status suggests a missing upload, and ``excess`` suggests a duplicate upload.
    """
    join_keys = ["lens", "date", "client"]
    totals = aggregate(
        explode_histogram_entries(
            parse_histogram_files(files).where(COMPLETE_HISTOGRAM_FILTER)
        ),
        ["metric", *join_keys],
        total_volume="coalesce(sum(volume), 0)",
    )
    page_counts = aggregate(
        explode_timeseries_entries(
            parse_timeseries_files(files).where("metric = 'numUrls'")
        ),
        join_keys,
        urls="min_by(numbers.urls, position)",
    )
    status_expr = """CASE
        WHEN urls IS NULL THEN 'unknown'
        WHEN total_volume < urls THEN 'short'
        WHEN total_volume > urls THEN 'excess'
        ELSE 'ok' END"""
    return totals.join(page_counts, join_keys, "left").selectExpr(
        "metric", *join_keys, "total_volume", "urls", f"{status_expr} AS status"
    )
