"""Reconcile stored reports with their source files."""

from pyspark.sql import DataFrame

from crawlgauge.backfill.histograms import crawl_dates, read_histograms
from crawlgauge.backfill.timeseries import computed_dates, read_points
from crawlgauge.functions.literals import literal
from crawlgauge.operators.frames import aggregate
from crawlgauge.sources.report_files import (
    CHART_KEY,
    Archive,
    explode_histogram_entries,
    parse_histogram_files,
    explode_timeseries_entries,
    parse_timeseries_files,
)
from crawlgauge.sources.store import Store

# Absolute tolerances for comparing stored pdf/cdf shares and timeseries values with the source files.
SHARE_TOLERANCE = 0.0001
VALUE_TOLERANCE = 0.001

# Cell width of the (pdf, cdf) grid, as a multiple of the tolerance.
_CELL_WIDTH_IN_TOLERANCES = 8


def _is_close(left: str, right: str, tolerance: float) -> str:
    return f"coalesce(abs({left} - {right}) < {literal(tolerance)}, {left} <=> {right})"


def _explode_to_neighbor_cells(rows: DataFrame, tolerance: float) -> DataFrame:
    """Replicate each row to every grid cell that could contain a match. ``at_home`` flags the row's own cell."""

    def build_cell_expr(column: str, offset: float = 0.0) -> str:
        return f"floor(try_divide(double({column}) + {literal(offset)}, {literal(_CELL_WIDTH_IN_TOLERANCES * tolerance)}))"

    for column in ("pdf", "cdf"):
        candidate_cells = ", ".join(
            build_cell_expr(column, offset) for offset in (-tolerance, 0.0, tolerance)
        )
        rows = rows.selectExpr(
            "*", f"explode(array_distinct(array({candidate_cells}))) AS {column}_cell"
        )
    return rows.selectExpr(
        "*",
        f"pdf_cell <=> {build_cell_expr('pdf')} AND cdf_cell <=> {build_cell_expr('cdf')} AS at_home",
    )


def compare_histograms(
    entries: DataFrame, stored: DataFrame, tolerance: float = SHARE_TOLERANCE
) -> DataFrame:
    """Return one row per file and client indicating whether all its ``entries`` are stored, with no extra rows.

    An entry matches a stored row with the same bin and volume whose pdf and cdf are within
    the tolerance; null matches only null. Duplicates on either side are counted rather than compared
    individually, and distinct rows for a bin are compared only with those nearby on the (pdf, cdf) grid.
    """
    bin_key = [*CHART_KEY, "bin", "volume"]
    row_key = [*bin_key, "pdf", "cdf"]
    combined = entries.selectExpr(*row_key, "true AS in_file").union(
        stored.selectExpr(*row_key, "false")
    )
    distinct_rows = aggregate(
        combined, row_key, in_file="count_if(in_file)", in_store="count_if(NOT in_file)"
    )
    cells = aggregate(
        _explode_to_neighbor_cells(distinct_rows, tolerance),
        [*bin_key, "pdf_cell", "cdf_cell"],
        versions="collect_list(struct(pdf, cdf, in_file, in_store, at_home))",
    )
    is_match = f"{_is_close('other.pdf', 'pdf', tolerance)} AND {_is_close('other.cdf', 'cdf', tolerance)}"
    bin_counts = aggregate(
        cells.selectExpr(*CHART_KEY, "versions", "inline(versions)").where("at_home"),
        CHART_KEY,
        file_bins="sum(in_file)",
        stored_bins="sum(in_store)",
        unmatched=f"sum(if(exists(versions, other -> other.in_store > 0 AND {is_match}), 0, in_file))",
    )
    return bin_counts.where("file_bins > 0").selectExpr(
        "*", "file_bins = stored_bins AND unmatched = 0 AS passed"
    )


def first_points(entries: DataFrame) -> DataFrame:
    """Take the first timeseries entry per file, date and client, and explode it to one row per ``field``."""
    return aggregate(
        entries, CHART_KEY, numbers="min_by(numbers, position)"
    ).selectExpr(*CHART_KEY, "explode(numbers) AS (field, value)")


def compare_timeseries(
    file_points: DataFrame, stored: DataFrame, tolerance: float = VALUE_TOLERANCE
) -> DataFrame:
    """Return the file points that are ``missing`` from the store or whose stored value ``differs``.

    If the store has duplicates of a point, only one needs to be within the tolerance.
    """
    point_key = [*CHART_KEY, "field"]
    combined = file_points.selectExpr(*point_key, "value", "true AS in_file").union(
        stored.selectExpr(*point_key, "value", "false")
    )
    values_by_point = aggregate(
        combined,
        point_key,
        in_file="bool_or(in_file)",
        file_value="max(if(in_file, value, NULL))",
        copies="collect_set(if(in_file, NULL, struct(value)))",
    )
    has_match = (
        f"exists(copies, copy -> {_is_close('copy.value', 'file_value', tolerance)})"
    )
    return values_by_point.where(f"in_file AND NOT {has_match}").selectExpr(
        *point_key,
        "if(size(copies) > 0, 'differs', 'missing') AS problem",
        "file_value",
        "array_min(copies.value) AS stored_value",
    )


def archive_differences(
    files: DataFrame, store: Store, archive: Archive = Archive()
) -> dict[str, DataFrame]:
    """Return mismatches between the report files and the archived ``histograms`` and ``timeseries``.

    Timeseries are compared only on archived fields; if a metric is absent entirely, all of its
    fields are reported as missing. Crawl-owned dates are excluded.
    """
    histogram_results = compare_histograms(
        explode_histogram_entries(parse_histogram_files(files, archive)),
        read_histograms(store),
    )
    histogram_results = histogram_results.join(
        crawl_dates(store), ["metric", "date"], "left_anti"
    )
    stored = read_points(store)
    file_points = (
        first_points(explode_timeseries_entries(parse_timeseries_files(files, archive)))
        .join(computed_dates(store), ["metric", "date"], "left_anti")
        .join(
            aggregate(stored, ["metric"], fields="collect_set(field)"), "metric", "left"
        )
        .where("fields IS NULL OR array_contains(fields, field)")
    )
    return {
        "histograms": histogram_results.where("NOT passed"),
        "timeseries": compare_timeseries(file_points, stored),
    }
