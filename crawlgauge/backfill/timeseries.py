"""Backfill legacy timeseries files, whose value columns vary by metric."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crawlgauge.backfill.tables import (
    ARCHIVE,
    CRAWL,
    TimeseriesFields,
    group_metrics_by_fields,
    field_column,
    timeseries_table,
)
from crawlgauge.concurrency import run_concurrently
from crawlgauge.functions.literals import array_of, is_in, literal
from crawlgauge.operators.frames import aggregate, union_all
from crawlgauge.sources.report_files import (
    CHART_KEY,
    TIMESERIES_KEY_FIELDS,
    Archive,
    filter_by_metrics,
    explode_timeseries_entries,
    parse_timeseries_files,
)
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import PartitionFilter, Store


def metric_fields(timeseries: DataFrame, archive: Archive) -> DataFrame:
    """Infer each metric's value ``fields`` from the first entry of its highest-priority non-empty lens file."""
    fields_expr = (
        f"array_except(map_keys(entries[0]), {array_of(TIMESERIES_KEY_FIELDS)})"
    )
    lens_priority = f"array_position({array_of(archive.lenses)}, lens)"
    return aggregate(
        timeseries.where("array_size(entries) > 0"),
        ["metric"],
        fields=f"min_by({fields_expr}, {lens_priority})",
    )


def load_timeseries(
    files: DataFrame,
    store: Store,
    metrics: Sequence[str] | None = None,
    archive: Archive = Archive(),
) -> DataFrame:
    """Overwrite the archived history of every metric that has a parseable file, even an empty one.

    Metrics listed in ``metrics`` are overwritten even if none of their files can be parsed.
    Unparseable files do not fail the run. Dates computed from the crawl are preserved.

    Returns:
        One row per metric with ``rows_loaded`` and the paths of its ``failed_files``.
    """
    timeseries = filter_by_metrics(parse_timeseries_files(files, archive), metrics)
    with Scratch(store.spark) as scratch:
        parsed_files = scratch.keep(
            timeseries.select("path", "metric", "lens", "entries"), "files"
        )
        valid_files = parsed_files.where("entries IS NOT NULL")
        entries = explode_timeseries_entries(valid_files)
        inferred_fields = metric_fields(valid_files, archive).join(
            entries.select("metric").distinct(), "metric", "left_semi"
        )
        metric_rows = (
            valid_files.select("metric")
            .distinct()
            .join(inferred_fields, "metric", "left")
            .collect()
        )
        fields_by_metric = {metric: [] for metric in metrics or ()} | {
            row.metric: sorted(row.fields or ()) for row in metric_rows
        }
        TimeseriesFields(store).record(ARCHIVE, fields_by_metric)
        groups = group_metrics_by_fields(fields_by_metric).items()
        run_concurrently(
            store.spark,
            (partial(_replace_archived, entries, store, *group) for group in groups),
        )
        return Scratch(store.spark).keep(_summarize_load(parsed_files), "summary")


def read_timeseries(store: Store, metric: str) -> DataFrame:
    """Read all stored dates for a metric, with one double column per field."""
    ((rows, columns),) = TimeseriesFields(store).read([metric])
    return rows.select(
        *CHART_KEY, *(col(column).alias(field) for field, column in columns.items())
    )


def read_points(store: Store) -> DataFrame:
    """Read the archived entries of all metrics in long format, one row per entry and ``field``."""

    def unpivot_archived(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
        map_args = ", ".join(
            f"{literal(field)}, {column}" for field, column in columns.items()
        )
        unpivot_expr = (
            f"explode(CAST(map({map_args}) AS map<string, double>)) AS (field, value)"
        )
        return rows.where(f"source = '{ARCHIVE}'").selectExpr(*CHART_KEY, unpivot_expr)

    field_registry = TimeseriesFields(store)
    return union_all(
        unpivot_archived(*group)
        for group in field_registry.read(field_registry.metrics([ARCHIVE]), [ARCHIVE])
    )


def computed_dates(store: Store, **partition_filters: PartitionFilter) -> DataFrame:
    """Return the distinct ``metric`` and ``date`` pairs of timeseries entries computed from the crawl."""
    return (
        store.read(timeseries_table(), **partition_filters)
        .where(f"source = '{CRAWL}'")
        .select("metric", "date")
        .distinct()
    )


def _summarize_load(timeseries: DataFrame) -> DataFrame:
    # collect_list is bounded because each metric has at most one file per lens.
    failures = aggregate(
        timeseries,
        ["metric"],
        failed_files="sort_array(collect_list(if(entries IS NULL, path, NULL)))",
    )
    row_counts = aggregate(
        explode_timeseries_entries(timeseries), ["metric"], rows_loaded="count(*)"
    )
    return failures.join(row_counts, "metric", "left").selectExpr(
        "metric", "coalesce(rows_loaded, 0) AS rows_loaded", "failed_files"
    )


def _replace_archived(
    entries: DataFrame, store: Store, fields: Sequence[str], metrics: Sequence[str]
) -> None:
    table = timeseries_table(fields)
    crawl_dates = computed_dates(store, metric=metrics)
    value_exprs = (
        f"numbers[{literal(field)}] AS {field_column(field)}" for field in fields
    )
    rows = entries.where(is_in("metric", metrics)).join(
        crawl_dates, ["metric", "date"], "left_anti"
    )
    rows = rows.selectExpr(*CHART_KEY, f"'{ARCHIVE}' AS source", *value_exprs)
    store.splice(
        table, rows, lambda stored: stored.where(f"source = '{CRAWL}'"), metric=metrics
    )
