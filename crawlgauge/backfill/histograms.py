"""Backfill legacy histogram files, with support for resuming and retrying runs.

Progress is derived from the report tables: a metric is complete when it has archived rows, and a date is
crawl-owned when all its rows were computed from the crawl. The ledger records the expected dates *before*
the rows are written, so a partially loaded metric is not treated as complete.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from crawlgauge.backfill.tables import ARCHIVE, CRAWL, HISTOGRAMS, IS_BIN, LEDGER
from crawlgauge.concurrency import run_concurrently
from crawlgauge.functions.literals import is_in
from crawlgauge.operators.frames import aggregate, union_all
from crawlgauge.sources.report_files import (
    Archive,
    explode_histogram_entries,
    select_histogram_paths,
    filter_by_metrics,
    with_entries,
)
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import PartitionFilter, Store, Table

FILE_KEY = ["metric", "lens", "date"]

_METRIC_DATE_KEY = ["metric", "date"]
_FILE_COLUMNS = ["path", *FILE_KEY]


def read_histograms(store: Store, **partition_filters: PartitionFilter) -> DataFrame:
    """Read stored histogram rows from both sources, with bins and volumes widened to doubles."""
    return _read_histogram_tables(store, **partition_filters).where(IS_BIN)


def crawl_dates(store: Store) -> DataFrame:
    """Return the ``metric`` and ``date`` pairs whose histogram rows were all computed from the crawl."""
    return (
        _archived_flags_by_date(_read_histogram_tables(store))
        .where("NOT archived")
        .select(*_METRIC_DATE_KEY)
    )


def read_backlog(store: Store) -> DataFrame:
    """Return the histogram files that failed to parse and are pending retry."""
    return store.read(LEDGER).where("waiting").select(*_FILE_COLUMNS)


def load_histograms(
    files: DataFrame,
    store: Store,
    metrics: Sequence[str] | None = None,
    bin_type: str | None = None,
    force: Sequence[str] = (),
    archive: Archive = Archive(),
) -> DataFrame:
    """Load the histogram files of every metric that has not been fully backfilled.

    Unparseable files are added to the backlog and do not fail the run. Rows computed from the crawl
    are never overwritten, and a date with only such rows is skipped for all lenses. The resulting
    tables are therefore the same whether the backfill runs before or after the reports.

    Args:
        files: Report files with ``path`` and ``content`` columns.
        metrics: Load only these metrics.
        bin_type: Load only metrics with this bin type, either ``whole`` or ``fractional``.
        force: Metrics whose archived rows are dropped and reloaded.

    Returns:
        One row per selected file with its ``status``: ``skipped``, ``loaded`` or ``failed``.
    """
    if bin_type is not None and bin_type not in HISTOGRAMS:
        raise ValueError(f"The bin type is whole or fractional, not {bin_type!r}")
    bin_types = [bin_type] if bin_type else list(HISTOGRAMS)
    forced_metrics = [
        metric
        for metric in force
        if (metrics is None or metric in metrics)
        and ("whole" if metric in archive.whole_bin_metrics else "fractional")
        in bin_types
    ]
    is_forced = is_in("metric", forced_metrics)
    bin_type_predicate = " OR ".join(_has_bin_type(kind, archive) for kind in bin_types)
    selected_files = filter_by_metrics(
        select_histogram_paths(files, archive), metrics
    ).where(bin_type_predicate)

    skip_keys = []
    if any(map(store.exists, HISTOGRAMS.values())):
        stored = _read_histogram_tables(store)
        completed_metrics = _fully_loaded_metrics(stored, store.read(LEDGER)).where(
            f"NOT {is_forced}"
        )
        skip_keys = [
            completed_metrics,
            crawl_dates(store),
            stored.where(f"source = '{CRAWL}'").select(*FILE_KEY),
        ]
    _update_ledger(
        store,
        _with_status(with_entries(selected_files), skip_keys),
        settled="status = 'loaded'",
        forget=is_forced,
    )
    file_statuses = _read_last_run_statuses(store)

    def load_bin_type(kind: str) -> None:
        files_to_load = file_statuses.where(
            f"status = 'loaded' AND {_has_bin_type(kind, archive)}"
        )
        rows = _typed_rows(
            with_entries(files.select("path", "content").join(files_to_load, "path")),
            kind,
        )
        _replace_archived(store, HISTOGRAMS[kind], rows, forced_metrics)

    run_concurrently(store.spark, (partial(load_bin_type, kind) for kind in bin_types))
    return file_statuses


def retry_backlog(
    files: DataFrame, store: Store, archive: Archive = Archive()
) -> DataFrame:
    """Load backlog files that now contain entries and remove them from the backlog.

    A malformed file that now parses as an empty array still counts as failed. A file is skipped if its rows
    already exist or its date has since been computed from the crawl. Returns the ``status`` of each
    retried file, in the same format as ``load_histograms``.
    """
    pending_files = with_entries(
        select_histogram_paths(
            files.join(read_backlog(store), "path", "left_semi"), archive
        )
    )
    pending_files = pending_files.withColumn(
        "entries", expr("if(array_size(entries) > 0, entries, NULL)")
    )
    stored = _read_histogram_tables(store)
    with Scratch(store.spark) as scratch:
        file_statuses = scratch.keep(
            _with_status(pending_files, [stored.select(*FILE_KEY), crawl_dates(store)]),
            "files",
        )
        for kind, table in HISTOGRAMS.items():
            files_to_load = file_statuses.where(
                f"status = 'loaded' AND {_has_bin_type(kind, archive)}"
            )
            store.append(table, _typed_rows(files_to_load, kind))
        _update_ledger(store, file_statuses, settled="status <> 'failed'")
    return _read_last_run_statuses(store)


def with_stored_row_counts(file_statuses: DataFrame, store: Store) -> DataFrame:
    """Return each file's ``status`` and the number of rows currently stored for it."""
    row_counts = aggregate(read_histograms(store), FILE_KEY, stored_rows="count(*)")
    return file_statuses.join(row_counts, FILE_KEY, "left").selectExpr(
        *_FILE_COLUMNS, "status", "coalesce(stored_rows, 0) AS stored_rows"
    )


def _replace_archived(
    store: Store, table: Table, rows: DataFrame, forced_metrics: Sequence[str]
) -> None:
    """Overwrite archived rows for the incoming dates, or all dates of a forced metric. Crawl rows are preserved."""
    if not store.exists(table):
        store.replace_touched(table, rows)
        return
    with Scratch(store.spark) as scratch:
        rows = scratch.keep(rows, "rows")
        loaded_dates = (
            rows.select(*_METRIC_DATE_KEY).distinct().withColumn("loaded", lit(True))
        )
        retain_predicate = f"source = '{CRAWL}' OR loaded IS NULL AND NOT {is_in('metric', forced_metrics)}"
        metrics = sorted(
            {
                *forced_metrics,
                *(row.metric for row in rows.select("metric").distinct().collect()),
            }
        )
        store.splice(
            table,
            rows,
            lambda stored: stored.join(loaded_dates, _METRIC_DATE_KEY, "left").where(
                retain_predicate
            ),
            metric=metrics,
        )


def _read_histogram_tables(
    store: Store, **partition_filters: PartitionFilter
) -> DataFrame:
    return union_all(
        store.read(table, **partition_filters) for table in HISTOGRAMS.values()
    )


def _archived_flags_by_date(stored: DataFrame) -> DataFrame:
    """Flag each metric and date as ``archived`` if it has any archived row, even if crawl rows fill its gaps."""
    return aggregate(
        stored, _METRIC_DATE_KEY, archived=f"bool_or(source = '{ARCHIVE}')"
    )


def _fully_loaded_metrics(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    archived_flags = _archived_flags_by_date(stored)
    missing_dates = ledger.where("expected").join(
        archived_flags, _METRIC_DATE_KEY, "left_anti"
    )
    return (
        archived_flags.where("archived")
        .join(missing_dates, "metric", "left_anti")
        .select("metric")
    )


def _has_bin_type(bin_type: str, archive: Archive) -> str:
    has_integer_bins = is_in("metric", archive.whole_bin_metrics)
    return has_integer_bins if bin_type == "whole" else f"NOT {has_integer_bins}"


def _with_status(histograms: DataFrame, skip_keys: Sequence[DataFrame]) -> DataFrame:
    """Return each file with its ``entries`` and ``status``. Files matching any of ``skip_keys`` are skipped."""
    histograms = histograms.withColumn("skip", lit(False))
    for keys in skip_keys:
        joined = histograms.join(
            keys.distinct().withColumn("listed", lit(True)), keys.columns, "left"
        )
        histograms = joined.withColumn("skip", expr("skip OR listed IS NOT NULL")).drop(
            "listed"
        )
    status_expr = "CASE WHEN skip THEN 'skipped' WHEN entries IS NULL THEN 'failed' ELSE 'loaded' END"
    return histograms.selectExpr(*_FILE_COLUMNS, "entries", f"{status_expr} AS status")


def _typed_rows(histograms: DataFrame, bin_type: str) -> DataFrame:
    rows = explode_histogram_entries(histograms).withColumn("source", lit(ARCHIVE))
    if bin_type == "fractional":
        return rows
    return rows.withColumns(
        {name: expr(f"floor({name} + 0.5D)") for name in ("bin", "volume")}
    )


def _update_ledger(
    store: Store, file_statuses: DataFrame, settled: str, forget: str = "false"
) -> None:
    """Merge a run into the ledger, adding unparseable files to the backlog and removing those matching ``settled``."""
    previous_ledger = store.read(LEDGER).drop("status")
    merged = file_statuses.selectExpr(
        *_FILE_COLUMNS, "status", "array_size(entries) AS entries"
    ).join(previous_ledger, _FILE_COLUMNS, "full")
    waiting_expr = f"(waiting OR status IS NOT NULL AND entries IS NULL) AND ({settled}) IS NOT TRUE"
    expected_expr = (
        f"if(status IN ('loaded', 'failed'), entries > 0, expected AND NOT {forget})"
    )
    flag_exprs = (
        f"({waiting_expr}) IS TRUE AS waiting",
        f"{expected_expr} IS TRUE AS expected",
    )
    store.replace(LEDGER, merged.selectExpr(*_FILE_COLUMNS, "status", *flag_exprs))


def _read_last_run_statuses(store: Store) -> DataFrame:
    return (
        store.read(LEDGER).where("status IS NOT NULL").select(*_FILE_COLUMNS, "status")
    )
