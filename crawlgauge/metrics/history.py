"""Maintain report history: merge backfilled and computed data, apply corrections and fill gaps.

Unless noted otherwise, each job writes to the tables first and then syncs the published files. Jobs are
idempotent: rerunning after an interruption at any point completes the work without creating duplicates.
"""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame

from crawlgauge.backfill.histograms import (
    FILE_KEY,
    load_histograms,
    read_backlog,
    read_histograms,
)
from crawlgauge.backfill.tables import HISTOGRAMS, TimeseriesFields
from crawlgauge.backfill.timeseries import load_timeseries
from crawlgauge.functions.dates import EVERY_MONTH, Months, crawl_range
from crawlgauge.functions.literals import array_of
from crawlgauge.metrics.compute import compute_reports
from crawlgauge.metrics.export import (
    HISTOGRAM_ORDER,
    TIMESERIES_ORDER,
    list_report_files,
    read_histogram_entries,
    read_timeseries_entries,
)
from crawlgauge.metrics.registry import Registry
from crawlgauge.metrics.reports import HISTOGRAM, TIMESERIES
from crawlgauge.metrics.tables import get_metric_names
from crawlgauge.operators.frames import create_small_df
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.report_files import (
    Archive,
    report_path_sql,
    report_path,
    strip_lens_sql,
)
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.site import DATED, IS_DAMAGED, UNDATED, ReportSite
from crawlgauge.sources.store import PartitionFilter, Store

_FILE_KEY_COLUMNS = "metric string, lens string, date date"


def publish_history(
    registry: Registry,
    files_df: DataFrame,
    inputs: Inputs | None,
    store: Store,
    folder: str,
    archive_filter: Archive = Archive(),
) -> DataFrame:
    """Backfill archived files, compute the registry's histograms for every crawl in ``inputs``, and export both.

    Crawl results overwrite backfilled rows for the same metric and date; other dates are preserved. One
    file is written per metric, lens and date with rows, and a file whose rows were all removed becomes
    an empty array. Returns the archived files that could not be parsed.
    """
    site = ReportSite(store.spark, folder)
    load_histograms(files_df, store, archive=archive_filter)
    replaced_slices = (
        compute_reports(
            _filter_by_kind(registry, HISTOGRAM), inputs, store, EVERY_MONTH
        )
        if inputs
        else ()
    )
    stale_paths = (
        file.path
        for file in list_report_files(
            replaced_slices, _get_lens_names(registry, archive_filter)
        )
        if site.has(file.path)
    )
    site.reconcile(
        DATED,
        read_histogram_entries(store),
        HISTOGRAM_ORDER,
        stale_paths,
        renew_all=True,
    )
    return read_backlog(store)


def republish(registry: Registry, inputs: Inputs, store: Store, folder: str) -> int:
    """Update published histograms from a late or corrected crawl and return the number of files written.

    For each date with home pages in ``inputs``, the registry's histograms are recomputed from ``inputs`` alone
    and exported for every lens, as an empty array if there are no rows. Other published files are
    rewritten only if they differ from the stored rows, for example after an interrupted run.
    """
    replaced_slices = compute_reports(
        _filter_by_kind(registry, HISTOGRAM), inputs, store, EVERY_MONTH
    )
    changed_paths = (
        file.path
        for file in list_report_files(replaced_slices, _get_lens_names(registry))
    )
    return ReportSite(store.spark, folder).reconcile(
        DATED, read_histogram_entries(store), HISTOGRAM_ORDER, changed_paths
    )


def publish_timeseries_history(
    registry: Registry,
    files_df: DataFrame | None,
    inputs: Inputs,
    store: Store,
    folder: str,
    months: Months = EVERY_MONTH,
    archive_filter: Archive = Archive(),
) -> DataFrame:
    """Backfill archived files if given, compute the registry's timeseries for ``months``, and export the full history.

    Computed rows overwrite backfilled entries for the same metric and date across all lenses. Every stored
    metric, including archive-only metrics, gets one file per lens with all its dates and the fields
    from both sources. Returns the ``path`` of each archived file that could not be parsed.
    """
    failed_files_df = create_small_df(store.spark, [], "path string")
    if files_df is not None:
        failed_files_df = load_timeseries(
            files_df, store, archive=archive_filter
        ).selectExpr("explode(failed_files) AS path")
    compute_reports(_filter_by_kind(registry, TIMESERIES), inputs, store, months)
    metrics = TimeseriesFields(store).metrics()
    lens_expr = (
        f"explode({array_of(_get_lens_names(registry, archive_filter))}) AS lens"
    )
    reports_df = create_small_df(store.spark, zip(metrics), "metric string").selectExpr(
        "metric", lens_expr
    )
    paths_df = reports_df.selectExpr(f"{report_path_sql()} AS path")
    ReportSite(store.spark, folder).reconcile(
        UNDATED, read_timeseries_entries(store, metrics), TIMESERIES_ORDER, paths_df
    )
    return failed_files_df


def fill_gaps(
    registry: Registry,
    inputs: Inputs,
    store: Store,
    folder: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute and export the registry's histograms that have no rows for a lens and crawl date.

    Existing rows are never modified. Returns the remaining gaps, for which the crawl also produced no rows.
    """
    store.admit(inputs.max_rank)
    registry = _filter_by_kind(registry, HISTOGRAM)
    metrics = get_metric_names(registry.reports)
    crawl_dates = crawl_range(start_date, end_date)
    missing_keys = set(
        product(metrics, _get_lens_names(registry), crawl_dates)
    ) - _collect_stored_keys(store, metric=metrics, date=crawl_dates)
    with Scratch(store.spark) as scratch:
        staging_store = Store(store.spark, scratch.folder("store"))
        if missing_keys:
            gap_registry = registry.only([metric for metric, _, _ in missing_keys])
            compute_reports(
                gap_registry,
                inputs,
                staging_store,
                sorted({crawl_date for _, _, crawl_date in missing_keys}),
            )
        filled_keys = missing_keys & _collect_stored_keys(staging_store)
        # Export files first: once the rows are stored, a rerun no longer detects the gap.
        paths = {report_path(*key) for key in filled_keys}
        ReportSite(store.spark, folder).reconcile(
            DATED,
            read_histogram_entries(staging_store),
            HISTOGRAM_ORDER,
            paths,
            covers="false",
        )
        filled_keys_df = create_small_df(store.spark, filled_keys, _FILE_KEY_COLUMNS)
        for table in filter(staging_store.exists, HISTOGRAMS.values()):
            store.append(
                table,
                staging_store.read(table).join(filled_keys_df, FILE_KEY, "left_semi"),
            )
    return create_small_df(
        store.spark, sorted(missing_keys - filled_keys), _FILE_KEY_COLUMNS
    )


def audit_site(store: Store, folder: str) -> DataFrame:
    """Check all histogram and timeseries files in ``folder`` against the tables using ``ReportSite.audit``."""
    return ReportSite(store.spark, folder).audit(_read_all_entries(store).values())


def repair_site(store: Store, folder: str) -> int:
    """Rewrite published files that are missing or differ from the stored rows, and return the number written."""
    site = ReportSite(store.spark, folder)
    reports = _read_all_entries(store)
    written_count = 0
    with Scratch(store.spark) as scratch:
        damaged_df = scratch.keep(
            site.audit(reports.values()).where(IS_DAMAGED).select("path"), "damaged"
        )
        for section, (entries_df, sort_order) in reports.items():
            paths_df = damaged_df.where(
                f"contains({strip_lens_sql('path')}, '/') = {section == DATED}"
            )
            written_count += site.reconcile(
                section, entries_df, sort_order, paths_df, covers="false"
            )
    return written_count


def _read_all_entries(store: Store) -> dict[str, tuple[DataFrame, str]]:
    return {
        DATED: (read_histogram_entries(store), HISTOGRAM_ORDER),
        UNDATED: (
            read_timeseries_entries(store, TimeseriesFields(store).metrics()),
            TIMESERIES_ORDER,
        ),
    }


def _filter_by_kind(registry: Registry, kind: str) -> Registry:
    return Registry(
        tuple(report for report in registry.reports if report.kind == kind),
        registry.lenses,
    )


def _get_lens_names(
    registry: Registry, archive_filter: Archive | None = None
) -> list[str]:
    return sorted(
        {
            *(lens.name for lens in registry.lenses),
            *(archive_filter.lenses if archive_filter else ()),
        }
    )


def _collect_stored_keys(
    store: Store, **partitions: PartitionFilter
) -> set[tuple[str, str, date]]:
    """Collect one key per histogram file. The result size is bounded by the caller's metrics, lenses and dates."""
    return set(
        map(
            tuple,
            read_histograms(store, **partitions).select(*FILE_KEY).distinct().collect(),
        )
    )
