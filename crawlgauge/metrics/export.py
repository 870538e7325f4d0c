"""Export stored reports as JSON files for the website."""

import json
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from crawlgauge.backfill.tables import HISTOGRAMS, IS_BIN, TimeseriesFields
from crawlgauge.concurrency import run_concurrently
from crawlgauge.functions.dates import to_folder_date
from crawlgauge.functions.lenses import ALL_PAGES
from crawlgauge.functions.literals import is_in, literal
from crawlgauge.metrics.compute import Slice
from crawlgauge.metrics.registry import Registry
from crawlgauge.metrics.reports import HISTOGRAM
from crawlgauge.operators.frames import union_all
from crawlgauge.sources.exports import json_number_sql, json_object_sql
from crawlgauge.sources.report_files import report_path_sql, report_path, strip_lens_sql
from crawlgauge.sources.site import DATED, UNDATED, ReportSite
from crawlgauge.sources.store import PartitionFilter, Store

MILLISECONDS_PER_DAY = 86_400_000

HISTOGRAM_ORDER = "client, bin, volume, pdf, cdf"
TIMESERIES_ORDER = "date, client DESC, numbers"


class ReportFile(NamedTuple):
    """An exported file. A timeseries file contains all dates, so its ``date`` is the latest one in this run."""

    kind: str
    metric: str
    lens: str
    date: date
    path: str


REPORT_FILE_COLUMNS = "kind string, metric string, lens string, date date, path string"


def list_report_files(
    slices: Iterable[Slice], lenses: Iterable[str]
) -> list[ReportFile]:
    """Return the report files for the given slices and lenses, deduplicated by path."""
    files = (
        ReportFile(
            kind,
            metric,
            lens,
            crawl_date,
            report_path(metric, lens, crawl_date if kind == HISTOGRAM else None),
        )
        for lens in lenses
        for kind, metric, crawl_date in sorted(slices)
    )
    return list({file.path: file for file in files}.values())


def export_reports(
    registry: Registry,
    store: Store,
    folder: str,
    replaced_slices: Collection[Slice],
    requested_slices: Collection[Slice] = (),
) -> list[ReportFile]:
    """Export the given slices and return their report files.

    For ``replaced_slices``, write the histogram files for those dates and the full history of each timeseries.
    A lens with no rows gets an empty array, even if it is no longer in the registry. For ``requested_slices``
    that had no crawl, write only the files that do not exist yet.
    """
    site = ReportSite(store.spark, folder)
    lenses = [lens.name for lens in registry.lenses]
    changed_paths = {file.path for file in list_report_files(replaced_slices, lenses)}
    paths_without_lens = (
        file.path for file in list_report_files(replaced_slices, [ALL_PAGES.name])
    )
    is_changed = is_in(f"('reports/' || {strip_lens_sql('path')})", paths_without_lens)
    files = list_report_files({*replaced_slices, *requested_slices}, lenses)

    def export(kind: str) -> None:
        pending_files = [
            file
            for file in files
            if file.kind == kind
            and (file.path in changed_paths or not site.has(file.path))
        ]
        metrics = sorted({file.metric for file in pending_files})
        paths = [file.path for file in pending_files]
        if pending_files and kind == HISTOGRAM:
            entries_df = read_histogram_entries(
                store,
                metric=metrics,
                date=sorted({file.date for file in pending_files}),
            )
            site.reconcile(DATED, entries_df, HISTOGRAM_ORDER, paths, is_changed)
        elif pending_files:
            site.reconcile(
                UNDATED,
                read_timeseries_entries(store, metrics),
                TIMESERIES_ORDER,
                paths,
                is_changed,
            )

    run_concurrently(
        store.spark, (partial(export, kind) for kind in {file.kind for file in files})
    )
    return files


def read_histogram_entries(store: Store, **partitions: PartitionFilter) -> DataFrame:
    """Read backfilled and computed histogram rows, adding the output ``path`` and JSON ``entry``."""
    integer_json, fractional_json = (
        json_object_sql("client", f"{volume} AS volume", "bin", "pdf", "cdf")
        for volume in ("bigint(volume)", "volume")
    )
    path = report_path_sql("date")
    entry = (
        f"if(volume = try_cast(volume AS bigint), {integer_json}, {fractional_json})"
    )
    return union_all(
        store.read(table, **partitions)
        .where(IS_BIN)
        .selectExpr("*", f"{path} AS path", f"{entry} AS entry")
        for table in HISTOGRAMS.values()
    )


def read_timeseries_entries(store: Store, metrics: Sequence[str]) -> DataFrame:
    """Read each metric's full timeseries, with the output ``path`` and a JSON ``entry`` containing all its fields."""
    key_json = json_object_sql(
        f"string(unix_date(date) * {MILLISECONDS_PER_DAY}L) AS timestamp",
        f"{to_folder_date('date')} AS date",
        "client",
    )

    def build_entries(df: DataFrame, columns: dict[str, str]) -> DataFrame:
        json_members = (
            f"{literal(f',{json.dumps(field)}:')}, {json_number_sql(column)}, "
            for field, column in columns.items()
        )
        return df.selectExpr(
            f"{report_path_sql()} AS path",
            "date",
            "client",
            f"CAST(array({', '.join(columns[field] for field in sorted(columns))}) AS array<double>) AS numbers",
            f"concat(trim(TRAILING '}}' FROM {key_json}), {''.join(json_members)}'}}') AS entry",
        )

    return union_all(
        build_entries(*schema_group)
        for schema_group in TimeseriesFields(store).read(metrics)
    )
