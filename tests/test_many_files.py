"""Tests that report file processing scales with row count and avoids per-file work on the driver."""

import json
from datetime import date
from pathlib import Path

import pytest

from crawlgauge.backfill.histograms import load_histograms, read_histograms
from crawlgauge.backfill.tables import HISTOGRAMS
from crawlgauge.backfill.timeseries import load_timeseries, read_points, read_timeseries
from crawlgauge.metrics.history import (
    audit_site,
    repair_site,
    publish_history,
    publish_timeseries_history,
    republish,
)
from crawlgauge.metrics.registry import Registry
from crawlgauge.metrics.reports import HISTOGRAM, TIMESERIES
from crawlgauge.sources import exports
from crawlgauge.sources.files import FileSystem
from crawlgauge.sources.report_files import (
    PUBLISHED_LENSES,
    read_report_folder,
    report_path,
)
from crawlgauge.sources.schemas import REPORT_FILES
from crawlgauge.sources.site import UNDATED, ReportSite
from crawlgauge.sources.store import Store
from crawlgauge.sources.trees import FILE_COUNT_THRESHOLD, FileTree
from tests.builders import make_df, page
from tests.comparison import collect_sorted_values

MONTHS = [date(2019, month, 1) for month in range(1, 13)]
METRICS = ["bytesTotal", "tcp", "é a:b%"]
TOTAL_BYTES = Registry().only(["bytesTotal"], HISTOGRAM)
BINS = [
    {"client": "mobile", "volume": 7, "bin": n, "pdf": 0.5, "cdf": n / 2}
    for n in (1, 2)
]
ARCHIVE = {
    report_path(metric, lens, day): BINS
    for metric in METRICS
    for lens in PUBLISHED_LENSES
    for day in MONTHS
}
POINTS = [
    {"date": f"{day:%Y_%m_%d}", "client": "mobile", "old": day.month} for day in MONTHS
]


def make_report_files_df(spark, files):
    return make_df(
        spark,
        REPORT_FILES,
        [{"path": path, "content": json.dumps(rows)} for path, rows in files.items()],
    )


def read_published_files(store):
    files = Path(store.root, "reports").rglob("*.json")
    return {
        str(file.relative_to(store.root)).replace("%3A", ":"): json.loads(
            file.read_text()
        )
        for file in files
    }


@pytest.fixture
def moved_by_the_driver(monkeypatch):
    """Record the target paths of report files that the driver renames individually."""
    moved_paths, original_move = [], FileSystem.move

    def record_move(fs, source, target):
        if "/reports/" in target:
            moved_paths.append(target)
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", record_move)
    return moved_paths


def test_histogram_dates_share_one_file_and_can_be_cleared_individually(spark, store):
    load_histograms(make_report_files_df(spark, ARCHIVE), store)
    assert len(read_histograms(store).inputFiles()) == len(METRICS)
    store.clear(HISTOGRAMS["whole"], metric=["tcp"], date=MONTHS[1:])
    assert (
        collect_sorted_values(read_histograms(store, metric=["tcp"]), "date")
        == [MONTHS[0]] * 16
    )
    with pytest.raises(ValueError, match="not divided by date"):
        store.replace(HISTOGRAMS["whole"], read_histograms(store), date=MONTHS[:1])


def test_large_history_is_published_and_read_on_executors(
    spark, store, moved_by_the_driver
):
    unsorted_df = make_report_files_df(spark, dict.fromkeys(ARCHIVE, BINS[::-1]))
    publish_history(TOTAL_BYTES, unsorted_df, None, store, store.root)
    assert read_published_files(store) == ARCHIVE and not moved_by_the_driver
    Path(store.root, "reports/empty.json").touch()
    Path(store.root, "reports/.hidden").touch()
    files_df = read_report_folder(spark, store.root)
    assert not any(file.endswith(".json") for file in files_df.inputFiles())
    contents = dict(collect_sorted_values(files_df, "path", "content"))
    assert contents.pop("reports/empty.json") == ""
    assert {path: json.loads(content) for path, content in contents.items()} == ARCHIVE


@pytest.mark.parametrize("tasks_reach_it", [True, False])
def test_bulk_publish_overwrites_files_with_or_without_executor_access(
    spark, store, monkeypatch, tasks_reach_it
):
    def publish(count):
        entries_df = spark.range(count).selectExpr(
            "'reports/' || id || '.json' AS path", f"string(id + {count}) AS entry"
        )
        return ReportSite(spark, store.root).reconcile(
            UNDATED, entries_df, "entry", renew_all=True
        )

    if not tasks_reach_it:
        monkeypatch.setattr(FileTree, "at", lambda spark, folder: None)
        monkeypatch.setattr(exports, "FILES_AT_ONCE", FILE_COUNT_THRESHOLD)
    file_count = FILE_COUNT_THRESHOLD + 1
    assert (publish(2), publish(file_count)) == (2, file_count)
    assert read_published_files(store) == {
        f"reports/{n}.json": [n + file_count] for n in range(file_count)
    }
    assert json.loads(
        FileSystem(spark, store.root).read_note(f"{store.root}/reports/0.json")
    ) == [file_count]


def test_reconcile_migrates_legacy_json_manifest(spark, store):
    FileSystem(spark, store.root).write_note(
        f"{store.root}/_manifest/timeseries.json", '{"reports/ol.json": "1:5"}'
    )
    empty_df = spark.range(0).selectExpr("'' AS path", "'' AS entry")
    assert [
        ReportSite(spark, store.root).reconcile(UNDATED, empty_df, "entry")
        for _ in range(2)
    ] == [1, 0]
    assert read_published_files(store) == {"reports/ol.json": []}


def test_large_site_audit_runs_on_executors_and_scans_each_table_once(spark, store):
    publish_history(
        TOTAL_BYTES, make_report_files_df(spark, ARCHIVE), None, store, store.root
    )
    # Simulate corruption: truncate one file and delete another.
    truncated_path, deleted_path = (report_path("tcp", day=day) for day in MONTHS[:2])
    Path(store.root, truncated_path).write_text("[")
    Path(store.root, deleted_path).unlink()
    audit_df = audit_site(store, store.root)
    assert not any(file.endswith(".json") for file in audit_df.inputFiles())
    assert audit_df._jdf.queryExecution().sparkPlan().toString().count(
        "ReadSchema: struct<lens:"
    ) == len(HISTOGRAMS)
    assert dict(
        collect_sorted_values(audit_df.where("entries = 2"), "path", "status")
    ) == {
        **dict.fromkeys(ARCHIVE, "current"),
        truncated_path: "differs",
        deleted_path: "missing",
    }
    assert (
        repair_site(store, store.root) == 2 and read_published_files(store) == ARCHIVE
    )


def test_large_republish_runs_on_executors_and_skips_unaffected_files(
    spark, stage, store, moved_by_the_driver
):
    def get_unaffected_mtimes():
        files = [Path(store.root, report_path("bytesTotal", day=MONTHS[0]))]
        files += Path(store.path(HISTOGRAMS["whole"]), "metric=tcp").iterdir()
        return {file: file.stat().st_mtime_ns for file in files}

    registry = Registry().only(["bytesTotal", "bytesCss", "bytesJs"], HISTOGRAM)
    publish_history(
        registry, make_report_files_df(spark, ARCHIVE), None, store, store.root
    )
    original_mtimes = get_unaffected_mtimes()
    inputs = stage(staged_pages=[page("a", day) for day in MONTHS[1:]])
    assert republish(registry, inputs, store, store.root) == 3 * 11 * 8
    assert get_unaffected_mtimes() == original_mtimes and not moved_by_the_driver
    files = read_published_files(store)
    assert [files[report_path("bytesTotal", "drupal", day)] for day in MONTHS] == [
        BINS
    ] + [[]] * 11
    stored_df = read_histograms(store, metric=["bytesTotal"])
    assert (
        collect_sorted_values(stored_df.where("source = 'archive'"), "date")
        == [MONTHS[0]] * 16
    )


def test_timeseries_dates_share_one_file_and_retain_fields_after_crash(
    spark, stage, store, monkeypatch
):
    def publish(files_df, *pages):
        registry = Registry().only(["numUrls"], TIMESERIES)
        publish_timeseries_history(
            registry, files_df, stage(staged_pages=list(pages)), store, store.root
        )

    def clear_partition_and_crash(store, table, df):
        store._empty_each(table, [("numUrls",)])
        raise InterruptedError

    publish(make_report_files_df(spark, {report_path("numUrls"): POINTS}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "_write_partitions", clear_partition_and_crash)
        publish(None, page("a", MONTHS[-1]))
    publish(None, page("a", MONTHS[-1]))
    assert len(read_timeseries(store, "numUrls").inputFiles()) == 1
    entries = [
        (entry["old"], entry["urls"])
        for entry in read_published_files(store)[report_path("numUrls")]
    ]
    assert entries == [*((month, None) for month in range(1, 12)), (None, 1)]


def test_backfill_summary_does_not_reparse_source_files(spark, store, tmp_path):
    files = {report_path("ol"): POINTS, report_path("ol", "top1k"): "no array"}
    make_report_files_df(spark, files).write.parquet(
        source_path := str(tmp_path / "archive")
    )
    summary_df = load_timeseries(spark.read.parquet(source_path), store)
    assert not any(source_path in file for file in summary_df.inputFiles())
    assert list(map(tuple, summary_df.collect())) == [
        ("ol", 12, ["reports/top1k/ol.json"])
    ]


def test_timeseries_load_and_read_avoid_per_partition_existence_checks(
    spark, store, monkeypatch
):
    metrics = [*METRICS, *(f"m{i}" for i in range(40))]
    checked_paths = []
    original_exists = FileSystem.exists
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )
    load_timeseries(
        make_report_files_df(
            spark, {report_path(metric): POINTS for metric in metrics}
        ),
        store,
    )
    points_df = read_points(store)
    assert collect_sorted_values(points_df, "metric", "value") == sorted(
        (metric, day.month) for metric in metrics for day in MONTHS
    )
    assert len(points_df.inputFiles()) == len(metrics)
    assert not any("metric=" in path for path in checked_paths)
