"""Tests for backfilling historical report files. The truncated and empty files are synthetic."""

import random
from datetime import date

import pytest

from crawlgauge.backfill.histograms import (
    load_histograms,
    read_backlog,
    read_histograms,
    retry_backlog,
)
from crawlgauge.backfill.tables import HISTOGRAMS, LEDGER
from crawlgauge.backfill.timeseries import load_timeseries, read_timeseries
from crawlgauge.backfill.verify import archive_differences, compare_histograms
from crawlgauge.metrics.registry import Registry
from crawlgauge.metrics.reports import HISTOGRAM
from crawlgauge.metrics.tables import read_reports
from crawlgauge.operators.frames import create_small_df
from crawlgauge.plans.metric_reports import run_metric_reports
from crawlgauge.quality import published
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.report_files import read_report_folder
from crawlgauge.sources.schemas import REPORT_FILES
from crawlgauge.sources.store import Store
from tests.builders import JUNE, MAY, make_df, make_report_file
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values

TRUNCATED_JSON = '[{"client": "mobile", "bin": 1'


@pytest.fixture
def histograms(spark):
    """Build histogram files for one date. Each metric takes a bin value for a one-entry file, or raw content."""

    def make_files(**contents):
        def to_content(value):
            return (
                value
                if isinstance(value, str)
                else [{"client": "mobile", "bin": value, "volume": value}]
            )

        rows = [
            make_report_file(f"2019_01_01/{metric}.json", to_content(value))
            for metric, value in contents.items()
        ]
        return make_df(spark, REPORT_FILES, rows)

    return make_files


def stored_bins(store):
    return collect_sorted_values(read_histograms(store), "metric", "bin")


def test_bins_are_stored_with_metric_bin_type(spark, store, histograms):
    load_histograms(histograms(fcp=2.5, dcl=2.5), store)
    for bin_type, expected in (
        ("whole", ("fcp", "bigint", 3)),
        ("fractional", ("dcl", "double", 2.5)),
    ):
        stored_df = spark.read.parquet(store.path(HISTOGRAMS[bin_type]))
        assert collect_sorted_values(stored_df, "metric", "typeof(bin)", "bin") == [
            expected
        ]


def test_load_filters_by_metric_or_bin_type(store, histograms):
    files_df = histograms(fcp=1, dcl=1, ol=1)
    assert collect_sorted_values(
        load_histograms(files_df, store, metrics=["dcl"]), "metric"
    ) == ["dcl"]
    assert collect_sorted_values(
        load_histograms(files_df, store, bin_type="whole", force=["dcl"]), "metric"
    ) == ["fcp"]
    assert stored_bins(store) == [("dcl", 1), ("fcp", 1)]
    with pytest.raises(ValueError, match="whole or fractional"):
        load_histograms(files_df, store, bin_type="round")


def test_loaded_metrics_are_skipped_unless_forced(store, histograms):
    load_histograms(histograms(fcp=1, dcl=1, ol=1, tcp="[]"), store)
    summary_df = load_histograms(
        histograms(fcp=2, dcl=2, ol=TRUNCATED_JSON, tcp=2), store, force=["dcl", "ol"]
    )
    assert dict(collect_sorted_values(summary_df, "metric", "status")) == {
        "fcp": "skipped",
        "dcl": "loaded",
        "ol": "failed",
        "tcp": "loaded",
    }
    assert stored_bins(store) == [("dcl", 2), ("fcp", 1), ("tcp", 2)]


def test_retry_loads_only_backlog_and_is_idempotent(store, histograms):
    load_histograms(histograms(fcp=1, dcl=TRUNCATED_JSON, ol=TRUNCATED_JSON), store)
    ledger_df = make_df(store.spark, LEDGER, collect_rows(store.read(LEDGER)))
    assert collect_sorted_values(read_backlog(store), "metric") == ["dcl", "ol"]
    for _ in range(2):
        # Restore the old ledger to simulate a crash just before the ledger update.
        store.replace(LEDGER, ledger_df)
        retry_backlog(histograms(fcp=2, dcl=2, ol=TRUNCATED_JSON, tcp=2), store)
        assert stored_bins(store) == [("dcl", 2), ("fcp", 1)]
        assert collect_sorted_values(read_backlog(store), "path") == [
            "reports/2019_01_01/ol.json"
        ]
    assert collect_sorted_values(
        load_histograms(histograms(dcl=3), store), "status"
    ) == ["skipped"]


def test_repaired_file_of_skipped_metric_stays_in_backlog(spark, store):
    def make_files(content):
        rows = [
            make_report_file("2019_01_01/fcp.json", [{"bin": 1}]),
            make_report_file("2019_02_01/fcp.json", content),
        ]
        return make_df(spark, REPORT_FILES, rows)

    load_histograms(make_files(TRUNCATED_JSON), store)
    load_histograms(make_files([{"bin": 2}]), store)
    assert collect_sorted_values(read_backlog(store), "path") == [
        "reports/2019_02_01/fcp.json"
    ]


def test_timeseries_has_per_metric_schema_and_is_fully_overwritten(spark, store):
    def make_files(metric, day, **values):
        return [
            make_report_file(
                f"{metric}.json",
                [{"client": "mobile", "date": day, "timestamp": "0", **values}],
            )
        ]

    first_batch = make_files("h2", "2019_01_01", percent="5") + make_files(
        "ol", "2019_01_01", p50="n/a", p10=1
    )
    load_timeseries(make_df(spark, REPORT_FILES, first_batch), store)
    second_batch = make_files("h2", "2019_02_01", share=6) + [
        make_report_file("top1k/h2.json", TRUNCATED_JSON)
    ]
    summary_df = load_timeseries(make_df(spark, REPORT_FILES, second_batch), store)

    assert collect_rows(summary_df) == [
        {"metric": "h2", "rows_loaded": 1, "failed_files": ["reports/top1k/h2.json"]}
    ]
    dimensions = {"lens": "all", "client": "mobile"}
    assert collect_rows(read_timeseries(store, "h2")) == [
        {"metric": "h2", "date": date(2019, 2, 1), **dimensions, "share": 6.0}
    ]
    assert read_timeseries(store, "ol").dtypes[-2:] == [
        ("p10", "double"),
        ("p50", "double"),
    ]


def test_reloading_empty_file_clears_timeseries(spark, store):
    points = [{"client": "mobile", "date": "2019_01_01", "percent": 5}]
    for h2, h3 in ((points, points), ([], TRUNCATED_JSON)):
        load_timeseries(
            make_df(
                spark,
                REPORT_FILES,
                [make_report_file("h2.json", h2), make_report_file("h3.json", h3)],
            ),
            store,
        )
    assert (
        read_timeseries(store, "h2").count(),
        read_timeseries(store, "h3").count(),
    ) == (0, 1)


def test_verification_reports_differences_above_tolerance(spark, store):
    def make_files(pdf, cdf, p10, p50, *extra_points):
        bins = [
            {"client": "desktop", "bin": 1, "pdf": pdf},
            {"client": None, "bin": None, "cdf": cdf},
        ]
        points = [
            {"client": "mobile", "date": "2019_01_01", "p10": p10, "p50": p50},
            *extra_points,
        ]
        return make_df(
            spark,
            REPORT_FILES,
            [
                make_report_file("2019_01_01/ol.json", bins),
                make_report_file("ol.json", points),
            ],
        )

    load_histograms(make_files(0.5, 0.5, 1, 2), store)
    load_timeseries(make_files(0.5, 0.5, 1, 2), store)
    changed_df = make_files(
        0.50005,
        0.5002,
        1.0005,
        None,
        {"client": "desktop", "date": "2019_01_01", "p10": 1, "p99": 1},
    )
    differences = archive_differences(changed_df, store)
    assert collect_sorted_values(differences["histograms"], "client", "unmatched") == [
        (None, 1)
    ]
    assert collect_sorted_values(
        differences["timeseries"], "client", "field", "problem"
    ) == [
        ("desktop", "p10", "missing"),
        ("mobile", "p50", "differs"),
    ]


def test_exported_reports_pass_checks_and_round_trip_through_backfill(
    spark, store, sample_data
):
    registry = Registry().only(["bytesTotal", "reqCss", "numUrls"])
    run_metric_reports(
        Inputs(spark, str(sample_data / "sf0.001")),
        store,
        store.root,
        MAY,
        JUNE,
        registry,
    )
    files_df = read_report_folder(spark, store.root)
    backfill_store = Store(spark, f"{store.root}/other")
    load_histograms(files_df, backfill_store)
    loaded_df = read_histograms(backfill_store).drop("source")

    computed_df = read_reports(
        store, [report for report in registry.reports if report.kind == HISTOGRAM]
    )
    assert_same_rows(
        collect_rows(loaded_df),
        collect_rows(computed_df.withColumn("volume", computed_df.volume * 1.0)),
    )
    assert set(
        collect_sorted_values(compare_histograms(computed_df, loaded_df), "passed")
    ) == {True}
    assert set(
        collect_sorted_values(published.validate_cdf_integrity(computed_df), "passed")
    ) == {True}
    assert set(
        collect_sorted_values(published.reconcile_volume_totals(files_df), "status")
    ) == {"ok"}
    assert published.find_unordered_percentiles(files_df).isEmpty()


def reconcile_single_bin(spark, file_values, stored_values):
    schema = "metric string, lens string, date date, client string, bin double, volume double, pdf double, cdf double"
    row_prefix = ("bytesTotal", "all", MAY, None, 0.0, 1.0)
    dfs = (
        create_small_df(spark, [(*row_prefix, *pdf_cdf) for pdf_cdf in values], schema)
        for values in (file_values, stored_values)
    )
    (counts,) = collect_sorted_values(
        compare_histograms(*dfs), "file_bins", "stored_bins", "unmatched"
    )
    return counts


def test_duplicate_bin_reconciliation_matches_brute_force(spark):
    rng = random.Random(1)
    candidates = [None, 0.0, -0.0, 1e300, *(step * 0.00005 for step in range(-40, 40))]
    file_values, stored_values = (
        [rng.choices(candidates, k=2) for _ in range(count)] for count in (900, 500)
    )

    def is_close(left, right):
        return left == right if None in (left, right) else abs(left - right) < 0.0001

    unmatched = sum(
        not any(all(map(is_close, entry, row)) for row in stored_values)
        for entry in file_values
    )
    assert 0 < unmatched < 900
    assert reconcile_single_bin(spark, file_values, stored_values) == (
        900,
        500,
        unmatched,
    )


def test_reconciles_bin_too_large_for_pairwise_comparison(spark):
    file_values = [(i / 30_000, 0.5) for i in range(30_000)]
    stored_values = [(pdf, 0.5002) for pdf, _ in file_values]
    assert reconcile_single_bin(spark, file_values, stored_values) == (
        30_000,
        30_000,
        30_000,
    )
