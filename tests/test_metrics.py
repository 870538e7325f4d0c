"""Tests for declaring, storing and exporting metric reports."""

import json
from collections import Counter
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pytest

from crawlgauge.backfill.histograms import load_histograms, read_histograms
from crawlgauge.backfill.timeseries import load_timeseries
from crawlgauge.functions.lenses import ALL_PAGES, Lens
from crawlgauge.metrics.compute import compute_reports
from crawlgauge.metrics.history import fill_gaps, publish_history
from crawlgauge.metrics.registry import Registry, build_report
from crawlgauge.metrics.reports import HISTOGRAM, Count, Histogram
from crawlgauge.metrics.tables import read_reports
from crawlgauge.plans.metric_reports import run_metric_reports
from crawlgauge.sources.report_files import INTEGER_BIN_METRICS
from crawlgauge.sources.schemas import REPORT_FILES
from tests.builders import (
    APRIL,
    JUNE,
    MAY,
    make_df,
    page,
    make_report_file,
    make_request,
    visit,
)
from tests.comparison import collect_sorted_values


def read_exported_report(store, path):
    return json.loads(Path(store.root, "reports", path).read_text())


def test_default_registry_is_complete():
    registry = Registry()
    assert Counter(report.kind for report in registry.reports) == {
        "histogram": 37,
        "timeseries": 74,
    }
    assert len({report.metric for report in registry.reports}) == 83
    assert len(registry.lenses) == 8


def test_computed_and_archived_histograms_agree_on_integer_bins():
    integer_bin_metrics = {
        report.metric
        for report in Registry().reports
        if getattr(report, "whole_bins", False)
    }
    assert integer_bin_metrics == set(INTEGER_BIN_METRICS)


@dataclass(frozen=True)
class PieChart(Count):
    kind = "pie"


@pytest.mark.parametrize(
    ("build", "complaint"),
    [
        (lambda: build_report("share", "pie", bin="1"), "histogram or a timeseries"),
        (lambda: Registry((PieChart("share", "urls"),)), "histogram or a timeseries"),
        (lambda: build_report("share", "timeseries", bin="1"), "needs one of"),
        (
            lambda: build_report("share", "histogram", source="logs", bin="1"),
            "source of share",
        ),
        (lambda: Registry().extended([Histogram("bytesTotal", "1")]), "Declared twice"),
        (
            lambda: Registry().extended(lenses=[Lens("../up", "true")]),
            "letters and digits",
        ),
        (lambda: Registry().only(["numUrls"], HISTOGRAM), "No such report"),
    ],
)
def test_rejects_invalid_declarations(build, complaint):
    with pytest.raises(ValueError, match=complaint):
        build()


def test_each_metric_has_its_own_table_and_bin_type(spark, stage, store):
    inputs = stage(staged_pages=[page("a", summary={"reqCss": 2.5, "_connections": 3})])
    compute_reports(Registry().only(["reqCss", "tcp"], HISTOGRAM), inputs, store, [MAY])
    for metric, bin_type, expected in (("reqCss", "double", 2.5), ("tcp", "bigint", 3)):
        histogram_df = spark.read.parquet(
            f"{store.root}/metrics/histogram_*/metric={metric}"
        ).where("lens = 'all'")
        assert collect_sorted_values(histogram_df, "date", "typeof(bin)", "bin") == [
            (MAY, bin_type, expected)
        ]


def test_script_times_are_rounded_to_nearest_bin_and_weighted_by_test_count(
    stage, store
):
    requests = [
        make_request("a", "x", payload={"_cpu.EvaluateScript": ms})
        for ms in (30, 50, -1, -10, "70")
    ]
    registry = Registry().only(["evalJs"])
    compute_reports(
        registry,
        stage(staged_pages=[page("a")] * 2, staged_requests=requests),
        store,
        [MAY],
    )
    bins_df = read_reports(store, registry.reports).where("lens = 'all'")
    assert collect_sorted_values(bins_df, "bin", "volume") == [(0, 2), (40, 2), (60, 2)]


def test_rerun_overwrites_only_selected_months_and_metrics(stage, store):
    def stage_crawls(*sites):
        return stage(
            staged_pages=[
                page(site, month) for site in sites for month in (APRIL, MAY, JUNE)
            ]
        )

    reports = (Count("numUrls", "urls"), Count("otherUrls", "urls"))
    run_metric_reports(
        stage_crawls("a"),
        store,
        None,
        APRIL,
        JUNE,
        Registry(reports, (ALL_PAGES, Lens("old", "true"))),
    )
    run_metric_reports(
        stage_crawls("a", "b"),
        store,
        None,
        APRIL,
        MAY,
        Registry(reports[:1], (ALL_PAGES,)),
    )
    assert collect_sorted_values(
        read_reports(store, reports[:1]), "date", "lens", "urls"
    ) == [
        (APRIL, "all", 2),
        (MAY, "all", 2),
        (JUNE, "all", 1),
        (JUNE, "old", 1),
    ]
    assert collect_sorted_values(read_reports(store, reports[1:]), "urls") == [1] * 6


def test_rerun_overwrites_histogram_files_for_selected_month_only(stage, store):
    def publish(month, total_bytes):
        pages = [
            page("a", month, summary={"bytesTotal": total_bytes}),
            page("b", month),
        ]
        registry = Registry().only(["bytesTotal"], HISTOGRAM)
        run_metric_reports(
            stage(staged_pages=pages), store, store.root, month, month, registry
        )

    publish(APRIL, 102_400)
    publish(MAY, 102_400)
    publish(MAY, 204_800)
    for folder, expected_bin in (("2025_04_01", 100), ("top1k/2025_05_01", 200)):
        assert read_exported_report(store, f"{folder}/bytesTotal.json") == [
            {"client": "mobile", "volume": 1, "bin": None, "pdf": 0.5, "cdf": 0.5},
            {
                "client": "mobile",
                "volume": 1,
                "bin": expected_bin,
                "pdf": 0.5,
                "cdf": 1.0,
            },
        ]
    assert read_exported_report(store, "drupal/2025_05_01/bytesTotal.json") == []


def test_timeseries_export_includes_backfilled_and_computed_months(spark, stage, store):
    archived_rows = [
        {"client": "mobile", "date": day, "urls": "7"}
        for day in ("2019_01_01", "2025_04_01")
    ]
    load_timeseries(
        make_df(spark, REPORT_FILES, [make_report_file("numUrls.json", archived_rows)]),
        store,
    )
    inputs = stage(
        staged_pages=[page("a", APRIL), page("a"), page("a", client="desktop")]
    )
    for month in (APRIL, MAY):
        run_metric_reports(
            inputs, store, store.root, month, month, Registry().only(["numUrls"])
        )
    assert read_exported_report(store, "numUrls.json") == [
        {
            "timestamp": "1546300800000",
            "date": "2019_01_01",
            "client": "mobile",
            "urls": 7,
        },
        {
            "timestamp": "1743465600000",
            "date": "2025_04_01",
            "client": "mobile",
            "urls": 1,
        },
        {
            "timestamp": "1746057600000",
            "date": "2025_05_01",
            "client": "mobile",
            "urls": 1,
        },
        {
            "timestamp": "1746057600000",
            "date": "2025_05_01",
            "client": "desktop",
            "urls": 1,
        },
    ]


OLD_BIN = {"client": "mobile", "volume": 7, "bin": 300, "pdf": 1.0, "cdf": 1.0}
NEW_BIN = {**OLD_BIN, "volume": 1, "bin": None}
TOTAL_BYTES = Registry(
    Registry().only(["bytesTotal"], HISTOGRAM).reports, Registry().lenses[:2]
)
DECEMBER = date(2018, 12, 1)
MID_DECEMBER = date(2018, 12, 15)
JANUARY = date(2019, 1, 1)


@pytest.fixture
def old_files(spark):
    paths = (
        "2018_12_01/bytesTotal.json",
        "2018_12_15/bytesTotal.json",
        "2018_12_15/unfamiliar.json",
    )
    truncated_file = make_report_file("top1k/2018_12_15/bytesTotal.json", "[{")
    return make_df(
        spark,
        REPORT_FILES,
        [truncated_file, *(make_report_file(path, [OLD_BIN]) for path in paths)],
    )


def test_date_range_includes_mid_month_crawls_and_skips_dates_without_crawls(
    stage, store, old_files
):
    load_histograms(old_files, store)
    manual_export_path = Path(store.root, "reports/2019_01_01/bytesTotal.json")
    manual_export_path.parent.mkdir(parents=True)
    manual_export_path.write_text(json.dumps([OLD_BIN]))
    run_metric_reports(
        stage(staged_pages=[page("a", MID_DECEMBER)]),
        store,
        store.root,
        DECEMBER,
        JANUARY,
        TOTAL_BYTES,
    )
    days = ("2018_12_01", "2018_12_15", "2019_01_01")
    assert [read_exported_report(store, f"{day}/bytesTotal.json") for day in days] == [
        [OLD_BIN],
        [NEW_BIN],
        [OLD_BIN],
    ]


def test_history_prefers_computed_rows_after_forced_backfill(stage, store, old_files):
    inputs = stage(
        staged_pages=[page("a", MID_DECEMBER), page("a", DECEMBER, is_root_page=False)]
    )
    for _ in range(2):
        unparsed_df = publish_history(TOTAL_BYTES, old_files, inputs, store, store.root)
        assert collect_sorted_values(unparsed_df, "path") == [
            "reports/top1k/2018_12_15/bytesTotal.json"
        ]
    assert read_exported_report(store, "2018_12_15/unfamiliar.json") == [OLD_BIN]
    load_histograms(old_files, store, force=["bytesTotal"])
    assert collect_sorted_values(
        read_histograms(store, metric=["bytesTotal"]), "date", "lens", "source"
    ) == [
        (DECEMBER, "all", "archive"),
        (MID_DECEMBER, "all", "crawl"),
        (MID_DECEMBER, "top1k", "crawl"),
    ]


def test_only_gaps_are_filled_and_exported(stage, store, old_files):
    load_histograms(old_files, store)
    for _ in range(2):
        remaining_gaps_df = fill_gaps(
            TOTAL_BYTES,
            stage(staged_pages=[page("a", MID_DECEMBER)]),
            store,
            store.root,
            DECEMBER,
            MID_DECEMBER,
        )
        assert collect_sorted_values(remaining_gaps_df, "lens", "date") == [
            ("top1k", DECEMBER)
        ]
        assert collect_sorted_values(read_histograms(store), "lens", "volume") == [
            ("all", 7)
        ] * 3 + [("top1k", 1)]
    assert [
        json.loads(file.read_text())
        for file in Path(store.root, "reports").rglob("*.json")
    ] == [[NEW_BIN]]


def test_field_reports_lag_crawl_by_one_month(stage, store):
    inputs = stage(
        staged_pages=[page("a"), page("a", JUNE)],
        field_devices=[visit("a", lcp=(0.8, 0.1, 0.1))],
    )
    registry = Registry().only(["cruxFastLcp", "numUrls"])
    files = run_metric_reports(inputs, store, store.root, JUNE, JUNE, registry)
    assert {(file.metric, file.date) for file in files} == {
        ("cruxFastLcp", MAY),
        ("numUrls", JUNE),
    }
    assert [
        (row["date"], row["percent"])
        for row in read_exported_report(store, "cruxFastLcp.json")
    ] == [("2025_05_01", 100)]


def test_declared_report_types_support_requests_source(stage, store):
    common_options = {"kind": "timeseries", "source": "requests"}
    declarations = {
        "lenses": {"named_a": "contains(page, '//a.')"},
        "reports": [
            {"metric": "position", "value": "index", **common_options},
            {"metric": "fonts", "hits": "type = 'font'", **common_options},
            {"metric": "withFonts", "hit": "type = 'font'", **common_options},
        ],
    }
    registry = (
        Registry()
        .with_declarations(declarations)
        .only(["position", "fonts", "withFonts"])
    )
    requests = [
        make_request("a", "x", index=n, type="font" if n == 1 else "css")
        for n in range(1, 5)
    ]
    inputs = stage(
        staged_pages=[page("a"), page("b")],
        staged_requests=[*requests, make_request("b", "x", index=9)],
    )
    compute_reports(registry, inputs, store, [MAY])
    reports_df = read_reports(store, registry.reports).where(
        "lens IN ('all', 'named_a')"
    )
    assert collect_sorted_values(reports_df, "metric", "lens", "nvl(percent, p50)") == [
        ("fonts", "all", 20.0),
        ("fonts", "named_a", 25.0),
        ("position", "all", 3.0),
        ("position", "named_a", 3.0),
        ("withFonts", "all", 50.0),
        ("withFonts", "named_a", 100.0),
    ]
