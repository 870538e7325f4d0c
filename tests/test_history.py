"""Tests that tables and files stay consistent across any order of backfills, crawls, corrections and crashes."""

import json
import random
from datetime import date
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest

from crawlgauge.backfill.histograms import load_histograms, read_histograms
from crawlgauge.backfill.tables import HISTOGRAMS
from crawlgauge.backfill.timeseries import load_timeseries, read_timeseries
from crawlgauge.backfill.verify import archive_differences
from crawlgauge.cli import main
from crawlgauge.functions.dates import EVERY_MONTH
from crawlgauge.functions.lenses import LENSES
from crawlgauge.metrics.compute import compute_reports
from crawlgauge.metrics.history import (
    audit_site,
    fill_gaps,
    publish_history,
    publish_timeseries_history,
    republish,
)
from crawlgauge.metrics.registry import Registry
from crawlgauge.metrics.reports import HISTOGRAM, TIMESERIES
from crawlgauge.sources.files import FileSystem
from crawlgauge.sources.report_files import report_path
from crawlgauge.sources.schemas import REPORT_FILES
from crawlgauge.sources.store import Store
from crawlgauge.technologies.periods import apply_crawl, read_periods
from tests.builders import CATALOG, make_df, page, make_report_file, tech, url_of
from tests.comparison import collect_sorted_values

APRIL, MAY = date(2019, 4, 1), date(2019, 5, 1)
OLD_BIN = {"client": "mobile", "volume": 7, "bin": 300, "pdf": 1.0, "cdf": 1.0}
WEIGHT_AND_CONNECTIONS = Registry(
    Registry().only(["bytesTotal", "tcp"], HISTOGRAM).reports,
    tuple(lens for lens in LENSES if lens.name in ("all", "top1k", "drupal")),
)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def stopped(monkeypatch):
    """Return a helper that crashes a job on the first call to a method whose arguments match a predicate."""

    def run_until_crash(job, owner, method, should_crash=lambda *args: True):
        original = getattr(owner, method)

        def maybe_crash(self, *args):
            if should_crash(*args):
                raise SimulatedCrash
            return original(self, *args)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(owner, method, maybe_crash)
            job()

    return run_until_crash


@pytest.fixture
def old_files(spark):
    paths = [
        "2019_04_01/bytesTotal.json",
        "2019_05_01/other.json",
        "2019_05_01/tcp.json",
    ]
    paths += [
        f"{lens}2019_05_01/bytesTotal.json" for lens in ("", "drupal/", "magento/")
    ]
    return make_df(
        spark, REPORT_FILES, [make_report_file(path, [OLD_BIN]) for path in paths]
    )


def read_published_files(store):
    files = Path(store.root, "reports").rglob("*.json")
    return {
        str(file.relative_to(store.root)): json.loads(file.read_text())
        for file in files
    }


def assert_files_equal_tables(store):
    file_rows = sorted(
        (path, entry["volume"])
        for path, entries in read_published_files(store).items()
        for entry in entries
    )
    table_rows = collect_sorted_values(
        read_histograms(store), "metric", "lens", "date", "volume"
    )
    assert file_rows == sorted(
        (report_path(*key), volume) for *key, volume in table_rows
    )


def test_backfill_and_compute_produce_same_histograms_in_either_order(
    spark, stage, old_files, tmp_path
):
    # The page has no connection count, so the crawl supersedes the archived tcp data for May but writes no bins.
    crawl = stage(staged_pages=[page("a", MAY)])
    steps = [
        lambda store: load_histograms(old_files, store),
        lambda store: compute_reports(
            WEIGHT_AND_CONNECTIONS, crawl, store, EVERY_MONTH
        ),
    ]
    for name, ordered_steps in (("forwards", steps), ("backwards", steps[::-1])):
        store = Store(spark, str(tmp_path / name))
        for step in ordered_steps:
            step(store)
        assert collect_sorted_values(
            read_histograms(store), "metric", "date", "lens", "source"
        ) == [
            ("bytesTotal", APRIL, "all", "archive"),
            ("bytesTotal", MAY, "all", "crawl"),
            ("bytesTotal", MAY, "top1k", "crawl"),
            ("other", MAY, "all", "archive"),
        ]
    assert archive_differences(old_files, store)["histograms"].isEmpty()


def test_reloads_partially_loaded_metric(store, old_files):
    load_histograms(old_files, store)
    store.clear(HISTOGRAMS["whole"], metric=["bytesTotal"], date=[MAY])
    summary_df = load_histograms(old_files, store)
    assert dict(collect_sorted_values(summary_df, "metric", "status")) == dict(
        bytesTotal="loaded", other="skipped", tcp="skipped"
    )
    assert read_histograms(store).count() == old_files.count()


def test_publish_clears_stale_file_for_empty_lens_after_crash(
    stage, store, old_files, stopped
):
    def publish(crawl):
        publish_history(WEIGHT_AND_CONNECTIONS, old_files, crawl, store, store.root)

    crawl = stage(staged_pages=[page("a", MAY)])
    publish(None)
    stopped(
        lambda: publish(crawl),
        FileSystem,
        "move",
        lambda source, target: "drupal" in target,
    )
    assert read_published_files(store)["reports/drupal/2019_05_01/bytesTotal.json"] == [
        OLD_BIN
    ]
    publish(crawl)
    assert (
        read_published_files(store)["reports/drupal/2019_05_01/bytesTotal.json"] == []
    )
    assert_files_equal_tables(store)


def test_republish_updates_affected_files_and_recovers_interrupted_run(
    stage, store, old_files, stopped
):
    def republish_pages(*pages):
        return republish(
            WEIGHT_AND_CONNECTIONS, stage(staged_pages=list(pages)), store, store.root
        )

    publish_history(WEIGHT_AND_CONNECTIONS, old_files, None, store, store.root)
    unaffected_file = Path(store.root, "reports/2019_05_01/other.json")
    original_mtime = unaffected_file.stat().st_mtime_ns

    stopped(
        lambda: republish_pages(page("a", MAY)),
        FileSystem,
        "write_note",
        lambda path, text: "_manifest" in path,
    )
    assert read_published_files(store)["reports/2019_05_01/bytesTotal.json"] == [
        OLD_BIN
    ]
    republish_pages(page("a", APRIL, rank=None))
    # Republishing April also repairs May's files, even for a lens that is not in the registry.
    assert not any(
        OLD_BIN in entries
        for path, entries in read_published_files(store).items()
        if "other" not in path
    )

    for _ in range(2):
        assert republish_pages(page("a", MAY), page("b", MAY)) == 6
        assert_files_equal_tables(store)
    assert unaffected_file.stat().st_mtime_ns == original_mtime


@pytest.mark.parametrize(("owner", "method"), [(FileSystem, "move"), (Store, "append")])
def test_fill_gaps_is_retryable_and_forced_backfill_preserves_its_rows(
    stage, store, old_files, stopped, owner, method
):
    def run_fill_gaps():
        fill_gaps(
            WEIGHT_AND_CONNECTIONS,
            stage(staged_pages=[page("a", MAY)]),
            store,
            store.root,
            MAY,
            MAY,
        )

    load_histograms(old_files, store)
    stopped(run_fill_gaps, owner, method)
    run_fill_gaps()
    load_histograms(old_files, store, force=["bytesTotal"])
    assert list(read_published_files(store)) == [
        "reports/top1k/2019_05_01/bytesTotal.json"
    ]
    assert collect_sorted_values(read_histograms(store), "source") == [
        "archive"
    ] * old_files.count() + ["crawl"]


@pytest.fixture
def old_series(spark):
    def make_entry(day, client, **values):
        return {"date": day, "client": client, **values}

    counts = [
        make_entry("2019_04_01", "mobile", urls=n, Urls="2.5", lens=1)
        for n in (9, "n/a", 9)
    ]
    return make_df(
        spark,
        REPORT_FILES,
        [
            make_report_file(
                "numUrls.json",
                [
                    *counts,
                    make_entry("2019_04_01", None, urls=1),
                    make_entry("2019_05_01", "desktop"),
                ],
            ),
            make_report_file(
                "drupal/numUrls.json", [make_entry("2019_05_01", "mobile", urls=3)]
            ),
            make_report_file("top1k/numUrls.json", "[{"),
            make_report_file("ol.json", [make_entry("2019_05_01", "mobile", p50=4)]),
            make_report_file(
                "un{familiar}.json",
                [make_entry("2019_04_01", "mobile", **{"a.b `c`": "1e999"})],
            ),
        ],
    )


COUNT_AND_LOAD_TIME = Registry().only(["numUrls", "ol"], TIMESERIES)


def test_timeseries_merges_archive_and_crawl_fields(stage, store, old_series, stopped):
    def publish(files_df, *pages, months=EVERY_MONTH):
        crawl = stage(staged_pages=list(pages))
        return publish_timeseries_history(
            COUNT_AND_LOAD_TIME, files_df, crawl, store, store.root, months
        )

    def read_entries(path, *fields):
        return list(
            map(
                itemgetter("date", "client", *fields),
                read_published_files(store)[f"reports/{path}"],
            )
        )

    stopped(
        lambda: publish(old_series, page("a", MAY)),
        FileSystem,
        "move",
        lambda source, target: "drupal" in target,
    )
    assert collect_sorted_values(publish(old_series, page("a", MAY)), "path") == [
        "reports/top1k/numUrls.json"
    ]
    april_entries = [
        ("2019_04_01", "mobile", urls, 2.5, 1) for urls in (None, 9, 9)
    ] + [("2019_04_01", None, 1, None, None)]
    assert read_entries("numUrls.json", "urls", "Urls", "lens") == [
        *april_entries,
        ("2019_05_01", "mobile", 1, None, None),
    ]
    assert (
        read_entries("drupal/numUrls.json") == []
        and len(read_published_files(store)) == 3 * 8
    )
    assert read_entries("un{familiar}.json", "a.b `c`") == [
        ("2019_04_01", "mobile", float("inf"))
    ]
    assert read_entries("ol.json", "p50") == [("2019_05_01", "mobile", 4)]

    pages_with_onload = [
        page(site, month, summary={"onLoad": 8000})
        for site in "ab"
        for month in (APRIL, MAY)
    ]
    publish(None, *pages_with_onload, months=[MAY])
    assert read_entries("numUrls.json", "urls", "Urls", "lens") == [
        *april_entries,
        ("2019_05_01", "mobile", 2, None, None),
    ]
    assert read_entries("ol.json", "p10", "p50") == [("2019_05_01", "mobile", 8, 8)]
    publish(None, page("a", MAY))
    assert read_entries("ol.json") == []


def test_timeseries_backfill_does_not_overwrite_computed_dates(
    stage, store, old_series
):
    compute_reports(
        COUNT_AND_LOAD_TIME,
        stage(staged_pages=[page("a", MAY, rank=None)]),
        store,
        [MAY],
    )
    for _ in range(2):
        load_timeseries(old_series, store)
        stored_df = read_timeseries(store, "numUrls")
        assert stored_df.columns[4:] == ["urls", "Urls", "lens"]
        assert collect_sorted_values(
            stored_df.toDF(*stored_df.columns[:5], "other", "another"), "date", "urls"
        ) == [
            *((APRIL, urls) for urls in (None, 1, 9, 9)),
            (MAY, 1),
        ]


def test_verify_site_detects_and_repairs_only_out_of_sync_files(
    stage, store, old_files, old_series
):
    publish_history(WEIGHT_AND_CONNECTIONS, old_files, None, store, store.root)
    publish_timeseries_history(
        COUNT_AND_LOAD_TIME, old_series, stage(), store, store.root
    )
    published_files = read_published_files(store)
    reports_dir = Path(store.root, "reports")
    unaffected_file = reports_dir / "2019_05_01/other.json"
    original_mtime = unaffected_file.stat().st_mtime_ns

    # Simulate corruption: delete a file, truncate one, populate an empty one, reorder one, and add an untracked one.
    (reports_dir / "2019_05_01/tcp.json").unlink()
    (reports_dir / "2019_04_01/bytesTotal.json").write_text("")
    (reports_dir / "top1m/ol.json").write_text("[{}]")
    lines = (reports_dir / "numUrls.json").read_text().splitlines(keepends=True)
    lines[2], lines[3] = lines[3], lines[2]
    FileSystem(store.spark, store.root).write_note(
        f"{reports_dir}/numUrls.json", "".join(lines)
    )
    (reports_dir / "stranger.json").write_text("[1]")
    load_histograms(
        make_df(
            store.spark,
            REPORT_FILES,
            [make_report_file("2019_05_01/later.json", [OLD_BIN])],
        ),
        store,
    )

    assert collect_sorted_values(
        audit_site(store, store.root).where("status <> 'current'"),
        "path",
        "entries",
        "status",
    ) == [
        ("reports/2019_04_01/bytesTotal.json", 1, "differs"),
        ("reports/2019_05_01/later.json", 1, "unpublished"),
        ("reports/2019_05_01/tcp.json", 1, "missing"),
        ("reports/numUrls.json", 5, "differs"),
        ("reports/stranger.json", 0, "foreign"),
        ("reports/top1m/ol.json", 0, "differs"),
    ]
    verify_args = ["verify-site", "--exports", store.root, "--store"]
    assert main([*verify_args, f"{store.root}/mistyped", "--mend"]) == 1
    assert main([*verify_args, store.root]) == 1
    assert main([*verify_args, store.root, "--mend"]) == 0
    assert read_published_files(store) == published_files | {
        "reports/stranger.json": [1]
    }
    assert unaffected_file.stat().st_mtime_ns == original_mtime


def test_audit_of_empty_site_returns_no_rows(store):
    assert audit_site(store, store.root).isEmpty()


def reference_periods(crawls):
    periods = []
    for site in sorted({site for stacks in crawls.values() for site in stacks}):
        days = sorted(day for day in crawls if site in crawls[day])
        for technology in ("Loom", "Quill"):
            for is_detected, period_days in groupby(
                days, lambda day: technology in crawls[day][site]
            ):
                period_days = list(period_days)
                ended_on = min(
                    (day for day in days if day > period_days[-1]), default=None
                )
                periods += [
                    (
                        url_of(site),
                        technology,
                        period_days[0],
                        period_days[-1],
                        len(period_days),
                        ended_on,
                    )
                ] * is_detected
    return periods


def test_apply_crawl_handles_out_of_order_crawls_corrections_and_crashes(
    stage, store, stopped
):
    rng, crawls = random.Random(1), {}
    for step, month in enumerate([3, 1, 5, 2, 4, 3, 2, 5]):
        day, sample_fraction = date(2025, month, 1), 0 if step == 6 else 0.8
        stacks = {
            f"site{n:02}": rng.sample(["Loom", "Quill", "Unknown"], rng.randrange(4))
            for n in range(99)
        }
        stacks = {
            site: stack
            for site, stack in stacks.items()
            if rng.random() < sample_fraction
        }
        pages = [
            page(site, day, technologies=list(map(tech, stack)))
            for site, stack in stacks.items()
        ]
        inputs = stage(
            staged_pages=pages * 2 + [page("another month", date(2020, 1, 1))],
            tech_catalog=CATALOG,
        )
        if step == 5:
            stopped(lambda: apply_crawl(inputs, store, day), FileSystem, "write_note")
        else:
            crawls[day] = stacks
            apply_crawl(inputs, store, day)
        periods_df = read_periods(store)
        assert collect_sorted_values(
            periods_df, *periods_df.columns
        ) == reference_periods(crawls)
