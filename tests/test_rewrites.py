"""Tests that in-place table rewrites survive a crash at any point without data loss."""

from pathlib import Path

import pytest

from crawlgauge.backfill.histograms import load_histograms, read_histograms
from crawlgauge.backfill.tables import HISTOGRAMS
from crawlgauge.crawl.repair import repair_stored_pages
from crawlgauge.crawl.tables import PAGES
from crawlgauge.functions.dates import EVERY_MONTH
from crawlgauge.operators.frames import create_small_df
from crawlgauge.sources.schemas import REPORT_FILES, STAGED_PAGES, TECH_CATALOG
from crawlgauge.sources.store import Store, Table
from tests.builders import (
    APRIL,
    CATALOG,
    JUNE,
    MAY,
    make_df,
    page,
    make_report_file,
    tech,
)
from tests.comparison import collect_sorted_values

COUNTS = Table(
    "kept/counts", "name string, date date, n bigint", partition_by=("name", "date")
)
SPECIAL_CHARS_NAME = "a/b: '50%'"


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def killed_in_the_swap(monkeypatch):
    """Return a helper that crashes a job after the table's partitions are cleared but before new rows are written."""

    def run_until_crash(job, target_table):
        original_write = Store._write_partitions

        def clear_partitions_and_crash(store, table, df, *args):
            if table != target_table:
                return original_write(store, table, df, *args)
            store._empty_each(
                table, df.select(*table.partition_by).distinct().collect()
            )
            raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Store, "_write_partitions", clear_partitions_and_crash)
            job()

    return run_until_crash


@pytest.fixture
def counts(spark, store):
    rows = [
        (SPECIAL_CHARS_NAME, APRIL, 1),
        (SPECIAL_CHARS_NAME, MAY, 2),
        (SPECIAL_CHARS_NAME, JUNE, 3),
        ("other", MAY, 4),
    ]
    store.replace(COUNTS, create_small_df(spark, rows, COUNTS.schema))
    return store


def multiply_and_drop_june(store):
    df = store.read(COUNTS, name=[SPECIAL_CHARS_NAME], date=[APRIL, MAY])
    store.rewrite(COUNTS, df.withColumn("n", df.n * 10), name=[SPECIAL_CHARS_NAME])


def read_raw_parquet(store, table):
    return store.spark.read.schema(table.schema).parquet(store.path(table))


def list_scratch_dirs(store):
    return list(Path(store.root).glob(".scratch-*"))


def test_successful_rewrite_updates_table_files_and_removes_scratch_dirs(counts):
    multiply_and_drop_june(counts)
    assert collect_sorted_values(read_raw_parquet(counts, COUNTS), "n") == [4, 10, 20]
    counts.rewrite(COUNTS, counts.read(COUNTS).where("false"), date=[MAY])
    assert collect_sorted_values(read_raw_parquet(counts, COUNTS), "n") == [10]
    assert not list_scratch_dirs(counts)


def test_populated_months_reflect_interrupted_rewrite(spark, store, killed_in_the_swap):
    store.replace(
        PAGES,
        make_df(spark, STAGED_PAGES, [page("a", APRIL), page("b"), page("c", JUNE)]),
    )
    killed_in_the_swap(
        lambda: store.rewrite(PAGES, store.read(PAGES, date=[MAY]), date=[MAY, JUNE]),
        PAGES,
    )
    assert (
        store.filled(PAGES, [APRIL, MAY, JUNE])
        == collect_sorted_values(store.read(PAGES), "date")
        == [APRIL, MAY]
    )


def test_rewrite_with_failing_query_leaves_table_unchanged(counts):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        counts.rewrite(
            COUNTS, counts.read(COUNTS).selectExpr("name", "date", "1 DIV (n - 2) AS n")
        )
    assert collect_sorted_values(counts.read(COUNTS), "n") == [1, 2, 3, 4]
    assert not list_scratch_dirs(counts)


@pytest.mark.parametrize(
    ("write", "expected"),
    [
        (lambda store, df: store.append(COUNTS, df), [4, 7, 10, 20]),
        (lambda store, df: store.replace_touched(COUNTS, df), [4, 7, 10]),
        (lambda store, df: store.replace(COUNTS, df), [7]),
        (lambda store, df: store.clear(COUNTS, date=[MAY]), [10]),
        (lambda store, df: multiply_and_drop_june(store), [4, 100, 200]),
    ],
    ids=["append", "replace_touched", "replace", "clear", "rewrite"],
)
def test_interrupted_rewrite_is_fully_visible_and_never_reverts_later_writes(
    counts, killed_in_the_swap, write, expected
):
    killed_in_the_swap(lambda: multiply_and_drop_june(counts), COUNTS)
    store = Store(counts.spark, counts.root)
    assert collect_sorted_values(read_raw_parquet(store, COUNTS), "n") == [3, 4]
    assert collect_sorted_values(store.read(COUNTS), "n") == [4, 10, 20]
    assert collect_sorted_values(store.read(COUNTS, date=[MAY, JUNE]), "n") == [4, 20]

    write(
        store,
        create_small_df(store.spark, [(SPECIAL_CHARS_NAME, MAY, 7)], COUNTS.schema),
    )
    assert (
        collect_sorted_values(store.read(COUNTS), "n")
        == collect_sorted_values(read_raw_parquet(store, COUNTS), "n")
        == expected
    )


def test_repair_interrupted_twice_preserves_all_pages(spark, store, killed_in_the_swap):
    corrupted_technologies = [tech("Quill"), tech("Unknown")]
    pages = [
        page("a", APRIL, technologies=corrupted_technologies),
        page("b", APRIL, technologies=[]),
        page("c", technologies=[]),
    ]
    store.replace(PAGES, make_df(spark, STAGED_PAGES, pages))

    def repair():
        repair_stored_pages(store, make_df(spark, TECH_CATALOG, CATALOG), EVERY_MONTH)

    for _ in range(2):
        killed_in_the_swap(repair, PAGES)
        assert read_raw_parquet(store, PAGES).count() == 1
    repair()
    assert collect_sorted_values(
        read_raw_parquet(store, PAGES), "date", "size(technologies)"
    ) == [(APRIL, 0), (APRIL, 1), (MAY, 0)]


def test_interrupted_forced_backfill_preserves_computed_rows(
    spark, store, killed_in_the_swap
):
    table = HISTOGRAMS["whole"]
    archived_bin = {"client": "mobile", "volume": 7, "bin": 300, "pdf": 1.0, "cdf": 1.0}
    files_df = make_df(
        spark,
        REPORT_FILES,
        [make_report_file("2025_04_01/bytesTotal.json", [archived_bin])],
    )
    load_histograms(files_df, store)
    computed_rows = [
        ("bytesTotal", "top1k", day, "mobile", "crawl", 9, 100, 1.0, 1.0)
        for day in (APRIL, MAY)
    ]
    store.append(table, create_small_df(spark, computed_rows, table.schema))

    killed_in_the_swap(
        lambda: load_histograms(files_df, store, force=["bytesTotal"]), table
    )
    load_histograms(files_df, store, force=["bytesTotal"])
    assert collect_sorted_values(read_histograms(store), "date", "source") == [
        (APRIL, "archive"),
        (APRIL, "crawl"),
        (MAY, "crawl"),
    ]
