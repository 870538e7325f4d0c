"""End-to-end tests for the three monthly pipelines."""

import csv
import json
from collections import Counter
from pathlib import Path

import pytest

from crawlgauge.backfill.tables import HISTOGRAMS
from crawlgauge.crawl import duckdb_sql as crawl_sql
from crawlgauge.crawl.tables import PAGES, PAGES_FLAT, SAMPLES
from crawlgauge.metrics import duckdb_sql as metrics_sql
from crawlgauge.metrics.registry import Registry
from crawlgauge.plans import crawl_month, queries
from crawlgauge.plans.metric_reports import run_metric_reports
from crawlgauge.plans.tech_report import run_tech_report
from crawlgauge.quality.gate import WARN_ONLY, CheckFailed
from crawlgauge.sources.store import Store
from crawlgauge.technologies import duckdb_sql as technologies_sql
from crawlgauge.technologies.cube import CUBE
from crawlgauge.technologies.reports import ADOPTION
from tests.builders import (
    APRIL,
    CATALOG,
    JUNE,
    MAY,
    page,
    make_request,
    tech,
    visit,
    write_tables,
)
from tests.comparison import query_duckdb, collect_rows, collect_sorted_values


@pytest.fixture
def folder(sample_data):
    return str(sample_data / "sf0.001")


def count(folder, query, condition="true"):
    return query_duckdb(
        f"SELECT count(*) AS n FROM ({query}) WHERE {condition}", folder
    )[0]["n"]


def test_crawl_month_row_counts_match_reference_queries(spark, folder):
    source_queries = {
        "pages": "FROM staged_pages",
        "requests": "FROM staged_requests WHERE rank IS NOT NULL AND is_root_page IS NOT NULL",
        "css": "FROM staged_css",
    }
    table_queries = {
        **{f"crawl_{name}": query for name, query in source_queries.items()},
        **{
            f"{name}_10k": f"FROM ({query}) WHERE rank <= 10000"
            for name, query in source_queries.items()
        },
        **{f"{name}_flat": source_queries[name] for name in ("pages", "requests")},
        "feature_usage": crawl_sql.FEATURE_USAGE,
        "technology_churn": crawl_sql.TECHNOLOGY_CHURN,
        "html_element_popularity": crawl_sql.HTML_ELEMENT_POPULARITY,
    }
    expected = {
        name: count(folder, query, f"date = '{JUNE}'")
        for name, query in table_queries.items()
    }
    expected["public_hash_list"] = count(folder, crawl_sql.PUBLIC_HASH_LIST)
    assert (
        dict(
            collect_sorted_values(
                queries.crawl_month_run(spark, folder), "table_name", "row_count"
            )
        )
        == expected
    )


def test_every_metric_is_exported_for_every_lens(spark, folder):
    expected = Counter()
    for name, sql in vars(metrics_sql).items():
        kind = {"HISTOGRAMS": "histogram", "SERIES": "timeseries"}.get(
            name.rpartition("_")[2]
        )
        for row in query_duckdb(sql, folder) if kind else ():
            expected[kind, row["metric"], row["lens"], row["date"]] += 1

    files = collect_rows(queries.metric_reports_run(spark, folder))
    assert len({file["path"] for file in files}) == len(files) == 888
    for file in files:
        assert file["date"] == (MAY if file["metric"].startswith("crux") else JUNE)
        assert (
            file["row_count"]
            == expected[file["kind"], file["metric"], file["lens"], file["date"]]
        )


def test_tech_report_row_counts_match_reference_queries(spark, folder):
    cube_row_count = count(folder, technologies_sql.TECH_CUBE, f"date = '{MAY}'")
    nested_row_count = count(folder, technologies_sql.TECH_ADOPTION, f"date = '{MAY}'")
    expected = {"tech_cube": cube_row_count}
    for report in (
        "tech_adoption",
        "tech_vitals",
        "tech_lab_scores",
        "tech_page_weight",
    ):
        expected |= {
            f"{report}_flat": cube_row_count,
            f"{report}_nested": nested_row_count,
        }
    for name in (
        "tech_directory",
        "tech_category_directory",
        "tech_versions",
        "tech_ranks",
        "tech_geos",
    ):
        expected[name] = count(folder, getattr(technologies_sql, name.upper()))
    expected |= {
        f"{name}_flat": expected[name]
        for name in ("tech_directory", "tech_category_directory")
    }
    assert (
        dict(
            collect_sorted_values(
                queries.tech_report_run(spark, folder), "table_name", "row_count"
            )
        )
        == expected
    )


def test_month_without_data_produces_empty_tables(spark, tmp_path):
    empty_input_dir = write_tables(tmp_path, {})
    assert set(
        collect_sorted_values(
            queries.crawl_month_run(spark, empty_input_dir), "row_count"
        )
    ) == {0}
    non_empty_tables_df = queries.tech_report_run(spark, empty_input_dir).where(
        "row_count > 0"
    )
    assert collect_sorted_values(non_empty_tables_df, "table_name") == [
        "tech_category_directory",
        "tech_category_directory_flat",
    ]


@pytest.fixture
def two_crawls(stage):
    def make_script_request(index, body_hash):
        fields = {
            "type": "script",
            "summary": {"method": "GET"},
            "payload": {"_body_hash": body_hash},
        }
        return make_request("site0", f"https://mirror{index}.example/", **fields)

    def make_root_page(index, month):
        custom_metrics = {
            "element_count": json.dumps({"div": 1, **({"nav": 1} if index else {})})
        }
        return page(
            f"site{index}",
            month,
            custom_metrics=custom_metrics,
            technologies=[tech("Loom")],
        )

    return stage(
        staged_pages=[
            make_root_page(index, month)
            for index in range(11)
            for month in (APRIL, MAY)
        ],
        staged_requests=[
            make_script_request(n, body_hash)
            for body_hash, host_count in (("a", 100), ("b", 120), ("c", 99))
            for n in range(host_count)
        ],
        staged_css=[page("site0")],
        field_devices=[visit("site0")],
        tech_catalog=CATALOG,
    )


def test_failed_quality_check_blocks_pages_and_downstream_tables(two_crawls, store):
    with pytest.raises(CheckFailed):
        crawl_month.run_crawl_month(two_crawls, store, store.root, MAY)
    written_tables = {table.name for table in crawl_month.TABLES if store.exists(table)}
    assert written_tables == {
        "crawl_requests",
        "requests_10k",
        "requests_flat",
        "public_hash_list",
        "crawl_css",
        "css_10k",
    }


class StoreWithFullDisk(Store):
    """Simulates a full disk for one table and writes all other tables normally."""

    def __init__(self, store, failing_table):
        super().__init__(store.spark, store.root)
        self.failing = failing_table

    def _writer(self, table, *args):
        if table == self.failing:
            raise OSError("No space left")
        return super()._writer(table, *args)


def test_metric_reports_rerun_recovers_from_write_failure(two_crawls, store):
    registry = Registry().only(["reqCss", "numUrls"])
    with pytest.raises(OSError, match="No space"):
        run_metric_reports(
            two_crawls,
            StoreWithFullDisk(store, HISTOGRAMS["fractional"]),
            store.root,
            APRIL,
            MAY,
            registry,
        )
    assert not Path(store.root, "reports").exists()
    run_metric_reports(two_crawls, store, store.root, APRIL, MAY, registry)

    assert [
        row["urls"]
        for row in json.loads(Path(store.root, "reports/numUrls.json").read_text())
    ] == [11, 11]
    assert [
        row["volume"]
        for row in json.loads(
            Path(store.root, "reports/2025_05_01/reqCss.json").read_text()
        )
    ] == [11]


def test_tech_report_rerun_recovers_from_write_failure(two_crawls, store):
    with pytest.raises(OSError, match="No space"):
        run_tech_report(
            two_crawls,
            StoreWithFullDisk(store, ADOPTION.nested_table),
            store.root,
            MAY,
            WARN_ONLY,
            [ADOPTION],
        )
    assert store.exists(ADOPTION.flat_table)
    run_tech_report(two_crawls, store, store.root, MAY, WARN_ONLY, [ADOPTION])

    expected_technologies = ["ALL"] * 6 + ["Loom"] * 6
    for table in (CUBE, ADOPTION.flat_table, ADOPTION.nested_table):
        assert (
            collect_sorted_values(store.read(table), "technology")
            == expected_technologies
        )
    document_files = Path(store.root, "documents/current/adoption").rglob("part-*")
    assert (
        sorted(
            json.loads(line)["technology"]
            for file in document_files
            for line in file.read_text().splitlines()
        )
        == expected_technologies
    )


def test_crawl_month_rerun_recovers_from_write_failure_and_preserves_other_months(
    two_crawls, store
):
    crawl_month.run_crawl_month(two_crawls, store, store.root, APRIL, WARN_ONLY)
    with pytest.raises(OSError, match="No space"):
        crawl_month.run_crawl_month(
            two_crawls, StoreWithFullDisk(store, PAGES_FLAT), store.root, MAY, WARN_ONLY
        )
    crawl_month.run_crawl_month(two_crawls, store, store.root, MAY, WARN_ONLY)

    assert Counter(collect_sorted_values(store.read(PAGES), "date")) == {
        APRIL: 11,
        MAY: 11,
    }
    for snapshot_table in (PAGES_FLAT, SAMPLES[PAGES]):
        assert Counter(collect_sorted_values(store.read(snapshot_table), "date")) == {
            MAY: 11
        }
    for month in ("2025_04_01", "2025_05_01"):
        elements = json.loads(
            Path(store.root, "reports", month, "htmlElementPopularity.json").read_text()
        )
        assert [(row["element"], row["pages"], "date" in row) for row in elements] == [
            ("div", 11, False),
            ("nav", 10, False),
        ]
    part_files = sorted(Path(store.root, "public_hash_list.csv").glob("part-*"))
    hash_rows = [
        row
        for file in part_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [(row["body_hash"], row["num_origins"]) for row in hash_rows] == [
        ("b", "120"),
        ("a", "100"),
    ]
