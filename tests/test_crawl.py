"""Tests for loading, repairing and copying crawl tables."""

import json
import random
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crawlgauge.crawl import load, queries
from crawlgauge.crawl.catalog import open_catalog
from crawlgauge.crawl.latest import LatestViews, publish_latest_views
from crawlgauge.crawl.repair import repair_pages, repair_stored_pages
from crawlgauge.crawl.tables import CSS, PAGES, REQUESTS, STAGED
from crawlgauge.functions.dates import EVERY_MONTH
from crawlgauge.operators.ranges import row_size_sql
from crawlgauge.quality.gate import WARN_ONLY, CheckFailed, Gate
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import STAGED_PAGES, TECH_CATALOG
from crawlgauge.sources.store import MixedRanks, Store
from tests.builders import (
    APRIL,
    CATALOG,
    CATEGORIES,
    JUNE,
    MAY,
    make_arrow_table,
    make_df,
    page,
    make_request,
    tech,
    url_of,
)
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values


def list_parquet_files(store, table):
    return sorted(Path(store.path(table)).rglob("*.parquet"))


@pytest.mark.parametrize(
    ("pages", "failure"),
    [
        ([page("a")], "pages_per_client.*desktop"),
        ([page("a", APRIL), page("a", APRIL, client="desktop")], "pages_per_client"),
        (
            [page("a"), page("a", client="desktop", technologies=[tech("Lo0m")])],
            "corrupted_technologies",
        ),
    ],
    ids=["client_missing", "month_missing", "garbled_detection"],
)
def test_enforced_check_aborts_load_before_writing(stage, store, pages, failure):
    inputs = stage(staged_pages=pages, tech_catalog=CATALOG, tech_categories=CATEGORIES)
    with pytest.raises(CheckFailed, match=failure):
        load.load_pages(
            inputs, store, [MAY], Gate(min_pages_per_client=1, max_corrupted_pages=0)
        )
    assert not store.exists(PAGES)


def test_warn_only_check_logs_and_continues(stage, store, caplog):
    load.load_pages(stage(staged_pages=[page("a")]), store, [MAY], WARN_ONLY)
    assert "pages_per_client" in caplog.text
    assert store.read(PAGES).count() == 1


def test_reload_overwrites_only_target_month(stage, store):
    load.load_requests(
        stage(
            staged_requests=[make_request("a", "old", APRIL), make_request("a", "old")]
        ),
        store,
        EVERY_MONTH,
    )
    corrected_inputs = stage(
        staged_requests=[
            make_request("a", "new", APRIL),
            make_request("a", "new"),
            make_request("a", "new"),
        ]
    )
    load.load_requests(corrected_inputs, store, [MAY])
    assert collect_sorted_values(store.read(REQUESTS), "date", "url") == [
        (APRIL, "old"),
        (MAY, "new"),
        (MAY, "new"),
    ]


def test_stylesheet_reload_preserves_other_client_partition(stage, store):
    def stage_stylesheets(url):
        return stage(
            staged_css=[page("a", url=url), page("a", client="desktop", url=url)]
        )

    load.load_stylesheets(stage_stylesheets("old"), store, [MAY])
    load.load_stylesheets(stage_stylesheets("new"), store, [MAY], clients=["mobile"])
    assert collect_sorted_values(store.read(CSS), "client", "url") == [
        ("desktop", "old"),
        ("mobile", "new"),
    ]


def test_published_pages_are_sorted_and_keep_schema_metadata(spark, store, sample_data):
    load.load_pages(
        Inputs(spark, str(sample_data / "sf0.01")), store, [JUNE], WARN_ONLY
    )
    for file in list_parquet_files(store, PAGES):
        rows = pq.ParquetFile(file).read(columns=PAGES.order_by).to_pylist()
        keys = [
            (row["client"], row["is_root_page"], row["rank"] or 0, row["page"])
            for row in rows
        ]
        assert keys == sorted(keys)
        assert (
            spark.read.parquet(str(file)).schema.fields
            == STAGED_PAGES.schema.fields[1:]
        )


def test_repair_updates_only_corrupt_rows(spark, store):
    # Synthetic detections that mimic the corrupt output of a faulty detector.
    before_and_after = [
        (
            [tech("Quill", ["Servers"], "2"), tech("Qu1ll"), None],
            [tech("Quill", ["CMS"], "2")],
        ),
        ([tech("quill", ["CMS"])], None),
        ([tech("Loom", ["CMS", None]), tech(None, ["Nowhere"]), tech("Relay", [])],)
        * 2,
        ([], []),
    ]

    def make_pages(pair_index):
        rows = [
            page("a", wptid=str(n), technologies=pair[pair_index])
            for n, pair in enumerate(before_and_after)
        ]
        return [*rows, rows[0], page("sound", APRIL, summary={"bytesTotal": 1})]

    catalog_df = make_df(spark, TECH_CATALOG, CATALOG * 2)
    store.replace(PAGES, make_df(spark, STAGED_PAGES, make_pages(0)))
    april_file = list_parquet_files(store, PAGES)[0]

    changes_df = repair_stored_pages(store, catalog_df, EVERY_MONTH)
    assert collect_sorted_values(changes_df, "wptid", "dropped_entries") == [
        ("0", 2),
        ("0", 2),
        ("1", 1),
    ]
    assert_same_rows(
        collect_rows(store.read(PAGES)),
        make_arrow_table(STAGED_PAGES, make_pages(1)).to_pylist(),
    )
    assert april_file.exists()
    assert repair_stored_pages(store, catalog_df, EVERY_MONTH).isEmpty()


def test_repair_avoids_shuffle_when_all_rows_are_corrupt(stage, capsys):
    pages = [
        page("a", technologies=[tech(f"Unknown{n}"), tech("Bare", ["CMS"])])
        for n in range(50)
    ]
    inputs = stage(staged_pages=pages, tech_catalog=CATALOG)
    repaired_df = repair_pages(
        inputs.read(STAGED_PAGES, [MAY]), inputs.read(TECH_CATALOG)
    )
    repaired_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert [row["technologies"] for row in collect_rows(repaired_df)] == [
        [tech("Bare")]
    ] * 50


@pytest.mark.parametrize("table", [PAGES, REQUESTS], ids=["pages", "requests"])
def test_files_within_month_have_non_overlapping_key_ranges(
    spark, sample_data, tmp_path, table
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    staged_df = Inputs(session, str(sample_data / "sf0.01")).read(STAGED[table], [JUNE])
    store = Store(session, str(tmp_path))
    store.replace(
        replace(table, file_bytes=300_000), staged_df.repartition(20), date=[JUNE]
    )

    def read_sort_keys(file):
        rows = pq.ParquetFile(file).read(columns=table.order_by).to_pylist()
        return [
            [(row[name] is not None, row[name]) for name in table.order_by]
            for row in rows
        ]

    keys_per_file = [read_sort_keys(file) for file in list_parquet_files(store, table)]
    all_keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) > 4
    assert all_keys == sorted(all_keys) and len(all_keys) == staged_df.count()


@pytest.mark.parametrize(("shuffle_partitions", "files"), [(1, 3), (500, 3), (4, 200)])
def test_files_are_near_target_size_despite_row_size_skew(
    spark, tmp_path, shuffle_partitions, files
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    rng, target_bytes = random.Random(1), 500_000

    def make_random_body(size):
        return rng.randbytes(size // 2).hex()

    # 5% of the rows, adjacent in sort order, hold most of the bytes. Random hex digits resist compression.
    requests = [
        make_request(
            f"site{n}",
            "x",
            month,
            type=resource_type,
            index=n,
            response_body=make_random_body(size),
        )
        for month, scale in ((MAY, 1), (JUNE, 3))
        for resource_type, size, count in (("html", 20_000, 100), ("image", 800, 2000))
        for n in range(scale * count)
    ]
    store = Store(session, str(tmp_path))
    table = replace(REQUESTS, file_bytes=target_bytes)
    (staging_dir := tmp_path / "staged_requests.parquet").mkdir()
    for file_index in range(files):
        pq.write_table(
            make_arrow_table(REQUESTS, requests[file_index::files]),
            staging_dir / f"{file_index}.parquet",
        )
    staged_df = Inputs(session, str(tmp_path)).read(STAGED[REQUESTS], [MAY, JUNE])
    assert ("response_body" in row_size_sql(staged_df, table.alike_by)) == (files < 100)
    store.replace(table, staged_df, date=[MAY, JUNE])
    sizes = [Path(file).stat().st_size for file in list_parquet_files(store, table)]
    assert 0.6 * target_bytes < min(sizes) and max(sizes) < 1.3 * target_bytes
    assert store.read(table).count() == len(requests)


def test_rank_limited_load_cannot_overwrite_full_month(stage, store):
    inputs = stage(
        staged_requests=[make_request("a", "x"), make_request("b", "x", rank=5000)]
    )
    load.load_requests(inputs, store, [MAY])
    inputs.max_rank = 1000
    with pytest.raises(MixedRanks, match="holds all ranks"):
        load.load_requests(inputs, store, [MAY])
    assert store.read(REQUESTS).count() == 2


def test_latest_views_return_most_recent_crawl_until_stale(spark, store):
    publish_latest_views(store)
    views = LatestViews(spark.newSession(), store.root)
    store.replace(
        PAGES,
        make_df(
            spark,
            STAGED_PAGES,
            [page("a", APRIL), page("b"), page("c", date(2025, 9, 1))],
        ),
    )
    for today, expected in ((date(2025, 7, 1), [MAY]), (date(2025, 7, 2), [])):
        assert (
            collect_sorted_values(views.read("latest_pages", today), "date") == expected
        )
        open_catalog(session := spark.newSession(), store.root, today)
        assert (
            collect_sorted_values(session.sql("SELECT * FROM latest_pages"), "date")
            == expected
        )
    store.clear(PAGES, date=[MAY])
    assert collect_sorted_values(views.read("latest_pages", JUNE), "date") == [APRIL]
    assert views.read("latest_requests").columns == REQUESTS.schema.names


def test_latest_view_resolves_date_without_spark_job(spark, store):
    publish_latest_views(store)
    store.replace(
        PAGES,
        make_df(spark, STAGED_PAGES, [page("a", APRIL), page("b"), page("c", JUNE)]),
    )
    store.clear(PAGES, date=[JUNE])
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "opening")
    try:
        view_df = LatestViews(spark, store.root).read("latest_pages", JUNE)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted_values(view_df, "page") == [url_of("b")]
    assert sc.statusTracker().getJobIdsForGroup("opening") == []


def test_latest_view_ignores_partitions_without_rows(spark, store):
    def read_latest_dates():
        return collect_sorted_values(
            LatestViews(spark, store.root).read("latest_css", JUNE), "date"
        )

    publish_latest_views(store)
    assert read_latest_dates() == []
    null_key_row = page("b", client=None, page=None)
    store.replace(
        CSS,
        make_df(
            spark,
            STAGED[CSS],
            [
                null_key_row,
                null_key_row,
                page("c", JUNE),
                page("c", JUNE, client="desktop"),
            ],
        ),
    )
    store.clear(CSS, date=[JUNE], client=["desktop"])
    assert read_latest_dates() == [JUNE]

    store.clear(CSS, date=[JUNE])
    partition_dir = Path(store.path(CSS), "date=2025-06-01/client=mobile")
    (partition_dir / "part-without-bytes.parquet").touch()
    for name in ("_note", ".draft", "part-9.parquet._COPYING_"):
        (partition_dir / name).write_text("Made up for the test: no Parquet.")
    assert read_latest_dates() == [MAY, MAY]

    pq.write_table(
        make_arrow_table(CSS, [page("d")]).drop_columns(["date", "client"]),
        partition_dir / "uploaded.parquet",
    )
    assert read_latest_dates() == [JUNE]
    store.clear(CSS, date=[MAY, JUNE])
    assert read_latest_dates() == []


def test_catalog_opened_on_empty_store_reflects_later_loads_and_deletes(spark, store):
    session = spark.newSession()
    today = session.sql("SELECT current_date()").first()[0]
    older, newer, future = (today + timedelta(days) for days in (-40, -10, 10))
    names = open_catalog(session, store.root)
    assert [session.table(name).schema.simpleString() for name in names] == [
        table.schema.simpleString() for table in STAGED for _ in ("table", "view")
    ]

    def read_catalog_pages():
        return [
            collect_sorted_values(session.sql(f"SELECT * FROM {name}"), "page")
            for name in ("latest_css", "crawl_css")
        ]

    assert read_catalog_pages() == [[], []]
    for site, day in (("a", older), ("b", newer), ("c", future), ("d", newer)):
        store.replace(CSS, make_df(spark, STAGED[CSS], [page(site, day)]), date=[day])
    assert read_catalog_pages() == [[url_of("d")], [*map(url_of, "acd")]]
    store.clear(CSS, date=[newer])
    assert read_catalog_pages() == [[url_of("a")], [*map(url_of, "ac")]]


def test_latest_view_prunes_old_partitions(spark, store):
    pages = [page("a", date(2024, 1, 1)), page("a", date(2024, 2, 1)), page("b")]
    store.replace(PAGES, make_df(spark, STAGED_PAGES, pages))
    (old_file,) = Path(store.path(PAGES), "date=2024-02-01").glob("part-*")
    old_file.write_text("Made up for the test: no Parquet.")
    open_catalog(session := spark.newSession(), store.root, JUNE)
    assert collect_sorted_values(session.table("latest_pages"), "page") == [url_of("b")]


def json_value(text):
    try:
        return json.dumps(json.loads(text or ""), sort_keys=True)
    except json.JSONDecodeError:
        return "null"


def compact_json_value(text):
    outside_strings = text.replace("\\\\", "").replace('\\"', "").split('"')[::2]
    assert not any(character.isspace() for character in "".join(outside_strings))
    return json.dumps(json.loads(text), sort_keys=True)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.flatten_pages_json, "staged_pages"),
        (queries.flatten_requests_json, "staged_requests"),
    ],
)
def test_flattened_tables_preserve_values_as_compact_json(
    spark, sample_data, query, table
):
    def normalize_row(row, normalize_json):
        json_fields = {
            name: normalize_json(row[name])
            for name in row.keys() & {"payload", "summary", "lighthouse", "metadata"}
        }
        if "custom_metrics" in row:
            custom_metrics = row["custom_metrics"] or dict.fromkeys(
                STAGED_PAGES.schema["custom_metrics"].dataType.names
            )
            json_fields["custom_metrics"] = {
                name: normalize_json(text) for name, text in custom_metrics.items()
            }
        return row | json_fields

    staged_rows = pq.read_table(sample_data / "sf0.01" / f"{table}.parquet").to_pylist()
    assert_same_rows(
        [
            normalize_row(row, compact_json_value)
            for row in collect_rows(query(spark, str(sample_data / "sf0.01")))
        ],
        [normalize_row(row, json_value) for row in staged_rows if row["date"] == JUNE],
    )
