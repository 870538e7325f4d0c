"""End-to-end CLI tests: loading a staged crawl, exporting reports and backfilling from the exports."""

import json

import pyarrow.parquet as pq

from crawlgauge.cli import main
from crawlgauge.crawl.tables import PAGES, REQUESTS
from crawlgauge.queries import QUERIES
from crawlgauge.sources.schemas import STAGED_PAGES, STAGED_REQUESTS
from crawlgauge.sources.store import Store
from crawlgauge.streaming.live import CRAWL_PROGRESS
from crawlgauge.technologies.periods import read_periods
from tests.builders import (
    CATALOG,
    CATEGORIES,
    make_df,
    page,
    make_report_file,
    make_request,
    tech,
    visit,
    write_tables,
)
from tests.comparison import collect_sorted_values


def test_list_commands_require_no_input_data(capsys, tmp_path):
    declarations = tmp_path / "reports.json"
    declarations.write_text(
        json.dumps(
            {"reports": [{"metric": "ranks", "kind": "histogram", "bin": "rank"}]}
        )
    )
    assert main(["list-reports", "--declarations", str(declarations)]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 111 + 1 + 8
    assert main(["list-queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_reports_are_built_from_published_crawl(spark, tmp_path):
    pages = [
        page("a", technologies=[tech("Loom", ["CMS"])]),
        page("a", client="desktop"),
        page("b", rank=5000),
    ]
    rows = {"staged_pages": pages, "field_devices": [visit("a"), visit("b")]}
    staging_dir = write_tables(
        tmp_path, {**rows, "tech_catalog": CATALOG, "tech_categories": CATEGORIES}
    )
    store_args = ["--store", f"{tmp_path}/store"]
    export_dir = tmp_path / "exports"
    common_args = [
        "--input",
        staging_dir,
        *store_args,
        "--exports",
        str(export_dir),
        "--month",
        "2025-05-01",
    ]

    assert (
        main(
            [
                "crawl-month",
                *common_args,
                "--max-rank",
                "1000",
                "--min-pages-per-client",
                "1",
            ]
        )
        == 0
    )
    assert main(["crawl-month", *common_args, "--min-pages-per-client", "1"]) == 1
    latest_args = [
        "SELECT page FROM latest_pages",
        "--today",
        "2025-05-20",
        "--output",
        str(tmp_path / "newest"),
    ]
    assert main(["latest", *store_args, *latest_args]) == 0
    assert len(pq.read_table(tmp_path / "newest")) == 2
    assert main(["metric-reports", *common_args, "--metrics", "numUrls", "reqCss"]) == 0
    assert [
        row["urls"]
        for row in json.loads((export_dir / "reports/numUrls.json").read_text())
    ] == [1, 1]

    assert main(["tech-report", *common_args]) == 1
    assert main(["tech-report", *common_args, "--warn-only"]) == 0
    geos = "".join(
        file.read_text()
        for file in (export_dir / "documents/current/geos").glob("part-*")
    )
    assert json.loads(geos) == {"geo": "ALL", "mobile_origins": 1}

    assert (
        main(
            [
                "site-history",
                "--input",
                staging_dir,
                *store_args,
                "--month",
                "2025-05-01",
            ]
        )
        == 0
    )
    assert collect_sorted_values(
        read_periods(Store(spark, store_args[1])), "technology", "crawls"
    ) == [("Loom", 1)]

    backfill_args = ["--files", str(export_dir), "--store", f"{tmp_path}/restored"]
    assert main(["backfill-histograms", *backfill_args]) == 0
    assert main(["verify-backfill", *backfill_args]) == 1
    assert main(["backfill-timeseries", *backfill_args]) == 0
    assert main(["verify-backfill", *backfill_args]) == 0


def test_later_dates_and_custom_lenses_are_opt_in_for_backfill_verify_and_publish(
    spark, tmp_path, caplog
):
    paths = ("2026_08_01/ol.json", "secure/2019_01_01/ol.json")
    entry = {"client": "mobile", "volume": 1.5, "bin": 1.0, "pdf": 1.0, "cdf": 1.0}
    staging_dir = write_tables(
        tmp_path, {"report_files": [make_report_file(path, [entry]) for path in paths]}
    )
    (tmp_path / "lenses.json").write_text(json.dumps({"lenses": {"secure": "true"}}))
    common_args = ["--input", staging_dir, "--store", str(tmp_path / "store")]
    until_args = ["--until", "2026-08-01"]
    lens_args = ["--declarations", str(tmp_path / "lenses.json")]

    assert main(["verify-backfill", *common_args]) == 0
    assert "Ignoring 2 files" in caplog.text
    assert (
        main(["verify-backfill", *common_args, *until_args])
        == main(["verify-backfill", *common_args, *lens_args])
        == 1
    )
    assert main(["backfill-histograms", *common_args, *until_args, *lens_args]) == 0
    assert main(["verify-backfill", *common_args, *until_args, *lens_args]) == 0

    publish_args = [
        *common_args,
        *lens_args,
        "--exports",
        str(tmp_path / "site"),
        "--from-staging",
        "--metrics",
        "ol",
    ]
    assert main(["publish-history", *publish_args, *until_args]) == 0
    assert (
        main(
            [
                "fill-gaps",
                *publish_args,
                "--since",
                "2019-01-01",
                "--month",
                "2019-02-01",
            ]
        )
        == 0
    )
    assert [
        json.loads((tmp_path / "site/reports" / path).read_text()) for path in paths
    ] == [[entry]] * 2


def test_republishes_staged_data_and_appends_to_timeseries(spark, tmp_path):
    (old_file := tmp_path / "old/reports/numUrls.json").parent.mkdir(parents=True)
    old_file.write_text(
        json.dumps([{"date": "2019_01_01", "client": "mobile", "urls": 7}])
    )
    staging_dir = write_tables(tmp_path, {"staged_pages": [page("a")]})
    export_dir = tmp_path / "site"
    common_args = [
        "--input",
        staging_dir,
        "--store",
        str(tmp_path / "store"),
        "--exports",
        str(export_dir),
    ]

    assert main(["republish", *common_args, "--metrics", "reqCss"]) == 0
    assert len(list(export_dir.glob("reports/**/2025_05_01/reqCss.json"))) == 8
    timeseries_args = [
        "--files",
        str(tmp_path / "old"),
        "--from-staging",
        "--metrics",
        "numUrls",
        "--month",
        "2025-05-01",
    ]
    assert main(["publish-timeseries", *common_args, *timeseries_args]) == 0
    assert [
        row["urls"]
        for row in json.loads((export_dir / "reports/numUrls.json").read_text())
    ] == [7, 1]


def test_search_bodies_matches_configured_patterns(spark, store, tmp_path):
    store.replace(
        REQUESTS,
        make_df(
            spark,
            STAGED_REQUESTS,
            [make_request("a", "x", type="css", response_body="@import @import")],
        ),
    )
    (tmp_path / "searches.json").write_text(
        json.dumps([{"name": "imports", "pattern": "@import", "type": "css"}])
    )
    search_args = [
        "--searches",
        str(tmp_path / "searches.json"),
        "--output",
        str(tmp_path / "found"),
    ]
    assert (
        main(
            [
                "search-bodies",
                "--store",
                store.root,
                "--month",
                "2025-05-01",
                *search_args,
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "found")["matches"].to_pylist() == [2]


def test_published_month_is_repaired_from_catalog(spark, store, tmp_path):
    store.replace(
        PAGES,
        make_df(
            spark, STAGED_PAGES, [page("a", technologies=[tech("Quill", ["Servers"])])]
        ),
    )
    staging_dir = write_tables(tmp_path, {"tech_catalog": CATALOG})
    assert (
        main(
            [
                "repair",
                "--input",
                staging_dir,
                "--store",
                store.root,
                "--month",
                "2025-05-01",
            ]
        )
        == 0
    )
    assert collect_sorted_values(store.read(PAGES), "technologies") == [
        [tech("Quill", ["CMS"])]
    ]


def test_stream_processes_available_data_and_stops(spark, store, tmp_path):
    input_dir = str(tmp_path / "arrivals")
    make_df(spark, STAGED_PAGES, [page("a"), page("b")]).write.parquet(input_dir)
    assert (
        main(["stream", "progress", "--arrivals", input_dir, "--store", store.root])
        == 0
    )
    assert collect_sorted_values(store.read(CRAWL_PROGRESS), "tests") == [2]


def test_query_result_is_saved_as_parquet(spark, sample_data, tmp_path):
    input_dir = str(sample_data / "sf0.001")
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "check_pages_per_client",
                "--input",
                input_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert pq.read_table(output_dir).column_names == [
        "date",
        "client",
        "cnt_pages",
        "failed",
    ]
