"""Tests for the technology cube and the tables and documents derived from it."""

import json
import re
from collections import Counter
from pathlib import Path

import pytest

from crawlgauge.plans.tech_report import run_tech_report
from crawlgauge.quality.gate import WARN_ONLY, CheckFailed, Gate
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import STAGED_PAGES, TECH_CATALOG
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store
from crawlgauge.technologies import directories, reports
from crawlgauge.technologies.cube import CUBE, Measure, build_cube_from_inputs
from crawlgauge.technologies.segments import read_worldwide_visits
from tests.builders import (
    APRIL,
    CATALOG,
    CATEGORIES,
    MAY,
    page,
    tech,
    visit,
    write_tables,
)
from tests.comparison import collect_sorted_values

GOOD, POOR = (0.8, 0.1, 0.1), (0.1, 0.1, 0.8)
LOOM = {"date": "2025-05-01", "geo": "ALL", "rank": "ALL", "technology": "Loom"}


def make_audit_report(score, *passed_audits):
    seo_category = {
        "score": score,
        "auditRefs": [{"id": audit_id} for audit_id in passed_audits],
    }
    return {
        "categories": {"seo": seo_category},
        "audits": {audit_id: {"score": 1} for audit_id in passed_audits},
    }


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Return a store with April and May reports for two mobile sites using Loom, one of which also uses Quill."""
    loom = tech("Loom", ["CMS"], "5.3.1")
    quill = tech("Quill", ["CMS"])
    rows_by_table = {
        "staged_pages": [
            page("a", APRIL, technologies=[quill]),
            page(
                "a",
                summary={"bytesTotal": 100},
                lighthouse=make_audit_report(0.5, "x"),
                technologies=[loom],
            ),
            page(
                "a",
                summary={"bytesTotal": 201},
                lighthouse=make_audit_report(1, "x", "y"),
                technologies=[loom],
            ),
            page(
                "b",
                summary={"bytesTotal": 900},
                lighthouse=make_audit_report(1, "x"),
                technologies=[loom, quill],
            ),
            page("unvisited", technologies=[loom]),
        ],
        "field_devices": [
            visit("a", APRIL),
            visit("a", lcp=GOOD, cls=GOOD),
            visit("b", lcp=POOR, cls=GOOD),
        ],
        "tech_catalog": CATALOG,
        "tech_categories": CATEGORIES,
    }
    inputs = Inputs(
        spark, write_tables(tmp_path_factory.mktemp("inputs"), rows_by_table)
    )
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    run_tech_report(inputs, store, store.root, APRIL, WARN_ONLY, [reports.ADOPTION])
    run_tech_report(
        inputs,
        store,
        store.root,
        MAY,
        WARN_ONLY,
        [*reports.MONTHLY_REPORTS, reports.AUDITS],
    )
    return store


def documents(store, collection, **filters):
    files = Path(store.root, "documents", collection).rglob("part-*")
    all_documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    return [
        document for document in all_documents if filters.items() <= document.items()
    ]


def test_cube_cell_contains_all_measures(published):
    cell_df = published.read(CUBE, date=[MAY]).where(
        "rank = 'Top 1k' AND version = '5.3'"
    )
    measures = (
        "origins",
        "good_cwv",
        "eligible_cwv",
        "good_cwv_share",
        "median_score_seo",
        "median_bytes_total",
    )
    assert collect_sorted_values(cell_df, *measures) == [(2, 1, 2, 0.5, 0.75, 151)]
    assert collect_sorted_values(cell_df, "audits.id", "audits.pass_origins") == [
        (["x", "y"], [2, 1])
    ]


def test_client_without_origins_has_null_metrics_and_zero_counts(published):
    def read_current_field(collection, field):
        (document,) = documents(
            published, f"current/{collection}", **LOOM, version="ALL"
        )
        return document[field]

    assert read_current_field("adoption", "adoption") == {"desktop": 0, "mobile": 2}
    assert read_current_field("core_web_vitals", "vitals")[0] == {
        "name": "overall",
        "desktop": None,
        "mobile": {"good_number": 1, "tested": 2},
    }
    assert [
        (entry["name"], entry["mobile"])
        for entry in read_current_field("lighthouse", "lighthouse")
    ] == [
        *(
            (name, {"median_score": None})
            for name in ("accessibility", "best_practices", "performance")
        ),
        ("seo", {"median_score": 0.75}),
    ]
    assert read_current_field("audits", "audits")[0] == {
        "category": "seo",
        "id": "x",
        "mobile": {"pass_origins": 2},
        "desktop": {"pass_origins": 0},
    }


def test_legacy_documents_omit_version_and_use_legacy_field_name(published):
    expected_weights = [
        {"name": name, "mobile": {"median_bytes": median}, "desktop": None}
        for name, median in (("total", 151), ("js", None), ("images", None))
    ]
    assert documents(published, "legacy/page_weight", **LOOM) == [
        {**LOOM, "pageWeight": expected_weights}
    ]


def test_monthly_outputs_retain_history_and_directories_are_overwritten(published):
    assert set(
        collect_sorted_values(published.read(reports.ADOPTION.flat_table), "date")
    ) == {APRIL, MAY}
    assert {
        document["date"] for document in documents(published, "legacy/adoption")
    } == {str(APRIL), str(MAY)}
    assert documents(published, "current/geos") == [{"geo": "ALL", "mobile_origins": 2}]


def test_flat_directory_tables_contain_origin_counts(published):
    categories_df = published.read(directories.CATEGORIES.flat_table)
    assert collect_sorted_values(
        categories_df, "category", "desktop_origins", "mobile_origins", "technologies"
    ) == [
        ("ALL", 0, 2, None),
        ("CMS", 0, 2, "Loom, Quill"),
    ]
    technologies_df = published.read(directories.TECHNOLOGIES.flat_table)
    assert collect_sorted_values(
        technologies_df, "technology", "category", "mobile_origins"
    ) == [
        ("ALL", None, 2),
        ("Loom", "Blogs, CMS", 2),
        ("Quill", "CMS", 1),
    ]


@pytest.mark.parametrize(
    ("gate", "failure"),
    [
        (Gate(devices=1, ranks=1), "country_coverage"),
        (Gate(min_countries=0), "device_coverage"),
    ],
)
def test_incomplete_field_data_fails_quality_gate_before_any_write(
    stage, store, gate, failure
):
    with pytest.raises(CheckFailed, match=failure):
        run_tech_report(
            stage(staged_pages=[page("a")], field_devices=[visit("a")]),
            store,
            store.root,
            MAY,
            gate,
        )
    assert not Path(store.root).exists()


class SpyTableStore(Store):
    """Records the tables that require a shuffle on their `cluster_by` columns when written."""

    def __init__(self, store):
        super().__init__(store.spark, store.root)
        self.clustered = []

    def _writer(self, table, *args):
        if table.cluster_by:
            self.clustered.append(table.name)
        return super()._writer(table, *args)


def test_report_tables_share_one_shuffle_and_preserve_rows_and_clustering(stage, store):
    loom_page = page(
        "a",
        summary={"bytesTotal": 7},
        technologies=[tech("Loom", None, "1", None), tech(None)],
    )
    inputs = stage(
        staged_pages=[
            loom_page,
            loom_page,
            page("a", client="desktop"),
            page("b"),
            page("c", root_page=None),
        ],
        field_devices=[
            visit("a"),
            visit("a"),
            visit("a", device="desktop"),
            visit("b", rank=None),
        ],
        field_countries=[visit("a", country_code="xx"), visit("b", country_code=None)],
        tech_catalog=CATALOG,
    )
    report, store = reports.PAGE_WEIGHT, SpyTableStore(store)
    run_tech_report(inputs, store, store.root, MAY, WARN_ONLY, [report])
    assert store.clustered == []

    cube_df = store.read(CUBE)
    for table, expected_df in (
        (report.flat_table, cube_df),
        (report.nested_table, report.nested(cube_df)),
    ):
        actual_df = store.read(table)
        assert Counter(map(repr, actual_df.collect())) == Counter(
            map(repr, expected_df.select(actual_df.columns).collect())
        )
        rows_per_file = [
            store.spark.read.parquet(file).collect() for file in actual_df.inputFiles()
        ]
        cluster_keys_per_file = [
            [(row.rank, row.geo or "") for row in rows] for rows in rows_per_file
        ]
        assert all(keys == sorted(keys) for keys in cluster_keys_per_file)
        assert sum(len(set(keys)) for keys in cluster_keys_per_file) == 6 * 3


def test_clustered_cells_preserve_partitioning_when_nested_and_unpersist_on_exit(
    published,
):
    with reports.clustered_cells(
        published.read(CUBE), reports.MONTHLY_REPORTS
    ) as cells_df:
        partition_assignments = [
            set(df.selectExpr(*reports.ROW_KEY, "spark_partition_id()").collect())
            for df in (cells_df, reports.VITALS.nested(cells_df))
        ]
    assert (
        partition_assignments[0] == partition_assignments[1]
        and len({row[-1] for row in partition_assignments[0]}) > 1
    )
    assert not cells_df.storageLevel.useDisk


def test_counts_category_origins_without_shuffling_technologies_column(stage, capsys):
    quill_page = page("a", technologies=[tech("Quill", ["CMS", None])])
    inputs = stage(
        staged_pages=[
            *(quill_page, quill_page, quill_page | {"date": APRIL}),
            page(
                "a",
                technologies=[tech("Loom", ["Wrong"]), tech("Unknown", ["Servers"])],
            ),
            page("b", technologies=[None, tech(None, ["Nameless"]), tech("Bare")]),
            page("c"),
            page("d", root_page=None, technologies=[tech("Quill", ["CMS"])]),
            page("unvisited", technologies=[tech("Relay", ["Servers"])]),
        ],
        field_devices=[*map(visit, "aabc"), visit("a", APRIL), visit("d", origin=None)],
        tech_catalog=CATALOG,
    )
    origins_df = directories.count_category_origins(
        inputs.read(STAGED_PAGES, [APRIL, MAY]),
        read_worldwide_visits(inputs, [APRIL, MAY]),
        inputs.read(TECH_CATALOG),
    )
    counts_by_category = {
        row.category: row.origins.mobile for row in origins_df.collect()
    }
    assert counts_by_category == {None: 3, "Blogs": 1, "CMS": 1, "Nameless": 1}
    origins_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "technologies#" in columns for columns in shuffle_inputs
    )


def test_median_is_exact_for_cell_with_30k_origins(spark, stage):
    pages = [
        page(f"site{n}", summary={"bytesTotal": n * 7 % 30_000}) for n in range(30_000)
    ]
    visits = [visit(f"site{n}") for n in range(30_000)] + [visit("site0")] * 1000
    cube_df = build_cube_from_inputs(
        stage(staged_pages=pages, field_devices=visits),
        [MAY],
        Measure.PAGE_WEIGHT,
        Scratch(spark),
    )
    assert collect_sorted_values(
        cube_df.where("rank = 'ALL'"), "origins", "median_bytes_total"
    ) == [(30_000, 14_499)]


def test_counts_audits_spanning_multiple_bitmask_words(spark, stage):
    audit_ids = [f"audit{n:03}" for n in range(600)]
    pages = [
        page("a", lighthouse=make_audit_report(1, *audit_ids)),
        page("b", lighthouse=make_audit_report(1, *audit_ids[::7])),
    ]
    inputs = stage(staged_pages=pages, field_devices=[visit("a"), visit("b")])
    cell_df = build_cube_from_inputs(
        inputs, [MAY], Measure.AUDITS, Scratch(spark)
    ).where("rank = 'ALL'")
    expected_counts = [1 if n % 7 else 2 for n in range(600)]
    assert collect_sorted_values(cell_df, "audits.id", "audits.pass_origins") == [
        (audit_ids, expected_counts)
    ]
