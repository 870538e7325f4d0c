"""Scalability tests: column pruning, parsing JSON once per row, and no row explosion on skewed keys."""

import random
import re
from bisect import bisect_left, bisect_right

import pytest

from crawlgauge.crawl.churn import technology_churn
from crawlgauge.crawl.features import feature_usage
from crawlgauge.crawl.hashes import public_hash_list
from crawlgauge.functions.lenses import LENSES
from crawlgauge.insights.bodies import search_bodies
from crawlgauge.insights.hosts import third_party_hosts
from crawlgauge.insights.standing import compute_peer_percentiles
from crawlgauge.insights.weight import weight_regressions
from crawlgauge.metrics import builtin
from crawlgauge.metrics.compute import measure
from crawlgauge.metrics.observations import PAGES
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import (
    FIELD_HISTOGRAMS,
    STAGED_PAGES,
    STAGED_REQUESTS,
    TECH_CATALOG,
)
from crawlgauge.sources.scratch import Scratch
from crawlgauge.technologies import trends
from crawlgauge.technologies.cube import Measure, build_cube_from_inputs
from tests.builders import (
    CATALOG,
    MAY,
    histogram,
    page,
    make_request,
    tech,
    url_of,
    visit,
)
from tests.comparison import collect_sorted_values


def summarise_reports(reports, inputs):
    return reports[0].summarise(reports, measure(reports, LENSES, inputs, [MAY]))


def pages(inputs):
    return inputs.read(STAGED_PAGES, [MAY])


# Job name -> (DataFrame builder, JSON columns the job is expected to parse).
JOBS = {
    "page_measures": (
        lambda inputs: measure(
            [r for r in builtin.REPORTS if r.source == PAGES], LENSES, inputs, [MAY]
        ).rows,
        ["lighthouse", "other", "payload", "summary"],
    ),
    "histograms": (
        lambda inputs: summarise_reports(builtin.LOAD_TIMING_HISTOGRAMS, inputs),
        ["payload", "summary"],
    ),
    "percentiles": (
        lambda inputs: summarise_reports(builtin.ACCESSIBILITY_SCORE_SERIES, inputs),
        ["lighthouse"],
    ),
    "request_shares": (
        lambda inputs: summarise_reports(builtin.HTTP3_SUPPORT_SERIES, inputs),
        ["summary"],
    ),
    "field_shares": (
        lambda inputs: summarise_reports(builtin.FIELD_THRESHOLD_SERIES, inputs),
        [],
    ),
    "hash_list": (
        lambda inputs: public_hash_list(inputs.read(STAGED_REQUESTS, [MAY])),
        ["payload", "summary"],
    ),
    "hosts": (
        lambda inputs: third_party_hosts(inputs.read(STAGED_REQUESTS, [MAY])),
        ["payload"],
    ),
    "regressions": (lambda inputs: weight_regressions(pages(inputs)), ["summary"]),
    "features": (lambda inputs: feature_usage(pages(inputs)), []),
    "churn": (
        lambda inputs: technology_churn(
            pages(inputs), inputs.read(TECH_CATALOG), [MAY]
        ),
        [],
    ),
    "pairs": (
        lambda inputs: trends.technology_pairs(
            pages(inputs), inputs.read(TECH_CATALOG)
        ),
        [],
    ),
    "cube": (
        lambda inputs: build_cube_from_inputs(
            inputs, [MAY], Measure.LAB_SCORES, Scratch(inputs.spark)
        ),
        ["lighthouse"],
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_prunes_columns_and_parses_json_once(stage, capsys, name):
    job, json_columns = JOBS[name]
    job(stage()).explain("formatted")
    plan = capsys.readouterr().out
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    large_column_pattern = r"lighthouse|other|payload|summary|wpt_bodies|response_body"
    assert (
        sorted(re.findall(rf"\b({large_column_pattern}):", read_schemas))
        == json_columns
    )
    assert len(re.findall(r"AS \w+_parsed_unchecked", plan)) == len(json_columns)
    assert "EqualTo(date,2025-05-01)" in plan
    assert not re.search(
        "Python|InPandas|CartesianProduct|NestedLoop|Coalesce|ShuffledHashJoin", plan
    )


COPIES = 40_000


@pytest.fixture
def one_hot_site(stage):
    """Stage skewed inputs where a naive join on one site's duplicates would produce over a billion rows."""
    field_metrics = {"lcp": (0.8, 0.1, 0.1), "onload": histogram((0, 100, 0.5))}
    hot_page = page("hot", summary={"bytesTotal": 9}, technologies=[tech("Loom")])
    return stage(
        staged_pages=[hot_page] * COPIES
        + [page(site, summary={"bytesTotal": 1}) for site in "ab"],
        staged_requests=[make_request("hot", "x", payload={"_cpu.EvaluateScript": 20})]
        * COPIES,
        field_devices=[visit("hot", **field_metrics)] * COPIES
        + [visit("a"), visit("b")],
        field_histograms=[visit("hot", **field_metrics)] * COPIES,
        tech_catalog=CATALOG,
    )


def test_metrics_count_duplicate_pages_without_join_explosion(one_hot_site):
    def collect_volumes(reports):
        return collect_sorted_values(
            summarise_reports(reports, one_hot_site).where("lens = 'all'"), "volume"
        )

    assert collect_volumes(builtin.SCRIPT_EVAL_HISTOGRAMS) == [COPIES**2]
    assert collect_volumes(builtin.FIELD_TIMING_HISTOGRAMS) == [COPIES**2 / 2]


def test_hot_origin_triggers_aqe_skew_join(spark, one_hot_site, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    histograms_dir = str(tmp_path / "in_four_files")
    one_hot_site.read(FIELD_HISTOGRAMS, [MAY]).repartition(4).write.parquet(
        histograms_dir
    )
    locations = {
        FIELD_HISTOGRAMS.name: histograms_dir,
        STAGED_PAGES.name: one_hot_site.path(STAGED_PAGES),
    }

    summary_df = summarise_reports(
        builtin.FIELD_TIMING_HISTOGRAMS,
        Inputs(session, histograms_dir, locations=locations),
    )
    summary_df.collect()
    summary_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_cube_counts_duplicate_site_rows_without_join_explosion(spark, one_hot_site):
    cube_df = build_cube_from_inputs(
        one_hot_site, [MAY], Measure.VITALS | Measure.PAGE_WEIGHT, Scratch(spark)
    )
    assert collect_sorted_values(
        cube_df.where("rank = 'ALL'"),
        "technology",
        "origins",
        "good_lcp",
        "median_bytes_total",
    ) == [
        ("ALL", 3, COPIES, 9),
        ("Loom", 1, COPIES, 9),
    ]


def test_large_cell_medians_meet_rank_error_bound_with_single_join(
    spark, stage, capsys
):
    rng = random.Random(1)
    sites = [
        (
            f"site{n}",
            rng.choice([1000, 50_000, None]),
            round(rng.lognormvariate(14, 2)),
            1 + 2000 * (n % 9000 == 0),
        )
        for n in range(30_000)
    ]
    inputs = stage(
        staged_pages=[
            page(site, summary={"bytesTotal": size}) for site, _, size, _ in sites
        ],
        field_devices=[
            visit(site, rank=rank)
            for site, rank, _, row_count in sites
            for _ in range(row_count)
        ],
    )
    cube_df = build_cube_from_inputs(
        inputs, [MAY], Measure.VITALS | Measure.PAGE_WEIGHT, Scratch(spark)
    )
    medians = dict(collect_sorted_values(cube_df, "rank", "median_bytes_total"))
    for rank_group, ranks in (
        ("Top 1k", {1000}),
        ("Top 1M", {1000, 50_000}),
        ("ALL", {1000, 50_000, None}),
    ):
        sizes = sorted(
            size
            for _, rank, size, row_count in sites
            if rank in ranks
            for _ in range(row_count)
        )
        lower_quantile, upper_quantile = (
            bisect_fn(sizes, medians[rank_group]) / len(sizes)
            for bisect_fn in (bisect_left, bisect_right)
        )
        assert (
            lower_quantile < upper_quantile
            and lower_quantile < 0.501
            and upper_quantile >= 0.499
        )

    cube_df.explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Join \[[^\]]*root_page", plan)) == 1
    assert set(
        re.findall(r"(\w+)#\d+ ASC NULLS FIRST, specifiedwindowframe", plan)
    ) == {"band"}


def test_origin_in_multiple_rank_bands_is_counted_once_per_rank_group(spark, stage):
    visits = [
        visit("a", rank=rank, lcp=(0.8, 0.1, 0.1))
        for rank in (10_000, 10_000, 1_000_000, None)
    ]
    report = {
        "categories": {"seo": {"auditRefs": [{"id": "title"}]}},
        "audits": {"title": {"score": 1}},
    }
    inputs = stage(staged_pages=[page("a", lighthouse=report)], field_devices=visits)
    expected_counts = {"Top 10k": 2, "Top 100k": 2, "Top 1M": 3, "Top 10M": 3, "ALL": 4}
    cube_df = build_cube_from_inputs(inputs, [MAY], Measure.ALL, Scratch(spark))
    assert collect_sorted_values(
        cube_df, "rank", "origins", "audits.pass_origins", "good_lcp"
    ) == sorted(
        (rank, 1, [1], row_count) for rank, row_count in expected_counts.items()
    )


class SpyScratchDir(Scratch):
    """Records each DataFrame passed to `keep`, keyed by purpose."""

    def __init__(self, spark):
        super().__init__(spark)
        self.given = {}

    def keep(self, df, purpose):
        self.given[purpose] = df
        return super().keep(df, purpose)


def test_cube_materializes_pages_without_shuffle(spark, stage, capsys):
    report = {
        "categories": {"seo": {"auditRefs": [{"id": "title"}]}},
        "audits": {"title": {"score": 1}},
    }
    loom_page = page(
        "a",
        lighthouse=report,
        summary={"bytesTotal": 5},
        technologies=[tech("Loom"), tech(None), None],
    )
    inputs = stage(
        staged_pages=[loom_page, loom_page, page("b"), page("c", root_page=None)],
        field_devices=[
            visit("a"),
            visit("a"),
            visit("b", rank=None),
            visit("c", origin=None),
        ],
        tech_catalog=CATALOG,
    )
    cube_df = build_cube_from_inputs(
        inputs, [MAY], Measure.ALL, scratch := SpyScratchDir(spark)
    ).where("rank = 'ALL'")
    assert collect_sorted_values(
        cube_df, "technology", "origins", "median_bytes_total", "audits.pass_origins"
    ) == [
        ("ALL", 2, 5, [1]),
        ("Loom", 1, 5, [1]),
    ]
    scratch.given["pages"].explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(("splits", "files"), [(3, 3), (64, 16), (320, 20)])
def test_compaction_without_shuffle_limits_file_count_and_preserves_parallelism(
    spark, splits, files
):
    compacted_df = Scratch(spark).keep_compact(
        spark.range(1000, numPartitions=splits), "numbers", shuffle=False
    )
    assert len(compacted_df.inputFiles()) == files
    assert collect_sorted_values(compacted_df, "id") == list(range(1000))


def test_cube_partitions_by_technology_and_aggregates_by_version(spark, stage, capsys):
    def make_loom_page(site, size, *versions):
        return page(
            site,
            summary={"bytesTotal": size},
            technologies=[tech("Loom", None, *versions)],
        )

    inputs = stage(
        staged_pages=[
            make_loom_page("a", 2, "1", "1"),
            make_loom_page("a", 8, "2", None),
            make_loom_page("b", None, "2", ""),
        ],
        field_devices=[visit("a"), visit("a"), visit("b", rank=None)],
        tech_catalog=CATALOG,
    )
    cube_df = build_cube_from_inputs(inputs, [MAY], Measure.PAGE_WEIGHT, Scratch(spark))
    loom_df = cube_df.where("rank = 'ALL' AND technology = 'Loom'")
    assert collect_sorted_values(
        loom_df, "version", "origins", "median_bytes_total"
    ) == [("1", 1, 2), ("2", 2, 8), ("ALL", 2, 5)]
    cube_df.explain()
    (partition_keys,) = re.findall(
        r"hashpartitioning\((date#\d+, geo#[^)]*)\)", capsys.readouterr().out
    )
    assert re.findall(r"(\w+)#", partition_keys) == [
        "date",
        "geo",
        "client",
        "technology",
    ]


def test_peer_percentiles_deduplicate_pages(spark, one_hot_site):
    percentiles_df = compute_peer_percentiles(
        pages(one_hot_site), Scratch(spark)
    ).where("lens = 'top1k'")
    assert collect_sorted_values(
        percentiles_df, "page", "peers", "smaller", "percentile"
    ) == [
        (url_of("a"), 3, 0, 0),
        (url_of("b"), 3, 0, 0),
        (url_of("hot"), 3, 2, 200 / 3),
    ]


def test_body_search_counts_millions_of_matches_without_materializing_them(spark):
    metadata_exprs = (
        "DATE'2025-05-01' AS date",
        *(f"'x' AS {name}" for name in ("client", "root_page", "url", "type")),
    )
    requests_df = spark.range(1).selectExpr(
        *metadata_exprs, "repeat('é', int(30000000 + id)) AS response_body"
    )
    assert collect_sorted_values(search_bodies(requests_df), "search", "matches") == [
        ("non_ascii", 30_000_000)
    ]
