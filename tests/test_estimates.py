"""Tests that sketches and approximate percentiles stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right

import pytest

from crawlgauge.functions.dates import EVERY_MONTH
from crawlgauge.insights import weight
from crawlgauge.insights.duckdb_sql import QUARTERLY_WEIGHTS
from crawlgauge.insights.queries import quarterly_weight_percentiles
from crawlgauge.metrics.compute import compute_reports
from crawlgauge.metrics.registry import Registry
from crawlgauge.metrics.reports import CUTS_OF_1001, PERCENTILES, TIMESERIES
from crawlgauge.metrics.tables import read_reports
from crawlgauge.sources.schemas import STAGED_PAGES, TECH_CATALOG
from crawlgauge.technologies import reach
from crawlgauge.technologies.duckdb_sql import EXACT_TECHNOLOGY_REACH
from crawlgauge.technologies.queries import approx_technology_reach
from tests.builders import APRIL, CATALOG, JUNE, MAY, make_df, page, tech
from tests.comparison import query_duckdb, collect_rows, collect_sorted_values


def assert_rank_within_error(value, sorted_values, quantile, error):
    assert bisect_left(sorted_values, value) <= (quantile + error) * len(sorted_values)
    assert bisect_right(sorted_values, value) >= (quantile - error) * len(sorted_values)


def test_approx_reach_is_within_tolerance_on_sample_crawl(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    exact = {
        (row["technology"], row["period"]): row["sites"]
        for row in query_duckdb(EXACT_TECHNOLOGY_REACH, data_dir)
    }
    estimates = collect_sorted_values(
        approx_technology_reach(spark, data_dir), "technology", "period", "sites"
    )
    assert {
        (name, period): sites for name, period, sites in estimates
    } == pytest.approx(exact, rel=0.03)


def test_estimates_reach_for_selected_months_from_stored_sketches(spark, stage, store):
    site_offsets = {APRIL: 0, MAY: 10_000, JUNE: 15_000}
    detections = [tech("Loom"), tech("Loom"), tech("Unlisted"), None]
    pages = [
        page(f"site{site_id}", month, technologies=detections)
        for month, offset in site_offsets.items()
        for site_id in range(offset, offset + 20_000)
    ]
    staged_df = stage(staged_pages=pages).read(STAGED_PAGES, EVERY_MONTH)
    reach.store_reach_sketches(
        staged_df, make_df(spark, TECH_CATALOG, CATALOG), store, EVERY_MONTH
    )
    estimates = dict(
        collect_sorted_values(
            reach.estimate_technology_reach(store, [APRIL, MAY]), "period", "sites"
        )
    )
    assert estimates == pytest.approx(
        {"2025-04-01": 20_000, "2025-05-01": 20_000, "ALL": 30_000}, rel=0.03
    )
    assert (
        max(collect_sorted_values(store.read(reach.REACH_SKETCHES), "length(sites)"))
        < 17_000
    )


def test_quarterly_percentiles_are_within_tolerance_on_sample_crawl(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    exact = {
        tuple(row.values())[:3]: sorted(row["weights"])
        for row in query_duckdb(QUARTERLY_WEIGHTS, data_dir)
    }
    estimates = {
        tuple(row.values())[:3]: row
        for row in collect_rows(quarterly_weight_percentiles(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row["page_rows"] == len(exact[key])
        for percentile in (10, 50, 90):
            assert_rank_within_error(
                row[f"p{percentile}"], exact[key], percentile / 100, error=0.01
            )


@pytest.fixture
def many_weights(stage):
    """Stage enough home pages to exceed any sketch's capacity, a third of them with the same page weight."""
    rng = random.Random(3)
    weights = [
        rng.choice([5000, rng.randrange(1, 10**7), rng.randrange(1, 10**7)])
        for _ in range(60_000)
    ]
    pages = [
        page(
            "a",
            (APRIL, MAY)[i % 2],
            rank=None,
            summary={"bytesTotal": total_bytes, "onContentLoaded": total_bytes},
        )
        for i, total_bytes in enumerate(weights)
    ]
    return (
        stage(staged_pages=[*pages, page("b", rank=None, summary={"bytesTotal": -1})]),
        weights,
    )


def test_merging_monthly_sketches_preserves_accuracy(many_weights, store):
    inputs, weights = many_weights
    weight.store_weight_sketches(
        inputs.read(STAGED_PAGES, EVERY_MONTH).repartition(4), store, EVERY_MONTH
    )
    (quarter,) = collect_rows(weight.quarterly_percentiles(store))
    assert (quarter["quarter_start"], quarter["page_rows"]) == (APRIL, len(weights))
    for percentile in (10, 50, 90):
        assert_rank_within_error(
            quarter[f"p{percentile}"], sorted(weights), percentile / 100, error=0.01
        )


def test_report_percentiles_are_within_tolerance_for_large_group(many_weights, store):
    inputs, weights = many_weights
    registry = Registry().only(["dcl"], TIMESERIES)
    compute_reports(registry, inputs, store, [MAY])
    (point,) = collect_rows(read_reports(store, registry.reports))
    for name, quantile in zip(PERCENTILES, CUTS_OF_1001):
        assert point[name] in weights[1::2]
        assert_rank_within_error(
            point[name], sorted(weights[1::2]), quantile, error=0.001
        )
