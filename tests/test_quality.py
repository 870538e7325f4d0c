"""Tests for data quality thresholds. The underlying counts are compared with SQL in ``test_against_sql``."""

import pytest

from crawlgauge.operators.frames import create_small_df
from crawlgauge.quality.drift import compute_histogram_drift
from crawlgauge.quality.field import check_field_data
from crawlgauge.quality.gate import CheckFailed, Gate
from crawlgauge.quality.staging import check_staging
from crawlgauge.sources.inputs import Inputs
from tests.builders import APRIL, JUNE, MAY, page, tech, visit, write_tables
from tests.comparison import collect_sorted_values


def test_checks_pass_at_exact_thresholds_regardless_of_max_rank(spark, tmp_path):
    rows_by_table = {
        "staged_pages": [
            page("a", client=client, technologies=[tech("Unlisted")])
            for client in ("desktop", "mobile")
        ],
        "field_devices": [
            visit("a"),
            visit("a", device="tablet", rank=5000),
            visit("a", device=None, rank=None),
        ],
        "field_countries": [visit("a", country_code=code) for code in ("aa", "AA")],
    }
    inputs = Inputs(spark, write_tables(tmp_path, rows_by_table), max_rank=1)
    gate = Gate(
        min_pages_per_client=1,
        max_corrupted_pages=1,
        min_countries=2,
        devices=2,
        ranks=2,
    )
    check_staging(inputs, [MAY], gate)
    check_field_data(inputs, [MAY], gate)
    with pytest.raises(CheckFailed) as exc_info:
        check_field_data(inputs, [MAY, JUNE], gate)
    assert [failure.split()[0] for failure in exc_info.value.failures] == [
        "country_coverage",
        "device_coverage",
    ]


def test_drift_requires_large_distance_and_sufficient_sample_size(spark):
    volumes_by_metric = {
        "broken": ({1: 1000}, {None: 300, 1: 700}),
        "few_pages": ({1: 10}, {None: 3, 1: 7}),
        "steady": ({1: 500_000, 2: 500_000}, {1: 490_000, 2: 510_000}),
        "new": ({}, {1: 1000}),
    }
    rows = [
        (metric, month, "mobile", "all", bin_label, volume)
        for metric, monthly_bins in volumes_by_metric.items()
        for month, bins in zip((APRIL, MAY), monthly_bins)
        for bin_label, volume in bins.items()
    ]
    bins_df = create_small_df(
        spark,
        rows,
        "metric string, date date, client string, lens string, bin int, volume int",
    )
    assert collect_sorted_values(
        compute_histogram_drift(bins_df),
        "metric",
        "date",
        "round(distance, 6)",
        "failed",
    ) == [
        ("broken", MAY, 0.3, True),
        ("few_pages", MAY, 0.3, False),
        ("steady", MAY, 0.01, False),
    ]
