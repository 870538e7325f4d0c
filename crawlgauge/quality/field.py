"""Completeness checks for monthly field data, which is published in parts a month after the crawl."""

from pyspark.sql import DataFrame

from crawlgauge.functions.dates import EVERY_MONTH, Months, month_number, yyyymm
from crawlgauge.operators.frames import aggregate, create_small_df, union_all
from crawlgauge.quality.gate import Gate
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import FIELD_COUNTRIES, FIELD_DEVICES
from crawlgauge.technologies.segments import (
    SITE_KEY,
    explode_rank_groups,
    with_rank_band,
)


def check_field_data(inputs: Inputs, months: Months, gate: Gate) -> None:
    """Run the country and device coverage checks that gate the technology report."""
    countries = inputs.of_all_ranks().read(FIELD_COUNTRIES, months)
    devices = inputs.of_all_ranks().read(FIELD_DEVICES, months)
    gate.require(
        {
            "country_coverage": country_coverage(countries, gate.min_countries, months),
            "device_coverage": device_coverage(
                devices, gate.devices, gate.ranks, months
            ),
        }
    )


def country_coverage(
    visits: DataFrame,
    min_countries: int = Gate.min_countries,
    expected: Months = EVERY_MONTH,
) -> DataFrame:
    """Check the distinct country count per month, including ``expected`` months with no rows."""
    counts = aggregate(
        _add_expected_months(visits.select("yyyymm", "country_code"), expected),
        ["yyyymm"],
        cnt_countries="count(DISTINCT country_code)",
    )
    return counts.selectExpr("*", f"cnt_countries < {min_countries:d} AS failed")


def device_coverage(
    visits: DataFrame,
    num_devices: int = Gate.devices,
    num_ranks: int = Gate.ranks,
    expected: Months = EVERY_MONTH,
) -> DataFrame:
    """Check distinct device and rank counts per month, including ``expected`` months with no rows."""
    counts = aggregate(
        _add_expected_months(visits.select("date", "device", "rank"), expected),
        ["date"],
        cnt_devices="count(DISTINCT device)",
        cnt_ranks="count(DISTINCT rank)",
    )
    return counts.selectExpr(
        "*", f"cnt_devices <> {num_devices:d} OR cnt_ranks <> {num_ranks:d} AS failed"
    )


def compute_crawl_coverage(visits: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute the fraction of visited origins that were crawled, per month, client and rank group.

    Reports only include sites present in both datasets, so a drop in coverage silently biases them.

    Args:
        visits: Output of ``read_worldwide_visits``.
    """
    crawled = pages.selectExpr(
        f"{yyyymm('date')} AS yyyymm", "client", "root_page", "true AS crawled"
    )
    sites = (
        explode_rank_groups(with_rank_band(visits))
        .select(*SITE_KEY, "rank")
        .distinct()
        .join(crawled.distinct(), SITE_KEY, "left")
    )
    counts = aggregate(
        sites,
        ["yyyymm", "client", "rank"],
        origins="count(*)",
        crawled="count(crawled)",
    )
    return counts.selectExpr("*", "crawled / origins AS coverage")


def _add_expected_months(df: DataFrame, expected: Months) -> DataFrame:
    if expected is EVERY_MONTH:
        return df
    months = [(month, month_number(month)) for month in expected]
    return union_all(
        [df, create_small_df(df.sparkSession, months, "date date, yyyymm bigint")]
    )
