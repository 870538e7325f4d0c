"""Approximate distinct site counts per technology over any set of months.

Monthly distinct counts are not additive, but HyperLogLog sketches can be merged. Each month's
sketches are built once, so later queries do not need to rescan the crawl data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crawlgauge.functions.dates import EVERY_MONTH, Months
from crawlgauge.operators.frames import aggregate
from crawlgauge.operators.stacks import get_known_detections
from crawlgauge.sources.store import Store, Table

# 2^14 buckets: at most 16 kB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

REACH_SKETCHES = Table(
    "technology_reach_sketches",
    "date date, technology string, sites binary COMMENT 'A HyperLogLog sketch of the sites'",
    partition_by=("date",),
    small_partitions=True,
)


def store_reach_sketches(
    pages: DataFrame, catalog: DataFrame, store: Store, months: Months
) -> None:
    """Build a sketch per date and technology, and overwrite the partitions for the given months."""
    sketches = aggregate(
        get_known_detections(pages, catalog, "date", "xxhash64(root_page) AS site"),
        ["date", "technology"],
        sites=f"hll_sketch_agg(site, {SKETCH_BITS})",
    )
    store.replace(REACH_SKETCHES, sketches, date=months)


def estimate_technology_reach(store: Store, months: Months = EVERY_MONTH) -> DataFrame:
    """Estimate distinct ``sites`` per technology for each given month and across all of them (``period`` ALL)."""
    return (
        store.read(REACH_SKETCHES, date=months)
        .groupingSets([["technology", "date"], ["technology"]], "technology", "date")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sites)) AS sites"))
        .selectExpr("technology", "nvl(string(date), 'ALL') AS period", "sites")
    )
