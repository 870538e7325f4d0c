"""Cluster home pages into profiles, such as image-heavy or script-heavy, by byte share per resource type."""

from functools import partial
from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from crawlgauge.concurrency import run_concurrently
from crawlgauge.functions.jsonvalues import document
from crawlgauge.operators.frames import (
    aggregate,
    with_parsed_json,
    with_columns_evaluated_once,
)
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store, Table

RESOURCE_BYTES = (
    "bytesHtml",
    "bytesJS",
    "bytesCss",
    "bytesImg",
    "bytesFont",
    "bytesVideo",
    "bytesOther",
)

PROFILE_COUNT = 5

# k-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
SEEDS = (1, 2, 3)

# About 50 MB.
POINTS_PER_TASK = 500_000

_SHARES_TYPE = f"array<double> COMMENT 'Shares of {', '.join(RESOURCE_BYTES)}'"

PAGE_PROFILES = Table(
    "page_weight_profiles",
    f"date date, client string, page string, wptid string, shares {_SHARES_TYPE}, profile int",
    partition_by=("date",),
)
PROFILES = Table(
    "weight_profiles", f"profile int, page_rows bigint, mean_shares {_SHARES_TYPE}"
)


def compute_weight_shares(pages_df: DataFrame) -> DataFrame:
    """Compute byte ``shares`` by resource type for each home page test with a positive byte total."""
    sizes = {
        key: f"greatest({document('summary')[key].number()}, 0)"
        for key in RESOURCE_BYTES
    }
    total_sql = " + ".join(RESOURCE_BYTES)
    shares_sql = ", ".join(f"{key} / ({total_sql})" for key in RESOURCE_BYTES)
    return (
        with_columns_evaluated_once(
            with_parsed_json(pages_df.where("is_root_page"), "summary"), **sizes
        )
        .where(f"{total_sql} > 0")
        .selectExpr("date", "client", "page", "wptid", f"array({shares_sql}) AS shares")
    )


def publish_profiles(
    pages_df: DataFrame, store: Store, profile_count: int = PROFILE_COUNT
) -> DataFrame:
    """Assign every home page test to a profile, and save each profile's mean shares and size."""
    with Scratch(store.spark) as scratch:
        shares_df = scratch.keep_compact(compute_weight_shares(pages_df), "shares")
        assigned_df = store.publish(
            PAGE_PROFILES, _with_profiles(shares_df, profile_count)
        )
    means_sql = ", ".join(f"avg(shares[{i}])" for i in range(len(RESOURCE_BYTES)))
    summary_df = aggregate(
        assigned_df,
        ["profile"],
        page_rows="count(*)",
        mean_shares=f"array({means_sql})",
    )
    store.replace(PROFILES, summary_df)
    return assigned_df


def _with_profiles(shares_df: DataFrame, profile_count: int) -> DataFrame:
    row_count, all_identical = shares_df.selectExpr(
        "count(*)", "min(shares) <=> max(shares)"
    ).first()
    if all_identical:
        # k-means cannot be fit to fewer than two distinct points.
        return shares_df.selectExpr("*", "0 AS profile")
    # k-means initialisation samples by row position. Partition and sort by value so that the
    # profiles are deterministic, regardless of how the input is split into files.
    points_df = (
        aggregate(shares_df, ["shares"], tests="count(*)")
        .repartition(ceil(row_count / POINTS_PER_TASK), "shares")
        .sortWithinPartitions("shares")
    )
    return _fit_best_kmeans(_with_features(points_df), profile_count).transform(
        _with_features(shares_df)
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("shares"))


def _fit_best_kmeans(points_df: DataFrame, profile_count: int) -> KMeansModel:
    kmeans = partial(
        KMeans, k=profile_count, weightCol="tests", predictionCol="profile"
    )
    points_df.persist()
    try:
        models = run_concurrently(
            points_df.sparkSession,
            (partial(kmeans(seed=seed).fit, points_df) for seed in SEEDS),
        )
    finally:
        points_df.unpersist()
    # Round the cost to ignore floating-point noise between runs, so ties always go to the first seed.
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.6g}"))
