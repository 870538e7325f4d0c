"""Hashes of response bodies common enough that a cache hit does not reveal a visitor's browsing history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from crawlgauge.functions.jsonvalues import document
from crawlgauge.functions.literals import is_in
from crawlgauge.functions.urls import host
from crawlgauge.operators.frames import (
    aggregate,
    with_parsed_json,
    with_columns_evaluated_once,
)
from crawlgauge.sources.exports import export_csv
from crawlgauge.sources.store import Store, Table

SHAREABLE_TYPES = ("script", "css", "font", "wasm")

# A body served by fewer hosts could reveal which of them a user has visited.
MIN_HOSTS = 100

# Each host contributes SCORE_SCALE / rank to the score of every body it serves.
SCORE_SCALE = 100_000

BODY_HASH = document("payload")["_body_hash"].text()

PUBLIC_HASH_LIST = Table(
    "public_hash_list",
    """body_hash string, type string,
    num_origins bigint COMMENT 'Distinct hosts that serve the body',
    traffic_weighted_score double COMMENT 'Grows with the popularity of the sites that load it',
    sample_url string""",
)


def public_hash_list(requests: DataFrame, min_hosts: int = MIN_HOSTS) -> DataFrame:
    """Return the hashes of response bodies fetched with GET from at least ``min_hosts`` hosts.

    Requests are pre-aggregated to one row per body and host before the shuffle, so a script that
    every site loads does not cause data skew.
    """
    body_hash_expr = (
        f"if({document('summary')['method'].reads_as('GET')}, {BODY_HASH}, NULL)"
    )
    shareable_df = with_parsed_json(
        requests.where(is_in("type", SHAREABLE_TYPES)), "summary", "payload"
    )
    bodies = with_columns_evaluated_once(shareable_df, body_hash=body_hash_expr).where(
        "body_hash IS NOT NULL"
    )
    per_host_df = aggregate(
        bodies.selectExpr("*", f"{host('url')} AS host"),
        ["body_hash", "type", "host"],
        rank="min(rank)",
        url="max(url)",
    )
    return aggregate(
        per_host_df,
        ["body_hash", "type"],
        num_origins="count(host)",
        traffic_weighted_score=f"sum(try_divide({SCORE_SCALE}, rank))",
        sample_url="max(if(host IS NULL, NULL, url))",
    ).where(f"num_origins >= {min_hosts:d}")


def publish_hash_list(
    requests: DataFrame, store: Store, export_folder: str
) -> DataFrame:
    """Rebuild the hash list from a month's requests and export it as CSV, sorted by descending score."""
    published_df = store.publish(PUBLIC_HASH_LIST, public_hash_list(requests))
    sorted_df = published_df.orderBy(
        desc("traffic_weighted_score"), "body_hash", "type"
    )
    export_csv(sorted_df, f"{export_folder}/public_hash_list.csv")
    return published_df
