"""Usage and dependency ranking of the third-party hosts that sites load resources from."""

from pyspark.sql import DataFrame

from crawlgauge.functions.jsonvalues import document
from crawlgauge.functions.urls import host
from crawlgauge.operators.frames import (
    aggregate,
    with_parsed_json,
    with_columns_evaluated_once,
)
from crawlgauge.operators.pagerank import page_rank
from crawlgauge.sources.scratch import Scratch


def third_party_requests(requests: DataFrame) -> DataFrame:
    """Return requests whose ``host`` differs from ``site_host``. A subdomain counts as a different host."""
    with_hosts = with_columns_evaluated_once(
        requests, host=f"lower({host('url')})", site_host=f"lower({host('root_page')})"
    )
    return with_hosts.where("host IS NOT NULL AND host IS DISTINCT FROM site_host")


def third_party_hosts(requests: DataFrame) -> DataFrame:
    """Compute request count, site reach and bytes transferred per date, client and third-party host.

    Pre-aggregating by host and site avoids skew from hosts that appear on every site, and removes
    the need for a distinct count per host.
    """
    crawl_keys = ["date", "client"]
    bytes_received = f"greatest({document('payload')['_bytesIn'].whole()}, 0)"
    per_site = aggregate(
        with_parsed_json(third_party_requests(requests), "payload"),
        [*crawl_keys, "host", "root_page"],
        requests="count(*)",
        bytes=f"sum({bytes_received})",
    )
    per_host = aggregate(
        per_site,
        [*crawl_keys, "host"],
        requests="sum(requests)",
        sites="count(*)",
        bytes="sum(bytes)",
    )
    site_totals = aggregate(requests, crawl_keys, all_sites="count(DISTINCT root_page)")
    return per_host.join(site_totals, crawl_keys).selectExpr(
        *crawl_keys,
        "host",
        "requests",
        "sites",
        "sites / all_sites AS site_share",
        "bytes",
    )


def host_dependency_rank(requests: DataFrame, scratch: Scratch) -> DataFrame:
    """Score hosts with PageRank, using an edge from each site's host to every host it loads from.

    Unlike the in-degree (``dependents``), the score also reflects transitive dependencies, so it
    indicates how far an outage would propagate.
    """
    edges = (
        third_party_requests(requests)
        .where("site_host IS NOT NULL")
        .selectExpr("site_host AS source", "host AS target")
        .distinct()
    )
    return page_rank(edges, scratch).toDF("host", "dependents", "score")
