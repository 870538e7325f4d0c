"""Entry points that run each analysis over all months in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.functions.dates import EVERY_MONTH
from crawlgauge.functions.lenses import LENSES
from crawlgauge.insights import (
    bodies,
    caching,
    headers,
    hosts,
    linkage,
    standing,
    stylesheets,
    weight,
)
from crawlgauge.metrics.observations import REQUESTS
from crawlgauge.sources.inputs import Inputs, read_tables
from crawlgauge.sources.schemas import STAGED_CSS, STAGED_PAGES, STAGED_REQUESTS
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store


def third_party_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute site reach and bytes transferred for each third-party host."""
    return hosts.third_party_hosts(*read_tables(spark, folder, STAGED_REQUESTS))


def host_dependency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score each host by how much of the web depends on it, directly or transitively."""
    return hosts.host_dependency_rank(
        *read_tables(spark, folder, STAGED_REQUESTS), Scratch(spark)
    )


def linked_site_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group sites that are connected by shared rare files."""
    return linkage.linked_site_groups(
        *read_tables(spark, folder, STAGED_REQUESTS), Scratch(spark)
    )


def response_header_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of home pages that send each response header, per lens."""
    return headers.header_adoption(
        REQUESTS.observe(Inputs(spark, folder), EVERY_MONTH, LENSES)
    )


def response_body_search(spark: SparkSession, folder: str) -> DataFrame:
    """Count the response bodies and sites that match each predefined search."""
    return bodies.search_bodies(*read_tables(spark, folder, STAGED_REQUESTS))


def resource_cache_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the resources that were unchanged a month later, per cache policy."""
    return caching.cache_lifetimes(*read_tables(spark, folder, STAGED_REQUESTS))


def css_property_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of pages that use each CSS property."""
    return stylesheets.property_usage(
        *read_tables(spark, folder, STAGED_CSS), Scratch(spark)
    )


def page_weight_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 home pages with the largest page weight increase per crawl and client."""
    return weight.weight_regressions(*read_tables(spark, folder, STAGED_PAGES))


def page_peer_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each home page's percentile per lens for total bytes, script bytes, requests and load time."""
    return standing.compute_peer_percentiles(
        *read_tables(spark, folder, STAGED_PAGES), Scratch(spark)
    )


def quarterly_weight_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build page weight sketches for every crawl, then estimate percentiles per quarter."""
    store = Store.temporary(spark)
    weight.store_weight_sketches(
        *read_tables(spark, folder, STAGED_PAGES), store, EVERY_MONTH
    )
    return weight.quarterly_percentiles(store)
