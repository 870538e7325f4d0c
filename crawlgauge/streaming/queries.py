"""Queries that populate the live tables in a temporary store by replaying a folder of input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.operators.frames import aggregate
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import STAGED_PAGES, STAGED_REQUESTS
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store, Table
from crawlgauge.streaming import live
from crawlgauge.streaming.arrivals import Arrivals, replay_as_stream


def _run_replay(
    spark: SparkSession,
    folder: str,
    staged: Table,
    job: Callable[[Arrivals, Store], live.LiveTable],
) -> Store:
    store = Store.temporary(spark)
    with Scratch(spark) as scratch:
        job(
            replay_as_stream(Inputs(spark, folder), staged, scratch), store
        ).start().awaitTermination()
    return store


def stream_load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream deduplicated requests into a table and count them per date, client and type."""
    requests_df = _run_replay(spark, folder, STAGED_REQUESTS, live.live_requests).read(
        live.LIVE_REQUESTS
    )
    return aggregate(
        requests_df,
        ["date", "client", "type"],
        request_rows="count(*)",
        pages="count(DISTINCT page)",
    )


def stream_latest_page_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the page tests and return the latest test for each page."""
    return live.read_latest_tests(
        _run_replay(spark, folder, STAGED_PAGES, live.latest_page_tests)
    )


def stream_crawl_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the page tests and return hourly crawl progress."""
    return _run_replay(spark, folder, STAGED_PAGES, live.crawl_progress).read(
        live.CRAWL_PROGRESS
    )


def stream_page_weight_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the page tests and return the histogram of total page weight."""
    return _run_replay(spark, folder, STAGED_PAGES, live.page_weight_histogram).read(
        live.LIVE_WEIGHT_HISTOGRAM
    )
