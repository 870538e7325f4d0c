"""Pipeline that validates and publishes a completed crawl and builds its derived tables."""

from datetime import date
from functools import partial

from crawlgauge.concurrency import run_concurrently
from crawlgauge.crawl import load
from crawlgauge.crawl.churn import TECHNOLOGY_CHURN, technology_churn
from crawlgauge.crawl.copies import flat_pages, flat_requests, top_sites
from crawlgauge.crawl.elements import ELEMENT_POPULARITY, publish_element_popularity
from crawlgauge.crawl.features import FEATURE_USAGE, feature_usage
from crawlgauge.crawl.hashes import PUBLIC_HASH_LIST, publish_hash_list
from crawlgauge.crawl.latest import publish_latest_views
from crawlgauge.crawl.tables import (
    CSS,
    PAGES,
    PAGES_FLAT,
    REQUESTS,
    REQUESTS_FLAT,
    SAMPLES,
)
from crawlgauge.functions.dates import add_months
from crawlgauge.quality.gate import ENFORCED, CheckFailed, Gate
from crawlgauge.quality.staging import check_staging
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import TECH_CATALOG
from crawlgauge.sources.store import Store

TABLES = (
    PAGES,
    REQUESTS,
    CSS,
    *SAMPLES.values(),
    PAGES_FLAT,
    REQUESTS_FLAT,
    FEATURE_USAGE,
    TECHNOLOGY_CHURN,
    PUBLIC_HASH_LIST,
    ELEMENT_POPULARITY,
)


def run_crawl_month(
    inputs: Inputs, store: Store, export_folder: str, month: date, gate: Gate = ENFORCED
) -> None:
    """Write ``TABLES`` for one month. Technology churn requires the previous month's pages in the store.

    Raises:
        CheckFailed: If the staged pages fail an enforced check. The pages table and its
            downstream outputs are left unchanged; requests and stylesheets are still published.
    """
    store.admit(inputs.max_rank)
    publish_latest_views(store)
    ungated_jobs = [
        partial(_write_requests_and_derived, inputs, store, export_folder, month),
        partial(_write_stylesheets_and_derived, inputs, store, month),
    ]
    try:
        check_staging(inputs, [month], gate)
    except CheckFailed:
        run_concurrently(store.spark, ungated_jobs)
        raise
    run_concurrently(
        store.spark,
        [
            partial(_write_pages_and_derived, inputs, store, export_folder, month),
            *ungated_jobs,
        ],
    )


def _write_pages_and_derived(
    inputs: Inputs, store: Store, export_folder: str, month: date
) -> None:
    months = [month]
    load.load_checked_pages(inputs, store, months)
    pages = store.read(PAGES, date=months)
    two_month_pages = store.read(PAGES, date=[add_months(month, -1), month])
    churn = technology_churn(two_month_pages, inputs.read(TECH_CATALOG), months)
    run_concurrently(
        store.spark,
        [
            partial(store.replace, SAMPLES[PAGES], top_sites(pages)),
            partial(store.replace, PAGES_FLAT, flat_pages(pages), sized_like=pages),
            partial(store.replace, FEATURE_USAGE, feature_usage(pages), date=months),
            partial(store.replace, TECHNOLOGY_CHURN, churn, date=months),
            partial(publish_element_popularity, pages, store, months, export_folder),
        ],
    )


def _write_requests_and_derived(
    inputs: Inputs, store: Store, export_folder: str, month: date
) -> None:
    load.load_requests(inputs, store, [month])
    requests = store.read(REQUESTS, date=[month])
    run_concurrently(
        store.spark,
        [
            partial(store.replace, SAMPLES[REQUESTS], top_sites(requests)),
            partial(
                store.replace,
                REQUESTS_FLAT,
                flat_requests(requests),
                sized_like=requests,
            ),
            partial(publish_hash_list, requests, store, export_folder),
        ],
    )


def _write_stylesheets_and_derived(inputs: Inputs, store: Store, month: date) -> None:
    load.load_stylesheets(inputs, store, [month])
    store.replace(SAMPLES[CSS], top_sites(store.read(CSS, date=[month])))
