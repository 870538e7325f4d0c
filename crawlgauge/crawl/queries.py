"""Entry points that run the crawl jobs on a folder of input tables using a temporary store."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.concurrency import run_concurrently
from crawlgauge.crawl import churn, copies, elements, features, hashes, load, tables
from crawlgauge.crawl.latest import latest_view
from crawlgauge.crawl.repair import repair_stored_pages
from crawlgauge.defaults import CRAWL_MONTH, FIELD_MONTH
from crawlgauge.functions.dates import EVERY_MONTH, add_months
from crawlgauge.functions.literals import literal
from crawlgauge.operators.frames import aggregate, create_small_df, union_all
from crawlgauge.operators.history import collect_dates
from crawlgauge.quality.gate import WARN_ONLY
from crawlgauge.sources.inputs import Inputs, read_tables
from crawlgauge.sources.schemas import (
    FIELD_COUNTRIES,
    FIELD_DEVICES,
    FIELD_HISTOGRAMS,
    STAGED_CSS,
    STAGED_PAGES,
    STAGED_REQUESTS,
    TECH_CATALOG,
)
from crawlgauge.sources.store import Store, Table

# As-of dates: before any current crawl, during a crawl month, the last fresh day and the first stale day.
VIEWING_DAYS = (
    date(2024, 1, 15),
    date(2025, 5, 20),
    date(2025, 8, 1),
    date(2025, 8, 2),
)

_PAGE = ["date", "client", "page"]
_STAGED_TABLES = (STAGED_PAGES, STAGED_REQUESTS, STAGED_CSS)
_FIELD_TABLES = (FIELD_DEVICES, FIELD_COUNTRIES, FIELD_HISTOGRAMS)


def load_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all staged pages, reload the latest month, and return the published rows."""
    inputs = Inputs(spark, folder)
    store = Store.temporary(spark)
    load.load_pages(inputs, store, EVERY_MONTH, WARN_ONLY)
    for latest_month in inputs.dates(STAGED_PAGES)[-1:]:
        load.load_pages(inputs, store, [latest_month], WARN_ONLY)
    return store.read(tables.PAGES).select(
        *_PAGE, "is_root_page", "root_page", "rank", "wptid", "summary", "technologies"
    )


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all staged requests, reload the latest month, and return totals per page."""
    inputs = Inputs(spark, folder)
    store = Store.temporary(spark)
    load.load_requests(inputs, store, EVERY_MONTH)
    for latest_month in inputs.dates(STAGED_REQUESTS)[-1:]:
        load.load_requests(inputs, store, [latest_month])
    return aggregate(
        store.read(tables.REQUESTS),
        _PAGE,
        request_rows="count(*)",
        urls="count(DISTINCT url)",
        header_entries="sum(nvl(array_size(request_headers), 0)"
        " + nvl(array_size(response_headers), 0))",
        body_bytes="sum(nvl(octet_length(response_body), 0))",
    )


def load_stylesheets(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all staged stylesheets, reload the latest mobile partition, and return totals per page."""
    inputs = Inputs(spark, folder)
    store = Store.temporary(spark)
    load.load_stylesheets(inputs, store, EVERY_MONTH)
    for latest_month in inputs.dates(STAGED_CSS)[-1:]:
        load.load_stylesheets(inputs, store, [latest_month], clients=["mobile"])
    return aggregate(
        store.read(tables.CSS),
        _PAGE,
        sheet_rows="count(*)",
        urls="count(DISTINCT url)",
        css_bytes="sum(nvl(octet_length(css), 0))",
    )


def repair_technologies(spark: SparkSession, folder: str) -> DataFrame:
    """Store the staged pages unmodified, repair the stored table, and return the repair log."""
    pages, catalog = read_tables(spark, folder, STAGED_PAGES, TECH_CATALOG)
    store = Store.temporary(spark)
    store.replace(tables.PAGES, pages)
    return repair_stored_pages(store, catalog, EVERY_MONTH)


def read_month_slices(
    spark: SparkSession,
    folder: str,
    months: Sequence[date] = (add_months(FIELD_MONTH, -1), FIELD_MONTH),
    max_rank: int = copies.SAMPLE_RANK,
) -> DataFrame:
    """Count the rows and distinct sites that a development run reads from each monthly input."""
    inputs = Inputs(spark, folder, max_rank)

    def read_sites(table: Table) -> DataFrame:
        is_staged = table in _STAGED_TABLES
        return inputs.read(table, months).selectExpr(
            f"{literal(table.name)} AS source",
            "date" if is_staged else "to_date(string(yyyymm), 'yyyyMM') AS date",
            f"{'root_page' if is_staged else 'origin'} AS site",
        )

    monthly_tables = (*_STAGED_TABLES, *_FIELD_TABLES)
    expected_keys = product((table.name for table in monthly_tables), months)
    return aggregate(
        union_all(
            [
                *map(read_sites, monthly_tables),
                create_small_df(spark, expected_keys, "source string, date date"),
            ]
        ),
        ["source", "date"],
        row_count="count(site)",
        sites="count(DISTINCT site)",
    )


def latest_crawl_views(
    spark: SparkSession, folder: str, days: Sequence[date] = VIEWING_DAYS
) -> DataFrame:
    """Summarize the latest view of each crawl table as of each date in ``days``."""

    def build_views(table: Table) -> DataFrame:
        (df,) = read_tables(spark, folder, table)
        dates = collect_dates(df)
        return union_all(
            latest_view(df, as_of_date, dates).selectExpr(
                f"{literal(table.name)} AS source",
                f"{literal(as_of_date)} AS today",
                "date",
                "page",
            )
            for as_of_date in days
        )

    views = run_concurrently(
        spark, (partial(build_views, table) for table in _STAGED_TABLES)
    )
    expected_keys = product((table.name for table in _STAGED_TABLES), days)
    return aggregate(
        union_all(
            [*views, create_small_df(spark, expected_keys, "source string, today date")]
        ),
        ["source", "today"],
        date="max(date)",
        row_count="count(page)",
        pages="count(DISTINCT page)",
    )


def top_sites_sample(
    spark: SparkSession, folder: str, month: date = CRAWL_MONTH
) -> DataFrame:
    """Rebuild the three sample tables of a month's top sites and count their rows per page."""
    inputs = Inputs(spark, folder)
    store = Store.temporary(spark)

    def publish_sample(table: Table) -> DataFrame:
        target = tables.SAMPLES[table]
        df = store.publish(
            target, copies.top_sites(inputs.read(tables.STAGED[table], [month]))
        )
        return df.selectExpr(f"{literal(target.name)} AS table_name", "client", "page")

    samples = union_all(
        run_concurrently(
            spark, (partial(publish_sample, table) for table in tables.SAMPLES)
        )
    )
    return aggregate(samples, samples.columns, row_count="count(*)")


def flatten_pages_json(
    spark: SparkSession, folder: str, month: date = CRAWL_MONTH
) -> DataFrame:
    """Publish a month's pages with their JSON columns as minified strings."""
    pages = (
        Inputs(spark, folder).read(STAGED_PAGES, [month]).where(load.IS_KNOWN_CLIENT)
    )
    return Store.temporary(spark).publish(
        tables.PAGES_FLAT, copies.flat_pages(pages), sized_like=pages
    )


def flatten_requests_json(
    spark: SparkSession, folder: str, month: date = CRAWL_MONTH
) -> DataFrame:
    """Publish a month's requests with their JSON columns as minified strings."""
    requests = (
        Inputs(spark, folder).read(STAGED_REQUESTS, [month]).where(load.IS_KNOWN_CLIENT)
    )
    return Store.temporary(spark).publish(
        tables.REQUESTS_FLAT, copies.flat_requests(requests), sized_like=requests
    )


def feature_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the number of home pages that use each browser feature, for every crawl."""
    usage = features.feature_usage(*read_tables(spark, folder, STAGED_PAGES))
    return Store.temporary(spark).publish(
        features.FEATURE_USAGE, usage, date=EVERY_MONTH
    )


def technology_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each technology's churn (sites gained and lost), for every crawl."""
    pages, catalog = read_tables(spark, folder, STAGED_PAGES, TECH_CATALOG)
    months = collect_dates(pages)
    df = churn.technology_churn(pages, catalog, months)
    return Store.temporary(spark).publish(churn.TECHNOLOGY_CHURN, df, date=months)


def public_hash_list(
    spark: SparkSession, folder: str, month: date = CRAWL_MONTH
) -> DataFrame:
    """Publish and export the hashes of a month's most widely served response bodies."""
    store = Store.temporary(spark)
    requests = Inputs(spark, folder).read(STAGED_REQUESTS, [month])
    return hashes.publish_hash_list(requests, store, store.root)


def html_element_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and export the share of sites that use each HTML element, for every crawl."""
    (pages,) = read_tables(spark, folder, STAGED_PAGES)
    store = Store.temporary(spark)
    return elements.publish_element_popularity(
        pages, store, collect_dates(pages), store.root
    )
