"""Technology usage periods per site, updated incrementally with each crawl.

A period spans a site's consecutive crawls, so a month in which the site was not crawled neither ends
nor extends it. The history has one row per site, holding its crawl dates and its periods. Together they
determine the site's stack on each of those dates, so any crawl, including a late-arriving or corrected
one, can be upserted without reading other crawls: existing periods are split at the crawl date, the
crawl's technologies are inserted, and adjacent periods are merged.

An update joins two tables with one row per site, so no site is a hot key, and row size is bounded by the
number of crawl dates and the catalog size. The history is replaced atomically, so an interrupted update
leaves it unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame

from crawlgauge.functions.literals import let, literal, struct_of
from crawlgauge.operators.stacks import build_site_stacks
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import STAGED_PAGES, TECH_CATALOG
from crawlgauge.sources.store import Store, Table

SITE_HISTORY = Table(
    "site_technology_history",
    """root_page string,
    crawled array<date> COMMENT 'The dates on which the site had any page, in order',
    periods array<struct<technology: string, first_seen: date, last_seen: date>>""",
    order_by=("root_page",),
    swapped=True,
)


def apply_crawl(inputs: Inputs, store: Store, crawl_date: date) -> None:
    """Upsert one crawl into the stored history, replacing any existing data for its date.

    The update is idempotent and dates may be applied in any order. A date without pages is removed.
    """
    store.admit(inputs.max_rank)
    stacks = build_site_stacks(
        inputs.read(STAGED_PAGES, [crawl_date]), inputs.read(TECH_CATALOG)
    )
    store.replace(
        SITE_HISTORY, upsert_site_history(store.read(SITE_HISTORY), stacks, crawl_date)
    )


def upsert_site_history(
    history: DataFrame, stacks: DataFrame, crawl_date: date
) -> DataFrame:
    """Return ``history`` with all sites and technologies for ``crawl_date`` replaced by those in ``stacks``."""
    date_sql = literal(crawl_date)
    sites = history.join(
        stacks.select("root_page", "stack"), "root_page", "full"
    ).selectExpr(
        "root_page",
        "nvl(stack, array()) AS stack",
        "nvl(periods, array()) AS periods",
        f"filter(nvl(crawled, array()), crawl -> crawl < {date_sql}) AS earlier",
        f"if(stack IS NULL, array(), array({date_sql})) AS this",
        f"filter(nvl(crawled, array()), crawl -> crawl > {date_sql}) AS later",
    )
    period_before = _period_struct_sql(
        "old.technology", "old.first_seen", "least(old.last_seen, array_max(earlier))"
    )
    period_after = _period_struct_sql(
        "old.technology", "greatest(old.first_seen, array_min(later))", "old.last_seen"
    )
    split_periods = f"""sort_array(concat(
        transform(filter(periods, old -> old.first_seen < {date_sql}), old -> {period_before}),
        transform(stack, technology -> {_period_struct_sql("technology", date_sql, date_sql)}),
        transform(filter(periods, old -> old.last_seen > {date_sql}), old -> {period_after})))"""
    merged_periods = let(
        f"zip_with(heads, tails, (head, tail) -> {_period_struct_sql('head.technology', 'head.first_seen', 'tail.last_seen')})",
        pieces=split_periods,
        heads=f"filter(pieces, (piece, nth) -> NOT {_is_adjacent_sql('get(pieces, nth - 1)', 'piece')})",
        tails=f"filter(pieces, (piece, nth) -> NOT {_is_adjacent_sql('piece', 'get(pieces, nth + 1)')})",
    )
    return (
        sites.selectExpr("*", "concat(earlier, this, later) AS crawled")
        .selectExpr("root_page", "crawled", f"{merged_periods} AS periods")
        .where("size(crawled) > 0")
    )


def read_periods(store: Store) -> DataFrame:
    """Return one row per period, with its ``crawls`` count and the site's next crawl as ``ended_on`` (null if none)."""
    first_pos, last_pos = (
        f"array_position(crawled, {column})" for column in ("first_seen", "last_seen")
    )
    return (
        store.read(SITE_HISTORY)
        .selectExpr("root_page", "crawled", "inline(periods)")
        .selectExpr(
            "* EXCEPT (crawled)",
            f"{last_pos} - {first_pos} + 1 AS crawls",
            f"get(crawled, int({last_pos})) AS ended_on",
        )
    )


def _period_struct_sql(technology: str, first_seen: str, last_seen: str) -> str:
    return struct_of(
        {"technology": technology, "first_seen": first_seen, "last_seen": last_seen}
    )


def _is_adjacent_sql(period: str, next_period: str) -> str:
    next_crawl = f"get(crawled, int(array_position(crawled, {period}.last_seen)))"
    return f"(({period}.technology = {next_period}.technology AND {next_crawl} = {next_period}.first_seen) IS TRUE)"
