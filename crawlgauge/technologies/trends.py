"""Technology trends: co-occurrence, migrations, version changes and field performance after adoption."""

from pyspark.sql import DataFrame

from crawlgauge.functions.literals import literal
from crawlgauge.functions.urls import home_page
from crawlgauge.operators.frames import aggregate
from crawlgauge.operators.history import inner_join_previous_month
from crawlgauge.operators.stacks import (
    VERSION_PATTERN,
    get_known_detections,
    build_site_stacks,
)


def technology_pairs(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return co-occurring technologies with their ``lift``, the ratio of observed to chance co-occurrence.

    Sites are pre-aggregated by stack, and pairs are generated only within a stack, whose size is
    bounded by the catalog. This avoids a self-join on sites.
    """
    stack_counts = aggregate(
        build_site_stacks(pages, catalog), ["date", "stack"], sites="count(*)"
    )
    pairs = stack_counts.selectExpr(
        "*", "posexplode(stack) AS (position, technology_a)"
    ).selectExpr(
        "*", "explode(slice(stack, position + 1, size(stack))) AS technology_b"
    )
    # Each technology is also paired with itself, which gives its total site count.
    pair_counts = aggregate(
        pairs, ["date", "technology_a", "technology_b"], sites="sum(sites)"
    )
    self_pair_count = "max(if(technology_a = technology_b, sites, NULL))"
    return (
        pair_counts.selectExpr(
            "*",
            f"{self_pair_count} OVER (PARTITION BY date, technology_a) AS sites_a",
            f"{self_pair_count} OVER (PARTITION BY date, technology_b) AS sites_b",
        )
        .where("technology_a <> technology_b")
        .join(aggregate(pages, ["date"], all_sites="count(DISTINCT root_page)"), "date")
        .selectExpr(
            "* EXCEPT (all_sites)",
            "1D * sites * all_sites / (1D * sites_a * sites_b) AS lift",
        )
    )


def technology_migrations(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the sites that replaced one technology with another in the same category, month over month."""
    stack_diff = "concat(array_except(before.stack, now.stack), array_except(now.stack, before.stack))"
    category_lookup = catalog.selectExpr(
        "name AS technology", "explode(categories) AS category"
    )
    changes = (
        inner_join_previous_month(build_site_stacks(pages, catalog), ["root_page"])
        .selectExpr("*", f"explode({stack_diff}) AS technology")
        .selectExpr(
            "date",
            "root_page",
            "technology",
            "array_contains(now.stack, technology) AS is_new",
        )
        .join(category_lookup.where("category IS NOT NULL"), "technology")
    )
    migrations = (
        aggregate(
            changes,
            ["date", "root_page", "category"],
            dropped="collect_set(if(is_new, NULL, technology))",
            adopted="collect_set(if(is_new, technology, NULL))",
        )
        .selectExpr("*", "explode(dropped) AS from_technology")
        .selectExpr("*", "explode(adopted) AS to_technology")
    )
    group_keys = ["date", "category", "from_technology", "to_technology"]
    return aggregate(migrations, group_keys, sites="count(*)")


def compute_version_changes(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the sites whose highest version of a technology increased, decreased or was unchanged month over month."""
    parsed_versions = (
        get_known_detections(pages, catalog, "date", "root_page")
        .selectExpr("*", "explode(info) AS text")
        .where(f"text RLIKE {literal(VERSION_PATTERN)}")
        .selectExpr(
            "*",
            f"trim(LEADING '0' FROM regexp_extract(text, {literal(VERSION_PATTERN)}, 1)) AS major",
            f"trim(LEADING '0' FROM regexp_extract(text, {literal(VERSION_PATTERN)}, 2)) AS minor",
        )
    )
    # Compare digit strings by length first to get numeric order. Build IDs would overflow any integer type.
    max_versions = aggregate(
        parsed_versions,
        ["root_page", "technology", "date"],
        version="max(struct(length(major), major, length(minor), minor))",
    )
    return aggregate(
        inner_join_previous_month(max_versions, ["root_page", "technology"]),
        ["date", "technology"],
        upgraded="count_if(now.version > before.version)",
        downgraded="count_if(now.version < before.version)",
        unchanged="count_if(now.version = before.version)",
    )


def vitals_after_adoption(
    pages: DataFrame, visits: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the monthly change in p75 LCP on phones for sites that adopted, dropped or kept a technology.

    Sites that kept the technology serve as the baseline for the other two cohorts.
    """
    phone_visits = visits.where("device = 'phone' AND p75_lcp IS NOT NULL")
    site_lcp = aggregate(
        phone_visits.selectExpr("*", f"{home_page('origin')} AS root_page"),
        ["root_page", "date"],
        lcp="min(p75_lcp)",
    )
    sites = build_site_stacks(pages, catalog).join(site_lcp, ["root_page", "date"])
    change_type = """CASE
        WHEN NOT array_contains(before.stack, technology) THEN 'adopted'
        WHEN NOT array_contains(now.stack, technology) THEN 'dropped'
        ELSE 'kept' END"""
    changes = (
        inner_join_previous_month(sites, ["root_page"])
        .selectExpr("*", "explode(array_union(now.stack, before.stack)) AS technology")
        .selectExpr("*", f"{change_type} AS movement")
    )
    return aggregate(
        changes,
        ["date", "technology", "movement"],
        sites="count(*)",
        improved="count_if(now.lcp < before.lcp)",
        mean_change_ms="avg(now.lcp - before.lcp)",
    )
