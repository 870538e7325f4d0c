"""Month-over-month technology churn, separating adoption and removal from changes in crawl coverage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from crawlgauge.functions.literals import array_of, is_in
from crawlgauge.operators.frames import aggregate, union_all
from crawlgauge.operators.history import join_previous_month
from crawlgauge.operators.samples import count_and_sample
from crawlgauge.operators.stacks import build_site_stacks
from crawlgauge.sources.store import Table

SAMPLE_SITES = 5

TECHNOLOGY_CHURN = Table(
    "technology_churn",
    """date date, technology string,
    total_origins_deprecated_existing bigint COMMENT 'Minus the sites that dropped it',
    total_origins_deprecated_gone bigint COMMENT 'Minus its sites that left the crawl',
    total_origins_persisted bigint COMMENT 'Sites that use it in both months',
    total_origins_adopted_existing bigint COMMENT 'Sites that took it up',
    total_origins_adopted_new bigint COMMENT 'Sites that entered the crawl with it',
    sample_origins_deprecated_existing string, sample_origins_adopted_existing string""",
    partition_by=("date",),
)

# Losses are negative, so that the counts stack around zero in a chart.
_SIGNS = {
    "deprecated_existing": -1,
    "deprecated_gone": -1,
    "persisted": 1,
    "adopted_existing": 1,
    "adopted_new": 1,
}
_SAMPLED_TRANSITIONS = ("deprecated_existing", "adopted_existing")


def technology_churn(
    pages: DataFrame, catalog: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute churn per catalog technology for ``months``. ``pages`` must include each preceding month.

    A technology in use in the previous month gets one row. Any other technology gets a row of zeros
    plus one row per observed adoption type, which is the format the dashboards expect.
    """
    group_cols = ["date", "technology"]
    transitions = _classify_site_transitions(pages, catalog).where(
        is_in("date", months)
    )
    transition_counts = count_and_sample(
        transitions,
        [*group_cols, "movement"],
        "root_page",
        SAMPLE_SITES,
        is_in("movement", _SAMPLED_TRANSITIONS),
    )
    date_spine = catalog.selectExpr(
        "name AS technology",
        f"explode(CAST({array_of(months)} AS array<date>)) AS date",
    )
    had_users = "bool_or(NOT startswith(movement, 'adopted')) OVER (PARTITION BY date, technology)"
    combined_df = union_all([transition_counts, date_spine]).selectExpr(
        "*", f"if({had_users}, NULL, movement) AS line"
    )
    count_exprs = {
        f"total_origins_{transition}": f"{sign} * sum(if(movement = '{transition}', members, 0))"
        for transition, sign in _SIGNS.items()
    }
    sample_exprs = {
        f"sample_origins_{transition}": f"max(if(movement = '{transition}', array_join(sample, ','), ''))"
        for transition in _SAMPLED_TRANSITIONS
    }
    return aggregate(
        combined_df, [*group_cols, "line"], **count_exprs, **sample_exprs
    ).drop("line")


def _classify_site_transitions(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify the monthly transition per site and technology. Sites with no technologies count as not crawled."""
    stacks = build_site_stacks(pages, catalog).where("size(stack) > 0")
    stack_union_expr = (
        "array_union(coalesce(now.stack, array()), coalesce(before.stack, array()))"
    )
    transition_expr = """CASE
        WHEN before.stack IS NULL THEN 'adopted_new'
        WHEN now.stack IS NULL THEN 'deprecated_gone'
        WHEN NOT array_contains(before.stack, technology) THEN 'adopted_existing'
        WHEN NOT array_contains(now.stack, technology) THEN 'deprecated_existing'
        ELSE 'persisted' END"""
    return (
        join_previous_month(stacks, ["root_page"])
        .selectExpr("*", f"explode({stack_union_expr}) AS technology")
        .selectExpr("date", "technology", f"{transition_expr} AS movement", "root_page")
    )
