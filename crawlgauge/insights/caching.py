"""Compare declared cache lifetimes with how often resources are unchanged a month later."""

from pyspark.sql import DataFrame

from crawlgauge.crawl.hashes import BODY_HASH
from crawlgauge.functions.literals import literal
from crawlgauge.operators.frames import (
    aggregate,
    with_parsed_json,
    with_columns_evaluated_once,
)

SHORT_LIFETIME_SECONDS = 86_400

# Ordered from most to least restrictive. A resource gets the strictest policy among its requests.
POLICIES = ("uncached", "short", "long", "unstated")

_HEADER_NAME = r"(?i)\Acache-control\z"
_DIRECTIVE = r"(?i)(?<![^,\n]) *+(?:no-store|no-cache|max-age=([0-9]++)) *+(?![^,\n])"


def cache_lifetimes(requests: DataFrame) -> DataFrame:
    """Count total, recurring and unchanged resources per date, client, type and cache policy.

    A resource is a URL, and is unchanged if it has the same set of body hashes a month later. The sets
    are compared one hash at a time, to avoid collecting all hashes of a URL whose body differs on every page.
    """
    resource_keys = ["date", "client", "type", "url"]
    hashed = with_columns_evaluated_once(
        with_parsed_json(requests, "payload"), body_hash=BODY_HASH
    ).where("body_hash IS NOT NULL")
    # Emit each request twice: for its own month, and as the next-month observation for the previous month.
    stack_expr = (
        f"stack(2, date, {_policy_index()}, false, add_months(date, -1), NULL, true)"
    )
    observations = (
        hashed.selectExpr(
            *resource_keys, "body_hash", f"{stack_expr} AS (month, policy, later)"
        )
        .where("NOT later OR day(month) = day(date)")
        .selectExpr("* EXCEPT (date)", "month AS date")
    )
    bodies = aggregate(
        observations,
        [*resource_keys, "body_hash"],
        policy="min(policy)",
        later="bool_or(later)",
    )
    resources = aggregate(
        bodies,
        resource_keys,
        strictest="min(policy)",
        again="bool_or(later)",
        same="bool_and(later AND policy IS NOT NULL)",
    )
    policy_literals = ", ".join(map(literal, POLICIES))
    return aggregate(
        resources.where("strictest IS NOT NULL").selectExpr(
            "*", f"array({policy_literals})[strictest] AS policy"
        ),
        ["date", "client", "type", "policy"],
        resources="count(*)",
        seen_again="count_if(again)",
        unchanged="count_if(same)",
    )


def _policy_index() -> str:
    """Build a SQL expression that maps a request's Cache-Control headers to an index into ``POLICIES``."""
    header_values = f"filter(response_headers, header -> header.name RLIKE {literal(_HEADER_NAME)}).value"
    max_ages = f"regexp_extract_all(array_join({header_values}, ','), {literal(_DIRECTIVE)}, 1)"
    seconds = "double('0' || age)"
    policy = f"CASE WHEN {seconds} = 0 THEN 0 WHEN {seconds} <= {SHORT_LIFETIME_SECONDS} THEN 1 ELSE 2 END"
    return f"nvl(array_min(transform({max_ages}, age -> {policy})), 3)"
