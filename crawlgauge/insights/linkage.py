"""Infer common ownership of sites that host the same rare scripts or stylesheets."""

from pyspark.sql import DataFrame

from crawlgauge.crawl.hashes import BODY_HASH
from crawlgauge.operators.components import connected_components
from crawlgauge.operators.frames import (
    aggregate,
    with_parsed_json,
    with_columns_evaluated_once,
)
from crawlgauge.sources.scratch import Scratch

# A body found on more sites than this is treated as a shared library, not as evidence of common ownership.
MAX_SITES_OF_RARE_BODY = 10


def site_links(
    requests: DataFrame, max_sites: int = MAX_SITES_OF_RARE_BODY
) -> DataFrame:
    """Build edges (``a``, ``b``) between sites that host the same rare response body.

    Linking each site to the body's first site gives the same components as linking all pairs. Each task emits
    at most ``max_sites + 1`` sites per body, which is enough to rule out a common body and limits skew.
    """
    first_party = requests.where(
        "type IN ('script', 'css') AND startswith(url, root_page)"
    )
    body_sites = (
        with_columns_evaluated_once(
            with_parsed_json(first_party, "payload"), body_hash=BODY_HASH
        )
        .where("body_hash IS NOT NULL")
        .select("body_hash", "root_page")
        .distinct()
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY body_hash ORDER BY root_page) AS nth"
    )
    capped_sites = body_sites.selectExpr("*", row_number_expr).where(
        f"nth <= {max_sites + 1:d}"
    )
    bodies = aggregate(
        capped_sites, ["body_hash"], sites="sort_array(collect_list(root_page))"
    )
    return bodies.where(f"size(sites) <= {max_sites:d}").selectExpr(
        "sites[0] AS a", f"explode(slice(sites, 2, {max_sites:d})) AS b"
    )


def linked_site_groups(requests: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each site to a group identified by its first member. Unlinked sites form singleton groups."""
    groups = connected_components(site_links(requests), scratch).withColumnRenamed(
        "node", "root_page"
    )
    return (
        requests.select("root_page")
        .distinct()
        .join(groups, "root_page", "left")
        .selectExpr(
            "root_page",
            "nvl(component, root_page) AS group_id",
            "nvl(size, 1) AS group_size",
        )
    )
