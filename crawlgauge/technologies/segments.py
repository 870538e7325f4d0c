"""Dimensions of the technology cube.

Field data assigns a site to *segments* (country, rank group), and its pages determine its
*labels* (technology, version). Each of these dimensions also has the rollup value ``ALL``.

Rank groups are cumulative. A *band* holds the ranks that a group adds to the previous group, so bands
are disjoint and each group is the union of all bands up to and including its own.
"""

from pyspark.sql import DataFrame

from crawlgauge.functions.dates import Months
from crawlgauge.functions.literals import array_of, literal
from crawlgauge.functions.urls import home_page
from crawlgauge.functions.vitals import IS_CRAWLED_DEVICE, client_for_device
from crawlgauge.operators.frames import union_all
from crawlgauge.operators.stacks import VERSION_PATTERN, get_catalog_technologies
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import COUNTRY_NAMES, FIELD_COUNTRIES, FIELD_DEVICES

SITE_KEY = ["yyyymm", "client", "root_page"]
LABEL_COLUMNS = ["technology", "version"]
CELL_KEY = ["date", "geo", "client", "rank", *LABEL_COLUMNS]

# The fields of a page's technologies that are needed to derive its labels.
DETECTIONS = "arrays_zip(technologies.technology, technologies.info)"

# The maximum rank (inclusive) of each rank group.
RANK_GROUPS = {
    "Top 1k": 1_000,
    "Top 10k": 10_000,
    "Top 100k": 100_000,
    "Top 1M": 1_000_000,
    "Top 10M": 10_000_000,
}


def read_worldwide_visits(inputs: Inputs, months: Months) -> DataFrame:
    """Read worldwide field data, adding the crawl join keys and setting ``geo`` to ALL."""
    return _add_crawl_join_keys(inputs.read(FIELD_DEVICES, months), geo="'ALL'")


def read_visits_by_geo(inputs: Inputs, months: Months) -> DataFrame:
    """Union ``read_worldwide_visits`` with per-country rows, using the country code when the name is missing."""
    country_visits = inputs.read(FIELD_COUNTRIES, months)
    visits_with_names = country_visits.join(
        inputs.read(COUNTRY_NAMES), "country_code", "left"
    )
    by_country = _add_crawl_join_keys(
        visits_with_names, geo="coalesce(name, country_code)"
    )
    return union_all([read_worldwide_visits(inputs, months), by_country])


def _add_crawl_join_keys(visits: DataFrame, geo: str) -> DataFrame:
    return visits.where(IS_CRAWLED_DEVICE).selectExpr(
        "*",
        f"{client_for_device('device')} AS client",
        f"{home_page('origin')} AS root_page",
        f"{geo} AS geo",
    )


def with_rank_band(visits: DataFrame) -> DataFrame:
    """Replace ``rank`` with its ``band`` index. Null ranks are assigned to the last band."""
    when_clauses = " ".join(
        f"WHEN rank <= {max_rank} THEN {band}"
        for band, max_rank in enumerate(RANK_GROUPS.values())
    )
    return visits.selectExpr(
        "* EXCEPT (rank)", f"CASE {when_clauses} ELSE {len(RANK_GROUPS)} END AS band"
    )


def explode_rank_groups(df: DataFrame, end_band: str = "NULL") -> DataFrame:
    """Explode each row into one row per ``rank`` group that includes its ``band`` but not ``end_band``."""
    groups = [*RANK_GROUPS, "ALL"]
    matching_groups = f"slice({array_of(groups)}, band + 1, coalesce({end_band}, {len(groups)}) - band)"
    return df.selectExpr("* EXCEPT (band)", f"explode({matching_groups}) AS rank")


def explode_labels(pages: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Explode pages into one row per label occurrence. ``technologies`` must hold the ``DETECTIONS`` projection.

    Every page gets the label (ALL, ALL). Each detection found in the catalog adds (name, ALL)
    and one (name, version) per version string. Without a catalog, only (ALL, ALL) is emitted.
    """
    if catalog is None:
        return pages.selectExpr("*", "'ALL' AS technology", "'ALL' AS version")
    rollup_detection = "named_struct('technology', 'ALL', 'info', NULL)"
    detections = f"concat(array({rollup_detection}), coalesce(technologies, array()))"
    version = f"if(nth = 0, text, regexp_extract(text, {literal(VERSION_PATTERN)}, 0))"
    return (
        pages.selectExpr("*", f"posexplode({detections}) AS (position, detection)")
        .selectExpr("*", "detection.technology", "detection.info")
        .join(get_catalog_technologies(catalog), "technology", "left")
        .where("known OR position = 0")
        .selectExpr(
            "*",
            "posexplode(concat(array('ALL'), coalesce(info, array()))) AS (nth, text)",
        )
        .selectExpr(*pages.columns, "technology", f"{version} AS version")
        .where("version <> ''")
    )
