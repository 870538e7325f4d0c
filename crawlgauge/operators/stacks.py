"""Technology detections and per-site technology stacks."""

from pyspark.sql import DataFrame

from crawlgauge.operators.frames import aggregate

# Matches a version at the granularity used in reports: major or major.minor.
VERSION_PATTERN = r"([0-9]+)(?:\.([0-9]+))?"


def get_catalog_technologies(catalog: DataFrame) -> DataFrame:
    """Return one row per catalog ``technology``, with its ``listed_categories`` and ``known`` set to true."""
    return catalog.selectExpr(
        "name AS technology", "categories AS listed_categories", "true AS known"
    ).distinct()


def get_known_detections(
    pages: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    """Return ``columns``, ``technology`` and ``info`` for each detection with a match in the catalog."""
    detections = pages.selectExpr(*columns, "inline(technologies)").drop("categories")
    return detections.join(
        catalog.selectExpr("name AS technology"), "technology", "left_semi"
    )


def build_site_stacks(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate detected catalog technologies into a sorted ``stack`` per ``date`` and ``root_page``.

    A stack may be empty. Its length is bounded by the catalog size, regardless of the site's page count.
    """
    detections = pages.selectExpr(
        "date", "root_page", "explode_outer(technologies.technology) AS technology"
    ).join(get_catalog_technologies(catalog), "technology", "left")
    return aggregate(
        detections,
        ["root_page", "date"],
        stack="sort_array(collect_set(if(known, technology, NULL)))",
    )
