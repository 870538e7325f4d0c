"""Lookup tables for the report's menus: technologies, categories, versions, ranks and countries.

Each is a snapshot of one month, built from that month's nested adoption rows and fully overwritten on publish.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col

from crawlgauge.concurrency import run_concurrently
from crawlgauge.crawl.repair import repair_pages
from crawlgauge.functions.dates import yyyymm
from crawlgauge.functions.literals import struct_of
from crawlgauge.functions.vitals import CLIENTS
from crawlgauge.operators.frames import aggregate, create_small_df, union_all
from crawlgauge.sources.exports import export_documents
from crawlgauge.sources.store import Store, Table
from crawlgauge.technologies.nesting import ORIGINS
from crawlgauge.technologies.segments import SITE_KEY

_ALL_GEOS_AND_RANKS_FILTER = "geo = 'ALL' AND rank = 'ALL'"
_ALL_TECHNOLOGIES_FILTER = "technology = 'ALL' AND version = 'ALL'"
_FLAT_ORIGINS_SCHEMA = "desktop_origins bigint, mobile_origins bigint"


@dataclass(frozen=True)
class Directory:
    """A lookup table, its document collection and an optional flattened table for dashboards."""

    table: Table
    collection: str
    flat_table: Table | None = None

    def publish(self, df: DataFrame, store: Store, exports: Store) -> DataFrame:
        """Overwrite the tables and exported documents, and return the stored rows."""
        stored_df = store.publish(self.table, df)
        writes = [
            partial(export_documents, exports, f"current/{self.collection}", stored_df)
        ]
        if self.flat_table:
            writes.append(
                partial(store.replace, self.flat_table, _flatten_origins(stored_df))
            )
        run_concurrently(store.spark, writes)
        return stored_df


def _flatten_origins(df: DataFrame) -> DataFrame:
    columns = {f"{client}_origins": col(f"origins.{client}") for client in CLIENTS}
    if "technologies" in df.columns:
        columns["technologies"] = array_join("technologies", ", ")
    return df.withColumns(columns)


_DETAILS_SCHEMA = "technology string, description string, icon string, category string"

TECHNOLOGIES = Directory(
    Table(
        "tech_directory",
        f"{_DETAILS_SCHEMA}, category_obj array<string>, origins {ORIGINS.type}",
    ),
    "technologies",
    Table(
        "tech_directory_flat",
        f"{_DETAILS_SCHEMA}, category_obj array<string>, {_FLAT_ORIGINS_SCHEMA}",
    ),
)
CATEGORIES = Directory(
    Table(
        "tech_category_directory",
        f"category string, description string, origins {ORIGINS.type}, technologies array<string>",
    ),
    "categories",
    Table(
        "tech_category_directory_flat",
        f"category string, description string, {_FLAT_ORIGINS_SCHEMA}, technologies string",
    ),
)
VERSIONS = Directory(
    Table(
        "tech_versions", f"technology string, version string, origins {ORIGINS.type}"
    ),
    "versions",
)
RANKS = Directory(Table("tech_ranks", "rank string, mobile_origins bigint"), "ranks")
GEOS = Directory(Table("tech_geos", "geo string, mobile_origins bigint"), "geos")

DIRECTORIES = (TECHNOLOGIES, CATEGORIES, VERSIONS, RANKS, GEOS)


def versions(adoption_df: DataFrame) -> DataFrame:
    """Return the site counts for each detected technology and version."""
    return adoption_df.where(_ALL_GEOS_AND_RANKS_FILTER).selectExpr(
        "technology", "version", "adoption AS origins"
    )


def ranks(adoption_df: DataFrame) -> DataFrame:
    """Return the mobile site count for each rank group."""
    worldwide_df = adoption_df.where(f"geo = 'ALL' AND {_ALL_TECHNOLOGIES_FILTER}")
    return worldwide_df.selectExpr("rank", "adoption.mobile AS mobile_origins")


def geos(adoption_df: DataFrame) -> DataFrame:
    """Return the mobile site count for each country."""
    all_ranks_df = adoption_df.where(f"rank = 'ALL' AND {_ALL_TECHNOLOGIES_FILTER}")
    return all_ranks_df.selectExpr("geo", "adoption.mobile AS mobile_origins")


def technologies(adoption_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the detected technologies that have a category, with their catalog details, plus the ALL total."""
    category_text_expr = "array_join(sort_array(array_distinct(categories)), ', ')"
    details_df = (
        catalog_df.where("array_size(categories) > 0")
        .distinct()
        .selectExpr(
            "name AS technology",
            "description",
            "icon",
            f"if(array_max(categories) IS NULL, NULL, {category_text_expr}) AS category",
            "categories AS category_obj",
        )
    )
    return (
        versions(adoption_df)
        .where("version = 'ALL'")
        .join(details_df, "technology", "left")
        .where("category_obj IS NOT NULL OR technology = 'ALL'")
        .select(*details_df.columns, "origins")
    )


def count_category_origins(
    pages_df: DataFrame, visits_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Count visited sites per category using repaired detections. The null category holds the overall total.

    These cannot be derived from the cube: a site with two technologies in one category counts only once.
    """
    detections_df = pages_df.selectExpr(
        f"{yyyymm('date')} AS yyyymm", "client", "root_page", "technologies"
    )
    categories_expr = "array_compact(flatten(array_compact(technologies.categories)))"
    # Shuffle only each site's few categories rather than its detections. The join reuses that partitioning.
    categories_df = repair_pages(detections_df, catalog_df).selectExpr(
        *SITE_KEY, f"explode_outer({categories_expr}) AS category"
    )
    visited_df = aggregate(
        categories_df, SITE_KEY, categories="collect_set(category)"
    ).join(visits_df.select(*SITE_KEY).distinct(), SITE_KEY)
    site_categories_df = visited_df.selectExpr(
        "client", "root_page", "explode(array_append(categories, NULL)) AS category"
    )
    # Ensure the total row exists even for a month with no sites.
    total_df = create_small_df(pages_df.sparkSession, [(None,)], "category string")
    client_counts_expr = struct_of(
        {client: f"count_if(client = '{client}')" for client in CLIENTS}
    )
    return aggregate(
        union_all([site_categories_df.distinct(), total_df]),
        ["category"],
        origins=client_counts_expr,
    )


def categories(
    origins_df: DataFrame, technologies_df: DataFrame, descriptions_df: DataFrame
) -> DataFrame:
    """Return the known categories in use, with technologies by descending mobile site count, plus the ALL total.

    Args:
        origins_df: Output of ``count_category_origins``.
        technologies_df: Output of ``technologies``.
    """
    category_technologies_df = aggregate(
        technologies_df.selectExpr(
            "technology",
            "origins.mobile",
            "explode(array_distinct(category_obj)) AS category",
        ),
        ["category"],
        technologies="sort_array(collect_list(struct(-mobile, technology))).technology",
    )
    details_df = category_technologies_df.join(
        descriptions_df.withColumnRenamed("name", "category"), "category"
    )
    return (
        origins_df.join(details_df, "category", "left")
        .where("technologies IS NOT NULL OR category IS NULL")
        .selectExpr(
            "nvl(category, 'ALL') AS category", "description", "origins", "technologies"
        )
    )
