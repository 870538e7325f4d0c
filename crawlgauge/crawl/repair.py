"""Repair corrupt technology detections using the technology catalog.

A page's technology list is corrupt if it contains a technology missing from the catalog, or a
category that the catalog does not assign to that technology. The repair keeps only known
technologies, preserving their order and version strings and taking their categories from the
catalog. If none remain, the list is set to null.

The catalog is embedded in the query plan as a literal and each list is repaired within its row.
This avoids shuffling pages, which can be megabytes each.
"""

import json
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit, transform, try_element_at

from crawlgauge.crawl.tables import PAGES
from crawlgauge.functions.dates import Months
from crawlgauge.functions.literals import is_in
from crawlgauge.operators.history import collect_dates
from crawlgauge.sources.store import Store, Table

# The catalog is curated by hand and has a few thousand entries. Far more indicates the wrong input table.
MAX_CATALOG_ROWS = 100_000

REPAIR_LOG = Table(
    "technology_repairs",
    """date date, client string, page string, wptid string,
    technologies array<struct<technology: string, categories: array<string>, info: array<string>>>
        COMMENT 'The list after the repair',
    dropped_entries bigint COMMENT 'How many detections were removed'""",
    partition_by=("date",),
)


def repair_pages(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Repair ``technologies`` and add ``dropped_entries``, which is null for rows that needed no repair."""
    buckets, num_buckets = _build_bucketed_lookup(catalog)

    def with_catalog_entry(entry: Column) -> Column:
        bucket = buckets[(F.crc32(entry.technology) % num_buckets).cast("int")]
        return entry.withField("listing", try_element_at(bucket, entry.technology))

    allowed_categories = (
        "array_append(coalesce(entry.listing.categories, array()), NULL)"
    )
    is_invalid = f"entry.listing IS NULL OR array_size(array_except(entry.categories, {allowed_categories})) > 0"
    repaired_entry = "struct(entry.technology, entry.listing.categories, entry.info)"
    return (
        pages.withColumn("entries", transform("technologies", with_catalog_entry))
        .selectExpr(
            "*",
            f"exists(entries, entry -> entry.technology IS NOT NULL AND ({is_invalid})) AS corrupt",
            f"transform(filter(entries, entry -> entry.listing IS NOT NULL), entry -> {repaired_entry}) AS kept",
        )
        .withColumn(
            "technologies",
            expr("if(corrupt, if(size(kept) > 0, kept, NULL), technologies)"),
        )
        .selectExpr(
            *pages.columns,
            "if(corrupt, bigint(size(entries) - size(kept)), NULL) AS dropped_entries",
        )
    )


def _build_bucketed_lookup(catalog: DataFrame) -> tuple[Column, int]:
    """Split the catalog into one small map per hash bucket, since Spark map lookups are linear scans."""
    entries = catalog.select("name", "categories").limit(MAX_CATALOG_ROWS + 1).collect()
    if len(entries) > MAX_CATALOG_ROWS:
        raise ValueError(
            f"The technology catalog has more than {MAX_CATALOG_ROWS} rows"
        )
    buckets = [{} for _ in range(len(entries) // 4 + 1)]
    for name, categories in entries:
        buckets[crc32(name.encode()) % len(buckets)][name] = {"categories": categories}
    schema = "array<map<string, struct<categories: array<string>>>>"
    return from_json(lit(json.dumps(buckets)), schema), len(buckets)


def repair_stored_pages(store: Store, catalog: DataFrame, months: Months) -> DataFrame:
    """Repair already published months, for example after a catalog correction.

    Only partitions with corrupt rows are rewritten. The changed rows are first logged to the
    ``technology_repairs`` table and are returned from there. All partitions are replaced atomically,
    so an interrupted run loses no data, even if it is no longer in staging, and a rerun completes it.
    """
    repaired_pages = repair_pages(store.read(PAGES, date=months), catalog)
    changed_pages = repaired_pages.where("dropped_entries IS NOT NULL")
    affected_months = collect_dates(changed_pages)
    repair_log = store.publish(REPAIR_LOG, changed_pages, date=affected_months)
    store.rewrite(PAGES, repaired_pages.where(is_in("date", affected_months)))
    return repair_log
