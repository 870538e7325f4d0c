"""HTML element usage across sites."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from crawlgauge.functions.jsonvalues import document
from crawlgauge.operators.frames import aggregate, create_small_df, with_parsed_json
from crawlgauge.operators.samples import top_n_per_group
from crawlgauge.sources.exports import export_json_arrays, json_object_sql
from crawlgauge.sources.report_files import report_path
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store, Table

# Element names below this threshold are mostly typos and site-specific custom elements.
MIN_SITES = 10

SAMPLE_PAGES = 5

ELEMENT_POPULARITY = Table(
    "html_element_popularity",
    """date date, client string, element string,
    pages bigint COMMENT 'Distinct sites with the element on any page',
    total bigint COMMENT 'All distinct sites',
    pct double COMMENT 'pages over total, from 0 to 1',
    sample_urls string COMMENT 'Some pages with the element, separated by spaces'""",
    partition_by=("date",),
)

_ELEMENT_COUNT_FIELD = "custom_metrics.element_count"


def element_popularity(
    pages: DataFrame, scratch: Scratch, min_sites: int = MIN_SITES
) -> DataFrame:
    """Compute the share of sites using each element, per date and client.

    The parsed element names are materialized in ``scratch`` because both the counts and samples use them.
    """
    crawl_cols = ["date", "client"]
    group_cols = ["element", *crawl_cols]
    parsed_df = with_parsed_json(pages, _ELEMENT_COUNT_FIELD).selectExpr(
        *crawl_cols,
        "root_page",
        "page",
        f"{document(_ELEMENT_COUNT_FIELD).keys()} AS elements",
    )
    exploded_df = scratch.keep_compact(parsed_df, "elements").selectExpr(
        "*", "explode(elements) AS element"
    )
    site_counts = aggregate(exploded_df, group_cols, pages="count(DISTINCT root_page)")
    sample_pages = top_n_per_group(
        exploded_df.select(*group_cols, "page").distinct(),
        group_cols,
        "page",
        SAMPLE_PAGES,
    )
    samples = aggregate(
        sample_pages,
        group_cols,
        sample_urls="array_join(sort_array(collect_list(page)), ' ')",
    )
    return (
        site_counts.where(f"pages >= {min_sites:d}")
        .join(samples, group_cols)
        .join(
            aggregate(pages, crawl_cols, total="count(DISTINCT root_page)"), crawl_cols
        )
        .selectExpr(
            *crawl_cols,
            "element",
            "pages",
            "total",
            "pages / total AS pct",
            "sample_urls",
        )
    )


def publish_element_popularity(
    pages: DataFrame, store: Store, months: Sequence[date], export_folder: str
) -> DataFrame:
    """Overwrite the partitions for ``months`` and export each as JSON, sorted by descending usage."""
    with Scratch(store.spark) as scratch:
        published_df = store.publish(
            ELEMENT_POPULARITY, element_popularity(pages, scratch), date=months
        )
    paths = {month: report_path("htmlElementPopularity", day=month) for month in months}
    entry_expr = json_object_sql(
        *(column for column in published_df.columns if column != "date")
    )
    entries = published_df.selectExpr("*", f"{entry_expr} AS entry").join(
        create_small_df(store.spark, paths.items(), "date date, path string"), "date"
    )
    export_json_arrays(
        entries, "pct DESC, client, element", list(paths.values()), export_folder
    )
    return published_df
