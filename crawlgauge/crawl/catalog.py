"""SQL views over the three published crawl tables and the latest crawl in each.

The views are defined as SQL text over the table paths. Spark re-resolves them for every statement,
so a long-running session sees newly loaded and removed data without a refresh. The latest date is
selected by a subquery on the partition column, so partition pruning limits the scan to that month.
"""

from datetime import date

from pyspark.sql import SparkSession

from crawlgauge.crawl.latest import EARLIEST_CRAWL, END_OF_CRAWLS, MAX_AGE_DAYS, VIEWS
from crawlgauge.functions.literals import aliased, literal
from crawlgauge.sources.store import Store

# Per-client counts of pages, first-seen pages, requests and stylesheets in the latest crawl.
NEWEST_CRAWL_SUMMARY = """
WITH activity AS (
    SELECT date, client, page, true AS tested, 0L AS requests, 0L AS sheets FROM latest_pages
    UNION ALL SELECT date, client, page, false, 1L, 0L FROM latest_requests
    UNION ALL SELECT date, client, page, false, 0L, 1L FROM latest_css
), per_page AS (
    SELECT date, client, page, sum(requests) AS requests, sum(sheets) AS sheets
    FROM activity GROUP BY date, client, page HAVING bool_or(tested)
), debuts AS (
    SELECT client, page, min(date) AS debut FROM crawl_pages GROUP BY client, page
)
SELECT date, client, count(*) AS pages, count_if(debut = date) AS new_pages,
    sum(requests) AS request_rows, sum(sheets) AS sheet_rows
FROM per_page JOIN debuts USING (client, page) GROUP BY date, client"""


def open_catalog(
    spark: SparkSession, store_path: str, today: date | None = None
) -> list[str]:
    """Register temporary views for the store at ``store_path`` and return their names.

    A latest view is empty if its most recent crawl is stale as of ``today``, which defaults to each
    statement's execution date. Missing tables are created empty so that their views have a schema.
    """
    store = Store(spark, store_path)
    today_expr = literal(today) if today else "current_date()"
    is_fresh = f"""date BETWEEN date_sub({today_expr}, {MAX_AGE_DAYS}) AND {today_expr}
        AND date >= {literal(EARLIEST_CRAWL)} AND date < {literal(END_OF_CRAWLS)}"""
    queries = {}
    for view, table in VIEWS.items():
        store.create(table)
        # Cast partition columns explicitly because Spark infers their types from directory names.
        casts = {
            key: f"CAST({key} AS {table.schema[key].dataType.simpleString()})"
            for key in table.partition_by
        }
        columns = ", ".join(
            aliased({name: casts.get(name, f"`{name}`") for name in table.schema.names})
        )
        queries[table.name] = (
            f"SELECT {columns} FROM {table.format}.`{store.path(table).replace('`', '``')}`"
        )
        queries[view] = (
            f"SELECT * FROM {table.name} WHERE date = (SELECT max(date) FROM {table.name} WHERE {is_fresh})"
        )
    for name, query in queries.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return list(queries)
