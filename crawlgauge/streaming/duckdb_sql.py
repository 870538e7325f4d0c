"""DuckDB reference queries that compute the expected contents of the live tables for tests."""

from crawlgauge.functions.duckdb_sql import HAS_REPORT, number, text
from crawlgauge.metrics.duckdb_sql import TOTAL_BYTES_HISTOGRAM

_STARTED_AT = rf"""try_strptime(
    regexp_extract({text("payload", "startedDateTime")}, '^\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
    '%Y-%m-%dT%H:%M:%SZ')"""

STREAM_LOAD_REQUESTS = """
SELECT date, client, type, count(*) AS request_rows, count(DISTINCT page) AS pages
FROM (SELECT DISTINCT * FROM staged_requests)
WHERE client IN ('desktop', 'mobile') AND is_root_page IS NOT NULL AND rank IS NOT NULL
GROUP BY ALL"""

STREAM_LATEST_PAGE_TESTS = f"""
SELECT date, client, page, {_STARTED_AT} AS started_at, wptid,
    {number("summary", "bytesTotal")} AS bytes_total
FROM staged_pages
QUALIFY row_number() OVER (PARTITION BY date, client, page
    ORDER BY started_at DESC NULLS LAST, wptid DESC NULLS LAST, bytes_total DESC NULLS LAST) = 1"""

STREAM_CRAWL_PROGRESS = f"""
SELECT date, client, date_trunc('hour', {_STARTED_AT}) AS hour_start, count(*) AS tests,
    count(*) FILTER (is_root_page) AS root_tests,
    count(*) FILTER ({number("metadata", "retry_count")} > 0) AS retries,
    count(*) FILTER (NOT {HAS_REPORT}) AS missing_reports
FROM staged_pages GROUP BY ALL"""

STREAM_PAGE_WEIGHT_HISTOGRAM = (
    f"SELECT * EXCLUDE (metric) FROM ({TOTAL_BYTES_HISTOGRAM})"
)
