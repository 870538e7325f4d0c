"""DuckDB SQL reference implementations of the data quality checks, used for comparison in tests."""

from itertools import combinations

from crawlgauge.functions.duckdb_sql import (
    HISTOGRAM_ENTRIES,
    HISTOGRAM_FILES,
    TIMESERIES_ENTRIES,
    lax_number,
    number,
    text,
)
from crawlgauge.metrics import duckdb_sql as metrics

_PERCENTILES = ("p10", "p25", "p50", "p75", "p90")

_DETECTION_PROBLEMS = """(
WITH detections AS (SELECT date, client, page, unnest(technologies) AS t FROM staged_pages)
SELECT *, 'unknown_technology' AS problem FROM detections
WHERE t.technology IS NOT NULL AND t.technology NOT IN (SELECT name FROM tech_catalog)
UNION ALL SELECT detections.*, 'unknown_category' FROM detections, unnest(t.categories) AS u(c)
WHERE c IS NOT NULL AND c NOT IN (SELECT name FROM tech_categories)
UNION ALL SELECT *, 'no_categories' FROM detections WHERE len(t.categories) = 0)"""

CHECK_PAGES_PER_CLIENT = """
SELECT date, client, count(DISTINCT page) AS cnt_pages, cnt_pages < 20000000 AS failed
FROM staged_pages GROUP BY date, client"""

CHECK_CORRUPTED_TECHNOLOGIES = f"""
SELECT date, count(DISTINCT page) AS cnt_pages, cnt_pages > 200 AS failed
FROM (SELECT DISTINCT date FROM staged_pages) LEFT JOIN {_DETECTION_PROBLEMS} USING (date)
GROUP BY date"""

CORRUPTED_TECHNOLOGY_BREAKDOWN = f"""
SELECT date, client, t.technology AS technology, problem, count(DISTINCT page) AS cnt_pages,
    list_sort(list(DISTINCT page))[:3] AS sample_pages
FROM {_DETECTION_PROBLEMS} GROUP BY ALL"""

CHECK_PAGE_KEYS = """
WITH counted AS (
    SELECT date, client, 'test' AS kind FROM staged_pages
    UNION ALL SELECT date, client, 'page' FROM staged_pages GROUP BY date, client, page
    UNION ALL SELECT date, client, 'repeated' FROM staged_pages GROUP BY date, client, page
        HAVING count(*) > 1
    UNION ALL SELECT date, client, 'silent' FROM staged_pages
        ANTI JOIN staged_requests USING (date, client, page) GROUP BY date, client, page
    UNION ALL SELECT date, client, 'request' FROM staged_requests
    UNION ALL SELECT date, client, 'orphan' FROM staged_requests
        ANTI JOIN staged_pages USING (date, client, page)
    UNION ALL SELECT date, client, 'mismatched' FROM staged_requests
        SEMI JOIN staged_pages a USING (date, client, page)
        ANTI JOIN staged_pages b USING (date, client, page, rank, is_root_page))
SELECT date, client, count(*) FILTER (kind = 'test') AS page_rows,
    count(*) FILTER (kind = 'page') AS pages,
    count(*) FILTER (kind = 'repeated') AS repeated_pages,
    count(*) FILTER (kind = 'silent') AS pages_without_requests,
    count(*) FILTER (kind = 'request') AS request_rows,
    count(*) FILTER (kind = 'orphan') AS orphan_requests,
    count(*) FILTER (kind = 'mismatched') AS mismatched_requests
FROM counted GROUP BY ALL"""

CHECK_JSON_VALUES = rf"""
WITH members AS (
    SELECT date, source, unnest(map_entries(doc::MAP(VARCHAR, JSON))) AS m
    FROM (SELECT date, unnest(['summary', 'payload']) AS source,
              unnest([TRY_CAST(summary AS JSON), TRY_CAST(payload AS JSON)]) AS doc
          FROM staged_pages)
    WHERE json_type(doc) = 'OBJECT'),
kinds AS (
    SELECT date, source, m.key AS json_key, {number("m.value")} AS plain,
        nullif(regexp_extract({text("m.value")}, '^-?\d+(\.\d+)?$'), '')::DOUBLE AS quoted,
        coalesce(json_type(m.value), 'NULL') = 'NULL' AS is_null
    FROM members)
SELECT date, source, json_key, count(plain) AS numbers, count(quoted) AS numeric_texts,
    count(*) FILTER (is_null) AS json_nulls,
    count(*) - numbers - numeric_texts - json_nulls AS others,
    sum(plain) AS safe_sum, sum(coalesce(plain, quoted)) AS lax_sum,
    count(*) = numbers + json_nulls AS strict_ok
FROM kinds GROUP BY date, source, json_key"""

CHECK_COUNTRY_COVERAGE = """
SELECT yyyymm, count(DISTINCT country_code) AS cnt_countries, cnt_countries < 236 AS failed
FROM (SELECT yyyymm, country_code FROM field_countries UNION ALL SELECT 202506, NULL)
GROUP BY yyyymm"""

CHECK_DEVICE_COVERAGE = """
SELECT date, count(DISTINCT device) AS cnt_devices, count(DISTINCT rank) AS cnt_ranks,
    NOT (cnt_devices = 3 AND cnt_ranks = 10) AS failed
FROM (SELECT date, device, rank FROM field_devices UNION ALL SELECT DATE '2025-06-01', NULL, NULL)
GROUP BY date"""

CHECK_CRAWL_COVERAGE = """
SELECT yyyymm, visited.client, r.name AS rank, count(DISTINCT origin) AS origins,
    count(DISTINCT root_page) AS crawled, crawled / origins AS coverage
FROM (SELECT *, CASE device WHEN 'desktop' THEN 'desktop' WHEN 'phone' THEN 'mobile' END AS client
      FROM field_devices) visited
JOIN (VALUES ('ALL', NULL), ('Top 1k', 1e3), ('Top 10k', 1e4), ('Top 100k', 1e5), ('Top 1M', 1e6),
    ('Top 10M', 1e7)) AS r(name, worst) ON worst IS NULL OR visited.rank <= worst
LEFT JOIN staged_pages p ON strftime(p.date, '%Y%m')::BIGINT = yyyymm
    AND p.client = visited.client AND root_page = origin || '/'
WHERE visited.client IS NOT NULL
GROUP BY yyyymm, visited.client, r.name"""

CHECK_HISTOGRAM_DRIFT = f"""
WITH bins AS (
    FROM ({metrics.PAGE_BYTES_HISTOGRAMS}) UNION ALL FROM ({metrics.REQUEST_COUNT_HISTOGRAMS})
    UNION ALL FROM ({metrics.LOAD_TIMING_HISTOGRAMS}) UNION ALL FROM ({metrics.SCRIPT_TIMING_HISTOGRAMS})
    UNION ALL FROM ({metrics.BYTE_SAVINGS_HISTOGRAMS})),
charts AS MATERIALIZED (
    SELECT metric, date, client, lens, flatten(list(repeat([coalesce(bin, -1e99)], volume))) AS sample
    FROM bins GROUP BY ALL)
SELECT a.metric, a.date, a.client, a.lens, len(a.sample) AS volume, len(b.sample) AS previous_volume,
    list_max([abs(len([v FOR v IN a.sample IF v <= cut]) / len(a.sample)
                  - len([v FOR v IN b.sample IF v <= cut]) / len(b.sample))
              FOR cut IN list_distinct(a.sample || b.sample)]) AS distance,
    distance > greatest(0.05, 1.95 * sqrt(1 / volume + 1 / previous_volume)) AS failed
FROM charts a JOIN charts b ON a.metric = b.metric AND a.client = b.client AND a.lens = b.lens
    AND a.date = b.date + INTERVAL 1 MONTH"""

CHECK_REPORT_GAPS = rf"""
WITH files AS MATERIALIZED {HISTOGRAM_FILES},
days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
         FROM files)
SELECT metric, lens, date, CASE
    WHEN path IS NULL THEN 'missing'
    WHEN len(entries) = 0 OR regexp_full_match(content, '\s*') THEN 'empty'
    ELSE 'corrupt' END AS reason
FROM (SELECT DISTINCT metric, lens FROM files) CROSS JOIN days
LEFT JOIN files USING (metric, lens, date)
WHERE (day(date) = 1 OR (day(date) = 15 AND year(date) <= 2018)) AND coalesce(len(entries), 0) = 0"""

CHECK_QUANTILE_ORDER = f"""
SELECT metric, lens, date, client,
    {", ".join(f"{lax_number('e', name)} AS {name}" for name in _PERCENTILES)}
FROM {TIMESERIES_ENTRIES}
WHERE {" OR ".join(f"{lower} > {higher}" for lower, higher in combinations(_PERCENTILES, 2))}"""

CHECK_CDF_INTEGRITY = f"""
SELECT metric, lens, date, client, bins,
    coalesce(len([i FOR i IN range(1, len(cdfs)) IF cdfs[i + 1] < cdfs[i]]), 0) AS decreases,
    cdfs[-1] AS last_cdf, coalesce(decreases = 0 AND last_cdf = 1, false) AS passed
FROM (SELECT metric, lens, date, client, count(*) AS bins,
          list(cdf ORDER BY bin NULLS FIRST, cdf) FILTER (cdf IS NOT NULL) AS cdfs
      FROM {HISTOGRAM_ENTRIES} GROUP BY ALL)"""

CHECK_VOLUME_TOTALS = f"""
SELECT metric, lens, date, client, total_volume, urls, CASE
    WHEN urls IS NULL THEN 'unknown' WHEN total_volume = urls THEN 'ok'
    WHEN total_volume < urls THEN 'short' ELSE 'excess' END AS status
FROM (SELECT metric, lens, date, client, sum(coalesce(volume, 0)) AS total_volume
      FROM {HISTOGRAM_ENTRIES} WHERE metric LIKE 'bytes%' OR metric LIKE 'req%' GROUP BY ALL)
LEFT JOIN (
    SELECT lens, date, client, {lax_number("e", "urls")} AS urls
    FROM {TIMESERIES_ENTRIES} WHERE metric = 'numUrls'
    QUALIFY row_number() OVER (PARTITION BY lens, date, client ORDER BY position) = 1
) USING (lens, date, client)"""
