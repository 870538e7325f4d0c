"""DuckDB reference implementations of the crawl queries, used to compute expected results in tests."""

from crawlgauge.functions.duckdb_sql import (
    CATALOG,
    REPAIRS,
    SITE_USES,
    extract,
    host,
    text,
)

_IS_KNOWN_CLIENT = "client IN ('desktop', 'mobile')"
_STAGED_TABLES = ("staged_pages", "staged_requests", "staged_css")

_STAGED_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS source, date, client, page, root_page, rank FROM {table}"
    for table in _STAGED_TABLES
)

LOAD_PAGES = f"""
SELECT date, client, page, is_root_page, root_page, rank, wptid, summary,
    if(dropped_entries IS NULL, technologies, repaired) AS technologies
FROM staged_pages LEFT JOIN {REPAIRS} USING (technologies)
WHERE {_IS_KNOWN_CLIENT}"""

LOAD_REQUESTS = f"""
SELECT date, client, page, count(*) AS request_rows, count(DISTINCT url) AS urls,
    sum(coalesce(len(request_headers), 0) + coalesce(len(response_headers), 0))::BIGINT
        AS header_entries,
    coalesce(sum(strlen(response_body)), 0)::BIGINT AS body_bytes
FROM staged_requests
WHERE {_IS_KNOWN_CLIENT} AND is_root_page IS NOT NULL AND rank IS NOT NULL
GROUP BY ALL"""

LOAD_STYLESHEETS = f"""
SELECT date, client, page, count(*) AS sheet_rows, count(DISTINCT url) AS urls,
    coalesce(sum(strlen(css)), 0)::BIGINT AS css_bytes
FROM staged_css WHERE {_IS_KNOWN_CLIENT} GROUP BY ALL"""

REPAIR_TECHNOLOGIES = f"""
SELECT date, client, page, wptid, repaired AS technologies, dropped_entries
FROM staged_pages JOIN {REPAIRS} USING (technologies)"""

READ_MONTH_SLICES = f"""
WITH sliced AS (
    SELECT source, strftime(date, '%Y%m')::BIGINT AS yyyymm, root_page AS site
    FROM ({_STAGED_ROWS}) WHERE rank <= 10000
    UNION ALL SELECT 'field_devices', yyyymm, origin FROM field_devices WHERE rank <= 10000
    UNION ALL SELECT 'field_countries', yyyymm, origin FROM field_countries WHERE rank <= 10000
    UNION ALL SELECT 'field_histograms', yyyymm, origin FROM field_histograms)
SELECT source, date, count(site) AS row_count, count(DISTINCT site) AS sites
FROM unnest({[*_STAGED_TABLES, "field_devices", "field_countries", "field_histograms"]}) AS s(source)
CROSS JOIN (VALUES (DATE '2025-04-01', 202504), (DATE '2025-05-01', 202505)) AS m(date, yyyymm)
LEFT JOIN sliced USING (source, yyyymm)
GROUP BY ALL"""

LATEST_CRAWL_VIEWS = f"""
WITH staged AS ({_STAGED_ROWS}),
views AS (
    SELECT source, today, (
        SELECT max(date) FROM staged s
        WHERE s.source = t.source AND date >= '2025-01-01' AND date BETWEEN today - 61 AND today
    ) AS date
    FROM unnest({list(_STAGED_TABLES)}) AS t(source),
        unnest(['2024-01-15', '2025-05-20', '2025-08-01', '2025-08-02']::DATE[]) AS d(today))
SELECT source, today, date, count(page) AS row_count, count(DISTINCT page) AS pages
FROM views LEFT JOIN staged USING (source, date)
GROUP BY ALL"""

TOP_SITES_SAMPLE = f"""
SELECT replace(source, 'staged_', '') || '_10k' AS table_name, client, page, count(*) AS row_count
FROM ({_STAGED_ROWS}) WHERE date = '2025-06-01' AND rank <= 10000
GROUP BY ALL"""

FEATURE_USAGE = """
WITH homes AS (SELECT * FROM staged_pages WHERE is_root_page AND rank IS NOT NULL),
counted AS (
    SELECT date, client, page, rank AS own_rank, features, threshold
    FROM homes JOIN (SELECT DISTINCT date, rank AS threshold FROM homes) USING (date)
    WHERE rank <= threshold),
totals AS (
    SELECT date, client, threshold, count(DISTINCT page) AS total_urls FROM counted GROUP BY ALL)
SELECT date, client, threshold AS rank, f.id AS id, f.feature AS feature, f.type AS type,
    count(DISTINCT page) AS num_urls, total_urls, num_urls / total_urls AS pct_urls,
    list(page ORDER BY own_rank, page)[:100] AS sample_urls
FROM (SELECT *, unnest(features) AS f FROM counted) JOIN totals USING (date, client, threshold)
GROUP BY date, client, threshold, f.id, f.feature, f.type, total_urls"""

TECHNOLOGY_CHURN = f"""
WITH current AS {SITE_USES},
crawls AS (SELECT DISTINCT date FROM staged_pages),
earlier AS (
    SELECT crawls.date, root_page, technology
    FROM crawls JOIN current ON current.date = crawls.date - INTERVAL 1 MONTH),
moves AS (
    SELECT *, 'persisted' AS move FROM (FROM current INTERSECT FROM earlier)
    UNION ALL SELECT *, 'existing' FROM (FROM current EXCEPT FROM earlier)
        SEMI JOIN earlier USING (date, root_page)
    UNION ALL SELECT *, 'new' FROM current ANTI JOIN earlier USING (date, root_page)
    UNION ALL SELECT *, 'dropped' FROM (FROM earlier EXCEPT FROM current)
        SEMI JOIN current USING (date, root_page)
    UNION ALL SELECT *, 'gone' FROM earlier ANTI JOIN current USING (date, root_page)),
lines AS (
    SELECT *, 'only' AS line FROM moves SEMI JOIN earlier USING (date, technology)
    UNION ALL SELECT *, move FROM moves ANTI JOIN earlier USING (date, technology)
    UNION ALL SELECT date, NULL, name, NULL, 'only' FROM crawls, {CATALOG})
SELECT date, technology,
    -count(*) FILTER (move = 'dropped') AS total_origins_deprecated_existing,
    -count(*) FILTER (move = 'gone') AS total_origins_deprecated_gone,
    count(*) FILTER (move = 'persisted') AS total_origins_persisted,
    count(*) FILTER (move = 'existing') AS total_origins_adopted_existing,
    count(*) FILTER (move = 'new') AS total_origins_adopted_new,
    coalesce(array_to_string(min(root_page, 5) FILTER (move = 'dropped'), ','), '')
        AS sample_origins_deprecated_existing,
    coalesce(array_to_string(min(root_page, 5) FILTER (move = 'existing'), ','), '')
        AS sample_origins_adopted_existing
FROM lines GROUP BY date, technology, line"""

PUBLIC_HASH_LIST = f"""
SELECT body_hash, type, count(host) AS num_origins,
    sum(100000 / nullif(best_rank, 0)) AS traffic_weighted_score,
    max(last_url) FILTER (host IS NOT NULL) AS sample_url
FROM (
    SELECT {text("payload", "_body_hash")} AS body_hash, type, {host("url")} AS host,
        min(rank) AS best_rank, max(url) AS last_url
    FROM staged_requests
    WHERE date = '2025-06-01' AND type IN ('script', 'css', 'font', 'wasm')
        AND {text("summary", "method")} = 'GET' AND body_hash IS NOT NULL
    GROUP BY ALL)
GROUP BY ALL HAVING num_origins >= 100"""

HTML_ELEMENT_POPULARITY = f"""
SELECT date, client, element, count(DISTINCT root_page) AS pages, total, pages / total AS pct,
    array_to_string(list_sort(list(DISTINCT page))[:5], ' ') AS sample_urls
FROM (SELECT *, unnest(json_keys({extract("custom_metrics.element_count")})) AS element
      FROM staged_pages)
JOIN (SELECT date, client, count(DISTINCT root_page) AS total FROM staged_pages GROUP BY ALL)
    USING (date, client)
GROUP BY date, client, element, total HAVING pages >= 10"""
