"""DuckDB reference queries that compute the expected results of the analyses in tests."""

from crawlgauge.functions.duckdb_sql import (
    HOME_PAGE_REQUESTS,
    HOME_PAGES,
    extract,
    host,
    number,
    text,
    whole,
)

_HOSTS = f"""(
SELECT *, lower({host("url")}) AS host, lower({host("root_page")}) AS site_host,
    {whole("payload", "_bytesIn")} AS received
FROM staged_requests)"""

THIRD_PARTY_HOSTS = f"""
SELECT date, client, host, count(*) AS requests, count(DISTINCT root_page) AS sites,
    sites / everyone AS site_share,
    coalesce(sum(received) FILTER (received >= 0), 0)::BIGINT AS bytes
FROM {_HOSTS}
JOIN (SELECT date, client, count(DISTINCT root_page) AS everyone FROM staged_requests GROUP BY ALL)
    USING (date, client)
WHERE host <> coalesce(site_host, '')
GROUP BY date, client, host, everyone"""

HOST_DEPENDENCIES = (
    f"SELECT DISTINCT site_host, host FROM {_HOSTS} WHERE site_host <> host"
)

LINKED_SITE_GROUPS = f"""
WITH RECURSIVE rare AS (
    SELECT * FROM (
        SELECT DISTINCT {text("payload", "_body_hash")} AS body_hash, root_page
        FROM staged_requests WHERE type IN ('script', 'css') AND starts_with(url, root_page))
    QUALIFY count(*) OVER (PARTITION BY body_hash) BETWEEN 2 AND 10),
links AS MATERIALIZED (
    SELECT a.root_page AS near, b.root_page AS far FROM rare a JOIN rare b USING (body_hash)),
reached(root_page, other) AS (
    SELECT root_page, root_page FROM staged_requests
    UNION SELECT root_page, far FROM reached JOIN links ON near = other)
SELECT root_page, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""

RESPONSE_HEADER_ADOPTION = f"""
WITH documents AS (SELECT * FROM {HOME_PAGE_REQUESTS} WHERE is_main_document)
SELECT date, client, lens, lower(h.name) AS header, count(DISTINCT page) AS pages, total_pages,
    pages / total_pages AS share
FROM (SELECT *, unnest(response_headers) AS h FROM documents)
JOIN (SELECT date, client, lens, count(DISTINCT page) AS total_pages FROM documents GROUP BY ALL)
    USING (date, client, lens)
WHERE h.name IS NOT NULL
GROUP BY date, client, lens, header, total_pages"""

CSS_PROPERTY_USAGE = f"""
WITH RECURSIVE rules(date, client, page, rule) AS (
    SELECT date, client, page, unnest(json_extract({extract("css")}, '$.stylesheet.rules[*]'))
    FROM staged_css
    UNION ALL SELECT date, client, page, unnest(json_extract(rule, '$.rules[*]')) FROM rules),
declared AS (
    SELECT date, client, page, {text("d", "property")} AS name
    FROM (SELECT *, unnest(json_extract(rule, '$.declarations[*]')) AS d FROM rules))
SELECT date, client, if(name LIKE '--%', name, lower(name)) AS property, count(*) AS declarations,
    count(DISTINCT page) AS pages, pages / everyone AS share
FROM declared
JOIN (SELECT date, client, count(DISTINCT page) AS everyone FROM staged_css GROUP BY ALL)
    USING (date, client)
WHERE name IS NOT NULL
GROUP BY date, client, property, everyone"""

PAGE_WEIGHT_REGRESSIONS = f"""
WITH weights AS (
    SELECT date, client, page, max({whole("summary", "bytesTotal")})::BIGINT AS bytes
    FROM staged_pages WHERE is_root_page GROUP BY ALL HAVING bytes > 0),
grown AS (
    SELECT later.date, later.client, later.page, earlier.date AS previous_date,
        earlier.bytes AS previous_bytes, later.bytes, later.bytes - earlier.bytes AS growth
    FROM weights later ASOF JOIN weights earlier
    ON later.client = earlier.client AND later.page = earlier.page AND later.date > earlier.date)
SELECT date, client,
    row_number() OVER (PARTITION BY date, client ORDER BY growth DESC, page) AS position,
    page, previous_date, previous_bytes, bytes, growth
FROM grown WHERE growth > 0 QUALIFY position <= 100"""

QUARTERLY_WEIGHTS = f"""
SELECT date_trunc('quarter', date)::DATE AS quarter_start, client, lens, list(weight) AS weights
FROM (SELECT *, {number("summary", "bytesTotal")} AS weight FROM {HOME_PAGES})
WHERE weight > 0 GROUP BY ALL"""

RESPONSE_BODY_SEARCH = r"""
WITH searches(search, wanted, pattern) AS (VALUES
    ('doctype', 'html', '(?i)<!DOCTYPE html'), ('document_write', 'script', 'document\.write\('),
    ('long_number', 'script', '[0-9]{3,}'), ('non_ascii', NULL, '[^\x00-\x7F]'))
SELECT date, client, search, count(*) AS bodies, count(*) FILTER (found > 0) AS matching_bodies,
    sum(found)::BIGINT AS matches, count(DISTINCT root_page) FILTER (found > 0) AS sites,
    sites / count(DISTINCT root_page) AS site_share, min(url) FILTER (found > 0) AS sample_url
FROM (SELECT *, len(regexp_extract_all(response_body, pattern)) AS found FROM staged_requests, searches
      WHERE response_body IS NOT NULL AND (wanted IS NULL OR type = wanted))
GROUP BY date, client, search"""

RESOURCE_CACHE_LIFETIMES = rf"""
WITH requests AS (
    SELECT date, client, type, url, {text("payload", "_body_hash")} AS hash,
        [lower(trim(piece, ' ')) FOR piece IN flatten([regexp_split_to_array(h.value, '[,\n]')
            FOR h IN response_headers IF lower(h.name) = 'cache-control'])] AS pieces
    FROM staged_requests),
resources AS MATERIALIZED (
    SELECT date, client, type, url, list(DISTINCT hash ORDER BY hash) AS hashes,
        min(if(list_has_any(pieces, ['no-store', 'no-cache']), 0,
            list_min([p[9:]::DOUBLE FOR p IN pieces IF regexp_full_match(p, 'max-age=[0-9]+')]))) AS lifetime
    FROM requests WHERE hash IS NOT NULL GROUP BY ALL)
SELECT a.date, a.client, a.type,
    CASE WHEN a.lifetime IS NULL THEN 'unstated' WHEN a.lifetime = 0 THEN 'uncached'
         WHEN a.lifetime <= 86400 THEN 'short' ELSE 'long' END AS policy,
    count(*) AS resources, count(b.url) AS seen_again, count(*) FILTER (a.hashes = b.hashes) AS unchanged
FROM resources a LEFT JOIN resources b ON b.date = a.date + INTERVAL 1 MONTH AND a.client = b.client
    AND a.url = b.url AND a.type IS NOT DISTINCT FROM b.type
GROUP BY ALL"""

_PEER_METRIC_VALUES = " UNION ALL ".join(
    f"SELECT *, '{metric}' AS metric, {number('summary', key)} AS v FROM staged_pages WHERE is_root_page"
    for metric, key in dict(
        bytesTotal="bytesTotal", bytesJs="bytesJS", reqTotal="reqTotal", ol="onLoad"
    ).items()
)

PAGE_PEER_STANDING = f"""
SELECT metric, date, client, lens, page, value, count(*) OVER peer_group AS peers,
    rank() OVER (peer_group ORDER BY value) - 1 AS smaller, 100 * smaller / peers AS percentile
FROM (SELECT metric, date, client, page, max(v) AS value FROM ({_PEER_METRIC_VALUES}) WHERE v > 0 GROUP BY ALL)
JOIN (SELECT DISTINCT date, client, page, lens FROM {HOME_PAGES}) USING (date, client, page)
WINDOW peer_group AS (PARTITION BY metric, date, client, lens)"""
