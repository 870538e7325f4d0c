"""DuckDB SQL reference queries that provide the expected results for the technology query tests."""

from collections.abc import Mapping

from crawlgauge.functions.duckdb_sql import (
    CATALOG,
    REPAIRS,
    SITE_USES,
    extract,
    number,
    whole,
)

_CELL = "date, geo, client, rank, technology, version"
_ROW = "date, geo, rank, technology, version"
_SITE = "date, client, root_page"
_VERSION = r"'[0-9]+(\.[0-9]+)?'"
_MONTH = "date = '2025-05-01'"

_VISITS = """(
SELECT f.* EXCLUDE (date, rank), strptime(yyyymm::VARCHAR, '%Y%m')::DATE AS date, r.name AS rank,
    if(device = 'desktop', 'desktop', 'mobile') AS client, origin || '/' AS root_page
FROM (SELECT *, 'ALL' AS geo FROM field_devices UNION ALL BY NAME
      SELECT c.*, coalesce(name, country_code) AS geo
      FROM field_countries c LEFT JOIN country_names USING (country_code)) f,
    (VALUES ('ALL', NULL), ('Top 1k', 1000), ('Top 10k', 10000), ('Top 100k', 100000),
        ('Top 1M', 1000000), ('Top 10M', 10000000)) AS r(name, worst)
WHERE device IN ('desktop', 'phone') AND (worst IS NULL OR f.rank <= worst))"""

_LABELLED = f"""(
WITH known AS (
    SELECT {_SITE}, summary, lighthouse, t FROM staged_pages, unnest(technologies) AS u(t)
    WHERE t.technology IN (SELECT name FROM tech_catalog))
SELECT {_SITE}, summary, lighthouse, 'ALL' AS technology, 'ALL' AS version FROM staged_pages
UNION ALL SELECT * EXCLUDE (t), t.technology, 'ALL' FROM known
UNION ALL SELECT * EXCLUDE (t, i), t.technology, regexp_extract(i, {_VERSION})
    FROM known, unnest(t.info) AS v(i) WHERE regexp_matches(i, {_VERSION}))"""

_MEMBERS = f"""(
SELECT * FROM (SELECT DISTINCT {_SITE}, technology, version FROM {_LABELLED})
JOIN {_VISITS} USING ({_SITE}))"""

_ORIGINS = """{desktop: count(DISTINCT root_page) FILTER (client = 'desktop'),
    mobile: count(DISTINCT root_page) FILTER (client = 'mobile')}"""

TECH_CUBE = (
    f"SELECT {_CELL}, count(DISTINCT root_page) AS origins FROM {_MEMBERS} GROUP BY ALL"
)

TECH_ADOPTION = f"SELECT {_ROW}, {_ORIGINS} AS adoption FROM {_MEMBERS} GROUP BY ALL"


def _grade_columns(metric: str) -> list[str]:
    grades = (
        ("small", "medium", "large") if metric == "cls" else ("fast", "avg", "slow")
    )
    return [f"{grade}_{metric}" for grade in grades]


def _has_data_sql(metric: str) -> str:
    return f"{' + '.join(_grade_columns(metric))} > 0"


def _is_good_sql(metric: str) -> str:
    return f"{_grade_columns(metric)[0]} / nullif({' + '.join(_grade_columns(metric))}, 0) >= 0.75"


_MEASURES = ("lcp", "cls", "fid", "fcp", "ttfb", "inp")
_MEASURE_COUNTS = ", ".join(
    f"count(*) FILTER ({_is_good_sql(m)}) AS good_{m}, count(*) FILTER ({_has_data_sql(m)}) AS any_{m}"
    for m in _MEASURES
)

TECH_VITALS = f"""
SELECT {_CELL},
    count(*) FILTER ({_is_good_sql("lcp")} AND {_is_good_sql("cls")} AND if(year(date) < 2024,
        {_is_good_sql("fid")} OR fast_fid IS NULL, {_is_good_sql("inp")} OR fast_inp IS NULL)) AS good_cwv,
    count(*) FILTER ({_has_data_sql("lcp")} AND {_has_data_sql("cls")}) AS eligible_cwv, {_MEASURE_COUNTS}
FROM {_MEMBERS} GROUP BY {_CELL}"""


def _medians_sql(expressions: Mapping[str, str], shown: str) -> str:
    averages = ", ".join(f"avg({expr}) AS {name}" for name, expr in expressions.items())
    medians = ", ".join(
        f"{shown.format(f'list_sort(list({name}))[(count({name}) + 1) // 2]')} AS {name}"
        for name in expressions
    )
    return f"""
SELECT {_CELL}, {medians}
FROM (SELECT {_SITE}, technology, version, {averages} FROM {_LABELLED} GROUP BY ALL)
JOIN {_VISITS} USING ({_SITE})
GROUP BY {_CELL}"""


TECH_LAB_SCORES = _medians_sql(
    {
        f"median_score_{name.replace('-', '_')}": number(
            "lighthouse", "categories", name, "score"
        )
        for name in ("accessibility", "best-practices", "performance", "seo")
    },
    shown="{}",
)

TECH_PAGE_WEIGHT = _medians_sql(
    {
        "median_bytes_total": whole("summary", "bytesTotal"),
        "median_bytes_js": whole("summary", "bytesJS"),
        "median_bytes_images": whole("summary", "bytesImg"),
    },
    shown="round({})::BIGINT",
)


def _nested_editions_sql(
    flat_sql: str, field: str, value: str, names: list[str], clients: list[str]
) -> str:
    def entry_sql(name: str) -> str:
        client_fields = (
            f"{client}: any_value({{{value}: {value}_{name}}}) FILTER (client = '{client}')"
            for client in clients
        )
        return f"{{name: '{name}', {', '.join(client_fields)}}}"

    return f"""
SELECT * REPLACE (if(edition = 'legacy', NULL, version) AS version)
FROM (VALUES ('table'), ('current'), ('legacy')) AS editions(edition),
    (SELECT {_ROW}, [{", ".join(map(entry_sql, names))}] AS {field} FROM ({flat_sql}) GROUP BY ALL)
WHERE edition <> 'legacy' OR version = 'ALL'"""


TECH_LAB_SCORES_NESTED = _nested_editions_sql(
    TECH_LAB_SCORES,
    "lighthouse",
    "median_score",
    ["accessibility", "best_practices", "performance", "seo"],
    ["desktop", "mobile"],
)

TECH_PAGE_WEIGHT_NESTED = _nested_editions_sql(
    TECH_PAGE_WEIGHT,
    "page_weight",
    "median_bytes",
    ["total", "js", "images"],
    ["mobile", "desktop"],
)

TECH_AUDITS = f"""
WITH categories AS (
    SELECT lighthouse, unnest(json_keys({extract("lighthouse", "categories")})) AS category
    FROM (SELECT DISTINCT lighthouse FROM staged_pages)),
listed AS MATERIALIZED (
    SELECT lighthouse, category, json_extract_string(ref, '$.id') AS id
    FROM (SELECT *, unnest(json_extract(
              json_extract(lighthouse, '/categories/' || category), '$.auditRefs[*]')) AS ref
          FROM categories)
    WHERE coalesce(json_extract_string(ref, '$.group'), '') NOT IN ('metrics', 'hidden')),
passes AS (
    SELECT DISTINCT {_SITE}, technology, version, category, id
    FROM {_LABELLED} JOIN listed USING (lighthouse)
    WHERE {number("json_extract(listed.lighthouse, '/audits/' || id)", "score")} = 1),
counts AS (
    SELECT {_ROW}, category, id, {_ORIGINS} AS sites
    FROM passes JOIN {_VISITS} USING ({_SITE}) GROUP BY ALL)
SELECT {_ROW}, coalesce(list(
    {{category: category, id: id, mobile: {{pass_origins: sites.mobile}},
      desktop: {{pass_origins: sites.desktop}}}} ORDER BY category, id
) FILTER (id IS NOT NULL), []) AS audits
FROM (SELECT DISTINCT {_ROW} FROM {_MEMBERS}) LEFT JOIN counts USING ({_ROW})
GROUP BY {_ROW}"""


def _vital_struct_sql(name: str, good: str, tested: str) -> str:
    client_agg = f"any_value({{good_number: {good}, tested: {tested}}}) FILTER"
    return f"""{{name: '{name}', desktop: {client_agg} (client = 'desktop'),
        mobile: {client_agg} (client = 'mobile')}}"""


EXPORT_TECH_DOCUMENTS = f"""
WITH documents AS MATERIALIZED (
    SELECT date::VARCHAR AS date, geo, rank, technology, version,
        [{_vital_struct_sql("overall", "good_cwv", "eligible_cwv")},
         {", ".join(_vital_struct_sql(m.upper(), f"good_{m}", f"any_{m}") for m in _MEASURES)}] AS vitals
    FROM ({TECH_VITALS}) WHERE {_MONTH} GROUP BY {_ROW})
SELECT 'current' AS edition, * FROM documents
UNION ALL SELECT 'legacy', * REPLACE (NULL AS version) FROM documents WHERE version = 'ALL'"""

TECH_VERSIONS = f"""
SELECT technology, version, {_ORIGINS} AS origins
FROM {_MEMBERS} WHERE {_MONTH} AND geo = 'ALL' GROUP BY ALL"""

TECH_RANKS = f"""
SELECT rank, count(DISTINCT root_page) FILTER (client = 'mobile') AS mobile_origins
FROM {_MEMBERS} WHERE {_MONTH} AND geo = 'ALL' GROUP BY ALL"""

TECH_GEOS = f"""
SELECT geo, count(DISTINCT root_page) FILTER (client = 'mobile') AS mobile_origins
FROM {_MEMBERS} WHERE {_MONTH} GROUP BY ALL"""

TECH_DIRECTORY = f"""
SELECT technology, description, icon,
    list_aggregate(list_sort(list_distinct(categories)), 'string_agg', ', ') AS category,
    categories AS category_obj, origins
FROM ({TECH_VERSIONS}) LEFT JOIN {CATALOG} ON name = technology
WHERE version = 'ALL' AND (len(categories) > 0 OR technology = 'ALL')"""

TECH_CATEGORY_DIRECTORY = f"""
WITH counted AS MATERIALIZED (
    SELECT client, root_page, if(dropped_entries IS NULL, technologies, repaired) AS detections
    FROM staged_pages LEFT JOIN {REPAIRS} USING (technologies)
    SEMI JOIN (FROM {_VISITS} WHERE geo = 'ALL') USING ({_SITE})
    WHERE {_MONTH}),
sites AS (
    SELECT category, {_ORIGINS} AS origins
    FROM counted, unnest(detections) AS u(t), unnest(t.categories) AS c(category) GROUP BY ALL),
members AS (
    SELECT listed AS category, list(technology ORDER BY mobile DESC, technology) AS technologies
    FROM (SELECT DISTINCT technology, origins.mobile AS mobile, unnest(category_obj) AS listed
          FROM ({TECH_DIRECTORY}))
    GROUP BY ALL)
SELECT category, description, origins, technologies
FROM sites JOIN members USING (category) JOIN tech_categories ON name = category
UNION ALL SELECT 'ALL', NULL, {_ORIGINS}, NULL FROM counted"""

TECHNOLOGY_PAIRS = f"""
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY date, technology) AS users FROM {SITE_USES})
SELECT date, a.technology AS technology_a, b.technology AS technology_b, count(*) AS sites,
    a.users AS sites_a, b.users AS sites_b, sites * everyone / (sites_a * sites_b) AS lift
FROM uses a JOIN uses b USING (date, root_page)
JOIN (SELECT date, count(DISTINCT root_page) AS everyone FROM staged_pages GROUP BY date)
    USING (date)
WHERE a.technology < b.technology
GROUP BY date, a.technology, b.technology, a.users, b.users, everyone"""

_A_MONTH_LATER = "* REPLACE ((date + INTERVAL 1 MONTH)::DATE AS date)"

TECHNOLOGY_MIGRATIONS = f"""
WITH current AS (
    SELECT uses.*, category FROM {SITE_USES} uses
    JOIN (SELECT name, unnest(categories) AS category FROM tech_catalog) ON name = technology),
earlier AS (SELECT {_A_MONTH_LATER} FROM current)
SELECT date, category, dropped.technology AS from_technology, adopted.technology AS to_technology,
    count(DISTINCT root_page) AS sites
FROM (FROM earlier EXCEPT FROM current) dropped
JOIN (FROM current EXCEPT FROM earlier) adopted USING (date, root_page, category)
GROUP BY ALL"""

TECHNOLOGY_VERSION_MOVES = f"""
WITH current AS (
    SELECT date, root_page, technology,
        max(string_split(version || '.0', '.')[:2]::HUGEINT[]) AS newest
    FROM {_LABELLED} WHERE version <> 'ALL' GROUP BY ALL)
SELECT date, technology, count(*) FILTER (current.newest > earlier.newest) AS upgraded,
    count(*) FILTER (current.newest < earlier.newest) AS downgraded,
    count(*) FILTER (current.newest = earlier.newest) AS unchanged
FROM current JOIN (SELECT {_A_MONTH_LATER} FROM current) earlier USING (date, root_page, technology)
GROUP BY ALL"""

VITALS_AFTER_ADOPTION = f"""
WITH paint AS (
    SELECT * FROM (SELECT date, origin || '/' AS root_page, min(p75_lcp) AS lcp
                   FROM field_devices WHERE device = 'phone' GROUP BY ALL)
    SEMI JOIN staged_pages USING (date, root_page)),
changes AS (
    SELECT date, root_page, paint.lcp - earlier.lcp AS change
    FROM paint JOIN (SELECT {_A_MONTH_LATER} FROM paint) earlier USING (date, root_page)),
current AS {SITE_USES},
previous AS (SELECT {_A_MONTH_LATER} FROM current),
moves AS (
    SELECT *, 'kept' AS movement FROM (FROM current INTERSECT FROM previous)
    UNION ALL SELECT *, 'adopted' FROM (FROM current EXCEPT FROM previous)
    UNION ALL SELECT *, 'dropped' FROM (FROM previous EXCEPT FROM current))
SELECT date, technology, movement, count(*) AS sites, count(*) FILTER (change < 0) AS improved,
    avg(change) AS mean_change_ms
FROM moves JOIN changes USING (date, root_page) WHERE change IS NOT NULL GROUP BY ALL"""

EXACT_TECHNOLOGY_REACH = f"""
SELECT technology, period, count(DISTINCT root_page) AS sites
FROM (SELECT *, unnest([date::VARCHAR, 'ALL']) AS period FROM {SITE_USES}) GROUP BY ALL"""

SITE_TECHNOLOGY_HISTORY = f"""
WITH crawls AS (
    SELECT *, row_number() OVER site AS nth, lead(date) OVER site AS following
    FROM (SELECT DISTINCT root_page, date FROM staged_pages) WINDOW site AS (PARTITION BY root_page ORDER BY date)),
uses AS (
    SELECT *, nth - row_number() OVER (PARTITION BY root_page, technology ORDER BY date) AS period
    FROM {SITE_USES} JOIN crawls USING (root_page, date))
SELECT root_page, technology, min(date) AS first_seen, max(date) AS last_seen, count(*) AS crawls,
    arg_max_null(following, date) AS ended_on
FROM uses GROUP BY root_page, technology, period"""
