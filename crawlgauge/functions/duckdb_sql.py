"""Shared DuckDB SQL fragments used by each package's ``duckdb_sql`` module.

Those modules are reference implementations of the queries. They use simple SQL, are not designed
to scale, and share no code with the Spark jobs. The tests run both and compare the results.
"""


def extract(column: str, *keys: str) -> str:
    """Extract the JSON value at a key path from a string column, or null if the JSON is invalid."""
    path = "".join(f'."{key}"' for key in keys)
    return f"json_extract(TRY_CAST({column} AS JSON), '${path}')"


def number(column: str, *keys: str) -> str:
    value = extract(column, *keys)
    return f"(CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value}::DOUBLE END)"


def whole(column: str, *keys: str) -> str:
    value = number(column, *keys)
    return f"(CASE WHEN {value} = floor({value}) THEN {value} END)"


def text(column: str, *keys: str) -> str:
    value = extract(column, *keys)
    return f"(CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END)"


def lax_number(column: str, *keys: str) -> str:
    string_value = text(column, *keys)
    is_numeric = (
        rf"regexp_full_match({string_value}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')"
    )
    return f"coalesce({number(column, *keys)}, CASE WHEN {is_numeric} THEN {string_value}::DOUBLE END)"


def percent(numerator: str, denominator: str, decimals: int = 2) -> str:
    """Compute a percentage, rounded half up using integer arithmetic."""
    scale = 10**decimals
    return f"(({200 * scale} * {numerator} + {denominator}) // nullif(2 * {denominator}, 0) / {scale})"


def host(url: str) -> str:
    authority = f"regexp_extract({url}, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)"
    return f"nullif(regexp_replace(regexp_replace({authority}, '^.*@', ''), ':[0-9]*$', ''), '')"


def distribution(
    volume_query: str, partition_by: str = "metric, date, client, lens"
) -> str:
    """Add pdf and cdf columns to a query that returns a volume per group and bin."""
    return f"""
SELECT *, sum(pdf) OVER (PARTITION BY {partition_by} ORDER BY bin NULLS FIRST) AS cdf
FROM (SELECT *, volume / nullif(sum(volume) OVER (PARTITION BY {partition_by}), 0) AS pdf
      FROM ({volume_query}))"""


HAS_REPORT = "coalesce(json(TRY_CAST(lighthouse AS JSON))::VARCHAR <> '{}', false)"

HOME_PAGES = """(
SELECT staged_pages.*, lens, strftime(date, '%Y%m')::BIGINT AS yyyymm
FROM staged_pages, (VALUES
    ('all', NULL, NULL), ('top1k', 1000, NULL), ('top10k', 10000, NULL),
    ('top100k', 100000, NULL), ('top1m', 1000000, NULL), ('drupal', NULL, 'Drupal'),
    ('magento', NULL, 'Magento'), ('wordpress', NULL, 'WordPress')) AS l(lens, worst, used)
WHERE is_root_page AND (lens = 'all' OR rank <= worst
    OR list_contains([t.technology FOR t IN technologies], used)))"""

HOME_PAGE_REQUESTS = f"""(
SELECT r.*, lens
FROM staged_requests r JOIN {HOME_PAGES} p USING (date, client, page, is_root_page, rank))"""

CATALOG = "(SELECT DISTINCT * FROM tech_catalog)"

SITE_USES = """(
SELECT DISTINCT date, root_page, t.technology AS technology
FROM staged_pages, unnest(technologies) AS u(t)
WHERE t.technology IN (SELECT name FROM tech_catalog))"""

# Maps each distinct corrupt technology list to its repaired version.
REPAIRS = f"""(
SELECT technologies,
    list({{technology: t.technology, categories: c.categories, info: t.info}} ORDER BY position)
        FILTER (c.name IS NOT NULL) AS repaired,
    count(*) FILTER (c.name IS NULL) AS dropped_entries
FROM (SELECT technologies, unnest(technologies) AS t,
          generate_subscripts(technologies, 1) AS position
      FROM (SELECT DISTINCT technologies FROM staged_pages))
LEFT JOIN {CATALOG} c ON c.name = t.technology
GROUP BY technologies
HAVING bool_or(t.technology IS NOT NULL AND (c.name IS NULL OR len(
    [k FOR k IN t.categories IF k IS NOT NULL AND list_contains(c.categories, k) IS NOT TRUE]) > 0)))"""

_LENS_FOLDER = "(?:(drupal|magento|top100k|top10k|top1k|top1m|wordpress)/)?"
_ENTRIES = """CASE WHEN json_type(TRY_CAST(content AS JSON)) = 'ARRAY' THEN
    CASE WHEN len([e FOR e IN json_type(content, '$[*]') IF e <> 'OBJECT']) = 0
    THEN json_extract(content, '$[*]') END END"""

HISTOGRAM_FILES = rf"""(
SELECT path, content, p.metric AS metric, coalesce(nullif(p.lens, ''), 'all') AS lens,
    try_strptime(p.day, '%Y_%m_%d')::DATE AS date, {_ENTRIES} AS entries
FROM (SELECT *, regexp_extract(path, '^reports/{_LENS_FOLDER}(\d\d\d\d_\d\d_\d\d)/([^/]+)\.json$',
          ['lens', 'day', 'metric']) AS p FROM report_files)
WHERE date BETWEEN '2011-06-01' AND '2026-07-01'
    AND (day(date) = 1 OR (day(date) = 15 AND year(date) <= 2018)))"""

HISTOGRAM_ENTRIES = f"""(
SELECT metric, lens, date, json_extract_string(e, '$.client') AS client,
    {", ".join(f"{lax_number('e', key)} AS {key}" for key in ("volume", "bin", "pdf", "cdf"))}
FROM (SELECT metric, lens, date, unnest(entries) AS e FROM {HISTOGRAM_FILES}))"""

TIMESERIES_FILES = rf"""(
SELECT path, p.metric AS metric, coalesce(nullif(p.lens, ''), 'all') AS lens, {_ENTRIES} AS entries
FROM (SELECT *, regexp_extract(path, '^reports/{_LENS_FOLDER}([^/]+)\.json$',
          ['lens', 'metric']) AS p FROM report_files)
WHERE p.metric <> '')"""

TIMESERIES_ENTRIES = rf"""(
SELECT metric, lens, position, e, json_extract_string(e, '$.client') AS client,
    try_strptime(regexp_extract({text("e", "date")}, '^\d\d\d\d_\d\d_\d\d$'), '%Y_%m_%d')::DATE AS date
FROM (SELECT metric, lens, unnest(entries) AS e, generate_subscripts(entries, 1) AS position
      FROM {TIMESERIES_FILES})
WHERE date IS NOT NULL)"""
