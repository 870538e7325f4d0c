"""DuckDB reference SQL that produces the expected results for the backfill query tests."""

from crawlgauge.functions.duckdb_sql import (
    HISTOGRAM_ENTRIES,
    HISTOGRAM_FILES,
    TIMESERIES_ENTRIES,
    TIMESERIES_FILES,
    lax_number,
)

_IS_INTEGER_BIN_METRIC = """metric IN ('bytesCss', 'bytesFont', 'bytesHtml', 'bytesImg', 'bytesJs', 'bytesOther',
    'bytesTotal', 'bytesVideo', 'compileJs', 'evalJs', 'fcp', 'gzipSavings', 'imgSavings',
    'offscreenImages', 'optimizedImages', 'speedIndex', 'tcp', 'ttci')"""

BACKFILL_HISTOGRAM_FILES = f"""
SELECT * REPLACE (if({_IS_INTEGER_BIN_METRIC}, floor(volume + 0.5), volume) AS volume,
                  if({_IS_INTEGER_BIN_METRIC}, floor(bin + 0.5), bin) AS bin)
FROM {HISTOGRAM_ENTRIES}"""

BACKFILL_TIMESERIES_FILES = f"""
WITH examples AS (
    SELECT metric, entries[1] AS example FROM {TIMESERIES_FILES} WHERE len(entries) > 0
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY lens) = 1)
SELECT metric, lens, date, client, field, {lax_number("json_extract(e, '/' || field)")} AS value
FROM {TIMESERIES_ENTRIES}
JOIN (SELECT metric, unnest(json_keys(example)) AS field FROM examples) USING (metric)
WHERE field NOT IN ('client', 'date', 'timestamp')"""

BACKFILL_TIMESERIES_SUMMARY = f"""
SELECT metric,
    (SELECT count(*) FROM {TIMESERIES_ENTRIES} e WHERE e.metric = f.metric) AS rows_loaded,
    coalesce(list(path ORDER BY path) FILTER (entries IS NULL), []) AS failed_files
FROM {TIMESERIES_FILES} f GROUP BY metric"""

BACKFILL_RESUME = f"""
SELECT path, metric, lens, date, CASE
    WHEN metric LIKE 'bytes%' AND metric <> 'bytesTotal'
        AND sum(len(entries)) OVER (PARTITION BY metric) > 0 THEN 'skipped'
    WHEN entries IS NULL THEN 'failed' ELSE 'loaded' END AS status,
    coalesce(len(entries), 0) AS stored_rows
FROM {HISTOGRAM_FILES}"""
