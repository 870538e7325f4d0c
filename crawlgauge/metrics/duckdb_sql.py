"""DuckDB reference queries that produce the expected results for the metric query tests."""

from collections.abc import Mapping

from crawlgauge.backfill.duckdb_sql import BACKFILL_HISTOGRAM_FILES
from crawlgauge.functions.duckdb_sql import (
    HAS_REPORT,
    HOME_PAGE_REQUESTS,
    HOME_PAGES,
    TIMESERIES_ENTRIES,
    TIMESERIES_FILES,
    distribution,
    extract,
    lax_number,
    number,
    percent,
    text,
    whole,
)

_POINT = "date, client, lens"
_TYPES = {
    "Css": "Css",
    "Font": "Font",
    "Html": "Html",
    "Img": "Img",
    "Js": "JS",
    "Other": "Other",
    "Total": "Total",
    "Video": "Video",
}
_OF_1000 = (1000, (100, 250, 500, 750, 900))
_OF_1001 = (1001, (101, 251, 501, 751, 901))


def _select_per_metric(rows: str, selects: Mapping[str, str]) -> str:
    """Union one SELECT per metric over ``rows``, exposed as the ``observed`` CTE."""
    union = " UNION ALL ".join(
        f"(SELECT '{metric}' AS metric, {_POINT}, {select})"
        for metric, select in selects.items()
    )
    return f"WITH observed AS MATERIALIZED {rows} {union}"


def _histograms_sql(
    metrics: Mapping[str, tuple[str, str, str]], bin_type: str, rows: str = HOME_PAGES
) -> str:
    """Build a histogram query. Each metric maps to (value aliased as ``v``, row filter, bin expression)."""
    selects = {
        metric: f"({bin_expr})::{bin_type} AS bin, count(*) AS volume "
        f"FROM (SELECT {_POINT}, {value} AS v FROM observed) WHERE {row_filter} GROUP BY ALL"
        for metric, (value, row_filter, bin_expr) in metrics.items()
    }
    return distribution(_select_per_metric(rows, selects))


def _percentiles_sql(
    metrics: Mapping[str, tuple[str, str, int | None]], cuts: tuple = _OF_1001
) -> str:
    """Build a percentile query. Each metric maps to (value aliased as ``v``, row filter, divisor)."""
    num_quantiles, offsets = cuts

    def build_percentile_columns(divisor: int | None) -> str:
        percentile_exprs = (
            f"list_sort(list(v))[ceil({k} / {num_quantiles} * count(v))::BIGINT]"
            for k in offsets
        )
        scaled_exprs = (
            f"round({v} * 100 / {divisor}) / 100" if divisor else v
            for v in percentile_exprs
        )
        return ", ".join(
            f"{v} AS p{percentile}"
            for v, percentile in zip(scaled_exprs, (10, 25, 50, 75, 90))
        )

    selects = {
        metric: f"{build_percentile_columns(divisor)} FROM (SELECT *, {value} AS v FROM observed) "
        f"WHERE {row_filter} GROUP BY {_POINT}"
        for metric, (value, row_filter, divisor) in metrics.items()
    }
    return _select_per_metric(HOME_PAGES, selects)


def _shares_sql(metrics: Mapping[str, tuple[str, str]], rows: str = HOME_PAGES) -> str:
    """Build a percentage query. Each metric maps to (numerator condition, row filter)."""
    selects = {
        metric: f"{percent(f'count(*) FILTER ({condition})', 'count(*)')} AS percent "
        f"FROM observed WHERE {row_filter} GROUP BY {_POINT}"
        for metric, (condition, row_filter) in metrics.items()
    }
    return _select_per_metric(rows, selects)


def _audit_value_sql(audit_id: str, key: str) -> str:
    return number("lighthouse", "audits", audit_id, key)


def _savings_sql(audit_id: str) -> str:
    savings_bytes = whole(
        "lighthouse", "audits", audit_id, "details", "overallSavingsBytes"
    )
    legacy_savings_kb = whole(
        "lighthouse", "audits", audit_id, "extendedInfo", "value", "wastedKb"
    )
    return f"coalesce({savings_bytes}, 1024 * {legacy_savings_kb})"


_BYTES = {
    f"bytes{name}": number("summary", f"bytes{key}") for name, key in _TYPES.items()
}
_COUNTS = {f"req{name}": number("summary", f"req{key}") for name, key in _TYPES.items()}
_SAVINGS = {
    "gzipSavings": number("payload", "_gzip_savings"),
    "imgSavings": number("payload", "_image_savings"),
    "offscreenImages": _savings_sql("offscreen-images"),
    "optimizedImages": _savings_sql("uses-optimized-images"),
}
_KILOBYTE_BINS = {
    "bytesImg": "floor(v / 102400) * 100",
    "bytesTotal": "floor(v / 102400) * 100",
    "gzipSavings": "floor(v / 2048) * 2",
}
_TEN_KILOBYTES = "floor(v / 10240) * 10"
_DCL = number("summary", "onContentLoaded")
_OL = number("summary", "onLoad")
_FCP = number("payload", "_chromeUserTiming.firstContentfulPaint")
_SPEED_INDEX = number("payload", "_SpeedIndex")
_COMPILE = whole("payload", "_cpu.v8.compile")
_BOOTUP = f"coalesce({_audit_value_sql('bootup-time', 'numericValue')}, {_audit_value_sql('bootup-time', 'rawValue')})"
_TTI = _audit_value_sql("interactive", "numericValue")
_TTI_RAW = _audit_value_sql("interactive", "rawValue")
_TTCI_RAW = _audit_value_sql("consistently-interactive", "rawValue")

PAGE_BYTES_HISTOGRAMS = _histograms_sql(
    {m: (v, "true", _KILOBYTE_BINS.get(m, _TEN_KILOBYTES)) for m, v in _BYTES.items()},
    "BIGINT",
)
REQUEST_COUNT_HISTOGRAMS = _histograms_sql(
    {
        **{metric: (value, "true", "v") for metric, value in _COUNTS.items()},
        "reqTotal": (_COUNTS["reqTotal"], "true", "floor(v / 10) * 10"),
        "tcp": (whole("summary", "_connections"), "v > 0", "v"),
    },
    "DOUBLE",
)
LOAD_TIMING_HISTOGRAMS = _histograms_sql(
    {
        "dcl": (_DCL, "v > 0", "floor(v / 1000)"),
        "ol": (_OL, "v > 0", "floor(v / 1000)"),
        "fcp": (_FCP, "v >= 0", "floor(v / 1000)"),
        "speedIndex": (_SPEED_INDEX, "v NOT NULL", "floor(v / 1000) * 1000"),
    },
    "DOUBLE",
)
SCRIPT_TIMING_HISTOGRAMS = _histograms_sql(
    {
        "ttci": (
            f"coalesce({_TTI}, {_TTCI_RAW}, {_TTI_RAW})",
            "v NOT NULL",
            "floor(v / 1000)",
        ),
        "bootupJs": (_BOOTUP, "v NOT NULL", "floor(v / 100) / 10"),
        "compileJs": (_COMPILE, "v >= 0", "v"),
    },
    "DOUBLE",
)
BYTE_SAVINGS_HISTOGRAMS = _histograms_sql(
    {
        m: (v, "v NOT NULL", _KILOBYTE_BINS.get(m, _TEN_KILOBYTES))
        for m, v in _SAVINGS.items()
    },
    "BIGINT",
)
SCRIPT_EVAL_HISTOGRAMS = _histograms_sql(
    {
        "evalJs": (
            number("payload", "_cpu.EvaluateScript"),
            "v > -10",
            "round(v / 20) * 20",
        )
    },
    "BIGINT",
    HOME_PAGE_REQUESTS,
)

PAGE_BYTES_SERIES = _percentiles_sql(
    {metric: (v, "v > 0", 1024) for metric, v in _BYTES.items()}
)
REQUEST_COUNT_SERIES = _percentiles_sql(
    {
        **{metric: (value, "v > 0", 1) for metric, value in _COUNTS.items()},
        "tcp": (number("summary", "_connections"), "v > 0", None),
    }
)
LOAD_TIMING_SERIES = _percentiles_sql(
    {
        "dcl": (_DCL, "v > 0", 1),
        "ol": (_OL, "v > 0", 1000),
        "fcp": (_FCP, "v NOT NULL", 1024),
        "speedIndex": (_SPEED_INDEX, "true", 1000),
    }
)
SCRIPT_TIMING_SERIES = _percentiles_sql(
    {
        "ttci": (f"coalesce({_TTI}, {_TTI_RAW}, {_TTCI_RAW})", "true", 1000),
        "bootupJs": (_BOOTUP, HAS_REPORT, 1000),
        "compileJs": (_COMPILE, "v >= 0", 1),
    },
    _OF_1000,
)
BYTE_SAVINGS_SERIES = _percentiles_sql(
    {metric: (v, "true", 1024) for metric, v in _SAVINGS.items()}
)

_OLDER_CATEGORY = f"""[c FOR c IN json_extract({extract("lighthouse")}, '$.reportCategories[*]')
    IF json_extract_string(c, '$.name') = 'Accessibility'][1]"""
_ACCESSIBILITY = f"""coalesce(100 * {lax_number("lighthouse", "categories", "accessibility", "score")},
    {number(_OLDER_CATEGORY, "score")})"""

ACCESSIBILITY_SCORE_SERIES = _percentiles_sql(
    {"a11yScores": (_ACCESSIBILITY, HAS_REPORT, 1)}, _OF_1000
)

URL_COUNT_SERIES = _select_per_metric(
    HOME_PAGES, {"numUrls": "count(*) AS urls FROM observed GROUP BY ALL"}
)


def _audit_share_conditions(audit_id: str, only_scored: bool) -> tuple[str, str]:
    score_path = ("lighthouse", "audits", audit_id, "score")
    is_passing = f"{number(*score_path)} = 1 OR json_extract_string({extract(*score_path)}, '$') IN ('1', 'true')"
    has_score = f"json_type({extract(*score_path)}) NOT IN ('NULL', 'ARRAY', 'OBJECT')"
    return is_passing, has_score if only_scored else HAS_REPORT


AUDIT_PASS_SERIES = _shares_sql(
    {
        "canonical": _audit_share_conditions("canonical", False),
        "a11yButtonName": _audit_share_conditions("button-name", False),
        "a11yColorContrast": _audit_share_conditions("color-contrast", False),
        "a11yImageAlt": _audit_share_conditions("image-alt", False),
        "a11yLabel": _audit_share_conditions("label", False),
        "a11yLinkName": _audit_share_conditions("link-name", False),
        "fontDisplay": _audit_share_conditions("font-display", True),
        "hreflang": _audit_share_conditions("hreflang", True),
        "legible": _audit_share_conditions("font-size", True),
        "linkText": _audit_share_conditions("link-text", True),
    }
)

FEATURE_ADOPTION_SERIES = f"""
SELECT metric, {_POINT}, sum(hits)::BIGINT AS num_urls,
    {percent("sum(hits)", "sum(total)", 5)} AS percent
FROM (
    SELECT *, [f.id FOR f IN features IF f.id = counter OR f.feature = label] AS ids,
        coalesce(list_count(ids), 0) AS hits, greatest(len(ids), 1) AS total
    FROM {HOME_PAGES}, (VALUES
        ('storageEstimate', '1371', 'DurableStorageEstimate'),
        ('contentIndex', '2983', 'ContentIndexAdd'),
        ('asyncClipboardRead', '2369', 'AsyncClipboardAPIRead'),
        ('badgeClear', '2727', 'BadgeClear'),
        ('badgeSet', '2726', 'BadgeSet'),
        ('getInstalledRelatedApps', '1870', 'V8Navigator_GetInstalledRelatedApps_Method'),
        ('idleDetection', '2834', 'IdleDetectionStart'),
        ('notificationTriggers', '3017', 'NotificationShowTrigger'),
        ('periodicBackgroundSync', '2930', 'PeriodicBackgroundSync'),
        ('periodicBackgroundSyncRegister', '2931', 'PeriodicBackgroundSyncRegister'),
        ('quicTransport', '3184', 'QuicTransport'),
        ('screenWakeLock', '3005', 'WakeLockAcquireScreenLock'),
        ('storagePersist', '3018', 'DurableStoragePersist'),
        ('swControlledPages', '990', 'ServiceWorkerControlledPage'),
        ('webSocketStream', '3018', 'WebSocketStreamConstructor')) AS m(metric, counter, label))
GROUP BY metric, {_POINT}"""

_OTHER = "custom_metrics.other"
_VALID_LLMS_TXT = f"{extract(_OTHER, 'llms_txt_validation', 'valid')}::VARCHAR = 'true'"
_LAZY_PAGES = f"""count(DISTINCT page) FILTER (list_contains(
    [lower(a) FOR a IN json_extract_string({extract(_OTHER)}, '$."img-loading-attr"[*]')], 'lazy'))"""

PAGE_PRACTICE_SERIES = _select_per_metric(
    HOME_PAGES,
    {
        "llmsTxt": f"{percent(f'count(*) FILTER ({_VALID_LLMS_TXT})', 'count(*)')} AS percent "
        f"FROM observed GROUP BY {_POINT}",
        "imgLazy": f"{percent(_LAZY_PAGES, 'count(DISTINCT page)')} FROM observed GROUP BY {_POINT}",
    },
)

_PROTOCOL = text("summary", "respHttpVersion")

REQUEST_PROTOCOL_SERIES = _shares_sql(
    {
        "pctHttps": ("starts_with(url, 'https')", "true"),
        "h2": (f"{_PROTOCOL} = 'HTTP/2'", "true"),
    },
    HOME_PAGE_REQUESTS,
)

_OFFER = "regexp_replace(split_part(offer, chr(10), 1), ', [^ ]* = .*', '')"

HTTP3_SUPPORT_SERIES = _shares_sql(
    {
        "h3": (
            f"{_PROTOCOL} IN ('HTTP/3', 'h3', 'h3-29') "
            f"OR contains({_OFFER}, 'h3=') OR contains({_OFFER}, 'h3-29=')",
            "true",
        )
    },
    f"""(SELECT *, unnest(if(len(offers) > 0, offers, [NULL])) AS offer
    FROM (SELECT *, [h.value FOR h IN response_headers IF h.name = 'alt-svc'] AS offers
          FROM {HOME_PAGE_REQUESTS}))""",
)


def _source_bins_sql(columns: Mapping[str, str]) -> str:
    visits = f"""(
        SELECT h.*, date, client, lens FROM field_histograms h JOIN {HOME_PAGES} p
        ON p.yyyymm = h.yyyymm AND page = origin || '/'
            AND client = CASE form_factor.name WHEN 'desktop' THEN 'desktop' ELSE 'mobile' END)"""
    bins = {
        metric: f"unnest({column}.histogram.bin) AS b FROM observed"
        for metric, column in columns.items()
    }
    return f"({_select_per_metric(visits, bins)})"


_TIMINGS = {
    "cruxDcl": "dom_content_loaded",
    "cruxFcp": "first_contentful_paint",
    "cruxFp": "first_paint",
    "cruxLcp": "largest_contentful_paint",
    "cruxOl": "onload",
}
_RESPONSES = {
    "cruxInp": "interaction_to_next_paint",
    "cruxTtfb": "experimental.time_to_first_byte",
}

FIELD_TIMING_HISTOGRAMS = distribution(f"""
SELECT metric, {_POINT}, (low + step) / 1000 AS bin, sum(density * 100 / (high - low)) AS volume
FROM (SELECT *, b.start AS low, least(b.end, b.start + 5000) AS high, b.density AS density
      FROM {_source_bins_sql(_TIMINGS)} WHERE b.end > b.start AND b.density > 0),
    range(0, 5000, 100) AS steps(step)
WHERE low + step <= high - 100
GROUP BY ALL""")

FIELD_LAYOUT_SHIFT_HISTOGRAMS = distribution(f"""
SELECT metric, {_POINT}, step / 100 AS bin, sum(b.density / (high - low)) AS volume
FROM (SELECT *, round(b.start * 100)::BIGINT AS low,
          least(round(b.end * 100)::BIGINT, low + 1000) AS high, unnest(range(low, high)) AS step
      FROM {_source_bins_sql({"cruxCls": "layout_instability.cumulative_layout_shift"})}
      WHERE b.end IS NOT NULL AND b.density > 0)
GROUP BY ALL""")

FIELD_RESPONSE_HISTOGRAMS = distribution(f"""
SELECT metric, {_POINT}, b.start AS bin, sum(b.density) AS volume
FROM {_source_bins_sql(_RESPONSES)} GROUP BY ALL""")

_VISITS = f"""(
SELECT f.* EXCLUDE (date), p.date, client, lens FROM field_devices f JOIN {HOME_PAGES} p
ON p.yyyymm = f.yyyymm AND page = origin || '/'
    AND client = CASE device WHEN 'desktop' THEN 'desktop' WHEN 'phone' THEN 'mobile' END)"""


def _total(measure: str) -> str:
    ratings = (
        ("small", "medium", "large") if measure == "cls" else ("fast", "avg", "slow")
    )
    return f"nullif({' + '.join(f'{rating}_{measure}' for rating in ratings)}, 0)"


def _origin_share_sql(hit: str, eligible: str, counted: str) -> str:
    origin_count = "count(DISTINCT origin) FILTER"
    share = percent(f"{origin_count} ({hit})", f"{origin_count} ({eligible})")
    return f"{share} AS percent FROM observed WHERE {counted} GROUP BY {_POINT}"


def _meets_threshold_sql(rating: str, measure: str) -> str:
    return f"{rating}_{measure} / {_total(measure)} >= {0.75 if rating in ('fast', 'small') else 0.25}"


_THRESHOLDS = {
    "fast": ("fcp", "lcp", "inp", "ttfb", "dcl", "fp", "ol"),
    "slow": ("fcp", "lcp", "inp", "ttfb"),
    "small": ("cls",),
    "large": ("cls",),
}
_FIRST_MONTHS = {"lcp": 201909, "cls": 201905, "inp": 202202}

FIELD_THRESHOLD_SERIES = _select_per_metric(
    _VISITS,
    {
        f"crux{rating.title()}{measure.title()}": _origin_share_sql(
            _meets_threshold_sql(rating, measure),
            f"{_total(measure)} > 0",
            f"yyyymm >= {_FIRST_MONTHS.get(measure, 0)}",
        )
        for rating, measures in _THRESHOLDS.items()
        for measure in measures
    },
)

FIELD_VITALS_SERIES = _select_per_metric(
    _VISITS,
    {
        "cruxPassesCWV": _origin_share_sql(
            f"""{_meets_threshold_sql("fast", "lcp")} AND {_meets_threshold_sql("small", "cls")} AND if(yyyymm < 202402,
                {_meets_threshold_sql("fast", "fid")} OR p75_fid IS NULL,
                {_meets_threshold_sql("fast", "inp")} OR p75_inp IS NULL)""",
            "true",
            "yyyymm >= 201910 AND p75_lcp IS NOT NULL AND p75_cls IS NOT NULL",
        )
    },
)

_LENS_FOLDER = "'reports/' || if(lens = 'all', '', lens || '/')"

TOTAL_BYTES_HISTOGRAM = _histograms_sql(
    {"bytesTotal": (_BYTES["bytesTotal"], "true", _KILOBYTE_BINS["bytesTotal"])},
    "BIGINT",
)

EXPORT_HISTOGRAM_FILES = f"""
SELECT {_LENS_FOLDER} || strftime(date, '%Y_%m_%d') || '/bytesTotal.json' AS path,
    row_number() OVER (PARTITION BY date, lens ORDER BY client, bin NULLS FIRST) - 1 AS position,
    client, volume, bin, pdf, cdf
FROM ({TOTAL_BYTES_HISTOGRAM})"""

EXPORT_TIMESERIES_FILES = f"""
SELECT {_LENS_FOLDER} || 'numUrls.json' AS path,
    row_number() OVER (PARTITION BY lens ORDER BY counts.date, client DESC) - 1 AS position,
    epoch_ms(counts.date)::VARCHAR AS timestamp, strftime(counts.date, '%Y_%m_%d') AS date,
    client, urls
FROM ({URL_COUNT_SERIES}) AS counts"""

PUBLISH_HISTOGRAM_HISTORY = f"""
WITH computed AS MATERIALIZED (FROM ({PAGE_BYTES_HISTOGRAMS}) UNION ALL BY NAME FROM ({REQUEST_COUNT_HISTOGRAMS})),
archived AS (
    FROM ({BACKFILL_HISTOGRAM_FILES})
    WHERE metric NOT IN {(*_BYTES, *_COUNTS, "tcp")} OR date NOT IN (SELECT date FROM staged_pages WHERE is_root_page))
SELECT {_LENS_FOLDER} || strftime(date, '%Y_%m_%d') || '/' || metric || '.json' AS path,
    row_number() OVER (PARTITION BY metric, lens, date ORDER BY client NULLS FIRST, bin NULLS FIRST,
        volume NULLS FIRST, pdf NULLS FIRST, cdf NULLS FIRST) - 1 AS position,
    client, volume::DOUBLE AS volume, bin::DOUBLE AS bin, pdf, cdf
FROM (FROM computed UNION ALL BY NAME FROM archived)"""

CHECK_PUBLISHED_FILES = f"""
SELECT path, count(*) AS entries, 'current' AS status FROM ({PUBLISH_HISTOGRAM_HISTORY}) GROUP BY path"""

_TIMESERIES = (
    PAGE_BYTES_SERIES,
    REQUEST_COUNT_SERIES,
    LOAD_TIMING_SERIES,
    SCRIPT_TIMING_SERIES,
    BYTE_SAVINGS_SERIES,
    ACCESSIBILITY_SCORE_SERIES,
    URL_COUNT_SERIES,
    AUDIT_PASS_SERIES,
    FEATURE_ADOPTION_SERIES,
    PAGE_PRACTICE_SERIES,
    REQUEST_PROTOCOL_SERIES,
    HTTP3_SUPPORT_SERIES,
    FIELD_THRESHOLD_SERIES,
    FIELD_VITALS_SERIES,
)
_COMPUTED_ENTRIES = " UNION ALL ".join(
    f"SELECT metric, {_POINT}, to_json(s) e FROM ({sql}) s" for sql in _TIMESERIES
)

PUBLISH_TIMESERIES_HISTORY = f"""
WITH computed AS MATERIALIZED ({_COMPUTED_ENTRIES}),
archived AS MATERIALIZED (SELECT metric, {_POINT}, e FROM {TIMESERIES_ENTRIES}),
examples AS (
    SELECT metric, json_keys(entries[1]) AS keys FROM {TIMESERIES_FILES} SEMI JOIN archived USING (metric)
    WHERE len(entries) > 0 QUALIFY row_number() OVER (PARTITION BY metric ORDER BY lens) = 1
    UNION SELECT metric, [key FOR key IN json_keys(e) IF key NOT IN ('metric', 'lens')] FROM computed),
fields AS (
    SELECT DISTINCT metric, field FROM (SELECT metric, unnest(keys) AS field FROM examples)
    WHERE field NOT IN ('client', 'date', 'timestamp')),
entries AS (
    SELECT metric, {_POINT}, id, list(field ORDER BY field) AS names,
        list({lax_number("json_extract(e, '/' || field)")} ORDER BY field) AS numbers
    FROM (SELECT *, row_number() OVER () AS id
          FROM (FROM computed UNION ALL FROM archived ANTI JOIN computed USING (metric, date)))
    JOIN fields USING (metric) GROUP BY ALL)
SELECT {_LENS_FOLDER} || metric || '.json' AS path, position, unnest(names) AS field,
    epoch_ms(date)::VARCHAR AS timestamp, strftime(date, '%Y_%m_%d') AS date, client, unnest(numbers) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY metric, lens ORDER BY date, client DESC NULLS LAST,
          [(v IS NOT NULL, v) FOR v IN numbers]) - 1 AS position FROM entries)"""

CUSTOM_METRIC_REPORT = distribution(f"""
SELECT 'jsShare' AS metric, {_POINT}, (floor(20 * js / total) * 5)::BIGINT AS bin,
    count(*) AS volume
FROM (SELECT *, {number("summary", "bytesJS")} AS js, {number("summary", "bytesTotal")} AS total,
          unnest(['all', 'secure', 'tail']) AS lens
      FROM staged_pages WHERE is_root_page)
WHERE js >= 0 AND total > 0 AND CASE lens
    WHEN 'secure' THEN starts_with(page, 'https://') WHEN 'tail' THEN rank > 1000000 ELSE true END
GROUP BY ALL""")
