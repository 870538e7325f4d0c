"""The built-in metrics: 37 histograms and 74 timeseries.

Names, bin widths and units must match the published historical data, even where it is
inconsistent: fcp is reported in units of 1024 ms, and the two ttci reports use different
audit fallback orders.
"""

from collections.abc import Sequence

from crawlgauge.functions import vitals
from crawlgauge.functions.audits import (
    HAS_REPORT,
    accessibility_score,
    audit,
    audit_passes,
    audit_savings,
)
from crawlgauge.functions.jsonvalues import document
from crawlgauge.functions.literals import literal
from crawlgauge.functions.numbers import (
    positive_or_null,
    bin_label,
    non_negative_or_null,
)
from crawlgauge.metrics.observations import REQUESTS, VISITS
from crawlgauge.metrics.reports import (
    CUTS_OF_1000,
    Count,
    DensityHistogram,
    DistinctShare,
    Grid,
    Histogram,
    Percentiles,
    Share,
)

SUMMARY = document("summary")
PAYLOAD = document("payload")
OTHER_METRICS = document("custom_metrics.other")

KILOBYTE = 1024


def _kilobyte_bins(bytes_expr: str, width_kb: int) -> str:
    return bin_label(bytes_expr, width_kb * KILOBYTE, width_kb)


# Page weight: metric -> (summary key, bin width in kilobytes).
_PAGE_BYTES = {
    "bytesCss": ("bytesCss", 10),
    "bytesFont": ("bytesFont", 10),
    "bytesHtml": ("bytesHtml", 10),
    "bytesImg": ("bytesImg", 100),
    "bytesJs": ("bytesJS", 10),
    "bytesOther": ("bytesOther", 10),
    "bytesTotal": ("bytesTotal", 100),
    "bytesVideo": ("bytesVideo", 10),
}

PAGE_BYTES_HISTOGRAMS = tuple(
    Histogram(
        metric,
        _kilobyte_bins(SUMMARY[key].number(), width),
        whole_bins=True,
        null_bin=True,
    )
    for metric, (key, width) in _PAGE_BYTES.items()
)
PAGE_BYTES_SERIES = tuple(
    Percentiles(metric, positive_or_null(SUMMARY[key].number()), divisor=KILOBYTE)
    for metric, (key, _) in _PAGE_BYTES.items()
)

# Requests per page: metric -> (summary key, bin width or None for unbinned counts).
_REQUEST_COUNTS = {
    "reqCss": ("reqCss", None),
    "reqFont": ("reqFont", None),
    "reqHtml": ("reqHtml", None),
    "reqImg": ("reqImg", None),
    "reqJs": ("reqJS", None),
    "reqOther": ("reqOther", None),
    "reqTotal": ("reqTotal", 10),
    "reqVideo": ("reqVideo", None),
}
_CONNECTIONS = SUMMARY["_connections"]


def _request_count_histogram(metric: str, key: str, width: int | None) -> Histogram:
    count = SUMMARY[key].number()
    return Histogram(
        metric, bin_label(count, width, width) if width else count, null_bin=True
    )


REQUEST_COUNT_HISTOGRAMS = (
    *(
        _request_count_histogram(metric, *spec)
        for metric, spec in _REQUEST_COUNTS.items()
    ),
    Histogram("tcp", positive_or_null(_CONNECTIONS.whole()), whole_bins=True),
)
REQUEST_COUNT_SERIES = (
    *(
        Percentiles(metric, positive_or_null(SUMMARY[key].number()))
        for metric, (key, _) in _REQUEST_COUNTS.items()
    ),
    Percentiles("tcp", positive_or_null(_CONNECTIONS.number()), decimals=None),
)

_DOM_CONTENT_LOADED = positive_or_null(SUMMARY["onContentLoaded"].number())
_ON_LOAD = positive_or_null(SUMMARY["onLoad"].number())
_FIRST_CONTENTFUL_PAINT = PAYLOAD["_chromeUserTiming.firstContentfulPaint"].number()
_SPEED_INDEX = PAYLOAD["_SpeedIndex"].number()

LOAD_TIMING_HISTOGRAMS = (
    Histogram("dcl", bin_label(_DOM_CONTENT_LOADED, 1000)),
    Histogram("ol", bin_label(_ON_LOAD, 1000)),
    Histogram(
        "fcp",
        bin_label(non_negative_or_null(_FIRST_CONTENTFUL_PAINT), 1000),
        whole_bins=True,
    ),
    Histogram("speedIndex", bin_label(_SPEED_INDEX, 1000, 1000), whole_bins=True),
)
LOAD_TIMING_SERIES = (
    Percentiles("dcl", _DOM_CONTENT_LOADED),
    Percentiles("ol", _ON_LOAD, divisor=1000),
    Percentiles("fcp", _FIRST_CONTENTFUL_PAINT, divisor=1024),
    Percentiles("speedIndex", _SPEED_INDEX, divisor=1000, population="true"),
)

_INTERACTIVE = audit("interactive")["numericValue"].number()
_INTERACTIVE_RAW = audit("interactive")["rawValue"].number()
_CONSISTENTLY_INTERACTIVE_RAW = audit("consistently-interactive")["rawValue"].number()
_BOOTUP = audit("bootup-time")
_BOOTUP_TIME = (
    f"coalesce({_BOOTUP['numericValue'].number()}, {_BOOTUP['rawValue'].number()})"
)
_COMPILE_TIME = non_negative_or_null(PAYLOAD["_cpu.v8.compile"].whole())

SCRIPT_TIMING_HISTOGRAMS = (
    Histogram(
        "ttci",
        bin_label(
            f"coalesce({_INTERACTIVE}, {_CONSISTENTLY_INTERACTIVE_RAW}, {_INTERACTIVE_RAW})",
            1000,
        ),
        whole_bins=True,
    ),
    Histogram("bootupJs", f"{bin_label(_BOOTUP_TIME, 100)} / 10"),
    Histogram("compileJs", _COMPILE_TIME, whole_bins=True),
)
SCRIPT_TIMING_SERIES = (
    Percentiles(
        "ttci",
        f"coalesce({_INTERACTIVE}, {_INTERACTIVE_RAW}, {_CONSISTENTLY_INTERACTIVE_RAW})",
        divisor=1000,
        cuts=CUTS_OF_1000,
        population="true",
    ),
    Percentiles(
        "bootupJs", _BOOTUP_TIME, divisor=1000, cuts=CUTS_OF_1000, population=HAS_REPORT
    ),
    Percentiles("compileJs", _COMPILE_TIME, cuts=CUTS_OF_1000),
)

# Potential byte savings: metric -> (savings expression, bin width in kilobytes).
_SAVINGS = {
    "gzipSavings": (PAYLOAD["_gzip_savings"].number(), 2),
    "imgSavings": (PAYLOAD["_image_savings"].number(), 10),
    "offscreenImages": (audit_savings("offscreen-images"), 10),
    "optimizedImages": (audit_savings("uses-optimized-images"), 10),
}

BYTE_SAVINGS_HISTOGRAMS = tuple(
    Histogram(metric, _kilobyte_bins(savings, width), whole_bins=True)
    for metric, (savings, width) in _SAVINGS.items()
)
BYTE_SAVINGS_SERIES = tuple(
    Percentiles(metric, savings, divisor=KILOBYTE, population="true")
    for metric, (savings, _) in _SAVINGS.items()
)

ACCESSIBILITY_SCORE_SERIES = (
    Percentiles(
        "a11yScores", accessibility_score(), cuts=CUTS_OF_1000, population=HAS_REPORT
    ),
)

URL_COUNT_SERIES = (Count("numUrls", count_as="urls"),)

# Metric -> audit id. These pass rates are computed over all pages that have a report.
_ALL_PAGE_AUDITS = {
    "canonical": "canonical",
    "a11yButtonName": "button-name",
    "a11yColorContrast": "color-contrast",
    "a11yImageAlt": "image-alt",
    "a11yLabel": "label",
    "a11yLinkName": "link-name",
}
# These pass rates are computed only over pages where the audit applies.
_SCORED_PAGE_AUDITS = {
    "fontDisplay": "font-display",
    "hreflang": "hreflang",
    "legible": "font-size",
    "linkText": "link-text",
}

AUDIT_PASS_SERIES = (
    *(
        Share(metric, audit_passes(audit_id), total=HAS_REPORT)
        for metric, audit_id in _ALL_PAGE_AUDITS.items()
    ),
    *(
        Share(
            metric, audit_passes(audit_id), total=audit(audit_id)["score"].is_scalar()
        )
        for metric, audit_id in _SCORED_PAGE_AUDITS.items()
    ),
)

# Metric -> (id, name) of the browser use counter. Historical webSocketStream data was
# recorded with the storagePersist id.
_FEATURES = {
    "storageEstimate": ("1371", "DurableStorageEstimate"),
    "contentIndex": ("2983", "ContentIndexAdd"),
    "asyncClipboardRead": ("2369", "AsyncClipboardAPIRead"),
    "badgeClear": ("2727", "BadgeClear"),
    "badgeSet": ("2726", "BadgeSet"),
    "getInstalledRelatedApps": ("1870", "V8Navigator_GetInstalledRelatedApps_Method"),
    "idleDetection": ("2834", "IdleDetectionStart"),
    "notificationTriggers": ("3017", "NotificationShowTrigger"),
    "periodicBackgroundSync": ("2930", "PeriodicBackgroundSync"),
    "periodicBackgroundSyncRegister": ("2931", "PeriodicBackgroundSyncRegister"),
    "quicTransport": ("3184", "QuicTransport"),
    "screenWakeLock": ("3005", "WakeLockAcquireScreenLock"),
    "storagePersist": ("3018", "DurableStoragePersist"),
    "swControlledPages": ("990", "ServiceWorkerControlledPage"),
    "webSocketStream": ("3018", "WebSocketStreamConstructor"),
}


def _feature_adoption(metric: str, counter_id: str, counter_name: str) -> Share:
    """Build an adoption metric. A page counts once per entry matching the id or name, or once if none match."""
    match_condition = (
        f"used.id = {literal(counter_id)} OR used.feature = {literal(counter_name)}"
    )
    matched_ids = f"filter(features, used -> {match_condition}).id"
    return Share(
        metric,
        hits=f"array_size(array_compact({matched_ids}))",
        total=f"greatest(array_size({matched_ids}), 1)",
        decimals=5,
        count_as="num_urls",
    )


FEATURE_ADOPTION_SERIES = tuple(
    _feature_adoption(metric, *counter) for metric, counter in _FEATURES.items()
)

_LOADING_ATTRIBUTES = OTHER_METRICS["img-loading-attr"].cast("array<string>")

PAGE_PRACTICE_SERIES = (
    Share("llmsTxt", OTHER_METRICS["llms_txt_validation"]["valid"].is_true()),
    DistinctShare(
        "imgLazy", f"exists({_LOADING_ATTRIBUTES}, loading -> lower(loading) = 'lazy')"
    ),
)

SCRIPT_EVAL_HISTOGRAMS = (
    Histogram(
        "evalJs",
        non_negative_or_null(
            f"round({PAYLOAD['_cpu.EvaluateScript'].number()} / 20) * 20"
        ),
        whole_bins=True,
        source=REQUESTS,
    ),
)

_PROTOCOL = SUMMARY["respHttpVersion"]

REQUEST_PROTOCOL_SERIES = (
    Share("pctHttps", "startswith(url, 'https')", source=REQUESTS),
    Share("h2", _PROTOCOL.reads_as("HTTP/2"), source=REQUESTS),
)


def _http3_support(protocols: Sequence[str], offer: str) -> Share:
    """Build the HTTP/3 support metric. A request counts once per alt-svc header, or once if it has none."""
    headers = "filter(response_headers, header -> header.name = 'alt-svc')"
    observation_count = f"greatest(array_size({headers}), 1)"
    # Strip any subsequent headers that agents append to the value, on new lines or as ", name = value".
    header_value = (
        f"split(substring_index(header.value, '\\n', 1), {literal(', [^ ]* = ')}, 2)[0]"
    )
    match_count = f"array_size(filter({headers}, header -> {header_value} RLIKE {literal(offer)}))"
    hits = f"if({_PROTOCOL.reads_as(*protocols)}, {observation_count}, {match_count})"
    return Share("h3", hits, total=observation_count, source=REQUESTS)


HTTP3_SUPPORT_SERIES = (_http3_support(("HTTP/3", "h3", "h3-29"), offer="h3=|h3-29="),)

_TIMING_GRID = Grid(step=100, reach=5000, per_unit=1000)
_LAYOUT_SHIFT_GRID = Grid(step=1, reach=1000, per_unit=100, scale=100)

FIELD_TIMING_HISTOGRAMS = (
    DensityHistogram("cruxDcl", "dom_content_loaded", _TIMING_GRID),
    DensityHistogram("cruxFcp", "first_contentful_paint", _TIMING_GRID),
    DensityHistogram("cruxFp", "first_paint", _TIMING_GRID),
    DensityHistogram("cruxLcp", "largest_contentful_paint", _TIMING_GRID),
    DensityHistogram("cruxOl", "onload", _TIMING_GRID),
)
FIELD_LAYOUT_SHIFT_HISTOGRAMS = (
    DensityHistogram(
        "cruxCls", "layout_instability.cumulative_layout_shift", _LAYOUT_SHIFT_GRID
    ),
)
FIELD_RESPONSE_HISTOGRAMS = (
    DensityHistogram("cruxInp", "interaction_to_next_paint"),
    DensityHistogram("cruxTtfb", "experimental.time_to_first_byte"),
)

# The first month with field data, for the measures that were added later.
_MEASURED_SINCE = {"cls": 201905, "lcp": 201909, "inp": 202202}

# Metric -> the measure on which an origin must be rated good or poor, respectively.
_GOOD_ORIGIN_METRICS = {
    "cruxFastFcp": "fcp",
    "cruxFastLcp": "lcp",
    "cruxFastInp": "inp",
    "cruxFastTtfb": "ttfb",
    "cruxFastDcl": "dcl",
    "cruxFastFp": "fp",
    "cruxFastOl": "ol",
    "cruxSmallCls": "cls",
}
_POOR_ORIGIN_METRICS = {
    "cruxSlowFcp": "fcp",
    "cruxSlowLcp": "lcp",
    "cruxSlowInp": "inp",
    "cruxSlowTtfb": "ttfb",
    "cruxLargeCls": "cls",
}


def _origin_share(metric: str, measure: str, condition: str) -> DistinctShare:
    return DistinctShare(
        metric,
        condition,
        eligible=vitals.is_measured(measure),
        population=(
            f"yyyymm >= {_MEASURED_SINCE[measure]}"
            if measure in _MEASURED_SINCE
            else "true"
        ),
        source=VISITS,
    )


FIELD_THRESHOLD_SERIES = (
    *(
        _origin_share(metric, measure, vitals.is_good(measure))
        for metric, measure in _GOOD_ORIGIN_METRICS.items()
    ),
    *(
        _origin_share(metric, measure, vitals.is_poor(measure))
        for metric, measure in _POOR_ORIGIN_METRICS.items()
    ),
)

# The first month of the Core Web Vitals assessment, and the month INP replaced FID in it.
_CORE_VITALS_SINCE, _INP_SINCE = 201910, 202402

FIELD_VITALS_SERIES = (
    DistinctShare(
        "cruxPassesCWV",
        f"if(yyyymm >= {_INP_SINCE}, {vitals.passes_core_vitals('inp', 'p75_inp')}, "
        f"{vitals.passes_core_vitals('fid', 'p75_fid')})",
        population=f"yyyymm >= {_CORE_VITALS_SINCE} AND isnotnull(p75_lcp) AND isnotnull(p75_cls)",
        source=VISITS,
    ),
)

REPORTS = (
    *PAGE_BYTES_HISTOGRAMS,
    *REQUEST_COUNT_HISTOGRAMS,
    *LOAD_TIMING_HISTOGRAMS,
    *SCRIPT_TIMING_HISTOGRAMS,
    *BYTE_SAVINGS_HISTOGRAMS,
    *SCRIPT_EVAL_HISTOGRAMS,
    *FIELD_TIMING_HISTOGRAMS,
    *FIELD_LAYOUT_SHIFT_HISTOGRAMS,
    *FIELD_RESPONSE_HISTOGRAMS,
    *PAGE_BYTES_SERIES,
    *REQUEST_COUNT_SERIES,
    *LOAD_TIMING_SERIES,
    *SCRIPT_TIMING_SERIES,
    *BYTE_SAVINGS_SERIES,
    *ACCESSIBILITY_SCORE_SERIES,
    *URL_COUNT_SERIES,
    *AUDIT_PASS_SERIES,
    *FEATURE_ADOPTION_SERIES,
    *PAGE_PRACTICE_SERIES,
    *REQUEST_PROTOCOL_SERIES,
    *HTTP3_SUPPORT_SERIES,
    *FIELD_THRESHOLD_SERIES,
    *FIELD_VITALS_SERIES,
)
