"""Input table schemas: staged crawl data, real-user field data and lookup tables."""

from crawlgauge.functions.vitals import share_columns
from crawlgauge.sources.store import Table

# The in-page scripts whose results are stored, one JSON document each.
CUSTOM_METRICS = (
    "a11y",
    "cms",
    "cookies",
    "css_variables",
    "ecommerce",
    "element_count",
    "javascript",
    "markup",
    "media",
    "origin_trials",
    "performance",
    "privacy",
    "responsive_images",
    "robots_txt",
    "security",
    "structured_data",
    "third_parties",
    "well_known",
    "wpt_bodies",
    "other",
)

_CUSTOM_METRIC_FIELDS = ", ".join(
    f"{name}: string COMMENT 'Result of the {name} script, as JSON'"
    for name in CUSTOM_METRICS
)

_TEST_COLUMNS = """
    date date COMMENT 'The crawl, named by the day on which it was due',
    client string COMMENT 'The kind of browser that was emulated: desktop or mobile',
    page string COMMENT 'The address that was opened',
    is_root_page boolean COMMENT 'True for a home page, false for an inner page',
    root_page string COMMENT 'The home page of the site, which identifies the site',
    rank bigint COMMENT 'The site is among this many most visited ones'"""

_HEADERS = """array<struct<
    name: string COMMENT 'The name in the case in which it was sent',
    value: string COMMENT 'The value, which may span lines'>>"""

_FIELD_COLUMNS = """
    origin string COMMENT 'The site: its home page without the final slash',
    device string COMMENT 'What the visitors used: desktop, phone or tablet',
    rank bigint COMMENT 'The origin is among this many most visited ones'"""

_HISTOGRAM = """struct<histogram: struct<
    bin: array<struct<start: double, end: double, density: double>>>>"""


def _share_columns_ddl(*metrics: str) -> str:
    return ", ".join(
        f"{column} double COMMENT 'Share of all visits that were {rating} for {metric}'"
        for metric in metrics
        for column, rating in zip(share_columns(metric), ("good", "middling", "poor"))
    )


STAGED_PAGES = Table(
    "staged_pages",
    f"""{_TEST_COLUMNS},
    wptid string COMMENT 'The id of the test',
    payload string COMMENT 'Everything the agent measured, as JSON',
    summary string COMMENT 'Byte, request and timing totals, as JSON',
    custom_metrics struct<{_CUSTOM_METRIC_FIELDS}> COMMENT 'Results of scripts run in the page',
    lighthouse string COMMENT 'The audit report, as JSON',
    features array<struct<id: string, feature: string, type: string>>
        COMMENT 'Browser features that the page used',
    technologies array<struct<technology: string, categories: array<string>, info: array<string>>>
        COMMENT 'Software recognised on the page; info holds version texts',
    metadata string COMMENT 'How the test was scheduled and retried, as JSON'""",
    partition_by=("date",),
)

STAGED_REQUESTS = Table(
    "staged_requests",
    f"""{_TEST_COLUMNS},
    url string COMMENT 'The address that was fetched',
    is_main_document boolean COMMENT 'True for the markup of the page itself',
    type string COMMENT 'The kind of resource, such as script, css or image',
    index bigint COMMENT 'The position of the request within its test',
    payload string COMMENT 'Everything the agent measured, as JSON',
    summary string COMMENT 'Method, status and protocol, as JSON',
    request_headers {_HEADERS} COMMENT 'Headers sent by the browser',
    response_headers {_HEADERS} COMMENT 'Headers sent by the server',
    response_body string COMMENT 'The content, if it was text'""",
    partition_by=("date",),
)

STAGED_CSS = Table(
    "staged_css",
    f"""{_TEST_COLUMNS},
    url string COMMENT 'The address of the stylesheet, or inline',
    css string COMMENT 'The rules of the stylesheet as a JSON tree'""",
    partition_by=("date",),
)

FIELD_DEVICES = Table(
    "field_devices",
    f"""
    date date COMMENT 'The first day of the month of the visits',
    yyyymm bigint COMMENT 'The month of the visits',{_FIELD_COLUMNS},
    {_share_columns_ddl("fcp", "fid", "inp", "lcp", "ttfb", "dcl", "fp", "ol", "cls")},
    p75_lcp bigint COMMENT '75th percentile of the largest paint, in milliseconds',
    p75_cls double COMMENT '75th percentile of the layout shift score',
    p75_inp bigint COMMENT '75th percentile of the interaction delay, in milliseconds',
    p75_fid bigint COMMENT '75th percentile of the first input delay, in milliseconds'""",
    partition_by=("yyyymm",),
)

FIELD_COUNTRIES = Table(
    "field_countries",
    f"""
    yyyymm bigint COMMENT 'The month of the visits',
    country_code string COMMENT 'Where the visitors were',{_FIELD_COLUMNS},
    {_share_columns_ddl("fcp", "fid", "inp", "lcp", "ttfb", "cls")}""",
    partition_by=("yyyymm",),
)

FIELD_HISTOGRAMS = Table(
    "field_histograms",
    f"""
    yyyymm bigint COMMENT 'The month of the visits',
    origin string COMMENT 'The site: its home page without the final slash',
    form_factor struct<name: string> COMMENT 'What the visitors used',
    first_paint {_HISTOGRAM} COMMENT 'Milliseconds until anything was drawn',
    first_contentful_paint {_HISTOGRAM} COMMENT 'Milliseconds until content was drawn',
    dom_content_loaded {_HISTOGRAM} COMMENT 'Milliseconds until the markup was parsed',
    onload {_HISTOGRAM} COMMENT 'Milliseconds until the page had loaded',
    largest_contentful_paint {_HISTOGRAM} COMMENT 'Milliseconds until the main content was drawn',
    interaction_to_next_paint {_HISTOGRAM} COMMENT 'Milliseconds from input to visible response',
    layout_instability struct<cumulative_layout_shift: {_HISTOGRAM}>
        COMMENT 'How far the content moved while it loaded',
    experimental struct<time_to_first_byte: {_HISTOGRAM}>
        COMMENT 'Milliseconds until the server answered'""",
    partition_by=("yyyymm",),
)

REPORT_FILES = Table(
    "report_files",
    """
    path string COMMENT 'Where the file lies in the store of published reports',
    content string COMMENT 'The whole file'""",
)

TECH_CATALOG = Table(
    "tech_catalog",
    """
    name string COMMENT 'The technology, spelled as detections spell it',
    description string COMMENT 'What the technology does',
    icon string COMMENT 'The file name of its logo',
    categories array<string> COMMENT 'The categories it belongs to'""",
)

TECH_CATEGORIES = Table(
    "tech_categories",
    """
    name string COMMENT 'The category',
    description string COMMENT 'What its technologies have in common'""",
)

COUNTRY_NAMES = Table(
    "country_names",
    """
    country_code string COMMENT 'The code used in the field data',
    name string COMMENT 'The name shown in reports'""",
)
