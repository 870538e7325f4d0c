"""Definitions of the published crawl tables and their copies. All reuse the staged tables' schemas."""

from dataclasses import replace

from crawlgauge.sources.schemas import STAGED_CSS, STAGED_PAGES, STAGED_REQUESTS
from crawlgauge.sources.store import Table

# Uncompressed size, since that is what a task has to process when it sorts and writes a file.
TARGET_FILE_BYTES = 256 << 20


def _sorted_table(
    table: Table, name: str, *order_by: str, ties: tuple[str, ...] = ()
) -> Table:
    """Define a table sorted within each month; ``ties`` are tiebreakers that spread skewed sort keys across files."""
    sized_table = replace(
        table,
        file_bytes=TARGET_FILE_BYTES,
        alike_by=tuple(column for column in order_by if column != "page"),
    )
    return replace(
        sized_table, name=name, order_by=order_by, range_by=(*order_by, *ties)
    )


_REQUEST_KEY = ("page", "index")

PAGES = _sorted_table(
    STAGED_PAGES,
    "crawl_pages",
    "client",
    "is_root_page",
    "rank",
    "page",
    ties=("wptid",),
)
REQUESTS = _sorted_table(
    STAGED_REQUESTS,
    "crawl_requests",
    "client",
    "is_root_page",
    "type",
    "rank",
    ties=_REQUEST_KEY,
)

# Also partitioned by client, so each client can be reloaded independently.
CSS = _sorted_table(
    replace(STAGED_CSS, partition_by=("date", "client")),
    "crawl_css",
    "is_root_page",
    "rank",
    "page",
)

SAMPLES = {
    table: replace(table, name=name)
    for table, name in (
        (PAGES, "pages_10k"),
        (REQUESTS, "requests_10k"),
        (CSS, "css_10k"),
    )
}

PAGES_FLAT = replace(PAGES, name="pages_flat")
REQUESTS_FLAT = _sorted_table(
    STAGED_REQUESTS,
    "requests_flat",
    "client",
    "is_root_page",
    "rank",
    "type",
    ties=_REQUEST_KEY,
)

STAGED = {PAGES: STAGED_PAGES, REQUESTS: STAGED_REQUESTS, CSS: STAGED_CSS}
