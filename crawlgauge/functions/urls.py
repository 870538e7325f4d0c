"""SQL expressions for parsing and building URLs."""

from crawlgauge.functions.literals import literal

# Matches scheme://[user@]host[:port]. Everything after the authority is ignored, because crawled
# paths often contain spaces and other characters that make parse_url reject the whole URL.
_AUTHORITY = r"\A[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:@]*)(?::[0-9]*)?(?:[/?#]|\z)"


def host(url: str) -> str:
    """Extract a URL's host without normalizing it, or null if there is none."""
    return f"nullif(regexp_extract({url}, {literal(_AUTHORITY)}, 1), '')"


def home_page(origin: str) -> str:
    """Convert a field data origin to the home page URL used in the crawl."""
    return f"concat({origin}, '/')"
