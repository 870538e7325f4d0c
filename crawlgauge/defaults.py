"""Default months for the built-in queries."""

from datetime import date

from crawlgauge.functions.dates import add_months

CRAWL_MONTH = date(2025, 6, 1)

# Field data is published a month after the crawl.
FIELD_MONTH = add_months(CRAWL_MONTH, -1)
