"""Helpers for crawl schedules, month arithmetic and date formats."""

from collections.abc import Sequence
from datetime import date
from enum import Enum

from crawlgauge.functions.literals import literal


class AllPartitions(Enum):
    """Sentinel that explicitly selects all values of a partition column."""

    VALUE = "*"


EVERY_MONTH = AllPartitions.VALUE

Months = Sequence[date] | AllPartitions

# The last year with a second crawl on the 15th of each month.
LAST_YEAR_OF_TWO_CRAWLS = 2018

FOLDER_DATE = "[0-9]{4}_[0-9]{2}_[0-9]{2}"


def add_months(day: date, num_months: int) -> date:
    """Return the same day of the month, ``num_months`` months later."""
    year, month = divmod(day.year * 12 + day.month - 1 + num_months, 12)
    return day.replace(year=year, month=month + 1)


def month_range(start: date, end: date) -> list[date]:
    """Return every month from ``start`` to ``end``, inclusive."""
    if start > end:
        raise ValueError(f"The first month, {start}, is after the last, {end}")
    months_between = (end.year - start.year) * 12 + end.month - start.month
    return [add_months(start, offset) for offset in range(months_between + 1)]


def crawl_range(start: date, end: date) -> list[date]:
    """Return the scheduled crawl dates from ``start`` to ``end``, inclusive, with any mid-month crawls."""
    if start > end:
        raise ValueError(f"The first date, {start}, is after the last, {end}")
    scheduled_dates = (
        month.replace(day=day)
        for month in month_range(start.replace(day=1), end)
        for day in ((1, 15) if month.year <= LAST_YEAR_OF_TWO_CRAWLS else (1,))
    )
    return [day for day in scheduled_dates if start <= day <= end]


def month_number(day: date) -> int:
    """Return the month as a YYYYMM integer, the key used by the field tables."""
    return day.year * 100 + day.month


def yyyymm(date_expr: str) -> str:
    """Convert a date expression to a YYYYMM integer; the SQL equivalent of ``month_number``."""
    return f"(year({date_expr}) * 100L + month({date_expr}))"


def to_folder_date(date_expr: str) -> str:
    """Format a date as YYYY_MM_DD, as used in report paths and files."""
    return f"date_format({date_expr}, 'yyyy_MM_dd')"


def from_folder_date(text: str) -> str:
    """Parse a strict YYYY_MM_DD date, returning null for other formats and invalid dates."""
    pattern = literal(rf"\A{FOLDER_DATE}\z")
    return f"try_cast(replace(regexp_extract({text}, {pattern}, 0), '_', '-') AS date)"


def is_crawl_date(date_expr: str) -> str:
    """Check whether a crawl was scheduled for the date."""
    return f"(day({date_expr}) = 1 OR (day({date_expr}) = 15 AND year({date_expr}) <= {LAST_YEAR_OF_TWO_CRAWLS}))"


def crawl_dates(start: str, end: str) -> str:
    """Build an array of the scheduled crawl dates from ``start`` to ``end``, inclusive."""
    return (
        f"filter(sequence({start}, {end}), candidate -> {is_crawl_date('candidate')})"
    )
