"""Views for reading the latest crawl without specifying its date. See ``catalog`` for the SQL equivalents."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.crawl.tables import CSS, PAGES, REQUESTS
from crawlgauge.functions.literals import is_in
from crawlgauge.operators.history import collect_dates
from crawlgauge.sources.store import Store, Table

# Crawl dates outside this range are test loads or mistakes.
EARLIEST_CRAWL = date(2025, 1, 1)
END_OF_CRAWLS = date(2099, 1, 1)

MAX_AGE_DAYS = 61

VIEWS = {"latest_pages": PAGES, "latest_requests": REQUESTS, "latest_css": CSS}


def freshness_window_dates(today: date) -> list[date]:
    """Return the valid crawl dates within the freshness window ending on ``today``."""
    days = (today - timedelta(age) for age in range(MAX_AGE_DAYS + 1))
    return [day for day in days if EARLIEST_CRAWL <= day < END_OF_CRAWLS]


def latest_view(
    df: DataFrame, today: date, dates: Iterable[date] | None = None
) -> DataFrame:
    """Filter ``df`` to the latest crawl as of ``today``, returning no rows if that crawl is stale.

    An empty view is easier to notice than stale data. The date is a literal in the query plan,
    which enables partition pruning. Pass the table's ``dates``, if known, to avoid querying for them.
    """
    fresh_dates = freshness_window_dates(today)
    if dates is None:
        dates = collect_dates(df.where(is_in("date", fresh_dates)))
    latest_dates = sorted(set(dates) & set(fresh_dates))[-1:]
    return df.where(is_in("date", latest_dates))


def publish_latest_views(store: Store) -> None:
    """Save the ``VIEWS`` definitions as store metadata. They are date-independent, so this only needs to run once."""
    store.note(
        "views",
        {
            name: [table.name, table.columns, table.partition_by]
            for name, table in VIEWS.items()
        },
    )


class LatestViews:
    """Reader for the latest-crawl views published to a store, usable from any later session."""

    def __init__(self, spark: SparkSession, store_path: str):
        self._store = Store(spark, store_path)
        definitions = self._store.recall("views")
        if definitions is None:
            raise LookupError(f"No views have been published at {store_path}")
        self._tables = {
            view: Table(name, columns, tuple(partition_by))
            for view, (name, columns, partition_by) in definitions.items()
        }

    @property
    def names(self) -> list[str]:
        return list(self._tables)

    def read(self, name: str, today: date | None = None) -> DataFrame:
        """Read the latest crawl currently in the view's table, as of ``today`` (default: the current date)."""
        table = self._tables[name]
        today = today or date.today()
        latest_dates = sorted(self._store.filled(table, freshness_window_dates(today)))[
            -1:
        ]
        return latest_view(
            self._store.read(table, date=latest_dates), today, latest_dates
        )
