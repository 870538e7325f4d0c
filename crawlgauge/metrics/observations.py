"""Load the input rows for metrics and assign each row the lenses of its home page."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame

from crawlgauge.functions.dates import EVERY_MONTH, Months, month_number, yyyymm
from crawlgauge.functions.jsonvalues import document
from crawlgauge.functions.lenses import Lens
from crawlgauge.functions.literals import literal
from crawlgauge.functions.urls import home_page
from crawlgauge.functions.vitals import IS_CRAWLED_DEVICE, client_for_device
from crawlgauge.operators.frames import aggregate, with_parsed_json
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import (
    CUSTOM_METRICS,
    FIELD_DEVICES,
    FIELD_HISTOGRAMS,
    STAGED_PAGES,
    STAGED_REQUESTS,
)
from crawlgauge.sources.store import Table

REQUEST_PAGE_KEY = ("date", "client", "page", "rank")
FIELD_PAGE_KEY = ("yyyymm", "client", "page")

PAGE_JSON_COLUMNS = (
    "summary",
    "payload",
    "lighthouse",
    "metadata",
    *(f"custom_metrics.{name}" for name in CUSTOM_METRICS),
)


@dataclass(frozen=True)
class Observations:
    """Metric input rows and the ``keys`` used to join them to home pages.

    ``home_pages`` has one row per key. Its ``lens_tests`` array counts the page's tests matching
    each of the ``lenses``, so repeated tests act as a weight instead of causing join fan-out. Page
    test rows already include that array and have no ``home_pages``. The JSON columns listed in
    ``documents`` are parsed when an expression first references them.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    lenses: Sequence[Lens]
    home_pages: DataFrame | None = None
    documents: Sequence[str] = ()

    def select(self, *expressions: str) -> Observations:
        """Select the key columns and the given SQL expressions."""
        json_columns = [
            name
            for name in self.documents
            if any(document(name).variant in sql for sql in expressions)
        ]
        return replace(
            self,
            rows=with_parsed_json(self.rows, *json_columns).selectExpr(
                *self.keys, *expressions
            ),
            documents=(),
        )

    def where(self, condition: str) -> Observations:
        return replace(self, rows=self.rows.where(condition))

    def rebalanced(self) -> Observations:
        """Rebalance the partitions, since one sketch per input split would be larger than the rows themselves."""
        return replace(self, rows=self.rows.hint("rebalance"))

    def summed_per_page(
        self, sum_columns: Sequence[str], by: Sequence[str] = ()
    ) -> Observations:
        """Pre-aggregate ``sum_columns`` per page to avoid shuffling individual requests."""
        if self.home_pages is None:
            return self
        group_columns = [*self.keys, *by]
        return replace(
            self,
            rows=self.rows.groupBy(*group_columns)
            .sum(*sum_columns)
            .toDF(*group_columns, *sum_columns),
        )

    def by_lens(self) -> DataFrame:
        """Return each row once per ``lens`` its page matches, with the matching test count in ``tests``."""
        df = self.rows
        if self.home_pages is not None:
            df = df.join(self.home_pages, list(self.keys))
        stack_args = (
            f"{literal(lens.name)}, lens_tests[{i}]"
            for i, lens in enumerate(self.lenses)
        )
        stack_expr = (
            f"stack({len(self.lenses)}, {', '.join(stack_args)}) AS (lens, tests)"
        )
        return df.selectExpr("*", stack_expr).where("tests > 0")


@dataclass(frozen=True)
class Source:
    """A source of observations read from ``table``, available ``lag`` months after the crawl."""

    name: str
    table: Table
    observe: Callable[[Inputs, Months, Sequence[Lens]], Observations]
    lag: int = 0


class CrawlCalendar:
    """A cached lookup of crawl dates in the inputs. Each table is scanned once, on first use."""

    def __init__(self, inputs: Inputs):
        self._inputs = inputs
        self._found: dict[tuple, set[tuple]] = {}
        self._lock = Lock()

    def dates(
        self, source: Source, months: Months, home_pages: bool = False
    ) -> set[date]:
        """Return the dates in ``months`` with both source rows and page tests (home page tests if ``home_pages``)."""
        page_test_keys = self._distinct(STAGED_PAGES, months, "date", "is_root_page")
        crawl_dates = {
            crawl_date
            for crawl_date, is_home_page in page_test_keys
            if is_home_page or not home_pages
        }
        if source.table == STAGED_PAGES or not crawl_dates:
            return crawl_dates
        source_partitions = self._distinct(
            source.table, months, source.table.partition_by[0]
        )
        return {
            crawl_date
            for crawl_date in crawl_dates
            if source_partitions & {(crawl_date,), (month_number(crawl_date),)}
        }

    def _distinct(self, table: Table, months: Months, *columns: str) -> set[tuple]:
        cache_key = (table.name, months if months is EVERY_MONTH else tuple(months))
        with self._lock:
            if cache_key not in self._found:
                distinct_df = (
                    self._inputs.read(table, months).select(*columns).distinct()
                )
                self._found[cache_key] = set(map(tuple, distinct_df.collect()))
            return self._found[cache_key]


def _read_home_page_tests(inputs: Inputs, months: Months) -> DataFrame:
    return inputs.read(STAGED_PAGES, months).where("is_root_page")


def _build_home_page_observations(
    df: DataFrame,
    join_keys: tuple[str, ...],
    tests_df: DataFrame,
    lenses: Sequence[Lens],
) -> Observations:
    home_pages_df = aggregate(
        tests_df.selectExpr("*", f"{yyyymm('date')} AS yyyymm"),
        list(dict.fromkeys([*join_keys, "date"])),
        lens_tests=f"array({', '.join(f'count_if({lens.condition})' for lens in lenses)})",
    )
    return Observations(df, join_keys, lenses, home_pages_df)


def _load_pages(inputs: Inputs, months: Months, lenses: Sequence[Lens]) -> Observations:
    lens_flags = ", ".join(f"if({lens.condition}, 1L, 0L)" for lens in lenses)
    tests_df = _read_home_page_tests(inputs, months).selectExpr(
        "*", f"array({lens_flags}) AS lens_tests"
    )
    keys = ("date", "client", "page", "lens_tests")
    return Observations(tests_df, keys, lenses, documents=PAGE_JSON_COLUMNS)


def _load_requests(
    inputs: Inputs, months: Months, lenses: Sequence[Lens]
) -> Observations:
    requests_df = inputs.read(STAGED_REQUESTS, months).where("is_root_page")
    observations = _build_home_page_observations(
        requests_df, REQUEST_PAGE_KEY, _read_home_page_tests(inputs, months), lenses
    )
    return replace(observations, documents=("summary", "payload"))


def _load_field_devices(
    inputs: Inputs, months: Months, lenses: Sequence[Lens]
) -> Observations:
    devices_df = (
        inputs.read(FIELD_DEVICES, months)
        .where(IS_CRAWLED_DEVICE)
        .selectExpr(
            "* EXCEPT (date)",
            f"{client_for_device('device')} AS client",
            f"{home_page('origin')} AS page",
        )
    )
    return _build_home_page_observations(
        devices_df, FIELD_PAGE_KEY, _read_home_page_tests(inputs, months), lenses
    )


def _load_field_histograms(
    inputs: Inputs, months: Months, lenses: Sequence[Lens]
) -> Observations:
    histograms_df = inputs.read(FIELD_HISTOGRAMS, months).selectExpr(
        "*",
        f"{client_for_device('form_factor.name')} AS client",
        f"{home_page('origin')} AS page",
    )
    return _build_home_page_observations(
        histograms_df, FIELD_PAGE_KEY, _read_home_page_tests(inputs, months), lenses
    )


PAGES = Source("pages", STAGED_PAGES, _load_pages)
REQUESTS = Source("requests", STAGED_REQUESTS, _load_requests)
VISITS = Source("visits", FIELD_DEVICES, _load_field_devices, lag=1)
VISIT_HISTOGRAMS = Source(
    "visit_histograms", FIELD_HISTOGRAMS, _load_field_histograms, lag=1
)

SOURCES = {
    source.name: source for source in (PAGES, REQUESTS, VISITS, VISIT_HISTOGRAMS)
}
