"""Compute any set of reports in a single pass over each source."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from crawlgauge.backfill.tables import ARCHIVE, CRAWL, TimeseriesFields
from crawlgauge.concurrency import run_concurrently
from crawlgauge.functions.dates import EVERY_MONTH, Months
from crawlgauge.functions.lenses import Lens
from crawlgauge.functions.literals import aliased, is_in, literal
from crawlgauge.metrics.observations import CrawlCalendar, Observations, Source
from crawlgauge.metrics.registry import Registry
from crawlgauge.metrics.reports import CHART_KEYS, HISTOGRAM, TIMESERIES, Report
from crawlgauge.metrics.tables import (
    get_output_column,
    group_reports,
    get_metric_names,
    get_report_table,
)
from crawlgauge.operators.frames import create_small_df, union_all
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store

_SLICE_KEYS = ["metric", "date"]


class Slice(NamedTuple):
    """A report's rows for one date across all lenses. Reports are overwritten at this granularity."""

    kind: str
    metric: str
    date: date


def compute_reports(
    registry: Registry, inputs: Inputs, store: Store, months: Months
) -> set[Slice]:
    """Recompute the registry's reports for the given months and return the overwritten slices.

    All other stored data is left unchanged, including months with no crawl data. A backfilled histogram is
    overwritten by any crawl with home pages; a backfilled timeseries only if the crawl produces rows for it.
    """
    return compute_reports_by_source(registry, inputs, store, lambda source: months)


def compute_reports_by_source(
    registry: Registry, inputs: Inputs, store: Store, months: Callable[[Source], Months]
) -> set[Slice]:
    """Compute reports like ``compute_reports``, selecting the months separately for each source."""
    store.admit(inputs.max_rank)
    calendar = CrawlCalendar(inputs)
    source_groups = group_reports(registry.reports, lambda report: report.source)
    runs = [
        _SourceRun(reports, store, source_months, calendar)
        for reports in source_groups
        if (source_months := months(reports[0].source))
    ]
    run_concurrently(
        store.spark, (partial(run.compute, registry.lenses, inputs) for run in runs)
    )

    written_metrics = {
        metric for run in runs for kind, metric, _ in run.filled if kind == TIMESERIES
    }
    timeseries_reports = (
        report
        for report in registry.reports
        if report.kind == TIMESERIES and report.metric in written_metrics
    )
    TimeseriesFields(store).record(
        CRAWL,
        {r.metric: [output.name for output in r.outputs()] for r in timeseries_reports},
    )
    return {report_slice for run in runs for report_slice in run.filled | run.emptied}


def measure(
    reports: Sequence[Report], lenses: Sequence[Lens], inputs: Inputs, months: Months
) -> Observations:
    """Load the reports' shared source and select only the keys and measure columns."""
    measures = {
        r.column(name): sql for r in reports for name, sql in r.measures().items()
    }
    return reports[0].source.observe(inputs, months, lenses).select(*aliased(measures))


def _collect_slices(kind: str, df: DataFrame, months: Months) -> set[Slice]:
    """Collect the slices with rows in the given months, excluding year 0, which Python cannot represent."""
    date_filter = (
        f"date >= {literal(date.min)}"
        if months is EVERY_MONTH
        else is_in("date", months)
    )
    return {
        Slice(kind, *key)
        for key in df.where(date_filter).select(*_SLICE_KEYS).distinct().collect()
    }


class _SourceRun:
    """Computes and stores one source's reports, tracking the slices written (``filled``) and cleared (``emptied``)."""

    def __init__(
        self,
        reports: Sequence[Report],
        store: Store,
        months: Months,
        calendar: CrawlCalendar,
    ):
        self._reports = reports
        self._store = store
        self._months = months
        self._crawled = partial(calendar.dates, reports[0].source, months)
        self.filled: set[Slice] = set()
        self.emptied: set[Slice] = set()

    def compute(self, lenses: Sequence[Lens], inputs: Inputs) -> None:
        observations = measure(self._reports, lenses, inputs, self._months)
        aggregation_groups = group_reports(
            self._reports, lambda report: report.summarise
        )
        with Scratch(inputs.spark) as scratch:
            if len(aggregation_groups) > 1:
                # Materialize the measures, which are much smaller than the raw JSON, so it is parsed only once.
                observations = replace(
                    observations,
                    rows=scratch.keep_compact(observations.rows, "measures"),
                )
            actions = [
                partial(self._store_shape, group, observations, scratch)
                for group in aggregation_groups
            ]
            if self._months is EVERY_MONTH and any(
                report.kind == HISTOGRAM for report in self._reports
            ):
                actions.append(self._crawled)
            run_concurrently(inputs.spark, actions)

    def _store_shape(
        self, reports: Sequence[Report], observations: Observations, scratch: Scratch
    ) -> None:
        summary_df = scratch.keep(
            reports[0].summarise(reports, observations), "summary"
        )
        schema_groups = group_reports(reports, lambda report: report.outputs())
        run_concurrently(
            scratch.spark,
            (partial(self._write, group, summary_df) for group in schema_groups),
        )

    def _write(self, reports: Sequence[Report], summary_df: DataFrame) -> None:
        """Overwrite the computed slices, preserving the other dates of the same metrics."""
        report = reports[0]
        metrics = get_metric_names(reports)
        table = get_report_table(reports[0])
        output_exprs = (
            f"{output.sql} AS {get_output_column(report, output.name)}"
            for output in report.outputs()
        )
        output_df = summary_df.where(is_in("metric", metrics)).selectExpr(
            *CHART_KEYS, *output_exprs, f"'{CRAWL}' AS source"
        )
        written_slices = _collect_slices(report.kind, output_df, self._months)
        empty_slices = self._without_rows(report, metrics, written_slices)
        replaced_keys_df = output_df.select(*_SLICE_KEYS)
        if empty_slices:
            empty_keys_df = create_small_df(
                self._store.spark,
                (report_slice[1:] for report_slice in empty_slices),
                "metric string, date date",
            )
            replaced_keys_df = replaced_keys_df.union(empty_keys_df)
            if report.kind == HISTOGRAM:
                output_df = union_all(
                    [output_df, empty_keys_df.selectExpr("*", f"'{CRAWL}' AS source")]
                )
        changed_metrics = [
            row.metric for row in replaced_keys_df.select("metric").distinct().collect()
        ]
        self._store.splice(
            table,
            output_df,
            lambda existing_df: existing_df.join(
                replaced_keys_df, _SLICE_KEYS, "left_anti"
            ),
            metric=changed_metrics,
        )
        self.filled.update(written_slices)
        self.emptied.update(empty_slices)

    def _without_rows(
        self, report: Report, metrics: Sequence[str], written_slices: set[Slice]
    ) -> set[Slice]:
        """Return crawled slices with no output rows, excluding backfilled timeseries slices and unstored timeseries.

        Crawl dates are needed only here, and most runs skip the lookup.
        """
        if self._months is not EVERY_MONTH and len(written_slices) >= len(
            metrics
        ) * len(self._months):
            return set()
        if report.kind == HISTOGRAM:
            return {
                Slice(HISTOGRAM, *key)
                for key in product(metrics, self._crawled(home_pages=True))
            } - written_slices
        table = get_report_table(report)
        stored_metrics = [
            metric for metric in metrics if self._store.exists(table, metric=[metric])
        ]
        missing_slices = {
            Slice(TIMESERIES, metric, crawl_date)
            for metric in stored_metrics
            for crawl_date in self._crawled()
        } - written_slices
        if not missing_slices:
            return missing_slices
        backfilled_df = self._store.read(table, metric=stored_metrics).where(
            f"source = '{ARCHIVE}'"
        )
        return missing_slices - _collect_slices(
            TIMESERIES, backfilled_df, sorted(self._crawled())
        )
