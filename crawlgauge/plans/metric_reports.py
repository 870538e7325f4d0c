"""Pipeline that computes, stores and exports every metric report for a range of crawls."""

from datetime import date

from crawlgauge.functions.dates import add_months, crawl_range
from crawlgauge.metrics.compute import Slice, compute_reports_by_source
from crawlgauge.metrics.export import ReportFile, export_reports
from crawlgauge.metrics.observations import Source
from crawlgauge.metrics.registry import Registry
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.store import Store


def run_metric_reports(
    inputs: Inputs,
    store: Store,
    export_folder: str | None,
    start_date: date,
    end_date: date,
    registry: Registry = Registry(),
) -> list[ReportFile]:
    """Overwrite the reports for crawls from ``start_date`` to ``end_date`` and return the exported files.

    Field data reports use the month before each crawl, the latest available when the crawl ends.
    For a partial backfill, pass a date range and ``registry.only(...)``; other months and metrics
    are left unchanged. Without an export folder, only the tables are updated.
    The range includes the mid-month crawls of the early years. Existing rows and files are
    preserved for dates with no crawl.
    """
    crawl_dates = sorted({start_date, *crawl_range(start_date, end_date)})

    def get_report_dates(source: Source) -> list[date]:
        return [
            add_months(crawl_date, -source.lag)
            for crawl_date in crawl_dates
            if crawl_date.day == 1 or not source.lag
        ]

    replaced_slices = compute_reports_by_source(
        registry, inputs, store, get_report_dates
    )
    requested_slices = {
        Slice(report.kind, report.metric, day)
        for report in registry.reports
        for day in get_report_dates(report.source)
    }
    return (
        export_reports(
            registry, store, export_folder, replaced_slices, requested_slices
        )
        if export_folder
        else []
    )
