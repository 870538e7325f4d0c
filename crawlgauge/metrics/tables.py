"""Report tables at ``metrics/KIND/metric=NAME``. Each has its own column types and is overwritten by date.

Histograms are stored in separate tables by bin type. Both report kinds also hold backfilled dates.
Reports with the same schema are written and read together in a single Spark job.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence

from pyspark.sql import DataFrame

from crawlgauge.backfill.tables import (
    HISTOGRAMS,
    IS_BIN,
    field_column,
    timeseries_table,
)
from crawlgauge.functions.dates import EVERY_MONTH, Months
from crawlgauge.functions.literals import aliased
from crawlgauge.metrics.reports import CHART_KEYS, HISTOGRAM, Report
from crawlgauge.operators.frames import union_all
from crawlgauge.sources.store import Store, Table


def group_reports(
    reports: Iterable[Report], key: Callable[[Report], Hashable]
) -> list[list[Report]]:
    """Group reports by ``key``, in order of first appearance."""
    groups = defaultdict(list)
    for report in reports:
        groups[key(report)].append(report)
    return list(groups.values())


def get_metric_names(reports: Iterable[Report]) -> list[str]:
    return [report.metric for report in reports]


def get_report_table(report: Report) -> Table:
    """Return the definition of the table that stores the report as one ``metric`` partition."""
    types = {output.name: output.type for output in report.outputs()}
    if report.kind == HISTOGRAM:
        return HISTOGRAMS["whole" if types["bin"] == "bigint" else "fractional"]
    return timeseries_table(types)


def get_output_column(report: Report, output_name: str) -> str:
    """Return the name of the table column that stores the given report output."""
    return output_name if report.kind == HISTOGRAM else field_column(output_name)


def read_reports(
    store: Store, reports: Sequence[Report], months: Months = EVERY_MONTH
) -> DataFrame:
    """Read the given reports, including backfilled rows. Mixed integer and fractional bins are read as doubles."""

    def read_group(group: Sequence[Report]) -> DataFrame:
        report = group[0]
        df = store.read(
            get_report_table(report), metric=get_metric_names(group), date=months
        ).where(IS_BIN)
        casts = {
            out.name: f"try_cast({get_output_column(report, out.name)} AS {out.type})"
            for out in report.outputs()
        }
        return df.selectExpr(*CHART_KEYS, *aliased(casts))

    return union_all(
        map(read_group, group_reports(reports, lambda report: report.outputs()))
    )
