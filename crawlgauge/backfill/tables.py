"""Report table definitions shared by backfilled and computed data.

The ``source`` column records whether a row was loaded from the ``archive`` or computed from the ``crawl``.
Ownership is tracked per metric and date, across all lenses. Computing a date overwrites its archived rows,
and a backfill skips computed dates, so the two can run in either order.

Each date has only a few rows, so tables are partitioned by metric and sorted by date within each partition.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame

from crawlgauge.sources.store import Store, Table

ARCHIVE, CRAWL = "archive", "crawl"


def _histogram_table(bin_type: str, numeric_type: str) -> Table:
    return Table(
        f"metrics/histogram_{bin_type}",
        f"""metric string, lens string, date date, client string, source string,
        volume {numeric_type}, bin {numeric_type}, pdf double, cdf double""",
        partition_by=("metric",),
        order_by=("date", "lens", "client", "bin"),
        small_partitions=True,
    )


HISTOGRAMS = {
    "whole": _histogram_table("whole", "bigint"),
    "fractional": _histogram_table("fractional", "double"),
}

# Excludes the sentinel row (null lens) that marks a date as crawl-owned when its histogram has no bins.
IS_BIN = "lens IS NOT NULL"

LEDGER = Table(
    "archive/ledger",
    """path string COMMENT 'A histogram file that any run has seen', metric string, lens string, date date,
    status string COMMENT 'What the last run did with it; null if that did not cover it',
    waiting boolean COMMENT 'It could not be parsed, and is on the backlog',
    expected boolean COMMENT 'A run set out to store rows for it'""",
    swapped=True,
)

_TIMESERIES_KEYS = {
    "metric": "string",
    "date": "date",
    "client": "string",
    "lens": "string",
    "source": "string",
}


def field_column(field: str) -> str:
    """Return a field's quoted column name. Spark ignores case, so unsafe or reserved names get a hash suffix."""
    if re.fullmatch("[a-z][a-z0-9_]{0,99}", field) and field not in _TIMESERIES_KEYS:
        return f"`{field}`"
    return f"`_{re.sub('[^A-Za-z0-9]', '_', field[:40])}_{sha256(field.encode()).hexdigest()[:12]}`"


def timeseries_table(fields: Iterable[str] = ()) -> Table:
    """Build the table definition for metrics with these fields. Fields missing from a stored date read as null."""
    columns = _TIMESERIES_KEYS | {field_column(field): "double" for field in fields}
    return Table(
        "metrics/timeseries",
        ", ".join(f"{name} {data_type}" for name, data_type in columns.items()),
        partition_by=("metric",),
        order_by=("date", "lens", "client"),
        small_partitions=True,
    )


def group_metrics_by_fields(
    fields_by_metric: Mapping[str, Sequence[str]],
) -> dict[tuple[str, ...], list[str]]:
    """Group metrics by field list so that each group can be read and written in a single job."""
    groups = defaultdict(list)
    for metric, fields in fields_by_metric.items():
        groups[tuple(fields)].append(metric)
    return groups


class TimeseriesFields:
    """Registry of each stored timeseries' fields. Legacy files and current reports differ, so both sets are kept."""

    def __init__(self, store: Store):
        self._store = store
        self._by_source = {
            source: store.recall(f"{source}_fields") or {}
            for source in (CRAWL, ARCHIVE)
        }

    def metrics(self, sources: Sequence[str] = (CRAWL, ARCHIVE)) -> list[str]:
        return sorted(
            {metric for source in sources for metric in self._by_source[source]}
        )

    def of(self, metric: str, sources: Sequence[str] = (CRAWL, ARCHIVE)) -> list[str]:
        return list(
            dict.fromkeys(
                field
                for source in sources
                for field in self._by_source[source].get(metric, ())
            )
        )

    def record(self, source: str, fields_by_metric: Mapping[str, list[str]]) -> None:
        updated = self._by_source[source] | fields_by_metric
        if updated != self._by_source[source]:
            self._store.note(f"{source}_fields", updated)
            self._by_source[source] = updated

    def read(
        self, metrics: Sequence[str], sources: Sequence[str] = (CRAWL, ARCHIVE)
    ) -> list[tuple[DataFrame, dict[str, str]]]:
        """Return a (rows, field-to-column mapping) pair per group of metrics sharing a schema; always at least one."""
        groups = group_metrics_by_fields(
            {metric: self.of(metric, sources) for metric in metrics}
        ) or {(): []}
        return [
            (
                self._store.read(timeseries_table(fields), metric=group_metrics),
                {name: field_column(name) for name in fields},
            )
            for fields, group_metrics in groups.items()
        ]
