"""Report types. A metric is declared by instantiating one with SQL expressions.

Each type defines its row-level measures and how to aggregate them. Reports are aggregated in
batches, so adding a metric adds a column to an existing scan instead of another scan.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from crawlgauge.functions.literals import array_of, literal, struct_of
from crawlgauge.functions.numbers import percent
from crawlgauge.metrics.observations import (
    PAGES,
    VISIT_HISTOGRAMS,
    Observations,
    Source,
)
from crawlgauge.operators.distributions import with_pdf_and_cdf
from crawlgauge.operators.frames import aggregate

HISTOGRAM, TIMESERIES = KINDS = ("histogram", "timeseries")

POINT_KEYS = ("date", "client", "lens")
CHART_KEYS = ("metric", *POINT_KEYS)

PERCENTILES = ("p10", "p25", "p50", "p75", "p90")

# The published percentiles use one of two sets of quantile probabilities. Each metric keeps its
# original set so that new months stay comparable with its history.
CUTS_OF_1000 = tuple(offset / 1000 for offset in (100, 250, 500, 750, 900))
CUTS_OF_1001 = tuple(offset / 1001 for offset in (101, 251, 501, 751, 901))

# percentile_approx returns an observed value with a relative rank error of at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class OutputColumn:
    """A value column of a report table, computed by ``sql`` from the report's aggregated rows."""

    name: str
    type: str
    sql: str


@dataclass(frozen=True)
class Report(ABC):
    """Base class for a metric's histogram or timeseries, published as one table and a set of files."""

    kind: ClassVar[str]

    metric: str
    _: KW_ONLY
    source: Source = PAGES

    @abstractmethod
    def measures(self) -> dict[str, str]:
        """Return the SQL expressions to evaluate on each source row, keyed by measure name."""

    @abstractmethod
    def outputs(self) -> tuple[OutputColumn, ...]:
        """Return the output columns other than metric, date, client and lens."""

    @staticmethod
    @abstractmethod
    def summarise(reports: Sequence[Report], observations: Observations) -> DataFrame:
        """Aggregate the measures of reports of this type into the rows that ``outputs`` is evaluated on."""

    def column(self, measure: str) -> str:
        """Return a column name for ``measure`` that is unique across reports."""
        return f"{self.metric}_{self.kind}_{measure}"


def _explode_per_report(
    reports: Sequence[Report], report_fields: Sequence[Mapping[str, str]]
) -> str:
    """Build a SQL generator expression that unpivots report columns into one row per report."""
    structs = (
        struct_of({"metric": literal(report.metric), **fields})
        for report, fields in zip(reports, report_fields)
    )
    return f"inline(array({', '.join(structs)}))"


def _unpivot(reports: Sequence[Report]) -> str:
    report_fields = [
        {name: report.column(name) for name in report.measures()} for report in reports
    ]
    return _explode_per_report(reports, report_fields)


def _measure_columns(reports: Sequence[Report]) -> list[str]:
    return [report.column(name) for report in reports for name in report.measures()]


def _to_count_sql(condition_or_number: str) -> str:
    return f"coalesce(CAST({condition_or_number} AS bigint), 0L)"


def _histogram_outputs(bin_type: str, volume_type: str) -> tuple[OutputColumn, ...]:
    types = {"bin": bin_type, "volume": volume_type, "pdf": "double", "cdf": "double"}
    return tuple(
        OutputColumn(name, data_type, name) for name, data_type in types.items()
    )


@dataclass(frozen=True)
class Histogram(Report):
    """A histogram of row counts per ``bin``.

    Attributes:
        whole_bins: Store the bins as integers rather than doubles.
        null_bin: Count rows with a null bin in a separate bin instead of dropping them.
    """

    kind = HISTOGRAM

    bin: str
    whole_bins: bool = False
    null_bin: bool = False

    def measures(self) -> dict[str, str]:
        bin_sql = f"try_cast({self.bin} AS bigint)" if self.whole_bins else self.bin
        return {"bin": f"CAST({bin_sql} AS double)"}

    def outputs(self) -> tuple[OutputColumn, ...]:
        return _histogram_outputs("bigint" if self.whole_bins else "double", "bigint")

    @staticmethod
    def summarise(
        reports: Sequence[Histogram], observations: Observations
    ) -> DataFrame:
        report_fields = [
            {
                "bin": report.column("bin"),
                "null_bin": literal(report.null_bin),
                "volume": "1L",
            }
            for report in reports
        ]
        binned = observations.select(_explode_per_report(reports, report_fields)).where(
            "null_bin OR bin IS NOT NULL"
        )
        lens_df = binned.summed_per_page(["volume"], by=["metric", "bin"]).by_lens()
        return with_pdf_and_cdf(
            aggregate(lens_df, [*CHART_KEYS, "bin"], volume="sum(volume * tests)"),
            CHART_KEYS,
        )


@dataclass(frozen=True)
class Grid:
    """A fixed-width grid for rebinning coarse histograms.

    Attributes:
        step: The width of each output bin.
        reach: The maximum width of a source bin; wider tail bins are truncated to it.
        per_unit: The number of source units per reported unit.
        scale: If given, bin edges are first multiplied by it and rounded to integers.
    """

    step: int
    reach: int
    per_unit: int
    scale: int | None = None

    def edge(self, edge: str) -> str:
        return f"round({edge} * {self.scale})" if self.scale else edge

    def spread(self) -> str:
        """Build SQL for the grid bins fully contained between ``start`` and ``end``, with their volumes."""
        start = self.edge("start")
        width = f"(least({self.edge('end')}, {start} + {self.reach}) - {start})"
        volumes = f"array_repeat(density * {self.step} / {width}, int(floor({width} / {self.step})))"
        bin_struct = struct_of(
            {
                "bin": f"({start} + {self.step} * position) / {self.per_unit}",
                "volume": "volume",
            }
        )
        return (
            f"CASE WHEN {self.edge('end')} > {start} AND positive "
            f"THEN transform({volumes}, (volume, position) -> {bin_struct}) END"
        )


@dataclass(frozen=True)
class DensityHistogram(Report):
    """A histogram that sums visit densities across all origins.

    Origins report different bin edges. With a ``grid``, each bin's density is distributed uniformly
    over common fixed-width bins; without one, densities are summed by bin start.

    Attributes:
        histogram: The column or struct field that holds the histogram in the field data table.
    """

    kind = HISTOGRAM

    histogram: str
    grid: Grid | None = None
    _: KW_ONLY
    source: Source = VISIT_HISTOGRAMS

    def measures(self) -> dict[str, str]:
        return {"bins": f"{self.histogram}.histogram.bin"}

    def outputs(self) -> tuple[OutputColumn, ...]:
        return _histogram_outputs("double", "double")

    def _cells(self) -> str:
        return (
            self.grid.spread()
            if self.grid
            else "array(struct(start AS bin, density AS volume))"
        )

    @staticmethod
    def summarise(
        reports: Sequence[DensityHistogram], observations: Observations
    ) -> DataFrame:
        source_bins_df = (
            observations.by_lens()
            .selectExpr(*POINT_KEYS, "tests", _unpivot(reports))
            .selectExpr(*CHART_KEYS, "tests", "inline(bins)")
            .selectExpr("*", "density > 0 AS positive")
        )
        # Pre-aggregate identical bins across origins so that each is rebinned once, not per origin.
        coarse_bins_df = aggregate(
            source_bins_df,
            [*CHART_KEYS, "start", "end", "positive"],
            density="sum(density * tests)",
        )
        when_clauses = " ".join(
            f"WHEN {literal(r.metric)} THEN {r._cells()}" for r in reports
        )
        rebinned_df = coarse_bins_df.selectExpr(
            *CHART_KEYS, f"inline(CASE metric {when_clauses} END)"
        )
        return with_pdf_and_cdf(
            aggregate(rebinned_df, [*CHART_KEYS, "bin"], volume="sum(volume)"),
            CHART_KEYS,
        )


@dataclass(frozen=True)
class Percentiles(Report):
    """A timeseries of five percentiles of ``value``, ignoring nulls.

    A request or field data row counts once per lens, regardless of how often its page was tested.

    Attributes:
        divisor: Converts the value to the reported unit.
        decimals: The number of decimal places; None disables rounding.
        population: An optional row filter. If rows match but all their values are null, the
            data point is still emitted, with null percentiles.
    """

    kind = TIMESERIES

    value: str
    divisor: int = 1
    decimals: int | None = 2
    cuts: Sequence[float] = CUTS_OF_1001
    population: str | None = None

    def measures(self) -> dict[str, str]:
        value_sql = f"CAST({self.value} AS double)"
        if self.population is None:
            return {"value": value_sql}
        return {
            "value": f"if({self.population}, {value_sql}, NULL)",
            "counted": self.population,
        }

    def outputs(self) -> tuple[OutputColumn, ...]:
        return tuple(
            OutputColumn(name, "double", f"picks[{i}]")
            for i, name in enumerate(PERCENTILES)
        )

    def _aggregates(self) -> dict[str, str]:
        value_column = self.column("value")
        in_population = (
            self.column("counted") if self.population else f"{value_column} IS NOT NULL"
        )
        percentiles_sql = f"percentile_approx({value_column}, {array_of(self.cuts)}, {PERCENTILE_ACCURACY})"
        return {
            self.column("picks"): percentiles_sql,
            self.column("any"): f"bool_or({in_population})",
        }

    def _point(self) -> dict[str, str]:
        scaled_sql = f"pick / {self.divisor}"
        output_sql = (
            scaled_sql
            if self.decimals is None
            else f"round({scaled_sql}, {self.decimals})"
        )
        return {
            "picks": f"transform({self.column('picks')}, pick -> {output_sql})",
            "has_rows": self.column("any"),
        }

    @staticmethod
    def summarise(
        reports: Sequence[Percentiles], observations: Observations
    ) -> DataFrame:
        aggregates = {
            name: sql for r in reports for name, sql in r._aggregates().items()
        }
        return (
            aggregate(observations.rebalanced().by_lens(), POINT_KEYS, **aggregates)
            .selectExpr(
                *POINT_KEYS,
                _explode_per_report(reports, [report._point() for report in reports]),
            )
            .where("has_rows")
        )


@dataclass(frozen=True)
class _SumTimeseries(Report):
    """A timeseries computed from two sums, ``hits`` and ``total``."""

    kind = TIMESERIES

    @staticmethod
    def summarise(reports: Sequence[Report], observations: Observations) -> DataFrame:
        sum_columns = _measure_columns(reports)
        lens_df = observations.summed_per_page(sum_columns).by_lens()
        sums_df = aggregate(
            lens_df,
            POINT_KEYS,
            **{name: f"sum({name} * tests)" for name in sum_columns},
        )
        return sums_df.selectExpr(*POINT_KEYS, _unpivot(reports)).where("total > 0")


@dataclass(frozen=True)
class Count(_SumTimeseries):
    """A timeseries of row counts, in the column named by ``count_as``."""

    count_as: str

    def measures(self) -> dict[str, str]:
        return {"hits": "1L", "total": "1L"}

    def outputs(self) -> tuple[OutputColumn, ...]:
        return (OutputColumn(self.count_as, "bigint", "total"),)


@dataclass(frozen=True)
class Share(_SumTimeseries):
    """A timeseries of ``hits`` as a ``percent`` of ``total``. Each is a per-row condition or count.

    Attributes:
        count_as: If given, the hit count is also reported in a column with this name.
    """

    hits: str
    total: str = "1"
    decimals: int = 2
    count_as: str | None = None

    def measures(self) -> dict[str, str]:
        return {"hits": _to_count_sql(self.hits), "total": _to_count_sql(self.total)}

    def outputs(self) -> tuple[OutputColumn, ...]:
        share = OutputColumn(
            "percent", "double", percent("hits", "total", self.decimals)
        )
        return (
            (OutputColumn(self.count_as, "bigint", "hits"), share)
            if self.count_as
            else (share,)
        )


@dataclass(frozen=True)
class DistinctShare(Report):
    """A timeseries of distinct pages with a ``hit`` row as a ``percent`` of those with an ``eligible`` row.

    Attributes:
        population: A row filter. If rows match but none is eligible, the percentage is null.
    """

    kind = TIMESERIES

    hit: str
    eligible: str = "true"
    population: str = "true"

    def measures(self) -> dict[str, str]:
        conditions = {"hits": self.hit, "total": self.eligible, "present": "true"}
        return {
            name: _to_count_sql(f"({self.population}) AND ({sql})")
            for name, sql in conditions.items()
        }

    def outputs(self) -> tuple[OutputColumn, ...]:
        return (OutputColumn("percent", "double", percent("hits", "total", 2)),)

    @staticmethod
    def summarise(reports: Sequence[Report], observations: Observations) -> DataFrame:
        flag_columns = _measure_columns(reports)
        lens_df = observations.summed_per_page(flag_columns).by_lens()
        pages_df = (
            lens_df.groupBy(*POINT_KEYS, "page")
            .max(*flag_columns)
            .toDF(*POINT_KEYS, "page", *flag_columns)
        )
        counts_df = aggregate(
            pages_df,
            POINT_KEYS,
            **{flag: f"count_if({flag} > 0)" for flag in flag_columns},
        )
        return counts_df.selectExpr(*POINT_KEYS, _unpivot(reports)).where("present > 0")
