"""Monthly report tables derived from the cube, and the documents exported from them for the API.

Each report has a flat table for dashboards, with one row per client, and a nested table that combines
desktop and mobile in one row. Documents come in two editions: ``current``, and ``legacy`` for API
clients that predate technology version reporting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from crawlgauge.concurrency import run_concurrently
from crawlgauge.functions.dates import Months
from crawlgauge.operators.frames import aggregate
from crawlgauge.sources.exports import export_monthly_documents
from crawlgauge.sources.store import Store, Table
from crawlgauge.technologies import nesting
from crawlgauge.technologies.cube import COLUMN_TYPES, Measure
from crawlgauge.technologies.nesting import NestedAggregate
from crawlgauge.technologies.segments import CELL_KEY

ROW_KEY = [column for column in CELL_KEY if column != "client"]

_CLUSTER_COLUMNS = ("rank", "geo")


def _table(name: str, columns: Sequence[str], *extra_column_defs: str) -> Table:
    return Table(
        name,
        ", ".join(
            [
                *(f"{column} {COLUMN_TYPES[column]}" for column in columns),
                *extra_column_defs,
            ]
        ),
        partition_by=("date",),
        order_by=_CLUSTER_COLUMNS,
    )


def _with_write_layout(table: Table, clustered: bool) -> Table:
    """Enable a clustering shuffle on write, unless the rows were already clustered by ``clustered_cells``."""
    return table if clustered else replace(table, cluster_by=_CLUSTER_COLUMNS)


@dataclass(frozen=True)
class TechReport:
    """A report definition: its cube measure and how per-client values are nested into one ``field``.

    Attributes:
        collection: The name of the exported document collection.
        legacy_field: The name of ``field`` in the legacy edition, or None if there is no legacy edition.
    """

    name: str
    measure: Measure
    nesting: NestedAggregate
    field: str
    collection: str
    legacy_field: str | None

    @property
    def flat_table(self) -> Table:
        return _table(f"{self.name}_flat", [*CELL_KEY, *self.nesting.columns])

    @property
    def nested_table(self) -> Table:
        return _table(
            f"{self.name}_nested", ROW_KEY, f"{self.field} {self.nesting.type}"
        )

    def nested(self, cells: DataFrame) -> DataFrame:
        """Aggregate cells from the cube or the flat table into nested rows."""
        return aggregate(cells, ROW_KEY, **{self.field: self.nesting.sql})

    def publish_flat(
        self, cube: DataFrame, store: Store, months: Months, clustered: bool = False
    ) -> DataFrame:
        return store.publish(
            _with_write_layout(self.flat_table, clustered), cube, date=months
        )

    def publish_nested(
        self, cells: DataFrame, store: Store, months: Months, clustered: bool = False
    ) -> DataFrame:
        return store.publish(
            _with_write_layout(self.nested_table, clustered),
            self.nested(cells),
            date=months,
        )

    def export(
        self, nested_df: DataFrame, exports: Store, months: Months
    ) -> dict[str, DataFrame]:
        """Overwrite each edition's documents for the given months, and return them keyed by edition."""
        editions = {"current": nested_df}
        if self.legacy_field:
            unversioned_df = nested_df.where("version = 'ALL'").drop("version")
            editions["legacy"] = unversioned_df.withColumnRenamed(
                self.field, self.legacy_field
            )
        write_tasks = (
            partial(
                export_monthly_documents,
                exports,
                f"{edition}/{self.collection}",
                df,
                months,
            )
            for edition, df in editions.items()
        )
        return dict(zip(editions, run_concurrently(exports.spark, write_tasks)))


ADOPTION = TechReport(
    "tech_adoption",
    Measure.NONE,
    nesting.ORIGINS,
    "adoption",
    collection="adoption",
    legacy_field="adoption",
)
VITALS = TechReport(
    "tech_vitals",
    Measure.VITALS,
    nesting.VITALS,
    "vitals",
    collection="core_web_vitals",
    legacy_field="vitals",
)
LAB_SCORES = TechReport(
    "tech_lab_scores",
    Measure.LAB_SCORES,
    nesting.LAB_SCORES,
    "lighthouse",
    collection="lighthouse",
    legacy_field="lighthouse",
)
PAGE_WEIGHT = TechReport(
    "tech_page_weight",
    Measure.PAGE_WEIGHT,
    nesting.PAGE_WEIGHT,
    "page_weight",
    collection="page_weight",
    legacy_field="pageWeight",
)
AUDITS = TechReport(
    "tech_audits",
    Measure.AUDITS,
    nesting.AUDITS,
    "audits",
    collection="audits",
    legacy_field=None,
)

# The audits report is larger than all of these combined and is published only on request.
MONTHLY_REPORTS = (ADOPTION, VITALS, LAB_SCORES, PAGE_WEIGHT)


@contextmanager
def clustered_cells(
    cube: DataFrame, reports: Sequence[TechReport]
) -> Iterator[DataFrame]:
    """Yield the columns the reports need from a stored cube, repartitioned once by their shared clustering key.

    Each cluster contains both clients, so nesting needs no further shuffle, and has at most two cells per
    label regardless of the number of sites. The cells are persisted to executor disk because Spark would
    lose their partitioning information if they were read back from scratch files.
    """
    report_columns = dict.fromkeys(
        column for report in reports for column in report.nesting.columns
    )
    # The cube's files are split by size, and nesting roughly doubles the bytes that a task has to sort.
    num_partitions = max(1, 2 * len(cube.inputFiles()))
    cells = (
        cube.select(*CELL_KEY, *report_columns)
        .repartition(num_partitions, "date", *_CLUSTER_COLUMNS)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        cells.count()  # Materialize the cache so concurrent writers do not each fetch the shuffle output.
        yield cells
    finally:
        cells.unpersist()


def export_all(
    cube: DataFrame, exports: Store, months: Months
) -> dict[TechReport, dict[str, DataFrame]]:
    """Export the monthly reports directly from a stored cube, without updating their tables."""
    write_tasks = (
        partial(r.export, r.nested(cube), exports, months) for r in MONTHLY_REPORTS
    )
    return dict(zip(MONTHLY_REPORTS, run_concurrently(exports.spark, write_tasks)))
