"""Read input tables and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crawlgauge.functions.dates import EVERY_MONTH, Months, month_number
from crawlgauge.functions.literals import is_in
from crawlgauge.operators.history import collect_dates
from crawlgauge.sources.files import FileSystem
from crawlgauge.sources.store import (
    PartitionFilter,
    Table,
    list_partition_folders,
    read_folders,
)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has a different type."""


class Inputs:
    """Reader for a folder with one Parquet file or directory, ``NAME.parquet``, per input table.

    Args:
        max_rank: Keep only sites with ``rank <= max_rank``, which makes development runs cheap.
        locations: Path overrides by table name, for tables stored outside the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_rank: int | None = None,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._folder = folder.rstrip("/")
        self.max_rank = max_rank
        self._locations = dict(locations or {})
        self._checked: set[str] = set()

    def of_all_ranks(self) -> Inputs:
        """Return a copy without the ``max_rank`` filter, since quality checks need the full dataset."""
        unfiltered = copy(self)
        unfiltered.max_rank = None
        return unfiltered

    def path(self, table: Table) -> str:
        return self._locations.get(table.name, f"{self._folder}/{table.name}.parquet")

    def read(self, table: Table, months: Months = ()) -> DataFrame:
        """Read the declared columns of a table.

        Monthly tables hold years of history, so callers must specify the months to read or pass
        ``EVERY_MONTH``.
        """
        if not table.partition_by:
            return self._open(table, [self.path(table)])
        if not months:
            raise ValueError(
                f"Name the months of {table.name} to read, or pass EVERY_MONTH"
            )
        if months is EVERY_MONTH:
            df = self._open(table, [self.path(table)])
        else:
            partition_column = table.partition_by[0]
            partition_values = (
                [month_number(month) for month in months]
                if partition_column == "yyyymm"
                else months
            )
            df = self._open(table, self._month_folders(table, partition_values))
            df = df.where(is_in(partition_column, partition_values))
        if self.max_rank is not None and "rank" in table.schema.names:
            df = df.where(f"rank <= {self.max_rank:d}")
        return df

    def dates(self, table: Table) -> list[date]:
        """Return the distinct dates in a table, in ascending order."""
        return collect_dates(self.read(table, EVERY_MONTH))

    def _month_folders(
        self, table: Table, partition_values: PartitionFilter
    ) -> list[str]:
        path = self.path(table)
        partition_column = table.partition_by[0]
        file_system = FileSystem(self.spark, path)
        if file_system.first_child(path, f"{partition_column}=*") is None:
            return [path]
        return list_partition_folders(
            file_system, path, table, {partition_column: partition_values}
        )

    def _open(self, table: Table, folders: list[str]) -> DataFrame:
        path = self.path(table)
        if folders and table.name not in self._checked:
            options = {} if folders == [path] else {"basePath": path}
            check_schema(
                table, self.spark.read.options(**options).parquet(*folders).schema
            )
            self._checked.add(table.name)
        return read_folders(self.spark, path, folders, table)


def read_tables(
    spark: SparkSession, folder: str, *tables: Table, months: Months = EVERY_MONTH
) -> list[DataFrame]:
    """Read multiple input tables, with their full history by default."""
    inputs = Inputs(spark, folder)
    return [inputs.read(table, months) for table in tables]


def check_schema(table: Table, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` on missing columns or type mismatches. Extra columns are ignored."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in table.schema:
        declared = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        # Partition column types are inferred from folder names, so a bigint may be read as an int.
        if field.name in table.partition_by and (declared, actual) == ("bigint", "int"):
            continue
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual != declared:
            errors.append(f"column {field.name} is {actual}, not {declared}")
    if errors:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(errors)}")
