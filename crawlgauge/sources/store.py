"""File-based tables with declared schemas, written so that any job can be safely rerun."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property
from secrets import randbelow
from threading import RLock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from crawlgauge.functions.dates import AllPartitions
from crawlgauge.functions.literals import Value, array_of, is_in
from crawlgauge.operators.frames import create_small_df, union_all
from crawlgauge.operators.ranges import repartition_by_sized_ranges
from crawlgauge.sources.files import FileSystem
from crawlgauge.sources.scratch import Scratch

PartitionFilter = Sequence[Value] | AllPartitions

# A partition's column values, as strings.
Partition = tuple[str, ...]

# The characters that Spark percent-encodes in the name of a partition folder.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Placeholder partition values by data type; these never occur in real data.
_PARTITION_PLACEHOLDERS = {"date": "1970-01-01", "string": "none"}


class MixedRanks(ValueError):
    """Raised when a run would overwrite tables that were built with a different ``max_rank``."""


@dataclass(frozen=True)
class Table:
    """The name, schema and file layout of a table.

    Attributes:
        columns: The schema as DDL. Comments are stored with the data as column descriptions.
        partition_by: Partition columns. Each partition is a folder and is overwritten as a unit.
        order_by: The sort order within each file, which lets readers skip row groups.
        cluster_by: Leading ``order_by`` columns whose equal values are co-located, so that each
            file covers few distinct values. A large cluster is split over as many files as it needs.
        range_by: Columns to range-partition files by instead of clustering, so that a whole partition
            is sorted. They start with ``order_by``; additional columns split large groups of ties.
        file_bytes: Target uncompressed file size used to choose range boundaries, regardless of
            session settings. If unset, Spark chooses the boundaries by row count.
        alike_by: The columns that best predict row size, used to estimate it from a sample.
        small_partitions: Each partition is a small summary and is written as a single file.
        swapped: The table is only ever overwritten in full, and atomically: new rows are written to the inactive
            one of two copies, which then becomes active. An interrupted write leaves the old rows intact,
            so the new rows may be derived from them.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    range_by: tuple[str, ...] = ()
    file_bytes: int | None = None
    alike_by: tuple[str, ...] = ()
    small_partitions: bool = False
    swapped: bool = False
    format: str = "parquet"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns).toNullable()

    def unordered(self) -> Table:
        """Return a table with the same schema and partition columns, but no sorting or range partitioning."""
        return Table(
            self.name,
            self.columns,
            self.partition_by,
            small_partitions=self.small_partitions,
        )


class Store:
    """Reads and writes tables under a root folder.

    Methods take partition filters as keyword arguments, such as ``date=[month]``. Omitting a
    partition column selects all of its values.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._catching_up = RLock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in scratch space, for running a job without modifying published data."""
        return cls(spark, Scratch(spark).folder("store"))

    def path(self, table: Table) -> str:
        slot_suffix = (
            f"/{self.recall(table.name) or 'unwritten'}" if table.swapped else ""
        )
        return f"{self.root}/{table.name}{slot_suffix}"

    def exists(self, table: Table, **partitions: PartitionFilter) -> bool:
        return bool(
            list_partition_folders(self._files, self.path(table), table, partitions)
        )

    def filled(self, table: Table, values: Sequence[Value]) -> list[Value]:
        """Return the ``values`` of a Parquet table's first partition column for which ``read`` has rows, without a scan."""
        folders = self._one_file_per_partition(table, {table.partition_by[0]: values})
        non_empty_partitions = {
            _parse_partition_path(folder, table)
            for folder in folders
            if self._files.has_rows(folder)
        }
        with self._catching_up:
            pending = self.recall(_rewrite_marker_path(table))
        if pending:
            non_empty_partitions.difference_update(map(tuple, pending["emptied"]))
            non_empty_partitions.update(map(tuple, pending["filled"]))
        leading_values = {partition[0] for partition in non_empty_partitions}
        return [value for value in values if str(value) in leading_values]

    def create(self, table: Table) -> None:
        """Write an empty placeholder partition if a partitioned table has none yet, so SQL can infer its schema."""
        if not self._files.first_child(self.path(table), f"{table.partition_by[0]}=*"):
            folders = (
                f"{name}={_PARTITION_PLACEHOLDERS[table.schema[name].dataType.typeName()]}"
                for name in table.partition_by
            )
            self._empty(table, "/".join([self.path(table), *folders]))

    def recall(self, name: str) -> Any:
        """Read a metadata value from the store, or return None if it is not set."""
        return json.loads(self._files.read_note(f"{self.root}/_{name}.json") or "null")

    def note(self, name: str, value: object) -> None:
        """Write a small, JSON-serializable metadata value to the store."""
        self._files.write_note(f"{self.root}/_{name}.json", json.dumps(value))

    @property
    def max_rank(self) -> int | None:
        """The rank limit of the runs that write to this store; None for full runs."""
        return self.recall("max_rank")

    def admit(self, max_rank: int | None) -> None:
        """Raise ``MixedRanks`` unless ``max_rank`` matches the store's. An empty store adopts the given value."""
        store_limit = self.max_rank
        if store_limit == max_rank:
            return
        if self._files.first_child(self.root, "*"):
            store_limit, run_limit = (
                "all ranks" if rank is None else f"ranks up to {rank}"
                for rank in (store_limit, max_rank)
            )
            raise MixedRanks(
                f"{self.root} holds {store_limit}, and this run covers {run_limit}; give it a store of its own"
            )
        self.note("max_rank", max_rank)

    def read(self, table: Table, **partitions: PartitionFilter) -> DataFrame:
        """Read the table, listing only the selected partitions. A missing table is read as empty."""
        path = self.path(table)
        folders = list_partition_folders(self._files, path, table, partitions)
        rows = _filter_partitions(
            read_folders(self.spark, path, folders, table), partitions
        )
        with self._catching_up:
            pending = self.recall(_rewrite_marker_path(table))
        if pending:
            replaced_sql = ", ".join(
                map(array_of, pending["filled"] + pending["emptied"])
            )
            partition_sql = ", ".join(
                f"string({column})" for column in table.partition_by
            )
            staged_df = Store(self.spark, self.root + pending["copy"]).read(
                table, **partitions
            )
            return rows.where(f"array({partition_sql}) NOT IN ({replaced_sql})").union(
                staged_df
            )
        return rows

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        sized_like: DataFrame | None = None,
        **partitions: PartitionFilter,
    ) -> None:
        """Overwrite the selected partitions, or the whole table, with ``rows``.

        Rows outside the selected partitions are not written. A table with ``file_bytes`` estimates row sizes
        first; if the rows are expensive to compute, pass their source as ``sized_like``.
        """
        if partitions:
            self.replace_touched(
                table, _filter_partitions(rows, partitions), sized_like, **partitions
            )
            return
        self._catch_up(table)
        writer = (
            self._writer(table, rows, sized_like)
            .option("partitionOverwriteMode", "static")
            .mode("overwrite")
        )
        if table.swapped:
            inactive_slot = "b" if self.recall(table.name) == "a" else "a"
            writer.save(f"{self.root}/{table.name}/{inactive_slot}")
            self.note(table.name, inactive_slot)
        else:
            writer.save(self.path(table))

    def publish(
        self,
        table: Table,
        rows: DataFrame,
        sized_like: DataFrame | None = None,
        **partitions: PartitionFilter,
    ) -> DataFrame:
        """Call ``replace``, then ``read``, so downstream steps use the stored table instead of recomputing it."""
        self.replace(table, rows, sized_like, **partitions)
        return self.read(table, **partitions)

    def replace_touched(
        self,
        table: Table,
        rows: DataFrame,
        sized_like: DataFrame | None = None,
        **partitions: PartitionFilter,
    ) -> None:
        """Dynamically overwrite the partitions present in ``rows``, and truncate selected ones that receive no rows.

        A partition keeps its old files until all new ones are complete. A failure during the commit
        may leave it with neither, so use ``rewrite`` for rows that are derived from the table itself.
        """
        self._catch_up(table)
        previous_files = (
            self._one_file_per_partition(table, partitions) if partitions else {}
        )
        self._write_partitions(table, rows, sized_like)
        for folder, file in previous_files.items():
            if file and file == self._files.first_child(folder, "part-*"):
                self._empty(table, folder)

    def rewrite(
        self, table: Table, rows: DataFrame, **partitions: PartitionFilter
    ) -> None:
        """Like ``replace_touched``, but atomic, for rows that cannot be recomputed. Partition values must not be null.

        The rows are written to a hidden staging copy, then committed with a marker file. After a failure,
        ``read`` therefore returns either all old rows or all new ones, and the next write to the table
        first applies the pending rewrite. The staging copy left by an interrupted run is not cleaned up.
        """
        self._catch_up(table)
        with ExitStack() as stack:
            scratch = stack.enter_context(Scratch(self.spark, parent=self.root))
            staging_store = Store(self.spark, scratch.folder("rewrite"))
            staging_store.replace(table.unordered(), rows)
            staged_partitions = staging_store._partitions(table, {})
            emptied_partitions = (
                self._partitions(table, partitions) - staged_partitions
                if partitions
                else set()
            )
            cleanup = stack.pop_all()
        if staged_partitions or emptied_partitions:
            staging_info = {
                "copy": staging_store.root.removeprefix(self.root),
                "columns": table.columns,
            }
            with self._catching_up:
                self._catch_up(table)
                self.note(
                    _rewrite_marker_path(table),
                    staging_info
                    | {
                        "filled": sorted(staged_partitions),
                        "emptied": sorted(emptied_partitions),
                    },
                )
                self._catch_up(table)
        cleanup.close()

    def splice(
        self,
        table: Table,
        rows: DataFrame,
        select_retained: Callable[[DataFrame], DataFrame],
        **partitions: PartitionFilter,
    ) -> None:
        """Overwrite the selected partitions with ``rows`` plus the existing rows returned by ``select_retained``.

        Retained rows survive an interrupted write and keep all their columns, including ones ``table`` does not declare.
        """
        self._catch_up(table)
        path = self.path(table)
        if list_partition_folders(self._files, path, table, partitions):
            retained_partitions = (
                select_retained(self.read(table, **partitions))
                .select(*table.partition_by)
                .distinct()
                .collect()
            )
            if folders := [
                self._folder(table, values) for values in retained_partitions
            ]:
                merged_schema = self.spark.read.load(
                    folders, table.format, mergeSchema=True, recursiveFileLookup=True
                ).schema
                if extra_fields := [
                    field
                    for field in merged_schema
                    if field.name not in table.schema.names
                ]:
                    table = replace(
                        table,
                        columns=f"{table.columns}, {StructType(extra_fields).toDDL()}",
                    )
                retained_df = select_retained(
                    read_folders(self.spark, path, folders, table)
                )
                self.rewrite(table, union_all([rows, retained_df]), **partitions)
                return
        self.replace_touched(table, rows, **partitions)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to the table. An interrupted write may commit some of them, but only as complete files."""
        self._catch_up(table)
        # Use a random attempt ID: by default all appends share one temporary folder, so this job
        # would also commit any files left there by a killed job.
        writer = self._writer(table, rows).option(
            "mapreduce.job.application.attempt.id", randbelow(2**31)
        )
        writer.save(self.path(table), mode="append")

    def clear(self, table: Table, **partitions: PartitionFilter) -> None:
        """Delete the rows in the selected partitions. Filters on non-partition columns narrow the deletion."""
        partition_filters = {
            column: values
            for column, values in partitions.items()
            if column in table.partition_by
        }
        if partition_filters != partitions:
            empty_df = create_small_df(self.spark, [], table.schema)
            self.splice(
                table,
                empty_df,
                lambda df: df.exceptAll(_filter_partitions(df, partitions)),
                **partition_filters,
            )
            return
        self._catch_up(table)
        for folder in self._one_file_per_partition(table, partitions):
            self._empty(table, folder)

    def _catch_up(self, table: Table) -> None:
        """Apply any pending ``rewrite`` to the table's own folder. This is idempotent."""
        with self._catching_up:
            if pending := self.recall(_rewrite_marker_path(table)):
                table = replace(table, columns=pending.get("columns", table.columns))
                self._write_partitions(
                    table, Store(self.spark, self.root + pending["copy"]).read(table)
                )
                self._empty_each(table, pending["emptied"])
                self.note(_rewrite_marker_path(table), None)

    def _write_partitions(
        self, table: Table, rows: DataFrame, sized_like: DataFrame | None = None
    ) -> None:
        writer = self._writer(table, rows, sized_like).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.path(table), mode="overwrite")

    def _empty_each(self, table: Table, partitions: Iterable[Partition]) -> None:
        for values in partitions:
            self._empty(table, self._folder(table, values))

    def _folder(self, table: Table, partition: Partition) -> str:
        return "/".join(
            [
                self.path(table),
                *map(_partition_folder_name, table.partition_by, partition),
            ]
        )

    def _partitions(
        self, table: Table, partitions: Mapping[str, PartitionFilter]
    ) -> set[Partition]:
        return {
            _parse_partition_path(folder, table)
            for folder in self._one_file_per_partition(table, partitions)
        }

    def _one_file_per_partition(
        self, table: Table, partitions: Mapping[str, PartitionFilter]
    ) -> dict[str, str | None]:
        if non_partition_columns := sorted(partitions.keys() - set(table.partition_by)):
            raise ValueError(
                f"{table.name} is not divided by {', '.join(non_partition_columns)}"
            )
        folders = [self.path(table)]
        for column in table.partition_by:
            folders = _list_subfolders(
                self._files,
                folders,
                column,
                partitions.get(column, AllPartitions.VALUE),
            )
        return {folder: self._files.first_child(folder, "part-*") for folder in folders}

    def _empty(self, table: Table, folder: str) -> None:
        empty_df = create_small_df(self.spark, [], table.schema).drop(
            *table.partition_by
        )
        empty_df.write.save(folder, format=table.format, mode="overwrite")

    def _writer(
        self, table: Table, rows: DataFrame, sized_like: DataFrame | None = None
    ) -> DataFrameWriter:
        rows = _conform_to_schema(rows, table.schema)
        if table.small_partitions:
            rows = rows.repartition(
                self.spark.sparkContext.defaultParallelism, *table.partition_by
            )
        elif table.file_bytes:
            rows = repartition_by_sized_ranges(
                rows,
                table.partition_by,
                table.range_by,
                table.file_bytes,
                sized_like,
                table.alike_by,
            )
        elif table.range_by:
            rows = rows.repartitionByRange(*table.partition_by, *table.range_by)
        elif table.cluster_by:
            rows = rows.hint("rebalance", *table.partition_by, *table.cluster_by)
        if table.order_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.order_by)
        writer = rows.write.format(table.format).partitionBy(*table.partition_by)
        return (
            writer.option("ignoreNullFields", False)
            if table.format == "json"
            else writer
        )


def list_partition_folders(
    fs: FileSystem, path: str, table: Table, partitions: Mapping[str, PartitionFilter]
) -> list[str]:
    """List the most specific existing folders that contain the selected partitions of the table at ``path``."""
    folders = [path] if fs.exists(path) else []
    for column in table.partition_by:
        values = partitions.get(column, AllPartitions.VALUE)
        if isinstance(values, AllPartitions):
            break
        folders = _list_subfolders(fs, folders, column, values)
    return folders


def read_folders(
    spark: SparkSession, path: str, folders: list[str], table: Table
) -> DataFrame:
    """Read the given folders of the table at ``path``, with the declared columns in schema order."""
    if not folders:
        return create_small_df(spark, [], table.schema)
    options = {} if folders == [path] else {"basePath": path}
    rows = spark.read.load(folders, table.format, table.schema, **options)
    return _conform_to_schema(rows, table.schema)


def _list_subfolders(
    fs: FileSystem, parents: list[str], column: str, values: PartitionFilter
) -> list[str]:
    if isinstance(values, AllPartitions):
        return [
            folder
            for parent in parents
            for folder in fs.children(parent, f"{column}=*")
        ]
    names = list(
        dict.fromkeys(_partition_folder_name(column, value) for value in values)
    )
    return [
        f"{parent}/{name}" for parent in parents for name in fs.present(parent, names)
    ]


def _partition_folder_name(column: str, value: Value) -> str:
    encoded = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )
    return f"{column}={encoded}"


def _parse_partition_path(folder: str, table: Table) -> Partition:
    return tuple(
        unquote(name.partition("=")[2])
        for name in folder.split("/")[-len(table.partition_by) :]
    )


def _rewrite_marker_path(table: Table) -> str:
    return f"rewrites/{table.name}"


def _filter_partitions(
    rows: DataFrame, partitions: Mapping[str, PartitionFilter]
) -> DataFrame:
    for column, values in partitions.items():
        if not isinstance(values, AllPartitions):
            rows = rows.where(is_in(column, values))
    return rows


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema``, cast them to the declared types and attach their descriptions."""
    if rows.columns != schema.names:
        rows = rows.selectExpr(*(f"`{name}`" for name in schema.names))
    casts = {
        expected.name: col(expected.name).cast(expected.dataType)
        for expected, actual in zip(schema, rows.schema)
        if expected.dataType != actual.dataType
    }
    if casts:
        rows = rows.withColumns(casts)
    for expected, actual in zip(schema, rows.schema):
        if expected.metadata and expected.metadata != actual.metadata:
            rows = rows.withMetadata(expected.name, expected.metadata)
    return rows
