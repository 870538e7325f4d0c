"""File-based streaming sources for staged tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.functions.dates import EVERY_MONTH
from crawlgauge.operators.spread import shuffle_partitions
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Table

FILES_PER_BATCH = 10_000
REPLAY_BATCHES = 3
MIN_ROWS_PER_FILE = 5000


@dataclass(frozen=True)
class Arrivals:
    """A streaming source that reads Parquet files from ``folder`` using the table's declared schema.

    Attributes:
        partitions: Number of shuffle and state store partitions. Defaults to the session's setting.
    """

    spark: SparkSession
    table: Table
    folder: str
    files_per_batch: int = FILES_PER_BATCH
    partitions: int | None = None

    def open(self, conf: Mapping[str, object] | None = None) -> DataFrame:
        """Return a streaming DataFrame on a cloned session, so that ``conf`` only affects this stream."""
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        session.conf.set(
            "spark.sql.shuffle.partitions",
            self.partitions or shuffle_partitions(self.spark),
        )
        for key, value in (conf or {}).items():
            session.conf.set(key, value)
        reader = session.readStream.schema(self.table.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # Agents upload results weeks late, and by default Spark ignores files older than one week.
        return reader.option("maxFileAge", "3650d").parquet(self.folder)


def replay_as_stream(
    inputs: Inputs, table: Table, scratch: Scratch, num_batches: int = REPLAY_BATCHES
) -> Arrivals:
    """Return a source that replays a complete staged table in several micro-batches.

    Use it to rebuild live tables. Each batch consists of whole files, which are read in place.
    If the table has fewer files than batches, it is first copied into smaller files.
    """
    df = inputs.read(table, EVERY_MONTH)
    folder = inputs.path(table)
    if len(df.inputFiles()) < num_batches:
        folder = scratch.folder("arrivals")
        rows_per_batch = ceil(df.count() / num_batches)
        files_per_batch = min(
            rows_per_batch // MIN_ROWS_PER_FILE,
            inputs.spark.sparkContext.defaultParallelism,
        )
        df.write.option(
            "maxRecordsPerFile", ceil(rows_per_batch / max(files_per_batch, 1))
        ).parquet(folder)
        df = inputs.spark.read.schema(table.schema).parquet(folder)
    # Every partition has a state store to open and commit, so avoid over-partitioning small tables.
    num_partitions = min(df.rdd.getNumPartitions(), shuffle_partitions(inputs.spark))
    return Arrivals(
        inputs.spark,
        table,
        folder,
        max(len(df.inputFiles()) // num_batches, 1),
        num_partitions,
    )
