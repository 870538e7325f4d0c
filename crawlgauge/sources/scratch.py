"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

from functools import cache
from math import ceil
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.sources.files import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# When coalescing without a shuffle: the maximum input splits per file and the minimum tasks per core.
_SPLITS_PER_FILE, _TASKS_PER_CORE = 16, 4


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="crawlgauge-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.startswith("local"):
        return _get_local_temp_dir().name
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


class Scratch:
    """A uniquely named scratch directory, by default under the checkpoint directory.

    As a context manager, it is deleted on exit. Otherwise it persists, so that DataFrames
    that read from it remain usable. Under a custom ``parent`` it is hidden, so that files left by a
    killed job are neither listed nor served.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        prefix = f"{parent}/." if parent else f"{get_checkpoint_dir(spark)}/"
        self._root = f"{prefix}scratch-{uuid4().hex}"

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        FileSystem(self.spark, self._root).remove_tree(self._root)

    def folder(self, label: str) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._root}/{label}-{uuid4().hex[:8]}"

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back.

        This evaluates it once, truncates its lineage and gives the optimizer accurate size statistics.
        """
        path = self.folder(label)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_compact(
        self, df: DataFrame, label: str, shuffle: bool = True
    ) -> DataFrame:
        """Like ``keep``, but compact a small extract of a large scan to avoid one tiny file per input split.

        The scan runs at full parallelism, and only the extract is rebalanced into well-sized files.
        If it is shuffled downstream anyway, pass ``shuffle=False`` to coalesce: each task then scans several splits.
        """
        if shuffle:
            return self.keep(df.hint("rebalance"), label)
        num_files = ceil(df.select().rdd.getNumPartitions() / _SPLITS_PER_FILE)
        min_partitions = _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        return self.keep(df.coalesce(max(num_files, min_partitions)), label)
