"""Run a checkpointed pipeline of stages over a corpus, so that an interrupted run can resume.

Each stage attempt writes to its own folder. Only after the write completes is it committed to the
run's journal, which is replaced atomically. Partial output from a killed attempt is never read.
Each stage gets scratch space for intermediate tables, which is removed as soon as its result is written.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.sources.files import FileSystem
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store

Stage = tuple[str, Callable[[SparkSession, DataFrame, str, Scratch], DataFrame]]


class StageResult(NamedTuple):
    """A completed stage, with the name of its Parquet table in the output folder and its row count."""

    stage: str
    table: str
    rows: int


class StagedRun:
    """A resumable run of one pipeline over one corpus, with results stored in the ``output`` folder."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._store = Store(spark, output)

    def finished(self) -> list[StageResult]:
        return [StageResult(**entry) for entry in self._store.recall("finished") or []]

    def read(self, stage_result: StageResult) -> DataFrame:
        return self._spark.read.parquet(f"{self._store.root}/{stage_result.table}")

    def complete(
        self, stages: Sequence[Stage], docs: DataFrame, folder: str
    ) -> DataFrame:
        """Run the remaining stages on ``docs`` from the corpus ``folder`` and return the final result.

        The corpus must not change between attempts. If the output was initialised for a different folder
        or different stages, raise ``ValueError`` and leave it unchanged.
        """
        self._claim(
            {
                "corpus": FileSystem(self._spark, folder).uri(folder),
                "stages": [name for name, _ in stages],
            }
        )
        completed = self.finished()
        if completed:
            docs = self.read(completed[-1])
        for name, stage_fn in stages[len(completed) :]:
            table_name = f"{name}-{uuid4().hex[:8]}"
            path = f"{self._store.root}/{table_name}"
            with Scratch(self._spark) as scratch:
                result = stage_fn(self._spark, docs, folder, scratch)
                result.write.parquet(path)
            docs = self._spark.read.schema(result.schema).parquet(path)
            completed.append(StageResult(name, table_name, docs.count()))
            self._store.note("finished", [entry._asdict() for entry in completed])
        return docs

    def _claim(self, plan: dict) -> None:
        existing_plan = self._store.recall("plan")
        if existing_plan is None:
            self._store.note("plan", plan)
        elif existing_plan != plan:
            raise ValueError(
                f"{self._store.root} was begun for {existing_plan}; give this run an output of its own"
            )
