"""Backfill jobs that read a directory of input tables and write to a temporary store."""

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.backfill.histograms import (
    load_histograms,
    read_histograms,
    with_stored_row_counts,
)
from crawlgauge.backfill.timeseries import load_timeseries, read_points
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import REPORT_FILES
from crawlgauge.sources.store import Store


def backfill_histogram_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all legacy histogram files and return the stored rows."""
    store = Store.temporary(spark)
    load_histograms(Inputs(spark, folder).read(REPORT_FILES), store)
    return read_histograms(store).drop("source")


def backfill_timeseries_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all legacy timeseries files and return the stored values, one row per entry and field."""
    store = Store.temporary(spark)
    load_timeseries(Inputs(spark, folder).read(REPORT_FILES), store)
    return read_points(store)


def backfill_timeseries_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load all legacy timeseries files and return the loaded row count and failed files per metric."""
    return load_timeseries(
        Inputs(spark, folder).read(REPORT_FILES), Store.temporary(spark)
    )


def backfill_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Load the page weight histograms first, then resume with all metrics, forcing a reload of bytesTotal.

    Returns each file's status from the second run and its stored row count after both runs.
    """
    files = Inputs(spark, folder).read(REPORT_FILES)
    store = Store.temporary(spark)
    load_histograms(
        files.where("startswith(substring_index(path, '/', -1), 'bytes')"), store
    )
    return with_stored_row_counts(
        load_histograms(files, store, force=["bytesTotal"]), store
    )
