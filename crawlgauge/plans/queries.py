"""Dry runs of the monthly pipelines on a folder of input tables, with warn-only checks and temporary output."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.crawl.load import load_pages
from crawlgauge.defaults import CRAWL_MONTH, FIELD_MONTH
from crawlgauge.functions.dates import add_months
from crawlgauge.functions.literals import literal
from crawlgauge.metrics.export import REPORT_FILE_COLUMNS
from crawlgauge.operators.frames import aggregate, create_small_df, union_all
from crawlgauge.plans import crawl_month, tech_report
from crawlgauge.plans.metric_reports import run_metric_reports
from crawlgauge.quality.gate import WARN_ONLY
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.report_files import read_report_folder
from crawlgauge.sources.store import Store, Table


def _count_table_rows(store: Store, tables: Iterable[Table], month: date) -> DataFrame:
    """Count each table's rows for a month. Unpartitioned tables are counted in full."""

    def read_tagged_rows(table: Table) -> DataFrame:
        table_df = (
            store.read(table, date=[month]) if table.partition_by else store.read(table)
        )
        return table_df.selectExpr(
            f"{literal(table.name)} AS table_name", "true AS stored"
        )

    tables = list(tables)
    table_names_df = create_small_df(
        store.spark, ([table.name] for table in tables), "table_name string"
    )
    return aggregate(
        union_all([*map(read_tagged_rows, tables), table_names_df]),
        ["table_name"],
        row_count="count(stored)",
    )


def crawl_month_run(
    spark: SparkSession, folder: str, month: date = CRAWL_MONTH
) -> DataFrame:
    """Load the previous month's pages, run the crawl pipeline and return row counts per output table."""
    inputs = Inputs(spark, folder)
    store = Store.temporary(spark)
    load_pages(inputs, store, [add_months(month, -1)], WARN_ONLY)
    crawl_month.run_crawl_month(
        inputs, store, f"{store.root}/exports", month, WARN_ONLY
    )
    return _count_table_rows(store, crawl_month.TABLES, month)


def metric_reports_run(
    spark: SparkSession, folder: str, month: date = CRAWL_MONTH
) -> DataFrame:
    """Run all metric reports for a crawl and return row counts per exported file."""
    store = Store.temporary(spark)
    files = run_metric_reports(Inputs(spark, folder), store, store.root, month, month)
    row_counts_df = read_report_folder(spark, store.root).selectExpr(
        "path", "bigint(json_array_length(content)) AS row_count"
    )
    files_df = create_small_df(spark, files, REPORT_FILE_COLUMNS)
    return files_df.join(row_counts_df, "path", "left").select(
        *files_df.columns, "row_count"
    )


def tech_report_run(
    spark: SparkSession, folder: str, month: date = FIELD_MONTH
) -> DataFrame:
    """Run the technology report for a month and return row counts per output table."""
    inputs = Inputs(spark, folder)
    store = Store.temporary(spark)
    tech_report.run_tech_report(
        inputs, store, f"{store.root}/exports", month, WARN_ONLY
    )
    return _count_table_rows(store, tech_report.TABLES, month)
