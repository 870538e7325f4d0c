"""Exports for consumers outside Spark: JSON arrays for the website, CSV, and API documents."""

from collections.abc import Sequence
from functools import partial
from string import digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from crawlgauge.concurrency import run_concurrently
from crawlgauge.functions.dates import Months
from crawlgauge.operators.frames import create_small_df
from crawlgauge.sources.files import ENCODED_COLON, FileSystem
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store, Table
from crawlgauge.sources.trees import FILE_COUNT_THRESHOLD, FILES_PER_TASK, FileTree

# Approximate number of paths the driver handles per batch when tasks cannot publish files directly.
FILES_AT_ONCE = 20_000


def json_object_sql(*columns: str) -> str:
    """Return SQL that serialises the columns as a JSON object, including null fields."""
    return f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"


def json_number_sql(value: str) -> str:
    """Return SQL that formats a double as unquoted JSON: no decimals if integral, ``null`` if missing."""
    as_bigint = f"try_cast({value} AS bigint)"
    return f"coalesce(if({value} = {as_bigint}, string({as_bigint}), replace(string({value}), 'Infinity', '1e999')), 'null')"


def build_json_array_lines(
    entries: DataFrame, order_by: str, files: DataFrame, min_partitions: int = 1
) -> DataFrame:
    """Build the sorted ``line`` and ``text`` rows of each file's JSON array.

    ``files`` maps each ``path`` to its ``file`` key.
    """
    with_terminators = entries.join(files, "path").unionByName(
        files, allowMissingColumns=True
    )
    num_partitions = max(
        entries.sparkSession.sparkContext.defaultParallelism, min_partitions
    )
    return assign_line_numbers(
        with_terminators.repartition(num_partitions, "file"), order_by
    ).sortWithinPartitions("file", "line")


def assign_line_numbers(entries: DataFrame, order_by: str) -> DataFrame:
    """Assign each ``entry`` a ``line`` number and ``text`` in its ``file``. A null entry closes the array."""
    line_expr = f"row_number() OVER (PARTITION BY file ORDER BY entry IS NULL, {order_by}) AS line"
    text_expr = "CASE WHEN line = 1 THEN '[' WHEN entry IS NULL THEN '' ELSE ',' END || coalesce(entry, ']') AS text"
    return entries.selectExpr("file", "entry", line_expr).selectExpr(
        "file", "line", text_expr
    )


def export_json_arrays(
    entries: DataFrame, order_by: str, paths: Sequence[str], folder: str
) -> None:
    """Write one JSON array to each of ``paths`` under ``folder``, empty if it has no entries.

    Executors stream the entries to staging files, one per line. Each file is renamed to its final
    path only once complete, so the website never reads a partial array.

    Args:
        entries: Rows with the output file ``path`` and the JSON text of the ``entry``.
        order_by: SQL ORDER BY list that sorts the entries within a file.
    """
    spark = entries.sparkSession
    lines = build_json_array_lines(
        entries,
        order_by,
        create_small_df(spark, enumerate(paths), "file int, path string"),
    ).drop("line")
    file_system = FileSystem(spark, folder)
    with Scratch(spark, parent=folder) as scratch:
        staging_path = scratch.folder("arrays")
        lines.write.option("maxRecordsPerFile", 0).partitionBy("file").text(
            staging_path
        )

        def publish_files(last_digit: str) -> None:
            for part_file in file_system.children(
                staging_path, f"file=*{last_digit}/part-*"
            ):
                file_index = int(part_file.split("/")[-2].removeprefix("file="))
                file_system.move(
                    part_file,
                    f"{folder}/{paths[file_index].replace(':', ENCODED_COLON)}",
                )

        run_concurrently(
            spark, (partial(publish_files, digit) for digit in digits[: len(paths)])
        )


def export_listed_arrays(
    entries: DataFrame, order_by: str, paths: DataFrame, count: int, folder: str
) -> None:
    """Write JSON arrays like ``export_json_arrays``, scaling to any number of files.

    ``paths`` must have ``count`` rows, each with a distinct ``path``.
    """
    spark = entries.sparkSession
    if count <= FILE_COUNT_THRESHOLD:
        export_json_arrays(
            entries, order_by, [row.path for row in paths.collect()], folder
        )
    elif tree := FileTree.at(spark, folder):
        lines = build_json_array_lines(
            entries,
            order_by,
            paths.selectExpr("path", "path AS file"),
            count // FILES_PER_TASK,
        )
        file_lines = lines.selectExpr(
            f"replace(file, ':', '{ENCODED_COLON}') AS name", "text"
        )
        file_system = FileSystem(spark, folder)
        with Scratch(spark, parent=folder) as scratch:
            pending_moves = scratch.keep(
                tree.write(
                    file_lines, scratch.folder("arrays").removeprefix(f"{folder}/")
                ),
                "unmoved",
            )
            for temp_path, final_path in pending_moves.toLocalIterator():
                file_system.move(f"{folder}/{temp_path}", f"{folder}/{final_path}")
    else:
        num_batches = -(-count // FILES_AT_ONCE)
        batch_expr = f"pmod(xxhash64(path), {num_batches})"
        with Scratch(spark) as scratch:
            # Partition by batch up front so that each batch scans only its own entries.
            partitioned = entries.join(paths, "path", "left_semi").selectExpr(
                "*", f"{batch_expr} AS batch"
            )
            partitioned.hint("rebalance", "batch").write.partitionBy("batch").parquet(
                staging_path := scratch.folder("entries")
            )
            partitioned = spark.read.schema(partitioned.schema).parquet(staging_path)
            for batch_id in range(num_batches):
                batch_paths = [
                    row.path
                    for row in paths.where(f"{batch_expr} = {batch_id}").collect()
                ]
                export_json_arrays(
                    partitioned.where(f"batch = {batch_id}"),
                    order_by,
                    batch_paths,
                    folder,
                )


def export_csv(rows: DataFrame, folder: str) -> None:
    """Write standard CSV with a header. Reading the part files in name order preserves row order."""
    rows.write.csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def export_documents(store: Store, collection: str, rows: DataFrame) -> DataFrame:
    """Overwrite a document collection as JSON Lines and return the data read back from storage."""
    return store.publish(
        Table(f"documents/{collection}", rows.schema.toDDL(), format="json"), rows
    )


def export_monthly_documents(
    store: Store, collection: str, rows: DataFrame, months: Months
) -> DataFrame:
    """Overwrite the given month partitions of a collection, storing each ``date`` as a string."""
    documents = rows.withColumns({"month": col("date"), "date": expr("string(date)")})
    table = Table(
        f"documents/{collection}",
        documents.schema.toDDL(),
        partition_by=("month",),
        format="json",
    )
    return store.publish(table, documents, month=months).drop("month")
