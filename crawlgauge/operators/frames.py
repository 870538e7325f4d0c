"""DataFrame helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlgauge.functions.jsonvalues import parsing_steps
from crawlgauge.functions.literals import aliased, struct_of


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side data, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate(
    rows: DataFrame, keys: Sequence[str | Column], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return rows.groupBy(*keys).agg(*map(expr, aliased(aggregates)))


def with_parsed_json(
    rows: DataFrame, *json_columns: str, fail_beyond_limits: bool = True
) -> DataFrame:
    """Add parsed versions of JSON string columns. Columns unused downstream are never parsed.

    For duplicate keys, the last value wins. This requires a session-level setting, which is enabled
    here because Spark would otherwise reject such documents as invalid.
    Callers with a fallback for documents over the depth or size limits can pass
    ``fail_beyond_limits=False`` to get null instead of an error.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    for step_exprs in zip(
        *(parsing_steps(column, fail_beyond_limits) for column in json_columns)
    ):
        rows = rows.selectExpr("*", *step_exprs)
    return rows


def with_columns_evaluated_once(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add expensive columns used in filters or joins, evaluating each only once.

    Predicate pushdown inlines projected expressions into the filter, which would reparse the same
    JSON for every reference. Wrapping the expressions in a generator blocks that pushdown.
    """
    return rows.selectExpr("*", f"inline(array({struct_of(exprs)}))")
