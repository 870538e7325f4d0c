"""Skew-resistant joins, row numbering and running totals.

Joins and row numbering salt each key into one bucket per shuffle partition (the ``_stripe`` column).
Only one row per bucket is then combined for each key, regardless of its row count. Both scan the
input twice, so it must be deterministic and either materialised or cheap to recompute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from crawlgauge.operators.frames import aggregate
from crawlgauge.sources.scratch import Scratch


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_sql: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, salting by the SQL expressions in ``salt_sql``.

    Each lookup row is replicated only to the salt buckets that contain its key.
    """
    df = df.selectExpr("*", f"{salt_bucket_sql(df, salt_sql)} AS _stripe")
    salted_keys = [*join_keys, "_stripe"]
    salted_lookup_df = (
        df.select(*salted_keys).distinct().join(lookup_df, list(join_keys))
    )
    return df.join(salted_lookup_df, salted_keys, how).drop("_stripe")


def with_row_index(
    df: DataFrame, group_keys: Sequence[str], row_key_sql: str, index_column: str
) -> DataFrame:
    """Add a consecutive, 0-based row index within each group. Grouping keys must not be null.

    Rows are ordered by the hash of the SQL expressions in ``row_key_sql``, regardless of partitioning.
    """
    df = df.selectExpr("*", f"{salt_bucket_sql(df, row_key_sql)} AS _stripe")
    partition_by = ", ".join(group_keys)
    offsets_df = aggregate(df, [*group_keys, "_stripe"], _rows="count(*)").selectExpr(
        *group_keys,
        "_stripe",
        f"sum(_rows) OVER (PARTITION BY {partition_by} ORDER BY _stripe) - _rows AS _earlier",
    )
    row_number_sql = f"row_number() OVER (PARTITION BY {partition_by}, _stripe ORDER BY xxhash64({row_key_sql}), {row_key_sql})"
    return (
        df.join(offsets_df, [*group_keys, "_stripe"])
        .selectExpr("*", f"_earlier + {row_number_sql} - 1 AS {index_column}")
        .drop("_stripe", "_earlier")
    )


def with_running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Add each column's exclusive running total (``<column>_before``) and group total (``<column>_total``).

    Grouping keys must not be null, and ``order_by`` must be unique within each group. Rows are split into
    similarly sized ranges regardless of group, and only one subtotal per range and group is combined.
    """
    # Every Spark job resamples the range boundaries, so materialise the rows with their range IDs.
    ranged_df = scratch.keep(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    range_keys = [*group_keys, "_range"]
    group_window = f"PARTITION BY {', '.join(group_keys) or 'NULL'}"
    subtotals_df = aggregate(
        ranged_df, range_keys, **{name: f"sum({name})" for name in sum_columns}
    ).selectExpr(
        *range_keys,
        *(
            f"sum({name}) OVER ({group_window} ORDER BY _range) - {name} AS {name}_before"
            for name in sum_columns
        ),
        *(f"sum({name}) OVER ({group_window}) AS {name}_total" for name in sum_columns),
    )
    range_window = f"PARTITION BY {', '.join(range_keys)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    running_totals = {
        f"{name}_before": expr(
            f"{name}_before + sum({name}) OVER ({range_window}) - {name}"
        )
        for name in sum_columns
    }
    return (
        ranged_df.join(subtotals_df, range_keys)
        .withColumns(running_totals)
        .drop("_range")
    )


def salt_bucket_sql(df: DataFrame, row_key_sql: str) -> str:
    """Return SQL for a salt bucket ID that is non-decreasing in the hash of ``row_key_sql``."""
    return f"int(shiftright(shiftright(xxhash64({row_key_sql}), 32) * {shuffle_partitions(df.sparkSession)}, 32))"
