"""Top-N selection and sampling for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crawlgauge.operators.frames import aggregate, union_all


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows per group by a SQL ORDER BY list, with their 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so a task contributes at most ``n`` rows
    per group, regardless of group size. Rebalancing first makes the number of tasks depend on the
    size of the selected columns rather than the size of the scan.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {order_by})"
    )
    return (
        df.hint("rebalance")
        .selectExpr("*", f"{row_number_sql} AS position")
        .where(f"position <= {n:d}")
    )


def count_and_sample(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    sample_size: int,
    sample_filter: str = "true",
) -> DataFrame:
    """Return each group's non-null count (``members``) and its ``sample_size`` smallest values (``sample``).

    Null grouping keys are retained. Groups that do not match ``sample_filter`` get an empty sample,
    which avoids sorting them.
    """
    counts_df = aggregate(df, group_keys, members=f"count({value_column})")
    sample_df = top_n_per_group(
        df.where(sample_filter), group_keys, value_column, sample_size
    ).select(*group_keys, value_column)
    return aggregate(
        union_all([counts_df, sample_df]),
        group_keys,
        members="max(members)",
        sample=f"sort_array(collect_list({value_column}))",
    )
