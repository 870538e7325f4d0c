"""Compute probability distributions from binned volumes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def with_pdf_and_cdf(bins_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add each ``bin``'s share of its group's ``volume`` (pdf) and the cumulative share (cdf).

    The input is already aggregated, so each window partition holds only one chart's bins. Null bins
    sort first. Both sums use the same ordering, which makes the final cdf exactly 1.
    """
    window_prefix = f"PARTITION BY {', '.join(group_keys)} ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND"
    total = f"sum(volume) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    running_total = f"sum(volume) OVER ({window_prefix} CURRENT ROW)"
    return bins_df.selectExpr(
        "*",
        f"try_divide(volume, {total}) AS pdf",
        f"try_divide({running_total}, {total}) AS cdf",
    )
