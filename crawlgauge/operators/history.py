"""Helpers for listing crawl dates and comparing data month over month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from crawlgauge.operators.frames import aggregate


def collect_dates(df: DataFrame) -> list[date]:
    """Return the distinct crawl dates in ascending order. Dates are low-cardinality, so collecting is safe."""
    return sorted(row.date for row in df.select("date").distinct().collect())


def join_previous_month(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join rows on ``keys`` to those from exactly one month earlier.

    Rows must be unique by ``date`` and ``keys``. The other columns are packed into the structs
    ``now`` and ``before``, each null if the key is missing in that month. Each row is emitted for
    both months and then aggregated, so the input is scanned only once.
    """
    values_sql = f"struct({', '.join(name for name in df.columns if name not in ('date', *keys))})"
    stack_sql = (
        f"stack(2, date, {values_sql}, NULL, add_months(date, 1), NULL, {values_sql})"
    )
    return aggregate(
        df.selectExpr(*keys, f"{stack_sql} AS (date, now, before)"),
        [*keys, "date"],
        now="any_value(now, true)",
        before="any_value(before, true)",
    )


def inner_join_previous_month(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``join_previous_month``, keeping only keys present in both months."""
    return join_previous_month(df, keys).where("now IS NOT NULL AND before IS NOT NULL")
