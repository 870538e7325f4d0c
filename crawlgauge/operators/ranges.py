"""Size-based range partitioning for rows whose sizes vary by orders of magnitude.

``repartitionByRange`` creates one range per shuffle partition and balances them by row count. Here, both
the number of ranges and their boundaries depend on data size. A single scan samples rows with probability
proportional to their size, so equal sample counts represent equal byte counts regardless of skew. Only the
samples are shuffled to find the boundaries, and their running totals are also computed per range, so no
task sorts all of a group's samples. Each row is then assigned to a range by binary search.

Measuring a row requires reading every column. For inputs with many files, only a subset of files is
measured. The sampling scan then reads just the keys and estimates each row's size as the mean size of
similar measured rows.
"""

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from crawlgauge.functions.literals import literal, struct_of
from crawlgauge.operators.frames import aggregate
from crawlgauge.operators.spread import with_running_totals
from crawlgauge.sources.scratch import Scratch

# This sample size gives a 5% standard error on the size of each range.
_SAMPLES_PER_RANGE = 400

# Minimum number of files to sample, and maximum sampling stride (one in every N files).
_FEWEST_FILES, _WIDEST_STRIDE = 64, 32

# Number of hash buckets for grouping similar rows, which bounds the row size lookup table.
_KINDS = 1 << 16


def repartition_by_sized_ranges(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    target_bytes: int,
    sized_like: DataFrame | None = None,
    size_keys: Sequence[str] = (),
) -> DataFrame:
    """Range-partition each group by ``sort_keys`` into partitions of about ``target_bytes``.

    Sizes are in uncompressed bytes. Rows with identical keys stay in the same partition.

    Args:
        sized_like: A cheaper DataFrame with the same keys and similar row sizes, such as the one
            ``df`` is derived from. Used to compute the range boundaries.
        size_keys: The columns that best predict row size. If empty, every row is measured.
    """
    sizing_df = df if sized_like is None else sized_like
    starts = _compute_range_starts(
        sizing_df,
        row_size_sql(sizing_df, size_keys),
        group_keys,
        sort_keys,
        target_bytes,
    )
    if len(starts) <= 1:
        return df.repartition(1)
    key = struct(*group_keys, *sort_keys)
    bounds = sort_array(
        from_json(
            lit(f"[{','.join(starts)}]"),
            ArrayType(df.select(*group_keys, *sort_keys).schema),
        )
    )
    ranged_df = df.withColumn("_range", lit(0))
    range_id = col("_range")
    for bit in reversed(range(len(starts[1:]).bit_length())):
        candidate_id = range_id + (1 << bit)
        ranged_df = ranged_df.withColumn(
            "_range",
            when(get(bounds, candidate_id) <= key, candidate_id).otherwise(range_id),
        )
    return ranged_df.repartitionById(len(starts), "_range").drop("_range")


def row_size_sql(df: DataFrame, size_keys: Sequence[str]) -> str:
    """Return SQL for a row's size in bytes, measured directly or estimated from a sample of the input files."""
    measured_size_sql = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    stride = (
        min(_WIDEST_STRIDE, len(df.inputFiles()) // _FEWEST_FILES) if size_keys else 1
    )
    if stride <= 1:
        return measured_size_sql
    try:
        sample_df = df.where(
            xxhash64(df.metadataColumn("_metadata").file_path) % stride == 0
        )
    except (
        AnalysisException
    ):  # File metadata is unavailable after a join or aggregation.
        return measured_size_sql
    bucket_sql = f"pmod(xxhash64({', '.join(size_keys)}), {_KINDS})"
    bucket_stats = aggregate(
        sample_df,
        [expr(bucket_sql)],
        rows="count(*)",
        bytes=f"sum({measured_size_sql})",
    ).collect()
    if not bucket_stats:
        return measured_size_sql
    mean_sizes = [
        sum(row.bytes for row in bucket_stats) // sum(row.rows for row in bucket_stats)
    ] * _KINDS
    for bucket, row_count, total_bytes in bucket_stats:
        mean_sizes[bucket] = total_bytes // row_count
    return (
        f"from_json({literal(json.dumps(mean_sizes))}, 'array<bigint>')[{bucket_sql}]"
    )


def _compute_range_starts(
    df: DataFrame,
    size_sql: str,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    target_bytes: int,
) -> list[str]:
    """Return each range's lower bound as JSON. A group's first bound has null sort keys, so it sorts first."""
    bytes_per_sample = max(1, target_bytes // _SAMPLES_PER_RANGE)
    sample_df = (
        df.selectExpr(
            *group_keys, *sort_keys, f"{size_sql} AS bytes", "rand(0) AS draw"
        )
        .where(f"draw * {bytes_per_sample} < bytes")
        .withColumn("bytes", expr(f"greatest(bytes, {bytes_per_sample})"))
    )
    first_bound_sql = struct_of(
        {name: name for name in group_keys} | dict.fromkeys(sort_keys, "NULL")
    )
    sample_df.persist()
    try:
        group_stats = aggregate(
            sample_df,
            group_keys,
            start=f"to_json({first_bound_sql})",
            bytes="nvl(sum(bytes), 0)",
        ).collect()
        starts = {row.start for row in group_stats}
        if any(
            row.bytes >= 1.5 * target_bytes for row in group_stats
        ):  # Smaller groups round to a single range.
            starts |= _compute_split_points(
                sample_df, group_keys, sort_keys, target_bytes
            )
    finally:
        sample_df.unpersist()
    return sorted(starts)


def _compute_split_points(
    sample_df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    target_bytes: int,
) -> set[str]:
    range_id_sql = f"floor((bytes_before + bytes / 2) / bytes_total * round(bytes_total / {target_bytes})) AS range"
    start_sql = f"to_json(min(struct({', '.join([*group_keys, *sort_keys])})))"
    with Scratch(sample_df.sparkSession) as scratch:
        ranged_df = with_running_totals(
            sample_df, group_keys, [*sort_keys, "draw"], ["bytes"], scratch
        ).selectExpr("*", range_id_sql)
        candidates_df = ranged_df.where("range > 0 AND bytes_before > 0")
        return {
            row.start
            for row in aggregate(
                candidates_df, [*group_keys, "range"], start=start_sql
            ).collect()
        }


def _value_size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_size_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType | ArrayType | MapType):
        return f"coalesce(octet_length(string({value})), 0L)"
    return "8L"
