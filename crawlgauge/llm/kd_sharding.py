"""Use a k-d tree to partition rows into equally sized shards that each cover a narrow metadata range.

Each node is split along its widest dimension at the byte-weighted median of its rows; a node with
an odd number of shards is split in proportion to its children's shard counts instead. Readers that
filter on one language or source then only need to open a few shards.

Medians are computed exactly without sorting. One aggregation builds a byte histogram for every node
in a level, and the bucket containing the median is refined until it is a single position. Only one
row per node is collected to the driver. A position's low bits are a hash of the row id, so even a
heavily skewed value can be split like any other range. Everything runs inside the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftleft,
    struct,
    when,
)
from pyspark.sql.types import DateType, NumericType, TimestampType

from crawlgauge.llm.columns import long_array_literal
from crawlgauge.operators.frames import aggregate, with_columns_evaluated_once
from crawlgauge.operators.spread import with_row_index
from crawlgauge.sources.scratch import Scratch

# Capped because the tree is serialized with every task, at a few numbers per shard.
MAX_SHARDS = 1 << 20

# Document size in bytes: the text plus an eight-byte id.
DOCUMENT_BYTES = "bigint(nvl(octet_length(string(text)), 0)) + 8"

_CELLS = 1 << 22
_TIE_BITS = 40
_LAST_POSITION = (_CELLS << _TIE_BITS) - 1
_BUCKETS = 2048


@dataclass(frozen=True)
class _Node:
    """A node covering ``shards`` shards starting at ``first``. Rows above ``bound`` on ``axis`` go right."""

    first: int
    shards: int
    axis: int = 0
    bound: int = _LAST_POSITION

    @property
    def left_shards(self) -> int:
        return (self.shards + 1) // 2

    def children(self) -> tuple["_Node", "_Node"]:
        left = self.left_shards
        return _Node(self.first, left), _Node(self.first + left, self.shards - left)


@dataclass(frozen=True)
class ShardTree:
    """A fitted k-d tree. Node ``i`` has children ``2i`` and ``2i + 1`` in the next level."""

    dimensions: Sequence[str]
    size: str
    ranges: Sequence[tuple[float, float]]
    levels: Sequence[Sequence[_Node]]
    leaves: Sequence[_Node]

    def place(self, df: DataFrame) -> DataFrame:
        """Return each ``row`` as a struct with its ``shard``. Requires no shuffle and supports unseen rows."""
        points = df.select(
            struct("*").alias("row"), *_measure_columns(df, self.dimensions, self.size)
        )
        leaf_points = _assign_nodes(_with_positions(points, self.ranges), self.levels)
        return leaf_points.selectExpr(
            "row",
            f"int({long_array_literal(leaf.first for leaf in self.leaves)}[node]) AS shard",
        )


def fit_shard_tree(
    df: DataFrame,
    scratch: Scratch,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    size: str = DOCUMENT_BYTES,
) -> ShardTree:
    """Fit a k-d tree with either a fixed number of ``shards`` or about ``target_bytes`` per shard.

    ``dimensions`` and ``size`` are SQL expressions. Numbers, dates and timestamps keep their order;
    other types are hashed. A dimension's width is measured relative to its range over the whole table.
    Shard sizes deviate from the mean by at most roughly the size of the largest row.

    Null and non-finite values sort first, and a null size counts as 0. Rows with the same ``doc_id``, size
    and dimension values go to the same shard. Shards can be empty if the input is empty or has too few
    rows, or if a single row is larger than several shards.
    """
    if not dimensions or (shards is None) == (target_bytes is None):
        raise ValueError(
            "Give at least one dimension, and either shards or target_bytes"
        )
    points = scratch.keep_compact(
        df.select(*_measure_columns(df, dimensions, size)), "points"
    )
    table_stats = aggregate(
        points, [], **_extent_aggregates("coordinates", len(dimensions))
    ).first()
    if shards is None:
        shards = max(1, ceil((table_stats.bytes or 0) / target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards are not between 1 and {MAX_SHARDS}")

    ranges = [
        (low or 0.0, high or 0.0)
        for low, high in zip(table_stats.lows, table_stats.highs)
    ]
    points = _with_positions(points, ranges)
    levels, nodes = [], [_Node(0, shards)]
    while any(node.shards > 1 for node in nodes):
        levels.append(
            _split_nodes(_assign_nodes(points, levels), nodes, len(dimensions))
        )
        nodes = [child for node in nodes for child in node.children()]
    return ShardTree(dimensions, size, ranges, levels, nodes)


def assign_shards(df: DataFrame, tree: ShardTree) -> DataFrame:
    """Add ``shard`` and ``slot`` (the index within the shard), replacing any columns with those names.

    Slots are consecutive from 0 and ordered by a hash of ``doc_id``, so shards are read in pseudorandom order.
    """
    sharded = tree.place(df).withColumn("row", col("row").dropFields("shard", "slot"))
    return with_row_index(sharded, ["shard"], "row.doc_id", "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(df: DataFrame, tree: ShardTree, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``. Large shards are split across multiple files."""
    sharded = tree.place(df).withColumn("row", col("row").dropFields("shard"))
    sharded.select("row.*", "shard").hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _measure_columns(
    df: DataFrame, dimensions: Sequence[str], size: str
) -> list[Column]:
    coordinates = []
    for dimension, field in zip(dimensions, df.selectExpr(*dimensions).schema):
        if isinstance(field.dataType, NumericType):
            coordinates.append(
                f"if(abs(double({dimension})) < double('inf'), double({dimension}), NULL)"
            )
        elif isinstance(field.dataType, DateType | TimestampType):
            coordinates.append(f"double(unix_micros(timestamp({dimension})))")
        else:
            coordinates.append(
                f"nvl2({dimension}, double(xxhash64({dimension})), NULL)"
            )
    return [
        expr(f"array({', '.join(coordinates)}) AS coordinates"),
        expr(f"nvl(bigint({size}), 0) AS bytes"),
        expr(
            f"shiftrightunsigned(xxhash64(doc_id, {size}, {', '.join(dimensions)}), {64 - _TIE_BITS}) AS tie"
        ),
    ]


def _with_positions(
    points: DataFrame, ranges: Sequence[tuple[float, float]]
) -> DataFrame:
    """Add ``positions``: the quantized coordinate on each axis, with the tie-breaker hash in the low bits."""
    positions = []
    for axis, (low, high) in enumerate(ranges):
        value = col("coordinates")[axis]
        normalized = least(
            greatest((value / 2 - low / 2) / (high / 2 - low / 2 or 1), lit(0)), lit(1)
        )
        cell = when(value.isNull(), 0).otherwise(1 + floor(normalized * (_CELLS - 2)))
        positions.append(shiftleft(cell, _TIE_BITS) + col("tie"))
    return points.withColumn("positions", array(*positions))


def _assign_nodes(points: DataFrame, levels: Sequence[Sequence[_Node]]) -> DataFrame:
    """Add the ``node`` each point reaches after traversing ``levels``. Traversal uses binary heap indexing."""
    if not levels:
        return points.withColumn("node", lit(0))
    heap = list(chain(*levels))
    goes_right = f"positions[int({long_array_literal(node.axis for node in heap)}[at])] > {long_array_literal(node.bound for node in heap)}[at]"
    heap_index = f"aggregate(sequence(1, {len(levels)}), 0, (at, level) -> 2 * at + 1 + int({goes_right}))"
    return with_columns_evaluated_once(points, node=f"{heap_index} - {len(heap)}")


def _extent_aggregates(column: str, num_axes: int) -> dict[str, str]:
    def aggregate_per_axis(function: str) -> str:
        return f"array({', '.join(f'{function}({column}[{axis}])' for axis in range(num_axes))})"

    return {
        "bytes": "sum(bytes)",
        "lows": aggregate_per_axis("min"),
        "highs": aggregate_per_axis("max"),
    }


def _split_nodes(
    points: DataFrame, nodes: Sequence[_Node], num_axes: int
) -> list[_Node]:
    """Return the nodes with each split set to the weighted median along the node's widest axis."""
    nodes = list(nodes)
    targets, spans = [0] * len(nodes), {}
    for extent in aggregate(
        points, ["node"], **_extent_aggregates("positions", num_axes)
    ).collect():
        if (node := nodes[extent.node]).shards > 1:
            widths = [
                (high >> _TIE_BITS) - (low >> _TIE_BITS)
                for low, high in zip(extent.lows, extent.highs)
            ]
            axis = widths.index(max(widths))
            nodes[extent.node] = replace(node, axis=axis)
            targets[extent.node] = extent.bytes * node.left_shards // node.shards
            spans[extent.node] = extent.lows[axis], extent.highs[axis]

    position = f"positions[int({long_array_literal(node.axis for node in nodes)}[node])] AS position"
    weights = points.selectExpr("node", "bytes", position)
    while spans:
        buckets = _median_buckets(weights, targets, spans)
        spans = {}
        for bucket in buckets:
            if bucket.low < bucket.high:
                spans[bucket.node] = bucket.low, bucket.high
            else:
                split_before_bucket = (
                    2 * (bucket.through - targets[bucket.node]) > bucket.bytes
                )
                nodes[bucket.node] = replace(
                    nodes[bucket.node], bound=bucket.low - split_before_bucket
                )
    return nodes


def _median_buckets(
    weights: DataFrame, targets: Sequence[int], spans: dict[int, tuple[int, int]]
) -> list[Row]:
    """Bucket each node's span and return the first bucket where cumulative bytes exceed the node's target."""
    sentinel_span = (_LAST_POSITION + 1, _LAST_POSITION + 1)
    lows, highs = zip(*(spans.get(node, sentinel_span) for node in range(len(targets))))
    low, step = long_array_literal(lows), long_array_literal(
        (high - low) // _BUCKETS + 1 for low, high in zip(lows, highs)
    )
    bucket = f"if(position < {low}[node], -1, least((position - {low}[node]) div {step}[node], {_BUCKETS}))"
    buckets = aggregate(
        weights.selectExpr("*", f"{bucket} AS bucket"),
        ["node", "bucket"],
        bytes="sum(bytes)",
        low="min(position)",
        high="max(position)",
    )
    initial_expr = "struct(0L AS low, 0L AS high, 0L AS bytes, 0L AS through)"
    merge_expr = (
        "struct(next.low, next.high, next.bytes, at.through + next.bytes AS through)"
    )
    median_expr = f"aggregate(histogram, {initial_expr}, (at, next) -> if(at.through > {long_array_literal(targets)}[node], at, {merge_expr}))"
    histograms = aggregate(
        buckets,
        ["node"],
        histogram="sort_array(collect_list(struct(low, high, bytes)))",
    )
    median_rows = histograms.selectExpr(
        "node", f"inline(array({median_expr}))"
    ).collect()
    return [bucket for bucket in median_rows if bucket.node in spans]
