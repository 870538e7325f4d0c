"""Tests for k-d tree sharding, checked against an in-memory sort-and-split reference implementation."""

import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate
from zlib import crc32

import pytest

from crawlgauge.llm.kd_sharding import assign_shards, fit_shard_tree, write_shards
from crawlgauge.llm.queries import document_shards
from crawlgauge.operators.frames import create_small_df
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    with_clashing_columns,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_document_shards_are_balanced_without_python_udfs(spark, corpus, texts):
    sharded_df = document_shards(spark, corpus)
    rows = collect_rows(sharded_df)
    shard_sizes = Counter()
    for row in rows:
        text_bytes = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (
            len(text_bytes) + 8,
            crc32(text_bytes),
            "bytes",
            None,
        )
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(row["doc_id"] for row in rows) == sorted(texts) and sorted(
        shard_sizes
    ) == list(range(24))
    assert all(
        abs(size - shard_sizes.total() / 24) <= max(row["size"] for row in rows)
        for size in shard_sizes.values()
    )
    assert_contiguous_slots(rows)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sharded_df))


def test_handles_null_and_empty_texts(spark, tmp_path):
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "é", None, "a")]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_values(
        document_shards(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
    )
    assert actual == [(1, 8, 0), (2, 8, 0), (3, 10, crc32("é".encode()))]


def leaves(points, n_shards):
    """Return the leaves of a k-d tree over (id, x, y, size) points. Assumes x and y have the same range."""
    if n_shards == 1:
        return [points]
    axis = max(
        (1, 2),
        key=lambda axis: max(p[axis] for p in points) - min(p[axis] for p in points),
    )
    sorted_points = sorted(points, key=lambda point: point[axis])
    n_left = (n_shards + 1) // 2
    prefix_sums = list(accumulate((point[3] for point in sorted_points), initial=0))
    split_index = min(
        reversed(range(len(prefix_sums))),
        key=lambda i: abs(prefix_sums[i] - prefix_sums[-1] * n_left // n_shards),
    )
    return leaves(sorted_points[:split_index], n_left) + leaves(
        sorted_points[split_index:], n_shards - n_left
    )


def test_splits_at_weighted_median_of_widest_dimension(spark, scratch):
    rng = random.Random(1)
    xs, ys = ([0, *rng.sample(range(1, 10**6), 3000), 10**6] for _ in "xy")
    points = [
        (doc_id, x, y, rng.randint(1, 1000))
        for doc_id, (x, y) in enumerate(zip(xs, ys))
    ]
    points_df = create_small_df(spark, points, "doc_id long, x long, y long, size long")
    tree = fit_shard_tree(points_df, scratch, ["x", "y"], shards=7, size="size")
    expected = {
        point[0]: shard
        for shard, leaf in enumerate(leaves(points, 7))
        for point in leaf
    }
    assert (
        dict(collect_sorted_values(assign_shards(points_df, tree), "doc_id", "shard"))
        == expected
    )


def test_splits_skewed_source_to_target_size_and_writes_shards(
    spark, scratch, tmp_path
):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'ab' AS text", "if(id < 2900, 'hot', string(id)) AS source"
    )
    write_shards(
        docs_df,
        fit_shard_tree(docs_df, scratch, ["source"], target_bytes=7500),
        path := str(tmp_path / "shards"),
    )
    assert Counter(
        collect_sorted_values(spark.read.parquet(path), "shard")
    ) == dict.fromkeys(range(4), 750)


def test_handles_deep_tree_with_hundreds_of_shards(spark, scratch):
    docs_df = spark.range(1200).selectExpr("id AS doc_id", "'' AS text")
    sharded_df = assign_shards(
        docs_df, fit_shard_tree(docs_df, scratch, ["doc_id"], shards=600)
    )
    assert collect_sorted_values(sharded_df, "doc_id", "shard") == [
        (doc_id, doc_id // 2) for doc_id in range(1200)
    ]


def test_preserves_edge_case_rows_with_excess_shards(spark, scratch):
    values = [
        (None, None, None),
        (float("nan"), date(1, 1, 1), ""),
        (float("inf"), None, "x"),
        (-1e308, date.max, "é"),
    ]
    rows = [(*row, *values[i % 4]) for i, row in enumerate(EDGE_CASE_ROWS)] + [
        (9, "", 1e308, None, None)
    ]
    docs_df = with_clashing_columns(
        create_small_df(
            spark, rows, "doc_id long, text string, x double, day date, lang string"
        )
    )
    sharded_df = assign_shards(
        docs_df,
        fit_shard_tree(docs_df, scratch, ["x", "day", "lang", "node"], shards=5),
    )
    actual, expected = (
        sorted(map(repr, collect_rows(df.drop("shard", "slot"))))
        for df in (sharded_df, docs_df)
    )
    assert actual == expected
    assert set(collect_sorted_values(sharded_df, "shard")) <= set(range(5))
    assert_contiguous_slots(collect_rows(sharded_df))


def test_handles_empty_input_and_rejects_conflicting_arguments(spark, scratch):
    empty_df = documents(spark, [])
    assert assign_shards(
        empty_df, fit_shard_tree(empty_df, scratch, ["doc_id"], shards=3)
    ).isEmpty()
    with pytest.raises(ValueError, match="either shards or target_bytes"):
        fit_shard_tree(empty_df, scratch, ["doc_id"], shards=3, target_bytes=9)
