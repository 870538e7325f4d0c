"""Tests for block-based top-k search, checked against brute-force pairwise scoring."""

import random

import numpy as np
import pytest

from crawlgauge.llm.block_search import BlockIndex, bisection_order, quantise, top_k
from crawlgauge.llm.duckdb_sql import NEAREST_EMBEDDINGS
from crawlgauge.llm.queries import nearest_embeddings
from crawlgauge.operators.frames import create_small_df
from tests.comparison import (
    assert_same_rows,
    query_duckdb,
    collect_rows,
    collect_sorted_values,
)
from tests.llm.samples import with_clashing_columns

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def vectors(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


def test_nearest_embeddings_matches_duckdb(spark, corpus):
    assert_same_rows(
        collect_rows(nearest_embeddings(spark, corpus)),
        query_duckdb(NEAREST_EMBEDDINGS, corpus),
    )


@pytest.mark.parametrize(
    "tile_numbers", [1 << 20, 100], ids=["few_tiles", "many_tiles"]
)
def test_top_k_handles_ties_negative_values_and_ragged_vectors(
    spark, scratch, tile_numbers
):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(rng.randint(0, 4))])
        for vec_id in range(-700, 1500)
    ]
    result_df = top_k(
        vectors(spark, rows[::50]), vectors(spark, rows), scratch, 5, 2, tile_numbers
    )
    assert collect_sorted_values(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        rows[::50], rows, 5
    )


def test_prunes_most_blocks_when_similar_vectors_have_adjacent_ids():
    rng = np.random.default_rng(2)
    points = (
        rng.integers(-500, 500, (200, 16)).repeat(40, axis=0)
        + rng.integers(-20, 20, (8000, 16))
    ) * 1.0
    index = BlockIndex(np.arange(8000), points, block_size=8)
    query_ids = np.arange(0, 8000, 160)
    ids, _ = index.search(query_ids, points[query_ids], 10)
    scores = points[query_ids] @ points.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    assert np.array_equal(ids, np.argsort(-scores, axis=1, kind="stable")[:, :10])
    assert index.blocks_scored < 0.05 * len(query_ids) * 1000


def test_prunes_most_blocks_when_similar_vectors_have_shuffled_ids():
    rng = np.random.default_rng(3)
    clustered = rng.integers(-500, 500, (125, 64)).repeat(64, axis=0) + rng.integers(
        -50, 50, (8000, 64)
    )
    points = rng.permutation(clustered) * 1.0
    query_ids = np.arange(50)
    index = BlockIndex(np.arange(8000), points, block_size=8)
    ids, _ = index.search(query_ids, points[query_ids], 10)
    scores = points[query_ids] @ points.T
    scores[query_ids, query_ids] = -np.inf
    assert np.array_equal(ids, np.argsort(-scores, axis=1, kind="stable")[:, :10])
    assert index.blocks_scored < 0.05 * len(query_ids) * 1000


def test_score_threshold_from_earlier_segments_prunes_blocks_and_keeps_ties():
    rng = np.random.default_rng(4)
    points = (
        rng.integers(-9, 9, (100, 8)).repeat(40, axis=0)
        + rng.integers(-3, 3, (4000, 8))
    ) * 1.0
    queries = rng.integers(-9, 9, (50, 8)) * 1.0
    unindexed_ids = np.full(50, -1)
    scores = queries @ points.T
    baseline_index, thresholded_index = (
        BlockIndex(np.arange(4000), points, block_size=8) for _ in range(2)
    )
    baseline_index.search(unindexed_ids, queries, 100)
    result_ids, result_scores = thresholded_index.search(
        unindexed_ids, queries, 100, floors=scores.max(axis=1)
    )
    for query_scores, top_ids, top_scores in zip(scores, result_ids, result_scores):
        assert np.array_equal(
            top_ids[top_scores > -np.inf],
            np.flatnonzero(query_scores == query_scores.max()),
        )
    assert thresholded_index.blocks_scored < 0.6 * baseline_index.blocks_scored


@pytest.mark.parametrize(
    "size", [2**12, 2**30], ids=["beyond_single_precision", "beyond_double_precision"]
)
def test_score_thresholds_are_exact_across_tiles_of_different_magnitudes(
    spark, scratch, size
):
    rows = [(64 * i, [size if i % 3 == 0 else -1, i % 5]) for i in range(30)]
    result_df = top_k(
        vectors(spark, rows[:3]), vectors(spark, rows), scratch, k=2, tile_numbers=4
    )
    assert collect_sorted_values(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        rows[:3], rows, 2
    )


@pytest.mark.parametrize("rows", [1, 8, 9, 1001])
def test_bisection_preserves_all_rows_with_duplicates_and_outliers(rows):
    for points in (np.ones((rows, 3)), 1.04 ** np.arange(rows)[:, None]):
        assert sorted(bisection_order(points, 8)) == list(range(rows))


def test_scores_are_exact_beyond_single_precision(spark, scratch):
    rows = [(vec_id, [2**12, 1 + vec_id % 7, vec_id % 2]) for vec_id in range(1, 300)]
    result_df = top_k(vectors(spark, rows[:3]), vectors(spark, rows), scratch)
    assert collect_sorted_values(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        rows[:3], rows, 10
    )


def test_scores_are_exact_beyond_double_precision(spark, scratch):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3]), (4, [2**62, 0])]
    result_df = top_k(vectors(spark, rows[:1]), vectors(spark, rows), scratch)
    assert collect_sorted_values(result_df, *RESULT_COLUMNS) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 3, 2**60 + 3),
        (1, 3, 2, 2**60 + 2),
    ]


def test_drops_invalid_rows_and_deduplicates_ids(spark, scratch):
    invalid_vectors = [None, [None, 1.0], [float("nan")], [float("-inf")]]
    rows = [
        (1, [1.0, -0.0001]),
        (2, [0.5]),
        (2, [0.5]),
        (2, [0.25]),
        (None, [9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    valid_df = quantise(
        with_clashing_columns(
            create_small_df(spark, rows, "vec_id long, embedding array<float>")
        )
    )
    assert collect_sorted_values(valid_df.where("vec_id = 1"), "vector") == [[1024, -1]]
    assert collect_sorted_values(
        top_k(valid_df, valid_df, scratch), *RESULT_COLUMNS
    ) == [(1, 1, 2, 524_288), (2, 1, 1, 524_288)]


def test_handles_empty_inputs(spark, scratch):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for query_df, candidate_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(query_df, candidate_df, scratch).isEmpty()
