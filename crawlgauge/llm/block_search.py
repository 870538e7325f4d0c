"""Exact top-k search by inner product, with block-at-a-time pruning.

Candidates are reordered by recursive bisection so that similar vectors are adjacent, then split into
blocks. Each block stores the maximum of every term (a signed dimension), so the inner product of a
query's weights with those maxima is an upper bound on every score in the block. A query visits blocks
in descending order of bound, scores them from their forward index, and terminates when the next bound
is below its k-th score (Mallia, Suel and Tonellotto, SIGIR 2024). Pruning is more effective on
clustered or sparse vectors, regardless of their ids.

Neither side is broadcast, since both can be large. Spark cogroups each query group with each candidate
segment, both of bounded size. Each segment is reordered once and reused by all groups. Segments are
searched in batches of increasing size, with each query's k-th score as its threshold for the next batch.
Later segments therefore prune blocks immediately and return only candidates that can still reach the top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlgauge.operators.frames import aggregate
from crawlgauge.sources.scratch import Scratch

# Ids are assigned to segments in runs of this length, since adjacent ids are often related.
_ID_RUN_LENGTH = 64
_QUERY_BATCH_SIZE = 64
_BLOCK_BATCH_SIZE = 16
_POWER_ITERATIONS = 4
_SEGMENT_BATCH_GROWTH = 8

# Lower scores are clamped to this value, so as a threshold it excludes nothing.
_NO_SCORE_THRESHOLD = -(1 << 63)


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each component x of ``embedding`` to floor(scale * x), returning ``vec_id`` and ``vector``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = "x -> x IS NOT NULL AND abs(double(x)) < double('inf')"
    return embeddings.where(f"forall(embedding, {is_finite})").selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    scratch: Scratch,
    k: int = 10,
    block_size: int = 8,
    tile_numbers: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A task holds
    about ``tile_numbers`` vector components from each. A query never matches its own id. Ties go to
    the smaller id, and if there are fewer than ``k`` candidates, all are returned.

    Rows with a null id, vector or component are dropped. Ids are deduplicated by keeping the
    greatest vector. Short and empty vectors are zero-padded. Scores that overflow 64 bits are
    clamped to the range of a long. If either input is empty, the result is empty.
    """
    if min(k, block_size) < 1:
        raise ValueError("k and block_size must be positive")
    queries, query_count, query_width = _materialize_vectors(queries, scratch)
    candidates, candidate_count, candidate_width = _materialize_vectors(
        candidates, scratch
    )
    tile_rows = max(1, tile_numbers // max(1, candidate_width, query_width))
    num_groups = max(1, ceil(query_count / tile_rows))
    first_batch_size = max(
        1, scratch.spark.sparkContext.defaultParallelism // num_groups
    )
    num_segments = max(ceil(candidate_count / tile_rows), first_batch_size)
    segments = scratch.keep(
        _assign_segments(candidates, num_segments, block_size), "segments"
    )
    grouped_queries = queries.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {num_groups})) AS group"
    )

    def search(query_group: pa.Table, segment: pa.Table) -> pa.Table:
        return _search_tile(query_group, segment, k, block_size)

    def search_batch(batch: range, batch_queries: DataFrame) -> DataFrame:
        batch_queries = batch_queries.selectExpr(
            "*", f"explode(sequence({batch[0]}, {batch[-1]})) AS segment"
        )
        batch_candidates = segments.where(f"segment BETWEEN {batch[0]} AND {batch[-1]}")
        batch_candidates = batch_candidates.selectExpr(
            "*", f"explode(sequence(0, {num_groups - 1})) AS group"
        )
        tiles = batch_queries.groupBy("group", "segment").cogroup(
            batch_candidates.groupBy("group", "segment")
        )
        return tiles.applyInArrow(search, "query_id long, vec_id long, score long")

    first_batch, *remaining_batches = _segment_batches(first_batch_size, num_segments)
    matches = search_batch(
        first_batch, grouped_queries.selectExpr("*", "bigint(NULL) AS floor")
    )
    for batch in remaining_batches:
        top_matches = scratch.keep(_rank_top_k(matches, k), "best")
        thresholds = top_matches.where(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        matches = top_matches.drop("rank").union(
            search_batch(batch, grouped_queries.join(thresholds, "vec_id", "left"))
        )
    return _rank_top_k(matches, k)


def _assign_segments(
    candidates: DataFrame, num_segments: int, block_size: int
) -> DataFrame:
    """Add each candidate's ``segment`` and its position (``place``) in that segment's bisection order."""

    def reorder_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("vec_id")
        (vectors,) = _pad_to_common_width(segment["vector"].combine_chunks())
        positions = pa.array(np.arange(len(segment), dtype=np.int32))
        return segment.take(bisection_order(vectors, block_size)).append_column(
            "place", positions
        )

    segmented = candidates.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id div {_ID_RUN_LENGTH}), {num_segments})) AS segment",
    )
    return segmented.groupBy("segment").applyInArrow(
        reorder_segment, "vec_id long, vector array<long>, segment int, place int"
    )


def _segment_batches(first_batch_size: int, num_segments: int) -> Iterator[range]:
    start, stop = 0, first_batch_size
    while start < num_segments:
        yield range(start, min(stop, num_segments))
        start, stop = stop, stop * _SEGMENT_BATCH_GROWTH


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        f"rank <= {k}"
    )


class BlockIndex:
    """Block-max index over vectors in bisection order, with a forward index and term maxima per block."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        block_size: int,
        order: np.ndarray | None = None,
    ):
        order = bisection_order(vectors, block_size) if order is None else order
        self._ids = ids[order]
        padded = np.pad(vectors[order], [(0, -len(ids) % block_size), (0, 0)], "edge")
        self._forward = padded.reshape(-1, block_size, vectors.shape[1])
        self._maxima = np.hstack([self._forward.max(1), -self._forward.min(1)])
        self.blocks_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores per query, with ``floors`` as minimum scores. Empty slots score -inf."""
        floors = np.broadcast_to(floors, len(queries))
        num_blocks, block_size, width = self._forward.shape
        upper_bounds = np.maximum(np.hstack([queries, -queries]), 0) @ self._maxima.T
        order = np.argsort(-upper_bounds, axis=1)
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), -np.inf, queries.dtype)
        active = np.arange(len(queries))
        for start in range(0, num_blocks, _BLOCK_BATCH_SIZE):
            # A block whose bound equals the k-th score may still contain a smaller id that wins the tie.
            thresholds = np.maximum(best_scores[:, -1], floors)
            active = active[
                upper_bounds[active, order[active, start]] >= thresholds[active]
            ]
            if not len(active):
                break
            block_ids = order[active, start : start + _BLOCK_BATCH_SIZE]
            self.blocks_scored += block_ids.size
            scores = (
                self._forward[block_ids].reshape(len(active), -1, width)
                @ queries[active, :, None]
            )[..., 0]
            rows = (block_ids[..., None] * block_size + np.arange(block_size)).reshape(
                len(active), -1
            )
            ids = self._ids.take(rows, mode="clip")
            scores[(rows >= len(self._ids)) | (ids == query_ids[active, None])] = (
                -np.inf
            )
            scores[scores < thresholds[active, None]] = -np.inf

            has_match = scores.max(1) > -np.inf
            to_update = active[has_match]
            best_ids[to_update], best_scores[to_update] = _select_top_k(
                np.hstack([best_ids[to_update], ids[has_match]]),
                np.hstack([best_scores[to_update], scores[has_match]]),
                k,
            )
        return best_ids, best_scores


def bisection_order(vectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return a row permutation that groups similar vectors into blocks. It affects speed, never results.

    Each range is sorted along its principal component and split at the block boundary that best separates
    the means of the two sides. Each side gets at least an eighth, which keeps the depth logarithmic.
    """
    points = vectors.astype(np.float64)
    order = np.arange(len(vectors))
    ranges = [order]
    while ranges:
        rows = ranges.pop()
        if len(rows) <= block_size:
            continue
        projections = _principal_coordinates(points[rows])
        rows[:] = rows[np.argsort(projections, kind="stable")]
        splits = np.arange(block_size, len(rows), block_size)
        splits = splits[len(splits) // 8 : len(splits) - len(splits) // 8]
        separation = np.cumsum(np.sort(projections))[splits - 1] ** 2 / (
            splits * (len(rows) - splits)
        )
        ranges += np.split(rows, [splits[separation.argmax()]])
    return order


def _principal_coordinates(points: np.ndarray) -> np.ndarray:
    centred = points - points.mean(0)
    projections = centred @ centred[np.einsum("ij,ij->i", centred, centred).argmax()]
    for _ in range(_POWER_ITERATIONS):
        projections = centred @ (
            projections / (np.abs(projections).max() or 1) @ centred
        )
    return projections


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(ids))[:, None]
    by_id = np.argsort(ids, axis=1)
    top_indices = by_id[
        rows, np.argsort(-scores[rows, by_id], axis=1, kind="stable")[:, :k]
    ]
    return ids[rows, top_indices], scores[rows, top_indices]


def _materialize_vectors(
    vectors: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int, int]:
    """Materialize one valid vector per id and return the DataFrame, row count and maximum vector length."""
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    valid = typed.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    materialized = scratch.keep(
        aggregate(valid, ["vec_id"], vector="max(vector)"), "vectors"
    )
    return (
        materialized,
        *materialized.selectExpr("count(*)", "nvl(max(size(vector)), 0)").first(),
    )


def _search_tile(
    query_group: pa.Table, segment: pa.Table, k: int, block_size: int
) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(query_group) and len(segment):
        query_ids = query_group["vec_id"].to_numpy()
        queries, vectors = _to_exact_matrices(
            query_group["vector"].combine_chunks(), segment["vector"].combine_chunks()
        )
        index = BlockIndex(
            segment["vec_id"].to_numpy(),
            vectors,
            block_size,
            np.argsort(segment["place"].to_numpy()),
        )
        raw_thresholds = query_group["floor"].fill_null(_NO_SCORE_THRESHOLD).to_numpy()
        thresholds = np.where(
            raw_thresholds == _NO_SCORE_THRESHOLD,
            -np.inf,
            raw_thresholds.astype(queries.dtype),
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            ids, scores = index.search(
                query_ids[batch], queries[batch], k, thresholds[batch]
            )
            is_match = scores > -np.inf
            clamped_scores = np.clip(
                scores[is_match], -(1 << 63), (1 << 63) - 1
            ).astype(np.int64)
            matches.append(
                np.stack(
                    [
                        np.repeat(query_ids[batch], is_match.sum(1)),
                        ids[is_match],
                        clamped_scores,
                    ]
                )
            )
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _pad_to_common_width(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Convert list arrays to matrices zero-padded to a common width."""
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = []
    for array, row_lengths in zip(arrays, lengths):
        matrix = np.zeros((len(array), width), np.int64)
        matrix[np.arange(width) < row_lengths[:, None]] = array.flatten().to_numpy()
        matrices.append(matrix)
    return matrices


def _to_exact_matrices(
    queries: pa.ListArray, vectors: pa.ListArray
) -> list[np.ndarray]:
    """Pad both inputs to a common width and cast to the narrowest dtype that holds every partial sum exactly."""
    matrices = _pad_to_common_width(queries, vectors)
    abs_queries, abs_vectors = (
        np.abs(matrix.astype(np.float64)) for matrix in matrices
    )
    sum_bound = (abs_queries @ abs_vectors.max(0)).max()
    exact_dtype = next(
        (
            dtype
            for dtype in (np.float32, np.float64)
            if sum_bound < 2.0 ** np.finfo(dtype).nmant
        ),
        object,
    )
    return [matrix.astype(exact_dtype) for matrix in matrices]
