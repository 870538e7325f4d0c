"""Exact k-means on integer vectors, using pairwise bisector tests to find the nearest centroid.

A vector x is nearer to centroid j than to i if and only if 2 * dot(cj - ci, x) > |cj|^2 - |ci|^2. Both sides are
integers, and each pair's normal and threshold are computed once per iteration. Starting from centroid 0,
each later centroid is tested against the nearest so far, for a total of k - 1 tests. Ties go to the lower
index. Only the distance to the nearest centroid is computed.
The lookup table of normals grows with k^2, so it covers only about the first thousand centroids. For later
ones, normals are computed per batch against the current nearest centroids. The tests are the same.

Each iteration scans the materialized vectors once: tasks emit partial sums per centroid and Spark aggregates
them, so no vectors are shuffled and large clusters cause no skew. The only rounding is the floor of the
means, so results are deterministic across partitionings and retries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from crawlgauge.llm.batches import lists_to_matrix
from crawlgauge.operators.frames import aggregate, create_small_df
from crawlgauge.sources.scratch import Scratch

_MAX_LONG = 2**63 - 1

# Cap each task's lookup table of normals at 256 MB: all pairs of 1,024 centroids with 64 dimensions.
MAX_TABLE_ELEMENTS = 1 << 25

# Centroids are serialized with every task, so cap them at 32 MB: 65,536 centroids with 64 dimensions.
MAX_CENTROID_ELEMENTS = 1 << 22


@dataclass(frozen=True)
class Clustering:
    """The result of k-means. Distances and sums that overflow 64 bits are clamped to the maximum long.

    Attributes:
        members: Each ``vec_id`` with its ``cluster`` and its squared ``distance`` from the centroid.
        clusters: Each ``cluster`` with its ``centroid``, ``size`` and ``inertia``, the sum of its distances.
        inertia: The sum of all distances.
    """

    members: DataFrame
    clusters: DataFrame
    inertia: int


def k_means(
    vectors: DataFrame,
    scratch: Scratch,
    k: int,
    dimensions: int,
    rounds: int = 10,
    seed: int = 0,
) -> Clustering:
    """Cluster rows with a ``vec_id`` and an integer ``vector``; other columns are ignored.

    Centroids are initialized to the ``k`` vectors with the smallest SHA-256 of ``SEED:VEC_ID``. Each iteration
    updates a centroid to the floor of its cluster's mean; empty clusters keep their centroid. Iteration
    stops early on convergence. Ties go to the lower cluster id.

    Vectors that are null, contain nulls or have the wrong length are dropped. Rows with duplicate or null
    ids are kept; during initialization, null ids sort last and equal ids are ordered by vector. With
    fewer than ``k`` vectors there is one centroid per vector, so empty input produces none.
    """
    if k < 1 or dimensions < 1 or k * dimensions > MAX_CENTROID_ELEMENTS:
        raise ValueError(
            f"k and dimensions must be positive, and the centroids at most {MAX_CENTROID_ELEMENTS} numbers"
        )
    valid_vectors = scratch.keep(_filter_valid_vectors(vectors, dimensions), "vectors")
    seed_vectors = valid_vectors.orderBy(
        expr(f"sha2('{seed:d}:' || vec_id, 256)").asc_nulls_last(), "vector"
    ).limit(k)
    # Materialize first so that per-task candidates are merged on an executor, not all collected to the driver.
    initial_centroids = scratch.keep(
        seed_vectors.select("vector", monotonically_increasing_id().alias("number")),
        "starts",
    )
    centroids = lists_to_matrix(
        initial_centroids.toArrow().sort_by("number")["vector"].combine_chunks(),
        dimensions,
    )
    for _ in range(rounds):
        centroids, prev_centroids = (
            _update_centroids(valid_vectors, centroids),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break

    members = scratch.keep(assign_clusters(valid_vectors, centroids), "members")
    totals = aggregate(
        members,
        ["cluster"],
        size="count(*)",
        inertia="sum(CAST(distance AS decimal(38)))",
    ).collect()
    stats = {
        row.cluster: (row.size, min(int(row.inertia), _MAX_LONG)) for row in totals
    }
    clusters = (
        (index, centroid, *stats.get(index, (0, 0)))
        for index, centroid in enumerate(centroids.tolist())
    )
    return Clustering(
        members,
        create_small_df(
            scratch.spark,
            clusters,
            "cluster int, centroid array<bigint>, size bigint, inertia bigint",
        ),
        min(sum(inertia for _, inertia in stats.values()), _MAX_LONG),
    )


def assign_clusters(vectors: DataFrame, centroids: ArrayLike) -> DataFrame:
    """Assign vectors to existing centroids, e.g. from an earlier crawl. Rows are filtered as in ``k_means``."""
    centroids = np.array(centroids, np.int64, ndmin=2)
    valid_vectors = _filter_valid_vectors(vectors, centroids.shape[1])
    return valid_vectors.mapInArrow(
        partial(_assign, centroids=centroids), "vec_id long, cluster int, distance long"
    )


class NearestCentroidIndex:
    """A lookup table of centroid bisectors, where row i of entry j separates centroid j from centroid i."""

    def __init__(self, centroids: ArrayLike, table_numbers: int = MAX_TABLE_ELEMENTS):
        self._centroids = _widen_to_avoid_overflow(
            np.array(centroids, np.int64, ndmin=2)
        )
        self._squares = (self._centroids * self._centroids).sum(axis=1)
        num_centroids, dimensions = self._centroids.shape
        precomputed_ids = (
            j
            for j in range(num_centroids)
            if j * (j + 1) // 2 * dimensions <= table_numbers
        )
        self._table = [self._bisectors(j, np.arange(j)) for j in precomputed_ids]

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each vector."""
        vectors, nearest_ids = _widen_to_avoid_overflow(vectors), np.zeros(
            len(vectors), np.int32
        )
        for candidate_id in range(1, len(self._centroids)):
            if candidate_id < len(self._table):
                normals, thresholds = (
                    column[nearest_ids] for column in self._table[candidate_id]
                )
            else:
                normals, thresholds = self._bisectors(candidate_id, nearest_ids)
            nearest_ids[(vectors * normals).sum(axis=1) > thresholds] = candidate_id
        return nearest_ids

    def _bisectors(
        self, candidate_id: int, other_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        normals = 2 * (self._centroids[candidate_id] - self._centroids[other_ids])
        return normals, self._squares[candidate_id] - self._squares[other_ids]

    def distances(self, vectors: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        residuals = _widen_to_avoid_overflow(vectors) - self._centroids[assignments]
        return np.minimum((residuals * residuals).sum(axis=1), _MAX_LONG).astype(
            np.int64
        )


def _widen_to_avoid_overflow(vectors: np.ndarray) -> np.ndarray:
    """Convert to Python integers if products with similarly sized vectors could overflow 64 bits."""
    max_abs = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))
    return (
        vectors
        if 4 * max_abs**2 * vectors.shape[1] <= _MAX_LONG
        else vectors.astype(object)
    )


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_vectors.where(
        f"size(vector) = {dimensions:d} AND forall(vector, x -> x IS NOT NULL)"
    )


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    partial_sums = vectors.select("vector").mapInArrow(
        partial(_sum_by_cluster, centroids=centroids),
        "cluster int, dimension int, total decimal(38), size long",
    )
    floor_of_mean = "(sum(total) - pmod(sum(total), sum(size))) div sum(size)"
    means = aggregate(
        partial_sums, ["cluster", "dimension"], mean=floor_of_mean
    ).toArrow()
    new_centroids = centroids.copy()
    new_centroids[means["cluster"].to_numpy(), means["dimension"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return new_centroids


def _sum_by_cluster(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    centroid_index = NearestCentroidIndex(centroids)
    shape = centroids.shape
    totals = np.zeros(shape, object)
    sizes = np.zeros(shape[0], np.int64)
    for batch in batches:
        vectors = _widen_to_avoid_overflow(lists_to_matrix(batch["vector"], shape[1]))
        assignments = centroid_index.winners(vectors)
        order = np.argsort(assignments)
        cluster_ids, offsets, counts = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        sizes[cluster_ids] += counts
        totals[cluster_ids] += np.add.reduceat(vectors[order], offsets).astype(object)
    clusters, dimensions = np.nonzero(np.broadcast_to(sizes[:, None], shape))
    yield pa.record_batch(
        {
            "cluster": clusters.astype(np.int32),
            "dimension": dimensions.astype(np.int32),
            "total": pa.array(totals[clusters, dimensions].tolist(), pa.decimal128(38)),
            "size": sizes[clusters],
        }
    )


def _assign(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    centroid_index = NearestCentroidIndex(centroids)
    for batch in batches:
        vectors = lists_to_matrix(batch["vector"], len(centroids[0]))
        assignments = centroid_index.winners(vectors)
        distances = centroid_index.distances(vectors, assignments)
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "cluster": assignments, "distance": distances}
        )
