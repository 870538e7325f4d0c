"""Tests for nearest-centroid search and k-means, checked against brute-force distances using Python integers."""

import math
import random
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlgauge.llm.block_search import quantise
from crawlgauge.llm.clustering import NearestCentroidIndex, assign_clusters, k_means
from crawlgauge.llm.queries import embedding_clusters
from crawlgauge.operators.frames import create_small_df
from tests.comparison import collect_sorted_values
from tests.llm.samples import with_clashing_columns

INT64_MAX = 2**63 - 1


def find_nearest_centroid(vector, centroids):
    return min(
        (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_k_means(rows, k, seed=0):
    def init_sort_key(row):
        return (
            "z" if row[0] is None else sha256(f"{seed}:{row[0]}".encode()).hexdigest()
        ), row[1]

    centroids = [vector for _, vector in sorted(rows, key=init_sort_key)[:k]]
    for _ in range(10):
        labels = [find_nearest_centroid(vector, centroids)[1] for _, vector in rows]
        for cluster in set(labels):
            members = [
                vector for (_, vector), label in zip(rows, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector, centroids)) for vec_id, vector in rows
    ]


def vectors(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id long, vector array<bigint>")
    )


@settings(deadline=None, database=None)
@given(st.data(), *[st.sampled_from([2, 1000, 2**29, 2**30, INT64_MAX])] * 2)
def test_assigns_nearest_centroid_and_breaks_ties_by_lowest_index(
    data, centroid_bound, vector_bound
):
    centroids, points = (
        data.draw(
            st.lists(
                st.lists(st.integers(-bound, bound), min_size=3, max_size=3),
                min_size=1,
                max_size=9,
            )
        )
        for bound in (centroid_bound, vector_bound)
    )
    index = NearestCentroidIndex(
        centroids, table_numbers=data.draw(st.sampled_from([1000, 20, 0]))
    )
    labels = index.winners(np.array(points))
    actual = zip(index.distances(np.array(points), labels).tolist(), labels.tolist())
    assert list(actual) == [
        (min(distance, INT64_MAX), label)
        for distance, label in (
            find_nearest_centroid(point, centroids) for point in points
        )
    ]


def test_embedding_clusters_matches_reference_in_all_columns(spark, corpus):
    embeddings = pq.read_table(f"{corpus}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    centroids, assignments = reference_k_means(rows, 8, seed=3)
    inertias = [
        sum(distance for _, distance, label in assignments if label == cluster)
        for cluster in range(8)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    result_df = embedding_clusters(spark, corpus)
    assert collect_sorted_values(result_df, *result_df.columns) == sorted(
        (vec_id, label, distance, inertias[label], sum(inertias), digests[label])
        for vec_id, distance, label in assignments
    )


@pytest.mark.parametrize(
    "size", [2, 2**62], ids=["ties_and_empty_clusters", "beyond_64_bits"]
)
def test_k_means_matches_reference_on_edge_case_rows(spark, scratch, size):
    rng = random.Random(1)
    rows = [
        (rng.choice([i, i, 7, None]), [rng.choice([-size, -1, size]) for _ in "xy"])
        for i in range(90)
    ]
    invalid_rows = [(100, None), (101, []), (102, [1, None]), (103, [1, 2, 3])]
    result = k_means(
        vectors(spark, rows + invalid_rows).repartition(5), scratch, k=12, dimensions=2
    )
    centroids, assignments = reference_k_means(rows, 12)
    assert [
        centroid
        for _, centroid in collect_sorted_values(result.clusters, "cluster", "centroid")
    ] == centroids
    assert 0 in collect_sorted_values(result.clusters, "size")
    assert sorted(
        collect_sorted_values(result.members, "vec_id", "distance", "cluster"), key=str
    ) == sorted(
        (
            (vec_id, min(distance, INT64_MAX), label)
            for vec_id, distance, label in assignments
        ),
        key=str,
    )
    assert result.inertia == min(
        INT64_MAX, sum(distance for _, distance, _ in assignments)
    )


def test_k_means_handles_fewer_vectors_than_centroids_and_empty_input(spark, scratch):
    rows = [
        (1, [-0.0001, 0.5]),
        (2, [math.nan, 0.0]),
        (3, [math.inf, 0.0]),
        (4, None),
        (5, [None, 1.0]),
    ]
    result = k_means(
        quantise(create_small_df(spark, rows, "vec_id long, embedding array<float>")),
        scratch,
        8,
        2,
    )
    assert collect_sorted_values(result.clusters, "centroid", "size") == [
        ([-1, 512], 1)
    ]
    empty_result = k_means(vectors(spark, []), scratch, 8, 2)
    assert (
        empty_result.members.isEmpty()
        and empty_result.clusters.isEmpty()
        and empty_result.inertia == 0
    )
    with pytest.raises(ValueError, match="centroids"):
        k_means(vectors(spark, []), scratch, 65_537, 64)


def test_k_means_handles_centroids_exceeding_normal_vector_table_capacity(
    spark, scratch
):
    points = np.random.default_rng(1).integers(-2, 2, (1500, 64))

    def assign_labels(centroids):
        return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)

    centroids = points[
        sorted(
            range(1500), key=lambda vec_id: sha256(f"0:{vec_id}".encode()).hexdigest()
        )[:1200]
    ]
    initial_labels = assign_labels(centroids)
    for cluster in set(initial_labels):
        centroids[cluster] = (
            points[initial_labels == cluster].sum(axis=0)
            // (initial_labels == cluster).sum()
        )
    result = k_means(
        vectors(spark, enumerate(points.tolist())), scratch, 1200, 64, rounds=1
    )
    assert collect_sorted_values(result.clusters, "cluster", "centroid") == list(
        enumerate(centroids.tolist())
    )
    assert collect_sorted_values(result.members, "vec_id", "cluster") == list(
        enumerate(assign_labels(centroids))
    )


def test_assigns_new_vectors_to_existing_centroids(spark):
    new_vectors_df = vectors(spark, [(1, [1, 0]), (2, [3, 1]), (3, [1]), (4, None)])
    assignments_df = assign_clusters(new_vectors_df, [[0, 0], [2, 0]])
    assert collect_sorted_values(assignments_df, "vec_id", "cluster", "distance") == [
        (1, 0, 1),
        (2, 1, 2),
    ]
