"""Test SimHash grouping and the pigeonhole search against brute-force pairwise comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from crawlgauge.llm.pigeonhole import (
    Part,
    allocate_thresholds,
    choose_part_count,
    find_similar_pairs,
    group_correlated_bits,
)
from crawlgauge.llm.queries import simhash_groups
from crawlgauge.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from crawlgauge.operators.frames import create_small_df
from crawlgauge.sources.scratch import Scratch
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    documents,
    get_executed_plan,
    prose,
)


def reference_simhash(text):
    words = split_ascii_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("piece_bytes", [1, 7, 1000])
def test_fingerprint_includes_shingles_spanning_chunk_boundaries(
    monkeypatch, piece_bytes
):
    monkeypatch.setattr("crawlgauge.llm.simhash._PIECE_BYTES", piece_bytes)
    for text in [
        *(text or "" for _, text in EDGE_CASE_ROWS),
        "a b c",
        "a" + " " * 50 + "b",
    ]:
        assert fingerprint(text.encode()) == signed(reference_simhash(text))


def test_sample_corpus_groups_match_brute_force(spark, corpus, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    assert collect_sorted_values(
        simhash_groups(spark, corpus), "doc_id", "fingerprint", "component_id"
    ) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in sorted(fingerprints)
    ]


@pytest.mark.parametrize(
    ("distance", "parts"), [(0, None), (2, None), (2, 2), (3, 5), (4, None)]
)
def test_finds_all_pairs_with_dense_clusters_and_skewed_parts(spark, distance, parts):
    rng = random.Random(1)

    def flip_random_bits(centre, max_flips):
        return centre ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips))
        )

    centre = rng.getrandbits(64)
    random_values = [rng.getrandbits(64) for _ in range(150)]
    values = {
        0,
        2**64 - 1,
        *(flip_random_bits(centre, 4) for _ in range(900)),
        *(rng.getrandbits(14) for _ in range(400)),
    }
    values |= {flip_random_bits(value, 3) for value in random_values * 2}
    expected = [
        sorted(map(signed, pair))
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    fingerprints_df = create_small_df(
        spark, ([signed(value)] for value in values), "fingerprint long"
    )
    assert collect_sorted_values(
        find_similar_pairs(fingerprints_df, distance, parts), "a", "b"
    ) == sorted(map(tuple, expected))


def test_threshold_allocation_has_minimum_cost():
    costs = np.random.default_rng(2).random((3, 5, 50)).cumsum(1)
    valid_allocations = [
        units for units in product(range(5), repeat=3) if sum(units) == 4
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda units: costs[range(3), units, row].sum()
        )


def test_threshold_allocation_skips_part_with_hot_key():
    masks = group_correlated_bits(np.zeros((64, 64)), 3)
    no_hot_keys = np.array([], np.uint64), np.array([], np.int64)
    parts = [
        Part(masks[0], np.array([0], np.uint64), np.array([10**6]), 1000),
        *(Part(m, *no_hot_keys, 1000) for m in masks[1:]),
    ]
    values = np.array([0, 2**64 - 1], np.uint64)
    assert allocate_thresholds(
        np.stack([part.costs(values, 2) for part in parts])
    ).T.tolist() == [[-1, 1, 0], [0, 0, 0]]


def test_correlated_bits_are_grouped_and_large_corpus_uses_wider_parts():
    correlation = np.zeros((64, 64))
    correlation[np.ix_(range(3, 64, 4), range(3, 64, 4))] = -90
    masks = group_correlated_bits(correlation, 4)
    assert 0x8888888888888888 in masks and sum(masks) == 2**64 - 1
    assert (choose_part_count(10**6, 2), choose_part_count(10**10, 2)) == (3, 2)


def test_large_near_duplicate_group_is_deduplicated_to_one_document(spark, scratch):
    rows = [
        (doc_id, f"{prose(1, 400)} edition {doc_id % 300}") for doc_id in range(1500)
    ] + [(2000, prose(2, 400))]
    groups = collect_sorted_values(
        find_near_duplicate_groups(documents(spark, rows), scratch),
        "component_id",
        "fingerprint",
    )
    assert len({fingerprint for component, fingerprint in groups if component == 0}) > 3
    deduplicated_df = drop_near_duplicates(documents(spark, rows), scratch)
    assert (
        collect_sorted_values(deduplicated_df, "doc_id")
        == sorted({component for component, _ in groups})
        == [0, 2000]
    )


def test_deduplication_shuffles_text_only_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_executed_plan(
        drop_near_duplicates(documents(session, EDGE_CASE_ROWS), Scratch(session))
    )
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_groups_and_deduplicates_edge_case_rows(spark, scratch):
    docs = documents(spark, EDGE_CASE_ROWS)
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": signed(reference_simhash(text)),
            "component_id": doc_id if split_ascii_words(text) else 1,
        }
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_rows(find_near_duplicate_groups(docs, scratch)), expected)
    deduplicated_rows = [
        (1, None),
        *{row for row in EDGE_CASE_ROWS if split_ascii_words(row[1])},
    ]
    assert_same_rows(
        collect_rows(drop_near_duplicates(docs, scratch)),
        collect_rows(documents(spark, deduplicated_rows)),
    )


def test_handles_empty_input(spark, scratch):
    assert find_near_duplicate_groups(documents(spark, []), scratch).isEmpty()
