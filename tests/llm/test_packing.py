"""Test minimum bin slack against brute-force search, and packed sequences against reference token IDs."""

import random
import struct
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil
from zlib import crc32

import pytest

from crawlgauge.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    find_best_fill,
    pack_pieces,
    plan_sequences,
)
from crawlgauge.llm.queries import PACKING_TOKENIZER, packed_pieces
from crawlgauge.llm.tokenizer import get_tokenizer_path
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.samples import EDGE_CASE_ROWS, documents, reference_token_ids


def reference_chunks(rows, capacity):
    encoded = reference_token_ids(PACKING_TOKENIZER, [text for _, text in rows])
    for (doc_id, _), ids in zip(rows, encoded):
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def pack_and_validate(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def test_sample_corpus_packing_is_near_optimal(spark, corpus, texts):
    rows = collect_rows(packed_pieces(spark, corpus))
    expected = [
        (*metadata, crc32(ids))
        for *metadata, ids in reference_chunks(sorted(texts.items()), 2048)
    ]
    assert sorted(tuple(row.values())[:5] for row in rows) == expected
    assert (
        len(pack_and_validate(rows, 2048))
        <= ceil(sum(row["length"] for row in rows) / 2048) + 1
    )


def test_bitset_subset_sum_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        lengths, capacity = [
            rng.randint(3, 25) for _ in range(rng.randint(0, 9))
        ], rng.randint(0, 60)
        sums = {
            sum(subset) for size in range(10) for subset in combinations(lengths, size)
        }
        chosen = find_best_fill(Counter(lengths).items(), capacity)
        assert chosen <= Counter(lengths) and sum(chosen.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_plan_beats_greedy_packing_and_does_not_grow_with_corpus_size():
    # Best-fit decreasing would need three sequences for every two in this plan.
    (pattern,) = plan_sequences({4: 2 * 10**9, 3: 4 * 10**9}, 10)
    assert pattern == ({4: 1, 3: 2}, 2 * 10**9)


def test_edge_case_rows_are_assembled_into_sequences_without_loss(spark, scratch):
    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(PACKING_TOKENIZER), 64
        ),
        scratch,
        64,
    )
    rows = collect_rows(packed_df)
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(
        reference_chunks(EDGE_CASE_ROWS, 64)
    )
    expected = {
        sequence_id: b"".join(row["ids"] for row in pieces)
        for sequence_id, pieces in pack_and_validate(rows, 64).items()
    }
    assert sorted(
        collect_sorted_values(assemble_sequences(packed_df), "ids")
    ) == sorted(expected.values())


def test_handles_skewed_lengths_and_column_name_collisions(spark, scratch):
    clashing_columns = [
        "'mine' AS number",
        "'mine' AS row",
        "'mine' AS uses",
        "'mine' AS offset",
    ]
    pieces_df = spark.range(9000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 4, 3) AS length",
        *clashing_columns,
    )
    rows = collect_rows(pack_pieces(pieces_df, scratch, 10))
    assert len(pack_and_validate(rows, 10)) == 3000
    assert {(row["number"], row["row"], row["uses"]) for row in rows} == {("mine",) * 3}
    with pytest.raises(
        ValueError, match="3000 pieces do not have a length from 1 to 3"
    ):
        pack_pieces(pieces_df, scratch, 3)


def test_handles_empty_input(spark, scratch):
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER)),
        scratch,
    ).isEmpty()
