"""Pack documents into training sequences with the minimum bin slack heuristic.

Each sequence takes the combination of remaining lengths that leaves the least unused capacity, found
by subset-sum on a bitset (Gupta and Ho 1999; Fleszar and Hindi 2002). Pieces of equal length are
interchangeable, so the search needs only the corpus's length histogram, which has at most
``capacity`` entries. The corpus is therefore packed globally rather than per partition.
Spark then assigns a row index to the pieces of each length, which determines their placement.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crawlgauge.llm.batches import (
    broadcast,
    lengths_to_offsets,
    positions_within_runs,
    slice_batches,
)
from crawlgauge.llm.columns import DOC_ID, TEXT
from crawlgauge.llm.tokenizer import Encoder, serialize_ids
from crawlgauge.operators.frames import aggregate, create_small_df
from crawlgauge.operators.spread import with_row_index
from crawlgauge.sources.scratch import Scratch

CAPACITY = 2048

_PLACEMENT_SCHEMA = "length long, first_number long, end_number long, uses long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """The count of each piece length in a sequence, and the number of sequences that use this pattern."""

    uses: Counter[int]
    sequences: int


def tokenize_and_split(
    docs_df: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). A null
    or empty text yields one piece containing only ``eos_id``. Rows with null or duplicate ids are
    encoded like any other, empty input yields no pieces, and other columns are ignored.
    """
    split_fn = partial(
        _split_batches,
        encoder=broadcast(docs_df.sparkSession, Encoder(tokenizer_path, eos_id)),
        capacity=capacity,
    )
    return docs_df.selectExpr(DOC_ID, f"{TEXT} AS text").mapInArrow(
        split_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces_df: DataFrame, scratch: Scratch, capacity: int = CAPACITY
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based without gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass through,
    except that existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are
    assigned in the order of a hash of their ids, and duplicate rows are each placed separately.
    """
    pieces_df = scratch.keep(pieces_df.drop("sequence_id", "offset"), "pieces")
    valid_length = expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    length_counts = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    placements_df = create_small_df(
        pieces_df.sparkSession,
        _iter_placements(plan_sequences(length_counts, capacity)),
        _PLACEMENT_SCHEMA,
    )
    nested_df = pieces_df.selectExpr("length", "doc_id", "piece", "struct(*) AS row")
    return (
        with_row_index(nested_df, ["length"], "doc_id, piece", "number")
        .join(
            F.broadcast(placements_df), "length"
        )  # Safe to broadcast: scales with capacity, not corpus size.
        .where("number >= first_number AND number < end_number")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first_number) div uses AS sequence_id",
            "first_offset + (number - first_number) % uses * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, its ``doc_ids`` and their ``offsets``."""
    grouped_df = aggregate(
        packed_df,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return packing patterns that cover ``length_counts``, the number of pieces of each length.

    The basic heuristic can exhaust short pieces early and leave long ones that pack poorly. A common variant
    seeds each sequence with the longest remaining piece. Both are run, and the plan with fewer sequences is kept.
    """
    plans = (
        _build_plan(Counter(length_counts), capacity, longest_first)
        for longest_first in (False, True)
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def find_best_fill(
    length_counts: Iterable[tuple[int, int]], free_space: int
) -> Counter[int]:
    """Select the lengths that best fill ``free_space`` from (length, count) pairs, preferring earlier pairs."""
    reachable = 1
    capacity_mask = (2 << free_space) - 1
    steps = []
    for length, count in length_counts:
        for _ in range(min(count, free_space // length)):
            steps.append((length, reachable))
            reachable |= reachable << length & capacity_mask
        if reachable >> free_space:
            break
    selected: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for length, reachable_without in reversed(steps):
        if not reachable_without >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _build_plan(
    length_counts: Counter[int], capacity: int, longest_first: bool
) -> list[PackingPattern]:
    remaining = dict(sorted((+length_counts).items(), reverse=True))
    plan = []
    while remaining:
        seed_length = next(iter(remaining)) if longest_first else 0
        free_space = capacity - seed_length
        candidates = (
            (length, count - (length == seed_length))
            for length, count in remaining.items()
            if length <= free_space
        )
        pattern_counts = find_best_fill(candidates, free_space) + Counter(
            [seed_length] if seed_length else []
        )
        # Removing pieces cannot improve any other combination, so repeat this one while enough pieces remain.
        num_sequences = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        plan.append(PackingPattern(pattern_counts, num_sequences))
        for length, count in pattern_counts.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]
    return plan


def _iter_placements(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one placement row per pattern and length, with the range of piece indices assigned to it."""
    assigned: Counter[int] = Counter()
    first_sequence = 0
    for pattern_counts, num_sequences in plan:
        offset = 0
        for length, count in sorted(pattern_counts.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + count * num_sequences, count, first_sequence, offset
            assigned[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences


def _split_batches(
    batches: Iterable[pa.RecordBatch], encoder: Broadcast, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        token_ids, offsets = encoder.value.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = positions_within_runs(piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": serialize_ids(token_ids, lengths_to_offsets(piece_lengths)),
            }
        )
