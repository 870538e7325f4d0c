"""Find all pairs of 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m parts and assign thresholds, each at least -1, that sum to d - m + 1. Two
fingerprints within distance d must then be within the threshold on at least one part (Qin et al., "GPH:
Similarity search in Hamming space", ICDE 2018). Any such allocation is correct, so thresholds are
chosen per fingerprint by estimated cost: a part with a hot key is skipped (-1), and the others are
probed with a larger radius. Cost estimates affect only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlgauge.llm.batches import positions_within_runs
from crawlgauge.llm.columns import long_array_literal
from crawlgauge.operators.frames import aggregate

BITS = 64

# Each probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 16
# The cost model uses exact counts for this many of the most frequent keys and assumes the rest are uniform.
COMMON_VALUES = 1024
# Fingerprints that share a hot key are salted into buckets of about this size.
BUCKET_ROWS = 128

_BATCH_SIZE = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEYED_SCHEMA = "part int, key long, salt long, fingerprint long"


@dataclass(frozen=True)
class Part:
    """A subset of the fingerprint bits, with its most frequent keys (sorted ascending) and their counts."""

    mask: int
    common: np.ndarray
    counts: np.ndarray
    others: int

    def costs(self, fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate the probe cost plus candidate count for each threshold (from -1) and fingerprint."""
        distances = np.bitwise_count(
            (fingerprints & np.uint64(self.mask))[:, None] ^ self.common
        )
        return np.stack(
            [
                _estimate_uniform_cost(self.mask.bit_count(), threshold, self.others)
                + (distances <= threshold) @ self.counts
                for threshold in range(-1, max_distance + 1)
            ]
        )

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of the part's bits."""
        bits = [1 << bit for bit in range(BITS) if self.mask >> bit & 1]
        return np.array(
            [
                sum(subset)
                for size in range(threshold + 1)
                for subset in combinations(bits, size)
            ],
            np.uint64,
        )

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of salt buckets for each key."""
        if not len(self.common):
            return np.ones(len(keys), np.int64)
        indices = np.searchsorted(self.common, keys).clip(max=len(self.common) - 1)
        return np.where(
            self.common[indices] == keys, -(-self.counts[indices] // BUCKET_ROWS), 1
        )


def find_similar_pairs(
    fingerprints_df: DataFrame, max_distance: int, parts: int | None = None
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of ``fingerprint`` values that differ in at most ``max_distance`` bits.

    Expects materialized, deduplicated input. The number of ``parts`` defaults to the cheapest for the input size.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    agreement = _compute_bit_agreement(fingerprints_df)
    num_fingerprints = int(agreement[0, 0])
    part_stats = _collect_part_stats(
        fingerprints_df,
        group_correlated_bits(
            agreement, parts or choose_part_count(num_fingerprints, max_distance)
        ),
        num_fingerprints,
    )
    index_df = fingerprints_df.mapInArrow(
        partial(_generate_index_rows, parts=part_stats), _KEYED_SCHEMA
    )
    probes_df = fingerprints_df.mapInArrow(
        partial(_generate_probe_rows, parts=part_stats, max_distance=max_distance),
        _KEYED_SCHEMA,
    )
    return (
        probes_df.withColumnRenamed("fingerprint", "a")
        .join(index_df.withColumnRenamed("fingerprint", "b"), ["part", "key", "salt"])
        .where(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
        .distinct()
    )


def choose_part_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the cheapest number of parts. Narrow parts need fewer probes but cause more key collisions at scale."""

    def estimate_cost(parts: int) -> float:
        thresholds = [
            (max_distance + 1 + part_id) // parts - 1 for part_id in range(parts)
        ]
        return sum(
            _estimate_uniform_cost(BITS // parts, threshold, num_fingerprints)
            for threshold in thresholds
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(agreement: np.ndarray, parts: int) -> list[int]:
    """Greedily group the most correlated bits into masks of roughly equal width.

    Correlated bits have poor selectivity. Grouping them in one part keeps the other parts selective,
    and lets the threshold allocation skip the unselective one.
    """
    affinity = np.abs(agreement) * (1 - np.eye(BITS))
    unassigned, masks = list(range(BITS)), []
    for part_id in range(parts):
        part_bits: list[int] = []
        for _ in range((BITS + part_id) // parts):
            scores = (
                affinity[np.ix_(unassigned, part_bits)].sum(1)
                if part_bits
                else affinity[np.ix_(unassigned, unassigned)].max(1)
            )
            part_bits.append(unassigned.pop(int(scores.argmax())))
        masks.append(sum(1 << bit for bit in part_bits))
    return masks


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per part and fingerprint, by dynamic programming over the parts.

    ``costs[part, units, fingerprint]`` is the cost of the threshold ``units - 1``. The units of all
    parts must sum to the maximum distance plus one, which is the last index of that axis.
    """
    num_parts, num_levels, num_rows = costs.shape
    min_costs = costs[0]
    choices = np.zeros(costs.shape, np.int64)
    choices[0] = np.arange(num_levels)[:, None]
    for part_id in range(1, num_parts):
        options = [
            costs[part_id, : total + 1] + min_costs[total::-1]
            for total in range(num_levels)
        ]
        choices[part_id] = [option.argmin(0) for option in options]
        min_costs = np.stack([option.min(0) for option in options])
    units = np.empty((num_parts, num_rows), np.int64)
    remaining_units = np.full(num_rows, num_levels - 1)
    for part_id in reversed(range(num_parts)):
        units[part_id] = choices[part_id, remaining_units, np.arange(num_rows)]
        remaining_units -= units[part_id]
    return units - 1


def _estimate_uniform_cost(
    bit_width: int, threshold: int, num_fingerprints: int
) -> float:
    num_probes = sum(comb(bit_width, num_flips) for num_flips in range(threshold + 1))
    return num_probes * (PROBE_COST + num_fingerprints / 2**bit_width)


def _compute_bit_agreement(fingerprints_df: DataFrame) -> np.ndarray:
    """For each pair of bits, count the fingerprints in which they agree minus those in which they differ."""

    def sum_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for fingerprints in _values(batches):
            signs = (
                fingerprints[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)
            ) * 2.0 - 1
            total += signs.T @ signs
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "agreement": total.ravel()[cells]})

    agreement = np.zeros(BITS * BITS)
    partial_sums_df = fingerprints_df.mapInArrow(
        sum_products, "cell long, agreement double"
    )
    for cell, value in aggregate(
        partial_sums_df, ["cell"], agreement="sum(agreement)"
    ).collect():
        agreement[cell] = value
    return agreement.reshape(BITS, BITS)


def _collect_part_stats(
    fingerprints_df: DataFrame, masks: list[int], num_fingerprints: int
) -> list[Part]:
    signed_masks = long_array_literal(np.array(masks, np.uint64).view(np.int64))
    exploded_df = fingerprints_df.selectExpr(
        "fingerprint", f"posexplode({signed_masks}) AS (part, mask)"
    )
    key_counts_df = aggregate(
        exploded_df.selectExpr("part", "fingerprint & mask AS key"),
        ["part", "key"],
        rows="count(*)",
    )
    hot_keys = (
        key_counts_df.where("rows > 1")
        .orderBy(-key_counts_df.rows, "part", "key")
        .limit(COMMON_VALUES)
        .collect()
    )
    parts = []
    for part_id, mask in enumerate(masks):
        counts_by_key = dict(
            sorted(
                (row.key % (1 << BITS), row.rows)
                for row in hot_keys
                if row.part == part_id
            )
        )
        counts = np.array(list(counts_by_key.values()), np.int64)
        parts.append(
            Part(
                mask,
                np.array(list(counts_by_key), np.uint64),
                counts,
                num_fingerprints - int(counts.sum()),
            )
        )
    return parts


def _values(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        yield from (
            fingerprints[start : start + _BATCH_SIZE]
            for start in range(0, len(fingerprints), _BATCH_SIZE)
        )


def _generate_index_rows(
    batches: Iterable[pa.RecordBatch], parts: list[Part]
) -> Iterator[pa.RecordBatch]:
    for fingerprints in _values(batches):
        hashes = (fingerprints * _HASH_MULTIPLIER >> np.uint64(32)).view(np.int64)
        for part_id, part in enumerate(parts):
            keys = fingerprints & np.uint64(part.mask)
            yield _build_keyed_batch(
                part_id, keys, hashes * part.buckets(keys) >> 32, fingerprints
            )


def _generate_probe_rows(
    batches: Iterable[pa.RecordBatch], parts: list[Part], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for fingerprints in _values(batches):
        thresholds_by_part = allocate_thresholds(
            np.stack([part.costs(fingerprints, max_distance) for part in parts])
        )
        for part_id, (part, thresholds) in enumerate(zip(parts, thresholds_by_part)):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                queries = fingerprints[thresholds == threshold]
                flip_masks = part.flips(threshold)
                keys = ((queries & np.uint64(part.mask))[:, None] ^ flip_masks).ravel()
                bucket_counts = part.buckets(keys)
                probe_fingerprints = queries.repeat(len(flip_masks)).repeat(
                    bucket_counts
                )
                yield _build_keyed_batch(
                    part_id,
                    keys.repeat(bucket_counts),
                    positions_within_runs(bucket_counts),
                    probe_fingerprints,
                )


def _build_keyed_batch(
    part_id: int, keys: np.ndarray, salts: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    columns = [
        np.full(len(keys), part_id, np.int32),
        keys.view(np.int64),
        salts,
        fingerprints.view(np.int64),
    ]
    return pa.record_batch(columns, ["part", "key", "salt", "fingerprint"])
