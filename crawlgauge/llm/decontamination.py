"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item has leaked into a document that contains a given fraction of its word shingles. Banded MinHash
cannot detect this: fifty words in twenty thousand have a Jaccard similarity near zero. Instead, each item
gets a bottom-k MinHash sketch, and the search counts how many of its hashes occur in a document.

Items are partitioned by shingle count, in powers of two. Each partition has its own sketch length,
slightly above the number of missing shingles allowed for its largest item, and its own upper bound
on the document hashes used to probe it. Every leak therefore overlaps the sketch, so there are no
false negatives. Each candidate is then verified against the actual tokens.

The corpus is scanned once. Benchmarks within the size limit are broadcast and searched map-side.
For larger ones, only a bounded-size bitmap is broadcast, to prefilter hashes before joining to the sketches.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise, starmap
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, monotonically_increasing_id, struct
from xxhash import xxh3_64_intdigest

from crawlgauge.llm.batches import (
    TokenizedTexts,
    broadcast,
    lengths_to_offsets,
    tokenize_words,
    slice_batches,
    slice_ranges,
)
from crawlgauge.llm.columns import TEXT
from crawlgauge.operators.frames import aggregate
from crawlgauge.operators.spread import salted_join
from crawlgauge.sources.scratch import Scratch

# Candidates must share at least this many sketch hashes, which avoids matches on common phrases.
EXTRA_SKETCH_HASHES = 3

# Cap the prefilter bitmap at 32 MB. The fuller it is, the more false positives reach the join.
_MAX_PREFILTER_BITS = 1 << 28

_LEAKS_TYPE = "array<struct<item_id: bigint, containment: double>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Leaks = list[tuple[int | None, float]]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    scratch: Scratch,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each input row as a ``document`` struct, with its ``leaks`` as (item id, containment) pairs.

    ``items`` must have ``item_id`` and ``text``. Tokens are lowercased alphanumeric runs, so matching ignores
    case, punctuation and layout; in scripts without spaces, each character is a token. An item shorter
    than one shingle is treated as a single shingle and must match in full. Items totalling at most
    ``index_bytes`` are broadcast, which affects only performance.

    Texts and items that are null or have no tokens never match. Texts are never truncated.
    Matching depends only on the text, so ids may be null or duplicated; duplicate items are
    counted once. Empty ``items`` produces no leaks, and empty ``docs`` produces no rows. Other
    columns pass through inside ``document`` regardless of their names.
    """
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError("shingle_words must be positive and min_containment in (0, 1]")
    rule = ContainmentRule(shingle_words, min_containment)
    distinct_items = items.selectExpr(
        "bigint(item_id) AS item_id", f"{TEXT} AS text"
    ).distinct()
    items = scratch.keep(
        distinct_items.withColumn("item", monotonically_increasing_id()), "items"
    )
    if (
        items.selectExpr("nvl(sum(octet_length(text) + 8), 0)").first()[0]
        <= index_bytes
    ):
        docs_with_leaks = docs.select(
            struct("*").alias("document"), _search_map_side(items, rule).alias("leaks")
        )
    else:
        docs_with_leaks = _search_by_join(docs, items, rule, scratch)
    return docs_with_leaks.selectExpr(
        "document", "array_distinct(sort_array(leaks)) AS leaks"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, scratch: Scratch, **settings: float
) -> DataFrame:
    """Drop rows of ``docs`` flagged by ``find_leaks`` and return the rest unchanged."""
    return (
        find_leaks(docs, items, scratch, **settings)
        .where("size(leaks) = 0")
        .select("document.*")
    )


class Sketch(NamedTuple):
    """An item's bottom-k shingle ``hashes``. Any text containing the item has at least ``must_share`` of them."""

    item: int
    width: int
    size_class: int
    hashes: np.ndarray
    must_share: int


@dataclass(frozen=True)
class ContainmentRule:
    """The shingle size and containment threshold that determine whether a text contains an item."""

    shingle_words: int
    min_share: float

    def sketches(self, items: TokenizedTexts) -> Iterator[Sketch]:
        get_hashes = cache(partial(_shingle_hashes, _word_hashes(items)))
        for item, (start, stop) in enumerate(pairwise(items.offsets.tolist())):
            if width := min(self.shingle_words, stop - start):
                unique_hashes = np.unique(get_hashes(width)[start : stop - width + 1])
                size_class = len(unique_hashes).bit_length()
                bottom_k = unique_hashes[
                    : self._may_lack(2**size_class - 1) + EXTRA_SKETCH_HASHES
                ]
                yield Sketch(
                    item,
                    width,
                    size_class,
                    bottom_k,
                    len(bottom_k) - self._may_lack(len(unique_hashes)),
                )

    def verify(
        self,
        words: TokenizedTexts,
        text: int,
        items: TokenizedTexts,
        item_ids: list,
        candidates: Iterable[int],
    ) -> Leaks:
        """Return (item id, containment) for candidates whose exact containment in the text meets the threshold."""
        get_text_shingles = cache(partial(_shingles, words, text))
        leaks = []
        for item in candidates:
            width = min(
                self.shingle_words, int(items.offsets[item + 1] - items.offsets[item])
            )
            item_shingles = _shingles(items, item, width)
            if (overlap := len(item_shingles & get_text_shingles(width))) >= len(
                item_shingles
            ) - self._may_lack(len(item_shingles)):
                leaks.append((item_ids[item], overlap / len(item_shingles)))
        return leaks

    def _may_lack(self, num_shingles: int) -> int:
        return num_shingles - max(1, ceil(num_shingles * self.min_share - 1e-9))


class ContainmentIndex:
    """An in-memory index of benchmark item sketches, with the items' tokens for exact verification."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self._item_ids = items["item_id"].to_pylist()
        self._words = tokenize_words(items["text"].combine_chunks())
        self._rule = rule
        sketches_by_size = defaultdict(list)
        for sketch in rule.sketches(self._words):
            sketches_by_size[sketch.width, sketch.size_class].append(sketch)
        self._partitions = [
            (width, _SizePartition(sketches))
            for (width, _), sketches in sketches_by_size.items()
        ]

    def search(self, texts: pa.Array) -> list[Leaks]:
        """Return the (item id, containment) pairs for the items found in each text."""
        words = tokenize_words(texts)
        get_hashes = cache(partial(_shingle_hashes, _word_hashes(words)))
        candidates = [[] for _ in range(len(texts))]
        for width, partition in self._partitions:
            for text_idx, item in partition.candidates(words, get_hashes(width)):
                candidates[text_idx].append(item)
        return [
            items
            and self._rule.verify(words, text_idx, self._words, self._item_ids, items)
            for text_idx, items in enumerate(candidates)
        ]


class _SizePartition:
    """An inverted index over the sketch hashes of similarly sized items."""

    def __init__(self, sketches: list[Sketch]):
        self._must_share = {sketch.item: sketch.must_share for sketch in sketches}
        values = np.concatenate([sketch.hashes for sketch in sketches])
        order = np.argsort(values)
        self._values = values[order]
        self._items = np.repeat(
            list(self._must_share), [len(sketch.hashes) for sketch in sketches]
        )[order]
        # A sparsely populated table of hash prefixes lets most probes skip the binary search.
        prefix_bits = len(values).bit_length() + 5
        self._shift = np.uint64(64 - prefix_bits)
        self._has_prefix = np.zeros(1 << prefix_bits, bool)
        self._has_prefix[values >> self._shift] = True

    def candidates(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (text, item) index pairs that meet the item's minimum sketch overlap."""
        prefix_matches = self._has_prefix[(hashes >> self._shift).view(np.int64)]
        positions = np.flatnonzero(prefix_matches & (hashes <= self._values[-1]))
        starts, stops = (
            np.searchsorted(self._values, hashes[positions], side)
            for side in ("left", "right")
        )
        hits = np.column_stack([words.text_at(positions), starts, stops])[
            starts < stops
        ]
        postings = defaultdict(set)
        for text_idx, start, stop in hits.tolist():
            postings[text_idx].add((start, stop))
        for text_idx, ranges in postings.items():
            overlaps = Counter(
                item
                for span in starmap(slice, ranges)
                for item in self._items[span].tolist()
            )
            yield from (
                (text_idx, item)
                for item, count in overlaps.items()
                if count >= self._must_share[item]
            )


def _search_map_side(items: DataFrame, rule: ContainmentRule) -> Column:
    index = broadcast(items.sparkSession, ContainmentIndex(items.toArrow(), rule))

    @arrow_udf(_LEAKS_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                leaks
                for chunk in slice_ranges(texts)
                for leaks in index.value.search(texts[chunk])
            ],
            _LEAKS_ARROW_TYPE,
        )

    return search(expr(TEXT))


def _search_by_join(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule, scratch: Scratch
) -> DataFrame:
    """Find leaks with joins. Results are joined back on a surrogate row id, so duplicate texts cause no skew."""

    def build_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            if sketches := list(rule.sketches(tokenize_words(batch["text"]))):
                indices, widths, _, hashes, min_overlaps = zip(*sketches)
                item_keys = batch["item"].take(list(indices))
                signed_hashes = [values.view(np.int64) for values in hashes]
                yield pa.record_batch(
                    {
                        "item": item_keys,
                        "width": widths,
                        "must_share": min_overlaps,
                        "hashes": signed_hashes,
                    }
                )

    @arrow_udf(_LEAKS_TYPE)
    def verify(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        leaks = []
        for chunk in slice_ranges(texts):
            flat_candidates, words = candidates[chunk].flatten(), tokenize_words(
                texts[chunk]
            )
            item_words_and_ids = (
                tokenize_words(flat_candidates.field("text")),
                flat_candidates.field("item_id").to_pylist(),
            )
            bounds = pairwise(
                lengths_to_offsets(candidates[chunk].value_lengths().to_numpy())
            )
            leaks += (
                rule.verify(words, text_idx, *item_words_and_ids, range(*span))
                for text_idx, span in enumerate(bounds)
            )
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    item_sketches = items.mapInArrow(
        build_sketches, "item long, width long, must_share long, hashes array<long>"
    )
    postings = scratch.keep(
        item_sketches.selectExpr("* EXCEPT (hashes)", "explode(hashes) AS hash"),
        "postings",
    )
    doc_columns = struct("*").alias("document"), monotonically_increasing_id().alias(
        "row"
    )
    keyed_docs = scratch.keep(
        docs.select(*doc_columns, _prefilter_shingle_hashes(postings).alias("hashes")),
        "documents",
    )

    hits = salted_join(
        keyed_docs.selectExpr("row", "explode(hashes) AS hash"),
        postings,
        ["hash"],
        "row",
    )
    candidates = aggregate(
        hits, ["row", "item", "must_share"], shared="count(*)"
    ).where("shared >= must_share")
    candidate_items = salted_join(
        scratch.keep(candidates, "candidates"), items, ["item"], "row"
    )
    items_by_doc = aggregate(
        candidate_items, ["row"], items="collect_list(struct(item_id, text))"
    )
    candidate_docs = keyed_docs.select("row", "document.text").join(items_by_doc, "row")
    verified_leaks = scratch.keep(
        candidate_docs.select("row", verify(expr(TEXT), "items").alias("leaks")),
        "leaks",
    )
    return keyed_docs.join(verified_leaks, "row", "left").selectExpr(
        "document", "coalesce(leaks, array()) AS leaks"
    )


def _prefilter_shingle_hashes(postings: DataFrame) -> Column:
    """Return a column of the distinct shingle hashes of ``text`` that may occur in a sketch."""
    count, widths = postings.selectExpr("count(*)", "collect_set(width)").first()
    mask = min(_MAX_PREFILTER_BITS, 512 << count.bit_length()) - 1
    set_bits = postings.selectExpr(
        f"shiftright(hash & {mask}, 6) AS word", "shiftleft(1L, int(hash & 63)) AS bit"
    )
    bitmap_words = aggregate(set_bits, ["word"], bits="bit_or(bit)").toArrow()
    bitmap = np.zeros(mask // 64 + 1, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    broadcast_bitmap = postings.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("array<long>")
    def prefilter(texts: pa.Array) -> pa.Array:
        candidate_hashes = [set() for _ in range(len(texts))]
        for chunk in slice_ranges(texts):
            tokenized = tokenize_words(texts[chunk])
            for hashes in map(
                partial(_shingle_hashes, _word_hashes(tokenized)), widths
            ):
                hashes = hashes.view(np.int64)
                positions = np.flatnonzero(
                    broadcast_bitmap.value[(hashes & mask) >> 6] >> (hashes & 63) & 1
                )
                for text_idx, value in zip(
                    tokenized.text_at(positions).tolist(), hashes[positions].tolist()
                ):
                    candidate_hashes[chunk.start + text_idx].add(value)
        return pa.array(map(list, candidate_hashes), pa.list_(pa.int64()))

    return prefilter(expr(TEXT))


def _word_hashes(words: TokenizedTexts) -> np.ndarray:
    token_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
    )[words.codes]


def _shingle_hashes(of_words: np.ndarray, width: int) -> np.ndarray:
    """Hash the shingle starting at each position. Shingles that cross a text boundary are harmless."""
    hashes = np.zeros(max(0, len(of_words) - width + 1), np.uint64)
    for offset in range(width):
        hashes += of_words[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    return hashes


def _shingles(words: TokenizedTexts, text: int, width: int) -> set[tuple[str, ...]]:
    codes = words.codes[words.offsets[text] : words.offsets[text + 1]]
    tokens = words.vocabulary.take(codes).to_numpy(zero_copy_only=False).tolist()
    return set(zip(*(tokens[offset:] for offset in range(width))))
