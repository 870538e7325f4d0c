"""Near-duplicate document detection using SimHash fingerprints of word shingles.

Fingerprints are deduplicated before the similarity search, so exact copies add no search cost. Distinct
fingerprints are paired by ``pigeonhole.find_similar_pairs``, and each connected component forms a group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from xxhash import xxh64_intdigest

from crawlgauge.llm.columns import DOC_ID, TEXT
from crawlgauge.llm.pigeonhole import find_similar_pairs
from crawlgauge.operators.components import connected_components
from crawlgauge.operators.frames import aggregate
from crawlgauge.operators.spread import salted_join
from crawlgauge.sources.scratch import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Text is processed in chunks of about this many bytes, split at word boundaries.
_PIECE_BYTES = 1 << 18
_WORD_BOUNDARY = re.compile(rb"\s|\Z")

# Content hash that distinguishes rows with duplicate or null ids.
_VERSION_EXPR = "xxhash64(string(text)) AS version"


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles all count. A text
    shorter than one shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in _iter_shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), "little", signed=True
    )


def _iter_shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield shingle hashes one chunk at a time, so memory overhead does not grow with the text length."""
    words, start, has_shingles = [], 0, False
    while start < len(text):
        stop = _WORD_BOUNDARY.search(text, start + _PIECE_BYTES).end()
        words, start = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:stop].lower().split(),
            stop,
        )
        has_shingles |= len(words) >= shingle_words
        shingles = zip(
            *(islice(words, offset, None) for offset in range(shingle_words))
        )
        yield np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
    if words and not has_shingles:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8")


def find_near_duplicate_groups(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Fingerprints are linked when their Hamming distance is at most ``max_distance``. Null and empty texts
    have fingerprint 0 and are matched like any other; long texts are not truncated. Rows with duplicate or
    null ids are each grouped by their own text, and a group with only null ids has a null component.
    Empty input returns no rows. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, scratch, shingle_words)
    groups = scratch.keep(
        _group_fingerprints(fingerprints, scratch, max_distance), "groups"
    )
    component_ids = aggregate(groups, ["group"], component_id="min(first).doc_id")
    labelled_groups = salted_join(
        groups.drop("first"), component_ids, ["group"], "fingerprint"
    )
    members = salted_join(
        fingerprints, labelled_groups, ["fingerprint"], "doc_id, version"
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept. A null id is kept only if the group has no non-null id.
    """
    groups = _group_fingerprints(
        _compute_fingerprints(docs, scratch, shingle_words), scratch, max_distance
    )
    representatives = aggregate(groups, ["group"], first="min(first)").select("first.*")
    # Plain non-null join keys let the window reuse the join's partitioning, so text is shuffled only once.
    key_exprs = ["doc_id IS NULL AS unnamed", "nvl(bigint(doc_id), 0) AS id"]
    keyed_docs = docs.selectExpr(*key_exprs, _VERSION_EXPR, "struct(*) AS row")
    matched_docs = keyed_docs.join(
        representatives.selectExpr(*key_exprs, "version"), ["id", "version", "unnamed"]
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY id, version, unnamed ORDER BY id) AS n"
    )
    return (
        matched_docs.selectExpr("row", row_number_expr).where("n = 1").select("row.*")
    )


def _compute_fingerprints(
    docs: DataFrame, scratch: Scratch, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text.as_buffer().to_pybytes(), shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    fingerprints = docs.select(
        expr(DOC_ID), expr(_VERSION_EXPR), simhash(expr(TEXT)).alias("fingerprint")
    )
    return scratch.keep_compact(fingerprints, "fingerprints")


def _group_fingerprints(
    fingerprints: DataFrame, scratch: Scratch, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its representative row (``first``) and its ``group``."""
    first_row_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, version))"
    distinct_df = scratch.keep(
        aggregate(fingerprints, ["fingerprint"], first=first_row_expr), "distinct"
    )
    components = connected_components(
        find_similar_pairs(distinct_df.select("fingerprint"), max_distance), scratch
    )
    return distinct_df.join(
        components.selectExpr("node AS fingerprint", "component"), "fingerprint", "left"
    ).selectExpr("fingerprint", "first", "nvl(component, fingerprint) AS group")
