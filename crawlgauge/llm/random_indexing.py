"""Word vectors built by random indexing, and pooled document vectors.

Each word has a fixed, sparse *index vector* with a few +1 and -1 entries at positions chosen by its hash.
Its *context vector* is the corpus-wide sum of its neighbours' index vectors, each rotated by its distance
to encode word order (Kanerva et al. 2000; Sahlgren, Holst and Kanerva 2008). Words with similar contexts
get similar vectors in a single unsupervised pass. The sums are integers, so partial sums merge exactly.

Words are not normalised, since case and punctuation are strong quality signals. Feature hashing maps each
word to one of a fixed number of slots, so there is no vocabulary to build or prune. A second slot encodes
the word's *shape*, such as ``Aaaa,`` or ``AAA!!``, as a fallback for rare words and hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from crawlgauge.llm.batches import (
    TokenizedTexts,
    lists_to_matrix,
    lengths_to_offsets,
    slice_batches,
    slice_ranges,
)
from crawlgauge.llm.columns import TEXT

_SLICE_BYTES = 2 << 20
_SLOTS_PER_BLOCK = 256

# Word shapes map ASCII letters and digits to their character class. Any other character is represented by
# its UTF-8 lead byte, which distinguishes scripts and symbols.
_CHAR_CLASSES = {
    b"A": ascii_uppercase.encode(),
    b"a": ascii_lowercase.encode(),
    b"0": digits.encode(),
    b"_": range(128, 192),
}
_WORD_SHAPE_TABLE = bytes.maketrans(
    b"".join(map(bytes, _CHAR_CLASSES.values())),
    b"".join(char_class * len(chars) for char_class, chars in _CHAR_CLASSES.items()),
)


@dataclass(frozen=True)
class VectorSpaceConfig:
    """Vector table dimensions, which bound the data sent to the driver and to each task (17 MB by default).

    Attributes:
        window: Number of context words on each side of a word.
        marks: Number of nonzero index vector entries for a word, with the same number again for its shape.
    """

    dimensions: int = 64
    word_slots: int = 1 << 16
    shape_slots: int = 1 << 12
    window: int = 2
    marks: int = 2

    @property
    def slots(self) -> int:
        return (
            -(-(self.word_slots + self.shape_slots) // _SLOTS_PER_BLOCK)
            * _SLOTS_PER_BLOCK
        )

    def read(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Tokenize ``texts`` and return the words, plus the hash and slot of each distinct word and its shape."""
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        words = TokenizedTexts.of(
            tokens.values.filter(is_nonempty),
            lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()],
        )
        _, offsets, word_buffer = words.vocabulary.cast(pa.binary()).buffers()
        shape_buffer = pa.py_buffer(
            word_buffer.to_pybytes().translate(_WORD_SHAPE_TABLE)
        )
        shapes = pa.Array.from_buffers(
            pa.binary(), len(words.vocabulary), [None, offsets, shape_buffer]
        )
        shapes = shapes.dictionary_encode()
        hashes = np.stack(
            [
                _hash_words(words.vocabulary),
                _hash_words(shapes.dictionary)[shapes.indices.to_numpy()],
            ]
        )
        slots = np.stack(
            [
                hashes[0] % self.word_slots,
                self.word_slots + hashes[1] % self.shape_slots,
            ]
        )
        return words, hashes, slots.astype(np.int64)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with a unit vector for each slot seen in the corpus and zeros for unused slots."""

    space: VectorSpaceConfig
    table: np.ndarray

    @property
    def width(self) -> int:
        return 2 * (self.space.dimensions + 1)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Pool the word vectors of each text into a feature vector.

        Features are the vector sums over all words and over distinct words, each divided by the total word
        count, plus both counts on a log scale. The second sum is smaller for repetitive text. A text with
        no words gives all zeros.
        """
        features = np.zeros((len(texts), 2, self.space.dimensions + 1), np.float32)
        for text_slice in slice_ranges(texts, _SLICE_BYTES):
            words, _, slots = self.space.read(texts[text_slice])
            for text_features, (start, stop) in zip(
                features[text_slice], pairwise(words.offsets.tolist())
            ):
                unique_codes, counts = np.unique(
                    words.codes[start:stop], return_counts=True
                )
                weights = np.array([counts, counts > 0], np.float32) / max(
                    1, stop - start
                )
                for chunk_start in range(0, len(unique_codes), self.space.word_slots):
                    chunk = slice(chunk_start, chunk_start + self.space.word_slots)
                    for slot_ids in slots:
                        text_features[:, :-1] += weights[:, chunk] @ self.table.take(
                            slot_ids[unique_codes[chunk]], axis=0
                        )
                text_features[:, -1] = np.log1p([stop - start, len(unique_codes)])
        return features.reshape(len(texts), self.width)


def learn_word_vectors(
    docs: DataFrame, config: VectorSpaceConfig = VectorSpaceConfig()
) -> WordVectors:
    """Build word vectors by summing the contexts of every word in the ``text`` column.

    Null text is treated as empty, and context windows never cross document boundaries. Each task emits its
    partial sums as compressed blocks of slots, which are merged incrementally.
    """

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, sums in zip(batch["block"].to_pylist(), batch["sums"]):
                totals[block_id] = totals.get(block_id, 0) + _decompress_sums(
                    sums.as_buffer(), config
                )
        for block_id, sums in totals.items():
            vectors = sums / np.maximum(1, np.linalg.norm(sums, axis=1, keepdims=True))
            yield pa.record_batch(
                {"block": [block_id], "vectors": [vectors.astype(np.float32).ravel()]}
            )

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((config.slots, config.dimensions), np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES):
            accumulate_contexts(sums, batch["text"], config)
        blocks = sums.reshape(-1, _SLOTS_PER_BLOCK * config.dimensions)
        nonzero_ids = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch(
            {
                "block": nonzero_ids,
                "sums": pa.array(
                    [_compress_sums(blocks[i]) for i in nonzero_ids], pa.binary()
                ),
            }
        )

    partial_sums = docs.selectExpr(f"{TEXT} AS text").mapInArrow(
        compute_partial_sums, "block long, sums binary"
    )
    merged = (
        partial_sums.repartition("block")
        .mapInArrow(merge_partial_sums, "block long, vectors array<float>")
        .toArrow()
    )
    table = np.zeros(
        (config.slots // _SLOTS_PER_BLOCK, _SLOTS_PER_BLOCK * config.dimensions),
        np.float32,
    )
    table[merged["block"].to_numpy()] = lists_to_matrix(
        merged["vectors"].combine_chunks(), table.shape[1]
    )
    return WordVectors(config, table.reshape(config.slots, config.dimensions))


def iter_nonzero_entries(
    hashes: np.ndarray, config: VectorSpaceConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and signs of the nonzero entries in the index vectors for ``hashes``."""
    for _ in range(config.marks):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        high_bits = (hashes >> np.uint64(32)).astype(np.int64)
        yield (high_bits >> 1) % config.dimensions, 2 * (high_bits & 1) - 1


def accumulate_contexts(
    sums: np.ndarray, texts: pa.Array, config: VectorSpaceConfig
) -> None:
    """Add the rotated index vectors of each slot's context words in ``texts`` to its row of ``sums``, in place."""
    words, hashes, slots = config.read(texts)
    entries = [
        entry
        for hash_values in hashes
        for entry in iter_nonzero_entries(hash_values, config)
    ]
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words.offsets))
    for distance in range(1, config.window + 1):
        for start in range(0, len(text_ids) - distance, _SLICE_BYTES):
            positions = np.arange(
                start, min(start + _SLICE_BYTES, len(text_ids) - distance)
            )
            positions = positions[text_ids[positions] == text_ids[positions + distance]]
            left, right = (
                words.codes[indices].astype(np.intp)
                for indices in (positions, positions + distance)
            )
            for centres, neighbours, rotation in (
                (left, right, distance),
                (right, left, -distance),
            ):
                row_offsets = [
                    slot_offsets[centres] for slot_offsets in slots * config.dimensions
                ]
                for indices, signs in entries:
                    columns = ((indices + rotation) % config.dimensions)[neighbours]
                    increments = signs[neighbours]
                    for offsets in row_offsets:
                        np.add.at(sums.reshape(-1), offsets + columns, increments)


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))


def _compress_sums(sums: np.ndarray) -> bytes:
    """Zigzag-encode, byte-shuffle and compress the sums. Most are small, so their high bytes are mostly zero."""
    byte_planes = ((sums << 1) ^ (sums >> 63)).view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_sums(compressed: pa.Buffer, config: VectorSpaceConfig) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 8 * _SLOTS_PER_BLOCK * config.dimensions, "zstd"),
        np.uint8,
    )
    zigzag = (
        byte_planes.reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .reshape(_SLOTS_PER_BLOCK, config.dimensions)
    )
    return (zigzag >> 1) ^ -(zigzag & 1)
