"""Shared helpers for Python tasks: Arrow batch slicing, dictionary-encoded tokens and broadcasting."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Bytes of text a task processes at a time. Memory usage is about ten times this size.
SLICE_BYTES = 6 << 20

_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
)


def slice_ranges(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of roughly equal size, each at most ``limit`` bytes plus one text."""
    if not len(texts):
        return
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    target_offsets = np.linspace(0, end_offsets[-1], -(-end_offsets[-1] // limit) + 1)[
        1:-1
    ]
    boundaries = sorted(
        {0, *(np.searchsorted(end_offsets, target_offsets) + 1).tolist(), len(texts)}
    )
    for start, stop in pairwise(boundaries):
        yield slice(start, stop)
        # Arrow's pool would otherwise retain this slice's memory, so NumPy could not reuse it for the next.
        pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_ranges(batch["text"], limit):
            yield batch[row_slice]


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as dictionary-encoded words, so that each distinct word is processed once per slice.

    Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def expand(self, parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its list in ``parts`` and return the flattened values and per-text offsets."""
        expanded = parts.take(self.codes)
        return expanded.values.to_numpy(), expanded.offsets.to_numpy()[self.offsets]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given position in ``codes``."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """The lower-cased runs of letters and digits, in any script. In one without spaces, each character."""
    split = pc.ascii_split_whitespace(texts)
    chunks = TokenizedTexts.of(split.values, split.offsets.to_numpy())
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(chunks.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    tokens = pc.ascii_split_whitespace(
        pc.replace_substring_regex(normalized, _UNSPACED_CHARACTER, r" \0 ")
    )
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    words = TokenizedTexts.of(
        tokens.values.filter(non_empty),
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )
    return TokenizedTexts(
        words.vocabulary,
        *chunks.expand(pa.ListArray.from_arrays(words.offsets, words.codes)),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
