"""Encode text with a ``tokenizers`` file, once per distinct word rather than once per occurrence.

The library encodes about 1 MB/s. Its common pre-tokenizers never merge across word boundaries, so
texts are split at those boundaries and only chunks missing from the worker's cache are encoded.
If splitting changes the token ids of the probe texts, the encoder falls back to encoding whole texts.
"""

from __future__ import annotations

import os
from itertools import product
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crawlgauge.llm.batches import TokenizedTexts, lengths_to_offsets

# Capacity of each worker's LRU chunk cache, in bytes of text.
REMEMBERED_BYTES = 24 << 20
_CHUNKS_PER_CALL = 512

# Allowed splits. Bit 1: visible character followed by whitespace. Bit 2: letter followed by punctuation.
_CUT_AFTER = bytes(
    (byte > 0x20) | (chr(byte) in ascii_letters) << 1 for byte in range(256)
)
_CUT_BEFORE = bytes(
    (byte in b" \t\n\r") | (byte in b",.;:!?") << 1 for byte in range(256)
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_INSIDE_WIDE_SPACE = bytes(byte in b"\x80\x81\x9a\xa0\xc2" for byte in range(256))

_PROBE_CHARACTERS = "sT7 \n\r.,'-éΣ中\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without special tokens and appends ``end_id`` to each."""

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.id_type = (
            np.uint16
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else np.uint32
        )
        self._known = pa.array([], pa.string())
        self._known_ids = self._encode_each(self._known)
        self.cuts_words = self._cuts_are_harmless()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        chunks = _split_into_chunks(texts, self.cuts_words)
        ids, offsets = chunks.expand(self._ids_of(chunks.vocabulary))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        chunk_indices = pc.index_in(self._known, chunks)
        hits = chunk_indices.drop_null().to_numpy()
        is_miss = np.ones(len(chunks), bool)
        is_miss[hits] = False
        misses = np.flatnonzero(is_miss)
        ids = pa.concat_arrays(
            [
                self._known_ids.filter(chunk_indices.is_valid()),
                self._encode_each(chunks.take(misses)),
            ]
        )
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))

        cached_chunks = pa.concat_arrays(
            [chunks, self._known.filter(chunk_indices.is_null())]
        )
        num_retained = np.searchsorted(
            np.cumsum(pc.binary_length(cached_chunks).to_numpy()), REMEMBERED_BYTES
        )
        self._known_ids = pa.concat_arrays(
            [ids, self._known_ids.filter(chunk_indices.is_null())]
        )[:num_retained]
        self._known = cached_chunks[:num_retained]
        return ids

    def _encode_each(self, chunks: pa.Array) -> pa.ListArray:
        ids = [np.empty(0, self.id_type)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            texts = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self.id_type))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(texts))
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
        )

    def _cuts_are_harmless(self) -> bool:
        added_token_probes = [
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [
                *added_token_probes,
                *(
                    "word" + "".join(suffix)
                    for suffix in product(_PROBE_CHARACTERS, repeat=3)
                ),
            ]
        )
        chunks = _split_into_chunks(probes, cut_words=True)
        ids, _ = chunks.expand(self._encode_each(chunks.vocabulary))
        return np.array_equal(ids, self._encode_each(probes).values.to_numpy())


def serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive ``offsets`` into one binary value each, as little-endian uint32."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _split_into_chunks(texts: pa.Array, cut_words: bool) -> TokenizedTexts:
    utf8_texts = texts.cast(pa.binary()).to_pylist()
    text_offsets = lengths_to_offsets([len(text) for text in utf8_texts])
    data = b"".join(utf8_texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if cut_words:
        split_after, split_before, multibyte_space = (
            np.frombuffer(data.translate(table), np.uint8)
            for table in (_CUT_AFTER, _CUT_BEFORE, _INSIDE_WIDE_SPACE)
        )
        is_boundary[1:-1] = split_after[:-1] & split_before[1:]
        is_boundary[2:-1] &= multibyte_space[:-2] == 0
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return TokenizedTexts.of(chunks, np.searchsorted(boundaries, text_offsets))
