"""Test that the word-caching encoder produces the same token IDs as the tokenizers library."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from crawlgauge.llm import tokenizer
from crawlgauge.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from crawlgauge.llm.tokenizer import Encoder, get_tokenizer_path
from tests.llm.samples import prose

WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
FRAGMENTS = st.sampled_from(
    [
        *WHITESPACE_CHARS,
        *"   aZ7é.,!?':Σ中\u0301\u180e\u200b\x00",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map("".join),
    min_size=1,
    max_size=20,
)


@cache
def loaded(path):
    return Encoder(path, end_id=0), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(path, texts):
    encoder, reference = loaded(path)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(some_texts=TEXTS)
def test_word_splitting_preserves_token_ids(name, some_texts):
    assert loaded(get_tokenizer_path(name))[0].cuts_words
    assert_matches_reference_tokenizer(get_tokenizer_path(name), some_texts)


def test_words_are_reencoded_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 200)
    for seed in (1, 2, 1, 1):
        assert_matches_reference_tokenizer(
            get_tokenizer_path(FILE_TOKENIZER), [prose(seed, 100)]
        )


def test_word_splitting_is_disabled_when_tokenizer_merges_across_words(tmp_path):
    custom_tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    custom_tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"\s+"), "removed")
    custom_tokenizer.save(path := str(tmp_path / "greedy.json"))
    assert not loaded(path)[0].cuts_words
    assert_matches_reference_tokenizer(path, ["well, well. yes!", ""])
