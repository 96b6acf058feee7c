"""Tests that cached fragment tokenization produces the same token IDs as tokenizing the full text."""

from itertools import pairwise
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from entrymart.llm.tokenization import RememberingTokenizer, tokenizer_file

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0 \u3000.,!\"'#)-<|aAsİΣé\u03011語😀\x00",
    "'ll",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=20),
    max_size=6,
)


def _assert_same_ids(caching_tokenizer, tokenizer, texts):
    ids, offsets = caching_tokenizer.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_match_tokenizer_across_cache_evictions(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    caching_tokenizer = RememberingTokenizer(tokenizer, remembered_bytes=4000)
    assert caching_tokenizer.by_fragments

    @settings(max_examples=1500, deadline=None, database=None, derandomize=True)
    @given(TEXTS)
    def check_ids(texts):
        _assert_same_ids(caching_tokenizer, tokenizer, texts)

    check_ids()


def test_unsupported_pre_tokenizer_falls_back_to_full_text():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    caching_tokenizer = RememberingTokenizer(tokenizer)
    assert not caching_tokenizer.by_fragments
    _assert_same_ids(caching_tokenizer, tokenizer, ["One, two.\nThree", ""])


def test_plain_words_are_tokenized_directly_by_model():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer_spy = Mock(
        wraps=tokenizer, normalizer=None, pre_tokenizer=tokenizer.pre_tokenizer
    )
    caching_tokenizer = RememberingTokenizer(tokenizer_spy)
    texts = ["Some wörds, слова and 42 more wörds"]
    tokenizer_spy.reset_mock()
    for _ in range(2):
        _assert_same_ids(caching_tokenizer, tokenizer, texts)
    assert [
        text
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for text in call.args[0]
    ] == [" 42"]
    assert tokenizer_spy.model.tokenize.call_count == 5


def test_ids_match_tokenizer_across_unicode_characters():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10100)])
    _assert_same_ids(
        RememberingTokenizer(tokenizer),
        tokenizer,
        [f" a{ch}s{ch}" for ch in characters],
    )


@pytest.mark.parametrize(
    ("added", "normalizer"),
    [(["nbel"], None), ([" unb"], None), ([], normalizers.Lowercase())],
)
def test_added_tokens_and_normalizers_apply_within_words(added, normalizer):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizer
    tokenizer.add_tokens(added)
    _assert_same_ids(RememberingTokenizer(tokenizer), tokenizer, ["Quite unbelievable"])


def test_words_with_same_prefix_and_suffix_do_not_collide_in_cache():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    caching_tokenizer = RememberingTokenizer(tokenizer)
    for middles in ("a", "ab", "cab", "abcd", "dcba"):
        _assert_same_ids(
            caching_tokenizer,
            tokenizer,
            [f"beginning{middle}conclusion" for middle in middles],
        )
