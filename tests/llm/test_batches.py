"""Tests for splitting texts into pieces and tokenizing them piecewise."""

import json
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    library,
    reference_token_ids,
)
from wardwave.llm.batches import BatchResultCache, split_at_whitespace, iter_text_slices
from wardwave.llm.vocabulary import (
    CachingEncoder,
    PreTokenizer,
    read_tokenizer_definition,
    resolve_tokenizer_path,
    is_word_local,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　'sAé́ΣİẞЖ漢7²!.<|🙂",
    "'ll",
    "  ",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
    | st.text(),
    min_size=1,
    max_size=5,
)


@cache
def encoder(name):
    return CachingEncoder(read_tokenizer_definition(resolve_tokenizer_path(name)))


@cache
def splitter(name):
    return PreTokenizer(
        library(name),
        json.loads(read_tokenizer_definition(resolve_tokenizer_path(name))),
    )


def encode_texts(text_encoder, texts):
    encoded_batches = text_encoder.documents(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})], 7
    )
    return [
        ids[start:stop].tolist()
        for _, ids, offsets in encoded_batches
        for start, stop in pairwise(offsets)
    ]


@given(edge_case_texts)
@settings(deadline=None)
def test_split_pieces_concatenate_to_original_texts(texts):
    pieces = split_at_whitespace(pa.array(["skipped", *texts])[1:], b".!")
    strings = pieces.distinct.take(pieces.codes).to_pylist()
    assert [
        "".join(strings[start:stop]) for start, stop in pairwise(pieces.bounds)
    ] == texts


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@given(texts=edge_case_texts)
@settings(deadline=None, max_examples=400)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    assert encode_texts(encoder(name), texts) == [
        [*reference_token_ids(name, text), 7] for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@given(
    piece=st.text(
        st.characters(max_codepoint=0x2FF, categories=["L", "Zs"]), max_size=6
    )
)
@settings(deadline=None, max_examples=400)
def test_plain_word_matches_library_pre_tokenizer(name, piece):
    for text in (piece, f" {piece}", " Straße"):
        word = splitter(name).plain_word(text)
        assert word is None or [word] == splitter(name).words(text)
    assert word is not None


def test_non_word_local_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer_definition(resolve_tokenizer_path(BYTE_BPE)))
    assert is_word_local(definition) and is_word_local(
        json.loads(read_tokenizer_definition(resolve_tokenizer_path(WORD_BPE)))
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert not is_word_local(definition)
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    texts = EDGE_CASE_TEXTS[1:11]
    assert encode_texts(CachingEncoder(json.dumps(definition)), texts) == [
        [*tokenizer.encode(text).ids, 7] for text in texts
    ]


def test_slices_preserve_text_boundaries_and_order():
    texts = ["a" * size for size in (0, 5, 300, 0, 40, 70, 1)]
    slices = [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(texts), 100)
    ]
    assert len(slices) > 2 and sum(slices, []) == texts


def test_result_cache_is_bounded_and_returns_correct_values():
    cache_misses = []
    result_cache = BatchResultCache(
        lambda keys: cache_misses.extend(keys) or [len(key) for key in keys],
        capacity=2,
        longest=3,
    )
    for keys in (["", "long one"], ["", "long one"], ["a", "bb"], ["", "a"]):
        assert result_cache(pa.array(keys)) == list(map(len, keys))
    assert cache_misses == ["", "long one", "long one", "a", "bb", "a"]
