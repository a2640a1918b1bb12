import json
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    reference_token_ids,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wardwave.llm import queries
from wardwave.llm.token_counts import count_merges, count_tokens
from wardwave.llm.vocabulary import read_tokenizer_definition, resolve_tokenizer_path

BPE_MERGES = [
    ("a", "a"),
    ("a", "b"),
    ("b", "a"),
    ("aa", "a"),
    ("ab", "ab"),
    ("b", "b"),
    ("aa", "ab"),
    ("a", "ba"),
]


@given(st.text("ab", min_size=1, max_size=30), st.permutations(BPE_MERGES))
@settings(deadline=None, max_examples=300)
def test_heap_merge_count_matches_naive_scan(word, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    symbols = list(word)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
    assert len(word) - count_merges(list(word), ranks) == len(symbols)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)),
        resolve_tokenizer_path(name),
    )
    token_counts = [len(reference_token_ids(name, text)) for text in EDGE_CASE_TEXTS]
    byte_counts = [len((text or "").encode()) for text in EDGE_CASE_TEXTS]
    assert collect_sorted_rows(counts_df) == [
        (i, byte_counts[i], n_tokens, n_tokens > 2048)
        for i, n_tokens in enumerate(token_counts)
    ]


def test_limit_is_inclusive_and_null_and_duplicate_ids_are_preserved(spark):
    docs_df = documents(
        spark, ["a " * 2048, "a " * 2049, "a", "a"], ids=[None, 1, 2, 2]
    )
    counts_df = count_tokens(docs_df, resolve_tokenizer_path(WORD_BPE))
    assert collect_sorted_rows(counts_df) == [
        (None, 4096, 2048, False),
        (1, 4098, 2049, True),
        (2, 1, 1, False),
        (2, 1, 1, False),
    ]


def test_empty_input(spark):
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(WORD_BPE)).collect()
        == []
    )


def test_rejects_tokenizer_with_ignore_merges(spark, tmp_path):
    definition = json.loads(read_tokenizer_definition(resolve_tokenizer_path(BYTE_BPE)))
    definition["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="ignore_merges"):
        count_tokens(documents(spark, []), str(tmp_path / "other.json"))


def test_corpus_counts_match_reference_tokenizer(spark, small_dir):
    expected = [
        (row["doc_id"], len(reference_token_ids(WORD_BPE, row["text"])))
        for row in table(small_dir, "documents")
    ]
    assert collect_sorted_rows(
        queries.token_counts(spark, small_dir), "doc_id", "n_tokens"
    ) == sorted(expected)
