import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, extract_words
from tests.support import collect_sorted_rows
from wardwave.llm import decontamination, simhash
from wardwave.llm.text import split_lowercase_words


@pytest.mark.parametrize(
    ("separators", "pattern"),
    [
        (simhash.SEPARATORS, r"[^\x20\x09-\x0D]+"),
        (decontamination.SEPARATORS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "all but letters and digits"],
)
def test_word_splitting_matches_reference_regex(spark, separators, pattern):
    characters = [*map(chr, range(0x180)), "\u2028", "\u212a", "\u3000", "\U00010400"]
    texts = [*EDGE_CASE_TEXTS, *(f"{c}Ab{c}{c}cD {c}" for c in characters)]
    words_df = documents(spark, texts).select(
        "doc_id", split_lowercase_words("text", separators).alias("words")
    )
    assert collect_sorted_rows(words_df) == [
        (doc_id, extract_words(text, pattern)) for doc_id, text in enumerate(texts)
    ]
