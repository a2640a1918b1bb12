from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wardwave.llm import queries
from wardwave.llm.batches import lengths_to_offsets
from wardwave.llm.languages import fit_language_model, identify_languages, viterbi

# Synthetic test sentences.
ENGLISH = (
    "the weather was fine and the children were playing in the garden with their dog"
)
GERMAN = "das Wetter war schön und die Kinder spielten mit ihrem Hund im Garten hinter dem Haus"
RUSSIAN = "погода была хорошая и дети играли в саду со своей собакой"
JAPANESE = "天気が良かったので子供たちは庭で犬と遊んでいました"
EXAMPLES_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    valid_examples = [
        *[("en", ENGLISH)] * 50,
        ("de", GERMAN),
        ("ru", RUSSIAN),
        ("ja", JAPANESE),
    ]
    invalid_examples = [(None, GERMAN), ("xx", None), ("yy", "123 ...")]
    return fit_language_model(
        with_conflicting_columns(
            create_df(spark, valid_examples + invalid_examples, EXAMPLES_SCHEMA)
        )
    )


def predict_languages(spark, model, texts):
    return sorted(
        identify_languages(
            with_conflicting_columns(documents(spark, texts)), model
        ).collect()
    )


@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 6),
    st.integers(0, 10**6),
)
@settings(deadline=None, max_examples=200)
def test_viterbi_finds_optimal_path(lengths, penalty, seed):
    scores = (
        np.random.default_rng(seed)
        .integers(-6, 1, (3, sum(lengths)))
        .astype(np.float32)
    )
    labels = viterbi(scores, np.array(lengths), penalty)
    for start, stop in pairwise(lengths_to_offsets(lengths)):

        def score_path(path, start=start):
            n_switches = sum(a != b for a, b in pairwise(path))
            return (
                sum(
                    scores[label, position]
                    for position, label in enumerate(path, start)
                )
                - penalty * n_switches
            )

        assert score_path(labels[start:stop]) == max(
            map(score_path, product(range(3), repeat=stop - start))
        )


def test_mixed_language_text_is_labelled_per_span(spark, model):
    text = f"🙂 İ {ENGLISH}. ({GERMAN}),{RUSSIAN}{JAPANESE}\n{ENGLISH.upper()}!"
    (prediction,) = predict_languages(spark, model, [text])
    spans = [(span.lang, text[span.start : span.end]) for span in prediction.spans]
    expected_texts = [f"İ {ENGLISH}", GERMAN, RUSSIAN, JAPANESE, ENGLISH.upper()]
    assert spans == list(zip(["en", "de", "ru", "ja", "en"], expected_texts))
    assert prediction.lang == "en" and 0.4 < prediction.score < 0.6


def test_switch_penalty_suppresses_single_word_spans(spark, model):
    docs_df = documents(spark, [f"{ENGLISH} und {ENGLISH}"])
    assert [
        len(identify_languages(docs_df, model, penalty).first().spans)
        for penalty in (15, 1)
    ] == [1, 3]


def test_out_of_vocabulary_words_are_classified_by_script(spark, model):
    assert model.languages == ["de", "en", "ja", "ru"]
    cyrillic, kana, greek = predict_languages(spark, model, ["щъёж", "ヴァ", "γεια"])
    assert (cyrillic.lang, cyrillic.score, kana.lang) == ("ru", 1.0, "ja")
    assert greek.lang in model.languages and greek.score < 0.9


def test_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 🙂 ²", "́́"]
    for text, prediction in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        if any(character.isalpha() for character in text or ""):
            assert prediction.lang in model.languages and 0 < prediction.score <= 1
        else:
            assert prediction[1:] == ("und", 0.0, [])


def test_handles_null_ids_duplicate_ids_and_empty_tables(spark, model):
    docs_df = documents(spark, [RUSSIAN, GERMAN, GERMAN, None], ids=[None, 1, 1, 2])
    actual = collect_sorted_rows(identify_languages(docs_df, model), "doc_id", "lang")
    assert actual == [(None, "ru"), (1, "de"), (1, "de"), (2, "und")]
    assert predict_languages(spark, model, []) == []
    assert predict_languages(
        spark, fit_language_model(create_df(spark, [], EXAMPLES_SCHEMA)), [ENGLISH]
    ) == [(0, "und", 0.0, [])]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            create_df(spark, [("en", ENGLISH), ("de", GERMAN)], EXAMPLES_SCHEMA),
            max_languages=1,
        )


def test_accuracy_on_held_out_documents(spark, ward_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in table(ward_dir, "documents")}
    predictions = queries.document_languages(spark, ward_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert (
        0.28 < len(is_correct) / len(predictions) < 0.38 and np.mean(is_correct) >= 0.96
    )
