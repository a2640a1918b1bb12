"""Language identification with span-level labels for mixed-language text.

A word's script restricts its candidate languages to those that use that script. A naive Bayes model over hashed
character n-grams scores the word for each candidate, and Viterbi decoding finds the best label sequence for the whole
text, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from wardwave.functions.columns import ColumnOrName
from wardwave.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    split_at_whitespace,
    cache_per_worker,
    positions_within_items,
    iter_text_slices,
)
from wardwave.llm.scripts import N_SCRIPTS, WordTokenizer, Words
from wardwave.llm.tables import materialize
from wardwave.llm.text import text_or_empty

UNDETERMINED = "und"

_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
_N_COUNT_BLOCKS = 64
_COUNTS_SCHEMA = "lang string, block long, counts binary"
_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"

_MIN_SCRIPT_FRACTION = 0.05
_SMOOTHING = 0.01
_EXCLUDED_LOG_PROB = -1e4


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of the hashed features, and a mask of the scripts each language uses."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def fit_language_model(
    training_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row that has a ``lang`` label.

    Counts are pre-aggregated per partition and shuffled in feature blocks, so a dominant language does not become a
    hot key. The model takes half a megabyte per language. Raises ``ValueError`` above ``max_languages`` languages.

    Rows with a null language or no words are skipped. Rows are not deduplicated. With no training data, the model
    predicts ``und`` for every text. Other columns are ignored.
    """
    get_tokenizer = cache_per_worker(training_df.sparkSession, WordTokenizer)
    counts_df = materialize(
        training_df.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), text_or_empty().alias("text"))
        .mapInArrow(
            lambda batches: _count_features(batches, get_tokenizer()), _COUNTS_SCHEMA
        )
        .repartition("lang", "block")
        .mapInArrow(_merge_counts, _COUNTS_SCHEMA),
        "language-counts",
    )
    if counts_df.count() > max_languages * _N_COUNT_BLOCKS:
        raise ValueError(f"the examples have more than {max_languages} languages")
    blocks = counts_df.toArrow().sort_by(
        [("lang", "ascending"), ("block", "ascending")]
    )
    languages = blocks["lang"].unique().to_pylist()
    counts = np.frombuffer(b"".join(blocks["counts"].to_pylist())).reshape(
        len(languages), _N_FEATURES + N_SCRIPTS
    )
    feature_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts, [_N_FEATURES], axis=1)
    )
    # Smooth towards the cross-language average so unseen features stay neutral, even with imbalanced training data.
    background = (feature_freqs.sum(axis=0) + 1 / _N_FEATURES) / (len(languages) + 1)
    log_probabilities = np.log(
        (1 - _SMOOTHING) * feature_freqs + _SMOOTHING * background
    ).astype(np.float32)
    return LanguageModel(
        languages, log_probabilities, script_freqs >= _MIN_SCRIPT_FRACTION
    )


def predict_language(
    spark: SparkSession,
    text: ColumnOrName,
    model: LanguageModel,
    switch_penalty: float = 15.0,
) -> Column:
    """Return a struct column of ``lang``, ``score`` and ``spans``, predicted from the full text alone.

    ``spans`` are ``(start, end, lang)`` with end-exclusive code point offsets. ``lang`` is the language whose spans
    contain the most letters, with ties broken alphabetically. ``score``, from 0 to 1, is its fraction of the letters
    times its probability given those spans. ``switch_penalty`` is the log-likelihood cost of a language switch.

    A text that is null or has no letters yields ``und``, with score 0 and no spans. If no language is known to use a
    word's script, all languages are candidates for that word.
    """
    get_worker_state = cache_per_worker(
        spark,
        lambda *fields: (WordTokenizer(), LanguageModel(*fields)),
        *vars(model).values(),
    )
    slice_bytes = SLICE_BYTES * 8 // max(8, len(model.languages))

    @arrow_udf(_PREDICTION_SCHEMA)
    def language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_batch(chunk, *get_worker_state(), switch_penalty)
                for chunk in iter_text_slices(texts, slice_bytes)
            ]
        )

    return language(text_or_empty(text))


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Return ``doc_id, lang, score, spans`` for each row using ``predict_language``, in one scan without a shuffle.

    Rows are processed independently: null and duplicate ids are passed through, and empty input gives an empty
    result. Other columns, including any existing ``lang``, are ignored.
    """
    prediction = predict_language(documents.sparkSession, "text", model, switch_penalty)
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the labels that maximise each text's sum of ``scores[label, word]`` minus ``penalty`` per label switch.

    ``lengths`` gives the number of consecutive words in each text. Decoding is vectorised across texts: words are
    stored in time-major order, longest text first, so each step is one array operation over the unfinished texts.
    """
    word_steps = positions_within_items(lengths)
    step_offsets = lengths_to_offsets(np.bincount(word_steps))
    packed_idx = step_offsets[word_steps] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    path_scores = np.empty_like(scores)
    path_scores[:, packed_idx] = scores

    def get_step_slices(step: int) -> tuple[slice, slice]:
        prev_start, start, stop = step_offsets[step - 1 : step + 2].tolist()
        return slice(prev_start, prev_start + stop - start), slice(start, stop)

    for prev, curr in map(get_step_slices, range(1, len(step_offsets) - 1)):
        path_scores[:, curr] += np.maximum(
            path_scores[:, prev] - path_scores[:, prev].max(axis=0), -penalty
        )
    labels = path_scores.argmax(axis=0)
    keep_label = path_scores >= path_scores.max(axis=0) - penalty
    indices = np.arange(len(packed_idx))
    for prev, curr in map(get_step_slices, range(len(step_offsets) - 2, 0, -1)):
        np.copyto(
            labels[prev], labels[curr], where=keep_label[labels[curr], indices[prev]]
        )
    return labels[packed_idx]


def _hashes_to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FEATURE_BITS)).view(np.int64)


def _count_features(
    batches: Iterator[pa.RecordBatch], tokenizer: WordTokenizer
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-language counts in blocks: feature counts followed by character counts per script."""
    totals = defaultdict(lambda: np.zeros(_N_FEATURES + N_SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                segments = split_at_whitespace(texts)
                words = tokenizer.words(segments.distinct)
                if not len(words.whole):
                    continue
                word_counts = np.repeat(
                    np.bincount(segments.codes), np.diff(words.bounds)
                ).astype(float)
                feature_counts, script_counts = np.split(
                    totals[language.as_py()], [_N_FEATURES]
                )
                feature_counts += np.bincount(
                    _hashes_to_feature_indices(words.whole), word_counts, _N_FEATURES
                )
                for ngram_hashes in words.grams:
                    feature_counts += np.bincount(
                        _hashes_to_feature_indices(ngram_hashes),
                        np.repeat(word_counts, words.length),
                        _N_FEATURES,
                    )
                script_counts += np.bincount(
                    words.script, word_counts * words.length, N_SCRIPTS
                )
    for language, counts in totals.items():
        blocks = [part.tobytes() for part in np.array_split(counts, _N_COUNT_BLOCKS)]
        yield pa.record_batch(
            {
                "lang": [language] * len(blocks),
                "block": range(len(blocks)),
                "counts": blocks,
            }
        )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for row in (row for batch in batches for row in batch.to_pylist()):
        totals[row["lang"], row["block"]] += np.frombuffer(row["counts"])
    for (language, block), counts in totals.items():
        yield pa.record_batch(
            {"lang": [language], "block": [block], "counts": [counts.tobytes()]}
        )


def _score_words(words: Words, model: LanguageModel) -> np.ndarray:
    """Return each word's log-likelihood in each language, relative to its highest-scoring language."""
    ngram_features = _hashes_to_feature_indices(words.grams)
    word_features = _hashes_to_feature_indices(words.whole)
    word_starts = lengths_to_offsets(words.length)[:-1]
    # The n-grams at a given character overlap, so average them into a single observation.
    scores = [
        np.add.reduceat(log_probs[ngram_features].mean(axis=0), word_starts)
        + log_probs[word_features]
        for log_probs in model.log_probabilities
    ]
    is_candidate = (model.uses_script | ~model.uses_script.any(axis=0))[:, words.script]
    scores = np.where(is_candidate, scores, -np.inf)
    return np.maximum(scores - scores.max(axis=0), _EXCLUDED_LOG_PROB)


def _predict_batch(
    texts: pa.Array, tokenizer: WordTokenizer, model: LanguageModel, penalty: float
) -> pa.Array:
    languages = pa.array([*model.languages, UNDETERMINED])
    if not model.languages:
        empty = np.empty(0, np.int64)
        zeros = np.zeros(len(texts), np.int64)
        return _build_predictions(
            languages.take(zeros), zeros, zeros, empty, empty, languages.take(empty)
        )
    segments = split_at_whitespace(texts)
    words = tokenizer.words(segments.distinct)

    # Map each word occurrence, in order, to its segment and to its index among the words of the distinct segments.
    words_per_segment = np.diff(words.bounds)[segments.codes]
    segment_idx = np.repeat(np.arange(len(segments.codes)), words_per_segment)
    word_idx = words.bounds[segments.codes[segment_idx]] + positions_within_items(
        words_per_segment
    )
    has_letter = words.n_letters[word_idx] > 0
    segment_idx = segment_idx[has_letter]
    word_idx = word_idx[has_letter]
    words_per_text = np.diff(np.searchsorted(segment_idx, segments.bounds))
    text_idx = np.repeat(np.arange(len(texts)), words_per_text)

    scores = _score_words(words, model).take(word_idx, axis=1)
    labels = viterbi(scores, words_per_text, penalty)

    span_offsets = np.flatnonzero(
        np.diff(text_idx * len(languages) + labels, prepend=-1, append=-1)
    )
    first_word = span_offsets[:-1]
    last_word = span_offsets[1:] - 1
    span_text_idx = text_idx[first_word]
    span_labels = labels[first_word]
    dominant_labels, score = _dominant_languages(
        len(texts),
        span_text_idx,
        span_labels,
        np.add.reduceat(words.n_letters[word_idx], first_word),
        np.add.reduceat(scores, first_word, axis=1, dtype=float).T,
    )
    segment_offsets = lengths_to_offsets(
        pc.utf8_length(segments.distinct).to_numpy()[segments.codes]
    )
    text_start = segment_offsets[segments.bounds[span_text_idx]]
    start = (
        segment_offsets[segment_idx[first_word]]
        + words.start[word_idx[first_word]]
        - text_start
    )
    end = (
        segment_offsets[segment_idx[last_word]]
        + words.start[word_idx[last_word]]
        + words.length[word_idx[last_word]]
        - text_start
    )
    n_spans = np.bincount(span_text_idx, minlength=len(texts))
    return _build_predictions(
        languages.take(dominant_labels),
        score,
        n_spans,
        start,
        end,
        languages.take(span_labels),
    )


def _dominant_languages(
    n_texts: int,
    text_idx: np.ndarray,
    labels: np.ndarray,
    n_letters: np.ndarray,
    log_likelihoods: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate spans into each text's dominant language index and score. Texts with no spans get ``n_languages``."""
    n_languages = log_likelihoods.shape[1]
    letter_counts, text_log_likelihoods = np.zeros((2, n_texts, n_languages))
    np.add.at(letter_counts, (text_idx, labels), n_letters)
    dominant_labels = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    is_dominant = labels == dominant_labels[text_idx]
    np.add.at(text_log_likelihoods, text_idx[is_dominant], log_likelihoods[is_dominant])
    odds = np.exp(
        text_log_likelihoods - text_log_likelihoods.max(axis=1, keepdims=True)
    )
    probability = odds[np.arange(n_texts), dominant_labels] / odds.sum(axis=1)
    return np.where(
        total_letters > 0, dominant_labels, n_languages
    ), probability * letter_counts.max(axis=1) / np.maximum(total_letters, 1)


def _build_predictions(
    lang: pa.Array,
    score: np.ndarray,
    n_spans: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    span_lang: pa.Array,
) -> pa.Array:
    spans = pa.StructArray.from_arrays(
        [start, end, span_lang], ["start", "end", "lang"]
    )
    spans_by_text = pa.ListArray.from_arrays(
        lengths_to_offsets(n_spans).astype(np.int32), spans
    )
    return pa.StructArray.from_arrays(
        [lang, score.astype(float), spans_by_text], ["lang", "score", "spans"]
    )
