"""Language-independent text style features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from wardwave.functions.columns import ColumnOrName
from wardwave.llm.batches import (
    to_code_points,
    split_at_whitespace,
    cache_per_worker,
    positions_within_items,
    segmented_sum,
    iter_text_slices,
)
from wardwave.llm.scripts import unicode_categories
from wardwave.llm.text import text_or_empty

_SYMBOL, _SMALL, _CAPITAL, _DIGIT, _BLANK, _LINE_FEED, _STOP, _PAUSE, _EXCLAMATION = (
    range(9)
)
_N_CLASSES = 9
_CLASS_OF_CATEGORIES = {
    _SMALL: "Ll Lm Lo Mn Mc",
    _CAPITAL: "Lu Lt",
    _DIGIT: "Nd Nl No",
    _BLANK: "Zs Zl Zp",
}
_CLASS_OF_CHARACTERS = {
    _BLANK: "\t\r",
    _LINE_FEED: "\n",
    _STOP: ".。।",
    _PAUSE: ",;:，、",
    _EXCLAMATION: "!?！？",
}

N_STYLE_FEATURES = 2 + 2 * (_N_CLASSES + 9)


def extract_style_features(spark: SparkSession, text: ColumnOrName) -> Column:
    """Return an array of ``N_STYLE_FEATURES`` features computed over the full text. Null is treated as empty.

    The features are log word count and log mean word length; the ratio of characters in each class; the ratios of
    words that are short, long, all caps, have no letters or contain symbols; and repetition ratios for words,
    neighbouring words and trigrams. The square root of each ratio is also included, so that a linear model can
    weight low and high ratios differently.
    """
    get_char_classes = cache_per_worker(spark, _character_classes)

    @arrow_udf("array<float>")
    def style_features_udf(texts: pa.Array) -> pa.Array:
        features = np.vstack(
            [
                _compute_features(text_slice, get_char_classes())
                for text_slice in iter_text_slices(texts)
            ]
        ).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(
            features.ravel(), N_STYLE_FEATURES
        ).cast(pa.list_(pa.float32()))

    return style_features_udf(text_or_empty(text))


def _character_classes() -> np.ndarray:
    categories = unicode_categories()
    char_classes = np.full(len(categories), _SYMBOL, np.uint8)
    for class_id, category_names in _CLASS_OF_CATEGORIES.items():
        char_classes[np.isin(categories, category_names.split())] = class_id
    for class_id, characters in _CLASS_OF_CHARACTERS.items():
        char_classes[list(map(ord, characters))] = class_id
    return char_classes


def _compute_features(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    words = split_at_whitespace(texts)
    code_points, offsets = to_code_points(words.distinct)
    word_indices = np.repeat(np.arange(len(words.distinct)), np.diff(offsets))
    bin_indices = word_indices * _N_CLASSES + char_classes.take(
        code_points, mode="clip"
    )
    class_counts = (
        np.bincount(bin_indices, minlength=len(words.distinct) * _N_CLASSES)
        .reshape(-1, _N_CLASSES)
        .T.copy()
    )
    n_letters = class_counts[_SMALL] + class_counts[_CAPITAL]
    word_flags = (
        (n_letters > 0) & (n_letters <= 3),
        n_letters > 15,
        (class_counts[_CAPITAL] > 1) & (class_counts[_SMALL] == 0),
        n_letters == 0,
        class_counts[_SYMBOL] > 0,
    )

    def sum_per_text(distinct_word_values: np.ndarray) -> np.ndarray:
        return segmented_sum(distinct_word_values.take(words.codes), words.bounds)

    char_counts = np.stack([sum_per_text(counts) for counts in class_counts])
    n_characters = np.maximum(char_counts.sum(axis=0), 1)
    n_words = np.maximum(np.diff(words.bounds), 1)
    word_counts = np.stack(
        [
            *map(sum_per_text, word_flags),
            *_count_repetitions(words.codes.astype(np.int64), words.bounds),
        ]
    )
    ratios = np.vstack([char_counts / n_characters, word_counts / n_words])
    return np.vstack(
        [np.log(n_words), np.log(n_characters / n_words), ratios, np.sqrt(ratios)]
    ).T


def _count_repetitions(codes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Count word repeats at lag 1, word repeats at lag 2, duplicate words and duplicate trigrams in each text."""
    lengths = np.diff(offsets)
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    positions = positions_within_items(lengths)
    lag1, lag2 = np.roll(codes, 1), np.roll(codes, 2)
    base = int(codes.max(initial=0)) + 1

    def count_duplicates(keys: np.ndarray, mask: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort((keys * len(lengths) + text_indices)[mask])
        return np.bincount(
            sorted_keys[1:][np.diff(sorted_keys) == 0] % len(lengths),
            minlength=len(lengths),
        )

    trigrams = ((lag2 * base + lag1) * base + codes) % (
        np.iinfo(np.int64).max // len(lengths)
    )
    return [
        segmented_sum((codes == lag1) & (positions >= 1), offsets),
        segmented_sum((codes == lag2) & (positions >= 2), offsets),
        count_duplicates(codes, positions >= 0),
        count_duplicates(trigrams, positions >= 2),
    ]
