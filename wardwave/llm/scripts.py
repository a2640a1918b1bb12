"""Unicode script ranges and script-aware word tokenization."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardwave.llm.batches import to_code_points, segmented_sum

# Inclusive code point ranges of each script's Unicode blocks. Letters outside these ranges map to _OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
_NO_SCRIPT, _OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2

# Unicode has no letters, digits or punctuation beyond its first four planes.
_N_CODE_POINTS = 0x40000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def unicode_categories() -> np.ndarray:
    """Return a lookup table of general categories by code point. Use ``take(..., mode="clip")`` beyond its range."""
    return np.fromiter(
        (unicodedata.category(chr(code_point)) for code_point in range(_N_CODE_POINTS)),
        "U2",
    )


@dataclass(frozen=True)
class Words:
    """Words tokenized from a batch of strings. The words of string ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    start: np.ndarray
    """Code point offset of each word within its string."""
    length: np.ndarray
    n_letters: np.ndarray
    script: np.ndarray
    grams: np.ndarray
    """Hashes of the 1- to 4-grams at each character of each word, one row per order. Includes word boundaries."""
    whole: np.ndarray
    """A hash of each word."""


class WordTokenizer:
    """Splits strings into lower-case words: runs of letters and combining marks in a single script."""

    def __init__(self):
        major_categories = unicode_categories().astype("U1")
        self._is_letter = major_categories == "L"
        self._script = np.full(_N_CODE_POINTS, _OTHER_SCRIPT, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
            for first, last in ranges:
                self._script[first : last + 1] = script_id
        self._script[~self._is_letter & (major_categories != "M")] = _NO_SCRIPT

    def words(self, strings: pa.Array) -> Words:
        """Tokenize an array of strings into words. The array must not contain nulls."""
        code_points, string_offsets = to_code_points(pc.utf8_lower(strings))
        script_ids = self._script.take(code_points, mode="clip")
        is_boundary = np.diff(script_ids, prepend=_NO_SCRIPT, append=_NO_SCRIPT) != 0
        is_boundary[string_offsets] = True
        word_char_idx = np.flatnonzero(script_ids)
        is_first = is_boundary[word_char_idx]
        is_last = is_boundary[word_char_idx + 1]
        first_char_idx = np.flatnonzero(is_first)

        chars = code_points[word_char_idx].astype(np.uint64)
        prev_chars = np.roll(chars, 1) * ~is_first
        next_chars = np.roll(chars, -1) * ~is_last
        ngram_hashes = np.empty((4, len(chars)), np.uint64)
        running_hash = np.uint64(1)
        for order, context_chars in enumerate(
            (chars, prev_chars, next_chars, np.roll(prev_chars, 1) * ~is_first)
        ):
            ngram_hashes[order] = running_hash = (
                running_hash + context_chars
            ) * _HASH_MULTIPLIER

        word_starts = word_char_idx[first_char_idx]
        word_offsets = np.append(first_char_idx, len(chars))
        bounds = np.searchsorted(word_starts, string_offsets)
        return Words(
            bounds=bounds,
            start=word_starts - np.repeat(string_offsets[:-1], np.diff(bounds)),
            length=np.diff(word_offsets),
            n_letters=segmented_sum(
                self._is_letter[code_points[word_char_idx]], word_offsets
            ),
            script=script_ids[word_starts],
            grams=ngram_hashes,
            whole=np.add.reduceat(running_hash ^ (running_hash >> 29), first_char_idx)
            * _HASH_MULTIPLIER,
        )
