"""Load tokenizer files in the ``tokenizers`` library format and encode text to token ids."""

from __future__ import annotations

import json
import os
import re
import string
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardwave.llm.batches import (
    CACHED_WORDS,
    SLICE_BYTES,
    BatchResultCache,
    TextPieces,
    split_at_whitespace,
    flatten_bytes,
    release_memory,
    batch_ranges_by_size,
)

ID_TYPE = np.dtype("<u4")
MAX_FILE_BYTES = 64 << 20

# End of the Latin code point range. Sequences of these letters are unchanged by Unicode composition (NFC).
_END_OF_LATIN = 0x250

# Tokenizer pipeline steps that are known never to cross word boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_STEPS = (
    *_WORD_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file's JSON, checking that it is small enough to broadcast. Executors do not need the file."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_text(encoding="utf-8")


def is_word_local(config: dict) -> bool:
    """Return whether tokenizing each ``split_at_whitespace`` piece is guaranteed to match tokenizing the full text."""

    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in settings.items())
            for settings in known_steps
        )

    stages = [
        (config["normalizer"], "normalizers"),
        (config["pre_tokenizer"], "pretokenizers"),
    ]
    steps = [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]
    return (
        all(matches_any(step, _WORD_LOCAL_STEPS) for step in steps)
        and any(matches_any(step, _WORD_SPLITTERS) for step in steps)
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


class PreTokenizer:
    """Splits texts into pieces that can be tokenized independently, and pieces into words for the tokenizer model."""

    def __init__(self, tokenizer: Tokenizer, config: dict):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._word_by_word = is_word_local(config)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._marks = bytes(
            ord(char)
            for char in string.punctuation
            if not any(char in token for token in added_tokens)
        )
        self._spelling = {}
        self._is_plain = re.compile("(?!)").fullmatch
        if self._word_by_word and not any(map(str.isalpha, added_tokens)):
            letters = [
                c
                for c in map(chr, range(_END_OF_LATIN))
                if c.isalpha() and len(self.words(c)) == 1
            ]
            self._spelling = {ord(letter): self.words(letter)[0] for letter in letters}
            self._spelling[ord(" ")] = self.words(" a")[0].removesuffix("a")
            self._is_plain = re.compile(f" ?[{''.join(letters)}]+").fullmatch

    def pieces(self, texts: pa.Array) -> TextPieces:
        """Split texts into words and trailing punctuation if the tokenizer is word-local; otherwise keep them whole."""
        if self._word_by_word:
            return split_at_whitespace(texts, self._marks)
        return TextPieces(texts, np.arange(len(texts)), np.arange(len(texts) + 1))

    def plain_word(self, piece: str) -> str | None:
        """Pre-tokenize a single Latin word by character lookup, matching the library. Return None for other pieces."""
        return piece.translate(self._spelling) if self._is_plain(piece) else None

    def words(self, piece: str) -> list[str]:
        """Normalize a piece and split it into words. The piece must not contain special tokens."""
        normalized = (
            piece if self._normalizer is None else self._normalizer.normalize_str(piece)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]


class CachingEncoder:
    """Encodes text with a per-word cache, producing the same ids as encoding the full text with ``tokenizers``."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        # Spark allocates one core per task, so the tokenizer must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splitter = PreTokenizer(self._tokenizer, json.loads(definition))
        self._ids_of = BatchResultCache(self._ask_library, cached_words)

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield doc ids, token ids and offsets per slice of ``(doc_id, text)`` rows, with ``end_id`` after each text."""
        for batch in batches:
            for start, stop in batch_ranges_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                pieces = self._splitter.pieces(batch["text"][start:stop])
                packed_ids = pa.array(self._ids_of(pieces.distinct), pa.large_binary())
                data, byte_offsets = flatten_bytes(packed_ids.take(pieces.codes))
                doc_offsets = byte_offsets[pieces.bounds] // ID_TYPE.itemsize
                ids = np.insert(data.view(ID_TYPE), doc_offsets[1:], end_id)
                yield batch["doc_id"][start:stop], ids, doc_offsets + np.arange(
                    len(doc_offsets)
                )
            release_memory()

    def _ask_library(self, pieces: list[str]) -> Iterator[bytes]:
        plain_word = self._splitter.plain_word
        tokenize = self._tokenizer.model.tokenize
        for piece in pieces:
            if word := plain_word(piece):
                ids = [token.id for token in tokenize(word)]
            else:
                ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
            yield struct.pack(f"<{len(ids)}I", *ids)
