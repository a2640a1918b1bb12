"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without generating token ids."""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length
from tokenizers import Tokenizer

from wardwave.llm.batches import (
    BatchResultCache,
    cache_per_worker,
    segmented_sum,
    iter_text_slices,
)
from wardwave.llm.text import text_or_empty
from wardwave.llm.vocabulary import PreTokenizer, read_tokenizer_definition

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 2048
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for each row, in a single scan with no shuffle.

    Counts match encoding the full text with the ``tokenizers`` library and the byte-level BPE file at
    ``tokenizer_path``, without adding BOS or EOS tokens. A special token that appears in the text counts as one token.

    Null text is treated as empty, with 0 bytes and 0 tokens. Rows are processed independently: null and duplicate ids
    are passed through, and empty input returns an empty result. Other columns are ignored.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    _require_plain_bpe(json.loads(definition))
    get_counter = cache_per_worker(documents.sparkSession, _TokenCounter, definition)

    @arrow_udf("long")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    get_counter().count(text_slice)
                    for text_slice in iter_text_slices(texts)
                ]
            )
        )

    counts_df = documents.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        token_count_udf(text_or_empty()).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count BPE merges, applying the lowest-ranked adjacent pair first (leftmost on ties). O(n log n) for n symbols."""
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    # The empty string is a sentinel that never merges. It marks removed nodes and, as the last node, both list ends.
    nodes = [*symbols, ""]
    prev_idx = list(range(-1, len(symbols)))
    next_idx = list(range(1, len(nodes) + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if ranks.get((nodes[left], nodes[right])) != rank:
            continue
        nodes[left], nodes[right] = nodes[left] + nodes[right], ""
        next_idx[left] = next_idx[right]
        prev_idx[next_idx[left]] = left
        n_merges += 1
        for first, second in ((prev_idx[left], left), (left, next_idx[left])):
            if (rank := ranks.get((nodes[first], nodes[second]))) is not None:
                heappush(heap, (rank, first))
    return n_merges


class _TokenCounter:
    """Normalizes and pre-tokenizes text according to the tokenizer definition, then counts BPE tokens per word."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._splitter = PreTokenizer(Tokenizer.from_str(definition), config)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._counts_of = BatchResultCache(
            lambda pieces: [self._count_piece(piece) for piece in pieces]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces = self._splitter.pieces(texts)
        counts = np.array(self._counts_of(pieces.distinct), np.int64)
        return segmented_sum(counts[pieces.codes], pieces.bounds)

    def _count_piece(self, piece: str) -> int:
        if word := self._splitter.plain_word(piece):
            return self._count_word(word)
        parts = self._special.split(piece)
        return (
            len(parts)
            - 1
            + sum(
                self._count_word(word)
                for part in parts
                for word in self._splitter.words(part)
            )
        )

    def _count_word(self, word: str) -> int:
        return len(word) - count_merges(
            [*word[:-1], word[-1] + self._word_end], self._ranks
        )


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("counting by merges needs a byte-level BPE tokenizer")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"counting by merges does not support {', '.join(unsupported)}"
        )
