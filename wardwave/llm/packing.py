"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split only if it exceeds the
context window, and pieces are assigned, longest first, to the open sequence with the smallest sufficient capacity.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    raise_error,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardwave.llm.batches import (
    CACHED_WORDS,
    to_binary_array,
    lengths_to_offsets,
    cache_per_worker,
    positions_within_items,
)
from wardwave.llm.text import text_or_empty
from wardwave.llm.vocabulary import ID_TYPE, CachingEncoder, read_tokenizer_definition

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SEQUENCES_PER_SHARD = 1 << 32
# A shard is a few megabytes. Above this task count, each task handles several shards to avoid millions of tasks.
_PLENTY_OF_TASKS, _SHARDS_PER_TASK = 8192, 32


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    shard_documents: int = 4096,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Tokenize and pack documents, returning ``doc_id, start, length, doc_tokens, ids, sequence_id, offset`` per piece.

    Each document is encoded as its token ids followed by ``end_id``, then split into full windows and a remainder.
    ``ids`` stores a piece as little-endian 32-bit integers, and ``start`` is its token offset in the document. A
    sequence's pieces are contiguous from ``offset`` 0 and total at most ``window`` tokens. Sequence ids are unique but
    not consecutive.

    Pieces are hashed into one shard per ``shard_documents`` documents, and each shard is packed independently. This
    keeps the single shuffle balanced despite skewed sources or duplicates, and makes the result independent of the
    input partitioning. Each Python worker caches the token ids of ``cached_words`` words, which trades memory for speed
    without affecting the result.

    A null or empty text encodes to just ``end_id``. Pieces of equal length are ordered by ``doc_id`` and ``start``.
    Rows with null or duplicate ids are packed too. Empty input gives an empty result. Other columns are ignored.
    """
    if window < 1 or shard_documents < 1:
        raise ValueError("window and shard_documents must be positive")
    get_encoder = cache_per_worker(
        documents.sparkSession,
        CachingEncoder,
        read_tokenizer_definition(tokenizer_path),
        cached_words,
    )
    shards = max(1, math.ceil(documents.count() / shard_documents))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in get_encoder().documents(batches, end_id):
            yield _split_into_windows(doc_ids, ids, np.diff(offsets), window)

    return (
        documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .mapInArrow(tokenize_and_split, _PIECES_SCHEMA)
        .withColumn("shard", pmod(xxhash64("doc_id", "start", "ids"), lit(shards)))
        .repartitionById(get_task_count(shards), col("shard").cast("int"))
        .sortWithinPartitions(
            "shard", desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .mapInArrow(
            lambda batches: _pack_pieces(batches, window),
            f"{_PIECES_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into training sequences: ``sequence_id, n_tokens, ids, pieces``.

    ``ids`` holds ``n_tokens`` token ids, right-padded with ``pad_id`` to ``window``. A sequence whose length is a power
    of two is not padded, since it already batches well. ``pieces`` lists ``(offset, doc_id, start, length)`` in order,
    for masking attention between documents. Each group in the aggregation has at most ``window`` rows.

    Empty input gives an empty result, and a sequence longer than ``window`` raises an error. Other columns are ignored.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    padded_length = (
        when(
            col("n_tokens") > window,
            raise_error(f"a sequence is longer than the window of {window}"),
        )
        .when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(window)
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids,
        (padded_length * ID_TYPE.itemsize).cast("int"),
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    piece_metadata = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        piece_metadata.alias("pieces"),
    )


def get_task_count(shards: int) -> int:
    """Return the number of packing tasks. Shards are assigned round-robin, and the count does not affect the result."""
    return max(min(shards, _PLENTY_OF_TASKS), math.ceil(shards / _SHARDS_PER_TASK))


class OpenSequences:
    """Partially filled sequences indexed by remaining capacity, with a max segment tree for best-fit lookup."""

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_capacity: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit sequence, or a new one if none fits. Return the sequence index and offset."""
        if self._largest[1] >= length:
            capacity = self._tightest(length)
            sequence_idx = self._with_capacity[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            sequence_idx = self._opened
            self._opened += 1
        if capacity > length:
            self._with_capacity[capacity - length].append(sequence_idx)
            self._refresh(capacity - length)
        return sequence_idx, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._with_capacity[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _split_into_windows(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, window: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_tokens // window)
    doc_idx = np.repeat(np.arange(len(doc_ids)), n_pieces)
    start = positions_within_items(n_pieces) * window
    length = np.minimum(doc_tokens[doc_idx] - start, window)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": to_binary_array(ids, lengths_to_offsets(length)),
        }
    )


def _pack_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Pack pieces that are already sorted by shard and descending length. Only open sequences are kept in memory."""
    current_shard, open_sequences = None, None
    for batch in batches:
        assignments = np.empty((2, batch.num_rows), np.int64)
        for row_idx, (shard, length) in enumerate(
            zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
        ):
            if shard != current_shard:
                current_shard = shard
                open_sequences = OpenSequences(window)
            sequence_idx, offset = open_sequences.place(length)
            assignments[:, row_idx] = (
                shard * _SEQUENCES_PER_SHARD + sequence_idx,
                offset,
            )
        packed_batch = batch.drop_columns("shard").append_column(
            "sequence_id", pa.array(assignments[0])
        )
        yield packed_batch.append_column("offset", pa.array(assignments[1]))
