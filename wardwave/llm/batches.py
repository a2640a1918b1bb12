"""Array helpers for tasks that process text in Arrow batches.

Words repeat, so a task splits its texts into pieces, processes each distinct piece once and maps the results back
with vectorized operations. Ragged arrays are stored as flat values plus *offsets*: item ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
CACHED_WORDS = 1_000_000

# A task holds several off-heap copies of each Arrow batch, and Spark's default allows batches of up to 64 MB.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def cache_per_worker[Built](
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that computes ``factory(*args)`` once per Python worker and caches it across tasks.

    The arguments are broadcast, so the caller must limit their size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
            release_memory()
        return state["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_items(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each flattened value within its item."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values of each item. Empty items sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def batch_ranges_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Group items into consecutive index ranges, each no larger than ``target_size`` plus its first item."""
    split_indices = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return list(pairwise([0, *split_indices.tolist(), len(sizes)]))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``target_bytes`` to limit task memory usage. Individual texts are never split."""
    for start, stop in batch_ranges_by_size(
        pc.binary_length(texts).to_numpy(), target_bytes
    ):
        yield texts[start:stop]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one item's ``values``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and their offsets for a string array without nulls."""
    joined = flatten_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


@dataclass(frozen=True)
class TextPieces:
    """Dictionary-encoded pieces: text ``i`` is the concatenation of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_at_whitespace(texts: pa.Array, delimiters: bytes = b"") -> TextPieces:
    """Split texts before each space or line feed that follows a character known not to be whitespace.

    Also split before any of the ASCII ``delimiters`` that follows an ASCII letter (A-Z or a-z).
    """
    data, offsets = flatten_bytes(texts)
    space_indices = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (
        data[np.maximum(space_indices - lag, 0)] for lag in (1, 2, 3)
    )
    # In UTF-8, all non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    follows_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[follows_non_space]] = is_boundary[offsets] = True
    if delimiters:
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        word_ends = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_boundary[1:-1]) + 1
        )
        is_boundary[word_ends[np.isin(data[word_ends], list(delimiters))]] = True
    piece_offsets = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, piece_offsets).view(pa.string()).dictionary_encode()
    return TextPieces(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(piece_offsets, offsets),
    )


class BatchResultCache:
    """Cache the results of a batch function for up to roughly ``capacity`` short strings.

    Eviction keeps the oldest ``capacity // 2`` entries, since frequent words tend to be seen first.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        capacity: int = CACHED_WORDS,
        longest: int = 48,
    ):
        self._compute = compute
        self._capacity = capacity
        self._longest = longest
        self._known: dict = {}

    def __call__(self, strings: pa.Array) -> list:
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        keys = strings.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, keys))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, self._compute([keys[i] for i in miss_indices])
        ):
            results[i] = result
            if len(keys[i]) <= self._longest:
                self._known[keys[i]] = result
        return results
