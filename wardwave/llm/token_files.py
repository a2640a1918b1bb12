"""Read and write token ids in a compressed byte-shuffled or bit-shuffled file format.

The high bits of token ids are mostly zero and the low bits have high entropy, so they compress better separately.
File layout (all numbers are little-endian):

1. Chunks of a fixed number of 32-bit ids. Each is transposed into 4 byte planes or 32 bit planes, least significant
   first, and each plane is stored as one zstandard frame with a checksum. All-zero planes take no space.
2. Chunk index: the 64-bit offset of every plane, followed by the end offset of the last plane.
3. Document table: one zstandard frame of ``(doc_id, has_id, n_tokens)`` entries, in the same order as the ids.
4. Trailer: the offsets of sections 2 and 3, the number of ids, ids per chunk, bits per plane, and the magic bytes.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, lit

from wardwave.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    cache_per_worker,
    batch_ranges_by_size,
)
from wardwave.llm.blobs import (
    open_file,
    read_manifest,
    repartition_by_size,
    write_files,
)
from wardwave.llm.text import text_or_empty
from wardwave.llm.vocabulary import ID_TYPE, CachingEncoder, read_tokenizer_definition

_MAGIC = b"WWPLANE1"
_TRAILER_FORMAT = "<QQQII8s"
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_IDS_PER_BATCH = 1 << 20
_RANGE_KEY_CHARACTERS = 32


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    file_ids: int = 1 << 26,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to the new directory ``path`` in ``doc_id`` order.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. Files roll over at a document boundary after reaching
    ``file_ids`` ids. Texts are range-partitioned by ``doc_id`` in a single shuffle and tokenized in the write tasks.
    Returns ``file, size, n_items``, where ``n_items`` is the number of token ids in the file.

    Null or empty text is written as just ``end_id``. Every row is written: null ids sort first, and rows with the
    same id are ordered by text. Empty input creates a directory with no token files. Other columns are ignored.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError("plane_bits must be 1 or 8, and chunk_ids positive")
    get_encoder = cache_per_worker(
        documents.sparkSession,
        CachingEncoder,
        read_tokenizer_definition(tokenizer_path),
    )
    texts_df = documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    # Add a short text prefix to the range key to split skewed ids, such as null, while preserving the sort order.
    partitioned_df = texts_df.repartitionByRange(
        "doc_id", left("text", lit(_RANGE_KEY_CHARACTERS))
    )
    return write_files(
        partitioned_df.sortWithinPartitions("doc_id", "text"),
        path,
        ".planes",
        lambda batches: get_encoder().documents(batches, end_id),
        partial(
            _write_token_file,
            plane_bits=plane_bits,
            chunk_ids=chunk_ids,
            file_ids=file_ids,
        ),
    )


def read_token_files(
    spark: SparkSession, path: str, bytes_per_task: int = 32 << 20
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each stored document.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit integers.
    """
    # This unpartitioned window only processes one row per file.
    preceding_window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest_df = read_manifest(spark, path).withColumn(
        "start", coalesce(F.sum("n_items").over(preceding_window), lit(0))
    )
    return repartition_by_size(manifest_df, bytes_per_task).mapInArrow(
        _read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for a token file. Reads only the chunks that overlap the requested range."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_offset = stream.seek(-struct.calcsize(_TRAILER_FORMAT), io.SEEK_END)
        (
            index_offset,
            table_offset,
            self.n_ids,
            self._chunk_ids,
            self._plane_bits,
            magic,
        ) = struct.unpack(_TRAILER_FORMAT, stream.read())
        if magic != _MAGIC:
            raise ValueError("not a token file, or one that is cut off")
        self._index = np.frombuffer(
            self._read(index_offset, table_offset), "<i8"
        ).tolist()
        self.documents = np.frombuffer(
            zstandard.decompress(self._read(table_offset, trailer_offset)),
            _INDEX_ENTRY_DTYPE,
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` in this file."""
        first_chunk, offset = divmod(start, self._chunk_ids)
        chunks = [
            self._chunk(chunk_idx)
            for chunk_idx in range(
                first_chunk, -(-min(stop, self.n_ids) // self._chunk_ids)
            )
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *chunks])[
            offset : offset + stop - start
        ]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        n_planes = 32 // self._plane_bits
        n_ids = min(self._chunk_ids, self.n_ids - chunk_idx * self._chunk_ids)
        ids = np.zeros(n_ids, ID_TYPE)
        for plane_idx, (start, stop) in enumerate(
            pairwise(self._index[chunk_idx * n_planes : (chunk_idx + 1) * n_planes + 1])
        ):
            if stop > start:
                plane = np.frombuffer(
                    zstandard.decompress(self._read(start, stop)), np.uint8
                )
                plane_values = (
                    plane
                    if self._plane_bits == 8
                    else np.unpackbits(plane, count=n_ids)
                )
                ids |= plane_values.astype(ID_TYPE) << (plane_idx * self._plane_bits)
        return ids

    def _read(self, start: int, stop: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(stop - start)


def _split_planes(ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    byte_planes = list(
        np.ascontiguousarray(ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T)
    )
    if plane_bits == 8:
        return byte_planes
    return [
        np.packbits(plane & (1 << bit)) for plane in byte_planes for bit in range(8)
    ]


def _write_token_file(
    stream: pa.NativeFile,
    runs: Iterator[tuple],
    plane_bits: int,
    chunk_ids: int,
    file_ids: int,
) -> int:
    compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
    plane_offsets = [0]
    doc_table = []
    buffered_ids = np.empty(0, ID_TYPE)
    n_ids = 0

    def write_chunks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), chunk_ids):
            for plane in _split_planes(ids[start : start + chunk_ids], plane_bits):
                plane_offsets.append(
                    plane_offsets[-1]
                    + (stream.write(compress(plane)) if plane.any() else 0)
                )

    for doc_ids, ids, doc_offsets in runs:
        columns = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_valid()),
            np.diff(doc_offsets),
        ]
        doc_table.append(np.rec.fromarrays(columns, dtype=_INDEX_ENTRY_DTYPE).tobytes())
        buffered_ids = np.concatenate([buffered_ids, ids])
        full_chunks, buffered_ids = np.split(
            buffered_ids, [len(buffered_ids) - len(buffered_ids) % chunk_ids]
        )
        write_chunks(full_chunks)
        n_ids += len(ids)
        if n_ids >= file_ids:
            break
    write_chunks(buffered_ids)
    table_offset = plane_offsets[-1] + stream.write(
        np.array(plane_offsets, "<i8").tobytes()
    )
    stream.write(compress(b"".join(doc_table)))
    stream.write(
        struct.pack(
            _TRAILER_FORMAT,
            plane_offsets[-1],
            table_offset,
            n_ids,
            chunk_ids,
            plane_bits,
            _MAGIC,
        )
    )
    return n_ids


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(manifest_row["file"]) as stream:
            token_file = TokenFile(stream)
            doc_offsets = lengths_to_offsets(token_file.documents["n_tokens"])
            for start, stop in batch_ranges_by_size(
                token_file.documents["n_tokens"], _IDS_PER_BATCH
            ):
                entries, offsets = (
                    token_file.documents[start:stop],
                    doc_offsets[start : stop + 1],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": manifest_row["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            token_file.ids(offsets[0], offsets[-1]),
                            offsets - offsets[0],
                        ),
                    }
                )
