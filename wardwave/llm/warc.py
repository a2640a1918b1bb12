"""WARC I/O: a writer that deduplicates payloads, and a reader that splits compressed files across tasks."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardwave.llm.blobs import (
    MANIFEST,
    open_file,
    read_manifest,
    repartition_by_size,
    write_files,
)
from wardwave.llm.tables import materialize
from wardwave.llm.warc_format import (
    GZIP_MAGIC,
    Member,
    decode_member,
    member_to_row,
    encode_record,
)
from wardwave.operators.lookups import join_lookup
from wardwave.sources.files import Folder

DAMAGED = "damaged"
_SUFFIX = ".warc.gz"
_SCAN_BYTES = 64 << 10
_BATCH_BYTES, _BATCH_RECORDS = 4 << 20, 4096
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "stated_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to_page": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    revisit_from: int = 100,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to the new folder ``path``; return ``file, size, n_items``.

    Payloads of at least ``revisit_from`` bytes are deduplicated: the smallest ``page_id`` gets the response record
    and the others get revisit records. The aggregation excludes payloads, and only duplicate digests are joined back.

    A null html becomes an empty payload, and a null or empty url becomes ``about:blank``; whitespace and other
    invalid URI characters are percent-encoded. Rows tied for the smallest id are all responses. A page with a null id
    is written without one and is never a revisit target. Empty input produces a folder with no archives. Other
    columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    page_ref = when(col("page_id").isNotNull(), struct("page_id", "url"))
    duplicate_digests = (
        hashed.where(col("size") >= revisit_from)
        .groupBy("digest")
        .agg(F.min(page_ref).alias("original"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
        .select(
            "digest",
            col("original.page_id").alias("first_id"),
            col("original.url").alias("first_url"),
        )
    )
    is_revisit = col("first_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("first_id")
    )
    original = struct(col("first_id").alias("page_id"), col("first_url").alias("url"))
    records = (
        join_lookup(
            hashed, materialize(duplicate_digests, "repeated-payloads"), ["digest"]
        )
        .withColumn("original", when(is_revisit, original))
        .drop("first_id", "first_url")
        .withColumn("payload", when(col("original").isNull(), col("payload")))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield from (
                    encode_record(page, date)
                    for page in batch.slice(start, 256).to_pylist()
                )

    def write_members(stream: pa.NativeFile, members: Iterator[bytes]) -> int:
        count = 0
        for member in members:
            stream.write(member)
            count += 1
            if stream.tell() >= file_bytes:
                break
        return count

    return write_files(records, path, _SUFFIX, encode_batches, write_members)


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read the archives under ``path`` as one row per record. Supports any WARC with per-record gzip compression.

    Files are split into ranges of ``split_bytes``. Each task scans its range for the gzip signature, accepts a
    candidate only if it decodes as a record, and reads every record that starts in the range, even past its end.

    A corrupt byte span produces one row of type ``damaged`` with its file and offset, and reading resumes after it.
    Known limitation: if a range starts inside a payload that is itself a compressed archive stored verbatim, the
    nested records are indistinguishable from top-level ones and are also returned.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    start_offsets = sequence(lit(0).cast("long"), col("size") - 1, lit(split_bytes))
    ranges = (
        _list_archives(spark, path)
        .where(col("size") > 0)
        .select("file", "size", explode(start_offsets).alias("start"))
        .withColumn("size", least(col("size") - col("start"), lit(split_bytes)))
    )
    return repartition_by_size(ranges, split_bytes).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id, url, html`` for each response and revisit from ``read_warc``, resolving revisit payloads.

    Only payloads referenced by a revisit are joined, regardless of reference count. The records are scanned three
    times, so materialize them first if the archives are on slow storage.

    A revisit whose response is missing has a null html. If several responses share a record id, revisits get the
    minimum payload. Other record types and columns are ignored, and empty input returns no rows.
    """
    responses = records.where(col("record_type") == "response").select(
        "page_id", "url", "record_id", col("payload").cast("string").alias("html")
    )
    revisits = records.where(col("record_type") == "revisit")
    revisits = materialize(
        revisits.select("page_id", "url", col("refers_to_record").alias("record_id")),
        "revisits",
    )
    revisited = join_lookup(
        responses, revisits.select("record_id").distinct(), ["record_id"], "left_semi"
    )
    payloads = materialize(
        revisited.groupBy("record_id").agg(F.min("html").alias("html")),
        "revisited-payloads",
    )
    return responses.unionByName(join_lookup(revisits, payloads, ["record_id"])).drop(
        "record_id"
    )


def records_in_range(
    stream: BinaryIO, start: int, stop: int
) -> Iterator[tuple[int, Member | None]]:
    """Yield ``(offset, member)`` for records starting in ``[start, stop)``, and ``(offset, None)`` for corrupt spans.

    A corrupt span is reported by the range that owns the preceding record, so it appears exactly once regardless of
    how the file is split.
    """
    offset, expect_record = start, start == 0
    while (
        expect_record
        or (offset := _find_next_signature(stream, offset, stop)) is not None
    ):
        member = decode_member(stream, offset)
        if member is None:
            stream.seek(offset)
            if expect_record and stream.read(1):
                yield offset, None
            offset, expect_record = offset + 1, False
        elif offset < stop:
            yield offset, member
            offset, expect_record = member.end, True
        else:
            return


def _find_next_signature(stream: BinaryIO, start: int, stop: int) -> int | None:
    for offset in range(start, stop, _SCAN_BYTES):
        stream.seek(offset)
        match_idx = stream.read(
            min(_SCAN_BYTES, stop - offset) + len(GZIP_MAGIC) - 1
        ).find(GZIP_MAGIC)
        if match_idx >= 0:
            return offset + match_idx
    return None


def _list_archives(spark: SparkSession, path: str) -> DataFrame:
    if Folder(spark, path).exists(MANIFEST):
        return read_manifest(spark, path)
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    return files.select(col("path").alias("file"), col("length").alias("size"))


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        with open_file(split["file"]) as stream:
            for offset, member in records_in_range(
                stream, split["start"], split["start"] + split["size"]
            ):
                columns = member_to_row(member) if member else {"record_type": DAMAGED}
                rows.append({"file": split["file"], "offset": offset, **columns})
                buffered_bytes += len(member.block) if member else 0
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
