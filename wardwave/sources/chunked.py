"""Parquet tables partitioned by time into chunks that can be read, compacted and dropped independently.

All rows are stored in ``chunk_start=<epoch seconds>/*.parquet``, so any Parquet reader sees the same table.
Files are written to a staging directory and then moved into place, which isolates concurrent and failed writes.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardwave import schemas
from wardwave.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    timestamp_literal,
    micros,
    time_bucket_index,
    to_micros,
)
from wardwave.operators.ordering import ROWS_PER_SORT, first_per_key
from wardwave.session import batched_listing, settings, small_splits, unless_set
from wardwave.sources.files import Folder, OwnedEntries, map_concurrently
from wardwave.sources.parquet import create_empty_df, write_parquet

CHUNK_WIDTH_FILE = "_chunk_seconds"

_CHUNK = "chunk_start="
_STAGING = "_staging"
_VERIFIED = "_verified"
_FINISHED = "_finished"
_KEY_BUCKETS = 8
_MAX_RANGES = 16
# Minimum number of rows per task and chunk that justifies a separate output file.
_MIN_ROWS_PER_FILE = 10_000
# Concurrent writers let a task keep one file open per chunk, which avoids sorting its rows by chunk.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class VerificationError(RuntimeError):
    """Raised when written data fails read-back verification. The table is left unchanged."""


class ChunkedTable:
    """A time-partitioned Parquet table. One process at a time may append or run maintenance; any number may read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = schemas.PATIENT_TIME_KEY,
        time: str = "time",
        chunk: timedelta = MINUTE,
    ):
        """``chunk`` sets the chunk width for a new table; an existing table keeps its original width."""
        if chunk < SECOND or chunk % SECOND:
            raise ValueError(f"chunks must last a whole number of seconds, not {chunk}")
        if time not in keys:
            raise ValueError(
                f"the key must include {time!r}, so that equal keys share a chunk"
            )
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.time = time
        self.folder = Folder(spark, path)
        self._fields = StructType.fromDDL(schema).fields
        self._own = OwnedEntries(self.folder)
        self._seconds = self.folder.read_note(CHUNK_WIDTH_FILE) or chunk // SECOND

    @property
    def chunk(self) -> timedelta:
        """The width of a chunk."""
        return self._seconds * SECOND

    def chunk_of(self, time: str | Column) -> Column:
        """Return the start of the chunk containing ``time``, in epoch seconds."""
        return time_bucket_index(time, self.chunk) * self._seconds

    def end_of(self, chunk: int) -> int:
        """Return the exclusive end of a chunk, in epoch microseconds."""
        return (chunk + self._seconds) * micros(SECOND)

    def chunks(self) -> list[int]:
        """Return the sorted start times of all chunks, using a single listing of the table directory."""
        return self._chunks_in("")

    def files(self, chunk: int) -> list[str]:
        """List a chunk's data files, relative to the table directory."""
        return self._files_in(f"{_CHUNK}{chunk}")

    def changed_at(self, chunk: int) -> int:
        """Return the chunk directory's modification time, which changes when a file is added or removed."""
        return self.folder.changed_at(f"{_CHUNK}{chunk}")

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows currently stored in ``[start, end)``. Other chunks are pruned before file listing."""
        if start is None and end is None:
            return self.read_files([""] if self.chunks() else [])
        start_us = to_micros(start) if start else -math.inf
        end_us = to_micros(end) if end else math.inf
        df = self.read_chunks(
            c
            for c in self.chunks()
            if self.end_of(c) > start_us and c * micros(SECOND) < end_us
        )
        if start:
            df = df.filter(col(self.time) >= timestamp_literal(start))
        return df.filter(col(self.time) < timestamp_literal(end)) if end else df

    def read_chunks(self, chunks: Iterable[int]) -> DataFrame:
        """Read the given chunks, skipping any that do not exist."""
        return self.read_files(
            filter(self.folder.exists, (f"{_CHUNK}{chunk}" for chunk in chunks))
        )

    def read_files(self, names: Iterable[str]) -> DataFrame:
        """Read the given files or subdirectories, relative to the table directory."""
        if paths := [self.folder / name for name in names]:
            with batched_listing(self.spark):
                return (
                    self.spark.read.schema(self.schema)
                    .option("recursiveFileLookup", True)
                    .parquet(*paths)
                )
        return create_empty_df(self.spark, self.schema)

    def read_newest(self, lookback: timedelta) -> DataFrame:
        """Read enough of the most recent chunks to cover all rows within ``lookback`` of the latest row."""
        chunks = self.chunks()
        latest_chunk = next(filter(self.files, reversed(chunks)), math.inf)
        return self.read_chunks(
            c
            for c in chunks
            if self.end_of(c) > latest_chunk * micros(SECOND) - micros(lookback)
        )

    def stored_schema(self) -> StructType | None:
        """Return the Parquet schema of the latest non-empty chunk, or None if the table is empty."""
        files = next(filter(None, map(self.files, reversed(self.chunks()))), None)
        return files and self.spark.read.parquet(self.folder / files[0]).schema

    def append(self, df: DataFrame, files_by: Column | None = None) -> None:
        """Append all rows of ``df``. If ``files_by`` is given, write each of its values to separate files."""
        self._publish(self._stage(self._gathered(df, files_by)))

    def append_stored(self, df: DataFrame) -> None:
        """Append all rows, shuffling only sparse chunks. ``df`` is scanned up to three times, so it should be cheap."""
        self._fix_width()
        partition_counts_df = df.groupBy(
            self.chunk_of(self.time).alias("chunk"), spark_partition_id()
        ).count()
        chunk_stats = (
            partition_counts_df.groupBy("chunk")
            .agg(F.sum("count"), count("*"))
            .collect()
        )
        if dense_chunks := [
            chunk
            for chunk, n_rows, n_tasks in chunk_stats
            if _is_dense_chunk(n_rows, n_tasks)
        ]:
            dense_df, sparse_df = self._split(df, dense_chunks)
            self._append_unsorted(
                self._with_chunk(dense_df).unionByName(self._gathered(sparse_df))
            )
        else:
            self.append(df)

    def append_ranges(self, df: DataFrame) -> None:
        """Append all rows without a shuffle. This produces few files if ``df`` is range-partitioned by time."""
        self._append_unsorted(self._with_chunk(df))

    def append_new(self, df: DataFrame, order: Sequence[str] = ()) -> list[int]:
        """Append the first row per key by ``order``, skipping existing keys; return the chunks present in ``df``.

        The write is idempotent, so retries and replays are safe. Existing keys are read only for the
        input's chunks and time range. ``df`` is evaluated twice; persist it if it is expensive to compute.
        """
        time_us = unix_micros(self.time)
        chunk_stats = (
            df.groupBy(self.chunk_of(self.time))
            .agg(F.min(time_us), F.max(time_us), count("*"))
            .collect()
        )
        chunk_ranges = {
            chunk: (min_us, max_us) for chunk, min_us, max_us, _ in chunk_stats
        }
        required_columns = dict.fromkeys(
            [*(field.name for field in self._fields), *order]
        )

        def select_new_rows(
            incoming_df: DataFrame, chunks: Collection[int]
        ) -> DataFrame:
            existing_df = self.read_chunks(chunks).filter(
                _time_range_filter(self.time, [chunk_ranges[chunk] for chunk in chunks])
            )
            return first_per_key(
                incoming_df.select(*required_columns), self.keys, order
            ).join(existing_df, self.keys, "left_anti")

        # Deduplication shuffles every chunk across all tasks. Only sparse chunks need rebalancing afterwards.
        n_tasks = self._shuffle_tasks()
        if dense_chunks := [
            chunk
            for chunk, *_, n_rows in chunk_stats
            if _is_dense_chunk(n_rows, n_tasks)
        ]:
            dense_df, sparse_df = self._split(df, dense_chunks)
            partitioned_df = self._with_chunk(select_new_rows(dense_df, dense_chunks))
            if sparse_chunks := chunk_ranges.keys() - dense_chunks:
                partitioned_df = partitioned_df.unionByName(
                    self._gathered(select_new_rows(sparse_df, sparse_chunks))
                )
            self._publish(self._stage(partitioned_df))
        elif chunk_ranges:
            self.append(select_new_rows(df, chunk_ranges))
        return sorted(chunk_ranges)

    def is_own(self, file: str) -> bool:
        """Return whether this process wrote the file and is therefore allowed to delete it."""
        return file in self._own

    def remove(self, files: Sequence[str]) -> list[str]:
        """Delete the given files that this process wrote and return the rest, which remain in the table."""
        unowned_files = [file for file in files if not self.is_own(file)]
        map_concurrently(self._own.discard, files)
        map_concurrently(
            self._own.discard_if_empty, {file.partition("/")[0] for file in files}
        )
        return unowned_files

    def merge(self, files: Sequence[str], n_rows: int, files_by: Column) -> None:
        """Compact files written by this process into one file per chunk and ``files_by`` value.

        The output row count is checked against ``n_rows`` before the originals are deleted. Rows are never
        duplicated in the table, and :meth:`finish_merges` restores any that are missing after an interruption.
        """
        if not all(map(self.is_own, files)):
            raise ValueError(
                "only files that this process wrote can be merged in place"
            )
        with small_splits(self.spark):
            staging_dir = self._stage(
                self._gathered(self.read_files(files), files_by, n_rows)
            )
        if (n_staged_rows := self.read_files([staging_dir]).count()) != n_rows:
            self._own.discard(staging_dir)
            raise VerificationError(
                f"a merge of {n_rows} rows in {self.folder.path} holds {n_staged_rows}"
            )
        self.folder.write_note(f"{staging_dir}/{_VERIFIED}", True)
        self.remove(files)
        self._publish(staging_dir)

    def finish_merges(self) -> None:
        """Recover interrupted compactions by appending verified staged rows that are missing from the table."""
        for staging_dir in (
            f"{_STAGING}/{name}" for name in self.folder.names(_STAGING)
        ):
            if self.folder.exists(
                f"{staging_dir}/{_VERIFIED}"
            ) and not self.folder.exists(f"{staging_dir}/{_FINISHED}"):
                self.append(
                    self.read_files([staging_dir]).exceptAll(
                        self.read_chunks(self._chunks_in(staging_dir))
                    )
                )
                self.folder.write_note(f"{staging_dir}/{_FINISHED}", True)
                self._own.discard(staging_dir)

    def _chunks_in(self, subfolder: str) -> list[int]:
        names = self.folder.names(subfolder)
        return sorted(
            int(name.removeprefix(_CHUNK)) for name in names if name.startswith(_CHUNK)
        )

    def _files_in(self, subfolder: str) -> list[str]:
        visible_names = [
            name
            for name in self.folder.names(subfolder)
            if not name.startswith(("_", "."))
        ]
        file_lists = (
            (
                self._files_in(f"{subfolder}/{name}")
                if "=" in name
                else [f"{subfolder}/{name}"]
            )
            for name in visible_names
        )
        return [file for files in file_lists for file in files]

    def _fix_width(self) -> None:
        self._seconds = self.folder.remember(CHUNK_WIDTH_FILE, lambda: self._seconds)

    def _shuffle_tasks(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _split(self, df: DataFrame, chunks: list[int]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows that belong to ``chunks`` and the remaining rows."""
        in_chunks = coalesce(self.chunk_of(self.time).isin(chunks), lit(False))
        return df.filter(in_chunks), df.filter(~in_chunks)

    def _with_chunk(self, df: DataFrame) -> DataFrame:
        self._fix_width()
        typed_df = df.selectExpr(
            *[
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in self._fields
            ]
        )
        return typed_df.withColumn("chunk_start", self.chunk_of(self.time))

    def _gathered(
        self, df: DataFrame, files_by: Column | None = None, n_rows: int = 0
    ) -> DataFrame:
        chunked_df = self._with_chunk(df)
        if files_by is None:
            # Coalesce each small chunk into one file. Split large chunks by key and skewed keys by size.
            bucket = pmod(xxhash64(self.keys[0]), lit(_KEY_BUCKETS))
            return (
                chunked_df.withColumn("_bucket", bucket)
                .hint("rebalance", "chunk_start", "_bucket")
                .drop("_bucket")
            )
        # Output files are assigned to tasks by hash, so use extra partitions to reduce collisions between large ones.
        n_partitions = max(self._shuffle_tasks(), 4 * n_rows // ROWS_PER_SORT)
        return chunked_df.withColumn("file", files_by).repartition(
            n_partitions, "chunk_start", "file"
        )

    def _append_unsorted(self, partitioned_df: DataFrame) -> None:
        with settings(
            partitioned_df.sparkSession,
            unless_set(partitioned_df.sparkSession, _CONCURRENT_WRITER_CONF),
        ):
            staging_dir = self._stage(partitioned_df)
        self._publish(staging_dir)

    def _stage(self, partitioned_df: DataFrame) -> str:
        staging_dir = self._own.new_name(_STAGING)
        write_parquet(
            partitioned_df,
            self.folder / staging_dir,
            partitioned_df.columns[len(self._fields) :],
            ROWS_PER_SORT,
        )
        return staging_dir

    def _publish(self, staging_dir: str) -> None:
        def plan_moves(chunk: int) -> list[tuple[str, str]]:
            chunk_dir = self._own.claim(f"{_CHUNK}{chunk}")
            staged_files = self.folder.matching(
                f"{staging_dir}/{chunk_dir}/{{part-*,file=*/part-*}}"
            )
            return [
                (file, f"{self._own.new_name(chunk_dir)}.parquet")
                for file in staged_files
            ]

        self.folder.move_all(
            [
                move
                for chunk_moves in map_concurrently(
                    plan_moves, self._chunks_in(staging_dir)
                )
                for move in chunk_moves
            ]
        )
        self._own.discard(staging_dir)


def sample_table(
    spark: SparkSession,
    path: str,
    chunk: timedelta = MINUTE,
    keys: Sequence[str] = schemas.PATIENT_TIME_KEY,
) -> ChunkedTable:
    """Return the sample table. With ``keys=["time"]``, samples are deduplicated by timestamp across all patients."""
    return ChunkedTable(spark, path, schemas.SAMPLES, keys, chunk=chunk)


def heart_rate_table(spark: SparkSession, path: str) -> ChunkedTable:
    """Return the heart-rate table, whose rows are retained indefinitely."""
    return ChunkedTable(spark, path, schemas.STORED_HEART_RATES, chunk=DAY)


def quarantine_table(spark: SparkSession, path: str) -> ChunkedTable:
    """Return the table of rejected messages, with their raw payloads and reject reasons."""
    return ChunkedTable(
        spark,
        path,
        schemas.REJECTED_MESSAGES,
        ["arrived_at", "shard", "msg_id"],
        "arrived_at",
    )


def _is_dense_chunk(n_rows: int, n_tasks: int) -> bool:
    """Return whether a chunk has enough rows to avoid small files even if each task writes its own file."""
    return n_rows >= max(n_tasks, _KEY_BUCKETS) * _MIN_ROWS_PER_FILE


def _time_range_filter(time: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate for epoch-microsecond ranges, collapsing them into one bounding range if there are too many."""
    if len(ranges) > _MAX_RANGES:
        ranges = [
            (min(min_us for min_us, _ in ranges), max(max_us for _, max_us in ranges))
        ]
    return expr(
        " OR ".join(
            f"{time} BETWEEN timestamp_micros({min_us}) AND timestamp_micros({max_us})"
            for min_us, max_us in ranges
        )
    )
