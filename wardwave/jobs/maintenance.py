"""Sample table maintenance: archiving, retention and compaction.

Each step operates on the files that existed when it started, so concurrently written rows are unaffected. The
library only deletes files written by the current process. Other expired files remain in the table, and the jobs
return their paths for the table's owner to delete.
"""

from __future__ import annotations

import itertools
import json
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    coalesce,
    col,
    count,
    from_json,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
    xxhash64,
)

from wardwave.functions.times import (
    DAY,
    MINUTE,
    from_micros,
    timestamp_literal,
    time_bucket_start,
    to_micros,
)
from wardwave.operators.archives import DUMP_COLUMNS, without_nan
from wardwave.schemas import SAMPLES
from wardwave.session import small_splits
from wardwave.sources.chunked import ChunkedTable, VerificationError
from wardwave.sources.dumps import (
    MAX_PLAIN_ROWS,
    VERIFIED_MARKER,
    sort_for_dump,
    read_dump,
    write_compressed_dump,
    write_dump,
)
from wardwave.sources.files import Folder, OwnedEntries, map_concurrently
from wardwave.sources.parquet import read_parquet, write_parquet
from wardwave.sources.stored import read_latest_samples, read_table

log = logging.getLogger(__name__)

DUMP_NAME_FORMAT = "signal_samples_dump_%Y%m%dT%H%M%S"
# Retention period for raw samples.
RETENTION = MINUTE

_CHUNK_REPORT_PATH = "_reports/chunks"
_VERIFICATION_METRICS = ("n_rows", "checksum", *(f"n_{name}" for name in DUMP_COLUMNS))


@dataclass(frozen=True)
class VerifiedDump:
    """A verified dump's path, its non-null count per column, and the archived, expired files pending deletion."""

    path: str
    column_counts: dict[str, int]
    left_to_delete: list[str] = field(default_factory=list)


def get_latest_stored_time(table: ChunkedTable) -> datetime | None:
    """Return the table's latest timestamp, or None if it is empty. Only the latest chunk is scanned."""
    return _get_latest_time(table.read_newest(timedelta(0)))


def archive_snapshot(
    spark: SparkSession, samples: str, archive: str, now: datetime | None = None
) -> VerifiedDump | None:
    """Dump any supported sample table to CSV, named after ``now`` (default: the table's latest timestamp).

    The dump is read back and verified against the table by row count and checksum before it is accepted. The table
    is not modified. Returns None without writing a dump if the table is empty.
    """
    latest_time = _get_latest_time(read_latest_samples(spark, samples, timedelta(0)))
    if latest_time is None:
        return None
    folder = Folder(spark, archive)
    name = next(
        name
        for name in _generate_dump_names(now or latest_time)
        if not folder.exists(name)
    )
    return _write_and_verify_dump(
        read_table(spark, samples, SAMPLES), MINUTE, folder, name
    )


def expire_chunks(
    table: ChunkedTable, now: datetime | None = None, keep: timedelta = RETENTION
) -> list[str]:
    """Drop chunks ending at or before ``now - keep`` without archiving them. A chunk spanning the cutoff is kept.

    ``now`` defaults to the current time. Returns expired files written by other processes, for their owner to delete.
    """
    return _delete_expired_files(
        table, _list_expired_files(table, (now or datetime.now(UTC)) - keep)
    )


def archive_and_expire(
    table: ChunkedTable,
    archive: str,
    now: datetime | None = None,
    keep: timedelta = RETENTION,
) -> VerifiedDump | None:
    """Archive the table, then drop its expired chunks. Rows missing from the verified dump are never deleted.

    The run is recorded in :func:`maintenance_log`. An interrupted run can be completed by rerunning it.
    """
    table.finish_merges()
    latest_time = get_latest_stored_time(table)
    if (now := now or latest_time) is None:
        return None
    # List expired files before reading the table to guarantee that the dump includes all of them.
    expired_files = _list_expired_files(table, now - keep)
    if (
        dump := _dump_if_needed(table, archive, now, is_empty=latest_time is None)
    ) is None:
        return None
    retained_chunks = [
        chunk
        for chunk, files in expired_files.items()
        if not all(map(table.is_own, files))
    ]
    undeleted_paths = _delete_expired_files(table, expired_files)
    is_past_retention = col("chunk_start") <= timestamp_literal(
        now - keep - table.chunk
    )
    is_retained = array_contains(
        _typed_literal(retained_chunks, "array<bigint>"), unix_seconds("chunk_start")
    )
    run_log_df = _read_chunk_report(table.spark, dump.path).select(
        timestamp_literal(now).alias("run_time"),
        col("chunk_start").alias("chunk_at"),
        col("n_rows").alias("n_dumped"),
        (is_past_retention & ~is_retained).alias("expired"),
    )
    _open_runs_table(table.spark, archive).append_new(run_log_df)
    return replace(dump, left_to_delete=undeleted_paths)


def maintenance_log(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per maintenance run and chunk, with the dumped row count and whether the chunk was dropped."""
    return (
        _open_runs_table(spark, archive)
        .read()
        .withColumnRenamed("chunk_at", "chunk_start")
    )


def compact_chunks(table: ChunkedTable, rows_per_file: int = 1_000_000) -> list[int]:
    """Compact the small files written by this process, skipping the latest chunk, which is still receiving writes.

    Returns the chunks considered. In each, this process's files are merged into one file per ``rows_per_file`` rows,
    unless they are already at or below that count. For files written by other processes, see :func:`compact_into`.
    """
    table.finish_merges()
    chunks = table.chunks()
    chunk_files = [
        (chunk, files)
        for chunk, files in zip(chunks, map_concurrently(table.files, chunks))
        if files
    ][:-1]
    owned_files = {
        chunk: list(filter(table.is_own, files)) for chunk, files in chunk_files
    }
    fragmented_df = table.read_files(
        file for files in owned_files.values() if len(files) > 1 for file in files
    )
    row_counts = _count_rows_per_chunk(table, fragmented_df)
    if merge_counts := {
        chunk: n
        for chunk, n in row_counts.items()
        if len(owned_files[chunk]) > math.ceil(n / rows_per_file)
    }:
        files = [file for chunk in merge_counts for file in owned_files[chunk]]
        table.merge(
            files,
            sum(merge_counts.values()),
            _assign_file_bucket(table, merge_counts, rows_per_file),
        )
    return list(owned_files)


def compact_into(
    table: ChunkedTable, target: str, rows_per_file: int = 1_000_000
) -> None:
    """Write a compacted copy of the table to the new folder ``target`` and verify its row counts."""
    if Folder(table.spark, target).names():
        raise FileExistsError(f"{target} is not empty")
    target_table = ChunkedTable(
        table.spark, target, table.schema, table.keys, table.time, table.chunk
    )
    df = table.read()
    row_counts = _count_rows_per_chunk(table, df)
    target_table.append(df, _assign_file_bucket(table, row_counts, rows_per_file))
    if _count_rows_per_chunk(target_table, target_table.read()) != row_counts:
        raise VerificationError(
            f"the row counts of {target} differ from those of {table.folder.path}"
        )


def _count_rows_per_chunk(table: ChunkedTable, df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy(table.chunk_of(table.time)).count().collect())


def _assign_file_bucket(
    table: ChunkedTable, row_counts: dict[int, int], rows_per_file: int
) -> Column:
    file_counts = {
        chunk: math.ceil(n / rows_per_file)
        for chunk, n in row_counts.items()
        if n > rows_per_file
    }
    n_files = _typed_literal(file_counts, "map<string, int>")[
        table.chunk_of(table.time).cast("string")
    ]
    return pmod(xxhash64(*table.keys), coalesce(n_files, lit(1)))


def _typed_literal(value: list | dict, kind: str) -> Column:
    return from_json(lit(json.dumps(value)), kind)


def _list_expired_files(table: ChunkedTable, cutoff: datetime) -> dict[int, list[str]]:
    expired_chunks = [
        chunk for chunk in table.chunks() if table.end_of(chunk) <= to_micros(cutoff)
    ]
    return dict(zip(expired_chunks, map_concurrently(table.files, expired_chunks)))


def _delete_expired_files(
    table: ChunkedTable, expired_files: dict[int, list[str]]
) -> list[str]:
    undeleted_paths = [
        table.folder / file
        for file in table.remove(
            [file for files in expired_files.values() for file in files]
        )
    ]
    if undeleted_paths:
        log.warning(
            "%d expired files of other processes stay in %s until deleted",
            len(undeleted_paths),
            table.folder.path,
        )
    return undeleted_paths


def _open_runs_table(spark: SparkSession, archive: str) -> ChunkedTable:
    schema = "run_time timestamp, chunk_at timestamp, n_dumped bigint, expired boolean"
    return ChunkedTable(
        spark,
        f"{archive}/_reports/runs",
        schema,
        ["run_time", "chunk_at"],
        "run_time",
        DAY,
    )


def _get_latest_time(df: DataFrame) -> datetime | None:
    return from_micros(df.agg(F.max(unix_micros("time"))).first()[0])


def _generate_dump_names(now: datetime) -> Iterator[str]:
    """Generate the dump name for ``now``, then numbered variants for retries, since dumps are never overwritten."""
    base_name = from_micros(to_micros(now)).strftime(DUMP_NAME_FORMAT)
    return itertools.chain(
        [base_name], (f"{base_name}_{attempt}" for attempt in itertools.count(2))
    )


def _dump_if_needed(
    table: ChunkedTable, archive: str, now: datetime, is_empty: bool
) -> VerifiedDump | None:
    """Dump the table, or reuse a verified dump for ``now`` that already contains all its rows."""
    folder = Folder(table.spark, archive)
    df = table.read()
    candidate_names = _generate_dump_names(now)
    while folder.exists(name := next(candidate_names)):
        marker = folder.read_note(f"{name}/{VERIFIED_MARKER}")
        if (
            marker
            and without_nan(df)
            .exceptAll(read_dump(table.spark, folder / name))
            .isEmpty()
        ):
            return VerifiedDump(folder / name, marker["column_counts"])
    return None if is_empty else _write_and_verify_dump(df, table.chunk, folder, name)


def _write_and_verify_dump(
    df: DataFrame, chunk: timedelta, archive: Folder, name: str
) -> VerifiedDump:
    spark = df.sparkSession
    owned_entries = OwnedEntries(archive)
    write_metrics = Observation()
    path = archive / owned_entries.claim(name)
    n_rows = df.count()
    write_fn = write_compressed_dump if n_rows > MAX_PLAIN_ROWS else write_dump
    with small_splits(spark):
        write_fn(
            sort_for_dump(without_nan(df), n_rows).observe(
                write_metrics, *_verification_aggregates()
            ),
            path,
        )
    by_chunk = read_dump(spark, path).groupBy(
        time_bucket_start("time", chunk).alias("chunk_start")
    )
    write_parquet(
        by_chunk.agg(*_verification_aggregates()), f"{path}/{_CHUNK_REPORT_PATH}"
    )
    total_exprs = [
        (bit_xor if metric == "checksum" else F.sum)(metric).alias(metric)
        for metric in _VERIFICATION_METRICS
    ]
    read_metrics = _read_chunk_report(spark, path).agg(*total_exprs).first().asDict()
    if read_metrics != write_metrics.get:
        # Discard the dump, or a restore would treat its corrupt lines as valid data.
        owned_entries.discard(name)
        raise VerificationError(
            f"{path} held {read_metrics}, but the table holds {write_metrics.get}"
        )
    column_counts = {column: read_metrics[f"n_{column}"] for column in DUMP_COLUMNS}
    archive.write_note(f"{name}/{VERIFIED_MARKER}", {"column_counts": column_counts})
    log.info("archived to %s, with these values per column: %s", path, column_counts)
    return VerifiedDump(path, column_counts)


def _verification_aggregates() -> list[Column]:
    agg_exprs = [
        count("*"),
        bit_xor(xxhash64(*DUMP_COLUMNS)),
        *map(count, DUMP_COLUMNS),
    ]
    return [expr.alias(name) for expr, name in zip(agg_exprs, _VERIFICATION_METRICS)]


def _read_chunk_report(spark: SparkSession, dump: str) -> DataFrame:
    schema = ", ".join(
        ["chunk_start timestamp", *(f"{name} bigint" for name in _VERIFICATION_METRICS)]
    )
    return read_parquet(spark, schema, f"{dump}/{_CHUNK_REPORT_PATH}")
