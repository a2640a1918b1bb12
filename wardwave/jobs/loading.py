"""Jobs that load the sample and heart-rate tables from messages, signal files, dumps and stored samples."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wardwave.functions.text import parse_decimal
from wardwave.functions.times import HOUR, MINUTE
from wardwave.functions.waveform import GATE_THRESHOLD_MV
from wardwave.jobs.publish import read_timed_lines
from wardwave.operators.archives import good_entries, merge_history
from wardwave.operators.messages import (
    validate_messages,
    sample_reject_reason,
    with_row_labels,
)
from wardwave.operators.ordering import prevent_filter_pushdown
from wardwave.operators.recordings import LEAD_POSITIONS, signal_file_name, split_leads
from wardwave.operators.segments import heart_rate
from wardwave.schemas import ARRIVAL_ORDER, FILE_LINES, LEADS, MESSAGES, SAMPLES
from wardwave.session import small_splits
from wardwave.sources.chunked import ChunkedTable
from wardwave.sources.dataset import read_sampling_rates
from wardwave.sources.dumps import read_archive
from wardwave.sources.parquet import read_parquet, write_parquet
from wardwave.sources.scratch import cached
from wardwave.sources.stored import (
    KeyedTable,
    open_heart_rates,
    open_samples,
    read_table,
)
from wardwave.sources.versions import Versions

REJECTED_LINES_SCHEMA = f"{FILE_LINES}, reject_reason string"

_HISTORY_SCHEMA = f"{SAMPLES}, origin string, n_archived bigint"


def next_batchnum(table: KeyedTable) -> int:
    """Return the table's highest batch number plus one, with a minimum of 1."""
    return max(table.read().agg(F.max("batchnum")).first()[0] or 0, 0) + 1


def store_messages(
    validated_df: DataFrame, table: KeyedTable, quarantine: ChunkedTable, batchnum: int
) -> None:
    """Append valid messages with new keys to ``table`` and quarantine invalid messages.

    This operation is idempotent. The two writes run concurrently because each spends most of its time waiting.
    """
    is_valid = col("reject_reason").isNull()
    with cached(validated_df), ThreadPoolExecutor(max_workers=1) as pool:
        write_quarantine = inheritable_thread_target(validated_df.sparkSession)(
            quarantine.append_new
        )
        quarantine_future = pool.submit(
            write_quarantine, validated_df.filter(~is_valid)
        )
        table.append_new(
            with_row_labels(validated_df.filter(is_valid), batchnum), ARRIVAL_ORDER
        )
        quarantine_future.result()


def screen_messages(spark: SparkSession, messages: str, output: str) -> DataFrame:
    """Validate recorded messages, write them partitioned by ``verdict`` in one pass, and return the written rows.

    In the new version of ``output``, ``verdict=valid`` contains the typed samples and ``verdict=rejected``
    contains the invalid messages with their raw text and ``reject_reason``.
    """
    is_valid = col("reject_reason").isNull()
    verdict = when(is_valid, "valid").otherwise("rejected")
    validated_df = validate_messages(read_table(spark, messages, MESSAGES)).withColumn(
        "verdict", verdict
    )
    with Versions(spark, output).publishing() as version_path:
        write_parquet(validated_df, version_path, ["verdict"])
    return read_parquet(spark, validated_df.schema.toDDL(), version_path)


def bulk_load_recordings(
    spark: SparkSession,
    manifest: str,
    signals: str,
    metadata: str,
    target: str,
    quarantine: str,
    start: datetime,
) -> None:
    """Load the manifest's signal files directly into the sample table. The load is idempotent.

    Invalid lines are published as a new version of ``quarantine``, with their file name, line number and reject reason.
    """
    lines_df = read_timed_lines(spark, manifest, signals, metadata, start)
    reject_reason = when(
        col("n_fields") <= max(LEAD_POSITIONS), "field_count"
    ).otherwise(sample_reject_reason())
    parsed_df = split_leads(lines_df).withColumns(
        {lead: parse_decimal(col(lead)) for lead in LEADS}
    )
    is_valid = col("reject_reason").isNull()
    validated_df = prevent_filter_pushdown(
        parsed_df.withColumn("reject_reason", reject_reason), [*LEADS, "reject_reason"]
    )
    with cached(
        validated_df.withColumn("line", when(~is_valid, col("line")))
    ) as cached_df:
        table = open_samples(spark, target)
        table.append_new(
            with_row_labels(cached_df.filter(is_valid), next_batchnum(table)), ["idx"]
        )
        location_cols = signal_file_name(), col("idx").alias("line_no")
        Versions(spark, quarantine).write(
            cached_df.filter(~is_valid).select(*location_cols, "line", "reject_reason")
        )


def read_history(
    spark: SparkSession,
    path: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the restored sample history, with each row's ``origin`` and its number of occurrences in the dumps."""
    return ChunkedTable(spark, Versions.resolve(spark, path), _HISTORY_SCHEMA).read(
        start, end
    )


def restore_archives(
    spark: SparkSession,
    archive: str,
    samples: str,
    target: str,
    quarantine: str,
    chunk: timedelta = HOUR,
) -> None:
    """Rebuild the full, deduplicated sample history from the dumps and the live table.

    The result is chunked by time and published as a new version of ``target``. Corrupt lines are published as a
    new version of ``quarantine``.
    """
    archive_df = read_archive(spark, archive)
    history_df = merge_history(
        read_table(spark, samples, SAMPLES), good_entries(archive_df), by_time=True
    )
    with small_splits(spark), Versions(
        spark, target, keep=1
    ).publishing() as version_path:
        ChunkedTable(spark, version_path, _HISTORY_SCHEMA, chunk=chunk).append_ranges(
            history_df
        )
    rejected_df = archive_df.filter(col("reject_reason").isNotNull())
    Versions(spark, quarantine).write(
        rejected_df.select("file_name", "line_no", "line", "reject_reason")
    )


def write_heart_rates(df: DataFrame, table: KeyedTable) -> None:
    """Append heart rates, deduplicating by patient and time and keeping the lowest ``id``, so retries are safe."""
    if "n_samples" not in df.columns:
        df = df.withColumn("n_samples", lit(None).cast("long"))
    table.append_new(df, ["id"])


def backfill_heart_rates(
    spark: SparkSession,
    samples: str,
    metadata: str,
    target: str,
    window: timedelta = MINUTE,
    threshold: float = GATE_THRESHOLD_MV,
    drop_below: float | None = None,
) -> None:
    """Compute heart rates from all stored samples and append those missing from the heart-rate table."""
    samples_df = read_table(spark, samples, SAMPLES)
    sampling_rates_df = read_sampling_rates(spark, metadata)
    with cached(
        heart_rate(
            samples_df,
            sampling_rates_df,
            window,
            threshold=threshold,
            drop_below=drop_below,
        )
    ) as heart_rates_df:
        write_heart_rates(heart_rates_df, open_heart_rates(spark, target))
