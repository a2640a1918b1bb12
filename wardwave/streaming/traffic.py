"""Topic monitoring: batch numbering, message previews, per-shard health metrics and per-patient sessionization."""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_interval,
    octet_length,
    row_number,
    session_window,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wardwave.functions.times import (
    HOUR,
    SECOND,
    from_micros,
    micros,
    micros_between,
    time_bucket_index,
    time_bucket_start,
    format_utc_timestamp,
)
from wardwave.operators.messages import valid_samples, validate_samples
from wardwave.schemas import ARRIVAL_ORDER, MESSAGES
from wardwave.sources.chunked import ChunkedTable
from wardwave.sources.files import Folder
from wardwave.sources.scratch import cached
from wardwave.sources.topic import is_before_end_of_input, open_topic
from wardwave.streaming.clock import (
    MAX_SHARD_LAG,
    TOPIC_INPUT,
    BatchWatermarks,
    ShardWatermarkTracker,
    make_stateful_handler,
)
from wardwave.streaming.runner import (
    BATCH_INTERVAL,
    for_each_batch,
    write_parquet_stream,
)

log = logging.getLogger(__name__)


def record_topic(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: timedelta | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Write every raw message exactly once to a Parquet table, since the broker retains them for only minutes."""
    messages = (
        open_topic(source).stream(spark).filter(is_before_end_of_input("arrived_at"))
    )
    return write_parquet_stream(messages, target, "arrived_at", checkpoint, interval)


def numbered_message_table(spark: SparkSession, path: str) -> ChunkedTable:
    """Return the output table of :func:`number_batches`."""
    schema = f"{MESSAGES}, batch_start timestamp, batchnum bigint"
    return ChunkedTable(spark, path, schema, ARRIVAL_ORDER, "arrived_at")


def number_batches(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: timedelta | None = BATCH_INTERVAL,
    span: timedelta = BATCH_INTERVAL,
) -> StreamingQuery:
    """Tag each message with the number of its arrival-time span, starting from 1 at this job's first message.

    The first span is saved in the job's checkpoint, so numbering is unaffected by restarts or slow batches.
    """
    table = numbered_message_table(spark, target)
    checkpoint_dir = Folder(spark, checkpoint)

    def assign_batch_numbers(messages: DataFrame, _: int) -> None:
        span_index = time_bucket_index("arrived_at", span)
        first_span = checkpoint_dir.remember(
            "first_span", lambda: messages.agg(F.min(span_index)).first()[0]
        )
        if first_span is not None:
            batch_cols = {
                "batch_start": time_bucket_start("arrived_at", span),
                "batchnum": span_index - first_span + 1,
            }
            table.append_new(messages.withColumns(batch_cols))

    return for_each_batch(
        open_topic(source).stream(spark).filter(is_before_end_of_input("arrived_at")),
        assign_batch_numbers,
        checkpoint,
        interval,
    )


def preview_table(spark: SparkSession, path: str) -> ChunkedTable:
    """Return the output table of :func:`preview_stream`."""
    schema = "batch_start timestamp, pos int, msg_id bigint, value string"
    return ChunkedTable(
        spark, path, schema, ["batch_start", "pos"], "batch_start", HOUR
    )


def preview_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: timedelta | None = BATCH_INTERVAL,
    span: timedelta = BATCH_INTERVAL,
    n: int = 10,
) -> StreamingQuery:
    """Log and store the first ``n`` raw messages of each arrival-time span as soon as they arrive.

    If INFO logging is disabled, the messages are printed to stderr instead.
    """
    table = preview_table(spark, target)

    def limit_per_span(df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("batch_start").orderBy(*ARRIVAL_ORDER)
        return df.withColumn("pos", row_number().over(window_spec)).filter(
            col("pos") <= n
        )

    def preview_batch(messages: DataFrame, _: int) -> None:
        with cached(
            limit_per_span(
                messages.withColumn(
                    "batch_start", time_bucket_start("arrived_at", span)
                )
            )
        ) as candidates:
            min_start_us = candidates.agg(F.min(unix_micros("batch_start"))).first()[0]
            if min_start_us is None:
                return
            # A span may have started in an earlier micro-batch, and the current batch may be a replay.
            existing_previews = table.read(start=from_micros(min_start_us))
            new_previews = (
                limit_per_span(
                    candidates.join(
                        existing_previews, ["batch_start", "msg_id"], "left_anti"
                    )
                )
                .join(
                    existing_previews.groupBy("batch_start").count(),
                    "batch_start",
                    "left",
                )
                .withColumn("pos", col("pos") + coalesce("count", lit(0)))
                .filter(col("pos") <= n)
            )
            table.append_new(new_previews)
            log_line = (
                log.info
                if log.isEnabledFor(logging.INFO)
                else partial(print, file=sys.stderr)
            )
            lines = new_previews.orderBy("batch_start", "pos").select(
                format_utc_timestamp("batch_start"), "pos", "value"
            )
            for batch_start, pos, value in lines.toLocalIterator():
                log_line(f"{batch_start} #{pos} {value!r}")

    return for_each_batch(
        open_topic(source).stream(spark).filter(is_before_end_of_input("arrived_at")),
        preview_batch,
        checkpoint,
        interval,
    )


def topic_health_table(spark: SparkSession, path: str) -> ChunkedTable:
    """Return the output table of :func:`topic_health_stream`."""
    schema = "shard int, window_start timestamp, n_messages bigint, n_bytes bigint, n_invalid bigint, max_lag_us bigint"
    return ChunkedTable(
        spark, path, schema, ["shard", "window_start"], "window_start", HOUR
    )


def topic_health_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: timedelta | None = 10 * SECOND,
    window: timedelta = 10 * SECOND,
    shard_lag: timedelta = MAX_SHARD_LAG,
) -> StreamingQuery:
    """Write message volume, invalid message count and maximum delivery lag per shard and arrival-time window."""
    table = topic_health_table(spark, target)
    window_start = time_bucket_start("arrived_at", window)

    def extract_metrics(messages: DataFrame) -> DataFrame:
        lag_us = when(
            col("reject_reason").isNull(), micros_between("time", "arrived_at")
        )
        return validate_samples(messages).select(
            "shard",
            window_start.alias("window_start"),
            lit(1).cast("long").alias("n_messages"),
            coalesce(octet_length("value"), lit(0)).cast("long").alias("n_bytes"),
            col("reject_reason").isNotNull().cast("long").alias("n_invalid"),
            lag_us.alias("max_lag_us"),
        )

    def merge_metrics(partial_metrics: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ("n_messages", "n_bytes", "n_invalid")
        ]
        return partial_metrics.groupBy(*table.keys).agg(
            *sums, F.max("max_lag_us").alias("max_lag_us")
        )

    finalize_windows = _make_window_finalizer(
        table, unix_micros("window_start") + micros(window)
    )
    watermark_tracker = ShardWatermarkTracker(spark, checkpoint, TOPIC_INPUT, shard_lag)
    closes_at = unix_micros(window_start) + micros(window)
    handler = make_stateful_handler(
        spark,
        checkpoint,
        watermark_tracker,
        closes_at,
        extract_metrics,
        merge_metrics,
        finalize_windows,
    )
    return for_each_batch(
        open_topic(source).stream(spark), handler, checkpoint, interval
    )


def signal_session_table(spark: SparkSession, path: str) -> ChunkedTable:
    """The table that :func:`signal_sessions_stream` fills."""
    schema = (
        "signame string, session_start timestamp, session_end timestamp, "
        "n_messages bigint, first_time timestamp, last_time timestamp"
    )
    return ChunkedTable(
        spark, path, schema, ["signame", "session_end"], "session_end", HOUR
    )


def signal_sessions_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: timedelta | None = BATCH_INTERVAL,
    max_pause: timedelta = 2 * SECOND,
    shard_lag: timedelta = MAX_SHARD_LAG,
) -> StreamingQuery:
    """Sessionize each patient's valid messages, allowing arrival gaps up to ``max_pause``, and write closed sessions."""

    def create_partial_sessions(messages: DataFrame) -> DataFrame:
        return valid_samples(messages).select(
            "signame",
            *[
                col("arrived_at").alias(name)
                for name in ("session_start", "session_end")
            ],
            lit(1).cast("long").alias("n_messages"),
            *[col("time").alias(name) for name in ("first_time", "last_time")],
        )

    def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
        gap_us = (
            micros_between("session_start", "session_end") + micros(max_pause)
        ).cast("decimal(24, 0)")
        gap_duration = make_interval(
            secs=(gap_us / micros(SECOND)).cast("decimal(18, 6)")
        )
        return (
            partial_sessions.groupBy(
                "signame", session_window("session_start", gap_duration)
            )
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("n_messages").alias("n_messages"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
            .drop("session_window")
        )

    finalize_sessions = _make_window_finalizer(
        signal_session_table(spark, target),
        unix_micros("session_end") + micros(max_pause) + 1,
    )
    watermark_tracker = ShardWatermarkTracker(spark, checkpoint, TOPIC_INPUT, shard_lag)
    handler = make_stateful_handler(
        spark,
        checkpoint,
        watermark_tracker,
        unix_micros("arrived_at") + 1,
        create_partial_sessions,
        merge_sessions,
        finalize_sessions,
    )
    return for_each_batch(
        open_topic(source).stream(spark), handler, checkpoint, interval
    )


def _make_window_finalizer(
    table: ChunkedTable, closes_at: Column
) -> Callable[[DataFrame, BatchWatermarks], DataFrame]:
    def finalize_windows(
        aggregates: DataFrame, watermarks: BatchWatermarks
    ) -> DataFrame:
        table.append_new(aggregates.filter(closes_at <= watermarks.now))
        return aggregates.filter(closes_at > watermarks.now)

    return finalize_windows
