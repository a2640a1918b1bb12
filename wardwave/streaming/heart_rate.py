"""Streaming heart-rate computation from the live topic.

Valid samples are appended to a buffer table partitioned by window, so the stream keeps no per-sample state. Once a
window closes, its partition is processed with the same operators as a backfill and then dropped. Watermarks are based
on broker arrival time, so clock skew on a producer cannot close a window.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from wardwave.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    micros,
    time_bucket_index,
    time_bucket_start,
)
from wardwave.operators.messages import validate_samples
from wardwave.operators.ordering import first_per_key
from wardwave.operators.segments import heart_rate, heart_rate_in_blocks
from wardwave.schemas import ARRIVAL_ORDER, PATIENT_TIME_KEY
from wardwave.sources.chunked import ChunkedTable
from wardwave.sources.dataset import read_sampling_rates
from wardwave.sources.files import Folder
from wardwave.sources.scratch import cached
from wardwave.sources.stored import open_heart_rates
from wardwave.sources.topic import open_topic
from wardwave.streaming.clock import MAX_SHARD_LAG, TOPIC_INPUT, ShardWatermarkTracker
from wardwave.streaming.runner import for_each_batch

_BUFFER_SCHEMA = "signame string, time timestamp, arrived_at timestamp, msg_id bigint, ecg1 float, ecg2 float, ecg3 float"


def heart_rate_stream(
    spark: SparkSession,
    source: str,
    metadata: str,
    target: str,
    checkpoint: str,
    interval: timedelta | None = 10 * SECOND,
    window: timedelta = MINUTE,
    lateness: timedelta = 10 * SECOND,
    shard_lag: timedelta = MAX_SHARD_LAG,
) -> StreamingQuery:
    """Write a heart rate per patient, lead and event-time window, accepting samples up to ``lateness`` after its end."""
    window_buffer = _WindowBuffer(
        spark,
        metadata,
        target,
        checkpoint,
        "time",
        window,
        lateness + MICROSECOND,
        shard_lag,
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        window_buffer.take(
            messages,
            batch_id,
            lambda samples, sampling_rates: heart_rate(samples, sampling_rates, window),
        )

    return for_each_batch(
        open_topic(source).stream(spark), process_batch, checkpoint, interval
    )


def heart_rate_arrival_stream(
    spark: SparkSession,
    source: str,
    metadata: str,
    target: str,
    checkpoint: str,
    interval: timedelta | None = 10 * SECOND,
    window: timedelta = MINUTE,
    shard_lag: timedelta = MAX_SHARD_LAG,
) -> StreamingQuery:
    """Write a heart rate per patient, lead and arrival-time window, regardless of event time or sample count.

    ``batchnum`` numbers the windows from 1, starting at the first message, and continues across restarts.
    """
    window_buffer = _WindowBuffer(
        spark,
        metadata,
        target,
        checkpoint,
        "arrived_at",
        window,
        timedelta(0),
        shard_lag,
    )
    checkpoint_dir = Folder(spark, checkpoint)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        first_window = checkpoint_dir.remember(
            "first_window",
            lambda: messages.agg(
                F.min(time_bucket_index("arrived_at", window))
            ).first()[0],
        )

        def compute_heart_rates(
            samples: DataFrame, sampling_rates: DataFrame
        ) -> DataFrame:
            heart_rates = heart_rate_in_blocks(
                samples, sampling_rates, window, by="arrived_at"
            )
            return heart_rates.withColumn(
                "batchnum", col("batchnum") - first_window + 1
            )

        window_buffer.take(messages, batch_id, compute_heart_rates)

    return for_each_batch(
        open_topic(source).stream(spark), process_batch, checkpoint, interval
    )


class _WindowBuffer:
    """Buffers samples for open windows on column ``by``. Each window closes ``grace_period`` after its end."""

    def __init__(
        self,
        spark: SparkSession,
        metadata: str,
        target: str,
        checkpoint: str,
        by: str,
        window: timedelta,
        grace_period: timedelta,
        shard_lag: timedelta,
    ):
        self._spark = spark
        self._metadata = metadata
        self._table = open_heart_rates(spark, target)
        self._buffer = ChunkedTable(
            spark, f"{checkpoint}/samples", _BUFFER_SCHEMA, ["signame", by], by, window
        )
        if self._buffer.chunk != window:
            raise ValueError(
                f"{checkpoint} belongs to a job with windows of {self._buffer.chunk}"
            )
        self._clock = ShardWatermarkTracker(spark, checkpoint, TOPIC_INPUT, shard_lag)
        self._wait = micros(grace_period)
        self._closes_at = unix_micros(time_bucket_start(by, window)) + micros(
            window + grace_period
        )

    def take(
        self,
        messages: DataFrame,
        batch_id: int,
        compute_heart_rates: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Buffer a micro-batch and write the heart rates for any windows it closes.

        A replayed batch is buffered again. This is safe because deduplication keeps only each sample's first delivery.
        """
        buffer, closes_at = self._buffer, self._closes_at
        watermarks = self._clock.advance(
            messages, batch_id, lambda df, by: self._in_time(df).filter(closes_at <= by)
        )
        buffer.append(self._in_time(messages).filter(closes_at > watermarks.before))
        closed_chunks = [
            c
            for c in buffer.chunks()
            if watermarks.before < buffer.end_of(c) + self._wait <= watermarks.now
        ]
        if not closed_chunks:
            return
        samples = buffer.read_chunks(closed_chunks).withColumn(
            "window", buffer.chunk_of(buffer.time)
        )
        # Reload the sampling rates to pick up patients admitted since the stream started.
        sampling_rates = read_sampling_rates(
            self._spark, self._metadata, patients=samples
        )
        with cached(
            compute_heart_rates(
                first_per_key(samples, [*PATIENT_TIME_KEY, "window"], ARRIVAL_ORDER),
                sampling_rates,
            )
        ) as heart_rates:
            self._table.append_new(heart_rates)
        buffer.remove([file for chunk in closed_chunks for file in buffer.files(chunk)])

    def _in_time(self, messages: DataFrame) -> DataFrame:
        """Return the valid messages that reached the broker before their window closed."""
        is_valid = col("reject_reason").isNull()
        return validate_samples(messages).filter(
            is_valid & (unix_micros("arrived_at") < self._closes_at)
        )
