"""Streaming jobs on the heart-rate feed: current rates, alarms, trends, and the join with the live signal."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from wardwave.functions import times
from wardwave.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    from_micros,
    micros,
    add_duration,
    time_bucket_start,
)
from wardwave.operators.alarms import (
    ALARM_STATE_SCHEMA,
    alarm_transitions,
    next_alarm_state,
)
from wardwave.operators.messages import valid_samples
from wardwave.operators.monitor import latest_hr, with_hr_as_of
from wardwave.operators.ordering import last_per_key
from wardwave.operators.readings import first_writes, rate_summary, readings
from wardwave.schemas import HEART_RATES
from wardwave.sources.chunked import ChunkedTable
from wardwave.sources.scratch import cached
from wardwave.sources.topic import is_before_end_of_input, heart_rate_feed, open_topic
from wardwave.sources.versions import Versions
from wardwave.streaming.clock import (
    HEART_RATE_INPUT,
    MAX_SHARD_LAG,
    TOPIC_INPUT,
    BatchWatermarks,
    ShardWatermarkTracker,
    make_stateful_handler,
    make_late_row_filter,
)
from wardwave.streaming.runner import BATCH_INTERVAL, for_each_batch

_SPAN_KEYS = ["signame", "batch_start"]
_SPAN_COUNTS_SCHEMA = "signame string, batch_start timestamp, n_messages bigint"
_DISPLAYED_READING_COLUMNS = ["hr_time", "hr_batchnum", "hr_id", "avg_hr"]
_READING_INTERVAL = 10 * SECOND


def read_current_heart_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`latest_hr_stream`: each patient's latest row with its ``avg_hr``."""
    return Versions(spark, path).read(f"{HEART_RATES}, avg_hr int")


def latest_hr_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: timedelta | None = _READING_INTERVAL,
) -> StreamingQuery:
    """Upsert each patient's current heart rate. Only the latest row is kept, so late rows and replays have no effect."""
    table = Versions(spark, target)

    def upsert(batch_df: DataFrame, _: int) -> None:
        table.write(latest_hr(batch_df.unionByName(table.read(HEART_RATES))))

    return for_each_batch(
        heart_rate_feed(source).stream(spark).filter(is_before_end_of_input("time")),
        upsert,
        checkpoint,
        interval,
    )


def alarm_log_table(spark: SparkSession, path: str) -> ChunkedTable:
    """Return the output table of :func:`hr_alarm_stream`."""
    return ChunkedTable(
        spark,
        path,
        "signame string, time timestamp, transition string, alarm_no int, hr double",
        chunk=DAY,
    )


def hr_alarm_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: timedelta | None = _READING_INTERVAL,
    raise_above: float = 120,
    clear_at: float = 100,
) -> StreamingQuery:
    """Log when a patient's heart rate exceeds ``raise_above`` and when it returns to ``clear_at`` or below.

    Alarm state, one row per patient, is checkpointed per batch. A replayed batch starts from the preceding
    state, and even a single patient's backlog is distributed across tasks.
    """
    alarm_log = alarm_log_table(spark, target)
    state_store = Versions(spark, f"{checkpoint}/alarms")

    def update_alarms(batch_df: DataFrame, batch_id: int) -> None:
        if state_store.has(batch_id):
            return
        state = state_store.read(ALARM_STATE_SCHEMA, before=batch_id)
        with cached(
            alarm_transitions(readings(batch_df), state, raise_above, clear_at)
        ) as transitions:
            alarm_log.append_new(transitions)
            state_store.write(next_alarm_state(state, batch_df, transitions), batch_id)

    return for_each_batch(
        heart_rate_feed(source).stream(spark).filter(is_before_end_of_input("time")),
        update_alarms,
        checkpoint,
        interval,
    )


def hr_trend_table(spark: SparkSession, path: str) -> ChunkedTable:
    """Return the output table of :func:`hr_sliding_stream`."""
    schema = "signame string, window_start timestamp, n_readings bigint, min_hr double, mean_hr double, max_hr double"
    return ChunkedTable(
        spark, path, schema, ["signame", "window_start"], "window_start", DAY
    )


def hr_sliding_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: timedelta | None = _READING_INTERVAL,
    window: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    lateness: timedelta = MINUTE,
) -> StreamingQuery:
    """Write heart-rate statistics per patient and sliding window, once the feed is ``lateness`` past the window's end."""
    if window % slide:
        raise ValueError(
            f"a window of {window} is not a multiple of its slide of {slide}"
        )
    table = hr_trend_table(spark, target)
    slide_start_us = unix_micros(time_bucket_start("time", slide))

    def finalize_windows(
        heart_rates: DataFrame, watermarks: BatchWatermarks
    ) -> DataFrame:
        windows = readings(heart_rates).groupBy(
            "signame",
            F.window(
                "time", times.format_interval(window), times.format_interval(slide)
            ),
        )
        closed_windows = windows.agg(*rate_summary()).filter(
            watermarks.closes(unix_micros("window.end"))
        )
        with cached(
            closed_windows.withColumn("window_start", col("window.start"))
        ) as trends:
            table.append_new(trends)
        return heart_rates.filter(slide_start_us + micros(window) > watermarks.now)

    watermark_tracker = ShardWatermarkTracker(
        spark, checkpoint, HEART_RATE_INPUT, lateness
    )
    handler = make_stateful_handler(
        spark,
        checkpoint,
        watermark_tracker,
        slide_start_us + micros(slide),
        lambda df: df,
        first_writes,
        finalize_windows,
    )
    return for_each_batch(
        heart_rate_feed(source).stream(spark), handler, checkpoint, interval
    )


def read_live_traces(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`live_trace_hr_stream`, keeping the latest known reading for each span."""
    return last_per_key(
        _revision_table(spark, path).read(), _SPAN_KEYS, _DISPLAYED_READING_COLUMNS
    ).drop("hr_batchnum", "hr_id", "revision")


def live_trace_hr_stream(
    spark: SparkSession,
    source: str,
    rate_source: str,
    target: str,
    checkpoint: str,
    interval: timedelta | None = BATCH_INTERVAL,
    span: timedelta = BATCH_INTERVAL,
    stale_after: timedelta = 3 * MINUTE,
    shard_lag: timedelta = MAX_SHARD_LAG,
) -> StreamingQuery:
    """Count messages per patient and arrival-time span, and as-of join the latest heart rate unless it is stale.

    A span is written as soon as the topic's watermark passes it, so an idle heart-rate feed yields null rates without
    blocking output. Late readings revise the spans they cover, so the result is independent of how the streams interleave.
    """
    messages = open_topic(source).stream(spark)
    heart_rates = (
        heart_rate_feed(rate_source)
        .stream(spark)
        .filter(is_before_end_of_input("time"))
        .select(struct("*").alias("reading"))
    )
    table = _revision_table(spark, target)
    watermark_tracker = ShardWatermarkTracker(spark, checkpoint, TOPIC_INPUT, shard_lag)
    span_store, reading_store = (
        Versions(spark, f"{checkpoint}/{name}", keep=3)
        for name in ("spans", "readings")
    )
    span_start = time_bucket_start("arrived_at", span)
    span_end_us = unix_micros("batch_start") + micros(span)

    def revise_closed_spans(
        new_readings: DataFrame, watermark_us: int
    ) -> DataFrame | None:
        time_us = unix_micros("time")
        min_time, max_time = map(
            from_micros,
            new_readings.filter(time_us < watermark_us)
            .agg(F.min(time_us), F.max(time_us))
            .first(),
        )
        if min_time is None:
            return None
        existing_spans = (
            table.read(min_time, max_time + stale_after + span)
            .select(*_SPAN_KEYS, "n_messages")
            .distinct()
        )
        return _with_fresh_heart_rate(existing_spans, new_readings, stale_after).filter(
            col("hr_time").isNotNull()
        )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_messages = batch_df.filter(col("reading").isNull()).drop("reading")
        new_readings = batch_df.filter(col("reading").isNotNull()).select("reading.*")
        watermarks = watermark_tracker.advance(
            new_messages,
            batch_id,
            make_late_row_filter(unix_micros(span_start) + micros(span)),
        )
        if span_store.has(batch_id):
            return
        new_counts = valid_samples(new_messages).select(
            "signame", span_start.alias("batch_start"), lit(1).alias("n_messages")
        )
        partial_counts = new_counts.filter(span_end_us > watermarks.before).unionByName(
            span_store.read(_SPAN_COUNTS_SCHEMA, before=batch_id)
        )
        expiry_us = unix_micros("time") + micros(stale_after + span)
        buffered_readings = reading_store.read(HEART_RATES, before=batch_id)
        active_readings = new_readings.unionByName(buffered_readings).filter(
            expiry_us > watermarks.before
        )
        with cached(
            partial_counts.groupBy(*_SPAN_KEYS).agg(
                F.sum("n_messages").alias("n_messages")
            )
        ) as spans:
            joined_spans = _with_fresh_heart_rate(
                spans.filter(span_end_us <= watermarks.now),
                active_readings,
                stale_after,
            )
            if (
                revised_spans := revise_closed_spans(new_readings, watermarks.before)
            ) is not None:
                joined_spans = joined_spans.unionByName(revised_spans)
            with cached(
                joined_spans.withColumn("revision", lit(batch_id))
            ) as revisions:
                table.append_new(revisions)
            if not reading_store.has(batch_id):
                reading_store.write(
                    active_readings.filter(expiry_us > watermarks.now), batch_id
                )
            span_store.write(spans.filter(span_end_us > watermarks.now), batch_id)

    return for_each_batch(
        messages.unionByName(heart_rates, allowMissingColumns=True),
        join_batch,
        checkpoint,
        interval,
    )


def _revision_table(spark: SparkSession, path: str) -> ChunkedTable:
    schema = f"{_SPAN_COUNTS_SCHEMA}, hr_time timestamp, hr_batchnum bigint, hr_id bigint, avg_hr int, revision bigint"
    return ChunkedTable(spark, path, schema, [*_SPAN_KEYS, "revision"], "batch_start")


def _with_fresh_heart_rate(
    spans: DataFrame, heart_rates: DataFrame, stale_after: timedelta
) -> DataFrame:
    joined_spans = with_hr_as_of(
        spans.withColumnRenamed("batch_start", "time"),
        heart_rates,
        HOUR,
        store_summary=False,
    )
    is_fresh = col("hr_time") >= add_duration("time", -stale_after)
    masked_spans = joined_spans.withColumns(
        {name: when(is_fresh, col(name)) for name in _DISPLAYED_READING_COLUMNS}
    )
    return masked_spans.withColumnRenamed("time", "batch_start")
