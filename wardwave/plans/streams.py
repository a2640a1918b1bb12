"""Plans that run the streaming jobs on the messages and heart rates recorded in the data directory.

Each plan replays its input in ordered batches, stopping and restarting the query between batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from wardwave.jobs.loading import next_batchnum
from wardwave.jobs.maintenance import maintenance_log
from wardwave.jobs.monitor import read_snapshot
from wardwave.plans import terms
from wardwave.plans.base import N_LOADS, plan, create_sample_table
from wardwave.schemas import LEADS, MESSAGES, HR_COLUMNS
from wardwave.sources.chunked import heart_rate_table, sample_table
from wardwave.sources.dataset import load, table_path
from wardwave.sources.parquet import read_parquet
from wardwave.sources.scratch import scratch_path
from wardwave.sources.topic import FolderFeed, FolderTopic, heart_rate_feed
from wardwave.streaming import heart_rate, ingest, readings, traffic
from wardwave.streaming.replay import replay, with_pieces

_Recording = tuple[FolderFeed, DataFrame]


@plan
def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic and persist each raw message exactly once, beyond the broker's retention period."""
    output_path = scratch_path(spark, "raw")
    _run(
        spark,
        traffic.record_topic,
        [_prepare_message_replay(spark, data_dir)],
        output_path,
    )
    return read_parquet(spark, MESSAGES, output_path).drop("day")


READ_MESSAGE_STREAM_SQL = "SELECT msg_id, shard, arrived_at, value FROM ecg_messages"


@plan
def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated samples from the topic into an empty table and return the table."""
    output_path = scratch_path(spark, "samples")
    _run(
        spark,
        ingest.ingest_stream,
        [_prepare_message_replay(spark, data_dir)],
        output_path,
        scratch_path(spark, "quarantine"),
    )
    return (
        sample_table(spark, output_path)
        .read()
        .select("signame", "time", *LEADS, "batchnum")
    )


@plan
def resume_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into the existing sample table across a restart and return the table with new rows flagged."""
    output_path = scratch_path(spark, "samples")
    table = create_sample_table(spark, data_dir, output_path)
    is_new = (col("batchnum") >= next_batchnum(table)).alias("is_new")
    _run(
        spark,
        ingest.ingest_stream,
        [_prepare_message_replay(spark, data_dir)],
        output_path,
        scratch_path(spark, "quarantine"),
    )
    return table.read().select("signame", "time", *LEADS, is_new, "batchnum")


@plan
def monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monitor snapshot as messages arrive and return the latest snapshot."""
    output_path, quarantine_path, snapshots_path = (
        scratch_path(spark, name) for name in ("samples", "quarantine", "snapshots")
    )
    heart_rates_path = table_path(data_dir, "inst_hr")
    _run(
        spark,
        ingest.monitor_stream,
        [_prepare_message_replay(spark, data_dir)],
        output_path,
        quarantine_path,
        heart_rates_path,
        snapshots_path,
    )
    return read_snapshot(spark, snapshots_path).drop("pos")


MONITOR_STREAM_SQL = f"""
WITH {terms.MESSAGES_CTE}, {terms.CURRENT_HR_CTE}
SELECT signame, s.time, ecg1, ecg2, ecg3, avg_hr FROM first_valid s LEFT JOIN current_hr USING (signame)
WHERE s.time > (SELECT max(time) FROM valid) - INTERVAL 10 SECOND
"""


@plan
def ingest_with_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with archiving and retention every five minutes; return a log of what each run dumped and dropped."""
    output_path, quarantine_path, archive_path = (
        scratch_path(spark, name) for name in ("samples", "quarantine", "dumps")
    )
    create_sample_table(spark, data_dir, output_path)
    _run(
        spark,
        ingest.ingest_with_maintenance,
        [_prepare_message_replay(spark, data_dir)],
        output_path,
        quarantine_path,
        archive_path,
    )
    return maintenance_log(spark, archive_path)


@plan
def heart_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heart rates per patient and event-time minute, dropping duplicates and allowing 10 s of lateness."""
    return _run_heart_rate_job(spark, data_dir, heart_rate.heart_rate_stream)


@plan
def heart_rate_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heart rates per patient over one-minute arrival-time windows."""
    return _run_heart_rate_job(spark, data_dir, heart_rate.heart_rate_arrival_stream)


@plan
def number_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message the 1-based number of its two-second batch."""
    output_path = scratch_path(spark, "numbered")
    _run(
        spark,
        traffic.number_batches,
        [_prepare_message_replay(spark, data_dir)],
        output_path,
    )
    return (
        traffic.numbered_message_table(spark, output_path)
        .read()
        .select("msg_id", "batch_start", "batchnum")
    )


NUMBER_BATCHES_SQL = f"""
SELECT msg_id, {terms.span("arrived_at", 2)} AS batch_start,
       epoch_us(arrived_at) // 2000000 - min(epoch_us(arrived_at) // 2000000) OVER () + 1 AS batchnum
FROM ecg_messages
"""


@plan
def preview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw messages of each two-second batch."""
    output_path = scratch_path(spark, "previews")
    _run(
        spark,
        traffic.preview_stream,
        [_prepare_message_replay(spark, data_dir)],
        output_path,
    )
    return traffic.preview_table(spark, output_path).read()


PREVIEW_STREAM_SQL = f"""
SELECT {terms.span("arrived_at", 2)} AS batch_start,
       (row_number() OVER (PARTITION BY batch_start ORDER BY arrived_at, msg_id))::INT AS pos, msg_id, value
FROM ecg_messages QUALIFY pos <= 10
"""


@plan
def topic_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message volume, reject counts and lag per shard over ten-second windows."""
    output_path = scratch_path(spark, "health")
    _run(
        spark,
        traffic.topic_health_stream,
        [_prepare_message_replay(spark, data_dir)],
        output_path,
    )
    return traffic.topic_health_table(spark, output_path).read()


TOPIC_HEALTH_STREAM_SQL = f"""
WITH {terms.MESSAGES_CTE}
SELECT shard, {terms.span("arrived_at", 10)} AS window_start, count(*) AS n_messages,
       coalesce(sum(strlen(value)), 0)::BIGINT AS n_bytes, count(reject_reason) AS n_invalid,
       max(epoch_us(arrived_at) - epoch_us(time)) FILTER (reject_reason IS NULL) AS max_lag_us
FROM judged GROUP BY ALL
"""


@plan
def signal_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each bedside device's messages to reveal signal dropouts."""
    output_path = scratch_path(spark, "sessions")
    _run(
        spark,
        traffic.signal_sessions_stream,
        [_prepare_message_replay(spark, data_dir)],
        output_path,
    )
    return traffic.signal_session_table(spark, output_path).read()


SIGNAL_SESSIONS_STREAM_SQL = f"""
WITH {terms.MESSAGES_CTE}, flagged AS (
    SELECT *, if(arrived_at <= lag(arrived_at) OVER w + INTERVAL 2 SECOND, 0, 1) AS starts
    FROM valid WINDOW w AS (PARTITION BY signame ORDER BY arrived_at, msg_id)
), runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY signame ORDER BY arrived_at, msg_id) AS run FROM flagged
)
SELECT signame, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*) AS n_messages,
       min(time) AS first_time, max(time) AS last_time
FROM runs GROUP BY signame, run
"""


@plan
def latest_hr_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each patient's current heart rate, processing rows in insertion order."""
    output_path = scratch_path(spark, "current")
    _run(
        spark,
        readings.latest_hr_stream,
        [_prepare_heart_rate_replay(spark, data_dir, by_id=True)],
        output_path,
    )
    return readings.read_current_heart_rates(spark, output_path).select(
        "signame", "id", "time", "avg_hr"
    )


LATEST_HR_STREAM_SQL = (
    f"WITH {terms.CURRENT_HR_CTE} SELECT signame, id, time, avg_hr FROM current_hr"
)


@plan
def hr_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's tachycardia alarms, raised above 120 bpm and cleared at 100 or below to avoid flapping."""
    output_path = scratch_path(spark, "alarms")
    _run(
        spark,
        readings.hr_alarm_stream,
        [_prepare_heart_rate_replay(spark, data_dir)],
        output_path,
    )
    return readings.alarm_log_table(spark, output_path).read()


HR_ALARM_STREAM_SQL = f"""
WITH {terms.READINGS_CTE}, changes AS (
    SELECT *, hr > 120 AS raised FROM readings WHERE hr > 120 OR hr <= 100
    QUALIFY raised <> lag(raised, 1, false) OVER (PARTITION BY signame ORDER BY time)
)
SELECT signame, time, if(raised, 'raised', 'cleared') AS transition,
       (sum(raised::INT) OVER (PARTITION BY signame ORDER BY time))::INT AS alarm_no, hr
FROM changes
"""


@plan
def hr_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each patient's heart rate over five-minute windows that slide every minute."""
    output_path = scratch_path(spark, "trends")
    _run(
        spark,
        readings.hr_sliding_stream,
        [_prepare_heart_rate_replay(spark, data_dir)],
        output_path,
    )
    return readings.hr_trend_table(spark, output_path).read()


HR_SLIDING_STREAM_SQL = f"""
WITH {terms.READINGS_CTE}
SELECT signame, date_trunc('minute', time) - to_minutes(back) AS window_start, count(*) AS n_readings,
       min(hr) AS min_hr, avg(hr) AS mean_hr, max(hr) AS max_hr
FROM (SELECT *, unnest(range(5)) AS back FROM readings) GROUP BY ALL
"""


@plan
def live_trace_hr_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the live signal to the heart-rate stream; the rate is null if the latest is over three minutes old."""
    output_path = scratch_path(spark, "live")
    _run(
        spark,
        readings.live_trace_hr_stream,
        [
            _prepare_message_replay(spark, data_dir),
            _prepare_heart_rate_replay(spark, data_dir),
        ],
        output_path,
    )
    return readings.read_live_traces(spark, output_path)


LIVE_TRACE_HR_STREAM_SQL = f"""
WITH {terms.MESSAGES_CTE}, spans AS (
    SELECT signame, {terms.span("arrived_at", 2)} AS batch_start, count(*) AS n_messages FROM valid GROUP BY ALL
)
SELECT s.signame, batch_start, n_messages, time AS hr_time, avg_hr
FROM spans s LEFT JOIN (SELECT *, {terms.AVG_HR} AS avg_hr FROM inst_hr) h
    ON s.signame = h.signame AND time BETWEEN batch_start - INTERVAL 3 MINUTE AND batch_start
QUALIFY row_number() OVER (PARTITION BY s.signame, batch_start ORDER BY time DESC, batchnum DESC, id DESC) = 1
"""


def _prepare_message_replay(spark: SparkSession, data_dir: str) -> _Recording:
    replay_df = with_pieces(
        load(spark, data_dir, "ecg_messages"), unix_micros("arrived_at"), N_LOADS
    )
    return FolderTopic(scratch_path(spark, "topic")), replay_df


def _prepare_heart_rate_replay(
    spark: SparkSession, data_dir: str, by_id: bool = False
) -> _Recording:
    replay_df = with_pieces(
        load(spark, data_dir, "inst_hr"),
        col("id") if by_id else unix_micros("time"),
        N_LOADS,
    )
    return heart_rate_feed(scratch_path(spark, "rate-feed")), replay_df


def _run(
    spark: SparkSession,
    job: Callable[..., StreamingQuery],
    inputs: list[_Recording],
    *locations: str,
) -> None:
    """Replay ``inputs`` through a job that takes source paths, ``locations`` and a checkpoint path, in that order."""
    source_paths = [feed.path for feed, _ in inputs]
    checkpoint_path = scratch_path(spark, "progress")
    replay(
        lambda: job(spark, *source_paths, *locations, checkpoint_path, interval=None),
        N_LOADS,
        *inputs,
    )


def _run_heart_rate_job(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery]
) -> DataFrame:
    output_path = scratch_path(spark, "rates")
    _run(
        spark,
        job,
        [_prepare_message_replay(spark, data_dir)],
        table_path(data_dir, "metadata_files"),
        output_path,
    )
    return (
        heart_rate_table(spark, output_path)
        .read()
        .select("signame", "time", "batchnum", "n_samples", *HR_COLUMNS)
    )
