"""Plans for decoding, validating and publishing topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, substring_index

from wardwave.functions.text import split_fields
from wardwave.jobs.loading import screen_messages
from wardwave.jobs.publish import publish_samples
from wardwave.operators import messages
from wardwave.plans import terms
from wardwave.plans.base import plan
from wardwave.schemas import ARRIVAL_ORDER, LEADS
from wardwave.sources.dataset import load, table_path
from wardwave.sources.scratch import scratch_path
from wardwave.sources.topic import FolderTopic


@plan
def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages into typed columns; malformed fields become null instead of raising an error."""
    decoded = messages.decode_messages(load(spark, data_dir, "ecg_messages"))
    return decoded.select("msg_id", "n_fields", *messages.MESSAGE_FIELDS)


DECODE_MESSAGES_SQL = f"WITH {terms.MESSAGES_CTE} SELECT msg_id, n_fields, signame, time, ecg1, ecg2, ecg3 FROM decoded"


@plan
def validate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid messages as typed rows and quarantine the rest; return each message's reject reason, if any."""
    validated = screen_messages(
        spark, table_path(data_dir, "ecg_messages"), scratch_path(spark, "screened")
    )
    return validated.select("msg_id", "reject_reason")


VALIDATE_SAMPLES_SQL = (
    f"WITH {terms.MESSAGES_CTE} SELECT msg_id, reject_reason FROM judged"
)


@plan
def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored samples for reprocessing and return the topic contents."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    publish_samples(spark, table_path(data_dir, "signal_samples"), topic.path)
    time_text = get(split_fields("value"), 1).alias("time_text")
    return topic.contents(spark).select(col("sequence").alias("id"), time_text, "value")


@plan
def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish non-null messages in arrival order, keyed by patient, and return the topic contents."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    key = substring_index("value", ",", 1).alias("key")
    topic.publish(
        load(spark, data_dir, "ecg_messages").select(
            "*", key, col("msg_id").alias("sequence")
        )
    )
    return topic.contents(spark).select("msg_id", "arrived_at", "key", "value")


WRITE_MESSAGES_SQL = """
SELECT msg_id, arrived_at, split_part(value, ',', 1) AS key, value FROM ecg_messages WHERE value IS NOT NULL
"""


@plan
def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert arrival times to hospital local time, with a UTC offset to disambiguate the DST overlap."""
    timestamped = messages.stamp_ingest_time(
        load(spark, data_dir, "ecg_messages"), now="arrived_at"
    )
    return timestamped.select("msg_id", "stamp", "local_time", "offset_minutes")


STAMP_INGEST_TIME_SQL = f"""
SELECT msg_id, {terms.format_eastern_time("arrived_at")} AS stamp, {terms.to_eastern_time("arrived_at")} AS local_time,
       date_diff('minute', arrived_at, local_time)::INT AS offset_minutes
FROM ecg_messages
"""


@plan
def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate samples, keeping the first delivery with counts of its copies and distinct versions."""
    valid = messages.valid_samples(load(spark, data_dir, "ecg_messages"))
    deduplicated = messages.compare_resends(
        valid.select(*ARRIVAL_ORDER, *messages.MESSAGE_FIELDS)
    )
    return deduplicated.select(
        "signame", "time", "msg_id", *LEADS, "n_copies", "n_versions"
    )


DEDUPE_SAMPLES_SQL = f"""
WITH {terms.MESSAGES_CTE}, copies AS (
    SELECT signame, time, count(*) AS n_copies, count(DISTINCT (ecg1 + 0, ecg2 + 0, ecg3 + 0)) AS n_versions
    FROM valid GROUP BY ALL
)
SELECT signame, time, msg_id, ecg1, ecg2, ecg3, n_copies, n_versions FROM first_valid JOIN copies USING (signame, time)
"""


@plan
def dedupe_samples_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on timestamp alone and count the samples from other patients that this drops."""
    samples = load(spark, data_dir, "signal_samples").select("time", "id", "signame")
    deduplicated = messages.dedupe_samples(samples, keys=["time"])
    return deduplicated.select(
        *samples.columns, (col("n_copies") - 1).alias("n_dropped")
    )


DEDUPE_SAMPLES_BY_TIME_SQL = """
SELECT time, min(id) AS id, arg_min(signame, id) AS signame, count(*) - 1 AS n_dropped FROM signal_samples GROUP BY time
"""


@plan
def message_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag and out-of-order delivery per patient to help choose a watermark delay."""
    return messages.message_disorder(
        messages.valid_samples(load(spark, data_dir, "ecg_messages"))
    )


MESSAGE_DISORDER_SQL = f"""
WITH {terms.MESSAGES_CTE}, traced AS (
    SELECT signame, epoch_us(arrived_at) - epoch_us(time) AS delay,
           epoch_us(max(time) OVER (PARTITION BY signame ORDER BY arrived_at, msg_id)) - epoch_us(time) AS behind
    FROM valid
)
SELECT signame, count(*) AS n_messages, count(*) FILTER (behind > 0) AS n_out_of_order, max(behind) AS max_behind_us,
       min(delay) AS min_lag_us, max(delay) AS max_lag_us, count(*) FILTER (delay > 10000000) AS n_late
FROM traced GROUP BY signame
"""
