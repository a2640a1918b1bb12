"""Jobs that publish recordings and stored samples to a topic. Messages are keyed by patient."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from wardwave.operators.messages import encode_messages
from wardwave.operators.recordings import select_leads, split_leads, timestamp_lines
from wardwave.schemas import LEADS, SAMPLES
from wardwave.sources.dataset import read_sampling_rates
from wardwave.sources.parquet import create_empty_df
from wardwave.sources.stored import read_table
from wardwave.sources.text_files import read_file_lines, read_manifest
from wardwave.sources.topic import FolderTopic, open_topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Counts of published and skipped lines from the manifest's signal files."""

    n_published: int
    n_skipped: int


def read_timed_lines(
    spark: SparkSession, manifest: str, signals: str, metadata: str, start: datetime
) -> DataFrame:
    """Read the manifest's signal files and timestamp each line from ``start`` using its record's sampling rate."""
    lines_df = read_file_lines(spark, signals)
    sampling_rates_df = read_sampling_rates(spark, metadata)
    return timestamp_lines(
        lines_df, read_manifest(spark, manifest), sampling_rates_df, start
    )


def lines_to_messages(lines_df: DataFrame) -> DataFrame:
    """Encode each timestamped line that has three leads as a message, keeping its sample ``time``."""
    return encode_messages(select_leads(lines_df)).select(
        col("signame").alias("key"), col("idx").alias("sequence"), "value", "time"
    )


def publish_recordings(
    spark: SparkSession,
    manifest: str,
    signals: str,
    metadata: str,
    topic: str,
    start: datetime | None = None,
) -> PublishReport:
    """Publish the manifest's signal files, timestamped from ``start`` (default: now) at each record's sampling rate."""
    lines_df = read_timed_lines(
        spark, manifest, signals, metadata, start or datetime.now(UTC)
    )
    open_topic(topic).publish(lines_to_messages(lines_df))
    is_skipped = col(LEADS[-1]).isNull() | col("time").isNull()
    report = PublishReport(
        *split_leads(lines_df).agg(count_if(~is_skipped), count_if(is_skipped)).first()
    )
    log.info("published %d lines and skipped %d", report.n_published, report.n_skipped)
    return report


def publish_samples(spark: SparkSession, samples: str, topic: str) -> None:
    """Publish a stored sample table for reprocessing, using each row's ``id`` as the message sequence number."""
    messages_df = encode_messages(read_table(spark, samples, SAMPLES))
    open_topic(topic).publish(
        messages_df.select(
            col("signame").alias("key"), col("id").alias("sequence"), "value"
        )
    )


def end_topic(spark: SparkSession, topic: str) -> None:
    """Signal end of stream on a folder topic so that consumers close their final windows."""
    target_topic = open_topic(topic)
    if not isinstance(target_topic, FolderTopic):
        raise ValueError("only a folder topic can end")
    target_topic.deliver(create_empty_df(spark, target_topic.schema), last=True)
