"""Run the end-to-end pipeline: signal files, topic, sample table, heart-rate table and monitor."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wardwave.jobs.publish import lines_to_messages, read_timed_lines
from wardwave.operators.monitor import TRAILING, latest_samples
from wardwave.operators.ordering import last_per_key
from wardwave.schemas import HR_COLUMNS, READING_ORDER
from wardwave.sources.chunked import heart_rate_table, sample_table
from wardwave.sources.topic import FolderTopic
from wardwave.streaming.heart_rate import heart_rate_stream
from wardwave.streaming.ingest import ingest_stream
from wardwave.streaming.runner import run_to_completion


def run_service(
    spark: SparkSession,
    manifest: str,
    signals: str,
    metadata: str,
    workspace: str,
    start: datetime,
) -> DataFrame:
    """Replay the manifest's recordings through both consumers; return row counts and the latest heart rate for each.

    Each message's arrival time equals its sample time, as with a live bedside feed, so there is no late data.
    All tables are written under ``workspace``. A rerun on it skips publishing and resumes from the checkpoints.
    """
    topic = FolderTopic(f"{workspace}/topic")
    samples_path = f"{workspace}/signal_samples"
    heart_rate_path = f"{workspace}/inst_hr"
    lines_df = read_timed_lines(spark, manifest, signals, metadata, start)
    if topic.is_empty(spark):
        topic.publish(
            lines_to_messages(lines_df).withColumnRenamed("time", "arrived_at"),
            last=True,
        )
    checkpoint_dir = f"{workspace}/checkpoints"
    run_to_completion(
        lambda: ingest_stream(
            spark,
            topic.path,
            samples_path,
            f"{workspace}/quarantine",
            f"{checkpoint_dir}/ingest",
            None,
        ),
        lambda: heart_rate_stream(
            spark,
            topic.path,
            metadata,
            heart_rate_path,
            f"{checkpoint_dir}/heart_rate",
            None,
        ),
    )

    samples_table = sample_table(spark, samples_path)
    stage_dfs = {
        "n_published": topic.contents(spark).withColumnRenamed("key", "signame"),
        "n_stored": samples_table.read(),
        "n_recent": latest_samples(samples_table.read_newest(TRAILING)),
    }
    count_dfs = [
        df.groupBy("signame").agg(count("*").alias(name))
        for name, df in stage_dfs.items()
    ]
    latest_hr_df = last_per_key(
        heart_rate_table(spark, heart_rate_path).read(),
        ["signame"],
        READING_ORDER,
        count("*").alias("n_hr_rows"),
    )
    signames_df = lines_df.select("signame").distinct()
    return (
        reduce(
            lambda left, right: left.join(right, "signame", "left"),
            [*count_dfs, latest_hr_df],
            signames_df,
        )
        .fillna(0, [*stage_dfs, "n_hr_rows"])
        .select(
            "signame", "n_published", "n_stored", "n_hr_rows", "n_recent", *HR_COLUMNS
        )
    )
