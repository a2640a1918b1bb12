"""Jobs that build the monitor's main view from the stored tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wardwave.operators.monitor import TRAILING, latest_hr, monitor_snapshot
from wardwave.schemas import HEART_RATES
from wardwave.sources.chunked import ChunkedTable
from wardwave.sources.files import Folder
from wardwave.sources.parquet import write_parquet
from wardwave.sources.stored import (
    is_database_location,
    is_chunked,
    read_latest_samples,
    read_table,
)
from wardwave.sources.versions import Versions

SNAPSHOT_SCHEMA = "signame string, time timestamp, pos bigint, ecg1 float, ecg2 float, ecg3 float, avg_hr int"

_MERGED = "_folded"


def current_snapshot(
    spark: SparkSession, samples: str, heart_rates: str, trailing: timedelta = TRAILING
) -> DataFrame:
    """Return the recent signal and latest heart rate for each active patient.

    If the sample table is chunked, only its latest chunks are read.
    """
    recent_df = read_latest_samples(spark, samples, trailing)
    return monitor_snapshot(
        recent_df, read_table(spark, heart_rates, HEART_RATES), trailing
    )


def refresh_monitor(
    spark: SparkSession,
    samples: str,
    heart_rates: str,
    snapshots: str,
    trailing: timedelta = TRAILING,
) -> None:
    """Publish the monitor view as a new version of ``snapshots``. The cost is independent of history size."""
    publish_snapshot(
        read_latest_samples(spark, samples, trailing), heart_rates, snapshots, trailing
    )


def publish_snapshot(
    recent_df: DataFrame, heart_rates: str, snapshots: str, trailing: timedelta
) -> None:
    """Publish a snapshot combining the samples in ``recent_df`` with the latest heart rates."""
    heart_rates_df = read_latest_rates(
        recent_df.sparkSession, heart_rates, f"{snapshots}/current-rates"
    )
    Versions(recent_df.sparkSession, snapshots).write(
        monitor_snapshot(recent_df, heart_rates_df, trailing)
    )


def read_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    """Read the latest complete snapshot."""
    return Versions(spark, snapshots).read(SNAPSHOT_SCHEMA)


def read_latest_rates(spark: SparkSession, heart_rates: str, memory: str) -> DataFrame:
    """Return heart-rate rows that include each patient's latest reading, or no rows before the table's first write.

    For chunked tables, one row per patient is persisted at ``memory`` and updated incrementally from files added to
    the latest chunk and any other chunk whose folder has changed. The merge keeps the latest row, so reprocessing
    is idempotent. Other table types do not support change tracking and are read in full.
    """
    if is_database_location(heart_rates) or not is_chunked(spark, heart_rates):
        return read_table(spark, heart_rates, HEART_RATES, may_be_absent=True)
    table = ChunkedTable(spark, heart_rates, HEART_RATES)
    state = Versions(spark, memory, keep=3)
    *older_chunks, latest_chunk = table.chunks() or [0]
    listing = {
        "chunks": {str(chunk): table.changed_at(chunk) for chunk in older_chunks},
        "files": table.files(latest_chunk),
    }
    checkpoint = (
        Folder(spark, path).read_note(_MERGED)
        if (path := state.current())
        else {"chunks": {}, "files": []}
    )
    if listing != checkpoint:
        changed_df = table.read_chunks(
            int(chunk)
            for chunk, _ in listing["chunks"].items() - checkpoint["chunks"].items()
        )
        added_df = table.read_files(set(listing["files"]) - set(checkpoint["files"]))
        latest_df = latest_hr(
            state.read(HEART_RATES).unionByName(changed_df).unionByName(added_df)
        )
        with state.publishing() as path:
            write_parquet(latest_df, path)
            Folder(spark, path).write_note(_MERGED, listing)
    return state.read(HEART_RATES)
