"""Shared constants and helpers for plans."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardwave.functions.times import with_ntz_timestamps
from wardwave.sources.chunked import ChunkedTable, sample_table
from wardwave.sources.dataset import load, read_sampling_rates, table_path
from wardwave.streaming.replay import with_pieces

Plan = Callable[[SparkSession, str], DataFrame]

# Replay starts one second before DST ends in the hospital's time zone, the hardest timestamp edge case.
RECORDING_START = datetime(2024, 11, 3, 5, 59, 59, tzinfo=UTC)
# Number of loads a recorded table is split into when feeding an incremental job.
N_LOADS = 2


def plan(query: Plan) -> Plan:
    """Mark a function as a plan and convert the timestamps in its result to ``timestamp_ntz`` in UTC."""

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return with_ntz_timestamps(query(spark, data_dir))

    wrapper.is_plan = True
    return wrapper


def load_sampling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sampling rates from the metadata files in ``data_dir``."""
    return read_sampling_rates(spark, table_path(data_dir, "metadata_files"))


def recording_input_paths(data_dir: str) -> tuple[str, str, str]:
    """Return the paths of the manifest, the signal files and the metadata files."""
    return tuple(
        table_path(data_dir, name)
        for name in ("manifest_lines", "signal_lines", "metadata_files")
    )


def create_sample_table(spark: SparkSession, data_dir: str, path: str) -> ChunkedTable:
    """Create a chunked table at ``path``, seeded with the samples in ``data_dir``."""
    table = sample_table(spark, path)
    table.append_stored(load(spark, data_dir, "signal_samples"))
    return table


def split_loads_by_id(df: DataFrame) -> list[DataFrame]:
    """Split ``df`` into ``N_LOADS`` incremental loads by ascending ``id``."""
    loads_df = with_pieces(df, col("id"), N_LOADS)
    return [
        loads_df.filter(col("piece") == load_index).drop("piece")
        for load_index in range(N_LOADS)
    ]
