"""Load corpus tables from a data directory and materialize intermediate tables in the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwave.sources.dataset import table_path
from wardwave.sources.scratch import scratch_path


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the Parquet table ``table_name`` in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a Parquet table and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, a table is compressed and has a known size. Spark therefore broadcasts it only if it is
    within the broadcast threshold, and otherwise plans a regular shuffle join, whose skewed partitions AQE can split.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
