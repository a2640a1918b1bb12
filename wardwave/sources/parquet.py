"""Read and write plain Parquet with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardwave.session import settings

# Spark's default, INT96, has no column statistics, which prevents row group pruning on timestamp filters.
MICROSECOND_TIMESTAMP_CONF = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def read_parquet(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read Parquet, resolving columns by name. Timestamps with or without a time zone are read as UTC instants."""
    return spark.read.schema(schema).parquet(path)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    group_rows: int | None = None,
) -> None:
    """Write to a path that must not exist yet. ``group_rows`` caps the rows per row group, which is not splittable.

    Files are compressed with Zstandard unless the session configures a codec.
    """
    codec = (
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    )
    writer = (
        rows.write.option("parquet.block.row.count.limit", group_rows)
        if group_rows
        else rows.write
    )
    with settings(rows.sparkSession, MICROSECOND_TIMESTAMP_CONF):
        writer.parquet(path, partitionBy=list(partition_by) or None, compression=codec)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(struct_type.names, row)) for row in rows]),
        struct_type,
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*null_cols).limit(0)
