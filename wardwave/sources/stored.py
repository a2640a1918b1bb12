"""Open stored tables by location: either a directory path or ``db:<table>`` in the configured database."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardwave.schemas import HEART_RATES, SAMPLES
from wardwave.sources.chunked import (
    CHUNK_WIDTH_FILE,
    ChunkedTable,
    heart_rate_table,
    sample_table,
)
from wardwave.sources.database import DatabaseTable
from wardwave.sources.files import Folder
from wardwave.sources.parquet import create_empty_df, read_parquet, write_parquet
from wardwave.sources.versions import Versions

DATABASE_PREFIX = "db:"

# Both types support full reads, reads of the latest rows, and appends that skip existing keys.
KeyedTable = ChunkedTable | DatabaseTable

# Maps each declared type to the stored types accepted in its place.
_COMPATIBLE_TYPES = {"bigint": {"int", "smallint"}, "timestamp": {"timestamp_ntz"}}
# Some JDBC dialects report a 4-byte real as a double.
_REPORT_COMPATIBLE_TYPES = {**_COMPATIBLE_TYPES, "float": {"double"}}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has an incompatible type."""


def read_table(
    spark: SparkSession, location: str, schema: str, may_be_absent: bool = False
) -> DataFrame:
    """Validate a table against ``schema`` and read the declared columns by name.

    A directory may contain a chunked table, numbered versions or plain Parquet. With ``may_be_absent``, a
    missing or empty directory is read as an empty DataFrame.
    """
    if is_database_location(location) or is_chunked(spark, location):
        table = (
            _open_database_table(spark, location, schema)
            if is_database_location(location)
            else ChunkedTable(spark, location, schema)
        )
        _validate_schema(
            table.stored_schema() or StructType.fromDDL(schema), schema, location
        )
        return table.read()
    if may_be_absent and Folder(spark, location).holds_no_data():
        return create_empty_df(spark, schema)
    path = Versions.resolve(spark, location)
    _validate_schema(spark.read.parquet(path).schema, schema, location)
    return read_parquet(spark, schema, path).select(*StructType.fromDDL(schema).names)


def write_table(df: DataFrame, location: str) -> None:
    """Write ``df`` unchanged to a new Parquet directory, or append it to a database table."""
    if is_database_location(location):
        _open_database_table(df.sparkSession, location, df.schema.toDDL()).append(df)
    else:
        write_parquet(df, location)


def open_samples(spark: SparkSession, location: str) -> KeyedTable:
    """Open the sample table at ``location`` for appending."""
    return (
        _open_database_table(spark, location, SAMPLES).create()
        if is_database_location(location)
        else sample_table(spark, location)
    )


def open_existing_sample_table(spark: SparkSession, path: str) -> ChunkedTable:
    """Open a chunked sample table. Raises if missing, so maintenance cannot mistake a wrong path for an empty table."""
    table = sample_table(spark, path)
    if stored_schema := table.stored_schema():
        _validate_schema(stored_schema, SAMPLES, path)
    elif not is_chunked(spark, path):
        raise FileNotFoundError(f"there is no chunked table at {path}")
    return table


def open_heart_rates(spark: SparkSession, location: str) -> KeyedTable:
    """Open the heart-rate table at ``location`` for appending."""
    if is_database_location(location):
        return _open_database_table(spark, location, HEART_RATES).create()
    return heart_rate_table(spark, location)


def read_latest_samples(
    spark: SparkSession, location: str, lookback: timedelta
) -> DataFrame:
    """Read at least the samples within ``lookback`` of the latest, pruning older ones where the table type allows."""
    if is_database_location(location):
        return _open_database_table(spark, location, SAMPLES).read_newest(lookback)
    if is_chunked(spark, location):
        return sample_table(spark, location).read_newest(lookback)
    return read_table(spark, location, SAMPLES)


def is_database_location(location: str) -> bool:
    """Return whether ``location`` refers to a database table."""
    return location.startswith(DATABASE_PREFIX)


def is_chunked(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a chunked table."""
    return Folder(spark, path).exists(CHUNK_WIDTH_FILE)


def _open_database_table(
    spark: SparkSession, location: str, schema: str
) -> DatabaseTable:
    return DatabaseTable(spark, location.removeprefix(DATABASE_PREFIX), schema)


def _validate_schema(
    stored_schema: StructType, expected_schema: str, location: str
) -> None:
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored_schema
    }
    compatible_types = (
        _REPORT_COMPATIBLE_TYPES
        if is_database_location(location)
        else _COMPATIBLE_TYPES
    )
    for field in StructType.fromDDL(expected_schema):
        expected_type = field.dataType.simpleString()
        if field.name not in stored_types:
            raise SchemaError(f"{location} has no column {field.name}")
        if stored_types[field.name] not in {
            expected_type,
            *compatible_types.get(expected_type, ()),
        }:
            raise SchemaError(
                f"{location} holds {field.name} as {stored_types[field.name]}, not as {expected_type}"
            )
