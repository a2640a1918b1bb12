"""Read and write the sample and heart-rate tables in a relational database using Spark's JDBC source."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from wardwave.functions.times import (
    from_micros,
    with_ltz_timestamps,
    with_ntz_timestamps,
)
from wardwave.operators.ordering import first_per_key
from wardwave.schemas import PATIENT_TIME_KEY
from wardwave.sources.parquet import create_empty_df

# Session settings with this prefix, such as spark.wardwave.jdbc.url, are passed through as JDBC options.
JDBC_CONF_PREFIX = "spark.wardwave.jdbc."

_DEFAULT_JDBC_OPTIONS = {
    "preferTimestampNTZ": "true",
    "numPartitions": "16",
    "fetchsize": "10000",
    "batchsize": "10000",
    "createTableColumnTypes": "signame VARCHAR(50)",
}


def is_configured(spark: SparkSession) -> bool:
    """Return whether a JDBC URL is configured on the session."""
    return spark.conf.get(f"{JDBC_CONF_PREFIX}url", None) is not None


class DatabaseTable:
    """A JDBC table keyed by patient and timestamp, with timestamps stored in UTC. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, name: str, schema: str):
        if not is_configured(spark):
            raise ValueError(f"no database is configured; set {JDBC_CONF_PREFIX}url")
        self.spark = spark
        self.name = name
        self.schema = schema
        self._fields = StructType.fromDDL(schema)
        jdbc_conf = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONF_PREFIX)
        }
        self._options = _DEFAULT_JDBC_OPTIONS | {
            key.removeprefix(JDBC_CONF_PREFIX): value
            for key, value in jdbc_conf.items()
        }

    def create(self) -> DatabaseTable:
        """Create the table if it does not exist."""
        self.append(create_empty_df(self.spark, self.schema))
        return self

    def stored_schema(self) -> StructType:
        """Return the table schema as defined in the database."""
        return self._reader().load().schema

    def read(self) -> DataFrame:
        """Read all rows over parallel JDBC connections, range-partitioned by ``id``."""
        min_id, max_id = self._extremes("id")
        if min_id is None:
            return self._declared(self._reader().load())
        return self._declared(
            self._reader()
            .options(partitionColumn="id", lowerBound=min_id, upperBound=max_id)
            .load()
        )

    def read_newest(self, lookback: timedelta) -> DataFrame:
        """Read the rows within ``lookback`` of the latest timestamp, pushing the filter down to the database."""
        _, max_time = self._extremes("time")
        return (
            self._between(max_time - lookback, max_time)
            if max_time
            else create_empty_df(self.spark, self.schema)
        )

    def append(self, df: DataFrame) -> None:
        """Insert all rows of ``df``, using one transaction per task."""
        ntz_df = with_ntz_timestamps(df.select(*self._fields.names))
        ntz_df.write.format("jdbc").options(**self._options, dbtable=self.name).mode(
            "append"
        ).save()

    def append_new(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Insert the first row per key by ``order``, skipping existing keys."""
        min_us, max_us = df.agg(
            F.min(unix_micros("time")), F.max(unix_micros("time"))
        ).first()
        if min_us is not None:
            existing_df = self._between(from_micros(min_us), from_micros(max_us))
            self.append(
                first_per_key(df, PATIENT_TIME_KEY, order).join(
                    existing_df, list(PATIENT_TIME_KEY), "left_anti"
                )
            )

    def _reader(self, relation: str | None = None) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self._options, dbtable=relation or self.name
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        return with_ltz_timestamps(df).select(
            *[col(f.name).cast(f.dataType).alias(f.name) for f in self._fields]
        )

    def _between(self, start: datetime, end: datetime) -> DataFrame:
        lower_bound, upper_bound = (
            f"{{ts '{timestamp.replace(tzinfo=None).isoformat(' ')}'}}"
            for timestamp in (start, end)
        )
        query = f"(SELECT * FROM {self.name} WHERE {self._quoted('time')} BETWEEN {lower_bound} AND {upper_bound}) spanned"
        return self._declared(self._reader(query).load())

    def _extremes(self, name: str) -> tuple:
        quoted_name = self._quoted(name)
        return (
            self._reader(
                f"(SELECT MIN({quoted_name}) AS low, MAX({quoted_name}) AS high FROM {self.name}) ends"
            )
            .load()
            .first()
        )

    def _quoted(self, name: str) -> str:
        db_column = next(
            column for column in self.stored_schema().names if column.lower() == name
        )
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        ).quoteIdentifier(db_column)
