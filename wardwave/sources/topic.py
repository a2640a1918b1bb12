"""Message topics backed by either Kafka or a directory of Parquet files.

Both provide ``msg_id``, ``shard``, ``arrived_at`` and ``value``, so every job can run on either.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from wardwave import schemas
from wardwave.sources.files import Folder, OwnedEntries, new_token
from wardwave.sources.parquet import write_parquet

# Timestamp of the sentinel record that ends a bounded stream, in microseconds. Later than any date in a message.
END_OF_INPUT = 253_403_000_000_000_000
NUM_SHARDS = 4

_PUBLISHED_SCHEMA = f"{schemas.MESSAGES}, key string, sequence bigint"
# Kafka offsets are per partition. The low bits of msg_id hold the partition to make it unique.
_PARTITION_BITS = 16
# Parsing costs far more than reading, so even a small batch should be splittable across tasks.
_ROWS_PER_GROUP = 20_000


def is_before_end_of_input(time_col: str) -> Column:
    """Return a predicate that excludes the end-of-input sentinel record."""
    return unix_micros(time_col) < END_OF_INPUT


@dataclass(frozen=True)
class FolderFeed:
    """An append-only Parquet directory read as a stream. Each batch becomes visible atomically."""

    path: str
    schema: str
    time: str

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all existing and future rows."""
        Folder(spark, self.path).make()
        return self._load(spark.readStream, self.schema)

    def is_empty(self, spark: SparkSession) -> bool:
        """Return True if nothing has been published yet."""
        return Folder(spark, self.path).holds_no_data()

    def deliver(self, df: DataFrame, last: bool = False) -> None:
        """Append rows. With ``last``, also append the end-of-input sentinel, which closes every open window."""
        self.hold_back(df.withColumn("piece", lit(0)), 1, last)[0]()

    def hold_back(
        self, df: DataFrame, num_batches: int, last: bool = True
    ) -> list[Callable[[], None]]:
        """Stage all rows in one write, batched by the ``piece`` column, and return a publish callback per batch."""
        spark = df.sparkSession
        fields = StructType.fromDDL(self.schema)
        if last:
            sentinel_cols = {
                self.time: timestamp_micros(lit(END_OF_INPUT)),
                "piece": lit(num_batches - 1),
            }
            sentinel_df = (
                spark.range(1, numPartitions=1).withColumns(sentinel_cols).drop("id")
            )
            df = df.unionByName(sentinel_df, allowMissingColumns=True)
        folder = Folder(spark, self.path)
        token = new_token()
        owned_entries = OwnedEntries(folder)
        staging_dir = owned_entries.claim(f"_{token}")
        typed_df = df.withColumns(
            {f.name: col(f.name).cast(f.dataType) for f in fields}
        )
        write_parquet(
            typed_df, folder / staging_dir, ["piece"], group_rows=_ROWS_PER_GROUP
        )

        def publish_batch(batch_index: int) -> None:
            if folder.exists(f"{staging_dir}/piece={batch_index}"):
                folder.move(
                    f"{staging_dir}/piece={batch_index}", f"{token}-{batch_index}"
                )
            if batch_index == num_batches - 1:
                owned_entries.discard(staging_dir)

        return [
            partial(publish_batch, batch_index) for batch_index in range(num_batches)
        ]

    def _load(self, reader, schema: str) -> DataFrame:
        return (
            reader.schema(schema).option("recursiveFileLookup", True).parquet(self.path)
        )


@dataclass(frozen=True)
class FolderTopic(FolderFeed):
    """A directory-backed substitute for a Kafka topic."""

    schema: str = schemas.MESSAGES
    time: str = "arrived_at"

    def publish(self, messages_df: DataFrame, last: bool = False) -> None:
        """Publish ``key``, ``sequence`` and ``value``. Forwarded messages keep their ``arrived_at`` and ``msg_id``."""
        default_cols = {
            "arrived_at": current_timestamp(),
            "msg_id": monotonically_increasing_id(),
        }
        missing_cols = {
            name: value
            for name, value in default_cols.items()
            if name not in messages_df.columns
        }
        sharded_df = _drop_null_messages(messages_df).withColumns(
            {"shard": pmod(F.hash("key"), lit(NUM_SHARDS)), **missing_cols}
        )
        self.deliver(
            sharded_df.select(*StructType.fromDDL(_PUBLISHED_SCHEMA).names), last
        )

    def contents(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far, including their ``key`` and ``sequence``."""
        return self._load(spark.read, _PUBLISHED_SCHEMA).filter(
            is_before_end_of_input(self.time)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which receives ``options``."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        """Return the connector options for subscribing."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return {**defaults, **self.options}

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe to the topic."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Publish ``key``, ``sequence`` and ``value`` with at-least-once delivery; consumers deduplicate."""
        to_kafka_records(messages_df).write.format("kafka").options(
            **self.sink_options()
        ).save()


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open a topic from ``kafka://host:port[,host:port]/name[?option=value]`` or a directory path."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(
            parts.netloc, parts.path.lstrip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(address)


def heart_rate_feed(path: str) -> FolderFeed:
    """Return a feed of the heart-rate rows appended to a table or published to a directory at ``path``."""
    return FolderFeed(path, schemas.HEART_RATES, "time")


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("msg_id"),
        col("partition").alias("shard"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector records, storing the sequence number in a header."""
    header = struct(
        lit("sequence").alias("key"),
        col("sequence").cast("string").cast("binary").alias("value"),
    )
    return _drop_null_messages(messages_df).select(
        "key", "value", array(header).alias("headers")
    )


def _drop_null_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.filter(col("value").isNotNull())
