"""Helpers for starting streaming queries. An ``interval`` of None processes all available data and then stops."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardwave.functions import times
from wardwave.session import settings, unless_set
from wardwave.sources.parquet import MICROSECOND_TIMESTAMP_CONF

# Micro-batch trigger interval for ingestion and the monitor.
BATCH_INTERVAL = 2 * times.SECOND

BatchHandler = Callable[[DataFrame, int], None]


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Call ``handler`` on every micro-batch. Delivery is at-least-once: a batch may be replayed after a failure."""

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming disables adaptive query execution (AQE), but the handlers run batch jobs that need it to handle skew.
        with settings(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            handler(batch_df, batch_id)

    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_with_aqe),
        checkpoint,
        interval,
    )


def write_parquet_stream(
    stream_df: DataFrame,
    target: str,
    time_col: str,
    checkpoint: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Append every row exactly once to a Parquet table partitioned by the UTC date of ``time_col``."""
    dated_df = stream_df.withColumn(
        "day",
        date_from_unix_date(times.time_bucket_index(time_col, times.DAY).cast("int")),
    )
    writer = (
        dated_df.writeStream.format("parquet").partitionBy("day").option("path", target)
    )
    return _start_query(stream_df.sparkSession, writer, checkpoint, interval)


def run_to_completion(*query_factories: Callable[[], StreamingQuery]) -> None:
    """Run queries concurrently and wait for all of them to terminate. If one fails, none is left running."""
    with ExitStack() as stack:
        queries = []
        for start in query_factories:
            queries.append(start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: timedelta | None,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": times.format_interval(interval)}
    )
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with settings(spark, {**unless_set(spark, defaults), **MICROSECOND_TIMESTAMP_CONF}):
        return (
            writer.outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
