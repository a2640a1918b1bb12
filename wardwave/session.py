"""SparkSession builders and temporary configuration overrides."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_JVM_THROUGHPUT_OPTIONS = (
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)
# Session config is shared across threads, so serialize changes to the file listing parallelism.
_LISTING_LOCK = RLock()


def local_session(
    cores: int, memory: str = "8g", extra: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for a single machine. On a cluster, configure it with ``spark-submit`` instead."""
    conf = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _JVM_THROUGHPUT_OPTIONS,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        # Signals compress to a few bytes per row, so even a small file is worth splitting across all cores.
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Each micro-batch runs several queries, whose generated classes overflow the default codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(extra or {}),
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("wardwave")
        .config(map=conf)
        .getOrCreate()
    )


def job_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, falling back to a local session on all cores."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    return local_session(os.cpu_count() or 1)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to two tasks per core for scans created in the block. Spark defaults to one task per path."""
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        )
    }
    with _LISTING_LOCK, settings(spark, unless_set(spark, listing_conf)):
        yield


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Use small input splits for jobs run in the block, unless the session already sets the split sizes.

    A stored sample takes only a few bytes, so shuffling the rows of a default-sized split would spill to disk.
    """
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.openCostInBytes": "128k",
    }
    with settings(spark, unless_set(spark, split_conf)):
        yield


def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not already set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
