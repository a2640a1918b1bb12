"""Skew-resistant joins between a large table and a lookup table with one row per key, such as patient attributes.

A plain join sends all rows for a hot key to one task, and adaptive query execution (AQE) cannot split that
partition when the lookup comes from an aggregation or the result feeds one. An unconditional broadcast fails
once there are too many patients, so the join strategy is chosen from the lookup's measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)

_N_SALTS = 1000
_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] = ("signame",),
    how: str = "left",
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join that handles skew in ``on[0]``.

    The lookup is broadcast if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise
    both sides are shuffled so that AQE can split skewed partitions. Only if AQE skew handling is disabled is
    ``df`` scanned an extra time to find the hot keys (at most ``_N_SALTS``), which are then salted.
    """
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if broadcast_threshold >= 0 and _size_in_bytes(lookup) <= broadcast_threshold:
        return df.join(broadcast(lookup), list(on), how)
    if df.isStreaming:
        return df.join(lookup, list(on), how)
    if all(df.sparkSession.conf.get(name).lower() == "true" for name in _SKEW_SETTINGS):
        # An extra join key avoids sharing a shuffle with an aggregation, which would prevent AQE skew splitting.
        hash_key = F.hash(col(on[0]).cast("string"))
        return (
            df.withColumn("_key", hash_key)
            .join(lookup.withColumn("_key", hash_key), [*on, "_key"], how)
            .drop("_key")
        )
    is_hot_key = col(on[0]).isin(df.freqItems([on[0]], 1 / _N_SALTS).first()[0])
    salted_df = df.withColumn(
        "_salt", when(is_hot_key, spark_partition_id() % _N_SALTS).otherwise(0)
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot_key, _N_SALTS - 1).otherwise(0)))
    )
    return salted_df.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame without nested columns. Only string columns need evaluating."""
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return (
        df.agg(F.sum(sum(string_sizes, lit(8 * (len(df.columns) + 1))))).first()[0] or 0
    )
