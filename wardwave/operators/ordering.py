"""Order-dependent operators that tolerate key skew.

``Window.partitionBy("signame")`` sends a patient's whole history to one task, and one long-term patient
may account for a third of a table. These operators split each key's rows into ordered blocks, process
the blocks in parallel, and combine the results using one summary row per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline_outer,
    lag,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from wardwave.functions.columns import ColumnOrName, column
from wardwave.functions.times import (
    micros,
    micros_between,
    add_duration,
    time_bucket_index,
)
from wardwave.sources.scratch import checkpoint_to_scratch

# Approximate number of narrow rows that one task can comfortably sort in memory.
ROWS_PER_SORT = 1_000_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any ``agg_exprs`` computed over all of the key's rows.

    Duplicates are reduced map-side. The remaining columns break ties, so the result is deterministic on retry.
    """
    return _extreme_per_key(F.min, df, keys, order, agg_exprs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row."""
    return _extreme_per_key(F.max, df, keys, order, agg_exprs)


def numbered(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    name: str = "pos",
) -> DataFrame:
    """Add a 1-based row number per key. ``block`` must be non-decreasing when sorted by ``order``."""
    bucketed_df = df.withColumn("_block", block)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    offsets_df = block_offsets(
        bucketed_df.groupBy(*keys, "_block").count(), keys, ["_block"]
    )
    return (
        bucketed_df.withColumn("_inside", row_number().over(block_window))
        .join(offsets_df, [*keys, "_block"])
        .select(*df.columns, (col("_offset") + col("_inside")).alias(name))
    )


def number_rows_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str = "pos"
) -> DataFrame:
    """Like :func:`numbered`, for data with no column that yields evenly sized blocks. ``order`` must have no ties.

    The blocks are Spark range partitions, checkpointed so that every downstream read sees the same boundaries.
    """
    partitioned_df = checkpoint_to_scratch(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    block_sizes = partitioned_df.groupBy(*keys, "_block").agg(
        count("*").alias("count"), F.min("_serial").alias("_first")
    )
    return partitioned_df.join(
        block_offsets(block_sizes, keys, ["_block"]), [*keys, "_block"]
    ).select(
        *df.columns, (col("_offset") + col("_serial") - col("_first") + 1).alias(name)
    )


def block_offsets(
    block_sizes: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Replace each block's ``count`` with ``_offset``, the number of rows in the key's preceding blocks."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return block_sizes.withColumn(
        "_offset", F.sum("count").over(cumulative_window) - col("count")
    ).drop("count")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add the max non-null ``value`` over the key's preceding rows.

    ``block`` must be non-decreasing when sorted by ``order``. If ``value`` is a struct that starts with the
    order columns, this acts as ``lag`` or as an as-of lookup with unbounded lookback.
    """
    bucketed_df = df.withColumns({"_block": block, "_value": column(value)})
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_df = (
        bucketed_df.groupBy(*keys, "_block")
        .agg(F.max("_value").alias("_value"))
        .select(
            *keys, "_block", F.max("_value").over(preceding_blocks).alias("_carried")
        )
    )
    return (
        bucketed_df.withColumn("_inside", F.max("_value").over(preceding_rows))
        .join(preceding_max_df, [*keys, "_block"])
        .select(*df.columns, greatest("_inside", "_carried").alias(name))
    )


def with_overlapping_blocks(
    df: DataFrame, width: timedelta, behind: timedelta, ahead: timedelta = timedelta(0)
) -> DataFrame:
    """Assign rows to ``time`` blocks (``_block``), padding each with copies of the rows ``behind`` and ``ahead`` of it.

    A window partitioned by key and ``_block`` can then look that far past the block boundaries.
    Filter on ``_own`` afterwards to drop the copies.
    """
    block_indices = sequence(
        time_bucket_index(add_duration("time", -ahead), width),
        time_bucket_index(add_duration("time", behind), width),
    )
    return df.withColumn("_block", explode(block_indices)).withColumn(
        "_own", col("_block") == time_bucket_index("time", width)
    )


def merge_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_gap: timedelta,
    *agg_exprs: Column,
) -> DataFrame:
    """Merge runs that were split at block boundaries (gaps and islands).

    Each partial run has ``start_time``, ``end_time``, a ``value_col`` that is constant within a run, and the
    flags ``opens_block`` and ``closes_block``. Blocks must be at least ``max_gap`` wide.
    """
    is_at_boundary = col("opens_block") | col("closes_block")
    run_window = Window.partitionBy(*keys, "_alone").orderBy("start_time")
    is_continuation = (
        col("opens_block")
        & lag("closes_block").over(run_window)
        & (col(value_col) == lag(value_col).over(run_window))
        & (
            micros_between(lag("end_time").over(run_window), "start_time")
            <= micros(max_gap)
        )
    )
    return (
        partial_runs.withColumn("_alone", when(~is_at_boundary, col("start_time")))
        .withColumn("_starts", when(is_continuation, 0).otherwise(1))
        .withColumn(
            "_run",
            F.sum("_starts").over(run_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "_alone", "_run", value_col)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *agg_exprs,
        )
        .drop("_alone", "_run")
    )


def range_partition(df: DataFrame, *order: ColumnOrName, n_rows: int = 0) -> DataFrame:
    """Range-partition by ``order``. If ``n_rows`` is given, use enough partitions to sort each in memory."""
    min_partitions = math.ceil(n_rows / ROWS_PER_SORT)
    if min_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(min_partitions, *order)
    return df.repartitionByRange(*order)


def range_partition_and_sort(
    df: DataFrame, *order: ColumnOrName, n_rows: int = 0
) -> DataFrame:
    """Range-partition and sort within partitions, so that output files are numbered in ``order``."""
    return range_partition(df, *order, n_rows=n_rows).sortWithinPartitions(*order)


def prevent_filter_pushdown(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Prevent downstream filters on the ``names`` columns from being pushed below the projection that defines them.

    A pushed-down filter inlines every expression it references, so the same text would be parsed repeatedly.
    """
    other_cols = [name for name in df.columns if name not in names]
    return df.select(*other_cols, inline_outer(array(struct(*names)))).select(
        *df.columns
    )


def _extreme_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    sort_cols = [
        name for name in dict.fromkeys([*order, *df.columns]) if name not in keys
    ]
    # Put timestamp keys first: this is a sort-based aggregation, which is fast when the first key's 8-byte prefixes differ.
    dtypes = dict(df.dtypes)
    group_keys = sorted(keys, key=lambda key: dtypes[key] != "timestamp")
    aggregated_df = df.groupBy(*group_keys).agg(
        agg_func(struct(*sort_cols)).alias("_row"), *agg_exprs
    )
    return aggregated_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns],
        *aggregated_df.columns[len(keys) + 1 :],
    )
