"""Operators that compare consecutive stored samples, including across minute boundaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wardwave.functions.columns import any_of, finite_or_null, floor_div, is_finite
from wardwave.functions.times import SECOND, micros, micros_between, time_bucket_index
from wardwave.operators.leads import SAMPLE_BLOCK
from wardwave.operators.metadata import attach_sampling_rate
from wardwave.operators.ordering import merge_runs, with_overlapping_blocks
from wardwave.schemas import LEADS


def signal_gaps(
    samples: DataFrame, sampling_rates: DataFrame, min_steps: float = 1.5
) -> DataFrame:
    """Find gaps where a patient's consecutive samples are more than ``min_steps`` sampling periods apart."""
    bucketed = samples.select(
        "signame", "time", time_bucket_index("time", SAMPLE_BLOCK).alias("_block")
    )
    block_window = Window.partitionBy("signame", "_block").orderBy("time")
    intra_block = bucketed.select(
        "signame",
        lag("time").over(block_window).alias("gap_start"),
        col("time").alias("gap_end"),
    )
    cross_block = (
        bucketed.groupBy("signame", "_block")
        .agg(F.min("time").alias("gap_end"), F.max("time").alias("_last"))
        .withColumn(
            "gap_start",
            lag("_last").over(Window.partitionBy("signame").orderBy("_block")),
        )
        .select(*intra_block.columns)
    )
    gap_microsteps = micros_between("gap_start", "gap_end") * col("fs")
    return (
        attach_sampling_rate(intra_block.unionByName(cross_block), sampling_rates)
        .filter(gap_microsteps > min_steps * 1e6)
        .select(
            *intra_block.columns,
            ((gap_microsteps / 1e6 + 0.5).try_cast("long") - 1).alias("n_missing"),
        )
    )


def flatline_episodes(
    samples: DataFrame,
    min_duration: timedelta = SECOND,
    max_gap: timedelta = SECOND / 10,
) -> DataFrame:
    """Find runs of at least ``min_duration`` in which a lead has a constant finite value.

    Each block is sorted once for all three leads. Only runs that already meet the minimum duration, or
    that may continue in another block, are passed to the cross-block merge.
    """
    block_window = Window.partitionBy("signame", "_block").orderBy("time")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    prev_time = lag("time").over(block_window)
    next_time = F.lead("time").over(block_window)
    prev_within_gap = micros_between(prev_time, "time") <= micros(max_gap)
    next_within_gap = micros_between("time", next_time) <= micros(max_gap)

    def is_run_boundary(within_gap: Column, lead: str, offset: int) -> Column:
        return ~(
            within_gap & (lag(lead, offset).over(block_window) == col(lead))
        ).eqNullSafe(True)

    def get_run_start(lead: str, col_name: str) -> Column:
        return F.max(when(col(f"{lead}_starts"), col(col_name))).over(running_window)

    def is_candidate_run(lead: str) -> Column:
        meets_min_duration = micros_between(f"{lead}_time", "time") >= micros(
            min_duration
        )
        at_block_boundary = (col(f"{lead}_row") == 1) | col("closes_block")
        return (
            col(f"{lead}_ends")
            & is_finite(lead)
            & (meets_min_duration | at_block_boundary)
        )

    def build_run(lead: str) -> Column:
        return struct(
            is_candidate_run(lead).alias("is_piece"),
            lit(lead).alias("lead"),
            col(lead).alias("mv"),
            col(f"{lead}_time").alias("start_time"),
            (col("row") - col(f"{lead}_row") + 1).alias("n_samples"),
            (col(f"{lead}_row") == 1).alias("opens_block"),
        )

    partial_runs = (
        samples.select(
            "signame",
            "time",
            *LEADS,
            time_bucket_index("time", max(SAMPLE_BLOCK, max_gap)).alias("_block"),
        )
        .withColumns(
            {
                "row": row_number().over(block_window),
                "closes_block": next_time.isNull(),
                **{
                    f"{lead}_starts": is_run_boundary(prev_within_gap, lead, 1)
                    for lead in LEADS
                },
                **{
                    f"{lead}_ends": is_run_boundary(next_within_gap, lead, -1)
                    for lead in LEADS
                },
            }
        )
        .withColumns(
            {
                f"{lead}_{name}": get_run_start(lead, name)
                for lead in LEADS
                for name in ("time", "row")
            }
        )
        .filter(any_of(is_candidate_run(lead) for lead in LEADS))
        .select(
            "signame",
            col("time").alias("end_time"),
            "closes_block",
            inline(array(*map(build_run, LEADS))),
        )
        .filter("is_piece")
    )
    return (
        merge_runs(
            partial_runs,
            ["signame", "lead"],
            "mv",
            max_gap,
            F.sum("n_samples").alias("n_samples"),
        )
        .filter(micros_between("start_time", "end_time") >= micros(min_duration))
        .select("signame", "lead", "start_time", "end_time", "n_samples", "mv")
    )


def resample_leads(
    samples: DataFrame, step: timedelta = SECOND / 250, max_gap: timedelta = SECOND / 40
) -> DataFrame:
    """Linearly interpolate all patients' leads onto a shared ``step`` grid, skipping gaps longer than ``max_gap``."""
    block_window = Window.partitionBy("signame", "_block").orderBy("time")
    end = col("_end")
    start = col("_start")
    grid_time = col("_tick") * micros(step)
    # Each sample generates the grid points in the interval (previous sample time, current sample time].
    first_tick = (
        floor_div(
            when(end - start <= micros(max_gap), start).otherwise(end - 1), micros(step)
        )
        + 1
    )
    last_tick = floor_div(end, micros(step))

    def interpolate(lead: str) -> Column:
        mv = finite_or_null(lead).cast("double")
        prev_mv = finite_or_null(f"_{lead}").cast("double")
        return when(grid_time == end, mv).otherwise(
            prev_mv + (mv - prev_mv) * (grid_time - start) / (end - start)
        )

    return (
        with_overlapping_blocks(
            samples.select("signame", "time", *LEADS),
            max(SAMPLE_BLOCK, max_gap),
            behind=max_gap,
        )
        .withColumn("_end", unix_micros("time"))
        .withColumns(
            {
                "_start": lag(end).over(block_window),
                **{f"_{lead}": lag(lead).over(block_window) for lead in LEADS},
            }
        )
        .filter("_own")
        .withColumn(
            "_tick",
            explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
        )
        .select(
            "signame",
            timestamp_micros(grid_time).alias("time"),
            *[interpolate(lead).alias(lead) for lead in LEADS],
        )
    )
