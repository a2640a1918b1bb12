"""Heart-rate alarms over readings (``signame``, ``time``, ``hr``)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    when,
)

from wardwave.functions.columns import floor_div
from wardwave.functions.times import SECOND, micros, micros_between, time_bucket_index
from wardwave.operators.lookups import join_lookup
from wardwave.operators.ordering import merge_runs
from wardwave.operators.readings import READING_BLOCK

ALARM_STATE_SCHEMA = "signame string, last_time timestamp, n_transitions bigint"


def hr_alarm_episodes(
    readings: DataFrame,
    low: float = 50,
    high: float = 100,
    min_readings: int = 3,
    max_gap: timedelta = 90 * SECOND,
) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings above ``high`` or below ``low``.

    ``sounded_at`` is the timestamp at which the run reached ``min_readings``.
    """
    block_window = Window.partitionBy("signame", "_block").orderBy("time")
    continues_run = (col("kind") == lag("kind").over(block_window)) & (
        micros_between(lag("time").over(block_window), "time") <= micros(max_gap)
    )
    extreme_hr = when(col("kind") == "high", F.max("hr")).otherwise(F.min("hr"))
    partial_runs = (
        readings.withColumn(
            "kind", when(col("hr") > high, "high").when(col("hr") < low, "low")
        )
        .withColumn("_block", time_bucket_index("time", max(READING_BLOCK, max_gap)))
        .withColumns(
            {
                "_starts": when(continues_run, 0).otherwise(1),
                "opens_block": lag("time").over(block_window).isNull(),
                "closes_block": lead("time").over(block_window).isNull(),
            }
        )
        .withColumn("_run", F.sum("_starts").over(block_window))
        .filter(col("kind").isNotNull())
        .groupBy("signame", "_block", "_run", "kind")
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            count("*").alias("n_readings"),
            extreme_hr.alias("hr"),
            F.slice(sort_array(collect_list("time")), 1, min_readings).alias(
                "first_times"
            ),
            *[bool_or(flag).alias(flag) for flag in ("opens_block", "closes_block")],
        )
    )
    sounded_at = get(sort_array(flatten(collect_list("first_times"))), min_readings - 1)
    agg_exprs = (
        F.sum("n_readings").alias("n_readings"),
        extreme_hr.alias("extreme_hr"),
        sounded_at.alias("sounded_at"),
    )
    return (
        merge_runs(partial_runs, ["signame"], "kind", max_gap, *agg_exprs)
        .filter(col("n_readings") >= min_readings)
        .select(
            "signame",
            "start_time",
            "end_time",
            "kind",
            "n_readings",
            "extreme_hr",
            "sounded_at",
        )
    )


def alarm_transitions(
    readings: DataFrame,
    state: DataFrame,
    raise_above: float = 120,
    clear_at: float = 100,
) -> DataFrame:
    """Return the readings that raise or clear a patient's alarm, resuming from ``state`` (``ALARM_STATE_SCHEMA``).

    Rates between the two thresholds have no effect (hysteresis), so the alarm is active exactly when the last
    rate outside that band was high. A lag comparison and a running count compute this without iteration.
    Readings at or before a patient's ``last_time`` have already been processed and are skipped.
    """
    if clear_at > raise_above:
        raise ValueError(
            f"an alarm raised above {raise_above} cannot clear at {clear_at}"
        )
    is_on = col("_on")
    trigger_readings = (
        join_lookup(
            readings.filter((col("hr") > raise_above) | (col("hr") <= clear_at)), state
        )
        .filter(col("last_time").isNull() | (col("time") > col("last_time")))
        .fillna({"n_transitions": 0})
        .withColumns(
            {
                "_on": col("hr") > raise_above,
                "_block": time_bucket_index("time", READING_BLOCK),
            }
        )
    )
    # Keep each block's first reading and its state changes. Whether the first reading is also a transition
    # depends on the final state of the previous block.
    block_window = Window.partitionBy("signame", "_block").orderBy("time")
    candidates = (
        trigger_readings.withColumn(
            "_same", is_on.eqNullSafe(lag(is_on).over(block_window))
        )
        .filter(~col("_same"))
        .withColumn("_turn", row_number().over(block_window))
    )
    patient_window = Window.partitionBy("signame").orderBy("_block")
    was_on = coalesce(
        lag("_ends_on").over(patient_window), col("n_transitions") % 2 == 1
    )
    block_summaries = (
        candidates.groupBy("signame", "_block", "n_transitions")
        .agg(
            count("*").alias("_n"),
            min_by(is_on, "time").alias("_starts_on"),
            max_by(is_on, "time").alias("_ends_on"),
        )
        .withColumn("_unchanged", (col("_starts_on") == was_on).cast("int"))
        .withColumn(
            "_upto",
            col("n_transitions")
            + F.sum(col("_n") - col("_unchanged")).over(patient_window),
        )
    )
    transition_no = col("_upto") - col("_n") + col("_turn")
    return (
        candidates.join(block_summaries, ["signame", "_block"])
        .filter(col("_turn") > col("_unchanged"))
        .select(
            "signame",
            "time",
            when(is_on, "raised").otherwise("cleared").alias("transition"),
            floor_div(transition_no + 1, 2).cast("int").alias("alarm_no"),
            "hr",
        )
    )


def next_alarm_state(
    state: DataFrame, readings: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Return ``state`` updated with the processed ``readings`` and their resulting ``transitions``."""
    n_transitions = 2 * col("alarm_no").cast("long") - (
        col("transition") == "raised"
    ).cast("long")
    return (
        state.unionByName(
            readings.select(
                "signame", col("time").alias("last_time"), lit(0).alias("n_transitions")
            )
        )
        .unionByName(
            transitions.select(
                "signame",
                col("time").alias("last_time"),
                n_transitions.alias("n_transitions"),
            )
        )
        .groupBy("signame")
        .agg(
            F.max("last_time").alias("last_time"),
            F.max("n_transitions").alias("n_transitions"),
        )
    )
