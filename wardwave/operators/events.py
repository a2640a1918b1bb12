"""Join charted adverse events to raw signal samples and to heart-rate alarms.

Both range joins run as equi-joins on patient and time block, which distributes a long stay across tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, sequence

from wardwave.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros,
    micros_between,
    add_duration,
    time_bucket_index,
)
from wardwave.schemas import LEADS

# Duration of signal to extract on either side of the event onset.
EXCERPT_MARGIN = 30 * MINUTE
_BLOCKS_PER_EXCERPT = 12


def dedupe_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by patient and ``onset``, keeping the lowest ``event_id`` and dropping null onsets."""
    return (
        events.filter(col("onset").isNotNull())
        .groupBy("signame", "onset")
        .agg(F.min("event_id").alias("event_id"))
    )


def event_signals(
    samples: DataFrame,
    events: DataFrame,
    before: timedelta = EXCERPT_MARGIN,
    after: timedelta = EXCERPT_MARGIN,
) -> DataFrame:
    """Join each event to its patient's samples in the half-open interval ``[onset - before, onset + after)``."""
    block_size = max((before + after) // _BLOCKS_PER_EXCERPT, SECOND)
    event_blocks = dedupe_events(events).select(
        "*",
        _explode_blocks(
            add_duration("onset", -before), add_duration("onset", after), block_size
        ),
    )
    return (
        samples.withColumn("_block", time_bucket_index("time", block_size))
        .join(event_blocks, ["signame", "_block"])
        .select(
            "event_id",
            "signame",
            "time",
            micros_between("onset", "time").alias("offset_us"),
            *LEADS,
        )
        .filter(
            (col("offset_us") >= -micros(before)) & (col("offset_us") < micros(after))
        )
    )


def alarm_outcomes(
    alarms: DataFrame, events: DataFrame, horizon: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute per-patient counts of alarms, false alarms, events and missed events, plus the mean warning time.

    An alarm matches events with an onset in ``[sounded_at, end_time + horizon]``. An event's warning time is
    measured from its earliest matching alarm. ``alarms`` is evaluated twice.
    """
    match_end = add_duration("end_time", horizon)
    onset_block = time_bucket_index("onset", HOUR)
    alarm_blocks = alarms.select(
        "signame",
        "sounded_at",
        "end_time",
        _explode_blocks(col("sounded_at"), match_end, HOUR),
    )
    onsets = dedupe_events(events).select(
        col("signame").alias("patient"), "onset", onset_block.alias("_onset_block")
    )
    join_condition = (
        (col("signame") == col("patient"))
        & (col("_block") == col("_onset_block"))
        & col("onset").between(col("sounded_at"), match_end)
    )
    alarm_matches = (
        alarm_blocks.join(onsets, join_condition, "left")
        .groupBy("signame", "sounded_at")
        .agg(count("onset").alias("n_matched"))
    )
    event_warning_times = (
        onsets.join(alarm_blocks, join_condition, "left")
        .groupBy(col("patient").alias("signame"), "onset")
        .agg(
            (F.max(micros_between("sounded_at", "onset")) / micros(SECOND)).alias(
                "warning_s"
            )
        )
    )
    return (
        alarm_matches.unionByName(event_warning_times, allowMissingColumns=True)
        .groupBy("signame")
        .agg(
            count("sounded_at").alias("n_alarms"),
            count_if(col("n_matched") == 0).alias("n_false"),
            count("onset").alias("n_events"),
            (count("onset") - count("warning_s")).alias("n_missed"),
            avg("warning_s").alias("mean_warning_s"),
        )
    )


def _explode_blocks(start: Column, end: Column, block_size: timedelta) -> Column:
    return explode(
        sequence(
            time_bucket_index(start, block_size), time_bucket_index(end, block_size)
        )
    ).alias("_block")
