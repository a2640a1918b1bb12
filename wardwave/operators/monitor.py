"""Queries for the ward monitor: recent signal, current heart rate and heart-rate history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from wardwave.functions.columns import finite_or_null, floor_div, is_finite
from wardwave.functions.rates import average_hr
from wardwave.functions.times import (
    SECOND,
    micros,
    micros_between,
    add_duration,
    time_bucket_index,
    time_bucket_start,
)
from wardwave.operators.leads import SAMPLE_BLOCK, aggregate_per_lead
from wardwave.operators.lookups import join_lookup
from wardwave.operators.ordering import (
    last_per_key,
    numbered,
    number_rows_by_range,
    with_preceding_max,
)
from wardwave.schemas import LEADS, PATIENT_TIME_KEY, HR_COLUMNS, READING_ORDER
from wardwave.sources.scratch import checkpoint_to_scratch

# Lookback window of signal displayed on the monitor.
TRAILING = 10 * SECOND


def latest_samples(samples: DataFrame, lookback: timedelta = TRAILING) -> DataFrame:
    """Return samples strictly after the global max ``time`` minus ``lookback``, which excludes inactive patients."""
    # A direct comparison with a scalar subquery is pushed down to the Parquet reader, which can skip old row groups.
    return samples.filter(
        col("time") > samples.select(add_duration(F.max("time"), -lookback)).scalar()
    )


def sample_counts(samples: DataFrame, lookback: timedelta = TRAILING) -> DataFrame:
    """Count the recent samples of each active patient."""
    return (
        latest_samples(samples, lookback)
        .groupBy("signame")
        .agg(count("*").alias("n_samples"))
    )


def list_patients(
    samples: DataFrame, heart_rates: DataFrame, lookback: timedelta = TRAILING
) -> DataFrame:
    """List patients with recent samples or any heart-rate row, with a flag for each source."""
    active_patients_df = latest_samples(samples, lookback).select(
        "signame", lit(True).alias("is_sample")
    )
    hr_patients_df = heart_rates.select("signame", lit(False).alias("is_sample"))
    return (
        active_patients_df.unionByName(hr_patients_df)
        .groupBy("signame")
        .agg(
            bool_or("is_sample").alias("has_recent_samples"),
            bool_or(~col("is_sample")).alias("has_hr"),
        )
    )


def latest_hr(heart_rates: DataFrame) -> DataFrame:
    """Return each patient's latest heart-rate row by time, with its ``avg_hr``."""
    return last_per_key(heart_rates, ["signame"], READING_ORDER).withColumn(
        "avg_hr", average_hr()
    )


def latest_hr_by_batch(heart_rates: DataFrame) -> DataFrame:
    """Return the distinct rows with each patient's max ``batchnum``. These may be stale if the counter was reset."""
    max_batch_df = heart_rates.groupBy("signame").agg(
        F.max("batchnum").alias("batchnum")
    )
    return (
        join_lookup(heart_rates, max_batch_df, ["signame", "batchnum"], "left_semi")
        .select("batchnum", "signame", "time", *HR_COLUMNS)
        .distinct()
        .withColumn("avg_hr", average_hr())
    )


def hr_series(heart_rates: DataFrame) -> DataFrame:
    """Return each patient's ``avg_hr`` time series, numbered by ``pos``. Retried writes are not deduplicated."""
    avg_hr_df = heart_rates.select(
        "signame", *READING_ORDER, average_hr().alias("avg_hr")
    )
    return number_rows_by_range(avg_hr_df, ["signame"], READING_ORDER).select(
        "signame", "pos", "time", "avg_hr"
    )


def with_current_hr(df: DataFrame, heart_rates: DataFrame) -> DataFrame:
    """Add the patient's current ``avg_hr``, which is null until the first rate is stored."""
    return df.join(
        latest_hr(heart_rates).select("signame", "avg_hr"), "signame", "left"
    )


def monitor_snapshot(
    samples: DataFrame, heart_rates: DataFrame, lookback: timedelta = TRAILING
) -> DataFrame:
    """Return each active patient's recent samples, numbered by ``pos``, with the current heart rate."""
    recent_df = latest_samples(samples, lookback)
    if lookback <= SAMPLE_BLOCK:
        # Each patient has at most one block's worth of recent samples, so a plain window function is enough.
        position = row_number().over(
            Window.partitionBy("signame").orderBy("time", "id")
        )
        numbered_df = recent_df.withColumn("pos", position.cast("long"))
    else:
        numbered_df = _number_by_time(recent_df)
    return with_current_hr(numbered_df, heart_rates).select(
        "signame", "time", "pos", *LEADS, "avg_hr"
    )


def silent_patients(
    samples: DataFrame, heart_rates: DataFrame, lookback: timedelta = TRAILING
) -> DataFrame:
    """Return the inactive patients excluded from :func:`monitor_snapshot`, with the time since their last sample."""
    last_seen_df = samples.groupBy("signame").agg(F.max("time").alias("last_time"))
    max_event_time = last_seen_df.select(F.max("last_time")).scalar()
    inactivity_df = last_seen_df.withColumn(
        "silent_us", micros_between("last_time", max_event_time)
    )
    return with_current_hr(
        inactivity_df.filter(col("silent_us") >= micros(lookback)), heart_rates
    )


def lead_traces(samples: DataFrame) -> DataFrame:
    """Unpivot to one voltage series per patient and lead. Rows are numbered before the unpivot triples them."""
    traces_df = _number_by_time(samples).unpivot(
        ["signame", "pos", "time"], list(LEADS), "lead", "mv"
    )
    return traces_df.select("signame", "lead", "pos", "time", "mv")


def trace_envelope(
    samples: DataFrame, bucket_width: timedelta = SECOND / 4
) -> DataFrame:
    """Downsample to the first, last, min and max finite value per lead and bucket, preserving the plotted shape."""

    def build_envelope_aggs(lead: str) -> dict[str, Column]:
        mv = finite_or_null(lead)
        time_if_finite = when(is_finite(lead), col("time"))
        return {
            "n_values": count(mv),
            "min_mv": F.min(mv),
            "max_mv": F.max(mv),
            "first_mv": min_by(lead, time_if_finite),
            "last_mv": max_by(lead, time_if_finite),
        }

    bucketed_df = samples.withColumn(
        "bucket_start", time_bucket_start("time", bucket_width)
    )
    return aggregate_per_lead(
        bucketed_df, ["signame", "bucket_start"], build_envelope_aggs
    ).filter(col("n_values") > 0)


def with_hr_as_of(
    df: DataFrame,
    heart_rates: DataFrame,
    block_width: timedelta = SAMPLE_BLOCK,
    store_summary: bool = True,
) -> DataFrame:
    """As-of join each row to the patient's latest heart rate at or before ``time``.

    Adds ``hr_id``, ``hr_batchnum``, ``hr_time`` and ``avg_hr``. Rows and readings are unioned, and readings
    are forward-filled within each time block. Each block's initial reading comes from a per-block summary,
    which avoids both join fan-out and per-patient skew. ``store_summary`` checkpoints that summary to the
    shared scratch directory to save a scan of both inputs; small streaming micro-batches skip this.
    """
    reading = struct(
        *[col(name).alias(f"hr_{name}") for name in READING_ORDER],
        average_hr().alias("avg_hr"),
    )
    block_index = time_bucket_index("time", block_width).alias("_span")
    readings_df = last_per_key(heart_rates, PATIENT_TIME_KEY, READING_ORDER).select(
        *PATIENT_TIME_KEY, block_index, reading.alias("_reading")
    )
    bucketed_df = df.select("*", block_index)

    last_readings_df = readings_df.groupBy("signame", "_span").agg(
        F.max("_reading").alias("_closing")
    )
    summary_df = last_readings_df.unionByName(
        bucketed_df.select("signame", "_span").distinct(), allowMissingColumns=True
    )
    if store_summary:
        summary_df = checkpoint_to_scratch(summary_df)
    initial_readings_df = (
        with_preceding_max(
            summary_df,
            ["signame"],
            ["_span", "_closing"],
            floor_div("_span", 1000),
            "_closing",
            "_reading",
        )
        .filter(col("_closing").isNull() & col("_reading").isNotNull())
        .select("signame", col("_reading.hr_time").alias("time"), "_span", "_reading")
    )

    block_window = Window.partitionBy("signame", "_span").orderBy(
        "time", col("_reading").isNull()
    )
    current_reading = last("_reading", ignorenulls=True).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.unionByName(
            readings_df.unionByName(initial_readings_df), allowMissingColumns=True
        )
        .withColumn("_current", current_reading)
        .filter(col("_reading").isNull())
        .select(
            *df.columns,
            "_current.hr_id",
            "_current.hr_batchnum",
            "_current.hr_time",
            "_current.avg_hr",
        )
    )


def _number_by_time(samples: DataFrame) -> DataFrame:
    return numbered(
        samples, ["signame"], ["time", "id"], time_bucket_index("time", SAMPLE_BLOCK)
    )
