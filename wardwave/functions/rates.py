"""Expressions for computing per-lead heart rates from beats and averaging them across the three leads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from wardwave.functions.columns import ColumnOrName, evaluate_once, column
from wardwave.schemas import HR_COLUMNS

# Sentinel stored in the heart-rate table when a lead has no rate.
NO_RATE = -1.0
# Beat-to-beat rates outside these bounds indicate missed or falsely detected beats.
MIN_HEART_RATE = 40.0
MAX_HEART_RATE = 200.0


def beat_rate(rr_interval: Column, fs: ColumnOrName) -> Column:
    """Convert an RR interval in samples to beats per minute."""
    return try_divide(60 * column(fs), rr_interval)


def plausible_rates(peaks: Column, fs: ColumnOrName) -> Column:
    """Return the beat-to-beat rate at each peak, with null for the first peak and for out-of-range rates."""
    rates = transform(peaks, lambda peak, i: beat_rate(peak - get(peaks, i - 1), fs))
    return transform(
        rates, lambda rate: when(rate.between(MIN_HEART_RATE, MAX_HEART_RATE), rate)
    )


def mean_beat_rate(peaks: Column, fs: ColumnOrName) -> Column:
    """Return the mean of the plausible rates between successive ``peaks``, or ``NO_RATE`` if there are none.

    A three-point moving average with edge padding would not change the mean, so smoothing is skipped.
    """

    def compute_valid_rates(beats: Column) -> Column:
        return array_compact(plausible_rates(beats, fs))

    def array_mean(values: Column) -> Column:
        return try_divide(
            aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values)
        )

    return coalesce(
        evaluate_once(evaluate_once(peaks, compute_valid_rates), array_mean),
        lit(NO_RATE),
    )


def valid_lead_rates() -> list[Column]:
    """Return ``hr1``, ``hr2`` and ``hr3`` as doubles, with null for leads that have no valid rate."""
    return [when(col(name) > 0, col(name).cast("double")) for name in HR_COLUMNS]


def count_valid_leads() -> Column:
    """Count the leads that have a valid rate."""
    return sum(rate.isNotNull().cast("int") for rate in valid_lead_rates())


def mean_valid_lead_rate() -> Column:
    """Return the mean rate across valid leads, or null if there are none."""
    return try_divide(_sum_valid_lead_rates(), count_valid_leads())


def average_hr(skip_missing: bool = False) -> Column:
    """Return the integer average of ``hr1``, ``hr2`` and ``hr3`` displayed on the monitor.

    By default a missing rate counts as 0, so (45, -1, 45) averages to 30. Set ``skip_missing`` to exclude it.
    """
    return (
        mean_valid_lead_rate() if skip_missing else _sum_valid_lead_rates() / 3
    ).try_cast("int")


def _sum_valid_lead_rates() -> Column:
    return sum(coalesce(rate, lit(0.0)) for rate in valid_lead_rates())
