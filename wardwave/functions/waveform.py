"""Built-in array expressions over one lead's signal. Positions count from 0.

Windows of a signal are cut by indexing. Inside a lambda, ``slice`` would copy the whole signal per beat.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    get,
    greatest,
    isnan,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
)

from wardwave.functions.columns import ColumnOrName, evaluate_once, column, is_finite

# A lead whose signed maximum is below this many mV has no usable beats.
GATE_THRESHOLD_MV = 0.2
# Samples within this many mV of zero count as quiet.
NOISE_FLOOR_MV = 0.05
# A beat's mark may be this many seconds off its peak.
PEAK_TOLERANCE_S = 0.05
# A beat's template reaches this many seconds before and after its peak.
TEMPLATE_BEFORE_S = 0.2
TEMPLATE_AFTER_S = 0.4


def seconds_to_samples(seconds: float, fs: ColumnOrName = "fs") -> Column:
    """``floor(seconds * fs)``, without the error that ``seconds`` has as a binary fraction."""
    exact = Fraction(str(seconds))
    return F.floor(column(fs) * exact.numerator / exact.denominator)


def all_finite(signal: ColumnOrName) -> Column:
    """True if the signal has values and every one is finite; never null."""
    return coalesce(
        is_finite(array_max(signal)) & is_finite(array_min(signal)), lit(False)
    )


def finite_max(signal: ColumnOrName) -> Column:
    """The greatest finite value, with its sign; null if there is none."""
    highest = array_max(signal)
    return when(is_finite(highest), highest).otherwise(
        array_max(F.filter(signal, lambda mv: is_finite(mv)))
    )


def passes_amplitude_gate(
    signal: ColumnOrName, threshold: float = GATE_THRESHOLD_MV
) -> Column:
    """True if the signal is readable and its signed maximum reaches ``threshold``; never null."""
    return all_finite(signal) & (array_max(signal) >= threshold)


def exceeds_noise_floor(mv: Column, floor: float = NOISE_FLOOR_MV) -> Column:
    """True for a number further than ``floor`` from zero."""
    return ~isnan(mv) & (F.abs(mv) > floor)


def slice_signal(signal: ColumnOrName, first: Column, last: Column) -> Column:
    """The values from position ``first`` to position ``last`` inclusive."""
    positions = when(
        first <= last, sequence(first.cast("int"), last.cast("int"))
    ).otherwise(array())
    return transform(positions, lambda position: get(signal, position))


def local_argmax(signal: ColumnOrName, peak: Column, reach: Column) -> Column:
    """The position of the greatest value within ``reach`` of ``peak``, the earliest on ties."""
    first = greatest(peak - reach, lit(0))
    nearby = slice_signal(signal, first, least(peak + reach, size(signal) - 1))
    return (
        first
        + evaluate_once(
            nearby, lambda values: array_position(values, array_max(values))
        )
        - 1
    ).cast("int")


def filter_peaks_in_bounds(
    peaks: ColumnOrName, length: Column, before: Column, after: Column
) -> Column:
    """The peaks whose positions ``peak - before`` up to but excluding ``peak + after`` all exist."""
    return F.filter(peaks, lambda peak: (peak >= before) & (length - peak >= after))
