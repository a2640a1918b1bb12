"""UDF registration for Spark SQL."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from wardwave.functions import qrs
from wardwave.functions.rates import MAX_HEART_RATE, MIN_HEART_RATE, NO_RATE
from wardwave.functions.waveform import (
    GATE_THRESHOLD_MV,
    TEMPLATE_AFTER_S,
    TEMPLATE_BEFORE_S,
)


def register_functions(
    spark: SparkSession, threshold: float = GATE_THRESHOLD_MV
) -> None:
    """Register ``lead_heart_rate(signal, fs)`` as a SQL UDF in the session.

    Like the operator of the same name, the UDF returns a lead's mean heart rate, or -1 if the signal is null, stays
    below ``threshold``, has no plausible beats or cannot be processed.
    """

    def compute_mean_rate(mv: np.ndarray, fs: float) -> float | None:
        if not (len(mv) and np.isfinite(mv).all() and mv.max() >= threshold):
            return None
        rates = (
            60
            * fs
            / np.diff(qrs.detect_beats(mv, fs, (TEMPLATE_BEFORE_S, TEMPLATE_AFTER_S)))
        )
        valid_rates = rates[(rates >= MIN_HEART_RATE) & (rates <= MAX_HEART_RATE)]
        return valid_rates.cumsum()[-1] / len(valid_rates) if len(valid_rates) else None

    @arrow_udf("double")
    def lead_heart_rate(signals: pa.Array, sampling_rates: pa.Array) -> pa.Array:
        return pa.array(
            qrs.map_segments(compute_mean_rate, signals, sampling_rates), pa.float64()
        ).fill_null(NO_RATE)

    spark.udf.register("lead_heart_rate", lead_heart_rate)
