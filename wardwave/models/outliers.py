"""Unsupervised outlier scoring and ranking of ECG segments."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    desc,
    element_at,
    get,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    transform,
    when,
)

from wardwave.functions import qrs
from wardwave.functions.columns import finite_or_null
from wardwave.functions.vectors import vector_sum
from wardwave.operators.ordering import number_rows_by_range
from wardwave.sources.scratch import checkpoint_to_scratch

# Per-segment features, each mapped to the minimum meaningful scale for its z-score.
OUTLIER_FEATURES = {
    "amplitude": 0.1,
    "polarity": 0.05,
    "offset": 0.05,
    "drift": 0.1,
    "noise": 0.1,
    "rate": 0.05,
    "irregularity": 0.05,
    "stuck": 0.02,
    "unreadable": 0.1,
}
# Cap on each feature's absolute z-score. Features that cannot be computed also get this value.
_MAX_DEVIATION = 12.0


def extract_segment_features(segments: DataFrame) -> DataFrame:
    """Replace ``signal`` with one column per entry in ``OUTLIER_FEATURES``, null where signal quality is too poor."""

    def extract_features(signals: pa.Array, sampling_rates: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            rows = [
                _compute_features(np.asarray(signal.values), fs)
                for signal, fs in zip(signals, sampling_rates.to_pylist())
            ]
        return pa.array(
            [[row.get(name) for name in OUTLIER_FEATURES] for row in rows],
            pa.list_(pa.float64()),
        )

    return (
        segments.withColumn(
            "signal", arrow_udf(extract_features, "array<double>")("signal", "fs")
        )
        .withColumns(
            {
                name: finite_or_null(get("signal", i))
                for i, name in enumerate(OUTLIER_FEATURES)
            }
        )
        .drop("signal")
    )


def score_outlier_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's outlier ``score``, its ``rank`` (highest score first), and the top contributing feature.

    Each feature is standardized by its median and interquartile range, which are robust to outliers.
    The score is the Euclidean norm of these robust z-scores.
    """
    features = checkpoint_to_scratch(extract_segment_features(segments))
    quartiles = features.agg(
        *[
            percentile_approx(name, [0.25, 0.5, 0.75]).alias(name)
            for name in OUTLIER_FEATURES
        ]
    ).first()

    def compute_deviation(name: str) -> Column:
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / 1.349, OUTLIER_FEATURES[name])
        z_score = least(F.abs(col(name) - median) / scale, lit(_MAX_DEVIATION))
        return struct(
            z_score.alias("size"),
            when(col(name).isNull(), f"no_{name}").otherwise(name).alias("trait"),
        )

    deviations = array(*map(compute_deviation, OUTLIER_FEATURES))
    max_deviation_pos = array_position(
        "_deviations.size", array_max("_deviations.size")
    ).cast("int")
    scored = features.withColumn("_deviations", deviations).select(
        "segment_id",
        "signame",
        "window_start",
        "lead",
        sqrt(vector_sum(transform("_deviations.size", lambda z: z * z))).alias("score"),
        element_at("_deviations.trait", max_deviation_pos).alias("reason"),
    )
    return number_rows_by_range(scored, [], [desc("score"), "segment_id"], "rank")


def _compute_features(signal: np.ndarray, fs: float) -> dict[str, float]:
    is_finite = np.isfinite(signal)
    mv = signal[is_finite]
    if len(mv) < 3:
        return {}
    median, peak_to_peak = np.median(mv), np.ptp(mv)
    run_boundaries = np.flatnonzero(np.diff(mv, prepend=np.nan, append=np.nan))
    features = {
        "amplitude": np.log(peak_to_peak + 0.01),
        "polarity": (mv.max() - median) / peak_to_peak,
        "offset": median,
        "drift": np.log(
            np.std([np.median(chunk) for chunk in np.array_split(mv, min(len(mv), 8))])
            / peak_to_peak
            + 0.01
        ),
        "noise": np.log(np.median(np.abs(np.diff(mv, 2))) / peak_to_peak + 0.01),
        "stuck": np.diff(run_boundaries).max() / len(mv),
        "unreadable": float(not is_finite.all()),
    }
    rr_intervals = np.diff(qrs.detect_beats(mv, fs)) / fs
    if len(rr_intervals) >= 2:
        features |= {
            "rate": np.log(60 / np.median(rr_intervals)),
            "irregularity": rr_intervals.std() / rr_intervals.mean(),
        }
    return features
