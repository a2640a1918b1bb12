"""Per-lead statistics of stored samples: signal quality, voltage quantiles and cross-lead regression."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    get,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardwave.functions.columns import all_of, finite_or_null, is_finite
from wardwave.functions.times import MINUTE, SECOND, time_bucket_start
from wardwave.functions.waveform import GATE_THRESHOLD_MV
from wardwave.operators.lookups import join_lookup
from wardwave.schemas import LEADS
from wardwave.sources.scratch import checkpoint_to_scratch

# Samples are sorted within time blocks of this duration, each holding a few thousand rows per patient.
SAMPLE_BLOCK = 10 * SECOND
# Maximum absolute voltage that the monitor can display, in mV.
DISPLAY_RANGE_MV = 2.5


def aggregate_per_lead(
    samples: DataFrame,
    keys: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate all leads in a single pass, then unpivot to one row per key and ``lead``."""
    lead_structs = [
        struct(
            lit(lead).alias("lead"),
            *[expr.alias(name) for name, expr in build_aggs(lead).items()],
        )
        for lead in LEADS
    ]
    return (
        samples.groupBy(*keys)
        .agg(array(*lead_structs).alias("_leads"))
        .select(*keys, inline("_leads"))
    )


def signal_quality(
    samples: DataFrame, threshold: float = GATE_THRESHOLD_MV
) -> DataFrame:
    """Profile each lead per minute and classify it as ``unreadable``, ``flat``, ``weak``, ``off_scale`` or ``ok``."""

    def build_quality_aggs(lead: str) -> dict[str, Column]:
        mv = finite_or_null(lead)
        return {
            "n_samples": count("*"),
            "n_unreadable": count_if(mv.isNull()),
            "n_off_scale": count_if(F.abs(mv) > DISPLAY_RANGE_MV),
            "min_mv": F.min(mv),
            "max_mv": F.max(mv),
            "rms_mv": sqrt(avg(mv.cast("double") * mv.cast("double"))),
        }

    status = (
        when(col("n_unreadable") > 0, "unreadable")
        .when(col("min_mv") == col("max_mv"), "flat")
        .when(col("max_mv") < threshold, "weak")
        .when(col("n_off_scale") > 0, "off_scale")
        .otherwise("ok")
    )
    bucketed = samples.withColumn("window_start", time_bucket_start("time", MINUTE))
    return aggregate_per_lead(
        bucketed, ["signame", "window_start"], build_quality_aggs
    ).withColumn("status", status)


def amplitude_quantiles(samples: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate each lead's 1st, 50th and 99th voltage percentiles using mergeable sketches of bounded size."""

    def build_quantile_aggs(lead: str) -> dict[str, Column]:
        mv = finite_or_null(lead)
        return {
            "n_values": count(mv),
            "quantiles": percentile_approx(mv, [0.01, 0.5, 0.99], int(1 / rank_error)),
        }

    quantile_cols = [
        get("quantiles", i).alias(name) for i, name in enumerate(("p01", "p50", "p99"))
    ]
    lead_stats = aggregate_per_lead(samples, ["signame"], build_quantile_aggs)
    return lead_stats.filter(col("n_values") > 0).select(
        "signame", "lead", "n_values", *quantile_cols
    )


def reconstruct_lead(
    samples: DataFrame, min_samples: int = 100, max_r_squared: float = 0.9999
) -> DataFrame:
    """Fit ``ecg2 = intercept + coef1 * ecg1 + coef3 * ecg3`` per patient by least squares.

    Both coefficients are 1 when the cables are connected correctly. The fit is null if there are too few finite
    samples, or if leads I and III are constant or nearly collinear. Residuals are computed in a separate pass
    because deriving the RMSE from the moments would suffer catastrophic cancellation for near-perfect fits.
    """
    is_valid = all_of(is_finite(lead) for lead in LEADS)
    lead_values = samples.select(
        "signame",
        *[when(is_valid, col(lead).cast("double")).alias(lead) for lead in LEADS],
    )
    moments = lead_values.groupBy("signame").agg(
        count("ecg1").alias("n_samples"),
        *[avg(f"ecg{i}").alias(f"mean{i}") for i in (1, 2, 3)],
        *[
            covar_pop(f"ecg{i}", f"ecg{j}").alias(f"c{i}{j}")
            for i, j in ((1, 1), (1, 2), (1, 3), (2, 3), (3, 3))
        ],
    )
    c11, c12, c13, c23, c33 = (
        col(name) for name in ("c11", "c12", "c13", "c23", "c33")
    )
    is_solvable = (
        (col("n_samples") >= min_samples)
        & (c11 > 0)
        & (c33 > 0)
        & (c13 * c13 <= max_r_squared * c11 * c33)
    )
    determinant = when(is_solvable, c11 * c33 - c13 * c13)
    coef1 = try_divide(c12 * c33 - c23 * c13, determinant)
    coef3 = try_divide(c23 * c11 - c12 * c13, determinant)
    fits = moments.select(
        "signame",
        "n_samples",
        (col("mean2") - coef1 * col("mean1") - coef3 * col("mean3")).alias("intercept"),
        coef1.alias("coef1"),
        coef3.alias("coef3"),
    )
    residual = (
        col("ecg2")
        - col("intercept")
        - col("coef1") * col("ecg1")
        - col("coef3") * col("ecg3")
    )
    with_coefs = join_lookup(lead_values, checkpoint_to_scratch(fits))
    return with_coefs.groupBy(*fits.columns).agg(
        sqrt(avg(residual * residual)).alias("rmse")
    )
