"""Heart-rate forecasting and adverse-event risk models based on a patient's heart-rate history.

Both use only current and past readings as features, and train only on data before the holdout period.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, lead, when

from wardwave.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros,
    micros_between,
    add_duration,
)
from wardwave.models.training import HOLDOUT_PERIOD, training_cutoff, fit_and_save
from wardwave.operators.ordering import with_overlapping_blocks
from wardwave.operators.readings import READING_BLOCK, readings
from wardwave.sources.parquet import create_small_df
from wardwave.sources.scratch import checkpoint_to_scratch
from wardwave.sources.versions import Versions

log = logging.getLogger(__name__)

RISK_REPORT_SCHEMA = "n_readings bigint, n_before_event bigint, roc_auc double"

# Maximum number of lagged readings, and maximum lookback period.
_N_LAGS, _MEMORY = 30, HOUR
# The next reading is used as the one-minute-ahead target only if the time gap is within this range.
_NEXT_READING_RANGE = (30 * SECOND, 90 * SECOND)


def _lag_mean_sql(first: int, last: int) -> str:
    lags = [f"lag{i}" for i in range(first, last + 1)]
    non_null_count = " + ".join(f"int({lag} IS NOT NULL)" for lag in lags)
    return (
        f"try_divide({' + '.join(f'nvl({lag}, 0)' for lag in lags)}, {non_null_count})"
    )


def _clip_sql(expr: str, low: float, high: float) -> str:
    return f"least(greatest(nvl({expr}, 0), {low}), {high})"


# Clip each delta at several limits so a linear model can track trends while discounting spikes from a noisy lead.
_FORECAST_FEATURES = {
    f"back_{first}_{last}_within_{limit}": _clip_sql(
        f"{_lag_mean_sql(first, last)} - hr", -limit, limit
    )
    for first, last in ((1, 1), (2, 2), (3, 5), (6, 12), (13, 30))
    for limit in (3, 10, 100)
}
# The current level is the median of the last three readings. Either a rise or a fall can precede an event.
_MEDIAN_HR_EXPR = (
    "nvl(hr + lag1 + lag2 - greatest(hr, lag1, lag2) - least(hr, lag1, lag2), hr)"
)
_RISK_FEATURES = {
    f"{name}_since_{first}_{last}_from_{low}": _clip_sql(
        f"{sign} * ({_MEDIAN_HR_EXPR} - {_lag_mean_sql(first, last)})", low, high
    )
    for first, last in ((3, 4), (5, 8), (9, 15), (16, 30))
    for name, sign in (("rise", 1), ("fall", -1))
    for low, high in ((0, 4), (4, 10), (10, 30))
}


def forecast_hr(
    heart_rates: DataFrame, model_path: str, holdout_period: timedelta = HOLDOUT_PERIOD
) -> DataFrame:
    """Train and save a model of the one-minute-ahead heart-rate change, and return a ``forecast`` per reading."""
    cutoff = training_cutoff(heart_rates, "time", holdout_period)
    next_time, next_hr = (lead(name).over(_block_window()) for name in ("time", "hr"))
    is_next_in_range = micros_between("time", next_time).between(
        *map(micros, _NEXT_READING_RANGE)
    )
    examples = checkpoint_to_scratch(
        _with_lags(_assign_blocks(readings(heart_rates), ahead=_NEXT_READING_RANGE[1]))
        .withColumns(
            {"next_hr": when(is_next_in_range, next_hr), "next_time": next_time}
        )
        .filter("_own")
        .select(
            "signame",
            "time",
            "hr",
            "next_hr",
            "next_time",
            *_feature_columns(_FORECAST_FEATURES),
        )
    )
    training = examples.filter(
        col("next_hr").isNotNull() & (col("next_time") <= cutoff)
    )
    model = fit_and_save(
        training.select(
            *_FORECAST_FEATURES,
            F.expr(_clip_sql("next_hr - hr", -100, 100)).alias("target"),
        ),
        _FORECAST_FEATURES,
        LinearRegression(solver="normal", regParam=0.01),
        model_path,
        untrained="0D AS prediction",
    )
    return _with_forecast(model, examples).select(
        "signame",
        "time",
        "hr",
        "next_hr",
        (col("time") > cutoff).alias("is_test"),
        "forecast",
    )


def apply_forecast(heart_rates: DataFrame, model: PipelineModel) -> DataFrame:
    """Return a ``forecast`` for each reading using a saved model."""
    return _with_forecast(
        model, _build_features(heart_rates, _FORECAST_FEATURES)
    ).select("signame", "time", "hr", "forecast")


def predict_adverse_events(
    heart_rates: DataFrame,
    events: DataFrame,
    model_path: str,
    horizon: timedelta = 10 * MINUTE,
    holdout_period: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Train and save a model of the ``risk`` of an event within ``horizon``, and score every reading.

    Holdout metrics are logged and written as a new version of ``<model_path>/report``.
    """
    cutoff = training_cutoff(heart_rates, "time", holdout_period)
    onsets = (
        events.filter(col("onset").isNotNull())
        .select("signame", col("onset").alias("time"))
        .distinct()
    )
    reverse_time_window = Window.partitionBy("signame", "_block").orderBy(
        desc("time"), asc_nulls_last("hr")
    )
    next_onset = F.min(when(col("hr").isNull(), col("time"))).over(
        reverse_time_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    labelled = (
        _assign_blocks(
            readings(heart_rates).unionByName(onsets, allowMissingColumns=True),
            ahead=horizon,
        )
        .withColumn(
            "label",
            (micros_between("time", next_onset) <= micros(horizon)).eqNullSafe(True),
        )
        .filter(col("hr").isNotNull())
    )
    examples = checkpoint_to_scratch(
        _with_lags(labelled)
        .filter("_own")
        .select("signame", "time", "label", *_feature_columns(_RISK_FEATURES))
    )
    # Train only on readings whose horizon ends by the cutoff, to avoid label leakage.
    training = examples.filter(add_duration("time", horizon) <= cutoff)
    model = fit_and_save(
        training.select(*_RISK_FEATURES, col("label").cast("double").alias("target")),
        _RISK_FEATURES,
        LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4),
        model_path,
        untrained="0D AS risk",
    )
    scored = _with_risk(model, examples).select(
        "signame", "time", "label", (col("time") > cutoff).alias("is_test"), "risk"
    )
    _write_risk_report(scored.filter("is_test"), f"{model_path}/report")
    return scored


def apply_risk(heart_rates: DataFrame, model: PipelineModel) -> DataFrame:
    """Return a ``risk`` score for each reading using a saved model."""
    return _with_risk(model, _build_features(heart_rates, _RISK_FEATURES)).select(
        "signame", "time", "risk"
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy("signame", "_block").orderBy("time")


def _assign_blocks(df: DataFrame, ahead: timedelta = timedelta(0)) -> DataFrame:
    return with_overlapping_blocks(
        df, max(2 * READING_BLOCK, ahead), behind=_MEMORY, ahead=ahead
    )


def _with_lags(df: DataFrame) -> DataFrame:
    """Add lagged heart-rate columns. Lags older than ``_MEMORY`` are null, regardless of block boundaries."""
    over = "OVER (PARTITION BY signame, _block ORDER BY time)"
    lookback_start = f"unix_micros(time) - {micros(_MEMORY)}"
    lags = [
        f"IF(unix_micros(lag(time, {i}) {over}) >= {lookback_start}, lag(hr, {i}) {over}, NULL) AS lag{i}"
        for i in range(1, _N_LAGS + 1)
    ]
    return df.selectExpr("*", *lags)


def _feature_columns(feature_exprs: dict[str, str]) -> list[Column]:
    return [F.expr(f"double({expr}) AS {name}") for name, expr in feature_exprs.items()]


def _build_features(heart_rates: DataFrame, feature_exprs: dict[str, str]) -> DataFrame:
    return (
        _with_lags(_assign_blocks(readings(heart_rates)))
        .filter("_own")
        .select("signame", "time", "hr", *_feature_columns(feature_exprs))
    )


def _with_forecast(model: PipelineModel, examples: DataFrame) -> DataFrame:
    return model.transform(examples).withColumn(
        "forecast", col("hr") + col("prediction")
    )


def _with_risk(model: PipelineModel, examples: DataFrame) -> DataFrame:
    scored = model.transform(examples)
    return (
        scored
        if "risk" in scored.columns
        else scored.withColumn("risk", vector_to_array(col("probability"))[1])
    )


def _write_risk_report(holdout: DataFrame, path: str) -> None:
    n_readings, n_before_event = holdout.agg(count("*"), count_if("label")).first()
    roc_auc = None
    if 0 < n_before_event < n_readings:
        scores_and_labels = holdout.select("risk", col("label").cast("double"))
        roc_auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            scores_and_labels
        )
    log.info(
        "%d held-out readings, %d before an event, area under the ROC curve %s",
        n_readings,
        n_before_event,
        roc_auc,
    )
    spark = holdout.sparkSession
    Versions(spark, path).write(
        create_small_df(
            spark, [(n_readings, n_before_event, roc_auc)], RISK_REPORT_SCHEMA
        )
    )
