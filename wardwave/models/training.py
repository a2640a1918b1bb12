"""Shared utilities for supervised models: the holdout period and model persistence."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from wardwave.functions.times import HOUR, micros
from wardwave.sources.scratch import cached
from wardwave.sources.versions import Versions

# How much of the most recent data is excluded from training.
HOLDOUT_PERIOD = 48 * HOUR


class QualityError(RuntimeError):
    """Raised when an iterative algorithm fails to meet its quality guarantee."""


def training_cutoff(df: DataFrame, time_col: str, holdout_period: timedelta) -> Column:
    """Return the latest timestamp eligible for training as a literal column."""
    max_time_us = df.agg(F.max(unix_micros(time_col))).first()[0] or 0
    return timestamp_micros(lit(max_time_us - micros(holdout_period)))


def fit_and_save(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    path: str,
    untrained: str,
) -> PipelineModel:
    """Fit a model on the ``target`` label, save it as the next version under ``path``, and reload it.

    If the training data has fewer than two distinct labels, the model falls back to adding the SQL
    expression ``untrained``, so that a new ward can be scored from its first day.
    """
    with cached(train_df) as cached_df:
        if cached_df.agg(F.min("target") < F.max("target")).first()[0]:
            stages = [
                VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
                estimator.setLabelCol("target"),
            ]
        else:
            stages = [SQLTransformer(statement=f"SELECT *, {untrained} FROM __THIS__")]
        with Versions(train_df.sparkSession, path).publishing() as version_path:
            Pipeline(stages=stages).fit(cached_df).save(version_path)
    return load_model(train_df.sparkSession, path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version saved under ``path``."""
    return PipelineModel.load(Versions.resolve(spark, path))
