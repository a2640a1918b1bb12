"""Jobs that train models on stored tables and score new data with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwave.models import beat_classes, families, history
from wardwave.models.shapes import beat_shapes
from wardwave.models.training import load_model
from wardwave.schemas import ADVERSE_EVENTS, BEAT_ANNOTATIONS, HEART_RATES, SEGMENTS
from wardwave.sources.stored import read_table
from wardwave.sources.versions import Versions


def train_risk_model(
    spark: SparkSession, heart_rates: str, events: str, model: str
) -> DataFrame:
    """Train and save the adverse event risk model, and return each reading with its label and risk score."""
    events_df = read_table(spark, events, ADVERSE_EVENTS)
    return history.predict_adverse_events(
        read_table(spark, heart_rates, HEART_RATES), events_df, model
    )


def score_risk(spark: SparkSession, heart_rates: str, model: str) -> DataFrame:
    """Score each reading's adverse event risk using the saved model."""
    return history.apply_risk(
        read_table(spark, heart_rates, HEART_RATES), load_model(spark, model)
    )


def train_forecast_model(
    spark: SparkSession, heart_rates: str, model: str
) -> DataFrame:
    """Train and save the heart-rate forecast model, and return each reading with its forecast and actual value."""
    return history.forecast_hr(read_table(spark, heart_rates, HEART_RATES), model)


def score_forecast(spark: SparkSession, heart_rates: str, model: str) -> DataFrame:
    """Forecast the next minute's heart rate for each reading using the saved model."""
    return history.apply_forecast(
        read_table(spark, heart_rates, HEART_RATES), load_model(spark, model)
    )


def train_beat_classifier(
    spark: SparkSession, segments: str, marks: str, model: str
) -> DataFrame:
    """Train and save a classifier on labelled annotations, and return each beat with its label and predicted class."""
    return beat_classes.classify_beats(
        *_read_segments_and_marks(spark, segments, marks), model
    )


def score_beats(
    spark: SparkSession, segments: str, marks: str, model: str
) -> DataFrame:
    """Classify each annotated beat using the saved model."""
    features = beat_classes.beat_features(
        *_read_segments_and_marks(spark, segments, marks)
    )
    return beat_classes.predict_classes(features, load_model(spark, model)).select(
        "segment_id", "peak_idx", "predicted"
    )


def group_beats(
    spark: SparkSession, segments: str, marks: str, target: str, k: int = 8
) -> DataFrame:
    """Group beats into ``k`` clusters, write each cluster's centroid and size, and return the cluster assignments."""
    clustering = families.cluster_beats(
        beat_shapes(*_read_segments_and_marks(spark, segments, marks)), k
    )
    Versions(spark, target).write(clustering.families)
    return clustering.members


def _read_segments_and_marks(
    spark: SparkSession, segments: str, marks: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, segments, SEGMENTS), read_table(
        spark, marks, BEAT_ANNOTATIONS
    )
