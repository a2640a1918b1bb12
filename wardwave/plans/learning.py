"""ML plans trained on the data directory's lead segments, beat annotations, heart rates and adverse events."""

from pyspark.sql import DataFrame, SparkSession

from wardwave.jobs.learning import group_beats
from wardwave.models import beat_classes, history, neighbours, outliers, shapes
from wardwave.plans.base import plan
from wardwave.sources.dataset import load, table_path
from wardwave.sources.scratch import scratch_path


@plan
def similar_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each annotated beat's three nearest neighbours in other segments."""
    return neighbours.find_similar_beats(_load_shapes(spark, data_dir))


@plan
def cluster_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group annotated beats into eight clusters by shape, and write each cluster's centroid and size."""
    segments_path = table_path(data_dir, "lead_segments")
    marks_path = table_path(data_dir, "beat_marks")
    return group_beats(
        spark, segments_path, marks_path, scratch_path(spark, "families")
    )


@plan
def beat_shape_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of the beat shapes."""
    return shapes.beat_shape_components(_load_shapes(spark, data_dir))


@plan
def classify_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the beat labels and classify each annotated beat as normal, premature atrial or ventricular."""
    segments = load(spark, data_dir, "lead_segments")
    marks = load(spark, data_dir, "beat_marks")
    return beat_classes.classify_beats(
        segments, marks, scratch_path(spark, "beat-classes")
    )


@plan
def unusual_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all segments by outlier score to prioritise them for review."""
    return outliers.score_outlier_segments(load(spark, data_dir, "lead_segments"))


@plan
def forecast_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the patient's heart rate one minute after each reading."""
    return history.forecast_hr(
        load(spark, data_dir, "inst_hr"), scratch_path(spark, "forecast")
    )


@plan
def predict_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of an adverse event in the ten minutes after each reading."""
    heart_rates = load(spark, data_dir, "inst_hr")
    events = load(spark, data_dir, "adverse_events")
    return history.predict_adverse_events(
        heart_rates, events, scratch_path(spark, "risk")
    )


def _load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapes.beat_shapes(
        load(spark, data_dir, "lead_segments"), load(spark, data_dir, "beat_marks")
    )
