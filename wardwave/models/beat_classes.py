"""Classification of beats as normal (N), premature atrial (A) or ventricular (V).

Features are relative to the beat's own segment: deviation from the segment's median beat shape, and
prematurity. Such features generalize across patients, leads and sampling rates.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    lag,
    lead,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from wardwave.functions.columns import finite_or_null
from wardwave.functions.vectors import dot, vector_sum
from wardwave.functions.waveform import (
    PEAK_TOLERANCE_S,
    local_argmax,
    seconds_to_samples,
)
from wardwave.models.shapes import BEAT_KEY, STEPS, values_around
from wardwave.models.training import HOLDOUT_PERIOD, training_cutoff, fit_and_save
from wardwave.operators.beats import with_marked_peaks
from wardwave.operators.lookups import join_lookup
from wardwave.sources.scratch import checkpoint_to_scratch
from wardwave.sources.versions import Versions

log = logging.getLogger(__name__)

CLASSES = ("N", "A", "V")
REPORT_SCHEMA = "label string, predicted string, count bigint"

# Steps in the shape vector that capture the P wave, the QRS width and the T wave.
_FEATURE_STEPS = (-8, -3, -2, -1, 1, 2, 3, 6, 10, 14)


def beat_features(segments: DataFrame, beat_annotations: DataFrame) -> DataFrame:
    """Return one row per beat with its segment's ``window_start`` and finite features, even at edges or near NaN."""
    search_radius = seconds_to_samples(PEAK_TOLERANCE_S)

    def align_peak(peak: Column) -> Column:
        return struct(
            peak.alias("peak_idx"),
            local_argmax("signal", peak, search_radius).alias("at"),
        )

    def with_values(beat: Column) -> Column:
        return beat.withField(
            "values",
            transform(values_around(beat["at"]), lambda mv: finite_or_null(mv)),
        )

    beat_window = Window.partitionBy("segment_id").orderBy("peak_idx")
    segment_window = Window.partitionBy("segment_id")
    valid_values = array_compact("values")
    medians = ", ".join(
        f"percentile(shape[{i}], 0.5) OVER (PARTITION BY segment_id)"
        for i in range(len(STEPS))
    )
    beats = (
        with_marked_peaks(
            segments.select("segment_id", "window_start", "fs", "signal"),
            beat_annotations,
        )
        .select(
            "segment_id",
            "window_start",
            "fs",
            inline(transform(transform("peaks", align_peak), with_values)),
        )
        .withColumns(
            {
                "level": try_divide(vector_sum(valid_values), size(valid_values)),
                "before": (col("at") - lag("at").over(beat_window)) / col("fs"),
                "after": (lead("at").over(beat_window) - col("at")) / col("fs"),
            }
        )
        .withColumn("earlier", lag("before").over(beat_window))
        .withColumn(
            "shape",
            transform("values", lambda mv: coalesce(mv - col("level"), lit(0.0))),
        )
        .withColumns(
            {
                "usual": percentile("before", 0.5).over(segment_window),
                "typical": expr(f"array({medians})"),
            }
        )
    )
    features = [
        coalesce(finite_or_null(value), lit(1.0)).alias(name)
        for name, value in _feature_columns().items()
    ]
    return beats.select(*BEAT_KEY, "window_start", *features)


def classify_beats(
    segments: DataFrame,
    beat_annotations: DataFrame,
    model_path: str,
    holdout_period: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Train on labelled beats before the holdout period, save the model, and return each beat's ``predicted`` class.

    The holdout confusion matrix is written as a new version of ``<model_path>/report``.
    """
    unanimous_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    beats = checkpoint_to_scratch(
        beat_features(segments, beat_annotations)
        .join(beat_annotations.groupBy(*BEAT_KEY).agg(unanimous_label), list(BEAT_KEY))
        .withColumn(
            "is_test",
            col("window_start")
            > training_cutoff(segments, "window_start", holdout_period),
        )
    )
    training = beats.filter(~col("is_test") & col("label").isin(*CLASSES))
    # Inverse square-root frequency weights improve minority-class recall at little cost to the majority class.
    class_weights = training.groupBy("label").agg(
        (1 / sqrt(count("*"))).alias("weight")
    )
    target = (array_position(lit(list(CLASSES)), col("label")) - 1).cast("double")
    model = fit_and_save(
        join_lookup(training, class_weights, ["label"]).withColumn("target", target),
        list(_feature_columns()),
        RandomForestClassifier(
            numTrees=24,
            maxDepth=7,
            featureSubsetStrategy="0.5",
            weightCol="weight",
            seed=0,
        ),
        model_path,
        untrained="0D AS prediction",
    )
    classified = predict_classes(beats, model).select(
        *BEAT_KEY, "label", "is_test", "predicted"
    )
    report = Versions(segments.sparkSession, f"{model_path}/report")
    report.write(classified.filter("is_test").groupBy("label", "predicted").count())
    log.info("held-out beats by label and prediction are in %s", report.current())
    return classified


def predict_classes(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply a saved model to the output of :func:`beat_features`, adding the ``predicted`` class."""
    predicted = get(lit(list(CLASSES)), col("prediction").cast("int"))
    return model.transform(features).select(
        *features.columns, predicted.alias("predicted")
    )


def _feature_columns() -> dict[str, Column]:
    shape_norm = sqrt(dot("shape", "shape"))
    template_norm = sqrt(dot("typical", "typical"))

    def template_deviation(step: int) -> Column:
        return try_divide(
            get("shape", STEPS.index(step)) - get("typical", STEPS.index(step)),
            template_norm,
        )

    return {
        "earliness": try_divide("before", "usual"),
        "pause": try_divide("after", "usual"),
        "against_next": try_divide("before", "after"),
        "against_last": try_divide("before", "earlier"),
        "likeness": try_divide(dot("shape", "typical"), shape_norm * template_norm),
        "relative_size": try_divide(shape_norm, template_norm),
        "share_known": size(array_compact("values")) / len(STEPS),
        **{
            f"departure_{i}": template_deviation(step)
            for i, step in enumerate(_FEATURE_STEPS)
        },
    }
