"""A quality classifier trained by co-training (Blum and Mitchell, 1998).

Each document has two separate feature views: its text and its page metadata. One classifier per view is first fitted
on the labelled documents. In each round both score every unlabelled document, and each one's most confident predictions
become pseudo-labels for the other. Both are calibrated on ground-truth labels only, so an uninformative view is never
confident: it produces no pseudo-labels and does not affect the combined score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    floor,
    lit,
    log2,
    pmod,
    tanh,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from wardwave.llm.classifiers import (
    N_HASH_BUCKETS,
    Examples,
    LogisticModel,
    Model,
    NaiveBayesModel,
    fit_calibrated,
    logit,
    smoothed_positive_rate,
)
from wardwave.llm.style import N_STYLE_FEATURES, extract_style_features
from wardwave.llm.tables import materialize

_CLASSIFIERS = {"content": LogisticModel, "metadata": NaiveBayesModel}
_UNTRAINED_MODELS = {
    "content": LogisticModel(np.zeros(N_STYLE_FEATURES), 0.0),
    "metadata": NaiveBayesModel(np.zeros(N_HASH_BUCKETS), 0.0),
}
_TEACHER_VIEW = {"content": "metadata", "metadata": "content"}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training and scoring configuration for the quality classifier."""

    metadata_columns: Sequence[str] = ("source", "lang", "n_chars")
    max_labelled: int = 20_000
    """Maximum number of labelled documents to fit on. Larger sets are sampled by a hash of id and features."""
    exchanges: int = 3
    labels_per_exchange: int = 1_000
    """Increase in each view's pseudo-label quota per round, capped at the number of ground-truth labels."""
    confidence: float = 0.95
    """Minimum calibrated probability for a prediction to become a pseudo-label."""
    threshold: float = 0.5
    """Minimum score required to keep a document."""


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, the prior log-odds, and the number of pseudo-labels each view was fitted on."""

    views: dict[str, Model]
    prior: float
    pseudo_labels: dict[str, int]

    def probability(self, features: dict[str, Column]) -> Column:
        """Return the probability of good quality, adding each given view's log-likelihood ratio to the prior."""
        log_likelihood_ratios = [
            self.views[view].column(values) - self.prior
            for view, values in features.items()
        ]
        return (1 + tanh(sum(log_likelihood_ratios, lit(self.prior)) / 2)) / 2


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id, score, keep, content_score, metadata_score`` per row. Texts are read once and never shuffled.

    ``labels`` assigns a ``quality`` of 0 or 1 to some documents. ``score`` is the probability of 1 given both views.

    A null or blank text scores 0 and is not kept. The threshold is inclusive. Null metadata values form their own
    category. Null, conflicting and unmatched labels are ignored. If either class has no labels, training is skipped and
    every non-blank text scores 0.5. Rows with null or duplicate ids are scored too, and empty input gives an empty
    result. Other columns are ignored.
    """
    features_df = build_feature_table(documents, labels, config)
    model = co_train(features_df, config)
    score = when(
        col("has_text"), model.probability({view: col(view) for view in model.views})
    ).otherwise(0.0)
    return features_df.select(
        "doc_id",
        score.alias("score"),
        (col("has_text") & (score >= config.threshold)).alias("keep"),
        *(
            model.probability({view: col(view)}).alias(f"{view}_score")
            for view in model.views
        ),
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks as ``keep``, preserving all columns.

    Text features are recomputed, which is cheaper than shuffling the texts to join them with their scores.
    """
    model = co_train(build_feature_table(documents, labels, config), config)
    return documents.filter(
        _has_text()
        & (
            model.probability(_build_feature_views(documents, config))
            >= config.threshold
        )
    )


def build_feature_table(
    documents: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    """Materialize each row's feature views and optional label as ``doc_id, has_text, content, metadata, label``."""
    quality = col("quality").cast("int")
    resolved_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(when(F.min(quality) == F.max(quality), F.min(quality)).alias("label"))
    )
    view_columns = [
        values.alias(view)
        for view, values in _build_feature_views(documents, config).items()
    ]
    features_df = documents.select(
        "doc_id", _has_text().alias("has_text"), *view_columns
    )
    return materialize(
        features_df.join(
            materialize(resolved_labels, "quality-labels"), "doc_id", "left"
        ),
        "quality-views",
    )


def co_train(features_df: DataFrame, config: CoTrainingConfig) -> QualityModel:
    """Train on the output of ``build_feature_table``, collecting only the bounded sample and selected pseudo-labels."""
    eligible_df = features_df.filter("has_text").withColumn(
        "lot", xxhash64("doc_id", "content", "metadata")
    )
    sample = (
        eligible_df.filter(col("label").isNotNull())
        .orderBy("lot")
        .limit(config.max_labelled)
        .toArrow()
    )
    if len(sample["label"].unique()) < 2:
        return QualityModel(_UNTRAINED_MODELS, 0.0, dict.fromkeys(_UNTRAINED_MODELS, 0))
    feature_dims = {
        "content": N_STYLE_FEATURES,
        "metadata": len(config.metadata_columns),
    }

    def to_examples(table: pa.Table, view: str) -> Examples:
        table = table.sort_by("lot")
        return (
            pc.list_flatten(table[view])
            .to_numpy()
            .reshape(len(table), feature_dims[view]),
            table["label"].to_numpy(),
        )

    positive_rate = smoothed_positive_rate(sample["label"].to_numpy())
    models = {
        view: fit_calibrated(model_cls, to_examples(sample, view))
        for view, model_cls in _CLASSIFIERS.items()
    }
    pseudo_label_counts = dict.fromkeys(models, 0)
    for round_number in range(1, config.exchanges + 1):
        quota = round_number * min(config.labels_per_exchange, len(sample))
        class_quotas = {
            1: math.ceil(quota * positive_rate),
            0: math.ceil(quota * (1 - positive_rate)),
        }
        pseudo_labels = _select_pseudo_labels(
            eligible_df.filter(col("label").isNull()),
            models,
            class_quotas,
            config.confidence,
        )
        for view, model_cls in _CLASSIFIERS.items():
            teacher_labels = pseudo_labels.filter(
                pc.field("teacher") == _TEACHER_VIEW[view]
            )
            models[view] = fit_calibrated(
                model_cls, to_examples(sample, view), to_examples(teacher_labels, view)
            )
            pseudo_label_counts[view] = len(teacher_labels)
    return QualityModel(models, float(logit(positive_rate)), pseudo_label_counts)


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    models: dict[str, Model],
    class_quotas: dict[int, int],
    min_confidence: float,
) -> pa.Table:
    """Collect each view's most confident predictions across all unlabelled documents, up to a quota per class."""
    selected_dfs = []
    for view, model in models.items():
        for label, quota in class_quotas.items():
            label_log_odds = model.column(col(view)) * (1 if label else -1)
            scored_df = unlabelled_df.withColumns(
                {"teacher": lit(view), "label": lit(label), "certainty": label_log_odds}
            )
            confident_df = scored_df.filter(
                col("certainty") >= float(logit(min_confidence))
            )
            selected_dfs.append(
                confident_df.orderBy(desc("certainty"), "lot").limit(quota)
            )
    return reduce(DataFrame.unionByName, selected_dfs).toArrow()


def _has_text() -> Column:
    return coalesce(col("text").cast("string").rlike(r"\S"), lit(False))


def _build_feature_views(
    documents: DataFrame, config: CoTrainingConfig
) -> dict[str, Column]:
    def hash_to_bucket(name: str) -> Column:
        is_numeric = isinstance(documents.schema[name].dataType, NumericType)
        category = (
            floor(2 * log2(1 + F.abs(col(name).cast("double"))))
            if is_numeric
            else col(name)
        )
        return pmod(xxhash64(lit(name), category.cast("string")), lit(N_HASH_BUCKETS))

    return {
        "content": extract_style_features(documents.sparkSession, "text"),
        "metadata": array(*map(hash_to_bucket, config.metadata_columns)).cast(
            "array<int>"
        ),
    }
