"""Two lightweight calibrated classifiers, fitted on bounded samples and scored with native column expressions."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, split, zip_with

N_HASH_BUCKETS = 4096
_N_FOLDS = 4


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on an array of numeric features."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> LogisticModel:
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.05)
        weights, bias = _fit_logistic_newton(
            (features - mean) / scale, labels, ridge=1.0
        )
        return cls(weights / scale, bias - float(weights @ (mean / scale)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def column(self, features: Column) -> Column:
        terms = zip_with(
            features, _array_literal(self.weights), lambda value, weight: value * weight
        )
        return aggregate(terms, lit(self.bias), lambda acc, term: acc + term)


@dataclass(frozen=True)
class NaiveBayesModel:
    """Naive Bayes on categories hashed into ``N_HASH_BUCKETS`` buckets. Rare ones are smoothed towards the prior."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, pseudocount: float = 10.0
    ) -> NaiveBayesModel:
        prior = smoothed_positive_rate(labels)
        counts = np.bincount(features.ravel(), minlength=N_HASH_BUCKETS)
        positives = np.bincount(features[labels == 1].ravel(), minlength=N_HASH_BUCKETS)
        return cls(
            logit((positives + pseudocount * prior) / (counts + pseudocount))
            - logit(prior),
            float(logit(prior)),
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(axis=1) + self.bias

    def column(self, features: Column) -> Column:
        return aggregate(
            features,
            lit(self.bias),
            lambda acc, bucket: acc + _array_literal(self.weights)[bucket],
        )


Model = LogisticModel | NaiveBayesModel
Examples = tuple[np.ndarray, np.ndarray]


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Return the log-odds of a probability."""
    return np.log(probability / (1 - probability))


def smoothed_positive_rate(labels: np.ndarray) -> float:
    """Return the fraction of positive labels, with Laplace smoothing so it is never exactly 0 or 1."""
    return float(labels.sum() + 1) / (len(labels) + 2)


def fit_calibrated(
    model_cls: type[Model], labelled: Examples, pseudo_labelled: Examples | None = None
) -> Model:
    """Fit on labelled and pseudo-labelled examples, then calibrate the log-odds on held-out true labels.

    Uses Platt scaling on out-of-fold scores. A model that does no better than chance falls back to the prior.
    """
    features, labels = labelled
    datasets = [
        (*dataset, _assign_stratified_folds(dataset[1]))
        for dataset in (labelled, pseudo_labelled)
        if dataset
    ]
    all_features, all_labels, all_folds = map(np.concatenate, zip(*datasets))
    folds = all_folds[: len(labels)]
    scores = np.empty(len(labels))
    for fold in range(_N_FOLDS):
        model = model_cls.fit(
            all_features[all_folds != fold], all_labels[all_folds != fold]
        )
        scores[folds == fold] = model.log_odds(features[folds == fold])
    targets = np.where(
        labels == 1,
        smoothed_positive_rate(labels[labels == 1]),
        smoothed_positive_rate(labels[labels == 0]),
    )
    (slope,), intercept = _fit_logistic_newton(scores[:, None], targets, ridge=1.0)
    if slope <= 0:
        slope = 0.0
        intercept = logit(smoothed_positive_rate(labels))
    model = model_cls.fit(all_features, all_labels)
    return replace(
        model, weights=slope * model.weights, bias=float(slope * model.bias + intercept)
    )


def _assign_stratified_folds(labels: np.ndarray) -> np.ndarray:
    """Assign each example to a fold, preserving the label distribution across folds."""
    return np.argsort(np.argsort(labels, kind="stable")) % _N_FOLDS


def _fit_logistic_newton(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression using Newton's method with step halving, and return the weights and bias."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)

    def compute_loss(weights: np.ndarray) -> float:
        scores = design @ weights
        return (
            np.sum(np.logaddexp(0, scores) - targets * scores)
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        probability = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probability - targets) + penalty * weights
        step = np.linalg.solve(
            (design.T * (probability * (1 - probability))) @ design + np.diag(penalty),
            gradient,
        )
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > prev_loss:
            step /= 2
        weights -= step
        if not prev_loss - new_loss > 1e-6:
            return weights[:-1], float(weights[-1])


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from one string, which takes a single call to send to the JVM and is constant-folded."""
    return split(lit(",".join(f"{value:.9g}" for value in values.round(12))), ",").cast(
        "array<double>"
    )
