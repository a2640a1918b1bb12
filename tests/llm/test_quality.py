"""Tests for the quality classifier. All prose, spam and site names are synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wardwave.llm import queries
from wardwave.llm.classifiers import LogisticModel, NaiveBayesModel, fit_calibrated
from wardwave.llm.quality import (
    CoTrainingConfig,
    co_train,
    build_feature_table,
    drop_low_quality,
    score_quality,
)
from wardwave.llm.tables import load

LABELS_SCHEMA = "doc_id long, quality int"


def fluent(seed):
    return generate_text(seed, 60)


def shouted(seed):
    return fluent(seed).upper().replace(" ", "!! ")


def stuttered(seed):
    return " ".join(word for word in generate_text(seed, 20).split() for _ in range(3))


def test_calibration_recovers_true_probabilities_and_suppresses_noise():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 3))
    labels = (rng.random(8000) < 1 / (1 + np.exp(-2 * features[:, 0] - 1))).astype(int)
    overconfident = (features, (2 * features[:, 0] + 1 > 0).astype(int))
    model = fit_calibrated(LogisticModel, (features, labels), overconfident)
    np.testing.assert_allclose([*model.weights, model.bias], [2, 0, 0, 1], atol=0.15)
    noise = rng.integers(0, 3000, (8000, 2))
    assert fit_calibrated(NaiveBayesModel, (noise, labels)).log_odds(noise).std() < 0.05


def test_co_training_learns_unlabeled_patterns_across_views(spark):
    groups = [
        (fluent, "journal", 200, 1),
        (shouted, "farm", 200, 0),
        (fluent, "journal", 100, None),
        (stuttered, "farm", 100, None),
        (shouted, "new farm", 100, None),
        (stuttered, "unknown", 10, None),
    ]
    specs = [
        (make_text, source, label)
        for make_text, source, count, label in groups
        for _ in range(count)
    ]
    docs_df = create_df(
        spark,
        [
            (i, make_text(i), "en", source, 1)
            for i, (make_text, source, _) in enumerate(specs)
        ],
        DOCUMENTS_SCHEMA,
    )
    features_df = build_feature_table(
        docs_df,
        create_df(spark, [(i, spec[2]) for i, spec in enumerate(specs)], LABELS_SCHEMA),
        CoTrainingConfig(),
    )

    def mean_score(model, view, min_id, max_id):
        subset_df = features_df.filter(col("doc_id").between(min_id, max_id))
        return subset_df.agg(avg(model.probability({view: col(view)}))).first()[0]

    baseline, co_trained = (
        co_train(features_df, CoTrainingConfig(exchanges=exchanges))
        for exchanges in (0, 2)
    )
    assert min(co_trained.pseudo_labels.values()) >= 100
    assert (
        mean_score(baseline, "content", 700, 709)
        > 0.5
        > 0.2
        > mean_score(co_trained, "content", 700, 709)
    )
    assert (
        mean_score(baseline, "metadata", 600, 699)
        > 0.4
        > 0.2
        > mean_score(co_trained, "metadata", 600, 699)
    )


def test_handles_edge_case_rows_and_labels(spark):
    training_rows = [
        (i, shouted(i) if i % 4 == 0 else generate_text(i, 60), "en", "web", 400)
        for i in range(100, 180)
    ]
    edge_case_rows = [
        (i, text, None, None, None if i % 2 else -(2**63))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    bad_id_rows = [
        (None, generate_text(1, 70), "en", None, 0),
        (50, shouted(3), None, "", 9),
    ]
    bad_id_rows += [(50, generate_text(2, 70), "en", "web", 9)] * 2
    labels = [(i, int(i % 4 > 0)) for i in range(100, 180)]
    labels += [(101, 1), (102, 0), (103, None), (None, 1), (999, 0), (4, 7)]
    docs_df = with_conflicting_columns(
        create_df(spark, training_rows + edge_case_rows + bad_id_rows, DOCUMENTS_SCHEMA)
    )
    labels = create_df(spark, labels, LABELS_SCHEMA)
    config = CoTrainingConfig(exchanges=1, max_labelled=60)

    scores = collect_sorted_rows(score_quality(docs_df, labels, config))
    assert len(scores) == len(training_rows + edge_case_rows + bad_id_rows) and all(
        0 <= row[1] <= 1 for row in scores
    )
    assert [row[1:3] for row in scores if row[0] in range(4)] == [(0.0, False)] * 4
    assert [row[2] for row in scores if row[0] in (None, 50)] == [
        True,
        False,
        True,
        True,
    ]
    assert [row[2] for row in scores[-80:]] == [i % 4 > 0 for i in range(100, 180)]

    filtered_df = drop_low_quality(docs_df.repartition(2), labels, config)
    assert filtered_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [row[:1] for row in scores if row[2]]


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_keeps_all_non_empty_texts_when_a_class_is_missing(spark, labels):
    scores_df = score_quality(
        documents(spark, ["some text", shouted(1), ""]),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert collect_sorted_rows(scores_df, "doc_id", "score", "keep") == [
        (0, 0.5, True),
        (1, 0.5, True),
        (2, 0.0, False),
    ]


def test_handles_one_label_per_class_and_empty_input(spark):
    labels_df = create_df(spark, [(0, 1), (1, 0)], LABELS_SCHEMA)
    config = replace(CoTrainingConfig(), exchanges=1)
    assert (
        score_quality(
            documents(spark, [generate_text(0, 50), shouted(1), "x"]), labels_df, config
        ).count()
        == 3
    )
    assert score_quality(documents(spark, []), labels_df).collect() == []


def test_accuracy_on_held_out_labels(spark, ward_dir):
    labels_df = load(spark, ward_dir, "labels").filter("doc_id % 2 = 0")
    keep_by_id = dict(
        collect_sorted_rows(
            score_quality(load(spark, ward_dir, "documents"), labels_df),
            "doc_id",
            "keep",
        )
    )
    held_out = [row for row in table(ward_dir, "labels") if row["doc_id"] % 2]
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in held_out if row["quality"]])
        >= 0.99
    )
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in held_out if not row["quality"]])
        <= 0.05
    )


def test_report_scores_every_document(spark, small_dir):
    keep_by_id = dict(
        collect_sorted_rows(queries.quality_scores(spark, small_dir), "doc_id", "keep")
    )
    assert sorted(keep_by_id) == sorted(
        row["doc_id"] for row in table(small_dir, "documents")
    )
    assert (
        np.mean(
            [
                keep_by_id[row["doc_id"]] == row["quality"]
                for row in table(small_dir, "labels")
            ]
        )
        >= 0.97
    )
