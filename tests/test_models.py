"""Test the ML models against brute-force references and on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import (
    utc_timestamp_at,
    connect_duckdb,
    generate_ecg,
    create_df,
    collect_sorted_rows,
)
from wardwave.jobs import learning as jobs
from wardwave.models import (
    beat_classes,
    families,
    history,
    neighbours,
    outliers,
    shapes,
)
from wardwave.models.training import QualityError, load_model
from wardwave.plans import learning, terms
from wardwave.schemas import SEGMENTS
from wardwave.sources.dataset import load, table_path
from wardwave.sources.versions import Versions

SHAPES_SCHEMA = "segment_id bigint, peak_idx int, shape array<double>"


def reference_shapes(data_dir):
    statement = "SELECT DISTINCT segment_id, peak_idx, fs, signal FROM beat_marks JOIN lead_segments USING (segment_id)"
    shapes_by_beat = {}
    for segment_id, peak_idx, fs, signal in (
        connect_duckdb(data_dir).execute(statement).fetchall()
    ):
        positions = peak_idx + np.floor(np.arange(-10, 21) * fs / 50).astype(int)
        if (
            positions[0] >= 0
            and positions[-1] < len(signal)
            and np.isfinite(values := np.array(signal)[positions]).all()
        ):
            shapes_by_beat[segment_id, peak_idx] = values - values.mean()
    return shapes_by_beat


def make_shapes_df(spark, shapes_by_beat):
    return create_df(
        spark,
        [(*beat, shape.tolist()) for beat, shape in shapes_by_beat.items()],
        SHAPES_SCHEMA,
    )


def assert_similar(result, shapes_by_beat):
    points = np.array(list(shapes_by_beat.values()))
    segment_ids = np.array([segment_id for segment_id, _ in shapes_by_beat])
    matches_by_beat = {
        beat: group.sort_values("pos")
        for beat, group in result.toPandas().groupby(["segment_id", "peak_idx"])
    }
    within_tolerance = []
    for beat, shape in shapes_by_beat.items():
        nearest_distances = np.sort(
            np.linalg.norm(points[segment_ids != beat[0]] - shape, axis=1)
        )[:3]
        matches = matches_by_beat.pop(beat)
        match_keys = list(zip(matches.match_segment_id, matches.match_peak_idx))
        assert matches.pos.tolist() == list(
            range(1, len(nearest_distances) + 1)
        ) and len(set(match_keys)) == len(nearest_distances)
        assert (
            beat[0] not in set(matches.match_segment_id)
            and matches.distance.is_monotonic_increasing
        )
        np.testing.assert_allclose(
            matches.distance,
            [np.linalg.norm(shapes_by_beat[key] - shape) for key in match_keys],
            atol=1e-9,
        )
        within_tolerance += (
            matches.distance.to_numpy() <= 1.25 * nearest_distances + 1e-12
        ).tolist()
    assert not matches_by_beat and np.mean(within_tolerance) >= 0.9


def assert_converged(result, shapes_by_beat, k):
    assignments = result.toPandas()
    points = np.array(
        [
            shapes_by_beat[beat]
            for beat in zip(assignments.segment_id, assignments.peak_idx)
        ]
    )
    assert len(assignments) == len(shapes_by_beat) and set(
        assignments.cluster_id
    ) == set(range(k))
    centroids = np.array(
        [points[assignments.cluster_id == i].mean(axis=0) for i in range(k)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        assignments.distance,
        distances[np.arange(len(points)), assignments.cluster_id],
        atol=1e-9,
    )
    assert np.mean(assignments.distance <= distances.min(axis=1) + 1e-9) >= 0.98


@pytest.mark.parametrize("folder", ["awkward_dir", "ward_dir"])
def test_similarity_clustering_and_pca_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    shapes_by_beat = reference_shapes(data_dir)
    assert_similar(learning.similar_beats(spark, data_dir), shapes_by_beat)
    assert_converged(learning.cluster_beats(spark, data_dir), shapes_by_beat, 8)

    points = np.array(list(shapes_by_beat.values()))
    _, singular_values, components = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / (len(points) - 1)
    expected = [
        (
            c + 1,
            j,
            loading * np.sign(max(components[c], key=abs)),
            variances[c],
            variances[c] / variances.sum(),
        )
        for c in range(3)
        for j, loading in zip(range(-10, 21), components[c])
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(learning.beat_shape_components(spark, data_dir)),
        expected,
        atol=1e-8,
    )


def test_similar_beats_with_many_duplicate_shapes(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(60, 31))[rng.integers(60, size=4500)]
        + rng.normal(size=(4500, 31)) / 4
    )
    points[:1500] = points[0]
    shapes_by_beat = {(i % 450, i): point for i, point in enumerate(points)}
    assert_similar(
        neighbours.find_similar_beats(make_shapes_df(spark, shapes_by_beat)),
        shapes_by_beat,
    )


def test_similar_beats_with_nearly_all_beats_in_one_segment(spark):
    points = np.random.default_rng(0).normal(size=(2600, 31))
    shapes_by_beat = {(min(i, 2), i): point for i, point in enumerate(points)}
    assert_similar(
        neighbours.find_similar_beats(make_shapes_df(spark, shapes_by_beat)),
        shapes_by_beat,
    )
    assert neighbours.find_similar_beats(
        make_shapes_df(spark, shapes_by_beat).where("peak_idx BETWEEN 2 AND 9")
    ).isEmpty()


def test_similar_beats_across_two_long_dissimilar_segments(spark):
    rng = np.random.default_rng(0)
    points = (
        np.repeat(rng.normal(size=(2, 31)), 3000, axis=0)
        + rng.normal(size=(6000, 31)) / 4
    )
    shapes_by_beat = {(i // 3000, i): point for i, point in enumerate(points)}
    assert_similar(
        neighbours.find_similar_beats(
            make_shapes_df(spark, shapes_by_beat), max_passes=1
        ),
        shapes_by_beat,
    )


def test_raises_when_quality_threshold_is_not_met(spark):
    shapes_df = make_shapes_df(
        spark,
        {
            (i, i): p
            for i, p in enumerate(np.random.default_rng(0).normal(size=(3000, 31)))
        },
    )
    with pytest.raises(QualityError, match="close enough"):
        neighbours.find_similar_beats(shapes_df, slack=1.0, max_passes=1)
    with pytest.raises(QualityError, match="did not settle"):
        families.cluster_beats(shapes_df, k=3, unsettled=0, max_passes=1)


def test_clustering_finds_rare_cluster_in_large_dataset(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, 31))
    points = (
        centroids[[7] * 3 + [i % 7 for i in range(30_000)]]
        + rng.normal(size=(30_003, 31)) / 1000
    )
    shapes_by_beat = {(i, i): point for i, point in enumerate(points)}
    clustering = families.cluster_beats(make_shapes_df(spark, shapes_by_beat))
    assert_converged(clustering.members, shapes_by_beat, 8)
    assert collect_sorted_rows(clustering.families, "size")[0] == (3,)


@pytest.mark.parametrize("n_different", [3, 8])
def test_each_distinct_shape_gets_its_own_cluster(spark, n_different):
    shapes_by_beat = {
        (i, i): np.full(31, float(i) if i < n_different else 0.0) for i in range(500)
    }
    clustering = families.cluster_beats(make_shapes_df(spark, shapes_by_beat))
    assert_converged(clustering.members, shapes_by_beat, n_different)
    assert collect_sorted_rows(clustering.families, "size") == [(1,)] * (
        n_different - 1
    ) + [(501 - n_different,)]
    assert shapes.beat_shape_components(
        make_shapes_df(spark, shapes_by_beat)
    ).isEmpty() == (n_different < 4)


def test_clustering_is_independent_of_partitioning(spark):
    shapes_df = make_shapes_df(
        spark,
        {
            (i, i): point
            for i, point in enumerate(np.random.default_rng(0).normal(size=(300, 31)))
        },
    )
    original, repartitioned = (
        families.cluster_beats(df).members
        for df in (shapes_df, shapes_df.repartition(5))
    )
    assert collect_sorted_rows(
        original, "peak_idx", "cluster_id"
    ) == collect_sorted_rows(repartitioned, "peak_idx", "cluster_id")


def test_beat_classifier_meets_minimum_recall_on_held_out_data(
    spark, large_dir, tmp_path
):
    segments = load(spark, large_dir, "lead_segments")
    annotations = load(spark, large_dir, "beat_marks")
    test_pdf = (
        beat_classes.classify_beats(segments, annotations, str(tmp_path))
        .where("is_test")
        .toPandas()
    )
    for label, min_recall in (("N", 0.9), ("V", 0.75), ("A", 0.5)):
        assert (
            test_pdf[test_pdf.label == label].predicted == label
        ).mean() >= min_recall
    report = Versions(spark, f"{tmp_path}/report").read(beat_classes.REPORT_SCHEMA)
    assert report.agg(F.sum("count")).first()[0] == len(test_pdf)


def test_saved_models_reproduce_training_predictions(spark, small_dir, tmp_path):
    rates_path, events_path, segments_path, annotations_path = (
        table_path(small_dir, name)
        for name in ("inst_hr", "adverse_events", "lead_segments", "beat_marks")
    )
    classifier_dir, risk_dir, forecast_dir = (
        f"{tmp_path}/{name}" for name in ("classes", "risk", "forecast")
    )
    for training_predictions, scored in [
        (
            jobs.train_beat_classifier(
                spark, segments_path, annotations_path, classifier_dir
            ),
            jobs.score_beats(spark, segments_path, annotations_path, classifier_dir),
        ),
        (
            jobs.train_risk_model(spark, rates_path, events_path, risk_dir),
            jobs.score_risk(spark, rates_path, risk_dir),
        ),
        (
            jobs.train_forecast_model(spark, rates_path, forecast_dir),
            jobs.score_forecast(spark, rates_path, forecast_dir),
        ),
    ]:
        assert collect_sorted_rows(scored) == collect_sorted_rows(
            training_predictions, *scored.columns
        )


def test_every_beat_is_classified(spark, awkward_dir):
    statement = f"""
    WITH {terms.BEATS_CTE}
    SELECT segment_id, peak_idx, if(count(DISTINCT label) = 1, min(label), NULL),
           min(window_start) > (SELECT max(window_start) FROM lead_segments) - INTERVAL 48 HOUR
    FROM beats JOIN beat_marks USING (segment_id, peak_idx) JOIN lead_segments USING (segment_id)
    GROUP BY 1, 2 ORDER BY 1, 2
    """
    actual = collect_sorted_rows(learning.classify_beats(spark, awkward_dir))
    assert [row[:4] for row in actual] == connect_duckdb(awkward_dir).execute(
        statement
    ).fetchall()
    assert {row[4] for row in actual} <= set("NAV")


def test_forecast_outperforms_last_value_baseline(spark, large_dir):
    test_pdf = (
        learning.forecast_hr(spark, large_dir)
        .where("is_test AND next_hr IS NOT NULL")
        .toPandas()
    )
    assert ((test_pdf.forecast - test_pdf.next_hr) ** 2).mean() < (
        (test_pdf.hr - test_pdf.next_hr) ** 2
    ).mean()


def test_risk_model_meets_minimum_roc_auc(spark, large_dir, tmp_path):
    rates = load(spark, large_dir, "inst_hr")
    events = load(spark, large_dir, "adverse_events")
    test_pdf = (
        history.predict_adverse_events(rates, events, str(tmp_path))
        .where("is_test")
        .toPandas()
    )
    n_positive = test_pdf.label.sum()
    roc_auc = (
        (test_pdf.risk.rank()[test_pdf.label].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(test_pdf) - n_positive)
    )
    assert roc_auc >= 0.75 and test_pdf.risk.between(0, 1).all()
    assert Versions(spark, f"{tmp_path}/report").read("roc_auc double").first()[
        0
    ] == pytest.approx(roc_auc, abs=0.01)


def test_risk_labels_and_forecast_targets_match_reference_sql(spark, awkward_dir):
    statement = f"""
    WITH {terms.READINGS_CTE}
    SELECT signame, time,
           EXISTS (SELECT 1 FROM adverse_events e
                   WHERE e.signame = r.signame AND onset > time AND onset <= time + INTERVAL 10 MINUTE),
           if(epoch(lead(time) OVER w - time) BETWEEN 30 AND 90, lead(hr) OVER w, NULL)
    FROM readings r WINDOW w AS (PARTITION BY signame ORDER BY time) ORDER BY 1, 2
    """
    expected = connect_duckdb(awkward_dir).execute(statement).fetchall()
    risks = collect_sorted_rows(
        learning.predict_adverse_events(spark, awkward_dir),
        "signame",
        "time",
        "label",
        "risk",
    )
    forecasts = collect_sorted_rows(
        learning.forecast_hr(spark, awkward_dir),
        "signame",
        "time",
        "next_hr",
        "forecast",
    )
    assert [
        (*risk[:3], forecast[2])
        for risk, forecast in zip(risks, forecasts, strict=True)
    ] == expected
    assert np.isfinite([row[3] for row in risks + forecasts]).all()


def test_risk_and_forecast_models_do_not_leak_future_data(spark, ward_dir, tmp_path):
    rates = load(spark, ward_dir, "inst_hr")
    events = load(spark, ward_dir, "adverse_events")
    cutoff = lit(utc_timestamp_at(-86400))
    perturbed_rates = rates.withColumn(
        "hr1",
        when(col("time") > cutoff, lit(199.0).cast("float")).otherwise(col("hr1")),
    )
    truncated_events = events.where(col("onset") <= lit(utc_timestamp_at(-2 * 86400)))

    def collect_until_cutoff(predictions, score_col):
        return pd.DataFrame(
            collect_sorted_rows(
                predictions.where(col("time") <= cutoff), "signame", "time", score_col
            )
        )

    risk = history.predict_adverse_events(rates, events, f"{tmp_path}/risk")
    history.predict_adverse_events(
        perturbed_rates, truncated_events, f"{tmp_path}/other-risk"
    )
    perturbed_risk = history.apply_risk(
        perturbed_rates, load_model(spark, f"{tmp_path}/other-risk")
    )
    pd.testing.assert_frame_equal(
        collect_until_cutoff(risk, "risk"), collect_until_cutoff(perturbed_risk, "risk")
    )

    forecast = history.forecast_hr(rates, f"{tmp_path}/forecast")
    history.forecast_hr(perturbed_rates, f"{tmp_path}/other-forecast")
    perturbed_forecast = history.apply_forecast(
        perturbed_rates, load_model(spark, f"{tmp_path}/other-forecast")
    )
    pd.testing.assert_frame_equal(
        collect_until_cutoff(forecast, "forecast"),
        collect_until_cutoff(perturbed_forecast, "forecast"),
    )


def test_corrupted_segments_rank_above_normal_segments(spark):
    rng = np.random.default_rng(0)

    def make_signal(seed, noise=0.01):
        return rng.uniform(0.8, 1.3) * generate_ecg(
            np.arange(0.3, 8, rng.uniform(0.7, 1)), 8, 125, noise=noise, seed=seed
        )

    # These signal faults are synthetic.
    corrupted = [
        -make_signal(0),
        make_signal(1, noise=0.3),
        make_signal(2) * 0.01,
        np.zeros(1000),
        [],
        [*make_signal(3), np.nan],
        np.minimum(make_signal(4) + 3, 3.2),
    ]
    rows = [
        (i, "p", utc_timestamp_at(i), "ecg1", 125, list(signal))
        for i, signal in enumerate(corrupted + [make_signal(i) for i in range(60)])
    ]
    ranked = collect_sorted_rows(
        outliers.score_outlier_segments(create_df(spark, rows, SEGMENTS)),
        "rank",
        "segment_id",
        "score",
    )
    assert [rank for rank, _, _ in ranked] == list(range(1, len(rows) + 1))
    assert {segment_id for _, segment_id, _ in ranked[: len(corrupted)]} == set(
        range(len(corrupted))
    )
    assert (np.diff([score for _, _, score in ranked]) <= 0).all()


def test_dataset_segments_without_valid_signal_rank_in_top_outlier_quartile(
    spark, large_dir
):
    signals_by_segment = dict(
        connect_duckdb(large_dir)
        .execute("SELECT segment_id, signal FROM lead_segments")
        .fetchall()
    )
    ranks = dict(
        collect_sorted_rows(
            learning.unusual_segments(spark, large_dir), "segment_id", "rank"
        )
    )
    assert ranks.keys() == signals_by_segment.keys() and sorted(ranks.values()) == list(
        range(1, len(signals_by_segment) + 1)
    )
    invalid_signal_ranks = [
        ranks[i]
        for i, signal in signals_by_segment.items()
        if len(signal) < 3 or not np.isfinite(signal).all() or not np.ptp(signal)
    ]
    assert (
        invalid_signal_ranks
        and max(invalid_signal_ranks) <= len(signals_by_segment) / 4
    )
