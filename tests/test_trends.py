"""Tests comparing heart-rate baselines and estimates with brute-force reference implementations."""

import numpy as np
import pytest

from tests.support import create_df, collect_sorted_rows
from wardwave.operators.baselines import exact_median, robust_hr_baseline
from wardwave.sources.dataset import load


def reference_sigma_clip(rates):
    inliers, n_iterations = np.array(rates), 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > 2.5 * inliers.std() + 1e-6
    ).any():
        inliers = inliers[~is_outlier]
        n_iterations = n_iterations + 1
    return (
        len(rates),
        len(inliers),
        n_iterations,
        inliers.mean(),
        inliers.min(),
        inliers.max(),
    )


def assert_sigma_clipped(result_df, histories):
    actual = {name: stats for name, *stats in result_df.collect()}
    assert actual.keys() == histories.keys()
    for name, rates in histories.items():
        np.testing.assert_allclose(
            actual[name], reference_sigma_clip(rates), rtol=1e-12
        )


def test_sigma_clipping_matches_reference_above_task_limit(spark):
    histories = {
        "large": [
            *np.linspace(60, 80, 200).tolist(),
            70.0,
            70.0,
            95.0,
            130.0,
            900.0,
            20.0,
        ],
        "large and settled": np.linspace(60, 80, 50).tolist(),
        "small": [61.0] * 30 + [200.0],
    }
    rates_df = create_df(
        spark,
        [(name, hr) for name, rates in histories.items() for hr in rates],
        "signame string, hr double",
    )
    assert_sigma_clipped(robust_hr_baseline(rates_df, task_limit=10), histories)


def test_exact_median_with_middle_ranks_in_different_bins(spark):
    groups = {
        "apart": [1, 2, 50, 60],
        "tied": [5] * 9 + [7],
        "odd": [3, 3.01, 3.02],
        "one": [4],
    }
    values_df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value double",
    )
    medians_df = exact_median(
        values_df.groupBy("key", "value").count(), ["key"], "value", bin_width=1
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: np.median(values) for key, values in groups.items()
    }
