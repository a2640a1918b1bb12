"""Iterative sigma clipping of bounded-size arrays. Uses a pandas UDF because Spark has no expression for the loop."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Added to the clipping threshold so that floating-point error never flags identical values as outliers.
CLIP_TOLERANCE = 1e-6

_FIELDS = {
    "n_kept": "bigint",
    "n_rounds": "int",
    "baseline_hr": "double",
    "low_hr": "double",
    "high_hr": "double",
}


def sigma_clipped_stats(values: Column, counts: Column, n_sigma: float) -> Column:
    """Clip ``values`` until all are within ``n_sigma`` standard deviations of the mean, and return their statistics."""
    if n_sigma < 1:
        raise ValueError("trimming within one standard deviation could leave nothing")

    def clip_batch(value_arrays: pd.Series, count_arrays: pd.Series) -> pd.DataFrame:
        results = [
            _sigma_clip(*arrays, n_sigma) for arrays in zip(value_arrays, count_arrays)
        ]
        return pd.DataFrame(results, columns=list(_FIELDS))

    return pandas_udf(
        clip_batch, ", ".join(f"{name} {dtype}" for name, dtype in _FIELDS.items())
    )(values, counts)


def _sigma_clip(
    values: np.ndarray, counts: np.ndarray, n_sigma: float
) -> tuple[int, int, float, float, float]:
    n_iterations = 0
    while True:
        n = counts.sum()
        mean = values @ counts / n
        abs_deviation = np.abs(values - mean)
        inlier_mask = (
            abs_deviation
            <= n_sigma * np.sqrt(abs_deviation**2 @ counts / n) + CLIP_TOLERANCE
        )
        if inlier_mask.all():
            return n, n_iterations, mean, values.min(), values.max()
        values = values[inlier_mask]
        counts = counts[inlier_mask]
        n_iterations = n_iterations + 1
