"""Beat shape vectors: 31 samples around each annotated beat, comparable across sampling rates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    forall,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from wardwave.functions.columns import is_finite
from wardwave.functions.vectors import as_matrix, mean_centre
from wardwave.operators.beats import with_marked_peaks
from wardwave.sources.parquet import create_small_df, create_empty_df
from wardwave.sources.scratch import cached

# Offsets from the annotated peak at which a shape is sampled, in 20 ms steps.
STEPS = range(-10, 21)
STEPS_PER_SECOND = 50
BEAT_KEY = ("segment_id", "peak_idx")

_COMPONENT_SCHEMA = (
    "component int, j int, loading double, variance double, variance_share double"
)


def values_around(peak: Column) -> Column:
    """Sample ``signal`` at the ``STEPS`` offsets from ``peak``. Out-of-bounds positions are null."""
    steps = sequence(lit(STEPS[0]), lit(STEPS[-1]))
    return transform(
        steps,
        lambda j: get(
            "signal",
            (peak.cast("double") + floor(j * col("fs") / STEPS_PER_SECOND)).try_cast(
                "int"
            ),
        ),
    )


def beat_values(marked_segments: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``peaks`` into one row per beat with its surrounding ``values``, dropping the signal column."""
    beats = transform(
        "peaks",
        lambda peak: struct(
            peak.alias("peak_idx"), values_around(peak).alias("values")
        ),
    )
    return marked_segments.select("segment_id", *extra_cols, inline(beats))


def beat_shapes(segments: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the mean-centred ``shape`` of each annotated beat whose 31 values are all non-null and finite."""
    beats = beat_values(
        with_marked_peaks(segments.select("segment_id", "fs", "signal"), marks)
    )
    return beats.filter(forall("values", lambda mv: is_finite(mv))).select(
        *BEAT_KEY, mean_centre("values").alias("shape")
    )


def covariance(df: DataFrame, vector_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and sample covariance of two or more vectors. Each task emits one small partial-sum matrix."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        augmented = (
            np.column_stack([np.ones(len(batch)), as_matrix(batch[0])])
            for batch in batches
            if len(batch)
        )
        sums = sum(block.T @ block for block in augmented)
        if np.ndim(sums):
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        df.select(vector_col)
        .mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    )
    sums = np.array([value for _, value in sorted(cells)]).reshape(
        int(len(cells) ** 0.5), -1
    )
    n, mean = sums[0, 0], sums[0, 1:] / sums[0, 0]
    return mean, (sums[1:, 1:] - n * np.outer(mean, mean)) / (n - 1)


def beat_shape_components(shapes: DataFrame, n_components: int = 3) -> DataFrame:
    """Run PCA on all shapes and return one row per component and step ``j``.

    Each component's largest-magnitude loading is made positive. The result is empty with too few distinct shapes.
    """
    with cached(shapes.select("shape")) as vectors:
        # The HyperLogLog sketch is exact at low cardinality.
        if (
            vectors.agg(hll_sketch_estimate(hll_sketch_agg(xxhash64("shape")))).first()[
                0
            ]
            <= n_components
        ):
            return create_empty_df(shapes.sparkSession, _COMPONENT_SCHEMA)
        _, cov_matrix = covariance(vectors, "shape")
    eigenvalues, eigenvectors = np.linalg.eigh(cov_matrix)
    rows = []
    for component in range(1, n_components + 1):
        variance, eigenvector = (
            float(eigenvalues[-component]),
            eigenvectors[:, -component],
        )
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        rows += [
            (component, j, loading, variance, variance / float(cov_matrix.trace()))
            for j, loading in zip(STEPS, loadings.tolist())
        ]
    return create_small_df(shapes.sparkSession, rows, _COMPONENT_SCHEMA)
