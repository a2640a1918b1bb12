"""K-means clustering of all beats by shape. Only the centroids are collected to the driver.

MLlib's initialization depends on partitioning and may find fewer clusters than there are distinct shapes.
Here initialization depends only on the data, so the same beats always produce the same clusters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from wardwave.functions.vectors import as_matrix, squared_distances, vector_sum
from wardwave.models.shapes import BEAT_KEY
from wardwave.models.training import QualityError
from wardwave.sources.parquet import create_small_df, create_empty_df
from wardwave.sources.scratch import checkpoint_to_scratch

CLUSTER_SCHEMA = "cluster_id int, size bigint, mean_shape array<double>"

_ASSIGNMENT_SCHEMA = "segment_id bigint, peak_idx int, cluster_id int, distance double"
# A beat counts as reassigned only if another centroid is closer by more than this tolerance.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ClusteringResult:
    """Each beat's cluster and distance to its mean (``members``), and each cluster's size and mean (``families``)."""

    members: DataFrame
    families: DataFrame


def cluster_beats(
    shapes: DataFrame, k: int = 8, unsettled: float = 0.01, max_passes: int = 200
) -> ClusteringResult:
    """Group beats into ``k`` clusters, iterating until at most the fraction ``unsettled`` would be reassigned.

    Raises :class:`QualityError` if clustering has not converged after ``max_passes`` iterations.
    """
    spark = shapes.sparkSession
    shapes = checkpoint_to_scratch(shapes)
    centroids = _init_centroids(shapes, k)
    if centroids is None:
        return ClusteringResult(
            create_empty_df(spark, _ASSIGNMENT_SCHEMA),
            create_empty_df(spark, CLUSTER_SCHEMA),
        )
    sizes, means, _ = _run_kmeans_iteration(shapes, centroids, centroids)
    for _ in range(max_passes):
        next_centroids = (
            means
            if sizes.all()
            else _reseed_empty_cluster(shapes, means, int(sizes.argmin()))
        )
        next_sizes, next_means, n_reassigned = _run_kmeans_iteration(
            shapes, next_centroids, centroids
        )
        if sizes.all() and n_reassigned <= unsettled * sizes.sum():
            break
        centroids = next_centroids
        sizes = next_sizes
        means = next_means
    else:
        raise QualityError(f"the families did not settle in {max_passes} passes")

    cluster_mean = get(
        from_json(lit(str(means.tolist())), "array<array<double>>"), col("cluster_id")
    )
    distance = sqrt(
        vector_sum(
            zip_with("shape", cluster_mean, lambda value, mean: (value - mean) ** 2)
        )
    )
    assignments = shapes.withColumn("cluster_id", _nearest_centroid(centroids)).select(
        *BEAT_KEY, "cluster_id", distance.alias("distance")
    )
    clusters = create_small_df(
        spark, zip(range(len(means)), sizes.tolist(), means.tolist()), CLUSTER_SCHEMA
    )
    return ClusteringResult(assignments, clusters)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def assign_clusters(shapes: pa.Array) -> pa.Array:
        return pa.array(
            squared_distances(as_matrix(shapes), centroids).argmin(axis=1), pa.int32()
        )

    return arrow_udf(assign_clusters, "int")("shape")


def _run_kmeans_iteration(
    shapes: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one iteration; return cluster sizes, means, and the number of beats reassigned since ``prev_centroids``."""

    def is_reassigned(vectors: pa.Array) -> pa.Array:
        points = as_matrix(vectors)
        sq_distances = squared_distances(points, centroids)
        prev_ids = squared_distances(points, prev_centroids).argmin(axis=1)
        return pa.array(
            np.sqrt(sq_distances[np.arange(len(points)), prev_ids])
            - np.sqrt(sq_distances.min(axis=1))
            > _ROUNDING_TOLERANCE
        )

    summaries = (
        shapes.withColumns(
            {
                "family": _nearest_centroid(centroids),
                "moved": arrow_udf(is_reassigned, "boolean")("shape"),
            }
        )
        .groupBy("family")
        .agg(
            count("*").alias("size"),
            count_if("moved").alias("n_moved"),
            expr(
                f"array({', '.join(f'avg(shape[{i}])' for i in range(centroids.shape[1]))})"
            ).alias("mean"),
        )
        .collect()
    )
    sizes = np.zeros(len(centroids), dtype=np.int64)
    means = centroids.copy()
    for summary in summaries:
        sizes[summary.family], means[summary.family] = summary.size, summary.mean
    return sizes, means, sum(summary.n_moved for summary in summaries)


def _min_squared_distance(centroids: np.ndarray) -> Column:
    """Return the squared distance from each shape to its nearest centroid."""

    def compute_min_sq_distance(vectors: pa.Array) -> pa.Array:
        return pa.array(squared_distances(as_matrix(vectors), centroids).min(axis=1))

    return arrow_udf(compute_min_sq_distance, "double")("shape")


def _argmax_shape(shapes: DataFrame, score: Column) -> tuple[float, list[float]] | None:
    """Return the maximum ``score`` over all beats, with the corresponding shape."""
    return (
        shapes.select(score.alias("merit"), "shape")
        .agg(F.max(struct("merit", "shape")))
        .first()[0]
    )


def _reseed_empty_cluster(
    shapes: DataFrame, centroids: np.ndarray, cluster_id: int
) -> np.ndarray:
    """Replace an empty cluster's centroid with the shape furthest from its nearest centroid."""
    reseeded = centroids.copy()
    reseeded[cluster_id] = _argmax_shape(shapes, _min_squared_distance(centroids))[1]
    return reseeded


def _init_centroids(shapes: DataFrame, k: int) -> np.ndarray | None:
    """Sample up to ``k`` distinct centroids with k-means++, weighting by squared distance to those already chosen.

    Taking the maximum of weight / exponential variate samples in proportion to weight. The variates come from hashes.
    """
    centroids = []
    while len(centroids) < k:
        uniform = (
            shiftrightunsigned(xxhash64(lit(len(centroids)), *BEAT_KEY), 12) + 0.5
        ) / 2**52
        sampled = _argmax_shape(
            shapes,
            (_min_squared_distance(np.array(centroids)) if centroids else lit(1.0))
            / -log(uniform),
        )
        if sampled is None or sampled[0] == 0:
            break
        centroids.append(sampled[1])
    return np.array(centroids) if centroids else None
