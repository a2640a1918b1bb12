"""Vector operations on equal-length arrays, as Spark expressions or on NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, size, transform, zip_with

from wardwave.functions.columns import ColumnOrName, evaluate_once


def vector_sum(vector: ColumnOrName) -> Column:
    """Sum the elements of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two vectors."""
    return vector_sum(zip_with(left, right, lambda a, b: a * b))


def mean_centre(vector: ColumnOrName) -> Column:
    """Subtract the vector's mean from each element."""
    return evaluate_once(
        vector_sum(vector) / size(vector),
        lambda mean: transform(vector, lambda x: x - mean),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array to a NumPy matrix with one row per vector. Requires at least one vector."""
    flat_values = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    ).flatten()
    return flat_values.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance from each point to each of a small number of centroids.

    Subtracts directly to avoid the catastrophic cancellation of the matrix-product formula.
    """
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )
