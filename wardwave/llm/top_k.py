"""Exact top-k inner-product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Each block of candidates is converted to one sorted list per dimension. Query weights can be positive or negative, so
the lists are scanned from both ends, and every unread value lies between the two cursors. This gives a lower and an
upper bound on each candidate's score. A query terminates once no candidate outside its top k has an upper bound that
reaches the k-th best lower bound; exact scores are then computed for the remaining candidates only. All queries in a
block share one scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from wardwave.functions.columns import ColumnOrName, column, is_finite
from wardwave.llm.batches import positions_within_items
from wardwave.llm.tables import materialize

_QUERY_BATCH_SIZE = 64


def quantize(vector: ColumnOrName, scale: int = 64) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null for a null vector or a null/non-finite component."""
    values = column(vector).cast("array<double>")
    return when(
        forall(values, is_finite), transform(values, lambda x: floor(x * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_size: int = 2048,
    candidate_block_size: int = 8192,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates by inner product, or all if fewer.

    Both inputs must have ``vec_id`` and an integer array column ``vector``. A query never matches its own id, and ties
    go to the smaller ``vec_id``. Each task searches one candidate block for one query block. Blocks are assigned by
    hashing the id, so they stay near the requested sizes even with many duplicate vectors. Each block emits up to
    ``k`` rows per query.

    Rows with a null id, a null vector or a null component are dropped. Rows are deduplicated by id, keeping the
    minimum vector. Shorter or empty vectors are zero-padded. Empty input returns an empty result. Other columns are
    ignored. Raises an error if the vectors are large enough that a score could exceed 62 bits.
    """
    if min(k, query_block_size, candidate_block_size) < 1:
        raise ValueError("k and the block sizes must be positive")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    n_query_blocks = max(1, math.ceil(queries.count() / query_block_size))
    n_candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block_size))

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")

    def explode_block_ids(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        results = np.hstack(
            [np.empty((3, 0), np.int64), *_search_block(query_rows, candidate_rows, k)]
        )
        return pa.table(list(results), names=["query_id", "vec_id", "score"])

    query_blocks = queries.withColumn("row", hash_to_block(n_query_blocks)).withColumn(
        "column", explode_block_ids(n_candidate_blocks)
    )
    candidate_blocks = candidates.withColumn(
        "row", explode_block_ids(n_query_blocks)
    ).withColumn("column", hash_to_block(n_candidate_blocks))
    block_pairs = query_blocks.groupBy("row", "column").cogroup(
        candidate_blocks.groupBy("row", "column")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        block_pairs.applyInArrow(search, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def iter_sorted_access_bounds(
    vectors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(estimate, error_bound)`` for every vector component after each round of sorted access.

    Each round reads half of the entries remaining between the cursors. After the final round, all error bounds are 0.
    """
    sort_indices = np.argsort(vectors, axis=0, kind="stable")
    sorted_values = np.take_along_axis(vectors, sort_indices, axis=0)
    seen_values = np.zeros_like(vectors)
    is_unread = np.ones(vectors.shape, bool)
    low, high = 0, len(vectors)
    while high - low > 2:
        step = math.ceil((high - low) / 4)
        for scan_range in (slice(low, low + step), slice(high - step, high)):
            np.put_along_axis(
                seen_values, sort_indices[scan_range], sorted_values[scan_range], axis=0
            )
            np.put_along_axis(is_unread, sort_indices[scan_range], False, axis=0)
        low, high = low + step, high - step
        midpoint = (sorted_values[low - 1] + sorted_values[high]) // 2
        yield np.where(is_unread, midpoint, seen_values), is_unread * (
            sorted_values[high] - midpoint
        )
    np.put_along_axis(
        seen_values, sort_indices[low:high], sorted_values[low:high], axis=0
    )
    yield seen_values, np.zeros_like(seen_values)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return materialize(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad the vectors into equal-width matrices, using the fastest dtype that keeps scores and bounds exact."""
    list_arrays = [table["vector"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = int(max(counts.max() for counts in lengths))
    matrices = [np.zeros((len(counts), width), np.int64) for counts in lengths]
    for matrix, vectors, counts in zip(matrices, list_arrays, lengths):
        matrix[np.arange(width) < counts[:, None]] = vectors.flatten().to_numpy()
    max_magnitude = (
        2
        * width
        * math.prod(
            max(int(m.max(initial=0)), -int(m.min(initial=0))) + 1 for m in matrices
        )
    )
    for bits, dtype in ((24, np.float32), (53, np.float64), (63, np.int64)):
        if max_magnitude < 1 << bits:
            return [matrix.astype(dtype) for matrix in matrices]
    raise OverflowError("the inner products of these vectors could exceed 62 bits")


def _search_block(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield arrays of query ids, candidate ids and scores covering each query's top ``k`` within the block."""
    if not query_rows.num_rows or not candidate_rows.num_rows:
        return
    query_ids = query_rows["vec_id"].to_numpy()
    candidate_ids = candidate_rows["vec_id"].to_numpy()
    weights, vectors = _to_matrices(query_rows, candidate_rows)
    query_batches = np.array_split(
        np.arange(len(weights)), math.ceil(len(weights) / _QUERY_BATCH_SIZE)
    )
    # Each active batch pairs unresolved queries with the candidates that could still be in the top k for any of them.
    active_batches = [
        (query_idx, np.arange(len(vectors))) for query_idx in query_batches
    ]
    for estimate, error_bound in iter_sorted_access_bounds(vectors):
        remaining_batches = []
        for query_idx, candidate_idx in active_batches:
            is_self_match = query_ids[query_idx, None] == candidate_ids[candidate_idx]
            is_viable, is_resolved = _prune_candidates(
                weights[query_idx],
                estimate[candidate_idx],
                error_bound[candidate_idx],
                is_self_match,
                k,
            )
            if is_resolved.any():
                resolved_idx = query_idx[is_resolved]
                needs_score = is_viable[is_resolved].any(axis=0)
                shortlist_idx = candidate_idx[needs_score]
                scores = (weights[resolved_idx] @ vectors[shortlist_idx].T).astype(
                    np.int64
                )
                yield _select_top_k(
                    query_ids[resolved_idx],
                    candidate_ids[shortlist_idx],
                    scores,
                    is_viable[is_resolved][:, needs_score],
                    k,
                )
            if not is_resolved.all():
                remaining_batches.append(
                    (
                        query_idx[~is_resolved],
                        candidate_idx[is_viable[~is_resolved].any(axis=0)],
                    )
                )
        if not (active_batches := remaining_batches):
            return


def _prune_candidates(
    weights: np.ndarray,
    estimate: np.ndarray,
    error_bound: np.ndarray,
    is_self_match: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of candidates that could still be in each query's top ``k``, and a mask of resolved queries."""
    score_estimate = weights @ estimate.T
    score_error = np.abs(weights) @ error_bound.T
    lower = score_estimate - score_error
    upper = score_estimate + score_error
    lower[is_self_match] = np.iinfo(np.int64).min
    kth_idx = max(lower.shape[1] - k, 0)
    lower.partition(kth_idx, axis=1)
    is_viable = (upper >= lower[:, kth_idx, None]) & ~is_self_match
    # If more than k candidates remain and all their scores are exact, there is a tie that more scanning cannot break.
    return is_viable, (np.count_nonzero(is_viable, axis=1) <= k) | ~(
        is_viable & (score_error > 0)
    ).any(axis=1)


def _select_top_k(
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
    is_viable: np.ndarray,
    k: int,
) -> np.ndarray:
    rows, columns = np.nonzero(is_viable)
    order = np.lexsort((vec_ids[columns], -scores[rows, columns], rows))
    top_idx = order[positions_within_items(np.count_nonzero(is_viable, axis=1)) < k]
    return np.stack(
        [
            query_ids[rows[top_idx]],
            vec_ids[columns[top_idx]],
            scores[rows[top_idx], columns[top_idx]],
        ]
    )
