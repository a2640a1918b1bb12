"""Approximate nearest-neighbour search for beats in other segments, in time linear in the number of beats.

Each pass sorts beats along a Z-order curve over randomly rotated principal components, which keeps similar shapes
close, and searches small cells within each partition. Cells are equally sized, so common shapes cause no skew, and a
cell dominated by one segment gets extra candidates from other segments. Passes repeat until a sample reaches the
target recall against an exact search. Only the statistics for the principal components are collected, never the beats.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from wardwave.functions.vectors import as_matrix
from wardwave.models.shapes import BEAT_KEY, covariance
from wardwave.models.training import QualityError
from wardwave.operators.ordering import range_partition_and_sort
from wardwave.sources.parquet import create_empty_df
from wardwave.sources.scratch import checkpoint_to_scratch

_MATCH_KEY = ("match_segment_id", "match_peak_idx")
_PAIR_SCHEMA = "segment_id bigint, peak_idx int, match_segment_id bigint, match_peak_idx int, distance double"

# Each task buffers a sorted run of this many beats and splits it into cells of at most _CELL_BEATS.
_RUN_BEATS = 1 << 18
_CELL_BEATS = 1024
# Minimum number of candidates from other segments for each beat in a cell, if its run has that many.
_N_EXTRA_CANDIDATES = 256
_EXACT_BLOCK = 4096
_CURVE_AXES, _CURVE_BITS = 6, 10
# Candidates are ranked by a matrix product, which cannot resolve distance differences smaller than this.
_RESOLUTION = 1e-7


def find_similar_beats(
    shapes: DataFrame,
    k: int = 3,
    slack: float = 1.25,
    target_recall: float = 0.97,
    sample_size: int = 1024,
    max_passes: int = 32,
) -> DataFrame:
    """Return ``k`` approximate neighbours per beat from other segments, with exact ``distance`` and rank ``pos``.

    A hash-based sample of about ``sample_size`` beats is also searched exactly. The result is returned only once
    the fraction ``target_recall`` of their matches is within ``slack`` times the optimal distance. Raises
    :class:`QualityError` if this is not reached within ``max_passes``.
    """
    shapes = checkpoint_to_scratch(shapes.select(*BEAT_KEY, "shape"))
    n_beats, has_multiple_segments = shapes.agg(
        count("*"), F.min("segment_id") < F.max("segment_id")
    ).first()
    matches = _top_k_matches(create_empty_df(shapes.sparkSession, _PAIR_SCHEMA), k)
    if not has_multiple_segments:
        return matches
    mean, cov = covariance(shapes, "shape")
    sample = shapes.filter(
        pmod(xxhash64(lit("audit"), *BEAT_KEY), lit(math.ceil(n_beats / sample_size)))
        == 0
    )
    exact_matches = checkpoint_to_scratch(
        _top_k_matches(_search_brute_force(sample, sample_size, shapes, n_beats, k), k)
    )

    recall = 0.0
    for seed in range(max_passes):
        new_pairs = _search_cells(shapes, _z_order_position(mean, cov, seed), k, seed)
        matches = checkpoint_to_scratch(
            _top_k_matches(new_pairs.unionByName(matches.drop("pos")), k)
        )
        if seed == 0:
            matches = _fill_missing_matches(matches, shapes, n_beats, k)
        if (
            recall := _approximate_recall(matches, exact_matches, slack)
        ) >= target_recall:
            return matches
    raise QualityError(
        f"after {max_passes} passes only {recall:.1%} of the audited matches are close enough"
    )


def _fill_missing_matches(
    matches: DataFrame, shapes: DataFrame, n_beats: int, k: int
) -> DataFrame:
    """Add exact matches for beats whose run contained fewer than ``k`` beats from other segments."""
    incomplete = shapes.join(
        matches.filter(col("pos") == k), list(BEAT_KEY), "left_anti"
    )
    if not (n_incomplete := incomplete.count()):
        return matches
    new_pairs = _search_brute_force(incomplete, n_incomplete, shapes, n_beats, k)
    return checkpoint_to_scratch(
        _top_k_matches(new_pairs.unionByName(matches.drop("pos")), k)
    )


def _top_k_matches(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy(*BEAT_KEY).orderBy("distance", *_MATCH_KEY)
    deduplicated = (
        pairs.repartition(*BEAT_KEY)
        .groupBy(*BEAT_KEY, *_MATCH_KEY)
        .agg(F.min("distance").alias("distance"))
    )
    ranked = deduplicated.select(
        *BEAT_KEY, row_number().over(rank_window).alias("pos"), *_MATCH_KEY, "distance"
    )
    return ranked.filter(col("pos") <= k)


def _approximate_recall(
    matches: DataFrame, exact_matches: DataFrame, slack: float
) -> float:
    limits = exact_matches.select(
        *BEAT_KEY, "pos", (slack * col("distance") + _RESOLUTION).alias("limit")
    )
    is_close = (col("distance") <= col("limit")).cast("double")
    return matches.join(limits, [*BEAT_KEY, "pos"]).agg(avg(is_close)).first()[0] or 0.0


def _search_brute_force(
    queries: DataFrame, n_queries: int, shapes: DataFrame, n_shapes: int, k: int
) -> DataFrame:
    """Compare every block of ``queries`` with every block of ``shapes``, one pair of blocks at a time."""
    block_counts = {
        "row": math.ceil(n_queries / _CELL_BEATS),
        "column": math.ceil(n_shapes / _EXACT_BLOCK),
    }

    def group_by_block_pair(df: DataFrame, hash_axis: str, replicate_axis: str):
        return df.select(
            *[col(name).alias(name) for name in df.columns],
            pmod(xxhash64(*BEAT_KEY), lit(block_counts[hash_axis]))
            .cast("int")
            .alias(hash_axis),
            explode(sequence(lit(0), lit(block_counts[replicate_axis] - 1))).alias(
                replicate_axis
            ),
        ).groupBy(*block_counts)

    def search(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
        return (
            _nearest_pairs(query_block, candidates, k)
            if len(query_block) and len(candidates)
            else pa.table({})
        )

    return (
        group_by_block_pair(queries, "row", "column")
        .cogroup(group_by_block_pair(shapes, "column", "row"))
        .applyInArrow(search, _PAIR_SCHEMA)
    )


def _search_cells(shapes: DataFrame, position: Column, k: int, seed: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _iter_runs(batches, _RUN_BEATS):
            points = as_matrix(run["shape"])
            segment_ids = run["segment_id"].to_numpy()
            all_idx = np.arange(len(run))
            for member_idx, extra_idx in _split_into_cells(
                points, segment_ids, all_idx, all_idx[:0], np.random.default_rng(seed)
            ):
                yield from _nearest_pairs(
                    run.take(member_idx), run.take(np.append(member_idx, extra_idx)), k
                ).to_batches()

    # The hash tiebreaker distributes identical shapes across partitions and interleaves their segments.
    keyed = shapes.withColumns(
        {"_position": position, "_tie": xxhash64(lit(seed), *BEAT_KEY)}
    )
    return (
        range_partition_and_sort(keyed, "_position", "_tie")
        .select(*shapes.columns)
        .mapInArrow(search, _PAIR_SCHEMA)
    )


def _z_order_position(mean: np.ndarray, cov: np.ndarray, seed: int) -> Column:
    """Return each shape's position on a Z-order curve over randomly rotated principal components."""
    components = np.linalg.eigh(cov)[1][:, -_CURVE_AXES:]
    axes = (
        components
        @ np.linalg.qr(
            np.random.default_rng(seed).normal(size=(components.shape[1],) * 2)
        )[0]
    )
    scaled_axes = axes / np.sqrt(
        np.maximum(np.diag(axes.T @ cov @ axes), _RESOLUTION**2)
    )

    def encode_z_order(shapes: pa.Array) -> pa.Array:
        # Approximate the normal CDF so that points are distributed roughly evenly over the curve's cells.
        cdf_values = (1 + np.tanh(0.85 * (as_matrix(shapes) - mean) @ scaled_axes)) / 2
        grid_coords = (np.nan_to_num(cdf_values.T) * ((1 << _CURVE_BITS) - 1)).astype(
            np.int64
        )
        code = np.zeros(len(shapes), dtype=np.int64)
        for bit in reversed(range(_CURVE_BITS)):
            for coord in grid_coords:
                code = code << 1 | coord >> bit & 1
        return pa.array(code)

    return arrow_udf(encode_z_order, "bigint")("shape")


def _iter_runs(batches: Iterable[pa.RecordBatch], run_size: int) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= run_size:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer).combine_chunks()


def _split_into_cells(
    points: np.ndarray,
    segment_ids: np.ndarray,
    member_idx: np.ndarray,
    extra_idx: np.ndarray,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively bisect along high-variance directions, yielding each cell's member and extra candidate indices."""
    if len(member_idx) <= _CELL_BEATS:
        yield member_idx, extra_idx
        return
    sample = points[rng.choice(member_idx, 64)]
    direction = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)[2][0]
    halves = np.array_split(
        member_idx[np.argsort(points[member_idx] @ direction, kind="stable")], 2
    )
    for half, other_half in (halves, halves[::-1]):
        yield from _split_into_cells(
            points,
            segment_ids,
            half,
            _find_extra_candidates(
                points, segment_ids, half, np.append(other_half, extra_idx)
            ),
            rng,
        )


def _find_extra_candidates(
    points: np.ndarray,
    segment_ids: np.ndarray,
    member_idx: np.ndarray,
    pool_idx: np.ndarray,
) -> np.ndarray:
    """If one segment dominates ``member_idx``, return other segments' beats in ``pool_idx`` nearest its centroid."""
    unique_ids, counts = np.unique(segment_ids[member_idx], return_counts=True)
    if len(member_idx) - counts.max() >= _N_EXTRA_CANDIDATES:
        return pool_idx[:0]
    dominant_id = unique_ids[counts.argmax()]
    other_idx = pool_idx[segment_ids[pool_idx] != dominant_id]
    centroid = points[member_idx[segment_ids[member_idx] == dominant_id]].mean(axis=0)
    return other_idx[
        np.argsort(((points[other_idx] - centroid) ** 2).sum(axis=1), kind="stable")[
            : len(member_idx)
        ]
    ]


def _nearest_pairs(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Pair each query beat with its ``k`` nearest candidates from other segments."""
    left = as_matrix(queries["shape"])
    right = as_matrix(candidates["shape"])
    sort_keys = (right**2).sum(axis=1) - 2 * left @ right.T
    sort_keys[
        queries["segment_id"].to_numpy()[:, None] == candidates["segment_id"].to_numpy()
    ] = np.inf
    nearest = np.argpartition(sort_keys, min(k, len(right)) - 1, axis=1)[:, :k]
    query_idx, slots = np.nonzero(
        np.take_along_axis(sort_keys, nearest, axis=1) < np.inf
    )
    match_idx = nearest[query_idx, slots]
    distance = np.sqrt(((left[query_idx] - right[match_idx]) ** 2).sum(axis=1))
    columns = [
        *queries.select(BEAT_KEY).take(query_idx).columns,
        *candidates.select(BEAT_KEY).take(match_idx).columns,
        distance,
    ]
    return pa.table(columns, names=[*BEAT_KEY, *_MATCH_KEY, "distance"])
