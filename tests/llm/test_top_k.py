import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.errors import PythonException

from tests.llm.support import query_corpus, with_conflicting_columns
from tests.support import assert_tables_equal, create_df, collect_sorted_rows
from wardwave.llm import queries
from wardwave.llm.top_k import quantize, iter_sorted_access_bounds, top_k_search

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(query_vectors, candidates, k):
    for query_id, query in sorted(query_vectors):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), i)
            for i, candidate in candidates
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        )


@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=30),
        elements=st.integers(-9, 9),
    )
)
@settings(deadline=None)
def test_error_bounds_hold_and_converge_to_zero(vectors):
    states = list(iter_sorted_access_bounds(vectors))
    assert all(
        (np.abs(vectors - estimate) <= error_bound).all()
        for estimate, error_bound in states
    )
    assert not states[-1][1].any()


@pytest.mark.parametrize(
    ("largest", "k"), [(1, 7), (40, 20), (10**5, 1), (5 * 10**8, 3), (40, 500)]
)
def test_blocked_search_with_ties_and_duplicates_matches_brute_force(spark, largest, k):
    vectors = np.random.default_rng(k).integers(-largest, largest + 1, (300, 6))
    vectors[::3], vectors[4] = vectors[0], 0
    candidates = list(zip(range(290, -10, -1), vectors.tolist()))
    query_vectors = candidates[::2]
    actual_df = top_k_search(
        create_df(spark, query_vectors, VECTORS_SCHEMA),
        create_df(spark, candidates, VECTORS_SCHEMA),
        k,
        100,
        110,
    )
    assert collect_sorted_rows(actual_df) == list(
        reference_top_k(query_vectors, candidates, k)
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [-1, -1, -1, 9])]
    invalid_rows = [
        (1, [1, 2, 3]),
        (2, [6]),
        (None, [9, 9, 9]),
        (5, None),
        (6, [9, None, 9]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    )
    assert collect_sorted_rows(top_k_search(vectors_df, vectors_df, 20, 1, 1)) == list(
        reference_top_k(valid_rows, valid_rows, 20)
    )


def test_empty_and_single_row_inputs(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    single_df = create_df(spark, [(1, [1])], VECTORS_SCHEMA)
    assert [
        top_k_search(*inputs, 3).collect()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [[], [], []]


def test_raises_when_scores_could_overflow(spark):
    vectors_df = create_df(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="62 bits"):
        top_k_search(vectors_df, vectors_df, 1).collect()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0156],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [0.0, float("-inf")],
    ]
    embeddings_df = create_df(
        spark, list(enumerate(vectors)), "id long, embedding array<float>"
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            embeddings_df.select("id", quantize("embedding").alias("vector"))
        )
    ] == [
        [32, -1, 0],
        [],
        *[None] * 4,
    ]


def test_report_matches_reference_sql(spark, large_dir):
    actual = queries.nearest_embeddings(spark, large_dir).toArrow()
    assert_tables_equal(actual, query_corpus(large_dir, queries.NEAREST_EMBEDDINGS_SQL))
