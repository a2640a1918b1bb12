import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_BPE,
    assert_packed,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wardwave.llm import packing, queries
from wardwave.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_documents,
    get_task_count,
)
from wardwave.llm.tables import load
from wardwave.llm.vocabulary import resolve_tokenizer_path


def pack(docs_df, **options):
    return pack_documents(docs_df, resolve_tokenizer_path(WORD_BPE), 1, **options)


@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
@settings(deadline=None, max_examples=300)
def test_place_selects_best_fit_sequence(case):
    window, lengths = case
    sequences = OpenSequences(window)
    remaining_capacity = {}
    for length in lengths:
        best_fit = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        sequence_id, offset = sequences.place(length)
        assert (
            remaining_capacity.get(sequence_id, window) == best_fit == window - offset
        )
        remaining_capacity[sequence_id] = best_fit - length


def test_packs_known_example_into_expected_layout(spark):
    texts = ["a " * (n_tokens - 1) for n_tokens in (3, 24, 7, 6, 10)]
    assert collect_sorted_rows(
        pack(documents(spark, texts), window=10),
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
    ) == [
        (0, 0, 1, 0, 10),
        (1, 0, 1, 10, 10),
        (2, 0, 4, 0, 10),
        (3, 0, 2, 0, 7),
        (3, 7, 0, 0, 3),
        (4, 0, 3, 0, 6),
        (4, 6, 1, 20, 4),
    ]


def test_edge_case_texts_are_fully_packed_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["the same copy"] * 30,
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    pieces = pack(docs_df, window=64, shard_documents=20).collect()
    assert_packed(pieces, dict(enumerate(texts)), 64)
    assert all(
        piece.length == min(64, piece.doc_tokens - piece.start) for piece in pieces
    )
    assert sorted(pieces) == sorted(
        pack(docs_df.repartition(2), window=64, shard_documents=20).collect()
    )


def test_multiple_shards_per_task_produce_same_output(spark, monkeypatch):
    assert [get_task_count(n_shards) for n_shards in (1, 500, 100_000, 12_000_000)] == [
        1,
        500,
        8192,
        375_000,
    ]
    docs_df = documents(spark, [generate_text(seed, seed) for seed in range(60)])
    expected = pack(docs_df, window=64, shard_documents=10).collect()
    monkeypatch.setattr(packing, "_PLENTY_OF_TASKS", 2)
    actual = (
        pack(docs_df, window=64, shard_documents=10)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert {piece.task for piece in actual} == {0, 1}
    assert sorted(piece[:-1] for piece in actual) == sorted(map(tuple, expected))


def test_sequences_are_assembled_in_order_and_padded_unless_length_is_power_of_two(
    spark,
):
    texts = ["a b c d e f g h i j k l", "m", "n o p q r", "s t u"]
    pieces_df = pack(documents(spark, texts, ids=[1, None, 3, 4]), window=8)
    ids_by_piece = {
        (piece.doc_id, piece.start): piece.ids for piece in pieces_df.collect()
    }
    sequences = sorted(
        assemble_sequences(pieces_df.repartition(3), pad_id=70_000, window=8).collect()
    )
    pad_bytes = (70_000).to_bytes(4, "little")
    assert [
        (row.n_tokens, row.ids, list(map(tuple, row.pieces))) for row in sequences
    ] == [
        (8, ids_by_piece[1, 0], [(0, 1, 0, 8)]),
        (
            8,
            ids_by_piece[3, 0] + ids_by_piece[None, 0],
            [(0, 3, 0, 6), (6, None, 0, 2)],
        ),
        (5, ids_by_piece[1, 8] + 3 * pad_bytes, [(0, 1, 8, 5)]),
        (4, ids_by_piece[4, 0], [(0, 4, 0, 4)]),
    ]
    assert assemble_sequences(pieces_df.limit(0), pad_id=0).collect() == []
    with pytest.raises(SparkRuntimeException, match="longer than the window"):
        assemble_sequences(pieces_df, pad_id=0, window=4).collect()


def test_rows_with_null_or_duplicate_ids_are_all_packed(spark):
    pieces_df = pack(documents(spark, ["a a", "a", "a", None], ids=[None, 5, 5, None]))
    assert collect_sorted_rows(pieces_df, "offset", "doc_id", "length") == [
        (0, None, 3),
        (3, 5, 2),
        (5, 5, 2),
        (7, None, 1),
    ]


def test_empty_input(spark):
    assert pack(documents(spark, [])).collect() == []


def test_corpus_is_packed_with_low_padding_overhead(spark, small_dir):
    pieces = queries.training_pieces(load(spark, small_dir, "documents")).collect()
    lengths = assert_packed(
        pieces,
        {row["doc_id"]: row["text"] for row in table(small_dir, "documents")},
        2048,
    )
    assert len(lengths) <= sum(lengths) / 2048 + 2
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    assert collect_sorted_rows(queries.packed_sequences(spark, small_dir)) == sorted(
        piece[:-1] for piece in pieces
    )
