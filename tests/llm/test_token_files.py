import io
import shutil
import zlib

import numpy as np
import pytest
import zstandard

from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wardwave.llm import queries
from wardwave.llm.token_files import TokenFile, read_token_files, write_token_files
from wardwave.llm.vocabulary import resolve_tokenizer_path
from wardwave.session import settings

SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write(df, path, **options):
    return write_token_files(
        df,
        str(path),
        resolve_tokenizer_path(BYTE_BPE),
        options.pop("end_id", 0),
        **options
    )


def read(spark, path):
    return sorted(
        (row.start, row.doc_id, unpack_token_ids(row.ids))
        for row in read_token_files(spark, str(path)).collect()
    )


def expected_token_layout(sorted_docs, end_id=0):
    offset = 0
    for doc_id, text in sorted_docs:
        token_ids = [*reference_token_ids(BYTE_BPE, text), end_id]
        yield offset, doc_id, token_ids
        offset += len(token_ids)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_texts_round_trip_in_id_order_across_files_and_chunks(
    spark, tmp_path, plane_bits
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 30) for seed in range(23))]
    doc_ids = [(7 * i) % len(texts) - 5 for i in range(len(texts))]
    docs_df = with_conflicting_columns(documents(spark, texts, doc_ids))
    path = tmp_path / "a b%20"
    max_token_id = 2**32 - 1
    with settings(spark, SMALL_BATCHES):
        files_df = write(
            docs_df,
            path,
            plane_bits=plane_bits,
            chunk_ids=101,
            file_ids=300,
            end_id=max_token_id,
        )
    assert files_df.count() > 3
    assert read(spark, path) == list(
        expected_token_layout(sorted(zip(doc_ids, texts)), max_token_id)
    )


def test_sorts_null_ids_first_and_breaks_ties_by_text(spark, tmp_path):
    write(documents(spark, ["b", "a", "a", "z"], ids=[4, 4, 4, None]), tmp_path)
    assert read(spark, tmp_path) == list(
        expected_token_layout([(None, "z"), (4, "a"), (4, "a"), (4, "b")])
    )


def test_skewed_id_is_split_across_partitions_in_order(spark, tmp_path):
    texts = [generate_text(seed, 12) for seed in range(300)]
    with settings(spark, SMALL_BATCHES):
        sizes = [
            row.n_items
            for row in write(
                documents(spark, texts, [None] * len(texts)), tmp_path
            ).collect()
        ]
    assert max(sizes) < sum(sizes) / 2
    assert read(spark, tmp_path) == list(
        expected_token_layout((None, text) for text in sorted(texts))
    )


def test_empty_input(spark, tmp_path):
    assert (
        write(documents(spark, []), tmp_path).collect() == [] == read(spark, tmp_path)
    )


def test_token_file_supports_random_access_and_detects_corruption(spark, tmp_path):
    text = generate_text(1, 3000)
    write(documents(spark, [text]), tmp_path, chunk_ids=1000)
    data = next(tmp_path.glob("*.planes")).read_bytes()
    token_ids = [*reference_token_ids(BYTE_BPE, text), 0]
    assert len(data) < 2 * len(token_ids)
    for start, stop in [
        (0, 0),
        (0, 1),
        (999, 1001),
        (1000, 2000),
        (2500, len(token_ids) + 9),
    ]:
        assert (
            TokenFile(io.BytesIO(data)).ids(start, stop).tolist()
            == token_ids[start:stop]
        )

    # Deliberately corrupt one byte in the first chunk.
    corrupted_file = TokenFile(
        io.BytesIO(data[:200] + bytes([data[200] ^ 1]) + data[201:])
    )
    assert corrupted_file.ids(1000, 1500).tolist() == token_ids[1000:1500]
    with pytest.raises(zstandard.ZstdError):
        corrupted_file.ids(0, 1)
    with pytest.raises(ValueError, match="cut off"):
        TokenFile(io.BytesIO(data[:-1]))


def test_reads_only_committed_files_and_rejects_overwrite(spark, tmp_path):
    docs_df = documents(spark, ["kept once"])
    write(docs_df, tmp_path)
    shutil.copy(
        next(tmp_path.glob("*.planes")),
        tmp_path / "part-00000000-00000-lostattempt.planes",
    )
    assert read(spark, tmp_path) == list(expected_token_layout([(0, "kept once")]))
    with pytest.raises(FileExistsError):
        write(docs_df, tmp_path)
    with pytest.raises(FileNotFoundError):
        read(spark, tmp_path / "unfinished")


def test_corpus_round_trip_matches_reference_tokenizer(spark, small_dir):
    sorted_docs = sorted(
        (row["doc_id"], row["text"]) for row in table(small_dir, "documents")
    )
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for offset, doc_id, ids in expected_token_layout(sorted_docs)
    ]
    assert collect_sorted_rows(queries.stored_tokens(spark, small_dir)) == expected
