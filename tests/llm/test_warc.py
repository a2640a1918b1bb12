"""Tests for reading and writing WARC archives. All pages, records and corrupt data are synthetic."""

import gzip
import hashlib
import io
import shutil
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, rpad, when

from tests.llm.support import query_corpus, generate_text, with_conflicting_columns
from tests.support import assert_tables_equal, create_df, collect_sorted_rows
from wardwave.llm import queries
from wardwave.llm.tables import materialize
from wardwave.llm.warc import read_warc, records_in_range, restore_pages, write_warc
from wardwave.llm.warc_format import GZIP_MAGIC
from wardwave.session import settings

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(block, level=6, stated=None):
    header = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
    return gzip.compress(
        f"{header}Content-Length: {stated or len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n",
        level,
    )


def read_in_ranges(data, split_bytes):
    ranges = (
        records_in_range(io.BytesIO(data), offset, min(offset + split_bytes, len(data)))
        for offset in range(0, len(data), split_bytes)
    )
    return [record and record.block for records in ranges for _, record in records]


@pytest.mark.parametrize("split", [1, 2, 3, 7, 64, 150, 10**6])
def test_splits_read_each_record_once_and_ignore_false_headers(split):
    false_headers = (
        GZIP_MAGIC * 3
        + gzip.compress(b"not a record")
        + gzip.compress(b"WARC/1.1\r\n\r\n")
    )
    blocks = [b"first", false_headers, b"", b"last"]
    assert (
        read_in_ranges(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("split", [1, 5, 100, 10**6])
def test_reports_corruption_once_and_continues_reading(split):
    wrong_checksum = make_gzip_member(b"lost")[:-6] + b"\xff" * 6
    wrong_length = make_gzip_member(b"short", stated=9)
    truncated = make_gzip_member(b"d")[:-9]
    parts = [
        b"junk",
        make_gzip_member(b"a"),
        wrong_checksum,
        make_gzip_member(b"b"),
        wrong_length,
        make_gzip_member(b"c"),
        truncated,
    ]
    assert read_in_ranges(b"".join(parts), split) == [
        None,
        b"a",
        None,
        b"b",
        None,
        b"c",
        None,
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_edge_case_pages_round_trip(spark, tmp_path, threshold):
    min_dedup_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_text(1, 40_000)
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\x1f"
    pages = [
        (9, "http://example.org/9", min_dedup_html),
        (-3, "http://example.org/ä b\r\nWARC-Type: x", min_dedup_html),
        (None, "http://example.org/none", min_dedup_html),
        (1, None, short_html),
        (2, "", short_html),
        (4, "http://example.org/4", None),
        (5, "http://example.org/5", ""),
        (6, "http://example.org/6", warc_like_html),
        *[(7, "http://example.org/7", long_html)] * 2,
        (8, "http://example.org/8", long_html),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        files_df = write_warc(
            with_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA)),
            str(tmp_path),
            file_bytes=600,
        )
    assert sum(row.n_items for row in files_df.collect()) == len(pages)
    records_df = materialize(
        read_warc(spark, str(tmp_path), split_bytes=500), "records"
    )
    assert collect_sorted_rows(
        records_df,
        "page_id",
        "record_type",
        "refers_to_page",
        "payload_bytes",
        "payload",
    ) == [
        (None, "revisit", -3, 100, None),
        (-3, "response", None, 100, min_dedup_html.encode()),
        (1, "response", None, 99, short_html.encode()),
        (2, "response", None, 99, short_html.encode()),
        (4, "response", None, 0, b""),
        (5, "response", None, 0, b""),
        (6, "response", None, len(warc_like_html), warc_like_html.encode()),
        *[(7, "response", None, len(long_html), long_html.encode())] * 2,
        (8, "revisit", 7, len(long_html), None),
        (9, "revisit", -3, 100, None),
    ]
    by_page = {row.page_id: row for row in records_df.collect()}
    assert by_page[-3].url == "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20x"
    assert by_page[1].url == by_page[2].url == "about:blank"
    assert by_page[9].refers_to_record == by_page[-3].record_id != by_page[9].record_id
    assert (
        by_page[9].stated_digest
        == f"sha256:{hashlib.sha256(min_dedup_html.encode()).hexdigest()}"
    )
    expected_df = create_df(
        spark,
        [(page_id, html or "") for page_id, _, html in pages],
        "page_id long, html string",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted_rows(
            restore_pages(records_df), "page_id", "html"
        ) == collect_sorted_rows(expected_df)


def test_orphaned_revisit_has_null_html_and_null_ids_are_not_revisit_targets(
    spark, tmp_path
):
    pages = [
        (1, "a", "x" * 100),
        (2, "b", "x" * 100),
        (None, "c", "y" * 100),
        (None, "d", "y" * 100),
    ]
    write_warc(create_df(spark, pages, PAGES_SCHEMA), str(tmp_path))
    records_df = (
        read_warc(spark, str(tmp_path))
        .filter("url <> 'a'")
        .withColumn("html", lit("extra"))
    )
    assert collect_sorted_rows(restore_pages(records_df)) == [
        *pages[2:],
        (2, "b", None),
    ]


def test_skewed_payload_is_distributed_across_archives(spark, tmp_path):
    html = rpad(
        when(col("id") % 2 == 0, "same").otherwise(col("id").cast("string")), 100, "."
    )
    pages_df = spark.range(4000, numPartitions=16).withColumns(
        {"page_id": col("id"), "url": lit("a"), "html": html}
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, shuffle_join_conf):
        counts = [row.n_items for row in write_warc(pages_df, str(tmp_path)).collect()]
    assert sum(counts) == 4000 and max(counts) < 1000


def test_archives_are_standard_gzip_and_uncommitted_files_are_ignored(spark, tmp_path):
    pages_df = create_df(spark, [(1, "http://example.org/", "<p>hi</p>")], PAGES_SCHEMA)
    write_warc(
        pages_df, str(tmp_path), captured_at=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    warc_header, http_header, body, remainder = (
        gzip.decompress(archive.read_bytes()).decode().split("\r\n\r\n")
    )
    assert (
        warc_header.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
        and "WARC-Date: 2024-05-06T07:08:09Z" in warc_header
    )
    assert warc_header.endswith(
        f"Content-Length: {len(http_header) + 4 + len(body)}"
    ) and (body, remainder) == ("<p>hi</p>", "")
    shutil.copy(archive, tmp_path / "part-00000000-00000-lostattempt.warc.gz")
    assert read_warc(spark, str(tmp_path)).count() == 1


def test_discovers_external_archives_by_file_extension(spark, tmp_path):
    (tmp_path / "crawl 1").mkdir()
    (tmp_path / "crawl 1" / "a.warc.gz").write_bytes(
        make_gzip_member(b"one") + make_gzip_member(b"two") + b"tail"
    )
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "notes.txt").write_text("no archive")
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path), split_bytes=50),
        "record_type",
        "record_id",
        "payload",
    )
    assert actual == [
        ("damaged", None, None),
        ("resource", "<urn:x:1>", b"one"),
        ("resource", "<urn:x:1>", b"two"),
    ]


def test_empty_input(spark, tmp_path):
    write_warc(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.collect() == [] == restore_pages(records_df).collect()


def test_report_matches_reference_sql(spark, ward_dir):
    assert_tables_equal(
        queries.archived_pages(spark, ward_dir).toArrow(),
        query_corpus(ward_dir, queries.ARCHIVED_PAGES_SQL),
    )
