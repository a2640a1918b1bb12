"""Tests for the cost of storage, archiving and export in shuffled rows, bytes, tasks and file operations."""

import gzip
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, timestamp_micros

from tests.support import (
    assert_tables_equal,
    utc_timestamp_at,
    create_df,
    collect_sorted_rows,
)
from wardwave.functions.times import to_micros
from wardwave.jobs import loading, maintenance
from wardwave.operators import ordering
from wardwave.plans.base import create_sample_table
from wardwave.schemas import FILE_CONTENTS, LEADS
from wardwave.session import settings
from wardwave.sources import text_files
from wardwave.sources.chunked import sample_table
from wardwave.sources.dataset import table_path
from wardwave.sources.dumps import read_dump
from wardwave.sources.files import Folder, new_token
from wardwave.sources.parquet import write_parquet


def generate_samples(spark, n_rows, start=0, seconds=60):
    """Generate samples for five patients, evenly spaced over ``seconds`` seconds from ``start``."""
    row_id = col("id")
    return spark.range(n_rows, numPartitions=4).select(
        "id",
        lit(1).cast("long").alias("batchnum"),
        concat(lit('bed "é" '), row_id % 5).alias("signame"),
        timestamp_micros(
            to_micros(utc_timestamp_at(start)) + row_id * (seconds * 10**6 // n_rows)
        ).alias("time"),
        *[
            (row_id % period / 200).cast("float").alias(lead)
            for lead, period in zip(LEADS, (97, 89, 83))
        ],
    )


@contextmanager
def measured(spark):
    """Yield metrics for the block's Spark jobs, populated on exit: total shuffled rows and maximum tasks per stage."""
    sc = spark.sparkContext
    job_group = new_token()
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.most_tasks = max((stage.numTasks() for stage in stages), default=0)


@pytest.fixture
def default_listing(spark):
    """Use Spark's default file listing parallelism, as in a session not configured by this library."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with settings(spark, {key: "1"}):
        spark.conf.unset(key)
        yield
        assert spark.conf.get(key, None) is None


def test_table_copy_shuffles_only_small_chunks(spark, tmp_path):
    samples_df = generate_samples(spark, 100_000).union(
        generate_samples(spark, 100, start=60, seconds=120)
    )
    write_parquet(samples_df, table_path(tmp_path, "signal_samples"))
    with measured(spark) as metrics:
        table = create_sample_table(spark, str(tmp_path), f"{tmp_path}/table")
    assert 100 <= metrics.shuffled < 200
    assert [len(table.files(chunk)) for chunk in table.chunks()[1:]] == [1, 1]
    assert_tables_equal(table.read().toArrow(), samples_df.toArrow())


def test_append_new_shuffles_large_chunk_once(spark, tmp_path):
    table = sample_table(spark, str(tmp_path))
    samples_df = generate_samples(spark, 100_000).union(
        generate_samples(spark, 100, start=60)
    )
    existing_df = samples_df.filter("id < 10").withColumn(
        "batchnum", lit(0).cast("long")
    )
    duplicates_df = samples_df.filter("id < 50").withColumn(
        "batchnum", lit(2).cast("long")
    )
    table.append(existing_df)
    with measured(spark) as metrics:
        assert (
            table.append_new(duplicates_df.union(samples_df), ["batchnum"])
            == table.chunks()
        )
    assert 100_000 <= metrics.shuffled < 101_000
    assert_tables_equal(
        table.read().toArrow(),
        existing_df.union(samples_df.filter("id >= 10")).toArrow(),
    )


def test_tables_use_zstd_unless_session_sets_codec(spark, tmp_path):
    def write_and_get_codec(name):
        write_parquet(spark.range(1, numPartitions=1), f"{tmp_path}/{name}")
        assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}")) == [(0,)]
        return (
            pq.read_metadata(next(Path(tmp_path, name).glob("*.parquet")))
            .row_group(0)
            .column(0)
            .compression
        )

    assert write_and_get_codec("default") == "ZSTD"
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codec("chosen") == "SNAPPY"


def test_large_dump_is_compressed_and_restores_with_uncompressed_dump(spark, tmp_path):
    table = sample_table(spark, f"{tmp_path}/table")
    samples_df = generate_samples(spark, 120_000, seconds=240)
    table.append(samples_df)
    large_dump, small_dump = (
        maintenance.archive_and_expire(
            table, f"{tmp_path}/dumps", utc_timestamp_at(now)
        )
        for now in (240, 600)
    )
    assert table.read().isEmpty() and list(Path(small_dump.path).glob("*.csv"))
    compressed_parts = [
        part.read_bytes() for part in sorted(Path(large_dump.path).glob("part-*"))
    ]
    csv_texts = [gzip.decompress(part).decode() for part in compressed_parts]
    assert 3 * sum(map(len, compressed_parts)) < sum(map(len, csv_texts))
    assert {text.partition("\n")[0] for text in csv_texts} == {
        "id,batchnum,signame,time,ecg1,ecg2,ecg3"
    }
    lines = [line for text in csv_texts for line in text.splitlines()[1:]]
    assert lines[1] == '1,1,"bed ""é"" 1",2024-11-03 06:00:00.002000,0.005,0.005,0.005'
    assert [int(line.partition(",")[0]) for line in lines] == list(range(120_000))
    loading.restore_archives(
        spark, *(f"{tmp_path}/{name}" for name in ("dumps", "table", "history", "bad"))
    )
    assert_tables_equal(
        loading.read_history(spark, f"{tmp_path}/history")
        .select(*samples_df.columns)
        .toArrow(),
        samples_df.toArrow(),
    )


@pytest.mark.usefixtures("default_listing")
def test_small_files_avoid_per_file_tasks_and_listings(spark, tmp_path, monkeypatch):
    table = sample_table(spark, str(tmp_path))
    samples_df = generate_samples(spark, 120, seconds=120)
    original_names, listing_calls = Folder.names, []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listing_calls.append(args) or original_names(*args),
    )
    with measured(spark) as metrics:
        table.append(samples_df, files_by=col("id"))
        maintenance.compact_chunks(table)
    assert metrics.most_tasks < 20 and len(listing_calls) < 20
    assert [len(table.files(chunk)) for chunk in table.chunks()] == [1, 60]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(samples_df)


def test_glob_characters_in_folder_path_are_treated_literally(spark, tmp_path):
    for name in ("ward [1] {a,b}*", "ward 1 a"):
        (tmp_path / name).mkdir()
        (tmp_path / name / f"part-{len(name)}").touch()
    assert Folder(spark, f"{tmp_path}/ward [1] {{a,b}}*").matching("part-*") == [
        "part-15"
    ]


def test_snapshot_file_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SORT", 10_000)
    samples_df = generate_samples(spark, 120_000)
    write_parquet(samples_df, f"{tmp_path}/table")
    dump = maintenance.archive_snapshot(spark, f"{tmp_path}/table", f"{tmp_path}/dumps")
    assert len(list(Path(dump.path).glob("*.csv.gz"))) == 12
    result_df = read_dump(spark, dump.path, positions=True).drop("dump_name")
    assert_tables_equal(
        result_df.toArrow(),
        samples_df.select((col("id") + 1).alias("pos"), "*").toArrow(),
    )


@pytest.mark.usefixtures("default_listing")
def test_documents_use_one_file_each_without_per_file_tasks(spark, tmp_path):
    documents = [(f"{i:03}_metadata.txt", f'{{"fs": {i}}}') for i in range(100)]
    with measured(spark) as metrics:
        text_files.write_file_contents(
            create_df(spark, documents, FILE_CONTENTS), f"{tmp_path}/out"
        )
        actual = collect_sorted_rows(
            text_files.read_file_contents(spark, f"{tmp_path}/out")
        )
    assert actual == [(name, f"{content}\n") for name, content in documents]
    assert metrics.most_tasks < 20 and len(list(tmp_path.glob("out/*/*"))) == 100


def test_document_layout_matches_spark_partitioned_writer(spark, tmp_path):
    def read_part_files(name):
        return {
            (part.parent.name, part.read_bytes())
            for part in tmp_path.glob(f"{name}/*/part-*")
        }

    # Synthetic names that exercise file system edge cases.
    file_names = [
        "a b+c",
        "../up",
        "50%*",
        "x=y:z",
        "é" * 40,
        "再検査",
        "~",
        "",
        "no content",
    ]
    files_df = create_df(
        spark,
        [(name, None if name == "no content" else f"é {name}") for name in file_names],
        FILE_CONTENTS,
    )
    text_files.write_file_contents(files_df.union(files_df), f"{tmp_path}/direct")
    text_files._write_partitioned_text(
        text_files._with_partition_folder(files_df).select("file", "content"),
        f"{tmp_path}/spark",
    )
    assert read_part_files("direct") == read_part_files("spark") and len(
        list(tmp_path.glob("direct/*/*"))
    ) == len(file_names)
    with pytest.raises(FileExistsError):
        text_files.write_file_contents(files_df, f"{tmp_path}/direct")


def test_restore_shuffles_each_row_once_and_limits_file_count(spark, tmp_path):
    table = sample_table(spark, f"{tmp_path}/table")
    samples_df = generate_samples(spark, 6000, seconds=600)
    table.append(samples_df)
    maintenance.archive_and_expire(table, f"{tmp_path}/dumps", utc_timestamp_at(360))
    paths = [f"{tmp_path}/{name}" for name in ("dumps", "table", "history", "bad")]
    with measured(spark) as metrics, settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        loading.restore_archives(spark, *paths, chunk=table.chunk)
    history_df = loading.read_history(spark, f"{tmp_path}/history")
    assert 9000 <= metrics.shuffled < 9100 and len(history_df.inputFiles()) <= 12
    assert collect_sorted_rows(history_df) == [
        (*row, "archive" if row[0] < 3000 else "live", 1)
        for row in collect_sorted_rows(samples_df)
    ]
