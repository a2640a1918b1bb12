"""Tests for chunked tables, versioning and maintenance, including recovery from partial failures."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    utc_timestamp_at,
    naive_timestamp_at,
    create_df,
    collect_sorted_rows,
)
from wardwave import cli
from wardwave.functions.times import HOUR, SECOND
from wardwave.jobs import loading, maintenance
from wardwave.jobs.rollup import HourlyRollup
from wardwave.schemas import HEART_RATES, SAMPLES
from wardwave.sources import chunked, stored
from wardwave.sources.chunked import VerificationError, sample_table
from wardwave.sources.dataset import load
from wardwave.sources.dumps import read_dump
from wardwave.sources.versions import Versions

CHUNK_0 = int(utc_timestamp_at(0).timestamp())


class SimulatedFailure(Exception):
    pass


def stop(*_, **__):
    raise SimulatedFailure


def samples(spark, *seconds, name="p", mv=0.5):
    return create_df(
        spark,
        [(int(t * 1000), 1, name, utc_timestamp_at(t), mv, mv, mv) for t in seconds],
        SAMPLES,
    )


def read_verified_times(table):
    """Return row times as offsets in seconds, asserting that the table reader matches Spark's Parquet reader."""
    rows = collect_sorted_rows(table.read(), "time")
    assert rows == collect_sorted_rows(
        table.spark.read.parquet(table.folder.path), "time"
    )
    return [(time - naive_timestamp_at(0)).total_seconds() for (time,) in rows]


def count_files_per_chunk(table):
    return [len(table.files(chunk)) for chunk in table.chunks()]


@pytest.fixture
def table(spark, tmp_path):
    populated_table = sample_table(spark, f"{tmp_path}/table")
    populated_table.append(samples(spark, 0, 59.999, 60, 119, 150))
    return populated_table


def test_range_read_prunes_partitions(table):
    df = table.read(utc_timestamp_at(60), utc_timestamp_at(120))
    assert collect_sorted_rows(df, "time") == [
        (naive_timestamp_at(60),),
        (naive_timestamp_at(119),),
    ]
    assert all(f"chunk_start={CHUNK_0 + 60}/" in name for name in df.inputFiles())
    assert len(table.read_newest(10 * SECOND).inputFiles()) == 2


def test_table_is_readable_as_partitioned_parquet(spark, tmp_path):
    table = sample_table(spark, str(tmp_path))
    for batch in ((0, 1), (20, 31), (40, 61), (31, 62)):
        table.append_new(samples(spark, *batch))
    assert read_verified_times(table) == [0, 1, 20, 31, 40, 61, 62]
    parquet_df = spark.read.parquet(str(tmp_path))
    assert parquet_df.columns == [*table.read().columns, "chunk_start"]
    assert collect_sorted_rows(
        parquet_df.filter(col("chunk_start") == CHUNK_0 + 60), "id"
    ) == [(61_000,), (62_000,)]


def test_reopened_table_preserves_chunk_interval(spark, tmp_path):
    sample_table(spark, str(tmp_path), chunk=HOUR).append(samples(spark, 0, 1800, 3600))
    reopened = sample_table(spark, str(tmp_path))
    assert reopened.chunk == HOUR and reopened.chunks() == [CHUNK_0, CHUNK_0 + 3600]
    assert reopened.read(utc_timestamp_at(1700), utc_timestamp_at(1900)).count() == 1


def test_append_new_deduplicates_and_preserves_existing_rows(spark, table):
    for _ in range(2):
        table.append_new(
            samples(spark, 0, 1, 1, mv=2.0).union(samples(spark, 0, name="P", mv=3.0))
        )
    actual = collect_sorted_rows(
        table.read(end=utc_timestamp_at(2)), "signame", "time", "ecg1"
    )
    assert actual == [
        ("P", naive_timestamp_at(0), 3),
        ("p", naive_timestamp_at(0), 0.5),
        ("p", naive_timestamp_at(1), 2),
    ]


def test_time_only_key_deduplicates_across_patients(spark, table, tmp_path):
    sample_table(spark, f"{tmp_path}/table", keys=["time"]).append_new(
        samples(spark, 0, 1, name="other")
    )
    assert collect_sorted_rows(
        table.read(end=utc_timestamp_at(2)), "time", "signame"
    ) == [(naive_timestamp_at(0), "p"), (naive_timestamp_at(1), "other")]


def test_expired_files_from_another_process_are_reported_but_not_deleted(
    spark, table, tmp_path, restart
):
    files = set(tmp_path.rglob("*.parquet"))
    unowned_files = [
        str(path) for path in files if path.parent.name == f"chunk_start={CHUNK_0}"
    ]
    restart()
    table.append(samples(spark, -1, 1))
    assert (
        maintenance.archive_and_expire(table, f"{tmp_path}/dumps").left_to_delete
        == unowned_files
    )
    assert maintenance.expire_chunks(table, utc_timestamp_at(150)) == unowned_files
    assert (
        read_verified_times(table) == [0, 59.999, 60, 119, 150]
        and set(tmp_path.glob("table/*/*.parquet")) == files
    )
    log = collect_sorted_rows(
        maintenance.maintenance_log(spark, f"{tmp_path}/dumps"),
        "chunk_start",
        "expired",
    )
    assert log[:2] == [(naive_timestamp_at(-60), True), (naive_timestamp_at(0), False)]


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.filter("id > 0"), lambda df: df.withColumn("ecg2", lit(7.0))],
)
def test_corrupt_dump_prevents_expiry_and_retry_succeeds(
    spark, table, tmp_path, monkeypatch, damage
):
    original_write = maintenance.write_dump
    with monkeypatch.context() as patch, pytest.raises(VerificationError):
        patch.setattr(
            maintenance, "write_dump", lambda df, path: original_write(damage(df), path)
        )
        maintenance.archive_and_expire(table, f"{tmp_path}/dumps")
    assert len(read_verified_times(table)) == 5 and not list(
        tmp_path.glob("dumps/signal*")
    )
    dump = maintenance.archive_and_expire(table, f"{tmp_path}/dumps")
    assert (
        read_verified_times(table) == [60, 119, 150]
        and read_dump(spark, dump.path).count() == 5
    )


def test_rows_appended_after_dump_are_not_expired(spark, table, tmp_path, monkeypatch):
    original_write = maintenance.write_dump
    monkeypatch.setattr(
        maintenance,
        "write_dump",
        lambda *args: (original_write(*args), table.append(samples(spark, 30))),
    )
    maintenance.archive_and_expire(table, f"{tmp_path}/dumps")
    assert read_verified_times(table) == [30, 60, 119, 150]


def test_archive_retry_reuses_completed_dump(spark, table, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(table, "remove", stop)
        maintenance.archive_and_expire(
            table, f"{tmp_path}/dumps", utc_timestamp_at(180)
        )
    for _ in range(2):
        maintenance.archive_and_expire(
            table, f"{tmp_path}/dumps", utc_timestamp_at(180)
        )
    assert read_verified_times(table) == [150]
    assert [path.name for path in tmp_path.glob("dumps/signal*")] == [
        "signal_samples_dump_20241103T060300"
    ]
    log = collect_sorted_rows(
        maintenance.maintenance_log(spark, f"{tmp_path}/dumps"),
        "chunk_start",
        "n_dumped",
        "expired",
    )
    assert log == [
        (naive_timestamp_at(0), 2, True),
        (naive_timestamp_at(60), 2, True),
        (naive_timestamp_at(120), 1, False),
    ]


def test_dump_csv_format(spark, tmp_path):
    table = sample_table(spark, f"{tmp_path}/table")
    rows = [
        (2, 1, 'say "hi"', utc_timestamp_at(0), 0.1, float("nan"), -0.0),
        (1, 1, "é ", utc_timestamp_at(0), 1, 2, 3),
        (0, 1, "a", utc_timestamp_at(1e-6), 1, 2, 3),
    ]
    table.append(create_df(spark, rows, SAMPLES))
    dump = maintenance.archive_snapshot(spark, f"{tmp_path}/table", str(tmp_path))
    parts = [
        part.read_text().splitlines() for part in sorted(Path(dump.path).glob("*.csv"))
    ]
    assert {part[0] for part in parts} == {"id,batchnum,signame,time,ecg1,ecg2,ecg3"}
    assert [line for part in parts for line in part[1:]] == [
        "1,1,é ,2024-11-03 06:00:00.000000,1.0,2.0,3.0",
        '2,1,"say ""hi""",2024-11-03 06:00:00.000000,0.1,,-0.0',
        "0,1,a,2024-11-03 06:00:00.000001,1.0,2.0,3.0",
    ]
    assert dump.column_counts == {
        "id": 3,
        "batchnum": 3,
        "signame": 3,
        "time": 3,
        "ecg1": 3,
        "ecg2": 2,
        "ecg3": 3,
    }


def test_archive_round_trips_names_with_special_characters(spark, tmp_path):
    # Synthetic names that cover CSV quoting and escaping edge cases.
    names = [
        "two\nlines",
        "car\rriage",
        "both\r\n",
        '"',
        "\\",
        '\\"',
        "\t",
        " ",
        "#",
        "null",
        "nul\0",
    ]
    table = sample_table(spark, f"{tmp_path}/table")
    table.append(
        create_df(
            spark,
            [
                (i, 1, name, utc_timestamp_at(0), 1, 2, 3)
                for i, name in enumerate(names)
            ],
            SAMPLES,
        )
    )
    dump = maintenance.archive_snapshot(spark, f"{tmp_path}/table", str(tmp_path))
    assert collect_sorted_rows(read_dump(spark, dump.path)) == collect_sorted_rows(
        table.read()
    )


def test_every_expired_row_can_be_restored(spark, table, tmp_path):
    table.append(samples(spark, 5, name="two\nlines"))
    original_rows = collect_sorted_rows(table.read())
    maintenance.archive_and_expire(table, f"{tmp_path}/dumps")
    # Add a synthetic older dump with one truncated line.
    (tmp_path / "dumps" / "older").mkdir()
    (tmp_path / "dumps" / "older" / "0.csv").write_text(
        'header\n7,1,"cut\n-1,1,q,2024-11-03 05:00:00,1,2,3\n'
    )
    for _ in range(2):
        loading.restore_archives(
            spark,
            *(f"{tmp_path}/{name}" for name in ("dumps", "table", "history", "bad")),
        )
    assert collect_sorted_rows(loading.read_history(spark, f"{tmp_path}/history")) == [
        (-1, 1, "q", naive_timestamp_at(-3600), 1, 2, 3, "archive", 1),
        *(
            (*row, "archive" if row[3] < naive_timestamp_at(60) else "live", 1)
            for row in original_rows
        ),
    ]
    rejected_df = Versions(spark, f"{tmp_path}/bad").read(loading.REJECTED_LINES_SCHEMA)
    assert collect_sorted_rows(rejected_df) == [
        ("older/0.csv", 1, '7,1,"cut', "field_count")
    ]


@pytest.mark.parametrize("n_removed", [0, 1, 4])
@pytest.mark.parametrize("same_process", [True, False])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, table, monkeypatch, restart, n_removed, same_process
):
    table.append(samples(spark, 1, 61, 151))
    expected_times = read_verified_times(table)
    original_remove = table.remove
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            table, "remove", lambda files: (original_remove(files[:n_removed]), stop())
        )
        maintenance.compact_chunks(table)
    assert len(read_verified_times(table)) == len(set(read_verified_times(table)))
    if not same_process:
        restart()
    for _ in range(2):
        assert maintenance.compact_chunks(table) == [CHUNK_0, CHUNK_0 + 60]
    assert read_verified_times(table) == expected_times
    assert count_files_per_chunk(table) == [1, 1, 2] or not same_process


def test_compaction_aborts_when_rewrite_loses_rows(spark, table, tmp_path, monkeypatch):
    table.append(samples(spark, 1))
    files = set(tmp_path.rglob("*.parquet"))
    original_write = chunked.write_parquet
    monkeypatch.setattr(
        chunked,
        "write_parquet",
        lambda df, *args: original_write(df.filter("id > 0"), *args),
    )
    with pytest.raises(VerificationError):
        maintenance.compact_chunks(table)
    assert set(tmp_path.rglob("*.parquet")) == files


def test_compact_into_copies_table_written_by_another_process(
    spark, table, tmp_path, restart
):
    table.append(samples(spark, *range(1, 40)), files_by=col("id") % 7)
    restart()
    cli.main(
        [
            "compact_into",
            "--table",
            f"{tmp_path}/table",
            "--target",
            f"{tmp_path}/copy",
            "--rows-per-file",
            "25",
        ]
    )
    compacted_table = sample_table(spark, f"{tmp_path}/copy")
    assert read_verified_times(compacted_table) == read_verified_times(table)
    assert (count_files_per_chunk(table), count_files_per_chunk(compacted_table)) == (
        [8, 1, 1],
        [2, 1, 1],
    )


def test_rollup_includes_late_rows_and_is_idempotent(spark, tmp_path):
    rollup = HourlyRollup(spark, str(tmp_path))
    initial_df = create_df(
        spark,
        [
            (1, 1, "p", utc_timestamp_at(60), 60, 60, 60),
            (2, 1, "p", utc_timestamp_at(120), -1, -1, -1),
            (3, 1, "p", utc_timestamp_at(3600), 90, 90, 90),
        ],
        HEART_RATES,
    )
    late_df = create_df(
        spark,
        [
            (4, 1, "p", utc_timestamp_at(0), 80, -1, 80),
            (5, 1, "p", utc_timestamp_at(60), 200, 200, 200),
            (6, 1, "p", utc_timestamp_at(120), 99, 99, 99),
        ],
        HEART_RATES,
    )
    for batch_df in (initial_df, late_df, initial_df):
        rollup.add(batch_df)
    assert collect_sorted_rows(rollup.read()) == [
        ("p", naive_timestamp_at(0), 2, 60, 70, 80, 60),
        ("p", naive_timestamp_at(3600), 1, 90, 90, 90, 90),
    ]


def test_read_ignores_uncommitted_version(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    versions.write(spark.range(1))
    with pytest.raises(SimulatedFailure), versions.publishing() as path:
        spark.range(2).write.parquet(path)
        stop()
    assert versions.read("id bigint").count() == 1


def test_only_versions_from_current_run_are_pruned(spark, tmp_path, restart):
    for n_versions in (1, 3):
        restart()
        for _ in range(n_versions):
            with Versions(spark, str(tmp_path), keep=1).publishing():
                pass
    assert sorted(int(path.name) for path in tmp_path.glob("0*")) == [1, 4]


@pytest.mark.parametrize(
    "change",
    [lambda df: df.drop("ecg2"), lambda df: df.withColumn("time", lit("noon"))],
)
def test_read_table_rejects_missing_column_or_type_mismatch(spark, tmp_path, change):
    stored.write_table(change(samples(spark, 0)), f"{tmp_path}/table")
    with pytest.raises(stored.SchemaError):
        stored.read_table(spark, f"{tmp_path}/table", SAMPLES)


def test_reading_samples_with_heart_rate_schema_fails(spark, table, tmp_path):
    assert stored.read_table(spark, f"{tmp_path}/table", SAMPLES).count() == 5
    with pytest.raises(stored.SchemaError):
        stored.read_table(spark, f"{tmp_path}/table", HEART_RATES)
