"""Tests for streaming window finalization with lagging shards, late data, idle sources and repeated restarts."""

import logging
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import unix_micros

from tests.streaming import (
    make_message_batches,
    fail_after,
    make_heart_rate_batches,
    replay,
)
from tests.support import (
    assert_tables_equal,
    utc_timestamp_at,
    naive_timestamp_at,
    generate_ecg,
    create_df,
    make_message,
    collect_sorted_rows,
    sql,
)
from wardwave.functions.times import with_ntz_timestamps
from wardwave.jobs import monitor
from wardwave.operators import segments
from wardwave.operators.messages import valid_samples
from wardwave.plans import streams
from wardwave.schemas import STORED_HEART_RATES
from wardwave.sources.chunked import ChunkedTable, heart_rate_table
from wardwave.sources.dataset import load, read_sampling_rates, table_path
from wardwave.sources.topic import FolderTopic, heart_rate_feed
from wardwave.streaming import heart_rate, readings, traffic
from wardwave.streaming import replay as replaying
from wardwave.streaming.clock import HEART_RATE_INPUT, late_rows_table
from wardwave.streaming.runner import run_to_completion


def make_shard_messages(name, shard, *seconds):
    return [(t, make_message(name, t), shard) for t in seconds]


@pytest.fixture
def folders(tmp_path):
    return [f"{tmp_path}/{name}" for name in ("source", "target", "checkpoint")]


def test_window_waits_for_slowest_shard_and_quarantines_late_rows(
    spark, awkward_dir, folders, caplog
):
    topic, target, checkpoint = folders
    metadata_path = table_path(awkward_dir, "metadata_files")
    start_query = partial(
        heart_rate.heart_rate_stream,
        spark,
        topic,
        metadata_path,
        target,
        checkpoint,
        None,
    )
    steps = [
        (
            make_shard_messages("fast", 0, 0, 1, 2, 3, 75)
            + make_shard_messages("slow", 1, 52, 53, 54, 55),
            [],
        ),
        (
            make_shard_messages("fast", 0, 76)
            + make_shard_messages("slow", 1, 56, 57, 58, 59, 73),
            [("fast", 4), ("slow", 8)],
        ),
        (
            make_shard_messages("fast", 0, 77, 78, 200)
            + make_shard_messages("unheard", 2, 10, 11, 12, 13),
            [("fast", 4)] * 2 + [("slow", 8)],
        ),
    ]
    with caplog.at_level(logging.WARNING):
        for batch_df, (_, expected) in zip(
            make_message_batches(spark, *(messages for messages, _ in steps)), steps
        ):
            FolderTopic(topic).deliver(batch_df)
            run_to_completion(start_query)
            assert (
                collect_sorted_rows(
                    heart_rate_table(spark, target).read(), "signame", "n_samples"
                )
                == expected
            )
    assert collect_sorted_rows(late_rows_table(spark, checkpoint).read(), "value") == [
        (make_message("unheard", t),) for t in (10, 11, 12, 13)
    ]
    assert "4 rows came after their window had closed" in caplog.text


@pytest.mark.parametrize("step", ["append", "append_new", "remove"])
def test_streaming_rates_match_batch_after_failure(
    spark, awkward_dir, folders, tmp_path, monkeypatch, step
):
    topic, target, checkpoint = folders
    metadata_path = table_path(awkward_dir, "metadata_files")
    start_query = partial(
        heart_rate.heart_rate_stream,
        spark,
        topic,
        metadata_path,
        target,
        checkpoint,
        None,
    )
    signal = zip(
        np.arange(5000, 7000) / 100, generate_ecg(np.arange(0.5, 20, 0.7), 20, 100)
    )
    [messages_df] = make_message_batches(
        spark, [(t, make_message("long", t, mv, mv / 2, 0)) for t, mv in signal]
    )
    FolderTopic(topic).deliver(messages_df, last=True)
    fail_after(monkeypatch, ChunkedTable, step, start_query)
    run_to_completion(start_query)
    expected_df = segments.heart_rate(
        valid_samples(messages_df), read_sampling_rates(spark, metadata_path)
    )
    assert collect_sorted_rows(
        heart_rate_table(spark, target).read()
    ) == collect_sorted_rows(expected_df)
    assert not list(tmp_path.glob("checkpoint/samples/*/*.parquet"))


def test_sessions_and_health_windows_are_complete_for_lagging_shard(spark, tmp_path):
    batches = [
        make_shard_messages("p", 0, 0, 70, 90) + make_shard_messages("q", 1, 68, 69),
        make_shard_messages("q", 1, 69.5, 71) + make_shard_messages("p", 0, 91),
    ]
    for job in (traffic.signal_sessions_stream, traffic.topic_health_stream):
        topic, target, checkpoint = (
            f"{tmp_path}/{job.__name__}/{name}" for name in "abc"
        )
        replay(
            partial(job, spark, topic, target, checkpoint, None),
            (FolderTopic(topic), make_message_batches(spark, *batches)),
        )
    sessions_df = (
        traffic.signal_session_table(spark, f"{tmp_path}/signal_sessions_stream/b")
        .read()
        .filter("signame = 'q'")
    )
    assert collect_sorted_rows(
        sessions_df, "session_start", "session_end", "n_messages"
    ) == [(naive_timestamp_at(68), naive_timestamp_at(71), 4)]
    health_df = (
        traffic.topic_health_table(spark, f"{tmp_path}/topic_health_stream/b")
        .read()
        .filter("shard = 1")
    )
    assert collect_sorted_rows(health_df, "window_start", "n_messages") == [
        (naive_timestamp_at(60), 3),
        (naive_timestamp_at(70), 1),
    ]


def test_trends_quarantine_only_readings_beyond_allowed_lateness(spark, folders):
    source, target, checkpoint = folders
    batches = make_heart_rate_batches(
        spark, [(0, 60), (200, 60)], [(150, 90), (10, 200)]
    )
    replay(
        partial(readings.hr_sliding_stream, spark, *folders, None),
        (heart_rate_feed(source), batches),
    )
    assert collect_sorted_rows(
        readings.hr_trend_table(spark, target).read(
            utc_timestamp_at(0), utc_timestamp_at(1)
        ),
        "n_readings",
        "max_hr",
    ) == [(3, 90)]
    assert collect_sorted_rows(
        late_rows_table(spark, checkpoint, HEART_RATE_INPUT).read(), "time", "hr1"
    ) == [(naive_timestamp_at(10), 200)]


def test_idle_heart_rate_feed_does_not_block_traces(spark, folders, tmp_path):
    (topic, target, checkpoint), rates_path = folders, f"{tmp_path}/rates"
    FolderTopic(topic).deliver(
        make_message_batches(spark, make_shard_messages("p", 0, *range(0, 604, 2)))[0]
    )
    heart_rate_feed(rates_path).deliver(make_heart_rate_batches(spark, [(9, 70)])[0])
    run_to_completion(
        partial(
            readings.live_trace_hr_stream,
            spark,
            topic,
            rates_path,
            target,
            checkpoint,
            None,
        )
    )
    expected = [
        (naive_timestamp_at(t), 70 if 9 <= t <= 189 else None) for t in range(0, 600, 2)
    ]
    assert (
        collect_sorted_rows(
            readings.read_live_traces(spark, target), "batch_start", "avg_hr"
        )
        == expected
    )


def test_six_batch_replay_scans_input_twice_and_matches_reference_sql(
    spark, small_dir, folders
):
    topic, target, _ = folders
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    messages_df = load(spark, small_dir, "ecg_messages")
    batched_df = replaying.with_pieces(
        messages_df.mapInArrow(count_rows, messages_df.schema),
        unix_micros("arrived_at"),
        6,
    )
    replaying.replay(
        partial(traffic.signal_sessions_stream, spark, *folders, None),
        6,
        (FolderTopic(topic), batched_df),
    )
    assert rows_read.value == 2 * messages_df.count()
    expected = sql(small_dir, streams.SIGNAL_SESSIONS_STREAM_SQL)
    assert_tables_equal(
        with_ntz_timestamps(
            traffic.signal_session_table(spark, target).read()
        ).toArrow(),
        expected,
    )


def test_latest_rates_refresh_reads_files_incrementally(spark, tmp_path, monkeypatch):
    rates_path = f"{tmp_path}/rates"
    state_path = f"{tmp_path}/memory"
    file_counts = []
    table = heart_rate_table(spark, rates_path)
    original_write = monitor.write_parquet

    def write_spy(df, path):
        file_counts.append(sum("/rates/" in name for name in df.inputFiles()))
        original_write(df, path)

    def append_and_refresh(*new_readings):
        table.append(
            create_df(
                spark,
                [
                    (1, 1, name, utc_timestamp_at(t), hr, hr, hr, 9)
                    for name, t, hr in new_readings
                ],
                STORED_HEART_RATES,
            )
        )
        return collect_sorted_rows(
            monitor.read_latest_rates(spark, rates_path, state_path), "signame", "hr1"
        )

    monkeypatch.setattr(monitor, "write_parquet", write_spy)
    assert append_and_refresh(*(("p", -86400 * day, 50 + day) for day in range(9))) == [
        ("p", 50)
    ]
    for minute in (1, 2, 3):
        assert append_and_refresh(("p", 60 * minute, 70 + minute)) == [
            ("p", 70 + minute)
        ]
    assert append_and_refresh(("late", -3 * 86400, 99)) == [("late", 99), ("p", 73)]
    assert not [
        name
        for name in monitor.read_latest_rates(
            spark, rates_path, state_path
        ).inputFiles()
        if "/rates/" in name
    ]
    assert file_counts == [9, 1, 1, 1, 2]
