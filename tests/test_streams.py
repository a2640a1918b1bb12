"""Tests that streaming job output is independent of batch boundaries, replays and restarts."""

import logging
from collections import Counter
from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from tests.streaming import (
    make_message_batches,
    fail_after,
    make_heart_rate_batches,
    replay,
)
from tests.support import (
    assert_rates_agree,
    assert_tables_equal,
    naive_timestamp_at,
    connect_duckdb,
    generate_ecg,
    create_df,
    make_message,
    collect_sorted_rows,
    sql,
)
from wardwave.jobs import maintenance
from wardwave.jobs.loading import write_heart_rates
from wardwave.jobs.monitor import current_snapshot, read_snapshot
from wardwave.operators.messages import valid_samples
from wardwave.operators.metadata import attach_sampling_rate
from wardwave.plans import recordings, streams, terms
from wardwave.schemas import HEART_RATES, SAMPLES
from wardwave.session import settings
from wardwave.sources.chunked import (
    ChunkedTable,
    heart_rate_table,
    quarantine_table,
    sample_table,
)
from wardwave.sources.dataset import table_path
from wardwave.sources.stored import read_table
from wardwave.sources.topic import FolderTopic, heart_rate_feed
from wardwave.sources.versions import Versions
from wardwave.streaming import heart_rate, ingest, readings, traffic
from wardwave.streaming.runner import run_to_completion, write_parquet_stream

MINUTE = timedelta(minutes=1)


def assert_batch_numbers_monotonic(data_dir, stored_samples, above):
    connection = connect_duckdb(data_dir)
    connection.register("stored", stored_samples)
    statement = f"""
    WITH {terms.MESSAGES_CTE}
    SELECT batchnum FROM stored JOIN first_valid USING (signame, time) ORDER BY arrived_at, msg_id
    """
    batch_numbers = [
        batchnum for (batchnum,) in connection.execute(statement).fetchall()
    ]
    assert (
        batch_numbers == sorted(batch_numbers)
        and above < batch_numbers[0] < batch_numbers[-1]
    )


def test_ingestion_keeps_first_valid_message_per_key(spark, awkward_dir):
    stored_samples = streams.ingest_stream(spark, awkward_dir).toArrow()
    expected = sql(
        awkward_dir,
        f"WITH {terms.MESSAGES_CTE} SELECT signame, time, ecg1, ecg2, ecg3 FROM first_valid",
    )
    assert_tables_equal(stored_samples.drop_columns("batchnum"), expected)
    assert_batch_numbers_monotonic(awkward_dir, stored_samples, above=0)
    assert min(stored_samples["batchnum"].to_pylist()) == 1


def test_resumed_ingestion_adds_only_new_keys_with_new_batch_numbers(
    spark, awkward_dir
):
    stored_samples = streams.resume_ingest_stream(spark, awkward_dir).toArrow()
    statement = f"""
    WITH {terms.MESSAGES_CTE} SELECT signame, time, ecg1, ecg2, ecg3, false AS is_new FROM signal_samples
    UNION ALL
    SELECT signame, time, ecg1, ecg2, ecg3, true FROM first_valid ANTI JOIN signal_samples USING (signame, time)
    """
    assert_tables_equal(
        stored_samples.drop_columns("batchnum"), sql(awkward_dir, statement)
    )
    assert_batch_numbers_monotonic(
        awkward_dir, stored_samples.filter(stored_samples["is_new"]), above=3
    )


def test_replayed_batch_is_stored_and_quarantined_exactly_once(
    spark, tmp_path, monkeypatch
):
    topic, target, quarantine, checkpoint = (f"{tmp_path}/{name}" for name in "abcd")
    first_batch, second_batch = make_message_batches(
        spark,
        [(0, make_message("p", 0)), (0, "junk"), (0, "junk")],
        [(1, make_message("p", 0, 9, 9, 9)), (1, make_message("p", 1))],
    )

    def start_query():
        return ingest.ingest_stream(spark, topic, target, quarantine, checkpoint, None)

    FolderTopic(topic).deliver(first_batch)
    fail_after(monkeypatch, ingest, "store_messages", start_query)
    replay(start_query, (FolderTopic(topic), [second_batch]))
    assert collect_sorted_rows(
        sample_table(spark, target).read(), "time", "ecg1", "batchnum"
    ) == [(naive_timestamp_at(0), 0.5, 1), (naive_timestamp_at(1), 0.5, 2)]
    assert collect_sorted_rows(
        quarantine_table(spark, quarantine).read(), "msg_id", "value", "reject_reason"
    ) == [(1, "junk", "field_count"), (2, "junk", "field_count")]


@pytest.mark.usefixtures("database")
def test_ingest_and_heart_rate_streams_write_to_database(spark, awkward_dir, tmp_path):
    topic = f"{tmp_path}/topic"
    metadata_path = table_path(awkward_dir, "metadata_files")
    messages = [
        (t, make_message("long", t, mv, mv, 0))
        for t, mv in zip(
            np.arange(1200) / 100, generate_ecg(np.arange(0.5, 12), 12, 100)
        )
    ]
    FolderTopic(topic).deliver(
        make_message_batches(spark, messages + messages[:5])[0], last=True
    )
    for checkpoint_root in (f"{tmp_path}/first", f"{tmp_path}/again"):
        run_to_completion(
            partial(
                ingest.ingest_stream,
                spark,
                topic,
                "db:samples",
                f"{tmp_path}/bad",
                f"{checkpoint_root}/a",
                None,
            ),
            partial(
                heart_rate.heart_rate_stream,
                spark,
                topic,
                metadata_path,
                "db:rates",
                f"{checkpoint_root}/b",
                None,
            ),
        )
    assert read_table(spark, "db:samples", SAMPLES).count() == 1200
    assert collect_sorted_rows(
        read_table(spark, "db:rates", HEART_RATES), "time", "hr1", "hr3"
    ) == [(naive_timestamp_at(60), 60, -1)]
    assert collect_sorted_rows(
        current_snapshot(spark, "db:samples", "db:rates").groupBy("avg_hr").count()
    ) == [(40, 1000)]


def test_latest_hr_stream_tracks_source_and_is_readable_as_heart_rate_table(
    spark, tmp_path
):
    rates_path, latest_rates_path, checkpoint = (f"{tmp_path}/{name}" for name in "abc")
    for batch in make_heart_rate_batches(
        spark, [(60, 70)], [(0, 50), (120, 80)], [(90, 90)]
    ):
        write_heart_rates(batch, heart_rate_table(spark, rates_path))
        run_to_completion(
            partial(
                readings.latest_hr_stream,
                spark,
                rates_path,
                latest_rates_path,
                checkpoint,
                None,
            )
        )
    assert collect_sorted_rows(
        read_table(spark, latest_rates_path, HEART_RATES), "time", "hr1"
    ) == [(naive_timestamp_at(120), 80)]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_sampling_rates_can_be_attached_to_a_stream(spark, tmp_path, threshold):
    topic = FolderTopic(f"{tmp_path}/a")
    target = f"{tmp_path}/b"
    checkpoint = f"{tmp_path}/c"
    sampling_rates_df = create_df(spark, [("p", 125)], "signame string, fs double")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        enriched_df = attach_sampling_rate(
            valid_samples(topic.stream(spark)), sampling_rates_df
        )
        batches = make_message_batches(
            spark, [(0, make_message("p", 0)), (0, make_message("q", 0))]
        )
        replay(
            lambda: write_parquet_stream(enriched_df, target, "time", checkpoint, None),
            (topic, batches),
        )
    assert collect_sorted_rows(spark.read.parquet(target), "signame", "fs") == [
        ("p", 125),
        ("q", 360),
    ]


def test_running_monitor_picks_up_new_samples_and_rates(spark, tmp_path):
    topic, target, quarantine, rates_path, snapshots_path, checkpoint = (
        f"{tmp_path}/{name}" for name in "abcdef"
    )
    first_batch, second_batch = make_message_batches(
        spark,
        [(0, make_message("p", 55))],
        [(1, make_message("p", 64)), (1, make_message("q", 1))],
    )
    query = ingest.monitor_stream(
        spark,
        topic,
        target,
        quarantine,
        rates_path,
        snapshots_path,
        checkpoint,
        timedelta(seconds=0.1),
    )
    try:
        FolderTopic(topic).deliver(first_batch)
        query.processAllAvailable()
        assert collect_sorted_rows(
            read_snapshot(spark, snapshots_path), "signame", "pos", "avg_hr"
        ) == [("p", 1, None)]
        ChunkedTable(spark, rates_path, HEART_RATES).append(
            make_heart_rate_batches(spark, [(0, 70)])[0]
        )
        FolderTopic(topic).deliver(second_batch)
        query.processAllAvailable()
        assert collect_sorted_rows(
            read_snapshot(spark, snapshots_path), "signame", "pos", "avg_hr"
        ) == [("p", 1, 70), ("p", 2, 70)]
    finally:
        query.stop()


def reference_maintenance_log(stored_keys, arrivals):
    """Compute the expected maintenance log from ``stored_keys`` and ``(arrival time, key or None)`` messages."""
    live_keys, log, pending = (
        set(stored_keys),
        [],
        sorted(arrivals, key=lambda arrival: arrival[0]),
    )
    run_time = (
        naive_timestamp_at(0)
        + ((pending[0][0] - naive_timestamp_at(0)) // (5 * MINUTE) + 1) * 5 * MINUTE
    )
    while pending:
        live_keys |= {
            key for arrived_at, key in pending if arrived_at < run_time and key
        }
        pending = [
            (arrived_at, key) for arrived_at, key in pending if arrived_at >= run_time
        ]
        chunk_start_by_key = {
            key: key[1].replace(second=0, microsecond=0) for key in live_keys
        }
        log += [
            (run_time, start, n_rows, start + 2 * MINUTE <= run_time)
            for start, n_rows in Counter(chunk_start_by_key.values()).items()
        ]
        live_keys = {
            key for key in live_keys if chunk_start_by_key[key] + 2 * MINUTE > run_time
        }
        run_time += 5 * MINUTE
    return sorted(log)


def test_maintenance_processes_exactly_the_rows_that_arrived_before_each_run(
    spark, awkward_dir
):
    connection = connect_duckdb(awkward_dir)
    stored_keys = connection.execute(
        "SELECT signame, time FROM signal_samples"
    ).fetchall()
    validation_results = connection.execute(
        f"WITH {terms.MESSAGES_CTE} SELECT arrived_at, reject_reason, signame, time FROM judged"
    ).fetchall()
    expected = reference_maintenance_log(
        stored_keys,
        [
            (arrived_at, None if reject_reason else tuple(key))
            for arrived_at, reject_reason, *key in validation_results
        ],
    )
    assert (
        collect_sorted_rows(streams.ingest_with_maintenance(spark, awkward_dir))
        == expected
    )


@pytest.mark.parametrize("step, call", [("store_messages", 2)])
def test_maintenance_resumes_without_repeating_a_run(
    spark, tmp_path, monkeypatch, step, call
):
    topic, target, quarantine, archive, checkpoint = (
        f"{tmp_path}/{name}" for name in "abcde"
    )
    message_times = [(10, 5), (20, 15), (299, 290), (300, 5), (910, 905)]

    def start_query():
        return ingest.ingest_with_maintenance(
            spark, topic, target, quarantine, archive, checkpoint, None
        )

    FolderTopic(topic).deliver(
        make_message_batches(
            spark,
            [(arrived_at, make_message("p", t)) for arrived_at, t in message_times],
        )[0]
    )
    fail_after(monkeypatch, ingest, step, start_query, call)
    replay(start_query, (FolderTopic(topic), make_message_batches(spark, [])))
    expected = reference_maintenance_log(
        [],
        [
            (naive_timestamp_at(arrived_at), ("p", naive_timestamp_at(t)))
            for arrived_at, t in message_times
        ],
    )
    assert collect_sorted_rows(maintenance.maintenance_log(spark, archive)) == expected
    assert len(list(tmp_path.glob("d/signal*"))) == 3


_SIGNAL_COLUMNS_SQL = "coalesce(fs, 360), list(ecg1 ORDER BY time), list(ecg2 ORDER BY time), list(ecg3 ORDER BY time)"
SIGNALS_BY_EVENT_TIME_SQL = f"""
WITH {terms.MESSAGES_CTE}, {terms.SAMPLING_RATES_CTE}
SELECT signame, date_trunc('minute', time) + INTERVAL 1 MINUTE AS ends, epoch_us(time) // 60000000, {_SIGNAL_COLUMNS_SQL}
FROM first_valid LEFT JOIN rates USING (signame) WHERE arrived_at <= ends + INTERVAL 10 SECOND
GROUP BY ALL HAVING count(*) >= 4
"""
SIGNALS_BY_ARRIVAL_TIME_SQL = f"""
WITH {terms.MESSAGES_CTE}, {terms.SAMPLING_RATES_CTE}, kept AS (
    SELECT *, date_trunc('minute', arrived_at) AS batch, (SELECT min(arrived_at) FROM ecg_messages) AS earliest
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY batch, signame, time ORDER BY arrived_at, msg_id) = 1
)
SELECT signame, batch + INTERVAL 1 MINUTE, date_diff('minute', earliest, batch) + 1, {_SIGNAL_COLUMNS_SQL}
FROM kept LEFT JOIN rates USING (signame) GROUP BY ALL HAVING count(*) >= 4
"""


@pytest.mark.parametrize("folder", ["awkward_dir", "ward_dir"])
@pytest.mark.parametrize(
    "job, statement",
    [
        (streams.heart_rate_stream, SIGNALS_BY_EVENT_TIME_SQL),
        (streams.heart_rate_arrival_stream, SIGNALS_BY_ARRIVAL_TIME_SQL),
    ],
    ids=["sampled", "arrived"],
)
def test_streaming_rates_use_exactly_the_accepted_samples(
    spark, request, folder, job, statement
):
    data_dir = request.getfixturevalue(folder)
    expected = sorted(connect_duckdb(data_dir).execute(statement).fetchall())
    actual = collect_sorted_rows(job(spark, data_dir))
    assert [row[:4] for row in actual] == [(*row[:3], len(row[4])) for row in expected]
    assert_rates_agree(
        (expected_row[4 + i], expected_row[3], row[4 + i])
        for row, expected_row in zip(actual, expected)
        for i in range(3)
    )


def test_recordings_to_monitor_reconciles_with_source_recordings(spark, awkward_dir):
    lead_columns_sql = ", ".join(
        f"{terms.decimal(f'f[{i + 1}]')} AS ecg{i}" for i in (1, 2, 3)
    )
    statement = f"""
    WITH {terms.MANIFEST_CTE}, {terms.FILE_LINES_CTE}, {terms.SAMPLING_RATES_CTE}
    SELECT signame, len(f) >= 4 AS published, {terms.recording_time("line_no")} AS time,
           coalesce(fs, 360) AS fs, {lead_columns_sql}
    FROM file_lines LEFT JOIN rates USING (signame) WHERE signame IN (SELECT signame FROM listed) ORDER BY line_no
    """
    lines_pdf = connect_duckdb(awkward_dir).execute(statement).df()
    valid_pdf = lines_pdf[lines_pdf.signame.str.fullmatch("[^,]{1,50}")].dropna()
    rows_by_signame = {
        row.signame: row
        for row in recordings.recordings_to_monitor(spark, awkward_dir).collect()
    }
    assert set(rows_by_signame) == set(lines_pdf.signame)
    signals_with_hr = []
    for signame, row in rows_by_signame.items():
        patient_pdf = valid_pdf[valid_pdf.signame == signame]
        minute_groups = [
            group
            for _, group in patient_pdf.groupby(patient_pdf.time.dt.floor("min"))
            if len(group) >= 4
        ]
        is_recent = patient_pdf.time > valid_pdf.time.max() - timedelta(seconds=10)
        assert row[1:5] == (
            lines_pdf[lines_pdf.signame == signame].published.sum(),
            len(patient_pdf),
            len(minute_groups),
            is_recent.sum(),
        )
        assert (row.hr1 is None) == (not minute_groups)
        signals_with_hr += [
            (last_minute[f"ecg{i}"].to_numpy(), last_minute.fs.max(), row[f"hr{i}"])
            for last_minute in minute_groups[-1:]
            for i in (1, 2, 3)
        ]
    assert_rates_agree(signals_with_hr)


def test_preview_continues_when_window_spans_batches(spark, tmp_path, caplog):
    topic, target, checkpoint = (f"{tmp_path}/{name}" for name in "abc")
    batches = make_message_batches(
        spark, [(0, "a"), (1, "b")], [(1, None), (1, "d"), (2, "e")]
    )
    with caplog.at_level(logging.INFO, traffic.__name__):
        replay(
            lambda: traffic.preview_stream(spark, topic, target, checkpoint, None, n=3),
            (FolderTopic(topic), batches),
        )
    actual = collect_sorted_rows(
        traffic.preview_table(spark, target).read(), "batch_start", "pos", "value"
    )
    assert actual == [
        (naive_timestamp_at(0), 1, "a"),
        (naive_timestamp_at(0), 2, "b"),
        (naive_timestamp_at(0), 3, None),
        (naive_timestamp_at(2), 1, "e"),
    ]
    assert [line.split(" #")[1] for line in caplog.messages if " #" in line] == [
        "1 'a'",
        "2 'b'",
        "3 None",
        "1 'e'",
    ]


def test_restarts_never_split_a_session(spark, tmp_path):
    topic, target, checkpoint = (f"{tmp_path}/{name}" for name in "abc")
    batches = make_message_batches(
        spark,
        [(0, make_message("p", 0)), (2, "junk")],
        [(2, make_message("p", 1))],
        [(4.000001, make_message("p", 2))],
    )
    replay(
        lambda: traffic.signal_sessions_stream(spark, topic, target, checkpoint, None),
        (FolderTopic(topic), batches),
    )
    actual = collect_sorted_rows(
        traffic.signal_session_table(spark, target).read(),
        "session_start",
        "session_end",
        "n_messages",
    )
    assert actual == [
        (naive_timestamp_at(0), naive_timestamp_at(2), 2),
        (naive_timestamp_at(4.000001), naive_timestamp_at(4.000001), 1),
    ]


def test_active_alarm_survives_restarts_and_replays(spark, tmp_path, monkeypatch):
    source, target, checkpoint = (f"{tmp_path}/{name}" for name in "abc")
    first_batch, *remaining_batches = make_heart_rate_batches(
        spark,
        [(0, 120), (60, 121), (120, -1)],
        [(120, 90), (180, 150)],
        [(90000, 100), (90060, 130)],
    )

    def start_query():
        return readings.hr_alarm_stream(spark, source, target, checkpoint, None)

    heart_rate_feed(source).deliver(first_batch)
    fail_after(monkeypatch, ChunkedTable, "append_new", start_query)
    fail_after(monkeypatch, Versions, "write", start_query)
    replay(start_query, (heart_rate_feed(source), remaining_batches))
    actual = collect_sorted_rows(
        readings.alarm_log_table(spark, target).read(), "time", "transition", "alarm_no"
    )
    assert actual == [
        (naive_timestamp_at(60), "raised", 1),
        (naive_timestamp_at(90000), "cleared", 1),
        (naive_timestamp_at(90060), "raised", 2),
    ]


@pytest.mark.parametrize("rates_first", [True, False])
def test_stream_join_is_independent_of_arrival_order(spark, tmp_path, rates_first):
    topic, source, target, checkpoint = (f"{tmp_path}/{name}" for name in "abcd")
    messages = [(t, make_message("p", t)) for t in (-1, 0, 181, 182, 201, 202)]
    heart_rates = [(0, 60), (200.000001, 90)]
    message_batches = (
        make_message_batches(spark, messages[:2], messages[2:])
        if rates_first
        else make_message_batches(spark, messages)
    )
    heart_rate_batches = (
        make_heart_rate_batches(spark, heart_rates)
        if rates_first
        else make_heart_rate_batches(spark, [], heart_rates)
    )
    replay(
        lambda: readings.live_trace_hr_stream(
            spark, topic, source, target, checkpoint, None
        ),
        (FolderTopic(topic), message_batches),
        (heart_rate_feed(source), heart_rate_batches),
    )
    actual = collect_sorted_rows(
        readings.read_live_traces(spark, target), "batch_start", "avg_hr"
    )
    assert actual == [
        (naive_timestamp_at(t), hr)
        for t, hr in (
            (-2, None),
            (0, 60),
            (180, 60),
            (182, None),
            (200, None),
            (202, 90),
        )
    ]
