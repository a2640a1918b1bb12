"""Test queries on small synthetic inputs against hand-computed results."""

import pytest

from tests.awkward import write_data_dir
from tests.support import utc_timestamp_at, naive_timestamp_at, collect_sorted_rows
from wardwave.functions.times import SECOND
from wardwave.plans import messages, recordings, signals

DUMP_PATH = "signal_samples_dump_20241103T060000/0.csv"
NAN = float("nan")


@pytest.fixture
def folder(tmp_path):
    return lambda **tables: write_data_dir(tmp_path, tables)


def samples(signame, *seconds, first_id=0):
    return [
        (first_id + i, 1, signame, naive_timestamp_at(t), i, 0.5, NAN)
        for i, t in enumerate(seconds)
    ]


def rates(signame, *readings, first_id=0):
    return [
        (first_id + i, 1, signame, naive_timestamp_at(t), hr, hr, -1)
        for i, (t, hr) in enumerate(readings)
    ]


def make_dump_line(line_no, signame, seconds):
    return (
        DUMP_PATH,
        line_no,
        f"9,1,{signame},{utc_timestamp_at(seconds):%Y-%m-%d %H:%M:%S},7,,7",
    )


def test_units_are_null_when_list_contains_null(spark, folder):
    units_by_record = {
        "a": '["mV", "mmHg"]',
        "b": '["mV", null, "mmHg"]',
        "c": "[null]",
        "d": "[]",
    }
    data_dir = folder(
        metadata_files=[
            (f"{name}_metadata.txt", f'{{"units": {units}}}')
            for name, units in units_by_record.items()
        ]
    )
    actual = collect_sorted_rows(
        recordings.read_record_metadata(spark, data_dir), "signame", "units"
    )
    assert actual == [("a", "mV|mmHg"), ("b", None), ("c", None), ("d", "")]


def test_build_record_metadata_includes_all_fields_and_tags(spark, folder):
    data_dir = folder(
        record_headers=[
            (
                "a",
                360,
                2,
                9,
                ["mV", None],
                ["I", "II"],
                ["<ward>: east 2 <age>: 61 <fs>: 250"],
            )
        ]
    )
    assert collect_sorted_rows(recordings.build_record_metadata(spark, data_dir)) == [
        (
            "a",
            250,
            2,
            9,
            ["mV", None],
            ["I", "II"],
            "61",
            None,
            None,
            ["age", "ward"],
            ["61", "east2"],
        )
    ]


def test_bundle_samples_orders_samples_by_time(spark, folder):
    bundles = signals.bundle_samples(
        spark, folder(signal_samples=samples("p", 59, 0, 60, 30))
    )
    assert collect_sorted_rows(bundles, "window_start", "ecg1") == [
        (naive_timestamp_at(0), [1, 3, 0]),
        (naive_timestamp_at(60), [2]),
    ]


def test_write_messages_preserves_arrival_order(spark, folder):
    data_dir = folder(
        ecg_messages=[
            (1, 0, naive_timestamp_at(5), "p,resent"),
            (8, 3, naive_timestamp_at(2), "p,first"),
            (9, 0, naive_timestamp_at(2), None),
        ]
    )
    actual = collect_sorted_rows(
        messages.write_messages(spark, data_dir), "arrived_at", "msg_id", "key", "value"
    )
    assert actual == [
        (naive_timestamp_at(2), 8, "p", "p,first"),
        (naive_timestamp_at(5), 1, "p", "p,resent"),
    ]
