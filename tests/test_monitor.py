"""Test the monitor operators on small inputs."""

import pytest

from tests.support import (
    utc_timestamp_at,
    naive_timestamp_at,
    create_df,
    collect_sorted_rows,
)
from wardwave.functions.times import SECOND
from wardwave.operators import monitor
from wardwave.schemas import HEART_RATES, SAMPLES


@pytest.fixture
def samples(spark):
    sample_times = [
        ("p", 0),
        ("p", 15),
        ("p", 20.000001),
        ("p", 30),
        ("new", 29),
        ("silent", 20),
    ]
    return create_df(
        spark,
        [
            (i, 1, signame, utc_timestamp_at(t), 1, 2, 3)
            for i, (signame, t) in enumerate(sample_times)
        ],
        SAMPLES,
    )


@pytest.fixture
def rates(spark):
    rows = [
        (9, "p", 0, 60),
        (9, "p", 0, 60),
        (9, "p", 1, 61),
        (1, "p", 60, 90),
        (1, "silent", 0, 50),
    ]
    return create_df(
        spark,
        [
            (i, batch_id, signame, utc_timestamp_at(t), *[hr] * 3)
            for i, (batch_id, signame, t, hr) in enumerate(rows)
        ],
        HEART_RATES,
    )


def test_patient_is_either_in_snapshot_or_reported_silent(samples, rates):
    snapshot = collect_sorted_rows(
        monitor.monitor_snapshot(samples, rates), "signame", "pos", "avg_hr"
    )
    assert snapshot == [("new", 1, None), ("p", 1, 90), ("p", 2, 90)]
    assert collect_sorted_rows(monitor.silent_patients(samples, rates)) == [
        ("silent", naive_timestamp_at(20), 10_000_000, 50)
    ]


def test_snapshot_positions_are_consecutive_over_longer_window(samples, rates):
    snapshot = monitor.monitor_snapshot(samples, rates, 30 * SECOND).filter(
        "signame = 'p'"
    )
    assert collect_sorted_rows(snapshot, "pos", "time") == [
        (1, naive_timestamp_at(15)),
        (2, naive_timestamp_at(20.000001)),
        (3, naive_timestamp_at(30)),
    ]


def test_latest_hr_by_time_and_by_batch_differ_after_restart(rates):
    patient_rates = rates.filter("signame = 'p'")
    assert collect_sorted_rows(monitor.latest_hr(patient_rates), "avg_hr") == [(90,)]
    assert collect_sorted_rows(monitor.latest_hr_by_batch(patient_rates), "avg_hr") == [
        (60,),
        (61,),
    ]
