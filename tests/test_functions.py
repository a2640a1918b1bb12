"""Test column expressions and their underlying numeric helpers."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size, transform_values, unix_micros, when

from tests.support import (
    utc_timestamp_at,
    naive_timestamp_at,
    generate_ecg,
    create_df,
    collect_sorted_rows,
)
from wardwave.functions import qrs, times
from wardwave.functions.documents import json_number, json_text, parse_object
from wardwave.functions.rates import average_hr, mean_beat_rate
from wardwave.operators.messages import decode_messages, encode_messages


def test_failed_lead_lowers_average_hr_unless_skipped(spark):
    cases = [
        (0, 0, 0, 0, None),
        (0, -1, 0, 0, None),
        (45, -1, 45, 30, 45),
        (45, 45, 45, 45, 45),
        (59, 60, 60, 59, 59),
    ]
    rates = create_df(
        spark, cases, "hr1 float, hr2 float, hr3 float, shown int, skipping int"
    )
    assert collect_sorted_rows(
        rates, "hr1", "hr2", "hr3", average_hr(), average_hr(skip_missing=True)
    ) == collect_sorted_rows(rates)


def test_mean_beat_rate_ignores_implausible_intervals(spark):
    cases = [
        ([0, 360, 400, 1120], 60.0),
        ([0, 540, 648], 120.0),
        ([5], -1.0),
        ([], -1.0),
        (None, -1.0),
    ]
    beats = create_df(spark, cases, "peaks array<int>, expected double")
    assert all(
        actual == expected
        for actual, expected in collect_sorted_rows(
            beats, mean_beat_rate(col("peaks"), lit(360.0)), "expected"
        )
    )


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Asia/Kolkata", "America/St_Johns", "UTC"]
)
def test_format_zoned_timestamp_across_dst_transitions(spark, zone):
    dst_start = datetime(2024, 3, 10, 7, tzinfo=UTC)
    session_dst_gap = datetime(2024, 10, 6, 2, 15, tzinfo=UTC)
    timestamps = [
        utc_timestamp_at(-3600),
        utc_timestamp_at(-1e-6),
        utc_timestamp_at(0),
        utc_timestamp_at(0.12),
        dst_start,
        dst_start - timedelta(seconds=1),
        session_dst_gap,
    ]
    formatted = times.format_zoned_timestamp("time", zone)
    actual = collect_sorted_rows(
        create_df(spark, [(ts,) for ts in timestamps], "time timestamp"),
        when(times.is_zoned_time(formatted), formatted.cast("timestamp")).alias("t"),
        formatted,
    )
    assert actual == sorted(
        (ts.replace(tzinfo=None), ts.astimezone(ZoneInfo(zone)).isoformat(" "))
        for ts in timestamps
    )


def test_ntz_and_ltz_timestamps_round_trip(spark):
    timestamps = [
        utc_timestamp_at(1e-6),
        datetime(2024, 10, 6, 2, 15, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=UTC),
    ]
    ltz_df = create_df(spark, [(ts,) for ts in timestamps], "time timestamp")
    round_trip_df = times.with_ltz_timestamps(times.with_ntz_timestamps(ltz_df))
    assert collect_sorted_rows(round_trip_df, unix_micros("time")) == sorted(
        (times.to_micros(ts),) for ts in timestamps
    )
    assert collect_sorted_rows(
        ltz_df, times.time_bucket_start("time", times.MINUTE).alias("t")
    )[0] == (
        datetime(1969, 12, 31, 23, 59),
    )


def test_sample_times_do_not_drift(spark):
    positions = create_df(
        spark, [(1, 128), (1, 360), (360 * 86400, 360)], "n bigint, fs double"
    )
    actual = collect_sorted_rows(
        positions, times.sample_time(col("n"), "fs", utc_timestamp_at(0)).alias("time")
    )
    assert actual == [
        (naive_timestamp_at(0.002778),),
        (naive_timestamp_at(0.007813),),
        (naive_timestamp_at(86400),),
    ]


def test_duplicate_json_keys_keep_last_value(spark):
    document = parse_object(lit('{"fs": 1, "age": "9", "fs": "250"}'))
    assert collect_sorted_rows(
        spark.range(1), json_number(document["fs"]), size(document)
    ) == [(250.0, 2)]


def test_json_text_preserves_content_for_all_value_types(spark):
    text = r"""{"a": "'\u00e9 [\"x\"]", "b": ["'é", 1, {"c": "d"}], "'": true, "e": null}"""
    attributes = transform_values(
        parse_object(lit(text)), lambda _, value: json_text(value)
    )
    expected = {"a": '\'é ["x"]', "b": '["\'é",1,{"c":"d"}]', "'": "true", "e": None}
    assert spark.range(1).select(attributes).first()[0] == expected


_FLOATS = st.floats(width=32, allow_nan=False, allow_infinity=False)
_SAMPLES = st.tuples(
    st.text(
        st.characters(codec="utf-8", exclude_characters=","), min_size=1, max_size=50
    ),
    st.datetimes(datetime(1950, 1, 1), datetime(2100, 1, 1), timezones=st.just(UTC)),
    *[_FLOATS] * 3,
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_SAMPLES, min_size=40, max_size=60))
def test_message_encoding_round_trips(spark, rows):
    samples = create_df(
        spark,
        rows,
        "signame string, time timestamp, ecg1 float, ecg2 float, ecg3 float",
    )
    assert collect_sorted_rows(
        decode_messages(encode_messages(samples).select("value")), *samples.columns
    ) == collect_sorted_rows(samples)


def _detect_beat_times(signal, fs):
    return qrs.detect_beats(signal, fs) / fs


@pytest.mark.parametrize("fs", [64, 100, 128.5, 360, 500])
@pytest.mark.parametrize("bpm", [35, 60, 100, 170])
@pytest.mark.parametrize("noise", [0, 0.03])
def test_detects_all_beats_and_ignores_p_and_t_waves(fs, bpm, noise):
    beat_times = np.arange(0.5, 29.5, 60 / bpm)
    np.testing.assert_allclose(
        _detect_beat_times(generate_ecg(beat_times, 30, fs, noise=noise), fs),
        beat_times,
        atol=0.02,
    )


def test_searchback_detects_low_amplitude_beat():
    beat_times = np.arange(0.5, 20)
    amplitudes = np.where(np.arange(20) == 12, 0.3, 1)
    np.testing.assert_allclose(
        _detect_beat_times(generate_ecg(beat_times, 20, 250, amplitudes), 250),
        beat_times,
        atol=0.02,
    )


def test_high_amplitude_artifact_does_not_suppress_detection():
    beat_times = np.arange(0.5, 20)
    amplitudes = np.where(np.arange(20) == 1, 30, 1)
    np.testing.assert_allclose(
        _detect_beat_times(generate_ecg(beat_times, 20, 250, amplitudes), 250),
        beat_times,
        atol=0.02,
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(-1e6, 1e6), max_size=300),
    st.sampled_from([0.5, 7, 9, 20, 100, 360, 1e9]),
)
def test_peak_indices_are_strictly_increasing_and_in_bounds(values, fs):
    peaks = np.round(_detect_beat_times(np.array(values), fs) * fs)
    assert (np.diff(peaks) > 0).all() and ((peaks >= 0) & (peaks < len(values))).all()
