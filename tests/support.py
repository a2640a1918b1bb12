"""Shared test helpers."""

from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardwave.functions.times import with_ntz_timestamps
from wardwave.sources.dataset import TABLES, table_path

BASE_TIME = datetime(2024, 11, 3, 6, 0, tzinfo=UTC)


def utc_timestamp_at(seconds):
    """Return the timezone-aware UTC timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds)


def naive_timestamp_at(seconds):
    """Return the naive UTC timestamp ``seconds`` after ``BASE_TIME``, as it appears in query results."""
    return utc_timestamp_at(seconds).replace(tzinfo=None)


def create_df(spark, rows, schema):
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def collect_sorted_rows(df, *columns):
    """Collect the rows as a sorted list of tuples, with nulls first."""
    selected_df = with_ntz_timestamps(df.select(*columns) if columns else df)
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_message(name, seconds, *leads):
    return ",".join(
        [
            name,
            utc_timestamp_at(seconds).isoformat(" "),
            *map(str, leads or (0.5, 0.5, 0.5)),
        ]
    )


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        source = f"read_parquet('{table_path(data_dir, name)}', can_have_nan = true)"
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {source}")
    return connection


def sql(data_dir, query):
    return connect_duckdb(data_dir).sql(query).to_arrow_table()


def assert_tables_equal(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order.

    ``tolerance`` applies only to float64 columns.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = [f for f in actual.schema if not pa.types.is_list(f.type)]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            tol = tolerance if actual[name].type == pa.float64() else 0
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                tol,
                tol,
                err_msg=name,
            )
        elif pa.types.is_list(actual[name].type):
            assert list(map(repr, actual[name].to_pylist())) == list(
                map(repr, expected[name].to_pylist())
            ), name
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            raise AssertionError(
                f"{name}: {next(pair for pair in pairs if pair[0] != pair[1])}"
            )


def generate_ecg(beat_times, duration_seconds, fs, heights=None, noise=0.0, seed=0):
    """Generate a synthetic ECG lead with P, QRS and T waves at the given beat times.

    ``noise`` scales the added baseline wander, 60 Hz power-line interference and white noise.
    """
    t = np.arange(int(duration_seconds * fs)) / fs
    waves = (
        (-0.18, 0.025, 0.15),
        (-0.03, 0.01, -0.1),
        (0, 0.012, 1.0),
        (0.03, 0.01, -0.2),
        (0.25, 0.05, 0.3),
    )
    mv = np.zeros_like(t)
    for beat_time, height in zip(
        beat_times, np.ones(len(beat_times)) if heights is None else heights
    ):
        for delay, width, amplitude in waves:
            mv += (
                height
                * amplitude
                * np.exp(-0.5 * ((t - beat_time - delay) / width) ** 2)
            )
    white_noise = np.random.default_rng(seed).normal(size=len(t))
    return mv + noise * (
        6 * np.sin(2 * np.pi * 0.3 * t) + np.sin(2 * np.pi * 60 * t) + white_noise
    )


def find_unambiguous_beats(mv, fs):
    """Return the sample indices of unambiguous R peaks.

    A peak must be the maximum within 0.2 s and at least 0.3 mV above the samples 0.05 s to either side.
    """
    mv = np.asarray(mv, dtype=float)
    radius = int(fs / 5)
    flank_offset = int(fs / 20)
    if len(mv) <= 2 * flank_offset or not np.isfinite(mv).all() or mv.max() < 0.2:
        return np.empty(0, dtype=int)
    peaks = np.flatnonzero(
        mv
        >= sliding_window_view(np.pad(mv, radius, mode="edge"), 2 * radius + 1).max(
            axis=1
        )
    )
    peaks = peaks[(peaks >= flank_offset) & (peaks < len(mv) - flank_offset)]
    peaks = peaks[
        (mv[peaks] - mv[peaks - flank_offset] >= 0.3)
        & (mv[peaks] - mv[peaks + flank_offset] >= 0.3)
    ]
    return peaks[np.diff(peaks, prepend=-radius - 1) > radius]


def assert_rates_agree(leads, before=0, after=0):
    """Check the heart rates in ``(signal, fs, rate)`` tuples against a reference beat detector.

    Empty, non-finite and low-amplitude leads must have no rate (-1). At least 85% of the leads with enough
    unambiguous beats must be within 5% of the reference rate. Only beats with at least ``before`` seconds of
    preceding signal and ``after`` seconds of following signal contribute to that rate.
    """
    within_tolerance = []
    for mv, fs, rate in leads:
        assert rate == -1 or 40 <= rate <= 200
        if len(mv) == 0 or not np.isfinite(mv).all() or max(mv) < 0.2:
            assert rate == -1
        elif len(beats := find_unambiguous_beats(mv, fs)) >= 10:
            beats = beats[
                (beats >= int(before * fs)) & (len(mv) - beats >= int(after * fs))
            ]
            reference_rates = [
                r for r in 60 * fs / np.diff(beats) if 40 <= r <= 200
            ] or [-1]
            within_tolerance.append(abs(rate / np.mean(reference_rates) - 1) <= 0.05)
    assert within_tolerance and np.mean(within_tolerance) >= 0.85
