"""Tests for filtering, beat detection and heart rates against reference implementations and known values."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    timestamp_micros,
    xxhash64,
)

from tests.support import (
    assert_rates_agree,
    assert_tables_equal,
    utc_timestamp_at,
    find_unambiguous_beats,
    naive_timestamp_at,
    connect_duckdb,
    generate_ecg,
    create_df,
    collect_sorted_rows,
)
from wardwave.functions import qrs
from wardwave.functions.sql import register_functions
from wardwave.functions.times import HOUR
from wardwave.operators import beats, segments
from wardwave.plans import signals, terms
from wardwave.schemas import HR_COLUMNS

SAMPLE_SCHEMA = "signame string, time timestamp, ecg1 float, ecg2 float, ecg3 float"
STRIP_SCHEMA = "segment_id bigint, fs double, signal array<double>"

MINUTE_SIGNALS_SQL = f"""
WITH {terms.LEAD_VALUES_CTE}, {terms.SAMPLING_RATES_CTE}
SELECT signame, date_trunc('minute', time), lead, coalesce(fs, 360), list(mv ORDER BY time)
FROM lead_values LEFT JOIN rates USING (signame) GROUP BY ALL HAVING count(*) >= 4
"""


def reference_filter(mv, fs, low=3, high=45):
    n_taps = math.floor(3 * fs / 10) | 1
    if fs <= 2 * high or len(mv) <= 3 * n_taps or not np.isfinite(mv).all():
        return []
    m = (n_taps - 1) // 2
    offsets = range(-m, m + 1)

    def compute_tap(k):
        ideal = (
            (
                math.sin(2 * high * math.pi * k / fs)
                - math.sin(2 * low * math.pi * k / fs)
            )
            / (math.pi * k)
            if k
            else 2 * (high - low) / fs
        )
        return ideal * (0.54 + 0.46 * math.cos(math.pi * k / m))

    taps = np.array([compute_tap(k) for k in offsets]) / sum(
        compute_tap(k) * math.cos(math.pi * (low + high) * k / fs) for k in offsets
    )
    padded = (
        [2 * mv[0] - mv[j] for j in range(2 * m, 0, -1)]
        + mv
        + [2 * mv[-1] - mv[-1 - j] for j in range(1, 2 * m + 1)]
    )
    return np.convolve(np.convolve(padded, taps, "valid"), taps, "valid")


def test_bandpass_matches_reference_filter(spark, awkward_dir):
    strips = (
        connect_duckdb(awkward_dir)
        .execute("SELECT segment_id, signal, fs FROM lead_segments ORDER BY 1")
        .fetchall()
    )
    expected = [
        (segment_id, idx, mv)
        for segment_id, signal, fs in strips
        for idx, mv in enumerate(reference_filter(signal, fs))
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(signals.bandpass(spark, awkward_dir)), expected, atol=1e-12
    )


def test_bandpass_accepts_custom_cutoffs(spark):
    mv = generate_ecg([0.5, 1.5], 3, 250, noise=0.1).tolist()
    [(actual,)] = collect_sorted_rows(
        segments.bandpass(create_df(spark, [(1, 250, mv)], STRIP_SCHEMA), 8, 20),
        "signal",
    )
    np.testing.assert_allclose(actual, reference_filter(mv, 250, 8, 20), atol=1e-12)


def test_strips_without_usable_beats_have_no_rate(spark):
    ecg = generate_ecg(np.arange(0.5, 10), 10, 100)
    strips = [
        np.zeros(100),
        np.zeros(100) * 0.1,
        ecg * 0.15,
        ecg - 2,
        generate_ecg([1], 3, 100),
        [1.0] * 5,
        [],
        [*ecg, np.nan],
    ]
    extreme_fs_rows = [
        (9 + i, fs, list(ecg)) for i, fs in enumerate([1e12, 1e308, 5e-324])
    ]
    strips_df = create_df(
        spark,
        [(i, 100, list(mv)) for i, mv in enumerate(strips)] + extreme_fs_rows,
        STRIP_SCHEMA,
    )
    assert {
        hr for (hr,) in collect_sorted_rows(segments.lead_heart_rate(strips_df), "hr")
    } == {-1}
    assert collect_sorted_rows(
        segments.lead_heart_rate(strips_df, threshold=0.1).where("hr > 0"),
        "segment_id",
        "hr",
    ) == [(2, 60)]


@pytest.mark.parametrize("fs", [125, 360])
@pytest.mark.parametrize("step_at", [4, 10, 30, 55])
@pytest.mark.parametrize(
    ("first", "then"), [(2.5, 0.5), (4, 0.5), (0.5, 2.5), (0.5, 4)]
)
def test_detector_adapts_to_amplitude_step(fs, step_at, first, then):
    beat_times = np.arange(0.4, 59.8, 0.8)
    detected_times = (
        qrs.detect_beats(
            generate_ecg(
                beat_times,
                60,
                fs,
                np.where(beat_times < step_at, first, then),
                noise=0.005,
            ),
            fs,
        )
        / fs
    )
    matches = np.abs(beat_times[:, None] - detected_times) <= 0.05
    assert matches.any(axis=1).mean() >= 0.95 and matches.any(axis=0).mean() >= 0.95


@pytest.mark.parametrize("noise", [0, 0.01, 0.05])
@pytest.mark.parametrize("p_waves", [0, 0.15])
def test_detector_finds_no_beats_during_pause(noise, p_waves):
    beat_times = [*np.arange(0.5, 10), *np.arange(25.5, 30)]
    t = np.arange(30 * 250) / 250
    nonconducted_p_waves = sum(
        p_waves * np.exp(-0.5 * ((t - wave_time) / 0.025) ** 2)
        for wave_time in np.arange(10.3, 25)
    )
    detected_times = (
        qrs.detect_beats(
            generate_ecg(beat_times, 30, 250, noise=noise) + nonconducted_p_waves, 250
        )
        / 250
    )
    np.testing.assert_allclose(detected_times, beat_times, atol=0.05)


def test_lead_heart_rate_can_be_called_from_sql(spark):
    register_functions(spark)
    ecg = generate_ecg(np.arange(0.5, 10), 10, 100).tolist()
    strips = [
        (1, 100, ecg),
        (2, 1e308, ecg),
        (3, None, ecg),
        (4, 100, None),
        (5, 100, [*ecg, None]),
    ]
    result_df = spark.sql(
        "SELECT segment_id, lead_heart_rate(signal, fs) AS hr FROM {t}",
        t=create_df(spark, strips, STRIP_SCHEMA),
    )
    assert collect_sorted_rows(result_df) == [
        (1, 60),
        (2, -1),
        (3, -1),
        (4, -1),
        (5, -1),
    ]
    pulses_expr = "transform(sequence(1, 3600), i -> if(i % 300 = 150, 1, 0))"
    assert (
        spark.sql(
            f"SELECT lead_heart_rate(s, 360.0) FROM (SELECT explode(array({pulses_expr})) AS s)"
        ).first()[0]
        == 72
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "ward_dir"])
def test_sql_summary_matches_aggregated_strip_rates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    connection = connect_duckdb(data_dir)
    connection.register("rates", signals.lead_heart_rate(spark, data_dir).toArrow())
    statement = """
    SELECT signame, lead, count(*) AS n_strips,
           count(*) FILTER (len(signal) = 0 OR len([x FOR x IN signal IF NOT isfinite(x)]) > 0
                            OR list_max(signal) < 0.2) AS n_gated,
           count(rate) AS n_rated, min(rate) AS min_hr, avg(rate) AS mean_hr, max(rate) AS max_hr
    FROM lead_segments JOIN (SELECT segment_id, nullif(hr, -1) AS rate FROM rates) USING (segment_id) GROUP BY ALL
    """
    assert_tables_equal(
        signals.patient_rates_sql(spark, data_dir).toArrow(),
        connection.sql(statement).to_arrow_table(),
    )


def test_dropping_low_amplitude_samples_raises_median_rate_ratio(spark, large_dir):
    result_df = signals.lead_heart_rate_quiet_dropped(spark, large_dir)
    assert collect_sorted_rows(
        result_df, "segment_id", "whole_signal_hr"
    ) == collect_sorted_rows(signals.lead_heart_rate(spark, large_dir))
    rates = collect_sorted_rows(result_df, "hr", "whole_signal_hr")
    assert all(hr == -1 or 40 <= hr <= 200 for hr, _ in rates)
    assert (
        np.median(
            [
                hr / whole_signal_hr
                for hr, whole_signal_hr in rates
                if hr > 0 and whole_signal_hr > 0
            ]
        )
        > 1
    )


def test_heart_rate_excludes_beats_at_signal_edges(spark):
    mv = generate_ecg([0.1, 0.6, 1.6, 2.6, 3.6, 4.1], 4.4, 360)
    samples_df = create_df(
        spark,
        [
            ("p", utc_timestamp_at(i / 360), value, value, 0)
            for i, value in enumerate(mv.tolist())
        ],
        SAMPLE_SCHEMA,
    )
    result_df = segments.heart_rate(
        samples_df, create_df(spark, [], "signame string, fs double")
    )
    assert collect_sorted_rows(result_df, *HR_COLUMNS) == [(60, 60, -1)]


def test_blockwise_rates_match_whole_signal_rates(spark):
    beat_times = np.cumsum(np.random.default_rng(0).uniform(0.6, 1.2, 330))
    mv = generate_ecg(beat_times, 280, 100, noise=0.01).tolist()
    sampling_rates_df = create_df(spark, [("p", 100)], "signame string, fs double")
    rows = [
        (
            "p",
            utc_timestamp_at(i / 100),
            value,
            value / (1 if i < 300 else 8),
            value / 8,
        )
        for i, value in enumerate(mv)
    ]
    samples_df = create_df(
        spark,
        [*rows, *[("few", utc_timestamp_at(i), 1, 1, 1) for i in range(3)]],
        SAMPLE_SCHEMA,
    )
    [expected] = collect_sorted_rows(
        segments.heart_rate(samples_df, sampling_rates_df, HOUR)
    )
    assert collect_sorted_rows(
        segments.heart_rate_in_blocks(samples_df, sampling_rates_df, HOUR, "time")
    ) == [expected]
    [actual] = collect_sorted_rows(
        segments.heart_rate_in_blocks(
            samples_df, sampling_rates_df, HOUR, "time", block=2500, overlap=1000
        )
    )
    assert actual[:4] == expected[:4] and actual[6:] == (-1, len(mv))
    assert actual[4] == pytest.approx(expected[4], rel=1e-6) and actual[
        5
    ] == pytest.approx(expected[5], rel=0.005)


def test_heart_rate_matches_known_values_regardless_of_row_order(spark):
    beat_intervals = {"w0": 360, "w1": 300, "w2": 257, "w3": 200}
    idx, interval = col("id"), col("step")
    samples_df = (
        spark.range(43200)
        .select(
            "id",
            explode(
                create_map(*[lit(x) for pair in beat_intervals.items() for x in pair])
            ).alias("signame", "step"),
        )
        .select(
            "signame",
            timestamp_micros((idx * 1e6 / 360).cast("long")).alias("time"),
            (idx % interval == 0).cast("float").alias("ecg1"),
            ((idx % (2 * interval) == 0) | (idx % (2 * interval) == interval - 20))
            .cast("float")
            .alias("ecg2"),
            ((idx % interval == 0).cast("float") / 8).cast("float").alias("ecg3"),
        )
    )
    sampling_rates_df = create_df(spark, [], "signame string, fs double")
    actual = collect_sorted_rows(
        segments.heart_rate(samples_df, sampling_rates_df),
        "signame",
        "batchnum",
        "n_samples",
        *HR_COLUMNS,
    )
    shuffled_df = samples_df.repartition(7).sortWithinPartitions(xxhash64("time"))
    assert (
        collect_sorted_rows(
            segments.heart_rate(shuffled_df, sampling_rates_df),
            "signame",
            "batchnum",
            "n_samples",
            *HR_COLUMNS,
        )
        == actual
    )
    assert [row[:3] for row in actual] == [
        (signame, minute, 21600) for signame in beat_intervals for minute in (0, 1)
    ]
    for signame, _, _, regular_hr, alternating_hr, low_amplitude_hr in actual:
        assert regular_hr == pytest.approx(21600 / beat_intervals[signame])
        assert alternating_hr == pytest.approx(
            10800 / (beat_intervals[signame] - 20)
            + 10800 / (beat_intervals[signame] + 20),
            rel=0.002,
        )
        assert low_amplitude_hr == -1


def test_heart_rate_requires_at_least_four_samples(spark):
    samples_df = create_df(
        spark,
        [
            (signame, utc_timestamp_at(i), 1, 1, 1)
            for signame, n in (("three", 3), ("four", 4))
            for i in range(n)
        ],
        SAMPLE_SCHEMA,
    )
    result_df = segments.heart_rate(
        samples_df, create_df(spark, [], "signame string, fs double")
    )
    assert collect_sorted_rows(result_df, "signame", "time", *HR_COLUMNS) == [
        ("four", naive_timestamp_at(60), -1, -1, -1)
    ]


def test_staged_pipeline_matches_fused_operator(spark):
    beat_times = np.cumsum(np.random.default_rng(3).uniform(0.45, 1.7, (6, 30)), axis=1)
    strips_df = create_df(
        spark,
        [
            (i, 250, generate_ecg(row, 20, 250, noise=0.02).tolist())
            for i, row in enumerate(beat_times)
        ],
        STRIP_SCHEMA,
    )
    heartbeats_df = beats.extract_heartbeats(segments.detect_rpeaks(strips_df))
    staged_df = beats.mean_hr(
        beats.smooth_hr(beats.instantaneous_hr(heartbeats_df)),
        strips_df,
        rate="smooth_hr",
    )
    np.testing.assert_allclose(
        collect_sorted_rows(staged_df, "segment_id", "hr"),
        collect_sorted_rows(segments.lead_heart_rate(strips_df), "segment_id", "hr"),
    )


def test_smoothing_pads_with_edge_values(spark):
    heart_rates_df = create_df(
        spark,
        [(1, i, hr) for i, hr in enumerate([60, 90, 120])],
        "segment_id bigint, peak_idx int, hr double",
    )
    assert collect_sorted_rows(beats.smooth_hr(heart_rates_df), "smooth_hr") == [
        (70,),
        (90,),
        (110,),
    ]
    assert collect_sorted_rows(
        beats.smooth_hr(heart_rates_df, size=5), "smooth_hr"
    ) == [(78,), (90,), (102,)]


def test_dropping_low_amplitude_samples_overestimates_rate(spark):
    mv = generate_ecg(np.arange(0.5, 30, 1.2), 30, 250, heights=[3] * 25, noise=0.1)
    strips_df = create_df(
        spark, [(1, 250, mv.tolist()), (2, 250, [0.0] * 1000)], STRIP_SCHEMA
    )
    [(_, whole_signal_hr), _] = collect_sorted_rows(
        segments.lead_heart_rate(strips_df), "segment_id", "hr"
    )
    [(_, shortened_hr), (_, flatline_hr)] = collect_sorted_rows(
        segments.lead_heart_rate(strips_df, drop_below=0.05), "segment_id", "hr"
    )
    retained_fraction = np.mean(np.abs(reference_filter(mv.tolist(), 250)) > 0.05)
    assert (
        whole_signal_hr == pytest.approx(50, rel=0.01)
        and shortened_hr == pytest.approx(50 / retained_fraction, rel=0.05)
        and flatline_hr == -1
    )


def test_marks_of_long_strip_are_collected_into_one_row(spark):
    strip_df = create_df(spark, [(1, 500, [0.0] * 140_000)], STRIP_SCHEMA)
    marks_df = create_df(
        spark,
        [(1, idx) for idx in (139_999, 65_536, 65_535, 3, 3, 140_000)],
        "segment_id bigint, peak_idx int",
    )
    assert collect_sorted_rows(
        beats.with_marked_peaks(strip_df, marks_df), "peaks"
    ) == [([3, 65_535, 65_536, 139_999],)]


@pytest.mark.parametrize("folder", ["awkward_dir", "ward_dir"])
def test_strip_rates_agree_with_unambiguous_beats(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    hr_by_segment = dict(collect_sorted_rows(signals.lead_heart_rate(spark, data_dir)))
    strips = (
        connect_duckdb(data_dir)
        .execute("SELECT segment_id, signal, fs FROM lead_segments")
        .fetchall()
    )
    assert len(hr_by_segment) == len(strips)
    assert_rates_agree(
        (mv, fs, hr_by_segment[segment_id]) for segment_id, mv, fs in strips
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "ward_dir"])
def test_minute_rates_agree_with_unambiguous_beats(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_key = {
        (row.signame, row.time - (naive_timestamp_at(60) - naive_timestamp_at(0))): row
        for row in signals.heart_rate(spark, data_dir).collect()
    }
    minute_signals = connect_duckdb(data_dir).execute(MINUTE_SIGNALS_SQL).fetchall()
    assert {key: row.n_samples for key, row in rows_by_key.items()} == {
        (signame, start): len(mv) for signame, start, _, _, mv in minute_signals
    }
    signals_with_hr = [
        (mv, fs, rows_by_key[signame, start][f"hr{lead[-1]}"])
        for signame, start, lead, fs, mv in minute_signals
    ]
    assert_rates_agree(signals_with_hr, before=0.2, after=0.4)


def test_detected_peaks_match_unambiguous_beats(spark, ward_dir):
    rows_by_key = {
        tuple(row[:3]): row for row in signals.detect_rpeaks(spark, ward_dir).collect()
    }
    minute_signals = connect_duckdb(ward_dir).execute(MINUTE_SIGNALS_SQL).fetchall()
    assert len(rows_by_key) == len(minute_signals)
    recall_hits, precision_hits = [], []
    for *key, fs, mv in minute_signals:
        row = rows_by_key[tuple(key)]
        assert row.gated == (not np.isfinite(mv).all() or max(mv) < 0.2)
        assert (
            row.peaks == sorted(set(row.peaks))
            and row.n_peaks == len(row.peaks)
            and not (row.gated and row.peaks)
        )
        if len(reference_peaks := find_unambiguous_beats(mv, fs)) >= 10:
            matches = (
                np.abs(reference_peaks[:, None] - np.array(row.peaks)) <= 0.05 * fs
            )
            recall_hits += matches.any(axis=1).tolist()
            precision_hits += matches.any(axis=0).tolist()
    assert np.mean(recall_hits) >= 0.95 and np.mean(precision_hits) >= 0.95


def test_agreement_counts_match_pairwise_comparison(spark, awkward_dir):
    marked_df = beats.with_marked_peaks(
        *(
            spark.read.parquet(f"{awkward_dir}/{name}.parquet")
            for name in ("lead_segments", "beat_marks")
        )
    )
    expected = []
    for row in segments.detect_rpeaks(
        marked_df.withColumnRenamed("peaks", "marks")
    ).collect():
        matches = (
            np.abs(np.array(row.marks)[:, None] - np.array(row.peaks)) * 10 <= row.fs
        )
        expected.append(
            (
                row.segment_id,
                row.gated,
                *matches.shape,
                matches.any(axis=1).sum(),
                (~matches.any(axis=0)).sum(),
            )
        )
    assert collect_sorted_rows(
        signals.detector_agreement(spark, awkward_dir)
    ) == sorted(expected)


def test_detector_finds_marked_beats(spark, ward_dir):
    counts = (
        signals.detector_agreement(spark, ward_dir).where("NOT gated").toPandas().sum()
    )
    assert (
        counts.n_found >= 0.85 * counts.n_marked
        and counts.n_extra <= 0.1 * counts.n_detected
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "ward_dir"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = f"""
    WITH {terms.LEAD_VALUES_CTE}
    SELECT signame, lead, list(mv ORDER BY mv) FROM lead_values WHERE isfinite(mv) GROUP BY ALL
    """
    sorted_values_by_key = {
        (signame, lead): values
        for signame, lead, values in connect_duckdb(data_dir)
        .execute(statement)
        .fetchall()
    }
    actual = signals.amplitude_quantiles(spark, data_dir).collect()
    assert len(actual) == len(sorted_values_by_key)
    for signame, lead, n, *estimates in actual:
        values = sorted_values_by_key[signame, lead]
        assert n == len(values)
        for q, estimate in zip((0.01, 0.5, 0.99), estimates):
            assert (
                values[max(math.floor((q - 0.005) * n), 1) - 1]
                <= estimate
                <= values[min(math.ceil((q + 0.005) * n), n - 1)]
            )


@pytest.mark.parametrize("folder", ["awkward_dir", "ward_dir"])
def test_lead_reconstruction_matches_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    samples_pdf = (
        connect_duckdb(data_dir)
        .execute("SELECT signame, ecg1, ecg2, ecg3 FROM signal_samples")
        .df()
    )
    fits_by_signame = {
        row.signame: row for row in signals.reconstruct_lead(spark, data_dir).collect()
    }
    assert set(fits_by_signame) == set(samples_pdf.signame)
    for signame, patient_pdf in samples_pdf.groupby("signame"):
        mv = patient_pdf.drop(columns="signame").to_numpy(float)
        ecg1, ecg2, ecg3 = mv[np.isfinite(mv).all(axis=1)].T
        assert fits_by_signame[signame].n_samples == len(ecg1)
        if (
            len(ecg1) < 100
            or not np.ptp(ecg1)
            or not np.ptp(ecg3)
            or np.corrcoef(ecg1, ecg3)[0, 1] ** 2 > 0.9999
        ):
            assert fits_by_signame[signame][2:] == (None,) * 4
            continue
        design_matrix = np.column_stack([np.ones(len(ecg1)), ecg1, ecg3])
        coefficients = np.linalg.lstsq(design_matrix, ecg2)[0]
        np.testing.assert_allclose(
            fits_by_signame[signame][2:],
            [
                *coefficients,
                np.sqrt(np.mean((ecg2 - design_matrix @ coefficients) ** 2)),
            ],
            atol=1e-9,
        )
