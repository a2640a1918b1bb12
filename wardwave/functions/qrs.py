"""FIR filtering and QRS detection, implemented as UDFs because Spark has no built-in equivalents.

Both process one segment at a time and use zero-copy conversion from Arrow to NumPy. The detection rules follow
P. Hamilton, "Open Source ECG Analysis", Computers in Cardiology, 2002.
"""

import math
from collections import deque
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

LOW_HZ = 3.0
HIGH_HZ = 45.0

_QRS_BAND_HZ = (4.0, 24.0)
_SLOPE_WINDOW_S = 0.08
_REFRACTORY_S = 0.2
_T_WAVE_S = 0.36
_MIN_RETURN_RATIO = 0.3
_HISTORY_SIZE = 8
_THRESHOLD_FRACTION = 0.35
_SEARCH_BACK_INTERVALS = 1.5
_RELEARN_AFTER_S = 2.5
# Thresholds for beats found in a gap: contrast with the background, then slope and sharpness (slope / height)
# relative to the other beats. These reject the P waves that occur during a real pause.
_LEAST_CONTRAST = 3.0
_LEAST_STEEPNESS_SHARE = 0.09
_LEAST_SHARPNESS_SHARE = 0.75


def bandpass_filter(
    signal: Column, fs: Column, low: float = LOW_HZ, high: float = HIGH_HZ
) -> Column:
    """Apply :func:`zero_phase_filter` to a column of signals."""
    return _make_segment_udf(
        partial(zero_phase_filter, low=low, high=high), "double", pa.float64()
    )(signal, fs)


def detect_r_peaks(
    signal: Column,
    fs: Column,
    margins: tuple[float, float],
    drop_below: float | None = None,
) -> Column:
    """Apply :func:`detect_beats` to a column of signals without serializing the filtered signal back to the JVM."""
    return _make_segment_udf(
        partial(detect_beats, margins=margins, drop_below=drop_below), "int", pa.int32()
    )(signal, fs)


def map_segments[Result](
    func: Callable[[np.ndarray, float], Result],
    signals: pa.Array,
    sampling_rates: pa.Array,
) -> list[Result | None]:
    """Apply ``func(mv, fs)`` to each signal, returning None for null inputs, zero sampling rates or numeric errors."""

    def try_apply(signal: pa.ListScalar, fs: float | None) -> Result | None:
        try:
            return (
                func(np.asarray(signal.values, dtype=np.float64), float(fs))
                if signal.is_valid and fs
                else None
            )
        except (ArithmeticError, ValueError):
            return None

    with np.errstate(all="ignore"):
        return list(map(try_apply, signals, sampling_rates.to_pylist()))


def detect_beats(
    mv: np.ndarray,
    fs: float,
    margins: tuple[float, float] = (0, 0),
    drop_below: float | None = None,
) -> np.ndarray:
    """Return the R-peak indices of a raw signal, excluding peaks within ``margins`` seconds of its start and end.

    If ``drop_below`` is set, filtered samples at or below that magnitude are dropped and indices refer to the rest.
    """
    filtered = zero_phase_filter(mv, fs, LOW_HZ, HIGH_HZ, mirror=True)
    if drop_below is not None:
        filtered = filtered[np.abs(filtered) > drop_below]
    peaks = _find_r_peaks(filtered, fs)
    start_margin, end_margin = (
        math.floor(round(seconds * fs, 6)) for seconds in margins
    )
    return peaks[(peaks >= start_margin) & (len(filtered) - peaks >= end_margin)]


def zero_phase_filter(
    mv: np.ndarray, fs: float, low: float, high: float, mirror: bool = False
) -> np.ndarray:
    """Apply a 0.3 s Hamming-windowed band-pass filter twice, padding the signal by odd reflection.

    Odd reflection turns a truncated beat at the edge into a step, so detection sets ``mirror`` for even reflection.
    The upper cutoff is capped at the Nyquist frequency. Short or undersampled signals return an empty array.
    """
    half_width = math.floor(3 * fs / 10) // 2
    high = min(high, fs / 2)
    if half_width == 0 or high <= low or len(mv) <= 2 * half_width:
        return np.empty(0)
    k = np.arange(-half_width, half_width + 1)
    taps = (
        high * np.sinc(2 * high * k / fs) - low * np.sinc(2 * low * k / fs)
    ) * np.hamming(len(k))
    taps /= taps @ np.cos(np.pi * (low + high) * k / fs)
    padded = np.pad(
        mv, 2 * half_width, mode="reflect", reflect_type="even" if mirror else "odd"
    )
    return np.convolve(padded, np.convolve(taps, taps), mode="valid")


def _find_r_peaks(mv: np.ndarray, fs: float) -> np.ndarray:
    """Return sorted R-peak indices, using the highest sample of each QRS complex."""
    qrs_signal = zero_phase_filter(mv, fs, *_QRS_BAND_HZ, mirror=True)
    if len(qrs_signal) == 0:
        return np.empty(0, np.int32)
    radius = max(1, int(_SLOPE_WINDOW_S * fs / 2))
    envelope = np.convolve(
        np.abs(np.gradient(qrs_signal)), np.ones(2 * radius + 1), mode="same"
    )
    candidates = _find_dominant_peaks(envelope, int(_REFRACTORY_S * fs))
    slopes = np.diff(mv[_window_indices(candidates, 2 * radius, len(mv))])
    smaller_slopes, larger_slopes = np.sort(
        [slopes.max(axis=1), -slopes.min(axis=1)], axis=0
    )
    # A QRS complex has both a rising and a falling edge. A single edge indicates a baseline shift.
    has_both_edges = smaller_slopes > _MIN_RETURN_RATIO * larger_slopes
    candidates = candidates[has_both_edges]
    max_slopes = larger_slopes[has_both_edges]
    qrs_indices = _detect_qrs_across_gain_changes(candidates, max_slopes, envelope, fs)
    windows = _window_indices(candidates[qrs_indices], 2 * radius, len(mv))
    return np.unique(
        windows[np.arange(len(windows)), mv[windows].argmax(axis=1)]
    ).astype(np.int32)


def _window_indices(centres: np.ndarray, radius: int, length: int) -> np.ndarray:
    return np.clip(centres[:, None] + np.arange(-radius, radius + 1), 0, length - 1)


def _find_dominant_peaks(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the indices of local maxima with no higher value within ``radius`` samples."""
    padded = np.pad(values, 1)
    peaks = np.flatnonzero((values > padded[:-2]) & (values >= padded[2:]))
    return peaks[
        values[peaks] >= values[_window_indices(peaks, radius, len(values))].max(axis=1)
    ]


def _detect_qrs_across_gain_changes(
    candidates: np.ndarray, slopes: np.ndarray, envelope: np.ndarray, fs: float
) -> list[int]:
    """Return the indices of candidates that are QRS complexes, allowing for abrupt amplitude changes.

    The threshold tracks only accepted beats, so much smaller beats are missed and leave a gap. Each gap is
    therefore searched again with a threshold estimated from that gap alone.
    """
    times = candidates / fs
    heights = envelope[candidates]
    duration = len(envelope) / fs

    def detect_in_range(start_s: float, end_s: float) -> list[int]:
        first, stop = np.searchsorted(times, [start_s, end_s]).tolist()
        detected = _classify_qrs_candidates(
            *(values[first:stop].tolist() for values in (times, heights, slopes))
        )
        return [first + beat for beat in detected]

    def find_gaps(
        start_s: float, detected: list[int], end_s: float
    ) -> list[tuple[float, float]]:
        edges = [start_s, *times[detected].tolist(), end_s]
        return [
            (start, stop)
            for start, stop in pairwise(edges)
            if stop - start > _RELEARN_AFTER_S
        ]

    def are_valid_beats(detected: list[int], start_s: float, end_s: float) -> bool:
        height = np.median(heights[detected])
        sharpness = np.median(slopes[detected] / heights[detected])
        return (
            height
            > _LEAST_CONTRAST
            * np.percentile(envelope[max(int(start_s * fs), 0) : int(end_s * fs)], 40)
            and np.median(slopes[detected])
            > _LEAST_STEEPNESS_SHARE * np.median(slopes[beats])
            and sharpness
            > _LEAST_SHARPNESS_SHARE * np.median(slopes[beats] / heights[beats])
        )

    beats = detect_in_range(0, duration)
    pending_gaps = find_gaps(-_T_WAVE_S, beats, duration + _T_WAVE_S) if beats else []
    while pending_gaps:
        start_s, end_s = pending_gaps.pop()
        detected = detect_in_range(start_s + _T_WAVE_S, end_s - _T_WAVE_S)
        if len(detected) >= 2 and are_valid_beats(detected, start_s, end_s):
            beats += detected
            pending_gaps += find_gaps(start_s, detected, end_s)
    return sorted(beats)


def _classify_qrs_candidates(
    times: list[float], heights: list[float], slopes: list[float]
) -> list[int]:
    """Separate QRS complexes from T waves and noise using an adaptive threshold based on recent peak heights."""
    if not times:
        return []
    initial_heights = [
        height
        for time, height in zip(times, heights)
        if time < times[0] + _HISTORY_SIZE
    ]
    n_seed_beats = max(1, int(min(times[-1] - times[0], _HISTORY_SIZE) / 2))
    beat_heights = deque(
        [float(np.median(sorted(initial_heights)[-n_seed_beats:]))] * _HISTORY_SIZE,
        maxlen=_HISTORY_SIZE,
    )
    noise_heights = deque([0.0] * _HISTORY_SIZE, maxlen=_HISTORY_SIZE)
    rr_intervals = deque([1.0] * _HISTORY_SIZE, maxlen=_HISTORY_SIZE)
    beats: list[int] = []
    search_back_index = None

    def record_beat(candidate: int) -> None:
        if beats:
            rr_intervals.append(times[candidate] - times[beats[-1]])
        beat_heights.append(heights[candidate])
        beats.append(candidate)

    for i, (time, height) in enumerate(zip(times, heights)):
        if search_back_index is not None and time - times[
            beats[-1]
        ] > _SEARCH_BACK_INTERVALS * _median_high(rr_intervals):
            record_beat(search_back_index)
            search_back_index = None
        noise_level = _median_high(noise_heights)
        threshold = noise_level + _THRESHOLD_FRACTION * (
            _median_high(beat_heights) - noise_level
        )
        in_t_wave_window = bool(beats) and time - times[beats[-1]] < _T_WAVE_S
        if height > threshold and not (
            in_t_wave_window and slopes[i] < slopes[beats[-1]] / 2
        ):
            record_beat(i)
            search_back_index = None
            continue
        noise_heights.append(height)
        if (
            beats
            and not in_t_wave_window
            and height
            > (
                threshold / 2
                if search_back_index is None
                else heights[search_back_index]
            )
        ):
            search_back_index = i
    return beats


def _median_high(values: deque) -> float:
    return sorted(values)[len(values) // 2]


def _make_segment_udf(
    func: Callable[[np.ndarray, float], np.ndarray],
    element_type: str,
    arrow_element_type: pa.DataType,
) -> Callable:
    def apply(signals: pa.Array, sampling_rates: pa.Array) -> pa.Array:
        return pa.array(
            map_segments(func, signals, sampling_rates), pa.list_(arrow_element_type)
        )

    return arrow_udf(apply, f"array<{element_type}>")
