"""Operators on annotated beats: R-peak correction, template extraction and beat-to-beat heart rates.

A segment's beats are its deduplicated annotations (marks) within the signal bounds. Their count is bounded
by the signal length, so they always fit in a single task regardless of duplicate annotations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    flatten,
    get,
    inline,
    inline_outer,
    lag,
    last,
    least,
    lit,
    posexplode,
    shiftright,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    when,
)

from wardwave.functions.columns import evaluate_once, floor_div
from wardwave.functions.rates import MAX_HEART_RATE, MIN_HEART_RATE, NO_RATE, beat_rate
from wardwave.functions.waveform import (
    PEAK_TOLERANCE_S,
    TEMPLATE_AFTER_S,
    TEMPLATE_BEFORE_S,
    all_finite,
    local_argmax,
    seconds_to_samples,
    slice_signal,
    filter_peaks_in_bounds,
)
from wardwave.operators.segments import detect_rpeaks

# Annotations are grouped into pages of this many sample positions before being joined to their signal.
_PAGE_SIZE = 1 << 16


def marked_beats(segments: DataFrame, marks: DataFrame) -> DataFrame:
    """Return ``segment_id``, ``peak_idx`` and ``fs`` for each beat. Signal arrays are dropped before the join."""
    lengths = segments.select("segment_id", "fs", F.size("signal").alias("_length"))
    return _with_peaks(lengths, marks, col("_length")).select(
        "segment_id", explode("peaks").alias("peak_idx"), "fs"
    )


def with_marked_peaks(segments: DataFrame, marks: DataFrame) -> DataFrame:
    """Add the beat indices in ascending order as ``peaks``, dropping segments without beats."""
    return _with_peaks(segments, marks, F.size("signal")).filter(F.size("peaks") > 0)


def correct_rpeaks(
    marked_segments: DataFrame, tolerance: float = PEAK_TOLERANCE_S
) -> DataFrame:
    """Move each of ``peaks`` to the signal maximum within ``tolerance`` seconds, returning one row per new index.

    A beat is dropped if its search window is out of bounds or contains non-finite samples.
    """
    radius = seconds_to_samples(tolerance)

    def correct_peak(peak: Column) -> Column:
        is_valid = all_finite(slice_signal("signal", peak - radius, peak + radius))
        return when(is_valid, local_argmax("signal", peak, radius))

    corrected_peaks = array_compact(
        transform(
            filter_peaks_in_bounds("peaks", F.size("signal"), radius, radius + 1),
            correct_peak,
        )
    )
    return (
        marked_segments.select("segment_id", explode(corrected_peaks).alias("peak_idx"))
        .groupBy("segment_id", "peak_idx")
        .agg(count("*").alias("n_marks"))
    )


def extract_heartbeats(
    marked_segments: DataFrame,
    before: float = TEMPLATE_BEFORE_S,
    after: float = TEMPLATE_AFTER_S,
) -> DataFrame:
    """Extract each beat's ``template`` if it is in bounds. ``first_rel_idx`` is its start offset from the peak."""
    n_before = seconds_to_samples(before)
    n_after = seconds_to_samples(after)
    beats = transform(
        filter_peaks_in_bounds("peaks", F.size("signal"), n_before, n_after),
        lambda peak: struct(
            peak.alias("peak_idx"),
            slice_signal("signal", peak - n_before, peak + n_after - 1).alias(
                "template"
            ),
        ),
    )
    return marked_segments.select(
        "segment_id",
        "fs",
        (-n_before).try_cast("int").alias("first_rel_idx"),
        inline(beats),
    )


def template_samples(heartbeats: DataFrame) -> DataFrame:
    """Explode templates into one row per beat and ``rel_idx``, the sample offset from the peak."""
    return heartbeats.select(
        "segment_id",
        "peak_idx",
        "first_rel_idx",
        posexplode("template").alias("_offset", "mv"),
    ).select(
        "segment_id",
        "peak_idx",
        (col("first_rel_idx") + col("_offset")).alias("rel_idx"),
        "mv",
    )


def median_beat_template(marked_segments: DataFrame) -> DataFrame:
    """Compute the exact element-wise median of peak-aligned templates for each segment with an all-finite signal."""
    radius = seconds_to_samples(PEAK_TOLERANCE_S)
    aligned_peaks = array_distinct(
        transform("peaks", lambda peak: local_argmax("signal", peak, radius))
    )
    heartbeats = extract_heartbeats(
        marked_segments.filter(all_finite("signal")).withColumn("peaks", aligned_peaks)
    )
    templates = heartbeats.groupBy("segment_id", "first_rel_idx").agg(
        collect_list("template").alias("_templates")
    )

    def compute_median(sorted_values: Column) -> Column:
        n = F.size(sorted_values)
        return (
            get(sorted_values, shiftright(n - 1, 1))
            + get(sorted_values, shiftright(n, 1))
        ) / 2

    medians = transform(
        get("_templates", 0),
        lambda _, i: evaluate_once(
            sort_array(transform("_templates", lambda template: get(template, i))),
            compute_median,
        ),
    )
    return templates.select(
        "segment_id",
        "first_rel_idx",
        F.size("_templates").cast("long").alias("n_beats"),
        posexplode(medians).alias("_offset", "mv"),
    ).select(
        "segment_id",
        (col("first_rel_idx") + col("_offset")).alias("rel_idx"),
        "n_beats",
        "mv",
    )


def instantaneous_hr(
    beats: DataFrame, low: float = MIN_HEART_RATE, high: float = MAX_HEART_RATE
) -> DataFrame:
    """Compute each beat's ``hr`` from the preceding RR interval, keeping rates between ``low`` and ``high``."""
    rates = beats.select(
        "segment_id", "peak_idx", beat_rate(_rr_interval_samples(), "fs").alias("hr")
    )
    return rates.filter(col("hr").between(low, high))


def smooth_hr(rates: DataFrame, size: int = 3) -> DataFrame:
    """Add ``smooth_hr``, a centred moving average of ``size`` rates, padding each segment with its edge values."""
    if size < 1 or size % 2 == 0:
        raise ValueError(f"a centred mean needs an odd size, not {size}")
    full_window = _segment_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_hr = first("hr").over(full_window)
    last_hr = last("hr").over(full_window)
    neighbours = [
        coalesce(
            lag("hr", offset).over(_segment_window()),
            first_hr if offset > 0 else last_hr,
        )
        for offset in range(size // 2, -(size // 2) - 1, -1)
    ]
    return rates.withColumn("smooth_hr", sum(neighbours) / size)


def mean_hr(rates: DataFrame, segments: DataFrame, rate: str = "hr") -> DataFrame:
    """Return ``n_rates`` and the mean ``hr`` per segment. ``hr`` is -1 for segments without rates."""
    means = rates.groupBy("segment_id").agg(
        count("*").alias("n_rates"), avg(rate).alias("hr")
    )
    return (
        segments.select("segment_id")
        .join(means, "segment_id", "left")
        .fillna({"n_rates": 0, "hr": NO_RATE})
    )


def beat_interval_variability(
    beats: DataFrame, min_rr_ms: float = 300, max_rr_ms: float = 1500
) -> DataFrame:
    """Compute HRV metrics (mean RR, SDRR and RMSSD) for each segment with at least two in-range RR intervals."""
    rr_ms = 1000 * _rr_interval_samples().cast("double") / col("fs")
    return (
        beats.withColumn("rr", when(rr_ms.between(min_rr_ms, max_rr_ms), rr_ms))
        .withColumn("step", col("rr") - lag("rr").over(_segment_window()))
        .groupBy("segment_id")
        .agg(
            count("rr").alias("n_intervals"),
            avg("rr").alias("mean_rr_ms"),
            stddev_samp("rr").alias("sdrr_ms"),
            sqrt(avg(col("step") * col("step"))).alias("rmssd_ms"),
        )
        .filter(col("n_intervals") >= 2)
    )


def detector_agreement(marked_segments: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Count each segment's annotated beats detected within ``tolerance`` seconds, and its false detections."""
    with_detections = detect_rpeaks(marked_segments.withColumnRenamed("peaks", "marks"))

    def tag_peaks(peaks_col: str, is_mark: bool) -> Column:
        return transform(
            peaks_col,
            lambda idx: struct(idx.alias("peak_idx"), lit(is_mark).alias("is_mark")),
        )

    def has_match(is_candidate: Column) -> Column:
        candidate_idx = when(is_candidate, col("peak_idx"))
        prev_idx = F.max(candidate_idx).over(_segment_window())
        next_idx = F.min(candidate_idx).over(
            Window.partitionBy("segment_id").orderBy(desc("peak_idx"))
        )
        min_distance = least(col("peak_idx") - prev_idx, next_idx - col("peak_idx"))
        return coalesce(min_distance <= seconds_to_samples(tolerance), lit(False))

    is_mark = col("is_mark")
    is_matched = col("matched")
    return (
        with_detections.select(
            "segment_id",
            "fs",
            "gated",
            concat(tag_peaks("marks", True), tag_peaks("peaks", False)).alias("_all"),
        )
        .select("segment_id", "fs", "gated", inline_outer("_all"))
        .withColumn(
            "matched", when(is_mark, has_match(~is_mark)).otherwise(has_match(is_mark))
        )
        .groupBy("segment_id", "gated")
        .agg(
            count_if(is_mark).alias("n_marked"),
            count_if(~is_mark).alias("n_detected"),
            count_if(is_mark & is_matched).alias("n_found"),
            count_if(~is_mark & ~is_matched).alias("n_extra"),
        )
    )


def _with_peaks(
    segments: DataFrame, marks: DataFrame, signal_length: Column
) -> DataFrame:
    """Add each segment's annotations that fall within ``signal_length`` as ``peaks``.

    Annotations are shuffled in pages of bounded size, and out-of-bounds pages are dropped before merging,
    so any number of out-of-bounds annotations can be handled safely.
    """
    pages = marks.groupBy(
        "segment_id", floor_div("peak_idx", _PAGE_SIZE).alias("_page")
    ).agg(collect_set("peak_idx").alias("peaks"))
    segment_cols = [
        first(name).alias(name) for name in segments.columns if name != "segment_id"
    ]
    return (
        segments.join(pages, "segment_id")
        .filter((col("_page") * _PAGE_SIZE).between(0, signal_length - 1))
        .groupBy("segment_id")
        .agg(*segment_cols, sort_array(flatten(collect_list("peaks"))).alias("peaks"))
        .withColumn(
            "peaks", filter_peaks_in_bounds("peaks", signal_length, lit(0), lit(1))
        )
    )


def _segment_window() -> WindowSpec:
    return Window.partitionBy("segment_id").orderBy("peak_idx")


def _rr_interval_samples() -> Column:
    return col("peak_idx") - lag("peak_idx").over(_segment_window())
