"""Group samples into segments, detect R-peaks and compute heart rates.

A segment is one lead of one patient over one short window: a row with ``signal`` and ``fs``. The window
bounds its size regardless of recording length, and Spark distributes the segments across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from wardwave.functions import qrs
from wardwave.functions.columns import evaluate_once, floor_div
from wardwave.functions.rates import NO_RATE, mean_beat_rate, plausible_rates
from wardwave.functions.times import (
    MINUTE,
    add_duration,
    time_bucket_index,
    time_bucket_start,
)
from wardwave.functions.vectors import vector_sum
from wardwave.functions.waveform import (
    GATE_THRESHOLD_MV,
    PEAK_TOLERANCE_S,
    NOISE_FLOOR_MV,
    TEMPLATE_AFTER_S,
    TEMPLATE_BEFORE_S,
    all_finite,
    finite_max,
    exceeds_noise_floor,
    passes_amplitude_gate,
    seconds_to_samples,
)
from wardwave.operators.messages import with_row_labels
from wardwave.operators.metadata import attach_sampling_rate
from wardwave.operators.ordering import block_offsets
from wardwave.schemas import LEADS, HR_COLUMNS

# Windows with fewer samples than this produce no heart-rate row.
MIN_SAMPLES = 4

_TEMPLATE_MARGINS = (TEMPLATE_BEFORE_S, TEMPLATE_AFTER_S)


def bundle_samples(
    samples: DataFrame, window: timedelta = MINUTE, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Group samples by patient, ``extra_keys`` and window, collecting each lead into a time-ordered array."""
    return (
        samples.groupBy(
            "signame",
            *extra_keys,
            time_bucket_start("time", window).alias("window_start"),
        )
        .agg(
            count("*").alias("n_samples"),
            collect_list(struct("time", *LEADS)).alias("_samples"),
        )
        .withColumn("_samples", sort_array("_samples"))
        .withColumns({lead: col("_samples")[lead] for lead in LEADS})
        .drop("_samples")
    )


def require_min_samples(
    bundles: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Keep only bundles with at least ``min_samples`` samples."""
    return bundles.filter(col("n_samples") >= min_samples)


def to_segments(bundles: DataFrame) -> DataFrame:
    """Unpivot each bundle into three segments, each with its ``lead`` and full ``signal`` as an array of doubles."""
    segments = bundles.unpivot(
        [name for name in bundles.columns if name not in LEADS],
        list(LEADS),
        "lead",
        "signal",
    )
    return segments.withColumn("signal", col("signal").cast("array<double>"))


def amplitude_gate(
    segments: DataFrame, threshold: float = GATE_THRESHOLD_MV
) -> DataFrame:
    """Add ``max_mv`` and ``passes``. Failing segments are kept so that they can be reported without a rate."""
    return segments.withColumns(
        {
            "max_mv": finite_max("signal"),
            "passes": passes_amplitude_gate("signal", threshold),
        }
    )


def bandpass(
    segments: DataFrame, low: float = qrs.LOW_HZ, high: float = qrs.HIGH_HZ
) -> DataFrame:
    """Apply a zero-phase band-pass filter from ``low`` to ``high`` Hz to ``signal``.

    Drops segments that have non-finite values, have a Nyquist frequency at or below ``high``, or are no
    longer than three filter lengths.
    """
    if not 0 < low < high:
        raise ValueError(f"the band needs 0 < low < high, not {low} and {high}")
    n_taps = seconds_to_samples(0.3).bitwiseOR(1)
    valid_df = segments.filter(
        (col("fs") > 2 * high) & (size("signal") / 3 > n_taps) & all_finite("signal")
    )
    return valid_df.withColumn(
        "signal", qrs.bandpass_filter(col("signal"), col("fs"), low, high)
    )


def drop_low_amplitude(
    segments: DataFrame, noise_floor: float = NOISE_FLOOR_MV
) -> DataFrame:
    """Remove low-amplitude samples from ``signal``; ``kept_idx`` holds the original indices of those remaining."""
    positions = transform(
        "signal", lambda mv, i: when(exceeds_noise_floor(mv, noise_floor), i)
    )
    return segments.withColumns(
        {
            "kept_idx": array_compact(positions),
            "signal": F.filter(
                "signal", lambda mv: exceeds_noise_floor(mv, noise_floor)
            ),
        }
    )


def detect_rpeaks(
    segments: DataFrame, threshold: float = GATE_THRESHOLD_MV
) -> DataFrame:
    """Add ``gated`` (failed the amplitude gate) and ``peaks`` (R-peak indices, empty for a gated segment)."""
    return segments.withColumns(
        {
            "gated": ~passes_amplitude_gate("signal", threshold),
            "peaks": _detect_peaks("signal", threshold),
        }
    )


def lead_heart_rate(
    segments: DataFrame,
    threshold: float = GATE_THRESHOLD_MV,
    drop_below: float | None = None,
) -> DataFrame:
    """Add ``hr``, the mean rate of the beats whose template fits entirely in the segment, or -1 if unavailable.

    ``drop_below`` removes filtered samples up to that many mV before detection. This shortens the RR
    intervals and overestimates the rate; it exists for comparison with readings computed that way.
    """
    return segments.withColumn(
        "hr",
        mean_beat_rate(
            _detect_peaks("signal", threshold, drop_below, _TEMPLATE_MARGINS), "fs"
        ),
    )


def heart_rate(
    samples: DataFrame,
    fs_lookup: DataFrame,
    window: timedelta = MINUTE,
    threshold: float = GATE_THRESHOLD_MV,
    drop_below: float | None = None,
) -> DataFrame:
    """Compute one heart-rate table row per patient and window, with each lead's rate as in :func:`lead_heart_rate`.

    ``time`` is the window end and ``batchnum`` is the window index since the Unix epoch, so batch and
    streaming jobs produce the same values. The samples are shuffled once.
    """
    bundles = attach_sampling_rate(
        require_min_samples(bundle_samples(samples, window)), fs_lookup
    )
    hr_exprs = [
        mean_beat_rate(
            _detect_peaks(lead, threshold, drop_below, _TEMPLATE_MARGINS), "fs"
        )
        for lead in LEADS
    ]
    return _build_hr_rows(bundles, window, hr_exprs)


def heart_rate_in_blocks(
    samples: DataFrame,
    fs_lookup: DataFrame,
    window: timedelta,
    by: str,
    threshold: float = GATE_THRESHOLD_MV,
    block: int = 1 << 18,
    overlap: int = 1 << 14,
) -> DataFrame:
    """Like :func:`heart_rate`, but windowed on the column ``by``; one window may hold days of a patient's signal.

    Beats are detected in the overlapping blocks from :func:`signal_blocks`. Each beat-to-beat rate is attributed
    to the block whose core (non-overlap) range contains the later beat, and the amplitude gate applies to the
    whole window. With a single block, the result matches :func:`heart_rate`.
    """
    blocks_df = attach_sampling_rate(
        signal_blocks(samples, window, by, block, overlap), fs_lookup
    )

    def get_core_rates(peaks: Column) -> Column:
        core_mask = transform(
            peaks,
            lambda peak: (peak >= col("first_own")) & (peak < col("first_own") + block),
        )
        return array_compact(
            zip_with(
                core_mask,
                plausible_rates(peaks, "fs"),
                lambda in_core, rate: when(in_core, rate),
            )
        )

    rates_by_lead = {
        lead: evaluate_once(
            _detect_peaks(lead, -math.inf, None, _TEMPLATE_MARGINS), get_core_rates
        )
        for lead in LEADS
    }
    block_rates_df = blocks_df.withColumns(
        {f"_{lead}": beat_rates for lead, beat_rates in rates_by_lead.items()}
    )

    def aggregate_lead_rate(lead: str) -> Column:
        passes_gate = bool_and(all_finite(lead)) & (F.max(array_max(lead)) >= threshold)
        mean_rate = try_divide(F.sum(vector_sum(f"_{lead}")), F.sum(size(f"_{lead}")))
        return coalesce(when(passes_gate, mean_rate), lit(NO_RATE)).alias(
            f"{lead}_rate"
        )

    n_samples = F.sum("n_own").alias("n_samples")
    windows_df = block_rates_df.groupBy("signame", "window_start").agg(
        n_samples, *map(aggregate_lead_rate, LEADS)
    )
    return _build_hr_rows(
        require_min_samples(windows_df), window, [col(f"{lead}_rate") for lead in LEADS]
    )


def signal_blocks(
    samples: DataFrame, window: timedelta, by: str, block: int, overlap: int
) -> DataFrame:
    """Window each patient's samples on the column ``by`` and split into time-ordered blocks of ``block`` samples per lead.

    A block's ``n_own`` core samples start at index ``first_own``, with up to ``overlap`` samples of padding on
    either side. Samples are first bundled by event-time minute, and the blocks are sliced from those bundles.
    """
    keys = ["signame", "_window"]
    minute_bundles = bundle_samples(
        samples.withColumn("_window", time_bucket_start(by, window)),
        MINUTE,
        ["_window"],
    )
    bundle_sizes = minute_bundles.select(
        *keys, "window_start", col("n_samples").alias("count")
    )
    bundle_start = col("_offset")
    bundle_end = col("_offset") + col("n_samples")
    block_indices = sequence(
        greatest(floor_div(bundle_start - overlap, block), lit(0)),
        floor_div(bundle_end - 1 + overlap, block),
    )
    core_start = col("_block") * block
    slice_start = greatest(core_start - overlap, bundle_start)
    slice_end = least(core_start + block + overlap, bundle_end)
    lead_slices = [
        F.slice(
            lead,
            (slice_start - bundle_start + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        ).alias(lead)
        for lead in LEADS
    ]
    n_core_samples = greatest(
        least(core_start + block, bundle_end) - greatest(core_start, bundle_start),
        lit(0),
    )
    return (
        minute_bundles.join(
            block_offsets(bundle_sizes, keys, ["window_start"]), [*keys, "window_start"]
        )
        .withColumn("_block", explode(block_indices))
        .groupBy(*keys, "_block")
        .agg(
            F.sum(n_core_samples).alias("n_own"),
            sort_array(collect_list(struct(bundle_start, *lead_slices))).alias(
                "_parts"
            ),
        )
        .filter(col("n_own") > 0)
        .select(
            "signame",
            col("_window").alias("window_start"),
            least(core_start, lit(overlap)).alias("first_own"),
            "n_own",
            *[flatten(col("_parts")[lead]).alias(lead) for lead in LEADS],
        )
    )


def _build_hr_rows(
    windows_df: DataFrame, window: timedelta, hr_exprs: Sequence[Column]
) -> DataFrame:
    timestamped_df = windows_df.withColumn("time", add_duration("window_start", window))
    return with_row_labels(
        timestamped_df, time_bucket_index("window_start", window)
    ).select(
        "id",
        "batchnum",
        "signame",
        "time",
        *[hr.cast("float").alias(name) for hr, name in zip(hr_exprs, HR_COLUMNS)],
        "n_samples",
    )


def _detect_peaks(
    signal_col: str,
    threshold: float,
    drop_below: float | None = None,
    margins: tuple[float, float] = (PEAK_TOLERANCE_S, PEAK_TOLERANCE_S),
) -> Column:
    # Spark evaluates a UDF even in an untaken branch, so null out signals that fail the gate before the call.
    valid_signal = when(passes_amplitude_gate(signal_col, threshold), col(signal_col))
    return coalesce(
        qrs.detect_r_peaks(valid_signal, col("fs"), margins, drop_below), array()
    )
