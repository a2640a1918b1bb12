"""Plans for each stage of the heart-rate pipeline and for signal quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    element_at,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
)

from wardwave.functions.columns import finite_or_null
from wardwave.functions.sql import register_functions
from wardwave.functions.vectors import vector_sum
from wardwave.functions.waveform import NOISE_FLOOR_MV
from wardwave.jobs.loading import backfill_heart_rates
from wardwave.operators import beats, continuity, leads, segments
from wardwave.operators.metadata import attach_sampling_rate
from wardwave.plans import terms
from wardwave.plans.base import plan, load_sampling_rates
from wardwave.schemas import LEADS, HR_COLUMNS
from wardwave.sources.chunked import heart_rate_table
from wardwave.sources.dataset import load, table_path
from wardwave.sources.scratch import scratch_path


@plan
def bundle_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group samples by patient and one-minute window, collecting each lead into a time-ordered array."""
    return _load_bundles(spark, data_dir)


BUNDLE_SAMPLES_SQL = """
SELECT signame, date_trunc('minute', time) AS window_start, count(*) AS n_samples, list(ecg1 ORDER BY time) AS ecg1,
       list(ecg2 ORDER BY time) AS ecg2, list(ecg3 ORDER BY time) AS ecg3
FROM signal_samples GROUP BY ALL
"""


@plan
def require_min_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's one-minute windows that have enough samples to produce a heart-rate row."""
    return segments.require_min_samples(_load_bundles(spark, data_dir)).drop(*LEADS)


REQUIRE_MIN_SAMPLES_SQL = """
SELECT signame, date_trunc('minute', time) AS window_start, count(*) AS n_samples
FROM signal_samples GROUP BY ALL HAVING count(*) >= 4
"""


@plan
def to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time-ordered segment per patient, minute and lead; return its endpoints and total variation."""
    abs_diffs = transform(
        "signal",
        lambda mv, i: coalesce(
            finite_or_null(F.abs(mv - get("signal", i - 1))), lit(0.0)
        ),
    )
    return _load_minute_segments(spark, data_dir).select(
        "signame",
        "window_start",
        "lead",
        "n_samples",
        get("signal", 0).alias("first_mv"),
        element_at("signal", -1).alias("last_mv"),
        vector_sum(abs_diffs).alias("path_mv"),
    )


TO_SEGMENTS_SQL = f"""
WITH {terms.LEAD_VALUES_CTE}, stepped AS (
    SELECT *, date_trunc('minute', time) AS window_start,
           abs(mv::DOUBLE - lag(mv::DOUBLE) OVER (PARTITION BY signame, window_start, lead ORDER BY time)) AS step
    FROM lead_values
)
SELECT signame, window_start, lead, count(*) AS n_samples, arg_min(mv, time)::DOUBLE AS first_mv,
       arg_max(mv, time)::DOUBLE AS last_mv, coalesce(sum(step) FILTER (isfinite(step)), 0) AS path_mv
FROM stepped GROUP BY ALL HAVING count(*) >= 4
"""


@plan
def amplitude_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag segments that cannot yield a heart rate because of low amplitude or non-finite values."""
    return segments.amplitude_gate(_load_strips(spark, data_dir)).select(
        "segment_id", "max_mv", "passes"
    )


AMPLITUDE_GATE_SQL = """
SELECT segment_id, list_max([x FOR x IN signal IF isfinite(x)]) AS max_mv,
       coalesce(list_bool_and([isfinite(x) FOR x IN signal]) AND max_mv >= 0.2::DOUBLE, false) AS passes
FROM lead_segments
"""


@plan
def bandpass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band-pass filter each segment to 3-45 Hz, attenuating baseline drift and mains hum without shifting beats."""
    return segments.bandpass(_load_strips(spark, data_dir)).select(
        "segment_id", posexplode_outer("signal").alias("idx", "mv")
    )


@plan
def drop_low_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each segment's samples above 0.05 mV in magnitude, with their original and new indices."""
    filtered = segments.drop_low_amplitude(_load_strips(spark, data_dir))
    return filtered.select(
        "segment_id",
        posexplode(arrays_zip("kept_idx", "signal")).alias("new_idx", "kept"),
    ).select(
        "segment_id",
        "new_idx",
        col("kept.kept_idx").alias("idx"),
        col("kept.signal").alias("mv"),
    )


DROP_LOW_AMPLITUDE_SQL = f"""
WITH {terms.BEATS_CTE}
SELECT segment_id, (row_number() OVER (PARTITION BY segment_id ORDER BY idx) - 1)::INT AS new_idx, idx, mv
FROM points WHERE NOT isnan(mv) AND abs(mv) > 0.05::DOUBLE
"""


@plan
def detect_rpeaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect R peaks in the stored signal per patient, minute and lead."""
    detections = segments.detect_rpeaks(
        attach_sampling_rate(
            _load_minute_segments(spark, data_dir), load_sampling_rates(spark, data_dir)
        )
    )
    return detections.select(
        "signame",
        "window_start",
        "lead",
        "gated",
        size("peaks").alias("n_peaks"),
        "peaks",
    )


@plan
def correct_rpeaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each approximate beat annotation to the signal's local maximum."""
    return beats.correct_rpeaks(_load_marked_strips(spark, data_dir))


_NEARBY_CTE = """nearby AS (
    SELECT segment_id, peak_idx, fs, n, unnest(range(peak_idx - w, peak_idx + w + 1)) AS idx
    FROM (SELECT *, floor(fs / 20)::BIGINT AS w FROM beats)
)"""

CORRECT_RPEAKS_SQL = f"""
WITH {terms.BEATS_CTE}, {_NEARBY_CTE}, moved AS (
    SELECT segment_id, first(idx ORDER BY mv DESC, idx)::INT AS target
    FROM nearby LEFT JOIN points USING (segment_id, idx)
    GROUP BY segment_id, peak_idx HAVING bool_and(coalesce(isfinite(mv), false))
)
SELECT segment_id, target AS peak_idx, count(*) AS n_marks FROM moved GROUP BY ALL
"""


@plan
def extract_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the signal from 0.2 s before to 0.4 s after each annotated beat."""
    return beats.template_samples(
        beats.extract_heartbeats(_load_marked_strips(spark, data_dir))
    )


def _templates(source_table: str) -> str:
    return f"""templates AS (
    SELECT t.segment_id, peak_idx, rel_idx::INT AS rel_idx, mv
    FROM (SELECT *, unnest(range(-floor(fs / 5)::BIGINT, floor(2 * fs / 5)::BIGINT)) AS rel_idx FROM {source_table}
          WHERE peak_idx >= floor(fs / 5) AND peak_idx + floor(2 * fs / 5) <= n) t
    JOIN points p ON p.segment_id = t.segment_id AND idx = peak_idx + rel_idx
)"""


EXTRACT_HEARTBEATS_SQL = (
    f"WITH {terms.BEATS_CTE}, {_templates('beats')} SELECT * FROM templates"
)


@plan
def median_beat_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of each segment's aligned beat templates."""
    return beats.median_beat_template(_load_marked_strips(spark, data_dir))


MEDIAN_BEAT_TEMPLATE_SQL = f"""
WITH {terms.BEATS_CTE}, {_NEARBY_CTE}, aligned AS (
    SELECT DISTINCT segment_id, fs, n, first(idx ORDER BY mv DESC, idx) AS peak_idx
    FROM nearby JOIN points USING (segment_id, idx)
    WHERE segment_id NOT IN (SELECT segment_id FROM points WHERE NOT isfinite(mv))
    GROUP BY segment_id, fs, n, nearby.peak_idx
), {_templates("aligned")}
SELECT segment_id, rel_idx, count(*) AS n_beats, median(mv) AS mv FROM templates GROUP BY ALL
"""


@plan
def instantaneous_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute beat-to-beat heart rates from the annotated beats, dropping implausible values."""
    return beats.instantaneous_hr(_load_beats(spark, data_dir))


INSTANTANEOUS_HR_SQL = f"WITH {terms.BEATS_CTE} SELECT * FROM beat_rates"


@plan
def smooth_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each segment's beat-to-beat heart rates with a centred three-point moving average."""
    return beats.smooth_hr(beats.instantaneous_hr(_load_beats(spark, data_dir))).drop(
        "hr"
    )


SMOOTH_HR_SQL = f"""
WITH {terms.BEATS_CTE}
SELECT segment_id, peak_idx, (coalesce(lag(hr) OVER w, hr) + hr + coalesce(lead(hr) OVER w, hr)) / 3 AS smooth_hr
FROM beat_rates WINDOW w AS (PARTITION BY segment_id ORDER BY peak_idx)
"""


@plan
def mean_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's mean heart rate from its annotated beats, or -1 if it has no valid rates."""
    return beats.mean_hr(
        beats.instantaneous_hr(_load_beats(spark, data_dir)),
        _load_strips(spark, data_dir),
    )


MEAN_HR_SQL = f"""
WITH {terms.BEATS_CTE}
SELECT segment_id, count(r.hr) AS n_rates, coalesce(avg(r.hr), -1) AS hr
FROM lead_segments LEFT JOIN beat_rates r USING (segment_id) GROUP BY segment_id
"""


@plan
def beat_interval_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heart-rate variability per segment from the RR intervals of its annotated beats."""
    return beats.beat_interval_variability(_load_beats(spark, data_dir))


BEAT_INTERVAL_VARIABILITY_SQL = f"""
WITH {terms.BEATS_CTE}, kept AS (
    SELECT segment_id, peak_idx - d AS opening, peak_idx, 1000 * d::DOUBLE / fs AS rr FROM intervals
    WHERE rr BETWEEN 300 AND 1500
)
SELECT a.segment_id, count(*) AS n_intervals, avg(a.rr) AS mean_rr_ms, stddev_samp(a.rr) AS sdrr_ms,
       sqrt(avg((a.rr - b.rr) ** 2)) AS rmssd_ms
FROM kept a LEFT JOIN kept b ON a.segment_id = b.segment_id AND a.opening = b.peak_idx
GROUP BY ALL HAVING count(*) >= 2
"""


@plan
def lead_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw segment's heart rate by amplitude gating, filtering, beat detection and averaging."""
    return segments.lead_heart_rate(_load_strips(spark, data_dir)).select(
        "segment_id", "hr"
    )


@plan
def lead_heart_rate_quiet_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's heart rate with and without dropping low-amplitude samples before detection."""
    baseline = segments.lead_heart_rate(
        _load_strips(spark, data_dir)
    ).withColumnRenamed("hr", "whole_signal_hr")
    return segments.lead_heart_rate(baseline, drop_below=NOISE_FLOOR_MV).select(
        "segment_id", "hr", "whole_signal_hr"
    )


@plan
def patient_rates_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review segments per patient and lead in Spark SQL, using the ``lead_heart_rate`` UDF."""
    register_functions(spark)
    query = """
        SELECT signame, lead, count(*) AS n_strips, count_if(NOT passes) AS n_gated, count_if(hr > 0) AS n_rated,
               min(hr) FILTER (WHERE hr > 0) AS min_hr,
               avg(hr) FILTER (WHERE hr > 0) AS mean_hr,
               max(hr) FILTER (WHERE hr > 0) AS max_hr
        FROM (SELECT signame, lead, passes, lead_heart_rate(signal, fs) AS hr FROM {strips})
        GROUP BY signame, lead
    """
    return spark.sql(
        query, strips=segments.amplitude_gate(load(spark, data_dir, "lead_segments"))
    )


@plan
def heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty heart-rate table from the stored samples, and return it."""
    target_path = scratch_path(spark, "rates")
    backfill_heart_rates(
        spark,
        table_path(data_dir, "signal_samples"),
        table_path(data_dir, "metadata_files"),
        target_path,
    )
    return (
        heart_rate_table(spark, target_path)
        .read()
        .select("signame", "time", "batchnum", "n_samples", *HR_COLUMNS)
    )


@plan
def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the beat detector against the manual annotations for each segment."""
    return beats.detector_agreement(_load_marked_strips(spark, data_dir))


@plan
def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each patient's signal, since missing samples distort heart rates."""
    return continuity.signal_gaps(
        load(spark, data_dir, "signal_samples"), load_sampling_rates(spark, data_dir)
    )


SIGNAL_GAPS_SQL = f"""
WITH {terms.SAMPLING_RATES_CTE}, pairs AS (
    SELECT signame, lag(time) OVER (PARTITION BY signame ORDER BY time) AS gap_start, time AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) * coalesce(fs, 360) AS millionths
    FROM signal_samples LEFT JOIN rates USING (signame)
)
SELECT signame, gap_start, gap_end, floor(millionths / 1e6 + 0.5)::BIGINT - 1 AS n_missing
FROM pairs WHERE millionths > 1500000
"""


@plan
def signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lead per minute and classify it as unreadable, flat, weak, off-scale or OK."""
    return leads.signal_quality(load(spark, data_dir, "signal_samples"))


SIGNAL_QUALITY_SQL = f"""
WITH {terms.LEAD_VALUES_CTE}
SELECT signame, date_trunc('minute', time) AS window_start, lead, count(*) AS n_samples,
       count(*) - count(x) AS n_unreadable, count(*) FILTER (abs(x) > 2.5) AS n_off_scale,
       min(x) AS min_mv, max(x) AS max_mv, sqrt(avg(x::DOUBLE ** 2)) AS rms_mv,
       CASE WHEN n_unreadable > 0 THEN 'unreadable' WHEN min_mv = max_mv THEN 'flat'
            WHEN max_mv < 0.2::DOUBLE THEN 'weak' WHEN n_off_scale > 0 THEN 'off_scale' ELSE 'ok' END AS status
FROM (SELECT *, {terms.finite("mv")} AS x FROM lead_values) GROUP BY signame, window_start, lead
"""


@plan
def flatline_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least one second in which a lead is constant, such as when an electrode detaches."""
    return continuity.flatline_episodes(load(spark, data_dir, "signal_samples"))


FLATLINE_EPISODES_SQL = f"""
WITH {terms.LEAD_VALUES_CTE}, flagged AS (
    SELECT *, if(mv = lag(mv) OVER w AND epoch_us(time) - epoch_us(lag(time) OVER w) <= 100000, 0, 1) AS starts
    FROM lead_values WINDOW w AS (PARTITION BY signame, lead ORDER BY time)
), runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY signame, lead ORDER BY time) AS run FROM flagged
)
SELECT signame, lead, min(time) AS start_time, max(time) AS end_time, count(*) AS n_samples, min(runs.mv) AS mv
FROM runs WHERE isfinite(runs.mv) GROUP BY signame, lead, run HAVING end_time >= start_time + INTERVAL 1 SECOND
"""


@plan
def resample_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all patients' signals to a common 250 Hz grid without interpolating across gaps."""
    return continuity.resample_leads(load(spark, data_dir, "signal_samples"))


def _interpolate_lead_sql(lead: str) -> str:
    current_mv = terms.finite(f"{lead}::DOUBLE")
    next_mv = terms.finite(f"later.{lead}::DOUBLE")
    return f"if(tick = t0, {current_mv}, {current_mv} + ({next_mv} - {current_mv}) * (tick - t0) / (t1 - t0)) AS {lead}"


RESAMPLE_LEADS_SQL = f"""
WITH pairs AS (
    SELECT *, lead(s) OVER (PARTITION BY signame ORDER BY time) AS later FROM signal_samples s
), spans AS (
    SELECT *, epoch_us(time) AS t0, epoch_us(later.time) AS t1 FROM pairs
), ticks AS (
    SELECT *, unnest(range((t0 + 3999) // 4000 * 4000, if(t1 - t0 <= 25000, t1, t0 + 1), 4000)) AS tick FROM spans
)
SELECT signame, make_timestamp(tick) AS time, {", ".join(map(_interpolate_lead_sql, LEADS))} FROM ticks
"""


@plan
def amplitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate voltage percentiles per patient and lead for scaling charts and tuning the amplitude threshold."""
    return leads.amplitude_quantiles(load(spark, data_dir, "signal_samples"))


@plan
def reconstruct_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress lead II on leads I and III per patient to detect swapped cables."""
    return leads.reconstruct_lead(load(spark, data_dir, "signal_samples"))


def _load_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.bundle_samples(load(spark, data_dir, "signal_samples"))


def _load_minute_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.to_segments(
        segments.require_min_samples(_load_bundles(spark, data_dir))
    )


def _load_strips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "lead_segments").select("segment_id", "fs", "signal")


def _load_marked_strips(spark: SparkSession, data_dir: str) -> DataFrame:
    return beats.with_marked_peaks(
        _load_strips(spark, data_dir), load(spark, data_dir, "beat_marks")
    )


def _load_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    return beats.marked_beats(
        _load_strips(spark, data_dir), load(spark, data_dir, "beat_marks")
    )
