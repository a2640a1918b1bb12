"""Plans for the ward monitor's views."""

from pyspark.sql import DataFrame, SparkSession

from wardwave.functions import rates
from wardwave.jobs.monitor import current_snapshot
from wardwave.operators import monitor
from wardwave.plans import terms
from wardwave.plans.base import plan
from wardwave.sources.dataset import load, table_path


@plan
def monitor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active patient's last ten seconds of samples with their current heart rate."""
    return current_snapshot(
        spark, table_path(data_dir, "signal_samples"), table_path(data_dir, "inst_hr")
    )


MONITOR_SNAPSHOT_SQL = f"""
WITH {terms.RECENT_SAMPLES_CTE}, {terms.CURRENT_HR_CTE}
SELECT signame, r.time, row_number() OVER (PARTITION BY signame ORDER BY r.time, r.id) AS pos, ecg1, ecg2, ecg3, avg_hr
FROM recent r LEFT JOIN current_hr USING (signame)
"""


@plan
def latest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten seconds of stored samples across all patients."""
    return monitor.latest_samples(load(spark, data_dir, "signal_samples")).drop("id")


LATEST_SAMPLES_SQL = f"WITH {terms.RECENT_SAMPLES_CTE} SELECT batchnum, signame, time, ecg1, ecg2, ecg3 FROM recent"


@plan
def sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each active patient's samples in the last ten seconds."""
    return monitor.sample_counts(load(spark, data_dir, "signal_samples"))


SAMPLE_COUNTS_SQL = f"WITH {terms.RECENT_SAMPLES_CTE} SELECT signame, count(*) AS n_samples FROM recent GROUP BY signame"


@plan
def list_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients with recent samples or any heart-rate reading."""
    return monitor.list_patients(
        load(spark, data_dir, "signal_samples"), load(spark, data_dir, "inst_hr")
    )


LIST_PATIENTS_SQL = f"""
WITH {terms.RECENT_SAMPLES_CTE}
SELECT signame, signame IN (SELECT signame FROM recent) AS has_recent_samples,
       signame IN (SELECT signame FROM inst_hr) AS has_hr
FROM (SELECT signame FROM recent UNION SELECT signame FROM inst_hr)
"""


@plan
def silent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients no longer shown on the monitor because they have no recent samples."""
    return monitor.silent_patients(
        load(spark, data_dir, "signal_samples"), load(spark, data_dir, "inst_hr")
    )


SILENT_PATIENTS_SQL = f"""
WITH {terms.CURRENT_HR_CTE}, seen AS (
    SELECT signame, max(time) AS last_time, epoch_us(max(max(time)) OVER ()) - epoch_us(max(time)) AS silent_us
    FROM signal_samples GROUP BY signame
)
SELECT signame, last_time, silent_us, avg_hr FROM seen LEFT JOIN current_hr USING (signame) WHERE silent_us >= 10000000
"""


@plan
def average_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each row's three per-lead heart rates, both as shown on the monitor and excluding failed leads."""
    return load(spark, data_dir, "inst_hr").select(
        "id",
        rates.average_hr().alias("avg_hr"),
        rates.count_valid_leads().alias("n_valid"),
        rates.average_hr(skip_missing=True).alias("valid_avg_hr"),
    )


AVERAGE_HR_SQL = f"""
SELECT id, {terms.AVG_HR} AS avg_hr, {terms.N_VALID_LEADS} AS n_valid, trunc({terms.VALID_LEAD_MEAN})::INT AS valid_avg_hr
FROM inst_hr
"""


@plan
def latest_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest heart-rate reading by timestamp."""
    return monitor.latest_hr(load(spark, data_dir, "inst_hr")).select(
        "signame", "id", "time", "batchnum", "avg_hr"
    )


LATEST_HR_SQL = f"WITH {terms.CURRENT_HR_CTE} SELECT signame, id, time, batchnum, avg_hr FROM current_hr"


@plan
def latest_hr_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's readings from their highest-numbered batch, including ties."""
    return monitor.latest_hr_by_batch(load(spark, data_dir, "inst_hr"))


LATEST_HR_BY_BATCH_SQL = f"""
SELECT DISTINCT batchnum, signame, time, hr1, hr2, hr3, {terms.AVG_HR} AS avg_hr FROM inst_hr
QUALIFY batchnum = max(batchnum) OVER (PARTITION BY signame)
"""


@plan
def hr_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's average heart rate as a time series."""
    return monitor.hr_series(load(spark, data_dir, "inst_hr"))


HR_SERIES_SQL = f"""
SELECT signame, row_number() OVER (PARTITION BY signame ORDER BY time, batchnum, id) AS pos, time,
       {terms.AVG_HR} AS avg_hr
FROM inst_hr
"""


@plan
def lead_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one time-ordered voltage series per patient and lead."""
    return monitor.lead_traces(load(spark, data_dir, "signal_samples"))


LEAD_TRACES_SQL = f"""
WITH {terms.LEAD_VALUES_CTE}
SELECT signame, lead, row_number() OVER (PARTITION BY signame, lead ORDER BY time, id) AS pos, time, mv FROM lead_values
"""


@plan
def trace_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each trace to its min, max, first and last values per 250 ms bucket, preserving peaks."""
    envelope = monitor.trace_envelope(load(spark, data_dir, "signal_samples"))
    return envelope.select(
        "signame",
        "lead",
        "bucket_start",
        "n_values",
        "min_mv",
        "max_mv",
        "first_mv",
        "last_mv",
    )


TRACE_ENVELOPE_SQL = f"""
WITH {terms.LEAD_VALUES_CTE}
SELECT signame, lead, {terms.span("time", 0.25)} AS bucket_start, count(*) AS n_values, min(mv) AS min_mv,
       max(mv) AS max_mv, arg_min(mv, time) AS first_mv, arg_max(mv, time) AS last_mv
FROM lead_values WHERE isfinite(mv) GROUP BY ALL
"""


@plan
def samples_with_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each stored sample to the patient's latest heart rate at or before its timestamp."""
    samples = load(spark, data_dir, "signal_samples").select("signame", "time")
    return monitor.with_hr_as_of(samples, load(spark, data_dir, "inst_hr")).drop(
        "hr_batchnum"
    )


SAMPLES_WITH_HR_SQL = f"""
WITH newest AS (
    SELECT signame, id AS hr_id, time AS hr_time, {terms.AVG_HR} AS avg_hr FROM inst_hr
    QUALIFY row_number() OVER (PARTITION BY signame, time ORDER BY batchnum DESC, id DESC) = 1
)
SELECT s.signame, time, hr_id, hr_time, avg_hr
FROM signal_samples s ASOF LEFT JOIN newest h ON s.signame = h.signame AND time >= hr_time
"""
