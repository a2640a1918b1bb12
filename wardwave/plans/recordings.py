"""Plans for exporting, reading, publishing and loading recordings, their metadata and the manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    forall,
    map_keys,
    map_values,
    posexplode,
    substring_index,
    when,
)

from wardwave.functions.text import parse_decimal, split_fields
from wardwave.functions.times import parse_utc
from wardwave.jobs import export, loading, publish
from wardwave.jobs.service import run_service
from wardwave.operators import metadata, recordings
from wardwave.plans import terms
from wardwave.plans.base import (
    RECORDING_START,
    plan,
    recording_input_paths,
    load_sampling_rates,
)
from wardwave.schemas import LEADS
from wardwave.sources import dataset
from wardwave.sources.chunked import sample_table
from wardwave.sources.dataset import load, table_path
from wardwave.sources.scratch import scratch_path
from wardwave.sources.text_files import (
    read_file_contents,
    read_file_lines,
    write_file_lines,
)
from wardwave.sources.topic import FolderTopic

_TAGS_CTE = r"""pieces AS (
    SELECT signame, regexp_split_to_array(comments[1], '<|>:|\*') AS p
    FROM record_headers WHERE contains(comments[1], '<')
), tags AS (
    SELECT signame, p[i] AS attr_key, arg_max(replace(p[i + 1], ' ', ''), i) AS attr_value
    FROM (SELECT *, unnest(range(2, len(p), 2)) AS i FROM pieces) GROUP BY ALL
)"""

_TIMED_CTE = f"""{terms.MANIFEST_CTE}, {terms.FILE_LINES_CTE}, {terms.SAMPLING_RATES_CTE}, timed AS (
    SELECT signame, line_no, f, {terms.recording_time("line_no")} AS time
    FROM file_lines LEFT JOIN rates USING (signame) WHERE signame IN (SELECT signame FROM listed)
)"""


@plan
def export_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the manifest's source recordings as signal and metadata files, then read the signal values back."""
    output_dir = export.export_recordings(
        spark,
        table_path(data_dir, "manifest_lines"),
        data_dir,
        scratch_path(spark, "export"),
    )
    lines = recordings.signal_file_lines(
        read_file_lines(spark, f"{output_dir}/signals")
    ).filter(col("line") != "")
    raw_values = lines.select(
        "signame",
        col("idx").alias("line_no"),
        posexplode(split_fields("line", " ")).alias("channel", "value"),
    )
    return raw_values.withColumn("value", parse_decimal(col("value"), "double"))


EXPORT_RECORDINGS_SQL = f"""
WITH {terms.MANIFEST_CTE}, frames AS (
    SELECT signame, row_number() OVER (PARTITION BY signame ORDER BY idx) - 1 AS line_no, channels FROM record_frames
    WHERE signame IN (SELECT signame FROM listed) AND signame IN (SELECT signame FROM record_headers)
)
SELECT signame, line_no, channel::INT AS channel, {terms.finite("mv")} AS value
FROM (SELECT signame, line_no, generate_subscripts(channels, 1) - 1 AS channel, unnest(channels) AS mv FROM frames)
"""


@plan
def parse_header_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse age, sex, diagnosis and any other tags from each recording's first header comment."""
    return metadata.parse_header_comments(load(spark, data_dir, "record_headers"))


PARSE_HEADER_COMMENTS_SQL = f"WITH {_TAGS_CTE} SELECT * FROM tags"


@plan
def build_record_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed export metadata for each source header, with tags overriding header fields of the same name."""
    parsed = metadata.parse_record_metadata(
        metadata.build_record_metadata(load(spark, data_dir, "record_headers"))
    )
    tag_columns = map_keys("attributes").alias("tag_keys"), map_values(
        "attributes"
    ).alias("tag_values")
    return parsed.select(
        "signame", *metadata.HEADER_FIELDS, "age", "sex", "diagnosis", *tag_columns
    )


BUILD_RECORD_METADATA_SQL = f"""
WITH {_TAGS_CTE}, tagged AS (
    SELECT signame, map_from_entries(list((attr_key, attr_value))) AS tag FROM tags GROUP BY signame
)
SELECT signame, if(tag['fs'] IS NULL, {terms.finite("fs")}, {terms.decimal("tag['fs']", "DOUBLE")}) AS fs,
       if(tag['n_sig'] IS NULL, n_sig, {terms.parse_integer("tag['n_sig']", "INT")}) AS n_sig,
       if(tag['sig_len'] IS NULL, sig_len, {terms.parse_integer("tag['sig_len']")}) AS sig_len,
       if(tag['units'] IS NULL, units, NULL) AS units, if(tag['sig_name'] IS NULL, sig_name, NULL) AS sig_name,
       tag['age'] AS age, tag['sex'] AS sex, tag['diagnosis'] AS diagnosis,
       list_sort([k FOR k IN coalesce(map_keys(tag), []) IF k NOT IN {metadata.HEADER_FIELDS}]) AS tag_keys,
       [tag[k] FOR k IN tag_keys] AS tag_values
FROM record_headers LEFT JOIN tagged USING (signame)
"""


@plan
def write_record_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one flat JSON document per header, then read the documents back as one row per key."""
    output_dir = export.write_record_metadata(
        spark, data_dir, scratch_path(spark, "metadata")
    )
    return metadata.list_document_entries(
        read_file_contents(spark, output_dir, with_empty=False)
    )


WRITE_RECORD_METADATA_SQL = f"""
WITH {_TAGS_CTE}, entries AS (
    SELECT signame, unnest(['fs', 'n_sig', 'sig_len']) AS attr_key, 'number' AS kind,
           unnest([{terms.finite("fs")}, n_sig::DOUBLE, sig_len::DOUBLE]) AS num_value, NULL AS text_value
    FROM record_headers
    UNION ALL
    SELECT signame, unnest(['units', 'sig_name']), 'list', NULL,
           unnest([array_to_string([coalesce(x, '') FOR x IN items], '|') FOR items IN [units, sig_name]])
    FROM record_headers
    UNION ALL
    SELECT signame, attr_key, 'string', NULL, attr_value FROM tags
), merged AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY signame, attr_key ORDER BY kind <> 'string') = 1
)
SELECT signame, attr_key, (row_number() OVER (PARTITION BY signame ORDER BY attr_key))::INT AS pos,
       if(num_value IS NULL AND text_value IS NULL, 'null', kind) AS kind, num_value, text_value
FROM merged
"""


@plan
def read_record_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse record metadata files into typed columns; a malformed file or field does not affect the others."""
    parsed = dataset.read_record_metadata(spark, table_path(data_dir, "metadata_files"))
    # array_join skips nulls, which would shift later elements to the wrong channels.
    joined_arrays = {
        name: when(forall(name, lambda item: item.isNotNull()), array_join(name, "|"))
        for name in ("units", "sig_name")
    }
    return parsed.withColumns(
        {**joined_arrays, "n_attributes": array_size(map_keys("attributes"))}
    ).drop("attributes")


def _json_string_field(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '{key}' END AS {key}"


def _json_string_array_field(key: str) -> str:
    only_strings = f"list_has_all(['VARCHAR'], json_type(doc, '$.{key}[*]'))"
    joined = f"array_to_string(doc ->> '$.{key}[*]', '|')"
    return f"CASE WHEN json_type(doc, '$.{key}') = 'ARRAY' AND {only_strings} THEN coalesce({joined}, '') END AS {key}"


READ_RECORD_METADATA_SQL = f"""
WITH {terms.SAMPLING_RATES_CTE}
SELECT signame, doc IS NOT NULL AS is_valid, {terms.decimal("(doc ->> 'fs')", "DOUBLE")} AS fs,
       {terms.parse_integer("(doc ->> 'n_sig')", "INT")} AS n_sig, {terms.parse_integer("(doc ->> 'sig_len')")} AS sig_len,
       {_json_string_array_field("units")}, {_json_string_array_field("sig_name")}, {_json_string_field("age")}, {_json_string_field("sex")}, {_json_string_field("diagnosis")},
       len([k FOR k IN list_distinct(json_keys(doc)) IF k NOT IN ('fs', 'n_sig', 'sig_len', 'units', 'sig_name')])::INT
           AS n_attributes
FROM documents
"""


@plan
def attach_sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored sample to its patient's sampling rate, falling back to the default."""
    samples = load(spark, data_dir, "signal_samples").select("id", "signame")
    return metadata.attach_sampling_rate(samples, load_sampling_rates(spark, data_dir))


ATTACH_SAMPLING_RATE_SQL = f"""
WITH {terms.SAMPLING_RATES_CTE}
SELECT id, signame, coalesce(r.fs, 360) AS fs, r.fs IS NULL AS is_default
FROM signal_samples LEFT JOIN rates r USING (signame)
"""


@plan
def read_signal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the signal files to disk and read them back, indexing each line by its position in the file."""
    signals_dir = scratch_path(spark, "signals")
    write_file_lines(load(spark, data_dir, "signal_lines"), signals_dir, "line_no")
    return recordings.split_leads(
        recordings.signal_file_lines(read_file_lines(spark, signals_dir))
    ).drop("line")


READ_SIGNAL_FILES_SQL = f"""
WITH {terms.FILE_LINES_CTE}
SELECT signame, line_no AS idx, len(f)::INT AS n_fields, f[2] AS ecg1, f[3] AS ecg2, f[4] AS ecg3 FROM file_lines
"""


@plan
def write_signal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each patient's stored samples as a signal file, then read the files back."""
    output_dir = export.write_signal_files(
        spark, table_path(data_dir, "signal_samples"), scratch_path(spark, "signals")
    )
    return recordings.split_leads(
        recordings.signal_file_lines(read_file_lines(spark, output_dir))
    ).select(
        "signame",
        col("idx").alias("line_no"),
        parse_utc(substring_index("line", ",", 1)).alias("time"),
        *[col(lead).try_cast("float").alias(lead) for lead in LEADS],
    )


WRITE_SIGNAL_FILES_SQL = """
SELECT signame, row_number() OVER (PARTITION BY signame ORDER BY time, id) - 1 AS line_no, time, ecg1, ecg2, ecg3
FROM signal_samples
"""


@plan
def select_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter signal-file lines to the records listed in the manifest."""
    lines = recordings.signal_file_lines(load(spark, data_dir, "signal_lines"))
    return recordings.select_records(lines, load(spark, data_dir, "manifest_lines"))


SELECT_RECORDS_SQL = f"WITH {_TIMED_CTE} SELECT signame, line_no AS idx, array_to_string(f, ',') AS line FROM timed"


@plan
def select_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three leads from each signal-file line, dropping lines with too few fields."""
    return recordings.select_leads(
        recordings.signal_file_lines(load(spark, data_dir, "signal_lines"))
    ).drop("line")


SELECT_LEADS_SQL = f"""
WITH {terms.FILE_LINES_CTE}
SELECT signame, line_no AS idx, f[2] AS ecg1, f[3] AS ecg2, f[4] AS ecg3 FROM file_lines WHERE len(f) >= 4
"""


@plan
def assign_sample_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each signal-file line's timestamp from its index and its record's sampling rate."""
    lines = recordings.signal_file_lines(load(spark, data_dir, "signal_lines"))
    lines_with_fs = metadata.attach_sampling_rate(
        lines, load_sampling_rates(spark, data_dir)
    )
    return recordings.assign_sample_times(lines_with_fs, RECORDING_START).select(
        "signame", "idx", "time"
    )


ASSIGN_SAMPLE_TIMES_SQL = f"""
WITH {terms.FILE_LINES_CTE}, {terms.SAMPLING_RATES_CTE}
SELECT signame, line_no AS idx, {terms.recording_time("line_no")} AS time
FROM file_lines LEFT JOIN rates USING (signame)
"""


@plan
def append_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each recording and its continuation files into one series with continuous timestamps."""
    concatenated = recordings.select_leads(
        recordings.append_recordings(load(spark, data_dir, "signal_lines"))
    )
    lines_with_fs = metadata.attach_sampling_rate(
        concatenated, load_sampling_rates(spark, data_dir)
    )
    return recordings.assign_sample_times(lines_with_fs, RECORDING_START).select(
        "signame", "idx", "file_no", "time", *LEADS
    )


APPEND_RECORDINGS_SQL = rf"""
WITH {terms.SAMPLING_RATES_CTE}, named AS (
    SELECT *, regexp_replace(file_name, '_signals\.txt(\.[0-9]+)?$', '') AS signame,
           coalesce(try_cast(regexp_extract(file_name, '[0-9]*$') AS BIGINT), 0) AS file_no,
           string_split(line, ',') AS f
    FROM signal_lines WHERE regexp_matches(file_name, '_signals\.txt(\.[0-9]+)?$')
), chained AS (
    SELECT *, row_number() OVER (PARTITION BY signame ORDER BY file_no, file_name, line_no) - 1 AS idx FROM named
)
SELECT signame, idx, file_no, {terms.recording_time("idx")} AS time, f[2] AS ecg1, f[3] AS ecg2, f[4] AS ecg3
FROM chained LEFT JOIN rates USING (signame) WHERE len(f) >= 4
"""


@plan
def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest against the sources, reporting which records are listed, unlisted or missing files."""
    sources = {
        "has_signal_file": recordings.signal_file_lines(
            load(spark, data_dir, "signal_lines")
        ),
        "has_metadata_file": metadata.parse_record_metadata(
            load(spark, data_dir, "metadata_files")
        ),
        "has_header": load(spark, data_dir, "record_headers"),
        "has_frames": load(spark, data_dir, "record_frames"),
    }
    return recordings.manifest_audit(load(spark, data_dir, "manifest_lines"), sources)


MANIFEST_AUDIT_SQL = f"""
WITH {terms.MANIFEST_CTE}, {terms.FILE_LINES_CTE}, {terms.SAMPLING_RATES_CTE}, everyone AS (
    SELECT signame FROM listed UNION SELECT signame FROM file_lines UNION SELECT signame FROM documents
    UNION SELECT signame FROM record_headers UNION SELECT signame FROM record_frames
)
SELECT signame, (SELECT count(*) FROM listed WHERE listed.signame = everyone.signame) AS n_listed,
       signame IN (SELECT signame FROM file_lines) AS has_signal_file,
       signame IN (SELECT signame FROM documents) AS has_metadata_file,
       signame IN (SELECT signame FROM record_headers) AS has_header,
       signame IN (SELECT signame FROM record_frames) AS has_frames
FROM everyone
"""


@plan
def publish_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the manifest's signal files as timestamped three-lead messages and return the topic contents."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    publish.publish_recordings(
        spark, *recording_input_paths(data_dir), topic.path, RECORDING_START
    )
    return topic.contents(spark).select(
        col("key").alias("signame"), col("sequence").alias("line_no"), "value"
    )


PUBLISH_RECORDINGS_SQL = f"""
WITH {_TIMED_CTE}
SELECT signame, line_no, concat_ws(',', signame, {terms.format_eastern_time("time")}, f[2], f[3], f[4]) AS value
FROM timed WHERE len(f) >= 4
"""


@plan
def bulk_load_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the manifest's signal files directly into an empty sample table and return the table."""
    work_dir = scratch_path(spark, "bulk-load")
    loading.bulk_load_recordings(
        spark,
        *recording_input_paths(data_dir),
        f"{work_dir}/samples",
        f"{work_dir}/quarantine",
        RECORDING_START,
    )
    return (
        sample_table(spark, f"{work_dir}/samples")
        .read()
        .select("signame", "time", *LEADS)
    )


BULK_LOAD_RECORDINGS_SQL = f"""
WITH {_TIMED_CTE}
SELECT signame, time, {terms.decimal("f[2]")} AS ecg1, {terms.decimal("f[3]")} AS ecg2, {terms.decimal("f[4]")} AS ecg3
FROM timed WHERE length(signame) BETWEEN 1 AND 50 AND ecg1 IS NOT NULL AND ecg2 IS NOT NULL AND ecg3 IS NOT NULL
"""


@plan
def recordings_to_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service end to end on the manifest's signal files and return a summary for each record."""
    return run_service(
        spark,
        *recording_input_paths(data_dir),
        scratch_path(spark, "service"),
        RECORDING_START,
    )
