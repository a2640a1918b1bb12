"""DuckDB expressions and common table expressions shared by the plans' SQL queries."""

TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
UTC_OFFSET_PATTERN = r"[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
NUMBER = r"[ \t\r\n]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*"


def finite(expr: str) -> str:
    """Return SQL that evaluates to ``expr`` if it is finite and to NULL otherwise."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def decimal(expr: str, sql_type: str = "FLOAT") -> str:
    """Return SQL that parses a string as a finite decimal number, or NULL if invalid."""
    return finite(f"try_cast(regexp_extract({expr}, '^{NUMBER}$', 1) AS {sql_type})")


def parse_integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses a string as an integer, or NULL if invalid."""
    return f"try_cast(regexp_extract({expr}, '^[+-]?[0-9]+$') AS {sql_type})"


def to_eastern_time(timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp to the hospital's local time (US Eastern)."""
    return f"timezone('America/New_York', timezone('UTC', {timestamp}))"


def format_eastern_time(timestamp: str) -> str:
    """Return SQL that formats a UTC timestamp as in a message: Eastern time with a UTC offset."""
    local_time = to_eastern_time(timestamp)
    return (
        f"replace(strftime({local_time}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
        f" || printf('-%02d:00', date_diff('hour', {local_time}, {timestamp}))"
    )


def recording_time(line_index: str) -> str:
    """Return SQL for the timestamp of a line in a recording. Requires ``fs`` from the ``rates`` CTE."""
    elapsed_us = f"floor(({line_index} + 1) * 1e6 / coalesce(fs, 360) + 0.5)::BIGINT"
    return f"(TIMESTAMP '2024-11-03 05:59:59' + to_microseconds({elapsed_us}))"


def span(timestamp: str, seconds: float) -> str:
    """Return SQL for the start of the tumbling window of length ``seconds`` that contains ``timestamp``."""
    width_us = int(seconds * 1_000_000)
    return f"make_timestamp(epoch_us({timestamp}) // {width_us} * {width_us})"


_HR_SUM = (
    "(greatest(hr1, 0)::DOUBLE + greatest(hr2, 0)::DOUBLE + greatest(hr3, 0)::DOUBLE)"
)
N_VALID_LEADS = "((hr1 > 0)::INT + (hr2 > 0)::INT + (hr3 > 0)::INT)"
VALID_LEAD_MEAN = f"({_HR_SUM} / nullif({N_VALID_LEADS}, 0))"
AVG_HR = f"trunc({_HR_SUM} / 3)::INT"

MESSAGES_CTE = f"""decoded AS (
    SELECT msg_id, shard, arrived_at, value, len(f)::INT AS n_fields, f[1] AS signame,
           CASE WHEN regexp_full_match(f[2], '{TIMESTAMP_PATTERN}{UTC_OFFSET_PATTERN}')
                THEN try_cast(f[2][:-7] AS TIMESTAMP)
                     - to_minutes(try_cast(f[2][-6:-4] AS INT) * 60 + try_cast(f[2][-6] || f[2][-2:] AS INT))
           END AS time,
           {decimal("f[3]")} AS ecg1, {decimal("f[4]")} AS ecg2, {decimal("f[5]")} AS ecg3
    FROM (SELECT *, string_split(value, ',') AS f FROM ecg_messages)
), judged AS (
    SELECT *, CASE WHEN coalesce(value, '') = '' THEN 'empty'
                   WHEN n_fields <> 5 THEN 'field_count'
                   WHEN length(signame) NOT BETWEEN 1 AND 50 THEN 'bad_name'
                   WHEN time IS NULL THEN 'bad_time'
                   WHEN ecg1 IS NULL OR ecg2 IS NULL OR ecg3 IS NULL THEN 'bad_lead' END AS reject_reason
    FROM decoded
), valid AS (
    SELECT * FROM judged WHERE reject_reason IS NULL
), first_valid AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY signame, time ORDER BY arrived_at, msg_id) = 1
)"""

SAMPLING_RATES_CTE = f"""documents AS (
    SELECT file_name[:-14] AS signame,
           CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN try_cast(content AS JSON) END AS doc
    FROM metadata_files WHERE ends_with(file_name, '_metadata.txt')
), rates AS (
    SELECT * FROM (SELECT signame, {decimal("(doc ->> 'fs')", "DOUBLE")} AS fs FROM documents) WHERE fs > 0
)"""

MANIFEST_CTE = r"""listed AS (
    SELECT * FROM (SELECT regexp_replace(line, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS signame FROM manifest_lines)
    WHERE signame <> ''
)"""

FILE_LINES_CTE = """file_lines AS (
    SELECT file_name[:-13] AS signame, line_no, string_split(line, ',') AS f
    FROM signal_lines WHERE ends_with(file_name, '_signals.txt')
)"""

RECENT_SAMPLES_CTE = """recent AS (
    SELECT * FROM signal_samples WHERE time > (SELECT max(time) FROM signal_samples) - INTERVAL 10 SECOND
)"""

CURRENT_HR_CTE = f"""current_hr AS (
    SELECT *, {AVG_HR} AS avg_hr FROM inst_hr
    QUALIFY row_number() OVER (PARTITION BY signame ORDER BY time DESC, batchnum DESC, id DESC) = 1
)"""

READINGS_CTE = f"""first_writes AS (
    SELECT * FROM inst_hr QUALIFY row_number() OVER (PARTITION BY signame, time ORDER BY id) = 1
), readings AS (
    SELECT signame, time, {VALID_LEAD_MEAN} AS hr FROM first_writes WHERE {N_VALID_LEADS} > 0
)"""

LEAD_VALUES_CTE = """lead_values AS (
    SELECT id, signame, time, unnest(['ecg1', 'ecg2', 'ecg3']) AS lead, unnest([ecg1, ecg2, ecg3]) AS mv
    FROM signal_samples
)"""

BEATS_CTE = """points AS (
    SELECT segment_id, (generate_subscripts(signal, 1) - 1)::INT AS idx, unnest(signal) AS mv FROM lead_segments
), beats AS (
    SELECT DISTINCT segment_id, peak_idx, fs, n
    FROM beat_marks JOIN (SELECT segment_id, fs, len(signal) AS n FROM lead_segments) USING (segment_id)
    WHERE peak_idx BETWEEN 0 AND n - 1
), intervals AS (
    SELECT *, peak_idx - lag(peak_idx) OVER (PARTITION BY segment_id ORDER BY peak_idx) AS d FROM beats
), beat_rates AS (
    SELECT segment_id, peak_idx, 60 * fs / d AS hr FROM intervals WHERE 60 * fs / d BETWEEN 40 AND 200
)"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'
ARCHIVE_CTE = f"""dump_lines AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{6}}')
                THEN [CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END
                      FOR x IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS f
    FROM archive_lines
), archived AS (
    SELECT * FROM (
        SELECT file_name, line_no, {parse_integer("f[1]")} AS id, {parse_integer("f[2]")} AS batchnum, f[3] AS signame,
               try_cast(f[4] AS TIMESTAMP) AS time,
               {decimal("f[5]")} AS ecg1, {decimal("f[6]")} AS ecg2, {decimal("f[7]")} AS ecg3
        FROM dump_lines
        WHERE line_no > 0 AND f[3] <> '' AND regexp_full_match(f[4], '{TIMESTAMP_PATTERN}')
          AND list_bool_and([regexp_full_match(x, '({NUMBER})?') FOR x IN f[5:7]])
    ) WHERE id IS NOT NULL AND batchnum IS NOT NULL AND time IS NOT NULL
)"""
