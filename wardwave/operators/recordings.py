"""Filter text recordings by the manifest and parse their lines into timestamped samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    char_length,
    col,
    concat,
    count_if,
    format_string,
    get,
    left,
    lit,
    regexp_extract,
    transform,
    when,
)

from wardwave.functions.columns import ColumnOrName, is_finite
from wardwave.functions.text import (
    join_fields,
    number_to_string,
    split_fields,
    strip_whitespace,
)
from wardwave.functions.times import sample_time, format_utc_timestamp
from wardwave.operators.lookups import join_lookup
from wardwave.operators.metadata import attach_sampling_rate
from wardwave.operators.ordering import block_offsets, prevent_filter_pushdown
from wardwave.schemas import LEADS
from wardwave.sources.scratch import checkpoint_to_scratch

SIGNALS_SUFFIX = "_signals.txt"
# Field indices of the three leads in a signal file line; field 0 is ignored.
LEAD_POSITIONS = (1, 2, 3)

_RECORDING_FILE_PATTERN = r"(?s)\A(.*)_signals\.txt(?:\.([0-9]+))?\z"


def listed_records(manifest: DataFrame) -> DataFrame:
    """Return the ``signame`` from each non-blank manifest line, including duplicates."""
    return manifest.select(strip_whitespace("line").alias("signame")).filter(
        col("signame") != ""
    )


def select_records(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keep only rows whose record is listed in the manifest."""
    return join_lookup(df, listed_records(manifest).distinct(), how="left_semi")


def manifest_audit(manifest: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """For each record in any input, return its manifest line count (``n_listed``) and a presence flag per source."""
    dfs_by_source = {"n_listed": listed_records(manifest), **sources}
    tagged_dfs = [
        df.select("signame", lit(name).alias("source"))
        for name, df in dfs_by_source.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("signame")
        .agg(
            count_if(col("source") == "n_listed").alias("n_listed"),
            *[bool_or(col("source") == name).alias(name) for name in sources],
        )
    )


def signal_file_lines(lines: DataFrame) -> DataFrame:
    """The lines of the files named ``<signame>_signals.txt``, with their ``signame`` and position ``idx``."""
    file_name = col("file_name")
    return lines.filter(file_name.endswith(SIGNALS_SUFFIX)).select(
        left(file_name, char_length(file_name) - len(SIGNALS_SUFFIX)).alias("signame"),
        col("line_no").alias("idx"),
        "line",
    )


def append_recordings(lines: DataFrame) -> DataFrame:
    """Chain each ``<signame>_signals.txt`` with its continuations ``.1``, ``.2`` and so on.

    ``idx`` runs on across the files. Lines are numbered within their file already, so only the files'
    sizes are sorted, never the lines.
    """
    file_number = regexp_extract("file_name", _RECORDING_FILE_PATTERN, 2)
    parsed_cols = {
        "signame": when(
            col("file_name").rlike(_RECORDING_FILE_PATTERN),
            regexp_extract("file_name", _RECORDING_FILE_PATTERN, 1),
        ),
        "file_no": when(file_number == "", 0).otherwise(file_number.try_cast("long")),
    }
    line_counts_df = lines.groupBy("file_name").count().withColumns(parsed_cols)
    signal_files_df = prevent_filter_pushdown(line_counts_df, list(parsed_cols)).filter(
        col("signame").isNotNull()
    )
    offsets_df = checkpoint_to_scratch(
        block_offsets(signal_files_df, ["signame"], ["file_no", "file_name"])
    )
    return join_lookup(lines, offsets_df, ["file_name"], "inner").select(
        "signame", (col("_offset") + col("line_no")).alias("idx"), "file_no", "line"
    )


def split_leads(
    lines: DataFrame, positions: Sequence[int] = LEAD_POSITIONS, separator: str = ","
) -> DataFrame:
    """Add ``n_fields`` and the three leads of ``line`` as raw strings, null where the line is too short."""
    fields = split_fields("line", separator)
    lead_cols = {
        lead: get(fields, position)
        for lead, position in zip(LEADS, positions, strict=True)
    }
    return lines.withColumns({"n_fields": array_size(fields), **lead_cols})


def select_leads(
    lines: DataFrame, positions: Sequence[int] = LEAD_POSITIONS, separator: str = ","
) -> DataFrame:
    """Like :func:`split_leads`, but drop lines that are missing a lead."""
    return (
        split_leads(lines, positions, separator)
        .filter(col("n_fields") > max(positions))
        .drop("n_fields")
    )


def assign_sample_times(
    df: DataFrame, start: datetime, fs: ColumnOrName = "fs", index_offset: int = 1
) -> DataFrame:
    """Derive ``time`` from ``idx``, with index 0 falling ``index_offset`` sampling intervals after ``start``."""
    return df.withColumn("time", sample_time(col("idx") + index_offset, fs, start))


def timestamp_lines(
    lines: DataFrame, manifest: DataFrame, fs_lookup: DataFrame, start: datetime
) -> DataFrame:
    """Timestamp each line of the manifest's signal files using its index and its record's sampling rate."""
    listed_lines_df = select_records(signal_file_lines(lines), manifest)
    return assign_sample_times(
        attach_sampling_rate(listed_lines_df, fs_lookup), start
    ).select("signame", "idx", "time", "line")


def signal_file_name() -> Column:
    """Build the signal file's ``file_name`` from ``signame``."""
    return concat("signame", lit(SIGNALS_SUFFIX)).alias("file_name")


def sample_line(separator: str = ",") -> Column:
    """Format a stored sample as a signal file line: its timestamp and three leads."""
    return join_fields(
        format_utc_timestamp("time"),
        *[number_to_string(lead) for lead in LEADS],
        separator=separator,
    )


def frame_line(separator: str = " ", decimals: int = 32) -> Column:
    """Format a source frame as a signal file line: all its ``channels``, without a timestamp."""
    formatted_channels = transform(
        "channels",
        lambda mv: when(is_finite(mv), format_string(f"%.{decimals}f", mv)).otherwise(
            "nan"
        ),
    )
    return array_join(formatted_channels, separator)
