"""Readers for a data directory that stores each of the service's tables as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from wardwave import schemas
from wardwave.operators.metadata import (
    METADATA_SUFFIX,
    parse_record_metadata,
    sampling_rates,
)
from wardwave.sources.parquet import read_parquet
from wardwave.sources.text_files import read_file_contents

TABLES = {
    "signal_samples": schemas.SAMPLES,
    "inst_hr": schemas.HEART_RATES,
    "ecg_messages": schemas.MESSAGES,
    "manifest_lines": schemas.MANIFEST_LINES,
    "signal_lines": schemas.FILE_LINES,
    "metadata_files": schemas.FILE_CONTENTS,
    "archive_lines": schemas.FILE_LINES,
    "record_headers": schemas.RECORD_HEADERS,
    "record_frames": schemas.RECORD_FRAMES,
    "lead_segments": schemas.SEGMENTS,
    "beat_marks": schemas.BEAT_ANNOTATIONS,
    "adverse_events": schemas.ADVERSE_EVENTS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return read_parquet(spark, TABLES[table_name], table_path(data_dir, table_name))


def read_record_metadata(spark: SparkSession, metadata_path: str) -> DataFrame:
    """Read one typed row per metadata file, from multi-line files, per-record directories or a table of files."""
    return parse_record_metadata(
        read_file_contents(spark, metadata_path, METADATA_SUFFIX)
    )


def read_sampling_rates(
    spark: SparkSession, metadata_path: str, patients: DataFrame | None = None
) -> DataFrame:
    """Read each record's declared sampling rate from the metadata files under ``metadata_path``.

    If ``patients`` is given, parse only the files matching its ``signame`` column instead of every historical record.
    """
    files_df = read_file_contents(
        spark, metadata_path, METADATA_SUFFIX, with_empty=False
    )
    if patients is not None:
        signames_df = patients.select("signame").distinct()
        files_df = files_df.join(
            signames_df,
            col("file_name") == concat("signame", lit(METADATA_SUFFIX)),
            "left_semi",
        )
    return sampling_rates(files_df)
