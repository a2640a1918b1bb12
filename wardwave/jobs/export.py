"""Text file export jobs. Each run publishes a new version of its output folder, superseding the previous one."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardwave.operators.lookups import join_lookup
from wardwave.operators.metadata import build_record_metadata
from wardwave.operators.recordings import (
    frame_line,
    manifest_audit,
    sample_line,
    signal_file_name,
)
from wardwave.schemas import SAMPLES
from wardwave.sources.dataset import load
from wardwave.sources.parquet import write_parquet
from wardwave.sources.scratch import cached
from wardwave.sources.stored import read_table
from wardwave.sources.text_files import (
    read_manifest,
    write_file_contents,
    write_file_lines,
)
from wardwave.sources.versions import Versions

log = logging.getLogger(__name__)

_SKIPPED_REPORT_PATH = "_reports/skipped"


def export_recordings(
    spark: SparkSession, manifest: str, source: str, output: str
) -> str:
    """Export a signal file and a metadata file from the data folder ``source`` for each recording in the manifest.

    Returns the path of the new version, which contains ``signals/``, ``metadata/`` and a report of manifest
    records with a missing header or no frames (see :func:`skipped_records`).
    """
    headers = load(spark, source, "record_headers")
    frames = load(spark, source, "record_frames")
    audit_df = manifest_audit(
        read_manifest(spark, manifest), {"has_header": headers, "has_frames": frames}
    )
    is_complete = col("has_header") & col("has_frames")
    with cached(audit_df.filter(col("n_listed") > 0)) as listed_df, Versions(
        spark, output
    ).publishing() as version_path:
        export_keys = listed_df.filter(is_complete).select("signame")
        export_df = join_lookup(frames, export_keys, how="left_semi").select(
            "*", signal_file_name()
        )
        write_file_lines(export_df, f"{version_path}/signals", "idx", line=frame_line())
        write_file_contents(
            build_record_metadata(headers.join(export_keys, "signame", "left_semi")),
            f"{version_path}/metadata",
        )
        skipped_df = listed_df.filter(~is_complete).drop("n_listed")
        write_parquet(skipped_df, f"{version_path}/{_SKIPPED_REPORT_PATH}")
        log.info(
            "skipped %d listed records without a header or frames", skipped_df.count()
        )
    return version_path


def skipped_records(spark: SparkSession, output: str) -> DataFrame:
    """Return the manifest records skipped by the latest export, with ``has_header`` and ``has_frames`` flags."""
    return spark.read.parquet(
        f"{Versions.resolve(spark, output)}/{_SKIPPED_REPORT_PATH}"
    )


def write_record_metadata(spark: SparkSession, source: str, output: str) -> str:
    """Write a metadata file for each header in the data folder ``source`` and return the new version's path."""
    with Versions(spark, output).publishing() as version_path:
        write_file_contents(
            build_record_metadata(load(spark, source, "record_headers")), version_path
        )
    return version_path


def write_signal_files(
    spark: SparkSession, samples: str, output: str, separator: str = ","
) -> str:
    """Write each patient's stored samples to a publishable signal file and return the new version's path."""
    with Versions(spark, output).publishing() as version_path:
        export_df = read_table(spark, samples, SAMPLES).select("*", signal_file_name())
        write_file_lines(
            export_df, version_path, "time", "id", line=sample_line(separator)
        )
    return version_path
