"""Retrospective analysis of the full sample history, both live and archived."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wardwave.operators import archives, events
from wardwave.schemas import ADVERSE_EVENTS, HEART_RATES, SAMPLES
from wardwave.sources.dumps import read_archive
from wardwave.sources.stored import read_table
from wardwave.sources.versions import Versions


def export_event_signals(
    spark: SparkSession,
    adverse_events: str,
    samples: str,
    archive: str,
    output: str,
    before: timedelta = events.EXCERPT_MARGIN,
    after: timedelta = events.EXCERPT_MARGIN,
) -> DataFrame:
    """Publish the raw signal around each adverse event as a new version of ``output``, and return it.

    Samples are deduplicated across the dumps and the live table. Corrupt dump lines are skipped.
    """
    history_df = archives.merge_history(
        read_table(spark, samples, SAMPLES), _read_valid_archive_entries(spark, archive)
    )
    excerpts_df = events.event_signals(
        history_df, read_table(spark, adverse_events, ADVERSE_EVENTS), before, after
    )
    output_folder = Versions(spark, output)
    output_folder.write(excerpts_df)
    return output_folder.read(excerpts_df.schema.toDDL())


def reconcile_consumers(
    spark: SparkSession, samples: str, archive: str, heart_rates: str
) -> DataFrame:
    """Report whether each patient-minute of stored or archived signal has a matching heart rate."""
    return archives.reconcile_consumers(
        read_table(spark, samples, SAMPLES),
        _read_valid_archive_entries(spark, archive),
        read_table(spark, heart_rates, HEART_RATES),
    )


def _read_valid_archive_entries(spark: SparkSession, archive: str) -> DataFrame:
    return archives.good_entries(read_archive(spark, archive))
