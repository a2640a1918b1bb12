"""Command-line interface: ``python -m wardwave <job> --option value``. Options map to the job function's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardwave.jobs import (
    export,
    learning,
    loading,
    maintenance,
    monitor,
    publish,
    review,
    rollup,
    service,
)
from wardwave.plans.catalog import PLANS
from wardwave.session import job_session
from wardwave.sources.chunked import ChunkedTable
from wardwave.sources.parquet import write_parquet
from wardwave.sources.stored import open_existing_sample_table
from wardwave.streaming import heart_rate, ingest, readings, traffic


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a data directory."""
    return PLANS[name](spark, data_dir)


JOBS: tuple[Callable[..., Any], ...] = (
    export.export_recordings,
    export.write_record_metadata,
    export.write_signal_files,
    publish.publish_recordings,
    publish.publish_samples,
    publish.end_topic,
    loading.screen_messages,
    loading.bulk_load_recordings,
    loading.backfill_heart_rates,
    loading.restore_archives,
    maintenance.archive_snapshot,
    maintenance.archive_and_expire,
    maintenance.expire_chunks,
    maintenance.compact_into,
    review.export_event_signals,
    review.reconcile_consumers,
    monitor.current_snapshot,
    monitor.refresh_monitor,
    rollup.update_hourly_rollup,
    service.run_service,
    ingest.ingest_stream,
    ingest.monitor_stream,
    ingest.ingest_with_maintenance,
    heart_rate.heart_rate_stream,
    heart_rate.heart_rate_arrival_stream,
    readings.latest_hr_stream,
    readings.hr_alarm_stream,
    readings.hr_sliding_stream,
    readings.live_trace_hr_stream,
    traffic.record_topic,
    traffic.number_batches,
    traffic.preview_stream,
    traffic.topic_health_stream,
    traffic.signal_sessions_stream,
    learning.train_risk_model,
    learning.score_risk,
    learning.train_forecast_model,
    learning.score_forecast,
    learning.train_beat_classifier,
    learning.score_beats,
    learning.group_beats,
    query,
)

# Maps each parameter type to its argparse converter and metavar.
_ARGUMENT_PARSERS: dict[type, tuple[Callable[[str], Any], str]] = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "NUMBER"),
    timedelta: (lambda text: timedelta(seconds=float(text)), "SECONDS"),
    datetime: (datetime.fromisoformat, "ISO_TIME"),
    ChunkedTable: (str, "PATH"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in ``JOBS``."""
    parser = argparse.ArgumentParser(
        prog="wardwave", description="Bedside ECG monitoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the Spark session configured by ``spark-submit``, or in a local session."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to", None)
    if options.pop("drain", False):
        options["interval"] = None
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("wardwave").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or job_session()
    result = job(
        (
            open_existing_sample_table(spark, options.pop("table"))
            if "table" in options
            else spark
        ),
        **options,
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output_path:
        write_parquet(result, output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result:
        print(*(result if isinstance(result, list) else [result]), sep="\n")


def _add_options(subparser: argparse.ArgumentParser, job: Callable[..., Any]) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if hints[name] is SparkSession:
            continue
        converter, metavar = _ARGUMENT_PARSERS[
            (get_args(hints[name]) or [hints[name]])[0]
        ]
        default = parameter.default
        required = parameter.default is parameter.empty
        display_default = (
            f"{default.total_seconds():g}"
            if isinstance(default, timedelta)
            else default
        )
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=converter,
            metavar=metavar,
            required=required,
            default=argparse.SUPPRESS,
            choices=sorted(PLANS) if (job, name) == (query, "name") else None,
            help=None if required else f"default: {display_default}",
        )
    if hints["return"] is StreamingQuery:
        subparser.add_argument(
            "--drain", action="store_true", help="process what has arrived, then stop"
        )
    if hints["return"] is DataFrame:
        subparser.add_argument(
            "--save-to",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
