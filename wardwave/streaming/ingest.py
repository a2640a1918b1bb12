"""Streaming ingestion of samples from the topic, optionally with monitor snapshots or table maintenance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from wardwave.functions.times import MINUTE, from_micros, micros
from wardwave.jobs.loading import next_batchnum, store_messages
from wardwave.jobs.maintenance import RETENTION, archive_and_expire
from wardwave.jobs.monitor import publish_snapshot
from wardwave.operators.messages import validate_messages
from wardwave.operators.monitor import TRAILING
from wardwave.sources.chunked import quarantine_table
from wardwave.sources.files import Folder
from wardwave.sources.scratch import cached
from wardwave.sources.stored import is_database_location, open_samples
from wardwave.sources.topic import is_before_end_of_input, open_topic
from wardwave.streaming.runner import BATCH_INTERVAL, for_each_batch

MAINTENANCE_PERIOD = 5 * MINUTE


def ingest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    interval: timedelta | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Write the first valid message per patient and timestamp, and quarantine invalid messages.

    Messages are deduplicated against the target table, so the stream keeps no per-sample state.
    """
    writer = _IngestWriter(spark, target, quarantine, checkpoint)
    return for_each_batch(
        _read_validated_messages(spark, source), writer, checkpoint, interval
    )


def monitor_stream(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    heart_rates: str,
    snapshots: str,
    checkpoint: str,
    interval: timedelta | None = BATCH_INTERVAL,
    trailing: timedelta = TRAILING,
) -> StreamingQuery:
    """Ingest each micro-batch, then publish a monitor snapshot of the latest chunks and current heart rates."""
    writer = _IngestWriter(spark, target, quarantine, checkpoint)

    def ingest_and_publish(messages: DataFrame, batch_id: int) -> None:
        writer(messages, batch_id)
        publish_snapshot(
            writer.table.read_newest(trailing), heart_rates, snapshots, trailing
        )

    return for_each_batch(
        _read_validated_messages(spark, source),
        ingest_and_publish,
        checkpoint,
        interval,
    )


def ingest_with_maintenance(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    archive: str,
    checkpoint: str,
    interval: timedelta | None = BATCH_INTERVAL,
    period: timedelta = MAINTENANCE_PERIOD,
    keep: timedelta = RETENTION,
) -> StreamingQuery:
    """Ingest samples, archiving and expiring data whenever arrival time crosses a multiple of ``period``.

    Each maintenance run sees exactly the messages that arrived before it. A final run follows the end of the input.
    """
    if is_database_location(target):
        raise ValueError("only a chunked table can be archived and expired")
    maintenance_cycle = _MaintenanceCycle(
        _IngestWriter(spark, target, quarantine, checkpoint),
        archive,
        checkpoint,
        period,
        keep,
    )
    return for_each_batch(
        _read_validated_messages(spark, source), maintenance_cycle, checkpoint, interval
    )


def _read_validated_messages(spark: SparkSession, source: str) -> DataFrame:
    return validate_messages(open_topic(source).stream(spark))


class _IngestWriter:
    """Writes micro-batches. Batch numbers start above the table's maximum and continue across restarts."""

    def __init__(
        self, spark: SparkSession, target: str, quarantine: str, checkpoint: str
    ):
        self.table = open_samples(spark, target)
        self._quarantine = quarantine_table(spark, quarantine)
        self._first = Folder(spark, checkpoint).remember(
            "first_batchnum", lambda: next_batchnum(self.table)
        )

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        store_messages(
            messages.filter(is_before_end_of_input("arrived_at")),
            self.table,
            self._quarantine,
            self._first + batch_id,
        )


class _MaintenanceCycle:
    """Splits micro-batches at the scheduled maintenance times, which are tracked in epoch microseconds.

    Each run writes two checkpoint markers. ``begun`` records the batch ID once all messages before the run are
    written, so replaying that batch does not reinsert expired samples. ``done`` prevents the run from repeating.
    """

    def __init__(
        self,
        writer: _IngestWriter,
        archive: str,
        checkpoint: str,
        period: timedelta,
        keep: timedelta,
    ):
        self._ingest = writer
        self._archive = archive
        self._period = micros(period)
        self._keep = keep
        self._notes = Folder(writer.table.spark, f"{checkpoint}/maintenance")
        self._last_done = max(map(int, self._notes.names("done")), default=None)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        with cached(messages):
            self._store_and_maintain(messages, batch_id)

    def _store_and_maintain(self, messages: DataFrame, batch_id: int) -> None:
        arrival_us = unix_micros("arrived_at")
        is_message = is_before_end_of_input("arrived_at")
        min_arrival_us, max_arrival_us, input_ended = messages.agg(
            F.min(when(is_message, arrival_us)),
            F.max(when(is_message, arrival_us)),
            bool_or(~is_message),
        ).first()
        is_replay = (
            self._last_done is not None
            and self._notes.read_note(f"begun/{self._last_done}") == batch_id
        )
        pending = (
            messages.filter(arrival_us >= self._last_done) if is_replay else messages
        )
        for run_us in self._runs_due(
            min_arrival_us, max_arrival_us, bool(input_ended), is_replay
        ):
            if not self._notes.exists(f"begun/{run_us}"):
                self._ingest(pending.filter(arrival_us < run_us), batch_id)
                self._notes.write_note(f"begun/{run_us}", batch_id)
            archive_and_expire(
                self._ingest.table, self._archive, from_micros(run_us), self._keep
            )
            self._notes.write_note(f"done/{run_us}", batch_id)
            self._last_done, pending = run_us, messages.filter(arrival_us >= run_us)
        self._ingest(pending, batch_id)

    def _runs_due(
        self,
        min_arrival_us: int | None,
        max_arrival_us: int | None,
        input_ended: bool,
        is_replay: bool,
    ) -> range:
        if self._last_done is not None:
            next_run_us = self._last_done + self._period
        else:
            next_run_us = self._notes.remember(
                "first_run",
                lambda: None if min_arrival_us is None else self._after(min_arrival_us),
            )
        if max_arrival_us is not None:
            return range(
                next_run_us,
                (self._after(max_arrival_us) if input_ended else max_arrival_us) + 1,
                self._period,
            )
        if input_ended and next_run_us is not None and not is_replay:
            return range(next_run_us, next_run_us + 1)
        return range(0)

    def _after(self, timestamp_us: int) -> int:
        return (timestamp_us // self._period + 1) * self._period
