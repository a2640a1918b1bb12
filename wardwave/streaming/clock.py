"""Watermark tracking based on the slowest input shard.

Spark's watermark follows the fastest shard and silently drops late rows from slower ones. Here a window
closes once every shard has passed it. An idle or lagging shard holds back the watermark only up to a limit. Rows
that then miss their window are counted in the log and stored in :func:`late_rows_table`.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from wardwave.functions.times import DAY, MINUTE, SECOND, micros
from wardwave.schemas import HEART_RATES, MESSAGES
from wardwave.sources.chunked import ChunkedTable
from wardwave.sources.files import Folder, OwnedEntries
from wardwave.sources.scratch import cached
from wardwave.sources.topic import END_OF_INPUT, is_before_end_of_input
from wardwave.sources.versions import Versions
from wardwave.streaming.runner import BatchHandler

log = logging.getLogger(__name__)

# How far a shard may lag behind the fastest one before windows close without it.
MAX_SHARD_LAG = MINUTE
# Allowed lateness for out-of-order rows within a shard.
OUT_OF_ORDER_TOLERANCE = 2 * SECOND
# A timestamp, in microseconds, earlier than all data.
_INITIAL_WATERMARK = -END_OF_INPUT


@dataclass(frozen=True)
class InputSpec:
    """The schema, key columns, event-time column and optional shard column of an input stream."""

    schema: str
    keys: tuple[str, ...]
    time: str
    shard: str | None = None


TOPIC_INPUT = InputSpec(
    MESSAGES, ("arrived_at", "shard", "msg_id"), "arrived_at", "shard"
)
HEART_RATE_INPUT = InputSpec(HEART_RATES, ("signame", "time", "id"), "time")


@dataclass(frozen=True)
class BatchWatermarks:
    """The watermarks, in microseconds, at the start (``before``) and end (``now``) of a micro-batch."""

    before: int
    now: int

    def closes(self, close_time: Column) -> Column:
        """Return a predicate for whether a window with this ``close_time`` closes in this batch."""
        return (close_time > self.before) & (close_time <= self.now)


def late_rows_table(
    spark: SparkSession, checkpoint: str, source: InputSpec = TOPIC_INPUT
) -> ChunkedTable:
    """The input rows that reached a job only after their window had closed."""
    return ChunkedTable(
        spark, f"{checkpoint}/late", source.schema, source.keys, source.time, DAY
    )


class ShardWatermarkTracker:
    """Tracks event-time progress per shard. State is checkpointed per batch, so a replay closes the same windows."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        source: InputSpec,
        shard_lag: timedelta,
    ):
        self.source, self._lag = source, micros(shard_lag)
        self._notes = Folder(spark, f"{checkpoint}/clock")
        self._own = OwnedEntries(self._notes)
        self._late = late_rows_table(spark, checkpoint, source)

    def advance(
        self,
        batch_df: DataFrame,
        batch_id: int,
        late_row_filter: Callable[[DataFrame, int], DataFrame],
    ) -> BatchWatermarks:
        """Advance the watermark. ``late_row_filter(df, watermark)`` selects rows whose window had closed by then."""
        state = self._notes.read_note(str(batch_id - 1)) or {
            "shards": {},
            "first": END_OF_INPUT,
            "closed": _INITIAL_WATERMARK,
        }
        event_time = unix_micros(self.source.time)
        prev_watermark = state["closed"]
        shard_ranges = (
            batch_df.groupBy(self.source.shard or lit("all"))
            .agg(F.min(event_time), F.max(event_time))
            .collect()
        )
        for shard, min_time, max_time in shard_ranges:
            state["shards"][str(shard)] = max(
                max_time, state["shards"].get(str(shard), max_time)
            )
            state["first"] = min(min_time, state["first"])
        if any(min_time < prev_watermark for _, min_time, _ in shard_ranges):
            self._set_aside(
                late_row_filter(
                    batch_df.filter(event_time < prev_watermark), prev_watermark
                )
            )
        state["closed"] = max(
            prev_watermark, self._passed(list(state["shards"].values()), state["first"])
        )
        self._notes.remember(self._own.claim(str(batch_id)), lambda: state)
        self._own.discard(str(batch_id - 3))
        return BatchWatermarks(prev_watermark, state["closed"])

    def _passed(self, shard_max_times: list[int], min_event_time: int) -> float:
        if END_OF_INPUT in shard_max_times:
            return END_OF_INPUT
        lag_cutoff = max(shard_max_times, default=-math.inf) - self._lag
        # Until the input spans the maximum shard lag, a shard with no rows yet may just be lagging.
        if self.source.shard is None or lag_cutoff < min_event_time:
            return lag_cutoff
        return max(lag_cutoff, min(shard_max_times) - micros(OUT_OF_ORDER_TOLERANCE))

    def _set_aside(self, late_df: DataFrame) -> None:
        if count := late_df.count():
            self._late.append_new(late_df)
            log.warning(
                "%d rows came after their window had closed; they are in %s",
                count,
                self._late.folder.path,
            )


def make_late_row_filter(close_time: Column) -> Callable[[DataFrame, int], DataFrame]:
    """Build a ``late_row_filter`` selecting rows whose ``close_time`` (microseconds) is at or before the watermark."""
    return lambda df, watermark: df.filter(close_time <= watermark)


def make_stateful_handler(
    spark: SparkSession,
    checkpoint: str,
    tracker: ShardWatermarkTracker,
    close_time: Column,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame, BatchWatermarks], DataFrame],
) -> BatchHandler:
    """Build a batch handler that keeps small partial aggregates of open windows as state between micro-batches.

    A row is late if the previous watermark has reached its ``close_time``. Other rows are aggregated and merged into
    the state. ``finalize``, which must be idempotent, then writes the closed windows and returns the state to retain.
    """
    state_store = Versions(spark, f"{checkpoint}/open", keep=3)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermarks = tracker.advance(
            batch_df, batch_id, make_late_row_filter(close_time)
        )
        if not state_store.has(batch_id):
            batch_agg_df = aggregate(
                batch_df.filter(
                    is_before_end_of_input(tracker.source.time)
                    & (close_time > watermarks.before)
                )
            )
            with cached(
                merge(
                    batch_agg_df.unionByName(
                        state_store.read(batch_agg_df.schema.toDDL(), before=batch_id)
                    )
                )
            ) as merged_df:
                state_store.write(finalize(merged_df, watermarks), batch_id)

    return process_batch
