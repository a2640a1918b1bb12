"""Helpers for running streaming jobs on test micro-batches."""

from functools import reduce

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import utc_timestamp_at, create_df
from wardwave.schemas import HEART_RATES, MESSAGES
from wardwave.streaming import replay as replaying
from wardwave.streaming.runner import run_to_completion


def replay(start, *inputs):
    """Replay ``(feed, batches)`` pairs through a streaming job, where ``batches`` is a list of DataFrames."""

    def union_with_batch_index(batches):
        return reduce(
            DataFrame.union,
            (df.withColumn("piece", lit(i)) for i, df in enumerate(batches)),
        )

    n_batches = max(len(batches) for _, batches in inputs)
    replaying.replay(
        start,
        n_batches,
        *((feed, union_with_batch_index(batches)) for feed, batches in inputs)
    )


def make_message_batches(spark, *batches):
    """Create one DataFrame per list of ``(arrival, value)`` or ``(arrival, value, shard)`` tuples.

    Messages are numbered sequentially across batches.
    """
    sequence_numbers = iter(range(10**6))
    return [
        create_df(
            spark,
            [
                (next(sequence_numbers), sum(shard), utc_timestamp_at(t), value)
                for t, value, *shard in batch
            ],
            MESSAGES,
        )
        for batch in batches
    ]


def make_heart_rate_batches(spark, *batches):
    """Create one DataFrame per list of ``(time, rate)`` tuples for a single patient.

    Rows are numbered sequentially across batches.
    """
    sequence_numbers = iter(range(10**6))
    return [
        create_df(
            spark,
            [
                (next(sequence_numbers), 1, "p", utc_timestamp_at(t), hr, hr, hr)
                for t, hr in batch
            ],
            HEART_RATES,
        )
        for batch in batches
    ]


def fail_after(monkeypatch, target, name, start, call_number=1):
    """Run the job and inject a failure right after ``target.name`` has completed ``call_number`` calls."""
    original, results = getattr(target, name), []

    def failing_wrapper(*args, **kwargs):
        results.append(original(*args, **kwargs))
        if len(results) == call_number:
            raise RuntimeError("stopped by the test")
        return results[-1]

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(target, name, failing_wrapper)
        run_to_completion(start)
