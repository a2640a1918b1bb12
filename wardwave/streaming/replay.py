"""Replay recorded input through a streaming job, to reprocess data or test restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from wardwave.sources.topic import FolderFeed
from wardwave.streaming.runner import run_to_completion


def with_pieces(df: DataFrame, order_col: Column, n_pieces: int) -> DataFrame:
    """Add a ``piece`` column that splits rows into ``n_pieces`` approximate quantiles of ``order_col``, numbered from 0."""
    quantiles = [i / n_pieces for i in range(1, n_pieces)]
    boundaries = (
        quantiles
        and df.select(percentile_approx(order_col, quantiles, 20 * n_pieces)).first()[0]
    )
    return df.withColumn(
        "piece",
        sum(
            ((order_col >= boundary).cast("int") for boundary in boundaries or ()),
            lit(0),
        ),
    )


def replay(
    start: Callable[[], StreamingQuery],
    n_pieces: int,
    *inputs: tuple[FolderFeed, DataFrame],
) -> None:
    """Publish the inputs one ``piece`` at a time, running the job after each piece until it has caught up.

    Each input is read and written once, regardless of the number of pieces, and ends with its last piece. ``start`` must
    start the job without a trigger interval, so the query resumes from its checkpoint for every piece after the first.
    """
    for publishers in zip(*[feed.hold_back(df, n_pieces) for feed, df in inputs]):
        for publish in publishers:
            publish()
        run_to_completion(start)
