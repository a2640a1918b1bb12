"""Distributed connected components for graphs that may not fit on a single machine.

Small-star and large-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) alternate
until every node points to the minimum node of its component. Before each iteration, tasks contract bounded chunks
of edges in memory, which eliminates most iterations. A node's full adjacency list is never collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from wardwave.llm.tables import materialize

EDGES_SCHEMA = "node long, parent long"


def connected_components(
    edges_df: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Given undirected ``node, parent`` edges, return each node with its component's minimum node as ``parent``.

    The minimum (root) nodes have no rows of their own.
    """
    edges_df = materialize(edges_df, "links")
    while True:
        forest_df = materialize(_contract_edges(edges_df, links_per_task), "forest")
        if _is_star_forest(forest_df):
            return forest_df
        edges_df = materialize(
            _large_star(materialize(_small_star(forest_df), "links")), "links"
        )


def build_star_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents[is_child]]}
    )


def _contract_edges(edges_df: DataFrame, links_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < links_per_task
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
            for chunk in (
                pa.Table.from_batches(buffer)
                .combine_chunks()
                .to_batches(links_per_task)
            ):
                yield build_star_forest(
                    chunk["node"].to_numpy(), chunk["parent"].to_numpy()
                )

    return edges_df.coalesce(
        max(1, math.ceil(edges_df.count() / links_per_task))
    ).mapInArrow(contract_partition, EDGES_SCHEMA)


def _is_star_forest(forest_df: DataFrame) -> bool:
    """Return whether every child node has degree 1."""
    endpoints_df = forest_df.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees_df.filter((col("is_child") == 1) & (col("degree") > 1)).count() == 0


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.groupBy("node").agg(F.min("parent").alias("lowest")), "lowest-parents"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    joined_df = edges_df.join(_get_min_parents(edges_df), "node")
    return joined_df.select(
        child_node.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    joined_df = edges_df.join(
        _get_min_parents(edges_df).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))
