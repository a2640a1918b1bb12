"""Near-duplicate detection using SimHash, with candidate pairs pruned by the pigeonring principle.

If two fingerprints within Hamming distance ``d`` are split into ``m`` segments arranged in a ring, there is a
starting segment from which every chain of ``l`` consecutive segments has at most ``l * d / m`` differing bits (Qin and
Xiao, "Pigeonring", 2018). The leading segments of a chain have a distance threshold of zero and form the bucket key;
the remaining thresholds prune candidate pairs within a bucket before the full distance is computed.

Identical fingerprints are deduplicated first. Oversized buckets are split recursively by applying the same principle
to the bits outside the bucket key, which bounds bucket size without missing any matches.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from wardwave.functions.columns import evaluate_once
from wardwave.llm.batches import lengths_to_offsets, batch_ranges_by_size
from wardwave.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    build_star_forest,
)
from wardwave.llm.tables import materialize
from wardwave.llm.text import split_lowercase_words
from wardwave.operators.lookups import join_lookup

# Words are separated by ASCII whitespace.
SEPARATORS = string.whitespace
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Chain:
    """A pigeonring chain: a mask of bits that must match, and cumulative ``(mask, distance threshold)`` pairs."""

    equal: int
    budgets: tuple[tuple[int, int], ...]


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id`` for each document.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. ``max_bucket_size`` limits how many fingerprints are compared at
    once and does not affect the result.

    Null and blank texts get fingerprint 0, which is matched like any other. Rows with the same id are treated as one
    document with their minimum fingerprint; rows with a null id are dropped. Empty input returns an empty result.
    Other columns are ignored.
    """
    return _assign_components(
        documents, shingle_words, max_distance, max_bucket_size
    ).drop("n_rows")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_classes`` cluster, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept; only those rows are sorted by text. Rows
    with a null id are not clustered and are always kept.
    """
    clusters = _assign_components(
        documents, shingle_words, max_distance, max_bucket_size
    )
    is_duplicate = col("doc_id") != col("component_id")
    affected_ids = materialize(
        clusters.filter(is_duplicate | (col("n_rows") > 1)).select(
            "doc_id", "component_id"
        ),
        "copies",
    )
    with_id_df = documents.filter(col("doc_id").isNotNull())
    repeated_ids = affected_ids.filter(~is_duplicate)
    retained_df = documents.filter(col("doc_id").isNull()).unionByName(
        with_id_df.join(affected_ids, "doc_id", "left_anti")
    )
    if repeated_ids.isEmpty():
        return retained_df
    rank_col = "_" * (1 + max(map(len, documents.columns)))
    return retained_df.unionByName(
        with_id_df.join(
            materialize(repeated_ids, "repeated-ids"), "doc_id", "left_semi"
        )
        .withColumn(
            rank_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id, fingerprint`` for each row, using a bitwise majority vote over XXH64 word shingle hashes.

    A bit is set if it is set in more than half of the hashes, and the fingerprint is stored as a signed long. A text
    with fewer than ``shingle_words`` words is a single shingle, and a text with no words gets fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array(lit(0).cast("long")))

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _majority_bits(batch["hashes"]),
                }
            )

    hashes = evaluate_once(split_lowercase_words("text", SEPARATORS), hash_shingles)
    hashed_df = documents.select(col("doc_id").cast("long"), hashes.alias("hashes"))
    return hashed_df.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance``.

    The input must have distinct ``fingerprint`` values, each with a ``node`` id.
    """
    if not 0 <= max_distance < 32 or max_bucket_size < 1 << max_distance:
        raise ValueError(
            "max_distance must be from 0 to 31, and bucket_size at least 2 ** max_distance"
        )
    chains, bounded_dfs = [Chain(0, ())], []
    members = distinct_fingerprints.select("fingerprint", "node", lit(0).alias("chain"))
    oversized_chain_ids = [0]
    while True:
        entries = _bucket_entries(members, oversized_chain_ids, chains, max_distance)
        bucket_sizes = entries.groupBy("chain", "key").count()
        oversized_buckets = materialize(
            bucket_sizes.filter(col("count") > max_bucket_size).drop("count"),
            "crowded-buckets",
        )
        oversized_chain_ids = oversized_buckets.agg(collect_set("chain")).first()[0]
        if not oversized_chain_ids:
            break
        bounded_dfs.append(
            entries.join(oversized_buckets, ["chain", "key"], "left_anti")
        )
        members = materialize(
            entries.join(oversized_buckets, ["chain", "key"], "left_semi"),
            "crowded-members",
        )
    return (
        reduce(DataFrame.unionByName, bounded_dfs, entries)
        .repartition("chain", "key")
        .sortWithinPartitions("chain", "key")
        .mapInArrow(
            lambda batches: _link_within_buckets(batches, chains, max_distance),
            EDGES_SCHEMA,
        )
    )


def ring_chains(equal_mask: int, max_distance: int) -> Iterator[Chain]:
    """Yield chains over the bits outside ``equal_mask``. Any pair within ``max_distance`` satisfies at least one."""
    free_bits = [1 << bit for bit in range(64) if not equal_mask >> bit & 1]
    n_segments = min(2 * max_distance + 1, len(free_bits))
    segments = [
        sum(
            free_bits[
                i
                * len(free_bits)
                // n_segments : (i + 1)
                * len(free_bits)
                // n_segments
            ]
        )
        for i in range(n_segments)
    ]
    for start in range(n_segments):
        masks = accumulate(segments[start:] + segments[:start])
        prefixes = [
            (mask, length * max_distance // n_segments)
            for length, mask in enumerate(masks, 1)
        ]
        exact_match_mask = max(mask for mask, threshold in prefixes if threshold == 0)
        yield Chain(
            equal_mask | exact_match_mask,
            tuple(prefix for prefix in prefixes if 0 < prefix[1] < max_distance),
        )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, n_rows``, where ``n_rows`` is the input row count for that id."""
    row_fingerprints = compute_fingerprints(
        documents.filter(col("doc_id").isNotNull()), shingle_words
    )
    per_id_df = row_fingerprints.groupBy("doc_id").agg(
        F.min("fingerprint").alias("fingerprint"), count("*").alias("n_rows")
    )
    fingerprints = materialize(per_id_df, "fingerprints")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance, max_bucket_size)
    )
    clusters = distinct_fingerprints.join(components, "node", "left").select(
        "fingerprint", coalesce("parent", "node").alias("component_id")
    )
    # The join key can be skewed: one fingerprint may cover a large share of the corpus.
    clustered_df = join_lookup(
        fingerprints, materialize(clusters, "classes"), ["fingerprint"], "inner"
    )
    return clustered_df.select("doc_id", "fingerprint", "component_id", "n_rows")


def _bucket_entries(
    members: DataFrame, parent_ids: list[int], chains: list[Chain], max_distance: int
) -> DataFrame:
    """Assign each member to one bucket per child of its current chain. Appends the child chains to ``chains``."""
    map_entries = []
    for parent_id in sorted(parent_ids):
        children = []
        for chain in ring_chains(chains[parent_id].equal, max_distance):
            children.append(
                f"named_struct('chain', {len(chains)}, 'mask', {np.uint64(chain.equal).view(np.int64)}L)"
            )
            chains.append(chain)
        map_entries.append(f"{parent_id}, array({', '.join(children)})")
    entries = members.select(
        "fingerprint", "node", inline(expr(f"map({', '.join(map_entries)})[chain]"))
    )
    return entries.select(
        "chain",
        col("fingerprint").bitwiseAND(col("mask")).alias("key"),
        "fingerprint",
        "node",
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = hashes.value_lengths().to_numpy()
    values = hashes.flatten().to_numpy().view(np.uint64)
    offsets = lengths_to_offsets(counts)
    bit_counts = np.empty((len(counts), 64), np.int64)
    for start, stop in batch_ranges_by_size(counts, _HASH_BATCH_SIZE):
        batch = values[offsets[start] : offsets[stop]]
        batch_offsets = offsets[start:stop] - offsets[start]
        for bit in range(32):
            # Count two bit positions per sum, one in each half of the 64-bit word.
            packed_counts = np.add.reduceat(
                (batch >> bit) & 0x1_0000_0001, batch_offsets
            )
            bit_counts[start:stop, bit], bit_counts[start:stop, bit + 32] = (
                packed_counts & 0xFFFF_FFFF,
                packed_counts >> 32,
            )
    return pa.array(
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], chains: list[Chain], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges between near-duplicates in each bucket. The input must be sorted by bucket.

    A bucket can span batches, so the last bucket of each batch is carried over to the next.
    """
    entries = np.empty((4, 0), np.int64)
    for batch in batches:
        batch_entries = np.stack(
            [batch[name].to_numpy() for name in ("chain", "key", "fingerprint", "node")]
        )
        entries = np.hstack([entries, batch_entries])
        for chain_id in np.unique(entries[0]):
            _, keys, fingerprints, nodes = entries[:, entries[0] == chain_id]
            left, right = _find_near_pairs(
                keys, fingerprints.astype(np.uint64), chains[chain_id], max_distance
            )
            yield build_star_forest(nodes[left], nodes[right])
        entries = entries[:, (entries[:2] == entries[:2, -1:]).all(axis=0)]


def _find_near_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, chain: Chain, max_distance: int
) -> np.ndarray:
    """Return the index pairs that share a key, satisfy the chain's thresholds and are within ``max_distance``."""
    pairs = [np.empty((2, 0), np.int64)]
    left = np.arange(len(keys))
    bucket_end = np.searchsorted(keys, keys, side="right")
    for offset in range(1, (bucket_end - left).max()):
        left = left[left + offset < bucket_end[left]]
        candidates = left
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for mask, threshold in chain.budgets:
            within_threshold = (
                np.bitwise_count(diff_bits & np.uint64(mask)) <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        pairs.append(np.stack([matches, matches + offset]))
    return np.hstack(pairs)
