import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_simhash_clusters,
    reference_components,
    plain_simhash,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wardwave.llm import queries
from wardwave.llm.components import EDGES_SCHEMA, connected_components
from wardwave.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_classes,
    ring_chains,
)
from wardwave.llm.tables import materialize
from wardwave.session import settings


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def is_viable(chain, diff_bits):
    return not diff_bits & chain.equal and all(
        (diff_bits & mask).bit_count() <= max_bits for mask, max_bits in chain.budgets
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_chains_cover_all_differences_within_hamming_distance(distance):
    chains = list(ring_chains(0, distance))
    for bits in combinations(range(64), distance):
        assert any(is_viable(chain, sum(1 << bit for bit in bits)) for chain in chains)


def test_chains_prune_distant_pairs_in_same_bucket():
    chain = next(ring_chains(0, 2))
    rng = random.Random(0)
    assert not any(
        is_viable(chain, rng.getrandbits(64) & ~chain.equal) for _ in range(1000)
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(2, 2048), (2, 40), (3, 150), (0, 1)]
)
def test_oversized_buckets_preserve_connectivity(spark, distance, bucket_size):
    rng = random.Random(1)
    center = rng.getrandbits(64) | 1 << 63
    neighbors = {
        center ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(3, 5)))
        for _ in range(700)
    }
    fingerprints = dict(
        enumerate([*neighbors, *(rng.getrandbits(64) for _ in range(100))])
    )
    fingerprints_df = create_df(
        spark,
        [(to_signed_int64(bits), node) for node, bits in fingerprints.items()],
        "fingerprint long, node long",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = link_fingerprints(fingerprints_df, distance, bucket_size).collect()
    assert reference_components(fingerprints, edges) == reference_simhash_clusters(
        fingerprints, distance
    )


def test_finds_components_spanning_multiple_partitions(spark):
    rng = random.Random(2)
    path = rng.sample(range(-20, 20), 40)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(100, 160)),
        (70, 71),
        (71, 70),
        (70, 71),
        (80, 80),
    ]
    rng.shuffle(edges)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_df(spark, edges, EDGES_SCHEMA), links_per_task=25
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_edge_case_texts_and_duplicates_match_brute_force(spark):
    base_text = generate_text(0, 3000)
    texts = [*EDGE_CASE_TEXTS, "a b c d", "A\tB\x0bc\r\nD", "É", "é", *[base_text] * 20]
    texts += [f"{base_text} {generate_text(n, n)}" for n in range(40)]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    clusters = reference_simhash_clusters(fingerprints)
    actual_df = near_duplicate_classes(
        with_conflicting_columns(documents(spark, texts))
    )
    assert collect_sorted_rows(actual_df) == [
        (doc_id, to_signed_int64(bits), clusters[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert len(set(clusters.values())) < len(set(fingerprints.values()))


def test_keeps_one_row_per_cluster(spark):
    docs_df = documents(
        spark,
        ["a b c", "A B C", "a b c", "other", None, " ", "a b c"],
        ids=[2, 7, 2, 3, 5, 4, None],
    )
    deduped_df = drop_near_duplicates(with_conflicting_columns(docs_df))
    assert deduped_df.dtypes == with_conflicting_columns(docs_df).dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "a b c"),
        (2, "a b c"),
        (3, "other"),
        (4, " "),
    ]


def test_duplicate_id_keeps_first_sorted_text_unless_near_duplicate(spark):
    docs_df = documents(
        spark, ["x y z", "b", "a", "x y z", "X Y Z"], ids=[1, 2, 2, 3, 3]
    ).select("text", "doc_id")
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        ("a", 2),
        ("x y z", 1),
    ]


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduped_df = drop_near_duplicates(
        materialize(
            documents(spark, [generate_text(n % 30, 40) for n in range(40)]),
            "documents",
        )
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(30))
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert "hashpartitioning" not in final_plan and "Sort" not in final_plan


def test_large_duplicate_cluster_does_not_skew_partitions(spark):
    text = when(col("id") % 2 == 0, "the same words").otherwise(
        col("id").cast("string")
    )
    docs_df = spark.range(6000).select(col("id").alias("doc_id"), text.alias("text"))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.minPartitionNum": "16",
    }
    with settings(spark, shuffle_join_conf):
        actual = (
            near_duplicate_classes(docs_df)
            .withColumn("task", spark_partition_id())
            .toArrow()
            .to_pandas()
        )
    assert len(actual) == 6000 and (actual["component_id"] == 0).sum() == 3000
    assert actual["task"].value_counts(normalize=True).max() < 0.25


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_corpus_clusters_match_brute_force(spark, ward_dir):
    fingerprints = {
        row["doc_id"]: plain_simhash(row["text"])
        for row in table(ward_dir, "documents")
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_simhash_clusters(fingerprints).items()
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, ward_dir)) == expected
