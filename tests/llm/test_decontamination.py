import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    documents,
    reference_overlap,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, create_df, collect_sorted_rows
from wardwave.llm import queries
from wardwave.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    measure_contamination,
)
from wardwave.session import settings


def make_benchmark_df(spark, items):
    return create_df(spark, items, "item_id long, text string")


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_measures_and_drops_contamination_in_known_examples(spark):
    items = [
        (10, make_numbered_words(0, 20)),
        (9, make_numbered_words(7, 20)),
        (9, make_numbered_words(7, 20)),
        (3, "École DU soir"),
        (None, "lonely"),
    ]
    items += [(4, None), (5, "?!")]
    cases = [
        (make_numbered_words(0, 12), (12, 0, [], False)),
        (make_numbered_words(0, 13).upper().replace(" ", "_,\n"), (13, 13, [10], True)),
        (f"x {make_numbered_words(5, 20)} y", (17, 15, [9, 10], True)),
        (
            f"{make_numbered_words(0, 6)} x {make_numbered_words(7, 19)}",
            (19, 0, [], False),
        ),
        ("x " * 247 + make_numbered_words(0, 13), (260, 13, [10], True)),
        ("x " * 248 + make_numbered_words(0, 13), (261, 13, [10], False)),
        ("École du soir; école du soir", (6, 3, [3], True)),
        ("lonely lonely", (2, 2, [], True)),
        (f"{make_numbered_words(0, 13)} " * 3000, (39_000, 39_000, [10], True)),
        (None, (0, 0, [], False)),
        ("", (0, 0, [], False)),
    ]
    docs_df = with_conflicting_columns(documents(spark, [text for text, _ in cases]))
    overlap_df = measure_contamination(
        docs_df,
        make_benchmark_df(spark, items).selectExpr("*", "1 AS doc_id", "2 AS words"),
    )
    assert collect_sorted_rows(overlap_df) == [
        (doc_id, *expected) for doc_id, (_, expected) in enumerate(cases)
    ]
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(docs_df) if not cases[row[0]][1][3]
    ]


@pytest.mark.parametrize(
    ("rule", "threshold"),
    [
        (ContaminationConfig(), "10m"),
        (ContaminationConfig(window_words=8, shingle_words=2, bitmap_order=1), "-1"),
    ],
)
def test_overlap_matches_brute_force_on_small_vocabulary(spark, rule, threshold):
    rng = random.Random(5)

    def make_random_text(n_words):
        return " ".join(rng.choices("abc", weights=[8, 4, 1], k=n_words))

    items = [
        (item_id, make_random_text(size))
        for item_id, size in enumerate([4, 5, 6, 9, 12, 13, 13, 14, 30, 60, 60])
    ]
    word_offsets = [0, 1, 5] * 30
    texts = [
        f"{make_random_text(rng.randrange(40))} {rng.choice(items)[1][2 * offset :]} {make_random_text(offset)}"
        for offset in word_offsets
    ]
    texts += EDGE_CASE_TEXTS
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = collect_sorted_rows(
            measure_contamination(
                documents(spark, texts), make_benchmark_df(spark, items), rule
            )
        )
    assert [row[1:4] for row in actual] == list(
        reference_overlap(texts, items, rule.window_words)
    )


def test_rows_with_null_or_duplicate_ids_are_evaluated_independently(spark):
    docs_df = documents(
        spark, ["leak", "leak", "fine", "leak", "fine"], ids=[1, 1, 1, None, None]
    )
    benchmark_df = make_benchmark_df(spark, [(0, "leak")])
    actual = collect_sorted_rows(
        measure_contamination(docs_df, benchmark_df), "doc_id", "n_hit"
    )
    assert actual == [(None, 0), (None, 1), (1, 0), (1, 1), (1, 1)]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "text"
    ) == [(None, "fine"), (1, "fine")]


def test_empty_tables(spark):
    assert (
        measure_contamination(
            documents(spark, []), make_benchmark_df(spark, [(0, "a")])
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        measure_contamination(documents(spark, ["a b"]), make_benchmark_df(spark, []))
    ) == [(0, 2, 0, [], False)]


def test_overlap_report_matches_reference_sql(spark, ward_dir):
    report = queries.benchmark_overlap(spark, ward_dir).toArrow()
    assert_tables_equal(report, query_corpus(ward_dir, queries.BENCHMARK_OVERLAP_SQL))
    assert any(report["contaminated"].to_pylist())
