"""End-to-end tests for the corpus pipeline. The injected texts and the password are synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_packed,
    reference_simhash_clusters,
    reference_overlap,
    plain_simhash,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import create_df
from wardwave.llm.batches import SMALL_BATCHES
from wardwave.llm.secret_scan import spans_in
from wardwave.llm.tables import load, materialize
from wardwave.sources.dataset import table_path

[BATCH_SETTING] = SMALL_BATCHES


@pytest.fixture(autouse=True)
def default_batches_afterwards(spark):
    yield
    spark.conf.unset(BATCH_SETTING)


def write_data_dir(spark, path, documents, labels, benchmark_items):
    with_conflicting_columns(
        create_df(spark, documents, DOCUMENTS_SCHEMA)
    ).write.parquet(table_path(path, "documents"))
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        table_path(path, "labels")
    )
    create_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        table_path(path, "benchmark")
    )
    return str(path)


def test_pipeline_handles_each_injected_defect(spark, tmp_path):
    clean = {i: generate_text(i, 100 + 10 * i) for i in range(40)} | {
        40: generate_text(40, 20_000)
    }
    low_quality = {
        i: generate_text(i, 80).upper().replace(" ", "$$$ ") for i in range(50, 70)
    }
    benchmark_text = generate_text(99, 30)
    text_with_secret = (
        f"{generate_text(98, 300)} password: hunter2hunter2 {generate_text(97, 50)}"
    )
    defective = {
        80: clean[3],
        81: clean[4].replace(". ", ".\n", 1),
        82: f"{generate_text(96, 200)} {benchmark_text}",
        83: text_with_secret,
    }
    texts = clean | low_quality | defective | {90: None, 91: ""}
    rows = [
        (i, texts[i], None if i % 5 else "en", None if i % 7 else "web", None)
        for i in [*texts, 5]
    ]
    labels = [(i, int(i in clean)) for i in [*clean, *low_quality] if i % 2 == 0]

    pieces = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, rows, labels, [(1, benchmark_text)])
    ).collect()
    assert_packed(
        pieces,
        clean | {83: text_with_secret.replace("hunter2hunter2", "[SECRET]")},
        2048,
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
    assert spark.conf.get(BATCH_SETTING, None) is None


@pytest.mark.parametrize(("chosen", "megabytes"), [(None, 1), ("9m", 9)])
def test_uses_small_arrow_batches_unless_session_overrides_size(
    spark, chosen, megabytes
):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    if chosen:
        spark.conf.set(BATCH_SETTING, chosen)
    docs_df = spark.range(2000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) || id AS text"
    )
    batch_sizes = (
        corpus_pipeline.scrub_secrets(spark, docs_df, "")
        .mapInArrow(get_batch_sizes, "size long")
        .collect()
    )
    assert max(row.size for row in batch_sizes) == pytest.approx(
        megabytes << 20, rel=0.02
    )


def test_job_writes_padded_sequences_and_rejects_existing_target(spark, tmp_path):
    rows = [
        (1, "a b c", "en", "web", 5),
        (2, "A b c", "en", "web", 5),
        (3, "d e", "en", "web", 3),
    ]
    argv = [
        write_data_dir(spark, tmp_path, rows, [], []),
        str(tmp_path / "sequences"),
        "--pad-id",
        "7",
    ]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    [sequence] = spark.read.parquet(argv[1]).collect()
    assert list(map(tuple, sequence.pieces)) == [(0, 1, 0, 4), (4, 3, 0, 3)]
    assert sequence.ids[4 * sequence.n_tokens :] == (7).to_bytes(4, "little") * 2041


def test_job_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    rows = [
        (1, "a b c", "en", "web", 5),
        (2, "A b c", "en", "web", 5),
        (3, "d e", "en", "web", 3),
    ]
    data_dir = write_data_dir(spark, tmp_path / "data", rows, [], [])
    work_dir = str(tmp_path / "work")
    stages = corpus_pipeline.STAGES

    def fail_while_writing(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 0, 'stopped') IS NULL")

    def inject_stage_failures(indices):
        patched = [
            (name, fail_while_writing if i in indices else stage)
            for i, (name, stage) in enumerate(stages)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched)

    inject_stage_failures({3})
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.resume(spark, data_dir, work_dir)
    inject_stage_failures({0, 1, 2})
    assert_packed(
        corpus_pipeline.resume(spark, data_dir, work_dir).collect(),
        {1: "a b c", 3: "d e"},
        2048,
    )
    corpus_pipeline.main(
        [data_dir, str(tmp_path / "sequences"), "--work-dir", work_dir]
    )
    assert spark.read.parquet(str(tmp_path / "sequences")).first().n_tokens == 7
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.resume(spark, str(tmp_path / "other"), work_dir)


def test_stage_outputs_match_reference_on_corpus(spark, ward_dir):
    docs_df, stage_outputs = load(spark, ward_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, ward_dir), name
        )
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append({row.doc_id: row.text for row in docs_df.collect()})
    filtered, deduplicated, decontaminated, scrubbed = stage_outputs

    labels = table(ward_dir, "labels")
    assert (
        sum((row["doc_id"] in filtered) != row["quality"] for row in labels)
        <= len(labels) // 100
    )
    assert set(deduplicated) == set(
        reference_simhash_clusters(
            {i: plain_simhash(text) for i, text in filtered.items()}
        ).values()
    )
    overlaps = reference_overlap(
        deduplicated.values(),
        [(row["item_id"], row["text"]) for row in table(ward_dir, "benchmark")],
    )
    assert set(decontaminated) == {
        i
        for i, (n_words, n_hit, _) in zip(deduplicated, overlaps)
        if not n_hit or 20 * n_hit < n_words
    }
    assert (
        {i for i in decontaminated if scrubbed[i] != decontaminated[i]}
        == {i for i in decontaminated if spans_in(decontaminated[i])}
        != set()
    )
    assert not any(map(spans_in, scrubbed.values())) and len(filtered) > len(
        deduplicated
    ) > len(decontaminated) == len(scrubbed)
