"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and
``sf_dir`` is the data directory containing the ``labels`` and ``benchmark`` tables. All stages but the last preserve
their input columns, regardless of name, and every stage returns an empty result for empty input. Texts are never
truncated.

Texts are sent to Python workers in small batches, unless the session already sets a batch size. ``run`` and ``resume``
restore that setting afterwards. A stage called directly leaves it in place, because its result is evaluated lazily.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR TARGET [--work-dir FOLDER]``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardwave.llm.batches import SMALL_BATCHES
from wardwave.llm.decontamination import drop_contaminated
from wardwave.llm.packing import assemble_sequences
from wardwave.llm.quality import drop_low_quality
from wardwave.llm.queries import training_pieces
from wardwave.llm.secret_scan import redact_secrets
from wardwave.llm.simhash import drop_near_duplicates
from wardwave.llm.tables import load, materialize
from wardwave.session import job_session, settings, unless_set
from wardwave.sources.files import Folder
from wardwave.sources.versions import Versions

# By the time packing runs, earlier stages have fully grown the executor heaps, leaving less memory for Python workers.
_CACHED_WORDS = 300_000


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the co-trained classifier, including null and blank texts.

    Duplicate rows are either all kept or all dropped.
    """
    _configure_small_batches(spark)
    return drop_low_quality(docs, load(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Null and blank texts form a single cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap benchmark passages. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. All rows are kept, and null texts remain null."""
    _configure_small_batches(spark)
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, one row per piece. A null text yields only the EOS token."""
    _configure_small_batches(spark)
    return training_pieces(docs, _CACHED_WORDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    with settings(spark, unless_set(spark, SMALL_BATCHES)):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``work_dir`` and skip stages that have already completed.

    An interrupted job loses only the stage in progress. A work directory is tied to one data directory, whose tables
    must not change between attempts; passing a different data directory raises ``ValueError``.
    """
    work_folder = Folder(spark, work_dir)
    source_path = Folder(spark, sf_dir).qualified()
    if (
        recorded_source := work_folder.remember("_source", lambda: source_path)
    ) != source_path:
        raise ValueError(f"{work_dir} holds the stages of {recorded_source}")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = Versions(spark, work_folder / name)
        if checkpoint.current() is None:
            with settings(spark, unless_set(spark, SMALL_BATCHES)):
                checkpoint.write(stage(spark, docs, sf_dir))
        docs = spark.read.parquet(checkpoint.current())
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages over a data folder and write the padded training sequences to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "target", help="where to write the sequences; it must not exist yet"
    )
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="the id that fills up a sequence (default: 0)",
    )
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the stages' results, from which a stopped job resumes",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or job_session()
    if Folder(spark, args.target).exists():
        parser.error(f"{args.target} exists already")
    pieces = (
        resume(spark, args.data_dir, args.work_dir)
        if args.work_dir
        else run(spark, args.data_dir)
    )
    assemble_sequences(pieces, args.pad_id).write.parquet(args.target)


def _configure_small_batches(spark: SparkSession) -> None:
    for key, value in unless_set(spark, SMALL_BATCHES).items():
        spark.conf.set(key, value)


if __name__ == "__main__":
    main()
