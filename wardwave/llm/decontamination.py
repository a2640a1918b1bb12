"""Detect benchmark passages in documents with a prefix-filtered set join, using only DataFrame operations.

A *window* is a sequence of consecutive words from a benchmark item, represented as a set of shingles. A document
that contains the window contains all of its shingles, so the first shingle under any ordering is a sufficient
prefix to join on. Ordering by corpus frequency selects the rarest one, which avoids common phrases as join keys
and prunes any window with a shingle that is absent from the corpus.

Full texts are never shuffled. Shingles are prefiltered during the scan against a bitmap of target shingles. Only
the bitmap is broadcast, and its maximum size is fixed regardless of the size of the benchmark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from wardwave.llm.tables import materialize
from wardwave.llm.text import split_lowercase_words

# Words are sequences of digits, letters and non-ASCII characters.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection. ``shingle_words`` and ``bitmap_order`` only affect performance."""

    window_words: int = 13
    """A non-empty item with fewer words is treated as a single window."""
    one_in: int = 20
    """A document is contaminated if matching windows cover at least ``1 / one_in`` of its words."""
    shingle_words: int = 5
    bitmap_order: int = 21
    """The broadcast bitmap has at most ``2 ** bitmap_order`` rows of 64 bits."""


def measure_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, contaminated`` for each row of ``documents_df``.

    ``n_hit`` counts the words covered by any matching window from ``benchmark_df`` (``item_id, text``), and
    ``item_ids`` holds the sorted, distinct ids of the items those windows belong to.

    Null or empty text has zero words, in both documents and items. Each row is evaluated on its own full text, even
    if its id is null or duplicated. Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    An empty benchmark flags no documents, and an empty corpus returns no rows. Other columns are ignored.
    """
    windows_df = _build_benchmark_windows(benchmark_df, config)
    matches_df = _find_exact_matches(documents_df, windows_df, config)
    item_ids_df = (
        matches_df.join(windows_df, "passage")
        .groupBy("row_key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_words = size(split_lowercase_words("text", SEPARATORS)).cast("long")
    return (
        documents_df.select(
            "doc_id", _row_key().alias("row_key"), n_words.alias("n_words")
        )
        .join(
            materialize(
                _compute_coverage(matches_df)
                .drop("n_words")
                .join(item_ids_df, "row_key"),
                "overlaps",
            ),
            "row_key",
            "left",
        )
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        .withColumn("contaminated", _is_contaminated(config))
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` would flag as contaminated, preserving all columns."""
    matches_df = _find_exact_matches(
        documents_df, _build_benchmark_windows(benchmark_df, config), config
    )
    contaminated_df = materialize(
        _compute_coverage(matches_df)
        .filter(_is_contaminated(config))
        .select("row_key"),
        "contaminated",
    )
    return documents_df.join(
        contaminated_df, _row_key() == contaminated_df["row_key"], "left_anti"
    )


def _row_key() -> Column:
    """Build a join key from the id and text hash, to distinguish rows with null or duplicate ids."""
    return struct(
        col("doc_id").alias("id"),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    )


def _is_contaminated(config: ContaminationConfig) -> Column:
    return (col("n_hit") > 0) & (config.one_in * col("n_hit") >= col("n_words"))


def _explode_start_positions(length: Column) -> Column:
    """Explode to one row per zero-based start position of an n-gram of size ``length`` in ``words``."""
    last_start = size("words") - length
    return explode(when((last_start >= 0) & (length > 0), sequence(lit(0), last_start)))


def _build_benchmark_windows(
    benchmark_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``item_id, passage, length`` for each distinct window of each item."""
    length = least(size("words"), lit(config.window_words))
    passage = array_join(F.slice("words", col("start") + 1, "length"), " ")
    windows_df = (
        benchmark_df.select(
            "item_id", split_lowercase_words("text", SEPARATORS).alias("words")
        )
        .select(
            "*", length.alias("length"), _explode_start_positions(length).alias("start")
        )
        .select("item_id", passage.alias("passage"), "length")
    )
    return materialize(windows_df.distinct(), "benchmark-windows")


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` to one row per n-gram of size ``width``, with its ``position`` and its hash as ``shingle``."""
    positions_df = df.select(
        "*", _explode_start_positions(col("width")).alias("position")
    )
    return positions_df.withColumn(
        "shingle", xxhash64(F.slice("words", col("position") + 1, "width"))
    )


def _prefilter_shingles(
    shingles_df: DataFrame, targets_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Keep rows whose ``shingle`` is in ``targets_df``, using a broadcast bitmap that allows false positives."""
    bucket = shiftrightunsigned("shingle", 64 - config.bitmap_order)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), col("shingle").bitwiseAND(63).cast("int")
    )
    bitmap_df = targets_df.groupBy(bucket.alias("slot")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (bucket == col("slot")) & (col("bits").bitwiseAND(bit_mask) != 0)
    return shingles_df.join(broadcast(bitmap_df), is_set).drop("slot", "bits")


def _select_rarest_shingles(
    window_shingles_df: DataFrame,
    corpus_shingles_df: DataFrame,
    config: ContaminationConfig,
) -> DataFrame:
    """Return ``passage, length, shingle, lead`` for each window's rarest shingle; ``lead`` is its word offset."""
    frequencies_df = (
        _prefilter_shingles(corpus_shingles_df, window_shingles_df, config)
        .groupBy("shingle")
        .count()
    )
    sort_key = struct(
        coalesce("count", lit(0)).alias("count"),
        "shingle",
        col("position").alias("lead"),
    )
    return (
        window_shingles_df.join(frequencies_df, "shingle", "left")
        .groupBy("passage", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(col("rarest.count") > 0)
        .select("passage", "length", "rarest.shingle", "rarest.lead")
    )


def _find_exact_matches(
    documents_df: DataFrame, windows_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``row_key, n_words, start, length, passage`` for each exact match of a window in a document."""
    width = least("length", lit(config.shingle_words))
    passages_df = windows_df.select(
        "passage", "length", width.alias("width")
    ).distinct()
    # Safe to collect: at most ``shingle_words`` widths, and only one unless an item is shorter than a shingle.
    widths = [row.width for row in passages_df.select("width").distinct().collect()]
    corpus_shingles_df = _explode_shingles(
        documents_df.select(
            _row_key().alias("row_key"),
            split_lowercase_words("text", SEPARATORS).alias("words"),
        ).withColumn("width", explode(lit(widths).cast("array<int>")))
    )
    window_shingles_df = _explode_shingles(
        passages_df.withColumn("words", split("passage", " "))
    )
    prefixes_df = materialize(
        _select_rarest_shingles(window_shingles_df, corpus_shingles_df, config),
        "window-prefixes",
    )

    context_radius = max(config.window_words - config.shingle_words, 0)
    context_start = greatest(col("position") - context_radius, lit(0))
    candidates_df = _prefilter_shingles(corpus_shingles_df, prefixes_df, config).select(
        "row_key",
        "shingle",
        "position",
        size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, col("width") + 2 * context_radius).alias(
            "context"
        ),
    )
    start = col("position") - col("lead")
    has_enough_words = col("n_words") >= col("length")
    is_in_bounds = (start >= col("context_start")) & (
        start + col("length") <= col("n_words")
    )
    candidate_passage = array_join(
        F.slice("context", start - col("context_start") + 1, "length"), " "
    )
    matches_df = (
        materialize(candidates_df, "prefix-probes")
        .join(prefixes_df, "shingle")
        .filter(
            when(has_enough_words & is_in_bounds, candidate_passage) == col("passage")
        )
        .select("row_key", "n_words", start.alias("start"), "length", "passage")
    )
    return materialize(matches_df, "window-occurrences")


def _compute_coverage(matches_df: DataFrame) -> DataFrame:
    """Return ``row_key, n_words, n_hit``, where ``n_hit`` counts the words in the union of a document's matches."""
    spans_df = matches_df.groupBy("row_key", "n_words", "start").agg(
        F.max(col("start") + col("length")).alias("end")
    )
    preceding_spans = (
        Window.partitionBy("row_key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_coverage = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_spans)), lit(0)
    )
    return (
        spans_df.withColumn("new", added_coverage)
        .groupBy("row_key", "n_words")
        .agg(F.sum("new").alias("n_hit"))
    )
