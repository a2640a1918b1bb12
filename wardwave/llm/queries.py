"""Queries that run each corpus operator on a full table in a data directory, with signature ``(spark, data_dir)``.

Results are flat reports: token ids, payloads and lists are summarised by their size and digest. Queries that can be
expressed in plain SQL have an equivalent ``*_SQL`` constant in the DuckDB dialect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
)

from wardwave.llm.batches import CACHED_WORDS
from wardwave.llm.decontamination import measure_contamination
from wardwave.llm.languages import fit_language_model, identify_languages
from wardwave.llm.packing import pack_documents
from wardwave.llm.quality import score_quality
from wardwave.llm.secret_scan import PATTERN_KINDS, find_secrets
from wardwave.llm.simhash import near_duplicate_classes
from wardwave.llm.tables import load
from wardwave.llm.token_counts import count_tokens
from wardwave.llm.token_files import read_token_files, write_token_files
from wardwave.llm.top_k import quantize, top_k_search
from wardwave.llm.vocabulary import resolve_tokenizer_path
from wardwave.llm.warc import read_warc, write_warc
from wardwave.sources.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's combined and per-view probabilities of good quality, and whether to keep it."""
    return score_quality(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    return count_tokens(
        load(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        limit=2048,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training to evaluate accuracy."""
    documents = load(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    return identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        _format_spans(col("spans"), "lang").alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the 2,048-token training sequences."""
    return training_pieces(load(spark, data_dir, "documents")).drop("ids")


def training_pieces(
    documents: DataFrame, cached_words: int = CACHED_WORDS
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ids and their checksum."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    pieces = pack_documents(
        documents, tokenizer_path, WORD_END_ID, window=2048, cached_words=cached_words
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by inner product, quantizing vectors to steps of 1/64."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster, linking pairs within Hamming distance 2."""
    clusters = near_duplicate_classes(
        load(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back in byte-range splits, and list the records."""
    path = scratch_path(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), path, revisit_from=100)
    digest = coalesce(sha2("payload", 256), substring_index("stated_digest", ":", -1))
    return read_warc(spark, path).select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        col("refers_to_page").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, token count and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(
        load(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        BYTE_END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return find_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_spans(filter_by_kind(*PATTERN_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
        size(filter_by_kind("key", "token")).cast("long").alias("n_confirmed"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 13-grams, and the benchmark items matched."""
    overlap = measure_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
), places AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM items WHERE size > 0)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS position
    FROM places JOIN windows USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT position) AS hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
