"""Test inputs and simple, unoptimized reference implementations of the corpus operators. All texts are synthetic."""

import random
import re
from collections import Counter
from functools import cache
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import duckdb
import numpy as np
import pyarrow.parquet as pq
import xxhash
from tokenizers import Tokenizer

from tests.support import create_df
from wardwave.llm.vocabulary import resolve_tokenizer_path
from wardwave.sources.dataset import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t \r\n",
    "one",
    "Two words",
    "It's 2024; we'll see:  3.14159, don't  \n\n  you think?  ",
    "before<|endoftext|>after  <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|endof text|>",
    "ÉCOLE école İstanbul ΟΔΟΣ straße ǅ ́ x",
    "a  b  \nc　  d\u0085 e  f  g\x1c h\x00 i​ j",
    "漢字かな交じり文、한국어 ไทย 🙂🙂 👩‍🔬",
    "a" * 3001,
    "ab" * 2000 + " " * 300 + "!" * 500,
    "many plain words, again and again.\n" * 3000,
]

# Every intermediate and output column name used by the operators.
CONFLICTING_COLUMNS = """score keep label content metadata lot has_text n_bytes n_tokens over_limit verdict spans block counts
    start length shard ids offset sequence_id doc_tokens fingerprint hashes node parent chain key component_id rank
    row column payload size digest original secrets row_key words n_words n_hit width position shingle slot bits
    passage item_id contaminated count _ __""".split()


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, text, "en", "web", len(text or ""))
        for i, text in zip(ids, texts, strict=True)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def table(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def query_corpus(data_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection.sql(query).to_arrow_table()


def generate_text(seed, n_words):
    """Generate sentences of random, pronounceable pseudo-words."""
    rng = random.Random(seed)
    syllables = "ba ke lo mi nu ra se ti vo den mar sol".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, n_words, 9)
    )


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def extract_words(text, pattern):
    return re.findall(
        pattern, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def plain_simhash(text):
    words = extract_words(text, r"[^\x20\x09-\x0D]+")
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def reference_simhash_clusters(fingerprints, max_distance=2):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def reference_overlap(texts, benchmark_items, ngram_size=13):
    """Yield each text's word count, matched word count and the ids of the benchmark items it shares n-grams with."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        words = extract_words(text, pattern)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for text in texts:
        words = extract_words(text, pattern)
        matched_positions = set()
        matched_item_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= ids
        yield len(words), len(matched_positions), sorted(matched_item_ids - {None})


def assert_packed(pieces, texts_by_id, window):
    """Assert that the pieces contain each document's tokens exactly once, with no gaps. Return the sequence lengths."""
    tokens_by_doc = {doc_id: [] for doc_id in texts_by_id}
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and piece.length == len(
            unpack_token_ids(piece.ids)
        )
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(WORD_BPE, text), 1]
        for doc_id, text in texts_by_id.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())
