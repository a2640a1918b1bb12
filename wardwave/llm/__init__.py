"""Prepare text corpora for language-model training: filter, deduplicate, redact, tokenize, pack and store.

Operators take and return DataFrames, and ``queries`` applies each of them to a data directory. Intermediate tables
are materialized in ``spark.checkpoint.dir``, so losing an executor only reruns its in-flight tasks. The rest of the
library does not depend on this package.
"""
