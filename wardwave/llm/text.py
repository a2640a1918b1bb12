"""Column expressions for document text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    make_valid_utf8,
    split,
    translate,
)

from wardwave.functions.columns import ColumnOrName, column


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column(text).cast("string"), lit("")))


def split_lowercase_words(text: ColumnOrName, separators: str) -> Column:
    """Split text into words on spaces and ``separators``, lowercasing only A-Z. Null returns an empty array."""
    # Translating characters and splitting on a literal space is much cheaper than a regex match per word.
    normalized = translate(
        coalesce(column(text).cast("string"), lit("")),
        ascii_uppercase + separators,
        ascii_lowercase + " " * len(separators),
    )
    return array_remove(split(normalized, " "), "")
