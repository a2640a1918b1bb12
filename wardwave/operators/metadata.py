"""Build JSON metadata documents from record headers, and parse them to look up sampling rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    char_length,
    coalesce,
    col,
    concat,
    explode,
    get,
    json_object_keys,
    left,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    replace,
    split,
    struct,
    transform,
    transform_values,
    when,
)

from wardwave.functions.columns import (
    evaluate_once,
    finite_or_null,
    deduplicate_entries,
)
from wardwave.functions.documents import (
    format_object,
    format_value,
    json_integer,
    json_kind,
    json_number,
    json_string,
    json_strings,
    json_text,
    parse_object,
)
from wardwave.operators.lookups import join_lookup

METADATA_SUFFIX = "_metadata.txt"
# Keys present in every metadata document; all others are free-form attributes.
HEADER_FIELDS = ("fs", "n_sig", "sig_len", "units", "sig_name")
# Fallback sampling rate for records whose metadata does not specify one.
DEFAULT_FS = 360.0


def comment_tags(comments_col: str = "comments") -> Column:
    """Parse the first comment's ``<key>: value`` pairs into a map, removing all spaces from the values.

    An asterisk is a delimiter just like ``<`` and ``>:``. Duplicate keys keep their last value.
    """

    def to_map_entries(tokens: Column) -> Column:
        adjacent_pairs = transform(
            tokens,
            lambda token, i: struct(
                get(tokens, i - 1).alias("key"), replace(token, lit(" ")).alias("value")
            ),
        )
        return F.filter(adjacent_pairs, lambda _, i: (i > 0) & (i % 2 == 0))

    first_comment = get(comments_col, 0)
    tag_text = when(first_comment.contains("<"), first_comment).otherwise("")
    return map_from_entries(
        deduplicate_entries(evaluate_once(split(tag_text, r"<|>:|\*"), to_map_entries))
    )


def parse_header_comments(headers: DataFrame) -> DataFrame:
    """Explode each record's first comment into one row per tag, such as age, sex or diagnosis."""
    return headers.select(
        "signame", explode(comment_tags()).alias("attr_key", "attr_value")
    )


def build_record_metadata(headers: DataFrame) -> DataFrame:
    """Serialize each header to a (``file_name``, ``content``) row holding a flat JSON object with sorted keys.

    The object contains the five header fields and the comment tags; a tag overrides a field of the same name.
    """

    def build_entry(key: Column, value: Column) -> Column:
        return struct(key.alias("key"), format_value(value).alias("value"))

    # JSON cannot represent NaN or infinity.
    overrides = {"fs": finite_or_null("fs")}
    fields = array(
        *[
            build_entry(lit(name), overrides.get(name, col(name)))
            for name in HEADER_FIELDS
        ]
    )
    tags = transform(
        map_entries(comment_tags()), lambda tag: build_entry(tag["key"], tag["value"])
    )
    return headers.select(
        concat("signame", lit(METADATA_SUFFIX)).alias("file_name"),
        format_object(concat(fields, tags)).alias("content"),
    )


def parse_record_metadata(files: DataFrame) -> DataFrame:
    """Parse each metadata file into a typed row.

    ``is_valid`` is false for a malformed file. An invalid field becomes null without affecting the others.
    """
    document = col("document")
    attributes = map_filter(document, lambda key, _: ~key.isin(*HEADER_FIELDS))
    return _parse_documents(files).select(
        "signame",
        document.isNotNull().alias("is_valid"),
        json_number(document["fs"]).alias("fs"),
        json_integer(document["n_sig"], "int").alias("n_sig"),
        json_integer(document["sig_len"]).alias("sig_len"),
        *[json_strings(document[key]).alias(key) for key in ("units", "sig_name")],
        *[json_string(document[key]).alias(key) for key in ("age", "sex", "diagnosis")],
        transform_values(attributes, lambda _, value: json_text(value)).alias(
            "attributes"
        ),
    )


def list_document_entries(files: DataFrame) -> DataFrame:
    """Return one row per metadata file and key, with the key's position, JSON type and typed value."""
    entries_df = _parse_documents(files).select(
        "signame",
        json_object_keys("content").alias("keys"),
        explode("document").alias("attr_key", "value"),
    )
    value = col("value")
    json_type = json_kind(col("value"))
    return entries_df.select(
        "signame",
        "attr_key",
        array_position("keys", col("attr_key")).cast("int").alias("pos"),
        json_type.alias("kind"),
        when(json_type == "number", json_number(value)).alias("num_value"),
        coalesce(json_string(value), array_join(json_strings(value), "|", "")).alias(
            "text_value"
        ),
    )


def sampling_rates(files: DataFrame) -> DataFrame:
    """Return ``signame`` and ``fs`` for each metadata file; ``fs`` is null unless it is a positive number."""
    raw_rates_df = _parse_documents(files).select(
        "signame", col("document")["fs"].alias("fs")
    )
    fs = json_number(col("fs"))
    return raw_rates_df.select("signame", when(fs > 0, fs).alias("fs"))


def attach_sampling_rate(
    df: DataFrame, fs_lookup: DataFrame, default_fs: float = DEFAULT_FS
) -> DataFrame:
    """Join each patient's ``fs``, falling back to ``default_fs`` and flagging those rows with ``is_default``."""
    return join_lookup(df, fs_lookup).select(
        *df.columns,
        coalesce("fs", lit(float(default_fs))).alias("fs"),
        col("fs").isNull().alias("is_default"),
    )


def _parse_documents(files: DataFrame) -> DataFrame:
    file_name = col("file_name")
    return files.filter(file_name.endswith(METADATA_SUFFIX)).select(
        left(file_name, char_length(file_name) - len(METADATA_SUFFIX)).alias("signame"),
        "content",
        parse_object(col("content")).alias("document"),
    )
