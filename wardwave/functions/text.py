"""Strict parsing and lossless formatting of delimited text fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, isnan, lit, regexp_replace, split, when

from wardwave.functions.columns import ColumnOrName, column, finite_or_null, is_finite

# Possessive quantifiers prevent backtracking, so very long fields are validated in linear time.
_DECIMAL_PATTERN = r"\A[ \t\r\n]*+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t\r\n]*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def split_fields(line: ColumnOrName, separator: str = ",") -> Column:
    """Split a line on ``separator``, preserving empty fields. Quotes get no special handling."""
    return split(line, re.escape(separator))


def join_fields(*fields: ColumnOrName, separator: str = ",") -> Column:
    """Join fields without quoting. Return null if any field is null, to avoid misaligning the other fields."""
    parts = [part for field in fields for part in (lit(separator), column(field))]
    return concat(*parts[1:])


def strip_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def is_decimal(text: Column) -> Column:
    """Check whether ``text`` is a number in ASCII digits, with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_decimal(text: Column, data_type: str = "float") -> Column:
    """Parse a finite decimal as ``data_type``, or return null. A plain cast would also accept ``nan`` and ``1f``."""
    return finite_or_null(when(is_decimal(text), text.try_cast(data_type)))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer as ``data_type``, returning null on malformed input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def number_to_string(value: ColumnOrName) -> Column:
    """Format a number as a string that round-trips, using ``nan``, ``inf`` or ``-inf`` for non-finite values."""
    value = column(value)
    return (
        when(is_finite(value), value.cast("string"))
        .when(isnan(value), "nan")
        .when(value > 0, "inf")
        .when(value < 0, "-inf")
    )
