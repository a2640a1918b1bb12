"""Detect credentials in text by pattern matching and by decoding candidates to validate their structure.

Three kinds are reported on a pattern match alone: ``assign`` (a name such as ``password`` with its value), ``access``
(a cloud access key id) and ``hex`` (a long hexadecimal string). Two more are reported only after decoding: ``key`` (a
private key) and ``token`` (a signed JWT). This avoids flagging images, certificates and other harmless base64.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length
from pyspark.sql.pandas.types import from_arrow_type

from wardwave.llm.key_formats import (
    detect_armoured_key_format,
    decode_hex_or_base64,
    detect_private_key_format,
    detect_jwt_algorithm,
)
from wardwave.llm.text import text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "key", "token")

# Each pattern-matched kind maps to a regex that captures the secret, and the secret's minimum length.
_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, re.ASCII), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Candidates for decoding. Each pattern is anchored to the start of a character run, which keeps the search linear.
_PEM_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]{1,40}-----((?:[^-]++|-(?!----))++)-----END [A-Z0-9 ]{1,40}-----"
)
_SIGNED_TOKEN = re.compile(
    r"(?<![\w-])(?=([\w-]{16,}+\.[\w-]++\.[\w-]{40,}+))", re.ASCII
)
_BASE64_RUN = re.compile(r"(?<![\w+/-])[\w+/-]{40,}+={0,2}", re.ASCII)
_BREAK = r"(?:\s|\\[rn])++"
_LONG_LINE = r"[\w+/]{40,}+"
_SHORT_LINE = r"(?:[\w+/=]{2}){1,20}+(?![\w+/=])"
_LINE_WRAPPED_BASE64 = re.compile(
    rf"(?:(?<![\w+/\\])|(?<=\\n))({_LONG_LINE}(?:{_BREAK}{_LONG_LINE})*+={{0,2}}+)(?:(?<!=){_BREAK}{_SHORT_LINE})?",
    re.ASCII,
)
_MAX_DECODE_DEPTH = 2

# Matches every text that any pattern above could match, and runs vectorised over a whole batch in Arrow.
_PREFILTER_PATTERN = rf"{_ASSIGNMENT}|AKIA|[0-9a-f]{{24}}|-----BEGIN |[\w+/-]{{40}}"
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "structure": pa.string(),
        }
    )
)

Span = tuple[str, int, int, str | None]


def find_secrets(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``(kind, start, end, structure)``, in one scan without a shuffle.

    Positions are end-exclusive code point offsets. Spans are sorted by start, then in ``KINDS`` order; spans of
    different kinds may overlap. ``structure`` is the key format or signing algorithm confirmed by decoding.
    An ``assign`` span covers both the name and its value.

    A null or empty text has no secrets, and long texts are scanned in full. Rows are processed independently: null and
    duplicate ids are passed through, and empty input gives an empty result. Other columns are ignored.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_secret_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_with_prefilter(texts, spans_in, []), _SPANS_TYPE)

    return documents.select(
        "doc_id", find_secret_spans(text_or_empty()).alias("secrets")
    )


def redact_secrets(documents: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping secrets share one placeholder. For assignments, only the value is redacted. ``n_chars``, if present, is
    recomputed for redacted texts. Rows without secrets, including those with null text, are unchanged.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _scan_with_prefilter(
                texts, lambda text: _redact_text(text, placeholder), None
            ),
            pa.string(),
        )

    redacted_text = redact_batch(text_or_empty())
    columns = {"text": coalesce(redacted_text, "text")}
    if "n_chars" in documents.columns:
        columns["n_chars"] = coalesce(length(redacted_text), "n_chars")
    return documents.withColumns(columns)


def spans_in(text: str, values_only: bool = False) -> list[Span]:
    """Return the sorted secret spans in a text. With ``values_only``, assignment spans cover only the value."""
    spans = [
        (kind, *match.span(1 if values_only else 0), None)
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(
        [*spans, *_find_validated_spans(text, _MAX_DECODE_DEPTH)],
        key=lambda span: (span[1], KINDS.index(span[0])),
    )


def _find_validated_spans(text: str, max_depth: int) -> Iterator[Span]:
    """Yield the outermost spans that decode to a key or token, or to text containing one."""
    spans = []
    for match in _PEM_BLOCK.finditer(text):
        if structure := detect_armoured_key_format(match[1]):
            spans.append(("key", *match.span(), structure))
    for match in _SIGNED_TOKEN.finditer(text):
        if structure := detect_jwt_algorithm(match[1]):
            spans.append(("token", *match.span(1), structure))
    spans += [
        _validate_encoded_match(match, 0, max_depth)
        for match in _BASE64_RUN.finditer(text)
    ]
    for match in _LINE_WRAPPED_BASE64.finditer(text):
        # Include a trailing short line only after equal-length lines. It may just be the next word, so retry without it.
        has_equal_line_lengths = len(set(map(len, re.split(_BREAK, match[1])))) == 1
        spans.append(
            (has_equal_line_lengths and _validate_encoded_match(match, 0, max_depth))
            or _validate_encoded_match(match, 1, max_depth)
        )
    max_end = 0
    for span in sorted(filter(None, spans), key=lambda span: (span[1], -span[2])):
        if span[2] > max_end:
            max_end = span[2]
            yield span


def _validate_encoded_match(match: re.Match, group: int, max_depth: int) -> Span | None:
    """Decode a hexadecimal or base64 match group and return its span if it contains a secret, otherwise ``None``."""
    decoded = decode_hex_or_base64(match[group])
    if structure := detect_private_key_format(decoded):
        return "key", *match.span(group), structure
    if max_depth and (
        nested_span := next(
            _find_validated_spans(decoded.decode("latin-1"), max_depth - 1), None
        )
    ):
        return nested_span[0], *match.span(group), nested_span[3]
    return None


def _redact_text(text: str, placeholder: str) -> str | None:
    clean_segments, max_end = [], 0
    for _, start, end, _ in spans_in(text, values_only=True):
        if start >= max_end:
            clean_segments.append(text[max_end:start])
        max_end = max(max_end, end)
    return (
        placeholder.join([*clean_segments, text[max_end:]]) if clean_segments else None
    )


def _scan_with_prefilter[Result](
    texts: pa.Array, scan: Callable[[str], Result], default: Result
) -> list[Result]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        scan(texts[row_idx].as_py()) if is_candidate else default
        for row_idx, is_candidate in enumerate(candidate_mask)
    ]
