"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import hashlib
import json
import re
import textwrap
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wardwave.llm import queries
from wardwave.llm.key_formats import detect_private_key_format
from wardwave.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    spans_in,
)


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*values):
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_length_prefixed(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, label="PRIVATE KEY"):
    return "\n".join(
        [
            f"-----BEGIN {label}-----",
            *textwrap.wrap(b64(data), 64),
            f"-----END {label}-----",
        ]
    )


def make_jwt(header, signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        bytes(i % 251 for i in range(signature_bytes)),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_algorithm_id(oid_hex):
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


P = 2**521 - 1
Q = 2**607 - 1
FILLER = bytes(range(200, 232))
RSA_KEY_DER = encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 7, 11, 13))
PACKET_BODY = b"\x04" + bytes(4) + b"\x1b" + FILLER + b"\0" + FILLER + b"\x1a\xf0"
KEYS = {
    "openpgp": b"\xc5" + bytes([len(PACKET_BODY)]) + PACKET_BODY,
    "pkcs1": RSA_KEY_DER,
    "dsa": encode_der(0x30, integers(0, 2 * P + 1, P, 2, 3, 4)),
    "sec1": encode_der(
        0x30,
        integers(1),
        encode_der(4, FILLER),
        encode_der(0xA0, encode_der(6, b"\x2a\x03")),
    ),
    "pkcs8": encode_der(
        0x30,
        integers(0),
        encode_algorithm_id("2b6570"),
        encode_der(4, encode_der(4, FILLER)),
    ),
    "pkcs8-encrypted": encode_der(
        0x30, encode_algorithm_id("2a864886f70d01050d"), encode_der(4, FILLER)
    ),
    "pkcs12": encode_der(
        0x30,
        integers(3),
        encode_algorithm_id("2a864886f70d010701"),
        encode_der(0x30, FILLER),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(encode_length_prefixed(b"ssh-ed25519", FILLER), FILLER),
}
JWT_TOKEN = make_jwt({"alg": "HS256", "typ": "JWT"}, 32)
ACCESS = "AKIA" + "MADEUP0123456789"
HEX = "0123456789abcdef01234567"
FRAGMENTS = [
    "token",
    "PassWD",
    "api_key",
    "apiKey",
    "ſecret",
    "toKen",
    "=",
    ":",
    " ",
    '"',
    "'",
    "\n",
]
FRAGMENTS += ["abc", "x", "🙂", "AKIA", "A1B2C3D4", "0123456789ab", ".", "-"]


def reference_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_validated_secrets(text):
    return [
        (kind, text[start:end], structure)
        for kind, start, end, structure in spans_in(text)
        if structure
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
@settings(deadline=None, max_examples=500)
def test_pattern_spans_match_reference(text):
    assert [
        span[:3] for span in spans_in(text) if span[0] in PATTERN_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize("name", KEYS)
def test_detects_keys_in_every_encoding(name):
    key = KEYS[name]
    escaped_pem = encode_pem(key).replace("\n", "\\n")
    base64_pem = b64(encode_pem(key).encode())
    unarmored = b64(key), base64.urlsafe_b64encode(key).decode(), key.hex().upper()
    for encoded in (encode_pem(key), escaped_pem, base64_pem, *unarmored):
        assert find_validated_secrets(f'é🙂 value="{encoded}" and more') == [
            ("key", encoded, name)
        ]


@pytest.mark.parametrize("name", KEYS)
@pytest.mark.parametrize("line_break", ["\n", "\r\n    ", " ", "\\n"])
def test_detects_line_wrapped_keys_without_pem_armor(name, line_break):
    for encoded in (
        b64(KEYS[name]),
        KEYS[name].hex().upper(),
        b64(encode_pem(KEYS[name]).encode()),
    ):
        for width in (60, 64, 76):
            wrapped = line_break.join(textwrap.wrap(encoded, width))
            assert find_validated_secrets(
                f"the key:{line_break}{wrapped}{line_break}and more"
            ) == [("key", wrapped, name)]


@pytest.mark.parametrize(
    "head", [b"\x95\x01\x2c", b"\xc5\xc0\x6c", b"\xc5\xff\0\0\x01\x2c"]
)
def test_validates_each_openpgp_keyring_packet(head):
    def encode_armor(data):
        lines = encode_pem(data, "PGP PRIVATE KEY BLOCK").split("\n")
        return "\n".join(
            [lines[0], "Comment: made-up key", "", *lines[1:-1], "=AbCd", lines[-1]]
        )

    body = PACKET_BODY.ljust(300, b"\x99")
    user_packet = b"\xb4\x06nobody"
    for encoded in (
        encode_armor(head + body + user_packet),
        encode_armor(head + body + user_packet).replace("\n", "\\r\\n"),
    ):
        assert find_validated_secrets(encoded) == [("key", encoded, "openpgp")]
    public_key = b"\x99\x01\x2c" + body + user_packet
    truncated = head + body + user_packet[:-1]
    partial_length = head + body + b"\xcd\xe1ab"
    assert (
        find_validated_secrets(encode_armor(public_key))
        == find_validated_secrets(encode_armor(truncated))
        == find_validated_secrets(encode_armor(partial_length))
        == []
    )


@pytest.mark.parametrize(
    ("cipher", "block"), [("AES-256-CBC", 16), ("DES-EDE3-CBC", 8)]
)
def test_encrypted_pem_requires_complete_cipher_blocks(cipher, block):
    headers = f"\nProc-Type: 4,ENCRYPTED\nDEK-Info: {cipher},{FILLER[:block].hex().upper()}\n\n"
    aligned, misaligned, too_short = (
        encode_pem((FILLER * 9)[:size], "RSA PRIVATE KEY").replace("\n", headers, 1)
        for size in (11 * block, 11 * block + block // 2, block)
    )
    assert (
        find_validated_secrets(aligned) == [("key", aligned, "pem-encrypted")]
        and find_validated_secrets(misaligned)
        == find_validated_secrets(too_short)
        == []
    )


@pytest.mark.parametrize("name", KEYS)
def test_rejects_keys_with_inconsistent_lengths(name):
    key = KEYS[name]
    assert not any(detect_private_key_format(key[:size]) for size in range(len(key)))
    assert (
        detect_private_key_format(key + b"\0") is None
        and find_validated_secrets(encode_pem(key[:-1])) == []
    )


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 80), st.binary(max_size=6))
@settings(deadline=None, max_examples=500)
def test_corrupted_keys_never_raise(key, offset, noise):
    assert detect_private_key_format(
        key[:offset] + noise + key[offset + len(noise) :]
    ) in (None, *KEYS)


def test_ignores_encoded_non_secrets():
    public_key = encode_der(
        0x30, encode_algorithm_id("2b6570"), encode_der(3, b"\0", FILLER)
    )
    bad_modulus_key = encode_der(
        0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 7, 11, 13)
    )
    placeholder = encode_pem(b"your key here" * 9)
    for text in (
        encode_pem(public_key, "PUBLIC KEY"),
        encode_pem(bad_modulus_key),
        placeholder,
        b64(FILLER * 9),
    ):
        assert spans_in(text) == []


def test_jwt_algorithm_must_match_signature_length():
    assert (
        find_validated_secrets(f"Bearer {JWT_TOKEN}.")
        == find_validated_secrets(f"a-long-enough-prefix.{JWT_TOKEN}")
        == [("token", JWT_TOKEN, "HS256")]
    )
    assert (
        find_validated_secrets(make_jwt({"kid": "1", "alg": "RS256"}, 256))[0][2]
        == "RS256"
    )
    for header in (
        {"alg": "HS512"},
        {"alg": "none"},
        {"alg": ["HS256"]},
        {"type": "something"},
        ["alg", "HS256", 1],
    ):
        assert find_validated_secrets(make_jwt(header, 32)) == []


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "A",
        "a" * 17 + ".",
        "token ",
        "-----BEGIN A-----",
        "token" + " " * 999,
        "0" * 23 + " ",
    ):
        spans_in(fragment * (500_000 // len(fragment)))
    for fragment in (
        "Z" * 64 + "\n",
        "Z" * 40 + " " * 999,
        "\\n",
        "=AAAA ",
        "a-",
        "x:",
        "DEK-Info: A-CBC,",
    ):
        spans_in(
            f"-----BEGIN A-----{fragment * (500_000 // len(fragment))}.-----END A-----"
        )
    assert time.process_time() - start_time < 10


def test_find_secrets_handles_edge_case_rows(spark):
    texts = [
        f'🙂 token = "{HEX}" {ACCESS} secret: short',
        "x " * 200_000 + JWT_TOKEN,
        encode_pem(RSA_KEY_DER),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark, [*texts, ACCESS, ACCESS], ids=[*range(len(texts)), None, None]
    )
    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in collect_sorted_rows(
            find_secrets(with_conflicting_columns(docs_df))
        )
    ]
    assert actual == [
        *[(None, [("access", 0, 20, None)])] * 2,
        (0, [("assign", 2, 35, None), ("hex", 11, 35, None), ("access", 37, 57, None)]),
        (1, [("token", 400_000, 400_000 + len(JWT_TOKEN), "HS256")]),
        (2, [("key", 0, len(texts[2]), "pkcs1")]),
        *(
            (i, [(*span, None) for span in reference_spans(texts[i] or "")])
            for i in range(3, len(texts))
        ),
    ]


def test_redaction_changes_only_secrets(spark):
    clean_texts = [text for text in EDGE_CASE_TEXTS if not reference_spans(text or "")]
    texts_with_secrets = [
        f"🙂 token={HEX}XY and {ACCESS}",
        f"{encode_pem(RSA_KEY_DER)}\nend",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts_with_secrets + clean_texts)
    )
    redacted_df = redact_secrets(docs_df)
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and collect_sorted_rows(redacted_df)[2:] == collect_sorted_rows(docs_df)[2:]
    )
    changed_rows = collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars")[:2]
    assert changed_rows == [
        (0, "🙂 token=[SECRET] and [SECRET]", 29),
        (1, "[SECRET]\nend", 12),
    ]
    assert not any(row.secrets for row in find_secrets(redacted_df).collect())


def test_empty_input(spark):
    assert (
        find_secrets(documents(spark, [])).collect()
        == []
        == redact_secrets(documents(spark, [])).collect()
    )


def test_corpus_report_matches_reference(spark, ward_dir):
    expected = []
    for row in table(ward_dir, "documents"):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [span[0] for span in spans]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *map(kinds.count, PATTERN_KINDS),
                digest,
                serialized_spans,
                0,
            )
        )
    assert collect_sorted_rows(queries.document_secrets(spark, ward_dir)) == sorted(
        expected
    )
    assert any(row[5] for row in expected)
