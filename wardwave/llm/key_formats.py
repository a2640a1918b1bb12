"""Detect private keys and signed tokens by validating their structure."""

from __future__ import annotations

import base64
import json
import re

# ASN.1 tags, and the OID prefixes for PKCS #5 and #12 encryption schemes and PKCS #7 content types.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_CONTENT_TYPE_OID_PREFIXES = (bytes.fromhex("2a864886f70d0107"),)

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_OPENSSH_KEY_TYPES = (b"ssh-", b"ecdsa-", b"sk-")

# OpenPGP secret-key packet tag, packet versions and public-key algorithm ids (RFC 9580).
_SECRET_KEY_PACKET_TAG = 5
_PACKET_VERSIONS = (4, 5, 6)
_PACKET_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# ASCII armour patterns. The first matches the header with the block cipher and initialisation vector (RFC 1421);
# the second matches any other header line or the trailing checksum.
_CIPHER_HEADER = re.compile(
    r"DEK-Info: [A-Z0-9-]{1,20}-CBC,((?:[0-9A-Fa-f]{16}){1,2})\s"
)
_ARMOUR_HEADER_OR_CHECKSUM = re.compile(
    r"^[^\n:]*+:.*|=[A-Za-z0-9+/]{4}\s*+\Z", re.MULTILINE
)
_ESCAPED_NEWLINE = re.compile(r"\\[rn]")
_MIN_KEY_BYTES = 48

# Valid signature sizes in bytes for each JSON Web Signature algorithm (RFC 7518 and 8037).
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{padding}{bits}": range(128, 1025)
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded.replace("-", "+").replace("_", "/") + "=" * (-len(unpadded) % 4),
            validate=True,
        )
    except ValueError:
        return b""


def decode_hex_or_base64(text: str) -> bytes:
    """Decode single- or multi-line text as hex, falling back to base64. Return empty bytes for invalid input."""
    encoded = "".join(_ESCAPED_NEWLINE.sub("", text).split())
    digits = encoded.removeprefix("0x")
    return (
        bytes.fromhex(digits)
        if len(digits) % 2 == 0 and re.fullmatch("[0-9a-fA-F]*", digits)
        else from_base64(encoded)
    )


def detect_armoured_key_format(body: str) -> str | None:
    """Return the format of the private key between BEGIN and END lines, or None. Line breaks may be escaped."""
    unescaped_body = _ESCAPED_NEWLINE.sub("\n", body)
    if match := _CIPHER_HEADER.search(unescaped_body):
        # Only the length of ciphertext can be validated: it must be whole blocks, each the same size as the IV.
        size = len(decode_hex_or_base64(unescaped_body[match.end() :]))
        block_size = len(match[1]) // 2
        return (
            "pem-encrypted"
            if size >= _MIN_KEY_BYTES and size % block_size == 0
            else None
        )
    return detect_private_key_format(
        decode_hex_or_base64(_ARMOUR_HEADER_OR_CHECKSUM.sub("", unescaped_body))
    )


def detect_private_key_format(data: bytes) -> str | None:
    """Return the format if ``data`` is exactly one private key, else None (e.g. for public keys and certificates)."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh" if _is_openssh_key(data.removeprefix(_OPENSSH_MAGIC)) else None
    if _is_openpgp_key(data):
        return "openpgp"
    outer_tags, outer_values = _parse_der_items(data)
    if outer_tags != [_SEQUENCE]:
        return None
    tags, values = _parse_der_items(outer_values[0])
    version = int.from_bytes(values[0]) if tags[:1] == [_INTEGER] else None
    if version == 0 and tags == [_INTEGER] * 9:
        modulus, prime1, prime2 = (int.from_bytes(values[i]) for i in (1, 4, 5))
        return "pkcs1" if modulus == prime1 * prime2 > 0 else None
    if version == 0 and tags == [_INTEGER] * 6:
        prime1, subgroup_order = (int.from_bytes(values[i]) for i in (1, 2))
        return "dsa" if subgroup_order > 1 and prime1 % subgroup_order == 1 else None
    if version == 1 and tags[1:2] == [_OCTETS] and len(values[1]) >= 20:
        return "sec1"
    if version in (0, 1) and tags[1:3] == [_SEQUENCE, _OCTETS]:
        return (
            "pkcs8"
            if _parse_object_id(values[1]) and len(_parse_der_items(values[2])[0]) == 1
            else None
        )
    if (
        version == 3
        and tags[1:2] == [_SEQUENCE]
        and _parse_object_id(values[1]).startswith(_CONTENT_TYPE_OID_PREFIXES)
    ):
        return "pkcs12"
    if tags == [_SEQUENCE, _OCTETS] and _parse_object_id(values[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "pkcs8-encrypted"
    return None


def detect_jwt_algorithm(token: str) -> str | None:
    """Return the algorithm of a ``header.claims.signature`` token if the signature size is valid for it, else None."""
    header, claims, signature = map(from_base64, token.split("."))
    try:
        algorithm = json.loads(header)["alg"]
        return (
            algorithm
            if claims and len(signature) in _SIGNATURE_SIZES[algorithm]
            else None
        )
    except (ValueError, LookupError, TypeError, RecursionError):
        return None


def _parse_der_items(data: bytes) -> tuple[list[int], list[bytes]]:
    """Parse DER items into tags and values. Return empty lists unless the items span ``data`` exactly."""
    tags, values, offset = [], [], 0
    while offset + 2 <= len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            if not 1 <= n_length_bytes <= 4:
                return [], []
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset = offset + n_length_bytes
        tags.append(tag)
        values.append(data[offset : offset + length])
        offset += length
    return (tags, values) if offset == len(data) else ([], [])


def _parse_object_id(sequence: bytes) -> bytes:
    tags, values = _parse_der_items(sequence)
    return values[0] if tags[:1] == [_OBJECT_ID] else b""


def _is_openssh_key(data: bytes) -> bool:
    """Check for the OpenSSH layout: cipher, KDF, KDF options, a key count of 1, public key and private section."""
    offset, fields = 0, []
    for is_count in (False, False, False, True, False, False):
        value = int.from_bytes(data[offset : offset + 4])
        offset = offset + 4
        fields.append(value if is_count else data[offset : offset + value])
        offset += 0 if is_count else value
    *_, n_keys, public_key, private_section = fields
    return (
        offset == len(data)
        and n_keys == 1
        and public_key[4:].startswith(_OPENSSH_KEY_TYPES)
        and len(private_section) > 0
    )


def _is_openpgp_key(data: bytes) -> bool:
    """Check for a secret-key packet with a known version and algorithm, followed only by complete packets."""
    tag, start, end = _parse_openpgp_packet(data, 0)
    if tag != _SECRET_KEY_PACKET_TAG or end - start < _MIN_KEY_BYTES:
        return False
    version, algorithm = data[start], data[start + 5]
    while tag is not None and end < len(data):
        tag, _, end = _parse_openpgp_packet(data, end)
    return (
        tag is not None
        and version in _PACKET_VERSIONS
        and algorithm in _PACKET_ALGORITHMS
    )


def _parse_openpgp_packet(data: bytes, offset: int) -> tuple[int | None, int, int]:
    """Return the tag, body start and body end of the packet at ``offset``.

    The tag is None unless the packet is complete and has a definite length.
    """
    tag_byte, first_octet, second_octet = data[offset : offset + 3].ljust(3, b"\0")
    tag, has_definite_length = tag_byte & 0x3F, True
    if not tag_byte & 0x40:
        tag = tag_byte >> 2 & 0x0F
        has_definite_length = tag_byte & 3 != 3
        start = offset + 1 + (1 << (tag_byte & 3))
        length = int.from_bytes(data[offset + 1 : start])
    elif first_octet < 192:
        start, length = offset + 2, first_octet
    elif first_octet < 224:
        start = offset + 3
        length = (first_octet - 192) * 256 + second_octet + 192
    else:
        has_definite_length = first_octet == 255
        start = offset + 6
        length = int.from_bytes(data[offset + 2 : offset + 6])
    is_valid = tag_byte & 0x80 and has_definite_length and start + length <= len(data)
    return tag if is_valid else None, start, start + length
