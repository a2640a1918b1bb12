"""Encoding and decoding of WARC records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import re
import string
import uuid
import zlib
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

# The gzip magic bytes plus the deflate method byte, and the zlib wbits value that selects the gzip format.
GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31

_VERSION_PREFIX = b"WARC/1."
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 8 << 10


@dataclass(frozen=True)
class Member:
    """A decoded record: header fields keyed by lowercase name, the content block, and the end offset in the file."""

    fields: dict[str, str]
    block: bytes
    end: int


def encode_record(page: dict, date: str) -> bytes:
    """Encode a page as a gzip member: a revisit if ``original`` is set, otherwise a response with the payload."""
    original = page["original"]
    digest = page["digest"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    block = http_header.encode() + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def decode_member(stream: BinaryIO, offset: int) -> Member | None:
    """Decode the record whose gzip member starts at ``offset``, or return None if there is no valid record there.

    The bytes must decompress to a WARC record with all required header fields, exactly the declared length, and a
    valid checksum. False matches of the gzip signature fail within the first block.
    """
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    data = bytearray()
    fields = None
    size = _MAX_HEADER_BYTES
    while not decompressor.eof:
        compressed = stream.read(_READ_BYTES)
        try:
            data += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not _VERSION_PREFIX.startswith(
            data[: len(_VERSION_PREFIX)]
        ):
            return None
        if fields is None and (header_end := data.find(_BLANK_LINE)) >= 0:
            fields = _parse_fields(data[:header_end])
            if (
                not _REQUIRED_FIELDS <= fields.keys()
                or (length := _parse_int64(fields["content-length"])) is None
            ):
                return None
            size = header_end + length + 2 * len(_BLANK_LINE)
        if len(data) > size:
            return None
    if fields is None or len(data) != size or not data.endswith(_BLANK_LINE):
        return None
    block = bytes(data[header_end + len(_BLANK_LINE) : -len(_BLANK_LINE)])
    return Member(fields, block, stream.tell() - len(decompressor.unused_data))


def member_to_row(member: Member) -> dict:
    """Convert a record to a row. An HTTP record's payload is its raw body; a revisit has only a payload size."""
    fields = member.fields
    payload = member.block
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = payload.partition(_BLANK_LINE)
        http_fields = _parse_fields(header)
    is_revisit = fields["warc-type"] == "revisit"
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("warc-page-id", "")),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            _parse_int64(http_fields.get("content-length", ""))
            if is_revisit
            else len(payload)
        ),
        "stated_digest": fields.get("warc-payload-digest"),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to_page": _parse_int64(fields.get("warc-refers-to-page-id", "")),
    }


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
