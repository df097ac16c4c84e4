"""Encoding and decoding of WARC 1.1 records, and scanning of archives for record offsets."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from io import BufferedReader
from urllib.parse import quote

from fitloom.errors import InputError

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
HEADER_TERMINATOR = b"\r\n\r\n"
HEAD_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
# WARC extension fields that store page ids.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of the payload in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_target_uri(url: str | None) -> str | None:
    """Percent-encode spaces, control characters and non-ASCII characters so the URL is valid in a header."""
    return url and quote(url, URL_SAFE_CHARS)


def encode_record(page: dict, digest: str, date: str) -> bytes:
    """Encode a page as a gzip member holding a response record, or a revisit record if it has an `original`."""
    payload = page["payload"]
    original = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields |= {
            "WARC-Refers-To": original["record_id"],
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1" + header.encode() + HEADER_TERMINATOR + block + HEADER_TERMINATOR,
        1,
        GZIP_WBITS,
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields, keyed by lowercase name, and its body. The start line is skipped."""
    header, _, body = message.partition(HEADER_TERMINATOR)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def decode_record(data: bytes) -> dict:
    """Parse an uncompressed or gzipped record. For a revisit, the payload size and digest come from its headers."""
    try:
        data = gzip.decompress(data) if data.startswith(GZIP_MAGIC) else data
    except (OSError, EOFError, zlib.error) as error:
        raise InputError("A record cannot be decompressed.") from error
    fields, block = _split_headers_and_body(data)
    length = _parse_int(fields.get("content-length"))
    if not data.startswith(b"WARC/") or length is None or len(block) < length:
        raise InputError("A record is cut off, or is no WARC record.")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers_and_body(block[:length]) if is_http else ({}, block[:length])
    )
    is_revisit = fields.get("warc-type") == "revisit"
    declared_digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    return {
        "page_id": _parse_int(fields.get(PAGE_ID.lower())),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            _parse_int(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": declared_digest if is_revisit else payload_digest(payload),
        "refers_to": _parse_int(fields.get(REFERS_TO_PAGE_ID.lower())),
        "refers_to_record": fields.get("warc-refers-to"),
    }


def _declared_record_size(header: bytes) -> int:
    """Compute the total uncompressed size of a record from its header."""
    length = _parse_int(_split_headers_and_body(header)[0].get("content-length"))
    if (
        not header.startswith(b"WARC/")
        or HEADER_TERMINATOR not in header
        or length is None
        or length < 0
    ):
        raise InputError("An archive holds something that is no WARC record.")
    return header.index(HEADER_TERMINATOR) + length + 2 * len(HEADER_TERMINATOR)


def _skip_plain_record(archive: BufferedReader) -> tuple[bytes, int]:
    header = b""
    while not header.endswith(HEADER_TERMINATOR) and (
        line := archive.readline(HEAD_BYTES - len(header))
    ):
        header += line
    size = _declared_record_size(header)
    bytes_read = len(header)
    while chunk := archive.read(min(size - bytes_read, HEAD_BYTES)):
        bytes_read += len(chunk)
    if bytes_read < size:
        raise InputError("An archive is cut off.")
    return header, bytes_read


def _skip_gzipped_record(archive: BufferedReader) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    header = b""
    size = 0
    bytes_read = 0
    while not decompressor.eof and (chunk := archive.peek()):
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error as error:
            raise InputError("A record cannot be decompressed.") from error
        header = header + decompressed[: HEAD_BYTES - len(header)]
        size = size + len(decompressed)
        bytes_read += len(archive.read(len(chunk) - len(decompressor.unused_data)))
    if not decompressor.eof or size != _declared_record_size(header):
        raise InputError("An archive is cut off, or is not gzipped record by record.")
    return header, bytes_read


def scan_records(archive: BufferedReader, offset: int = 0) -> Iterator[dict]:
    """Yield the `offset`, stored `length` and `url` of each plain or gzipped record without buffering it in full."""
    while first_byte := archive.peek()[:1]:
        header, length = (
            _skip_gzipped_record(archive)
            if GZIP_MAGIC.startswith(first_byte)
            else _skip_plain_record(archive)
        )
        yield {
            "offset": offset,
            "length": length,
            "url": _split_headers_and_body(header)[0].get("warc-target-uri"),
        }
        offset += length
