"""Encode and decode WARC 1.1 records (ISO 28500), writing one gzip member per record for random access by offset."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MISSING_URL = "about:blank"
PAGE_ID_PATTERN = re.compile(r"<urn:x-capture:\d+:(-?\d{1,19})>")

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 31
GZIP_LEVEL = 4
WARC_MAGIC, BLANK_LINE = b"WARC/", b"\r\n\r\n"
READ_BYTES = 2**13


class Capture(NamedTuple):
    page_id: int
    url: str | None
    captured_at: datetime

    def headers(
        self, id_header: str, uri_header: str, date_header: str
    ) -> dict[str, str]:
        """Build the ID, URL and date headers, escaping spaces, control characters and angle brackets in the URL."""
        timestamp = self.captured_at.isoformat()
        return {
            id_header: f"<urn:x-capture:{re.sub(r'\D', '', timestamp)}:{self.page_id}>",
            uri_header: re.sub(
                r"[\x00-\x20\x7f<>]",
                lambda match: quote(match[0]),
                self.url or MISSING_URL,
            ),
            date_header: f"{timestamp}Z",
        }


class Record(NamedTuple):
    """A decoded WARC record. For a corrupt byte range, only ``offset``, ``length`` and ``is_intact`` are set."""

    offset: int
    length: int
    is_intact: bool = False
    record_type: str | None = None
    page_id: int | None = None
    url: str | None = None
    captured_at: datetime | None = None
    refers_to: int | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


RECORD_SCHEMA = (
    "offset long, length long, is_intact boolean, record_type string, page_id long, url string,"
    " captured_at timestamp_ntz, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes) -> bytes:
    return zlib.compress(data, GZIP_LEVEL, GZIP_FORMAT)


def encode_record(
    capture: Capture, payload: bytes, original: Capture | None = None
) -> bytes:
    """Encode a response record or, if ``original`` is given, a revisit record with HTTP headers but no payload."""
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_head.encode() + BLANK_LINE + (b"" if original else payload)
    headers = {"WARC-Type": REVISIT if original else RESPONSE}
    headers |= capture.headers("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    if original:
        headers |= original.headers(
            "WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"
        )
        headers["WARC-Profile"] = REVISIT_PROFILE
    headers |= {
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return gzip_member(warc_head.encode() + BLANK_LINE + block + BLANK_LINE)


def decode_archive(archive: bytes) -> Iterator[Record]:
    """Yield the records of a WARC file that is either uncompressed or gzipped per record.

    Corrupt data is skipped up to the start of the next record and reported as a single non-intact record.
    """
    magic, read_record = (
        (WARC_MAGIC, _read_uncompressed_record)
        if archive.startswith(WARC_MAGIC)
        else (GZIP_MAGIC, _read_gzip_member)
    )
    offset = 0
    while offset < len(archive):
        try:
            data, end = read_record(archive, offset)
            if data:
                yield _decode_record(data, offset, end - offset)
        except (zlib.error, KeyError, ValueError):
            end = (
                next_offset
                if (next_offset := archive.find(magic, offset + 1)) > 0
                else len(archive)
            )
            yield Record(offset, end - offset)
        offset = end


def _read_uncompressed_record(archive: bytes, offset: int) -> tuple[bytes, int]:
    block_start = archive.index(BLANK_LINE, offset) + len(BLANK_LINE)
    headers, _ = _split_message(archive[offset:block_start])
    block_end = block_start + int(headers["content-length"])
    if block_end < block_start or not archive.startswith(BLANK_LINE, block_end):
        raise ValueError("the record does not end where its length says")
    end = block_end + len(BLANK_LINE)
    return archive[offset:end], end


def _read_gzip_member(archive: bytes, offset: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    parts = []
    while not decompressor.eof:
        if not (chunk := archive[offset : offset + READ_BYTES]):
            raise ValueError("the file ends inside a record")
        parts.append(decompressor.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(decompressor.unused_data)


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _decode_record(data: bytes, offset: int, length: int) -> Record:
    headers, body = _split_message(data)
    record_type = headers["warc-type"]
    content_length = int(headers["content-length"])
    if not data.startswith(WARC_MAGIC) or body[content_length:] != BLANK_LINE:
        raise ValueError("a gzip member must hold one whole record")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_message(body[:content_length])
        if is_http
        else ({}, body[:content_length])
    )
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if record_type == REVISIT:
        payload, payload_digest = None, expected_digest
        n_bytes = (
            int(http_headers["content-length"])
            if "content-length" in http_headers
            else None
        )
    else:
        n_bytes = len(payload)
        payload_digest = digest(payload)
    id_matches = (
        PAGE_ID_PATTERN.fullmatch(headers.get(name, ""))
        for name in ("warc-record-id", "warc-refers-to")
    )
    page_id, refers_to = (match and int(match[1]) for match in id_matches)
    captured_at = datetime.fromisoformat(headers["warc-date"].removesuffix("Z"))
    # Some WARC 1.0 writers wrap the URL in angle brackets.
    url = (
        re.sub(r"\A<(.*)>\Z", r"\1", headers["warc-target-uri"])
        if "warc-target-uri" in headers
        else None
    )
    is_intact = algorithm != "sha1" or expected_digest == payload_digest
    return Record(
        offset,
        length,
        is_intact,
        record_type,
        page_id,
        url,
        captured_at,
        refers_to,
        n_bytes,
        payload_digest,
        payload,
    )
