"""Encode WARC 1.1 records and recover records from files that may be corrupt at any offset."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from io import SEEK_END, BytesIO
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANDATORY_FIELDS = {"warc-record-id", "content-length", "warc-date", "warc-type"}
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)

MAX_LINE_BYTES = 2**24
MAX_MEMBER_BYTES = 2**31 - 1
_URI_CHARACTERS = bytes(range(0x21, 0x7F))
_READ_BYTES = 2**14


class Record(NamedTuple):
    """A WARC record that passed validation. Field names are lowercased."""

    offset: int
    length: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no readable record, and its first validation error."""

    offset: int
    length: int
    problem: str


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def encode_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    size: int,
    digest: str,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Encode a response record or, if ``refers_to`` is set, a revisit record with HTTP headers but no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_CHARACTERS),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        original_id = _make_record_id(refers_to, digest)
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "Refers-To-Page-ID": refers_to,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def recover_records(
    source: BinaryIO,
    split_start: int = 0,
    split_end: int | None = None,
    starts: re.Pattern = RECORD_START,
) -> Iterator[Record | Gap]:
    """Read plain or gzipped records, resynchronizing at the next gzip member or version line after corruption.

    Records and gaps together cover the file. Entries inside a gzip member are reported with the member's byte range.

    Given ``split_start`` and ``split_end``, only records that start in that range are read, each with any gap that
    follows it. Bytes before the first such record are left to the reader of the previous split.
    """
    file_size = source.seek(0, SEEK_END)
    offset = split_start
    gap = None
    in_sync = split_start == 0
    split_end = file_size if split_end is None else min(split_end, file_size)
    while offset < (scan_limit := file_size if in_sync else split_end):
        try:
            source.seek(offset)
            is_gzip = (
                starts is RECORD_START and source.read(len(GZIP_MAGIC)) == GZIP_MAGIC
            )
            entries, end = (
                _read_member(source, offset)
                if is_gzip
                else _read_record(source, offset, file_size)
            )
        except CorruptRecordError as error:
            if in_sync and not gap:
                gap = Gap(offset, 0, str(error))
            offset = _find_next_record_start(source, starts, offset + 1, scan_limit)
            continue
        if offset >= split_end:
            break
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from entries
        offset, gap, in_sync = end, None, True
    if gap:
        yield gap._replace(length=offset - gap.offset)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _find_next_record_start(
    source: BinaryIO, starts: re.Pattern, scan_start: int, size: int
) -> int:
    for offset in range(scan_start, size, _READ_BYTES):
        source.seek(offset)
        # Overlap reads so that a start marker spanning a chunk boundary is not missed.
        if match := starts.search(source.read(_READ_BYTES + 16)):
            return offset + match.start()
    return size


def _read_member(source: BinaryIO, offset: int) -> tuple[Iterator[Record | Gap], int]:
    source.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    content = BytesIO()
    while not decompressor.eof:
        if not (chunk := source.read(_READ_BYTES)):
            raise CorruptRecordError("the gzip member is cut off")
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("the gzip member is corrupt") from error
        if content.tell() > MAX_MEMBER_BYTES:
            raise CorruptRecordError("the gzip member is too large")
    end = source.tell() - len(decompressor.unused_data)
    return (
        entry._replace(offset=offset, length=end - offset)
        for entry in recover_records(content, starts=VERSION_LINE)
    ), end


def _read_record(source: BinaryIO, offset: int, size: int) -> tuple[list[Record], int]:
    source.seek(offset)
    if not VERSION_LINE.fullmatch(source.readline(16)):
        raise CorruptRecordError("there is no version line")
    fields = _read_fields(source)
    if not (
        fields.keys() >= MANDATORY_FIELDS
        and re.fullmatch(r"[0-9]{1,18}", length := fields["content-length"])
    ):
        raise CorruptRecordError("a mandatory field is missing")
    if source.tell() + int(length) + len(BLANK_LINE) > size:
        raise CorruptRecordError("the record is cut off")
    block = source.read(int(length))
    if source.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("the record does not end where its length says")
    _check_digest(fields.get("warc-block-digest"), block)
    is_response = fields["warc-type"] == "response"
    is_http = (
        fields.get("content-type", "").startswith("application/http")
        or is_response
        and block[:5] == b"HTTP/"
    )
    http_headers, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    if is_response and "warc-truncated" not in fields:
        _check_digest(fields.get("warc-payload-digest"), payload)
    return [
        Record(offset, source.tell() - offset, fields, http_headers, payload)
    ], source.tell()


def _read_fields(source: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := source.readline(MAX_LINE_BYTES)) != b"\r\n":
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {text.strip()}".strip()
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A duplicate WARC-Type means that a truncated header ran into the next record's header.
        if (
            not colon
            or not text.endswith("\r\n")
            or name == "warc-type"
            and name in fields
        ):
            raise CorruptRecordError("a header line is malformed")
        fields[name] = value.strip()
    return fields


def _check_digest(expected_digest: str | None, content: bytes) -> None:
    """Verify ``content`` against a hex or base32 digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError("a digest does not match")
