"""Parse and serialize WARC records (ISO 28500) and the HTTP messages they contain (RFC 9112)."""

import re
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Every record starts with this marker, but it can also occur inside a record.
RECORD_START = b"WARC/1."
# Delimiter for reading archives. Only a complete archive's last segment keeps its final line feed.
SEPARATOR = b"\n" + RECORD_START
# Header holding the id of the source row that a record was written from.
PAGE_ID_HEADER = "Page-ID"

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_VERSION_AND_FIELD_PATTERN = re.compile(rb"[01]\r\n[\w-]+:")
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcRecord(NamedTuple):
    """A raw record: header fields keyed by lowercase name, content block, and fault code if any."""

    fields: dict[str, str]
    block: bytes
    fault: str | None = None


def format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the header section of a WARC record or HTTP message, omitting None values."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return f"{first_line}\r\n{''.join(lines)}\r\n".encode()


def parse_warc_headers(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a record into its first line, header fields and remaining bytes."""
    header, _, rest = message.partition(_BLANK_LINE)
    first_line, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        rest,
    )


def parse_http_message(message: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP message into its status, headers and body, as leniently as a client would.

    Lines may end in a bare LF, repeated header values are joined with commas, and interim (1xx)
    responses before the final one are skipped. The status is None for a request.
    """
    while True:
        match = _HTTP_HEADER_END_PATTERN.search(message)
        header, message = (
            (message[: match.start()], message[match.end() :])
            if match
            else (message, b"")
        )
        first_line, *lines = _HEADER_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        status = parse_int64(first_line.partition(" ")[2][:3])
        if status not in range(100, 200) or not message.startswith(b"HTTP/"):
            break
    headers: dict[str, list[str]] = {}
    for name, _, value in (line.partition(":") for line in lines if line):
        headers.setdefault(name.strip().lower(), []).append(value.strip(" \t\r"))
    return (
        status,
        {name: ", ".join(values) for name, values in headers.items()},
        message,
    )


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is invalid or out of range."""
    digits = (text or "").removeprefix("-")
    is_number = digits.isascii() and digits.isdigit() and len(digits) <= 19
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record."""
    return (
        format_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def parse_records(splits: Iterator[bytes]) -> Iterator[WarcRecord]:
    """Parse the records of one archive, given its bytes split on `SEPARATOR`.

    `Content-Length` determines which `RECORD_START` markers are inside a record. Bytes that don't
    form a record are yielded as a `malformed` one. After an incorrect length, parsing backtracks to
    the first record it skipped. An archive that is cut short ends with a `truncated` record.
    """
    pieces, pushback = _pieces(splits), deque()

    def next_piece() -> bytes | None:
        return pushback.popleft() if pushback else next(pieces, None)

    if (preamble := next_piece()).strip():
        yield WarcRecord({}, preamble, "malformed")
    while (piece := next_piece()) is not None:
        parts = [piece]
        while _BLANK_LINE not in parts[-1] and (next_part := next_piece()) is not None:
            parts.append(next_part)
        _, fields, rest = parse_warc_headers(RECORD_START.join(parts))
        length = parse_int64(fields.get("content-length"))
        if length is None or length < 0:
            yield WarcRecord(
                fields, rest, "malformed" if _BLANK_LINE in parts[-1] else "truncated"
            )
            continue

        parts, bytes_read = [rest], len(rest)
        while bytes_read < length and (next_part := next_piece()) is not None:
            parts.append(next_part)
            bytes_read += len(RECORD_START) + len(next_part)
        trailer = (
            parts[-1][length - bytes_read :]
            if 0 < bytes_read - length <= len(parts[-1])
            else b""
        )
        n_parts, fault = len(parts), None
        if not trailer.startswith(_LINE_END) or trailer.strip():
            n_parts = next(
                (
                    i
                    for i in range(1, n_parts)
                    if _VERSION_AND_FIELD_PATTERN.match(parts[i])
                ),
                n_parts,
            )
            fault = (
                "truncated"
                if bytes_read < length and n_parts == len(parts)
                else "wrong_length"
            )
            pushback.extendleft(reversed(parts[n_parts:]))
        yield WarcRecord(fields, RECORD_START.join(parts[:n_parts])[:length], fault)


def _pieces(splits: Iterator[bytes]) -> Iterator[bytes]:
    """Split the archive at every `RECORD_START`, including a final one whose record was cut off."""
    current = next(splits, b"")
    for next_split in splits:
        yield from (current + b"\n").split(RECORD_START)
        current = next_split
    is_truncated = current.endswith(_BLANK_LINE[:-1])
    yield from (current + SEPARATOR if is_truncated else current).split(RECORD_START)


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode `payload` with chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked_body(body: bytes) -> bytes | None:
    """Decode a chunked body, dropping extensions and trailers. Return None if it is malformed."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, offset):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        end = header.end() + size
        if body[end : end + len(_LINE_END)] != _LINE_END:
            return None
        chunks.append(body[header.end() : end])
        offset = end + len(_LINE_END)
    return None
