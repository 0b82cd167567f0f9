"""Decode HTTP bodies: chunked transfer encoding, compression and character encodings."""

import codecs
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

from emberline.llm.warc.framing import decode_chunked_body

# Default limit on decompressed size. A decompression bomb can expand a millionfold.
MAX_BYTES = 256 * 2**20

_READ_CHUNK_BYTES = 2**20
# Maps HTTP coding names to Arrow compression codecs.
_COMPRESSION_CODECS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}

_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_META_TAG_PATTERN = re.compile(rb"<meta\s[^>]*", re.IGNORECASE)
# A page must declare its encoding within this many bytes.
_CHARSET_PRESCAN_BYTES = 1024
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Python codec names for web encodings, and the supersets that browsers substitute for some of them.
_WEB_ENCODING_PATTERN = re.compile(
    r"utf-8|utf-16(-.e)?|ascii|cp(866|874|9..|125.)|tis-620|shift_jis"
    r"|(iso8859|koi8|mac|gb|big5|euc|iso2022).*"
)
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}


class BodyDecodingError(Exception):
    """Raised when an HTTP body can't be decoded. The message is the fault code."""


def decode_body(body: bytes, header: str | None, max_bytes: int = MAX_BYTES) -> bytes:
    """Decode the codings in a `Transfer-Encoding` or `Content-Encoding` header, in reverse order.

    Raises `BodyDecodingError` with `broken_chunks`, `broken_compression`, `unknown_coding`, or
    `too_large` if the body decompresses to more than `max_bytes`.
    """
    codings = (header or "").lower().replace(",", " ").split()
    # Chunked is always the outermost coding and is applied once, even if the header is repeated.
    if "chunked" in codings and (body := decode_chunked_body(body)) is None:
        raise BodyDecodingError("broken_chunks")
    for coding in reversed(codings):
        if coding not in ("chunked", "identity") and body:
            body = _decompress(body, coding, max_bytes)
    return body


def decode_page_text(body: bytes, content_type: str | None) -> tuple[str, str]:
    """Return a page's decoded text and the character encoding used.

    A byte order mark takes precedence, then `content_type`, then a `meta` tag near the start.
    Otherwise tries UTF-8 and falls back to Windows-1252. Invalid bytes become U+FFFD.
    """
    bom_encodings = (
        encoding for bom, encoding in _BOM_ENCODINGS.items() if body.startswith(bom)
    )
    meta_encodings = _declared_charsets(
        b" ".join(_META_TAG_PATTERN.findall(body[:_CHARSET_PRESCAN_BYTES]))
    )
    # Ignore UTF-16 declarations: a tag that was readable as ASCII can't be in UTF-16.
    valid_meta_encodings = (
        encoding for encoding in meta_encodings if not encoding.startswith("utf-16")
    )
    if candidates := [
        *bom_encodings,
        *_declared_charsets((content_type or "").encode()),
        *valid_meta_encodings,
    ]:
        return body.decode(candidates[0], "replace"), candidates[0]
    try:
        return body.decode(), "utf-8"
    except UnicodeDecodeError:
        return body.decode("cp1252", "replace"), "cp1252"


def _declared_charsets(text: bytes) -> Iterator[str]:
    for label in _CHARSET_PATTERN.findall(text):
        try:
            name = codecs.lookup(label.decode()).name
        except LookupError:
            continue
        if _WEB_ENCODING_PATTERN.fullmatch(name):
            yield _ENCODING_SUPERSETS.get(name, name)


def _decompress(body: bytes, coding: str, max_bytes: int) -> bytes:
    if coding != "deflate" and coding not in _COMPRESSION_CODECS:
        raise BodyDecodingError("unknown_coding")
    decompressed = bytearray()
    try:
        for chunk in (
            _inflate(body) if coding == "deflate" else _stream_decompress(body, coding)
        ):
            decompressed += chunk
            if len(decompressed) > max_bytes:
                raise BodyDecodingError("too_large")
    except (OSError, zlib.error) as error:
        raise BodyDecodingError("broken_compression") from error
    return bytes(decompressed)


def _stream_decompress(body: bytes, coding: str) -> Iterator[bytes]:
    with pa.input_stream(pa.py_buffer(body), _COMPRESSION_CODECS[coding]) as stream:
        while chunk := stream.read(_READ_CHUNK_BYTES):
            yield chunk


def _inflate(body: bytes) -> Iterator[bytes]:
    """Decompress a `deflate` body, with or without the required zlib wrapper, as servers send both."""
    has_zlib_header = (
        body[0] & 0x0F == zlib.DEFLATED and int.from_bytes(body[:2]) % 31 == 0
    )
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
    )
    while not decompressor.eof:
        chunk = decompressor.decompress(body, _READ_CHUNK_BYTES)
        body = decompressor.unconsumed_tail
        if not (chunk or body or decompressor.eof):
            raise zlib.error("the stream breaks off")
        yield chunk
