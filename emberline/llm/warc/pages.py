"""Decode a crawl's WARC records into HTML pages, ready for text extraction."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when
from pyspark.sql.pandas.types import from_arrow_schema

from emberline.llm.blocks import BLOCK_BYTES
from emberline.llm.warc import codings

_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "status": pa.int64(),
        "content_type": pa.string(),
        "encoding": pa.string(),
        "fault": pa.string(),
    }
)
_HTML_CONTENT_TYPE_PATTERN = r"(?i)^(text/html|application/xhtml\+xml)\b"


def extract_html_pages(
    records: DataFrame, max_bytes: int = codings.MAX_BYTES
) -> DataFrame:
    """Decode the response and revisit `records` from `read_archives` into `html` text.

    Each row also has the capture's `page_id`, `url`, `record_id`, `date`, `status` and
    `content_type`, and the detected `encoding`. Captures that declare a non-HTML type are filtered
    out. Content in gzip, deflate, Brotli or Zstandard is decompressed. No shuffle is required.

    Pages are never truncated. A page that can't be decoded has null html and a `fault`: the
    record's existing fault, `broken_compression`, `unknown_coding`, `too_large` if it decompresses
    to more than `max_bytes`, or `no_payload` if the records were read without payloads. An empty
    payload gives an empty page, duplicate records give duplicate rows, extra columns are ignored,
    and empty input gives no rows.
    """
    content_type = col("headers")["content-type"]
    may_be_html = content_type.isNull() | content_type.rlike(_HTML_CONTENT_TYPE_PATTERN)
    captures = records.where(
        col("record_type").isin("response", "revisit") & may_be_html
    ).select(
        "page_id",
        "url",
        "record_id",
        "date",
        "status",
        content_type.alias("content_type"),
        col("headers")["content-encoding"].alias("codings"),
        "payload",
        coalesce("fault", when(isnull("payload"), "no_payload")).alias("fault"),
    )
    return captures.mapInArrow(
        partial(_decode_page_batches, max_bytes=max_bytes),
        from_arrow_schema(_PAGE_SCHEMA),
    )


def _decode_page_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decode pages and rebatch them by size, since they can be far larger once decompressed."""
    for batch in batches:
        buffer, buffer_size = [], 0
        for capture in batch.to_pylist():
            buffer.append(
                capture if capture["fault"] else _decode_page(capture, max_bytes)
            )
            buffer_size += len(buffer[-1].get("html", ""))
            if buffer_size >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _PAGE_SCHEMA)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _PAGE_SCHEMA)


def _decode_page(capture: dict, max_bytes: int) -> dict:
    try:
        body = codings.decode_body(capture["payload"], capture["codings"], max_bytes)
    except codings.BodyDecodingError as error:
        return capture | {"fault": str(error)}
    html, encoding = codings.decode_page_text(body, capture["content_type"])
    return capture | {"html": html, "encoding": encoding}
