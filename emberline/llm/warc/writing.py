"""Write pages as WARC 1.1 archives with deduplicated payloads."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from uuid import UUID, uuid3

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    when,
)

from emberline.llm.documents import to_sortable_id
from emberline.llm.warc import framing
from emberline.operators.joins import lookup
from emberline.session import run_concurrently
from emberline.storage import files
from emberline.storage.releases import new_version
from emberline.storage.scratch import job_scratch, stage

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings for how pages are split into records and files.

    Payloads of at least `revisit_bytes` are deduplicated. Payloads over `chunk_bytes` use chunked
    transfer encoding. Blocks over `segment_bytes` are split into continuation records, so a file of
    `records_per_file` records has a bounded size regardless of page size.
    """

    revisit_bytes: int = 100
    chunk_bytes: int = 4 * 2**10
    segment_bytes: int = 16 * 2**10
    records_per_file: int = 2**16
    gzip_level: int = 3

    def __post_init__(self):
        if min(self.chunk_bytes, self.segment_bytes, self.records_per_file) < 1:
            raise ValueError("chunks, segments and files must have room for something")


def write_archives(
    pages: DataFrame,
    output: str,
    layout: ArchiveLayout = ArchiveLayout(),
    date: datetime | None = None,
) -> str:
    """Publish rows of `page_id`, `url` and `html` as a new version in `output`; return its path.

    The version contains `.warc.gz` files with one gzip member per record. Among pages with
    identical payloads, the one with the lowest id is written as a response and the rest as revisits
    that refer to it. Records are timestamped with `date`, which defaults to the current time.

    Null html is treated as empty. Null ids sort last, and a null id or url omits that header. Spaces
    and control characters in a url are percent-encoded. Pages are never truncated. Duplicate rows
    give duplicate records. Extra columns are ignored, and empty input gives no records.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        "page_id",
        "url",
        to_sortable_id("page_id").alias("place"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("name", md5(to_json(struct("page_id", "url", "digest"))))
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    with job_scratch(spark), new_version(spark, output) as path:
        by_digest = hashed_pages.filter(
            length("payload") >= layout.revisit_bytes
        ).groupBy("digest")
        first_per_digest = by_digest.agg(
            F.min(struct("place", "name")).alias("first"), count("*").alias("pages")
        )
        duplicate_digests = stage(
            first_per_digest.filter(col("pages") > 1).drop("pages")
        )
        is_revisit = col("place") > col("first.place")
        captures = lookup(hashed_pages, duplicate_digests, "digest").select(
            "name",
            "page_id",
            "url",
            "digest",
            when(is_revisit, col("first.name")).alias("original"),
            when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        )
        members = captures.mapInArrow(
            partial(_compress_page_batches, layout=layout, date=timestamp),
            "member binary",
        )
        # The text writer emits bytes unchanged, and its NUL line separator completes each gzip member.
        writer = members.select(col("member").cast("string")).write
        writer.option("maxRecordsPerFile", layout.records_per_file).text(
            path, "none", "\0"
        )
        _rename_to_warc_gz(spark, path)
    return path


def _rename_to_warc_gz(spark: SparkSession, directory: str) -> None:
    part_files = [
        f"{directory}/{name}"
        for name in files.list_names(spark, directory)
        if name.endswith(".txt")
    ]
    renames = (
        partial(files.rename, spark, p, p.removesuffix("txt") + "warc.gz")
        for p in part_files
    )
    run_concurrently(spark, *renames)


def _compress_page_batches(
    batches: Iterator[pa.RecordBatch], layout: ArchiveLayout, date: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = (
            record
            for row in batch.to_pylist()
            for record in _build_page_records(row, layout, date)
        )
        members = [
            _gzip_without_last_byte(record, layout.gzip_level) for record in records
        ]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _gzip_without_last_byte(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer adds back.

    The last byte is zero for records under 16 MiB. If it isn't, an empty member is appended first,
    since that always ends in zero.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    return (member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def _build_page_records(
    page: dict, layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    """Yield a page's revisit or response record, plus continuation records for a long response."""
    record_uuid = UUID(page["name"], version=3)
    url = page["url"] and _UNSAFE_FIELD_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", page["url"]
    )

    def base_fields(record_type: str, record_id: UUID) -> dict:
        id_fields = {"WARC-Type": record_type, "WARC-Record-ID": f"<{record_id.urn}>"}
        return id_fields | {"WARC-Date": date, "WARC-Target-URI": url}

    page_fields = {
        framing.PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"]:
        original_uuid = UUID(page["original"], version=3)
        revisit_fields = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original_uuid.urn}>",
        }
        yield framing.format_record(
            base_fields("revisit", record_uuid) | page_fields | revisit_fields,
            _format_http_headers({}),
        )
        return

    block = _format_http_response(page["payload"], layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    first_segment_fields = {
        "WARC-Segment-Number": 1 if len(block) > segment_bytes else None
    }
    yield framing.format_record(
        base_fields("response", record_uuid) | page_fields | first_segment_fields,
        block[:segment_bytes],
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        segment_fields = {
            "WARC-Segment-Origin-ID": f"<{record_uuid.urn}>",
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        continuation_fields = base_fields(
            "continuation", uuid3(record_uuid, str(segment_number))
        )
        yield framing.format_record(
            continuation_fields | segment_fields, block[start : start + segment_bytes]
        )


def _format_http_headers(fields: dict) -> bytes:
    default_fields = {"Content-Type": "text/html; charset=utf-8"}
    return framing.format_headers("HTTP/1.1 200 OK", default_fields | fields)


def _format_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    if len(payload) > chunk_bytes:
        return _format_http_headers({"Transfer-Encoding": "chunked"}) + framing.chunked(
            payload, chunk_bytes
        )
    return _format_http_headers({"Content-Length": len(payload)}) + payload
