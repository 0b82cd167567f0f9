"""Read WARC archives and reassemble segmented records.

Each archive is streamed through one task, which decodes its unsegmented records. Segments can be in
any file and in any order, so only they are shuffled: grouped by origin record id, sorted by segment
number, validated against the declared total length and concatenated. Transfer encoding is decoded
after reassembly, because a segment can end anywhere within a chunk.
"""

import hashlib
from base64 import b32decode
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    nvl,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from emberline.llm.blocks import BLOCK_BYTES, SMALL_BATCH_CONF
from emberline.llm.documents import to_sortable_id
from emberline.llm.warc import codings, framing
from emberline.operators.joins import lookup
from emberline.session import temporary_settings
from emberline.storage.releases import resolve_current_path
from emberline.storage.scratch import stage

# `block` is set only until the record is decoded. `origin_id` is set only for segments.
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "original_id": pa.string(),
        "stated_digest": pa.string(),
        "is_http": pa.bool_(),
        "origin_id": pa.string(),
        "segment": pa.int64(),
        "total_length": pa.int64(),
        "block": pa.binary(),
        "n_segments": pa.int32(),
        "status": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)
_HEADER_COLUMNS = _RECORD_SCHEMA.names[: _RECORD_SCHEMA.names.index("origin_id")]
_PAYLOAD_COLUMNS = ["payload", "payload_bytes", "payload_digest"]
# Digest size in bytes for each algorithm that is verified.
_DIGEST_BYTES = {"md5": 16, "sha1": 20, "sha256": 32, "sha512": 64}

# Disable file splitting: record boundaries can only be found by reading from the start of a file.
_WHOLE_FILE_READ_CONF = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
    **SMALL_BATCH_CONF,
}


def read_archives(
    spark: SparkSession, path: str, salvage: bool = False, payloads: bool = True
) -> DataFrame:
    """Read the `.warc` or `.warc.gz` files stored or published at `path`, one row per record.

    - `file`, `record_id`, `record_type`, `page_id`, `url`, `date`: from the record's first segment
    - `n_segments`, and the `status` and `headers` of an HTTP message
    - `payload`, `payload_bytes`, `payload_digest`: the transfer-decoded payload, its size and its
      hex SHA-256; a revisit takes these from the response whose `page_id` is in `refers_to`
    - `fault`: null, or the reason there is no payload: `malformed`, `truncated`, `wrong_length`,
      `wrong_block_digest`, `missing_segment`, `conflicting_segments`, `wrong_total_length`,
      `wrong_digest`, `missing_original`, or a fault code from `codings.decode_body`

    A corrupt segment is ignored if any file has a valid copy of it. A revisit without
    `WARC-Refers-To` resolves to the response with the same payload digest and the lowest `page_id`.

    Missing fields are null. Records of any length are read in full, duplicate records give
    duplicate rows, and empty archives give no rows. If `payloads` is false, payloads are still
    decoded, measured and verified but are returned as null, to avoid staging a copy of the crawl.

    A truncated or corrupt gzip stream raises an error. With `salvage`, it instead gives the records
    before the corruption and a `truncated` row for the rest, or one `unreadable` row if nothing can
    be read. Spark then treats transient storage failures the same way instead of retrying the task.
    """
    path = resolve_current_path(spark, path)
    reader = spark.read.option("ignoreCorruptFiles", salvage)
    splits = reader.text(path, lineSep=framing.SEPARATOR.decode())
    splits = splits.select("_metadata.file_path", col("value").cast("binary"))
    schema = from_arrow_schema(_RECORD_SCHEMA)
    with temporary_settings(spark, _WHOLE_FILE_READ_CONF):
        parsed = stage(
            splits.mapInArrow(partial(_parse_files, payloads=payloads), schema)
        )
    is_segment = col("origin_id").isNotNull()
    decode = partial(_decode_blocks, payloads=payloads)
    reassembled = stage(
        reassemble_segments(parsed.where(is_segment)).mapInArrow(decode, schema)
    )
    records = _resolve_revisits(parsed.where(~is_segment).union(reassembled))
    return (
        records.unionByName(_find_unreadable_files(path, parsed), True)
        if salvage
        else records
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate the segment blocks of each `origin_id`, or set `fault` if they fail validation.

    Segments are deduplicated before the shuffle, so each group is only as large as its record.
    """
    is_corrupt = isnotnull("fault")
    valid_number = when(~is_corrupt, col("segment"))
    valid_part = when(~is_corrupt, struct("segment", "block"))
    groups = segments.groupBy("origin_id").agg(
        min_by(struct(*_HEADER_COLUMNS), struct("segment", is_corrupt)).alias("head"),
        sort_array(collect_set(valid_part)).alias("parts"),
        max_by("total_length", valid_number).alias("total_length"),
        F.min("fault").alias("damage"),
        count_if(valid_number == 1).alias("copies"),
    )
    segment_numbers = col("parts.segment")
    n_segments = size("parts")
    is_contiguous = segment_numbers == sequence(
        lit(1).cast("long"), n_segments.cast("long")
    )
    fault = (
        when(size(array_distinct(segment_numbers)) < n_segments, "conflicting_segments")
        .when(
            ~is_contiguous | isnull("total_length"),
            nvl("damage", lit("missing_segment")),
        )
        .when(length("block") != col("total_length"), "wrong_total_length")
    )
    block = concat_ws("", col("parts.block").cast("array<string>")).cast("binary")
    copy_index = explode(sequence(lit(1), greatest("copies", lit(1))))
    reassembled = groups.withColumn("block", block).select(
        "head.*",
        "block",
        n_segments.alias("n_segments"),
        fault.alias("fault"),
        copy_index.alias("copy"),
    )
    return reassembled.drop("copy")


def _find_unreadable_files(path: str, parsed: DataFrame) -> DataFrame:
    """Return the non-empty files that produced no records. Files are only listed, not reopened."""
    nonempty_files = parsed.sparkSession.read.load(path, "binaryFile").where(
        col("length") > 0
    )
    file_paths = nonempty_files.select(col("_metadata.file_path").alias("file"))
    unreadable = file_paths.join(parsed.select("file").distinct(), "file", "left_anti")
    return unreadable.withColumn("fault", lit("unreadable"))


def _fill_original_ids(revisits: DataFrame, non_revisits: DataFrame) -> DataFrame:
    """Fill in each revisit's missing `original_id` by joining on the payload digest."""
    if revisits.where(isnull("original_id") & isnotnull("stated_digest")).isEmpty():
        return revisits
    # Every payload has a computed digest, even if its record declares none or uses another algorithm.
    computed_digest = concat(lit("sha256:"), "payload_digest")
    digests = explode(array_compact(array("stated_digest", computed_digest)))
    valid_records = non_revisits.where(
        isnull("fault") & col("record_type").isin("response", "resource")
    )
    candidates = valid_records.select(
        digests.alias("stated_digest"), "page_id", "record_id"
    )
    first_record_id = min_by(
        "record_id", struct(to_sortable_id("page_id"), "record_id")
    )
    originals_by_digest = stage(
        candidates.groupBy("stated_digest").agg(first_record_id.alias("holder"))
    )
    joined = lookup(revisits, originals_by_digest, "stated_digest")
    return stage(
        joined.withColumn("original_id", nvl("original_id", "holder")).drop("holder")
    )


def _resolve_revisits(records: DataFrame) -> DataFrame:
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    revisits = _fill_original_ids(records.where(is_revisit), non_revisits)
    referenced_ids = revisits.select(col("original_id").alias("record_id")).distinct()
    referenced = lookup(
        non_revisits.where(isnull("fault")),
        stage(referenced_ids),
        "record_id",
        "left_semi",
    )
    originals = referenced.groupBy(col("record_id").alias("original_id")).agg(
        first("page_id").alias("refers_to"),
        first("stated_digest").alias("original_digest"),
        *(first(name).alias(name) for name in _PAYLOAD_COLUMNS),
    )
    revisit_digest = col("stated_digest")
    original_digest = col("original_digest")
    is_same_algorithm = substring_index(revisit_digest, ":", 1) == substring_index(
        original_digest, ":", 1
    )
    fault = (
        when(col("fault").isNotNull(), col("fault"))
        .when(isnull("payload_digest"), "missing_original")
        .when(is_same_algorithm & (revisit_digest != original_digest), "wrong_digest")
    )
    resolved = (
        lookup(revisits.drop(*_PAYLOAD_COLUMNS), stage(originals), "original_id")
        .withColumn("fault", fault)
        .withColumns(
            {name: when(isnull("fault"), col(name)) for name in _PAYLOAD_COLUMNS}
        )
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True).select(
        *_HEADER_COLUMNS[: _HEADER_COLUMNS.index("original_id")],
        "n_segments",
        "status",
        "headers",
        *_PAYLOAD_COLUMNS,
        "refers_to",
        "fault",
    )


def _parse_files(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    splits = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    rows = (
        _record_to_row(file, record)
        for file, file_splits in groupby(splits, itemgetter(0))
        for record in framing.parse_records(map(itemgetter(1), file_splits))
    )
    return _to_record_batches(rows, payloads)


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (_decode_record(row) for batch in batches for row in batch.to_pylist()),
        payloads,
    )


def _to_record_batches(
    rows: Iterable[dict], payloads: bool
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row if payloads else row | {"payload": None})
        buffer_size += len(row["file"]) + len(row["block"] or row.get("payload") or b"")
        if buffer_size >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _record_to_row(file: str, record: framing.WarcRecord) -> dict:
    get_field, fault = record.fields.get, record.fault
    if not fault and _is_digest_mismatch(
        _normalize_digest(get_field("warc-block-digest")), record.block
    ):
        fault = "wrong_block_digest"
    row = {
        "file": file,
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "page_id": framing.parse_int64(get_field(framing.PAGE_ID_HEADER.lower())),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "original_id": get_field("warc-refers-to"),
        "stated_digest": _normalize_digest(get_field("warc-payload-digest")),
        "is_http": get_field("content-type", "").lower().startswith("application/http"),
        "block": record.block,
        "n_segments": 1,
        "fault": fault,
    }
    is_continuation = row["record_type"] == "continuation"
    if not is_continuation and get_field("warc-segment-number") is None:
        return _decode_record(row)
    segment_key = {
        "origin_id": (
            get_field("warc-segment-origin-id") if is_continuation else row["record_id"]
        ),
        "segment": framing.parse_int64(get_field("warc-segment-number")),
    }
    if None in segment_key.values():
        return _decode_record(row | {"fault": "malformed"})
    return (
        row
        | segment_key
        | {"total_length": framing.parse_int64(get_field("warc-segment-total-length"))}
    )


def _decode_record(row: dict) -> dict:
    """Replace a complete record's block with its HTTP status, headers and verified payload."""
    payload, row = row["block"], row | {"block": None}
    if row["fault"]:
        return row
    if row["is_http"]:
        row["status"], row["headers"], payload = framing.parse_http_message(payload)
    if row["record_type"] == "revisit":
        return row
    # 204 and 304 responses have no body, regardless of their Transfer-Encoding header.
    if row["is_http"] and row["status"] not in (204, 304):
        try:
            payload = codings.decode_body(
                payload, row["headers"].get("transfer-encoding")
            )
        except codings.BodyDecodingError as error:
            return row | {"fault": str(error)}
    digest = hashlib.sha256(payload).hexdigest()
    if row["stated_digest"] != f"sha256:{digest}" and _is_digest_mismatch(
        row["stated_digest"], payload
    ):
        return row | {"fault": "wrong_digest"}
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _normalize_digest(digest: str | None) -> str | None:
    """Normalize a digest to lowercase `algorithm:value`, converting base32 values to hex."""
    if not digest:
        return None
    label, _, value = digest.lower().rstrip("=").partition(":")
    if len(value) < 2 * _DIGEST_BYTES.get(algorithm := label.replace("-", ""), 0):
        with suppress(ValueError):
            value = b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    return f"{algorithm}:{value}"


def _is_digest_mismatch(expected: str | None, content: bytes) -> bool:
    """Return whether a `_normalize_digest` result uses a known algorithm and doesn't match `content`."""
    algorithm, _, value = (expected or "").partition(":")
    return (
        algorithm in _DIGEST_BYTES
        and value != hashlib.new(algorithm, content).hexdigest()
    )
