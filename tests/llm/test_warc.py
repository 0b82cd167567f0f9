"""Exact round-trip tests for WARC archives. The hand-written and corrupt records are synthetic."""

import gzip
import re
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from emberline.llm.queries import archive_round_trip
from emberline.llm.queries_sql import ARCHIVE_ROUND_TRIP
from emberline.llm.warc import codings, framing
from emberline.llm.warc.pages import extract_html_pages
from emberline.llm.warc.reading import read_archives
from emberline.llm.warc.writing import ArchiveLayout, write_archives
from tests.compare import assert_same_rows
from tests.llm.corpus import query_duckdb, table

# Payload fragments that could be mistaken for WARC or HTTP framing.
ADVERSARIAL_FRAGMENTS = [
    "WARC/1.1\r\n",
    "WARC/1",
    "WWARC/",
    "\r\n\r\n",
    "0\r\n\r\n",
    "\0",
    "é😀",
]
CHUNKED_RESPONSE_HEADER = (
    b"HTTP/1.1 404 Not Found\r\ntransfer-encoding:  Chunked\r\n\r\n"
)


def make_pages_df(spark, rows):
    pages_df = table(spark, rows, "page_id long, url string, html string")
    return pages_df.selectExpr(
        "*", *(f"1 AS {name}" for name in ("payload", "digest", "first"))
    )


def members(archive_dir: str) -> list[bytes]:
    """Return the decompressed gzip members of all archives, as a standard reader would see them."""
    decompressed = []
    for path in Path(archive_dir).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            decompressed.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return decompressed


def record(kind: str, name: str, block: bytes, **extra_fields) -> bytes:
    fields = {"Type": kind, "Record_ID": name} | extra_fields
    lines = [
        f"WARC-{field.replace('_', '-')}: {value}" for field, value in fields.items()
    ]
    lines += ["Content-Type: application/http;\r\n msgtype=response"] * (
        kind == "response"
    )
    header = "\r\n".join(["WARC/1.0", *lines, f"content-length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def make_segment_records(
    name: str, block: bytes, segment_bytes: int = 9, total: int | None = None
) -> list[bytes]:
    first, *rest = (
        block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)
    )
    records = [record("response", name, first, Segment_Number=1)]
    for number, segment in enumerate(rest, 2):
        segment_fields = {"Segment_Origin_ID": name, "Segment_Number": number}
        if number > len(rest):
            segment_fields["Segment_Total_Length"] = total or len(block)
        records.append(
            record("continuation", f"{name}-{number}", segment, **segment_fields)
        )
    return records


@pytest.mark.parametrize(
    "layout",
    [
        ArchiveLayout(),
        ArchiveLayout(chunk_bytes=37, segment_bytes=150, records_per_file=200),
    ],
)
def test_edge_case_pages_round_trip(spark, output, layout):
    rng = Random(1)
    rows = [
        (i, f"u{i}", "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(60))))
        for i in range(40)
    ]
    rows += [(200 - i, "copy", "é" * 50) for i in range(30)] + [(None, None, "é" * 50)]
    rows += [
        (300, "short", "x" * 99),
        (301, "short", "x" * 99),
        (302, "", ""),
        (303, None, None),
    ]
    long_html = "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=30_000))
    rows += [
        (-1, "WARC/1.1", long_html),
        (-1, "WARC/1.1", long_html),
        (400, "again", long_html),
    ]

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        original_id = min(
            id_ for id_, _, other_html in rows if other_html == html and id_ is not None
        )
        is_revisit = len(payload) >= 100 and original_id != page_id
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                url,
                payload,
                len(payload),
                sha256(payload).hexdigest(),
                *type_and_ref,
            )
        )

    write_archives(make_pages_df(spark, rows), output, layout)
    records_df = read_archives(spark, output)
    columns = (
        "page_id url payload payload_bytes payload_digest record_type refers_to".split()
    )
    assert Counter(map(tuple, records_df.select(columns).collect())) == Counter(
        expected
    )
    longest_record = records_df.filter("page_id = -1").first()
    assert (
        longest_record.n_segments > 5
        and longest_record.headers["transfer-encoding"] == "chunked"
    )
    restored = Counter(row[:3] for row in extract_html_pages(records_df).collect())
    assert restored == Counter(
        (page_id, url, html or "") for page_id, url, html in rows
    )


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(spark, output):
    rows = [(1, "a b\r\nWARC-Type: x", "<p>" * 100), (2, "u", "<p>" * 100)]
    layout = ArchiveLayout(segment_bytes=250, records_per_file=1)
    records_by_type = {}
    for member in members(
        path := write_archives(make_pages_df(spark, rows), output, layout)
    ):
        header, _, rest = member.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        assert (
            header.startswith(b"WARC/1.1")
            and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        records_by_type[fields["WARC-Type"]] = fields | {"block": rest[:-4]}
    response, continuation, revisit = (
        records_by_type[kind] for kind in ("response", "continuation", "revisit")
    )
    assert len([*Path(path).glob("*.warc.gz")]) >= 3
    assert (
        response["WARC-Record-ID"]
        == continuation["WARC-Segment-Origin-ID"]
        == revisit["WARC-Refers-To"]
    )
    assert response["WARC-Target-URI"] == "a%20b%0D%0AWARC-Type:%20x"
    block = response["block"] + continuation["block"]
    assert block.endswith(b"<p>" * 100) and len(block) == int(
        continuation["WARC-Segment-Total-Length"]
    )
    assert b"<p>" not in revisit["block"]


def test_record_over_16_mib_is_valid_gzip(spark, output):
    layout = ArchiveLayout(chunk_bytes=2**30, segment_bytes=2**30)
    path = write_archives(make_pages_df(spark, [(1, "u", "x" * 2**24)]), output, layout)
    assert b"".join(members(path)).endswith(b"x" * 2**24 + b"\r\n\r\n")


def test_reassembles_out_of_order_segments_and_reports_faults(spark, tmp_path):
    message = (
        CHUNKED_RESPONSE_HEADER
        + b"5;note=x\r\nhello\r\nA\r\n, WARC/1.0\r\n0\r\nExpires: 0\r\n\r\n"
    )
    payload = b"hello, WARC/1.0"
    digest = f"sha1:{b32encode(sha1(payload).digest()).decode()}"
    gap_segments = make_segment_records("gap", message)
    conflict_segments = make_segment_records("conflict", message)
    raw_records = [
        *make_segment_records("sound", message),
        *make_segment_records("sound", message)[2:4],
        *gap_segments[:3] + gap_segments[4:],
        *make_segment_records("headless", message)[1:],
        *make_segment_records("endless", message)[:-1],
        *make_segment_records("misstated", message, total=7),
        *conflict_segments,
        conflict_segments[0].replace(b"HTTP", b"HXXP"),
        record("response", "whole", message, Payload_Digest=digest),
        record(
            "response",
            "altered",
            message.replace(b"hello", b"jello"),
            Payload_Digest=digest,
        ),
        record(
            "response", "unframed", CHUNKED_RESPONSE_HEADER + b"9\r\nhello\r\n0\r\n\r\n"
        ),
        record("resource", "plain", payload),
        record("resource", "overlong", payload).replace(b"length: 15", b"length: 3")[
            :-12
        ],
        record("revisit", "seen", CHUNKED_RESPONSE_HEADER, Refers_To="sound"),
        record(
            "revisit", "mistaken", b"", Refers_To="whole", Payload_Digest="sha1:OTHER"
        ),
        record("revisit", "orphan", b"", Refers_To="gap"),
    ]
    Random(2).shuffle(raw_records)
    truncated_record = record("resource", "cut", message)[:-9]
    (tmp_path / "a.warc").write_bytes(b"".join([*raw_records[::2], truncated_record]))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [b"junk", *raw_records[1::2]]))
    )

    rows = read_archives(spark, str(tmp_path)).collect()
    assert {row.record_id: row.fault or row.payload for row in rows} == {
        **dict.fromkeys(["sound", "whole", "plain", "seen"], payload),
        **dict.fromkeys(["gap", "headless-2", "endless"], "missing_segment"),
        **dict.fromkeys(["altered", "mistaken"], "wrong_digest"),
        "misstated": "wrong_total_length",
        "conflict": "conflicting_segments",
        "unframed": "broken_chunks",
        "overlong": "wrong_length",
        "orphan": "missing_original",
        "cut": "truncated",
        None: "malformed",
    }
    assert [
        (row.status, row.n_segments) for row in rows if row.record_id == "sound"
    ] == [(404, 12)]
    assert all(row.payload is None for row in rows if row.fault)

    metadata_rows = read_archives(spark, str(tmp_path), payloads=False).collect()
    assert {row.record_id: row.asDict() for row in metadata_rows} == {
        row.record_id: row.asDict() | {"payload": None} for row in rows
    }


def test_handles_third_party_warc_and_http_variants(spark, tmp_path):
    def make_response(name: str, headers: str, body: bytes, **extra_fields) -> bytes:
        return record(
            "response",
            name,
            f"HTTP/1.1 200 OK\n{headers}\n\n".encode() + body,
            **extra_fields,
        )

    def add_block_digest(raw_record: bytes) -> bytes:
        header, _, rest = raw_record.partition(b"\r\n\r\n")
        digest = b32encode(sha1(rest[:-4]).digest())
        return b"%b\r\nWARC-Block-Digest: SHA-1:%b\r\n\r\n%b" % (header, digest, rest)

    html = "<p>d\xeda “uno”\r\n\r\n</p>"
    utf8_body = html.encode()
    gzip_body = gzip.compress(html.encode("cp1252"))
    latin1_headers = (
        "Content-Type: text/html; charset=ISO-8859-1\nContent-Encoding: gzip"
    )
    chunked_gzip_body = framing.chunked(gzip.compress(utf8_body), 7)
    base32_digest = f"sha1:{b32encode(sha1(gzip_body).digest()).decode()}"
    message = b"HTTP/1.1 100 Continue\r\n\r\nHTTP/1.1 200 OK\r\n\r\n" + utf8_body
    recoverable, unrecoverable = (
        [*map(add_block_digest, make_segment_records(n, message))]
        for n in ("mended", "spoilt")
    )
    raw_records = [
        make_response("latin", latin1_headers, gzip_body, Payload_Digest=base32_digest),
        make_response(
            "layered",
            "Transfer-Encoding: gzip\nTransfer-Encoding: chunked",
            chunked_gzip_body,
        ),
        make_response("image", "Content-Type: image/png", b"\x89PNG"),
        make_response("cut", latin1_headers, gzip_body[:-12]),
        record(
            "response", "unchanged", CHUNKED_RESPONSE_HEADER.replace(b"404", b"304")
        ),
        recoverable[0].replace(b"HTTP", b"HXXP"),
        *recoverable,
        unrecoverable[0].replace(b"HTTP", b"HXXP"),
        *unrecoverable[1:],
        record(
            "revisit",
            "by_sha256",
            b"",
            Payload_Digest=f"sha256:{sha256(utf8_body).hexdigest()}",
        ),
        record(
            "revisit", "orphan", b"", Payload_Digest=f"sha1:{sha1(b'?').hexdigest()}"
        ),
    ]
    revisit_template = make_response(
        "by_sha1",
        latin1_headers,
        b"",
        Payload_Digest=f"sha1:{sha1(gzip_body).hexdigest()}",
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join([*raw_records, revisit_template.replace(b"response", b"revisit", 1)])
    )

    records_df = read_archives(spark, str(tmp_path)).withColumn("html", lit("extra"))
    assert {
        row.record_id: row.fault or row.html
        for row in extract_html_pages(records_df).collect()
    } == {
        **dict.fromkeys(["latin", "layered", "mended", "by_sha256", "by_sha1"], html),
        "unchanged": "",
        "cut": "broken_compression",
        "spoilt": "wrong_block_digest",
        "orphan": "missing_original",
    }


@pytest.mark.parametrize(
    ("header", "pack"),
    [
        ("gzip", gzip.compress),
        ("deflate", zlib.compress),
        ("Deflate", lambda body: zlib.compress(body, wbits=-15)),
        ("br", lambda body: pa.compress(body, "brotli", asbytes=True)),
        (
            "zstd, x-gzip",
            lambda body: gzip.compress(pa.compress(body, "zstd", asbytes=True)),
        ),
    ],
)
def test_decode_body_decompresses_fully_or_raises(header, pack):
    body = Random(1).randbytes(3000) + b"<p>" * 2**20
    compressed = pack(body)
    assert codings.decode_body(compressed, header, len(body)) == body
    with pytest.raises(codings.BodyDecodingError, match="too_large"):
        codings.decode_body(compressed, header, len(body) - 1)
    with pytest.raises(codings.BodyDecodingError, match="broken_compression"):
        codings.decode_body(compressed[:-20], header)
    with pytest.raises(codings.BodyDecodingError, match="unknown_coding"):
        codings.decode_body(compressed, f"{header}, other")


@pytest.mark.parametrize(
    ("text", "encoding", "content_type"),
    [
        ("<meta charset='Shift_JIS'>日本語", "shift_jis", "text/html"),
        ("<meta charset=utf-8>Привет", "koi8-r", 'text/html; charset="KOI8-R"'),
        ("<meta charset=utf-16>día", "utf-8", "text/html; charset=zlib"),
        ("día 😀", "utf-16", "text/html; charset=latin1"),
        ("día €", "cp1252", "text/html; charset=nonsense"),
        ("día €", "utf-8", None),
    ],
)
def test_decode_page_text_detects_charset(text, encoding, content_type):
    assert codings.decode_page_text(text.encode(encoding), content_type)[0] == text


def parse_archive(archive: bytes) -> list[tuple]:
    records = framing.parse_records(iter(archive.split(framing.SEPARATOR)))
    return [
        (parsed.fields.get("warc-record-id"), parsed.fault or parsed.block)
        for parsed in records
    ]


@given(
    st.lists(
        st.lists(st.sampled_from([*ADVERSARIAL_FRAGMENTS, "\n", "\r", "a: b"])).map(
            "".join
        ),
        max_size=5,
    )
)
def test_blocks_containing_delimiters_round_trip(texts):
    blocks = [(str(i), text.encode()) for i, text in enumerate(texts)]
    assert (
        parse_archive(
            b"".join(record("resource", *id_and_block) for id_and_block in blocks)
        )
        == blocks
    )


@pytest.mark.parametrize("stated", [3, 6, 9, 12, 40, 150, 10**12])
def test_wrong_content_length_does_not_affect_other_records(stated):
    corrupt_record = record("resource", "wrong", b"hello").replace(
        b"length: 5", b"length: %d" % stated
    )
    valid_blocks = [
        ("a", b"first"),
        ("nested", record("resource", "inner", b"x")),
        ("b", b"last"),
    ]
    archive = b"".join(
        [
            corrupt_record,
            *(record("resource", *id_and_block) for id_and_block in valid_blocks),
        ]
    )
    assert parse_archive(archive) == [("wrong", "wrong_length"), *valid_blocks]


def test_corrupt_gzip_streams_fail_unless_salvage_is_enabled(spark, tmp_path):
    blocks = [Random(i).randbytes(3000) for i in range(4)]
    gzip_members = [
        gzip.compress(record("resource", str(i), block))
        for i, block in enumerate(blocks)
    ]
    archives = {
        "sound": gzip_members,
        "cut": [*gzip_members[:2], gzip_members[2][:1500]],
        "garbled": [*gzip_members[:3], b"no gzip header", gzip_members[3]],
        "stub": [gzip_members[0][:1500]],
        "empty": [],
    }
    for name, parts in archives.items():
        (tmp_path / f"{name}.a b.warc.gz").write_bytes(b"".join(parts))

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_archives(spark, str(tmp_path))
    rows = read_archives(spark, str(tmp_path), salvage=True).collect()
    expected = {
        "sound": blocks,
        "cut": [*blocks[:2], "truncated"],
        # The reader only knows a record is complete once the next one starts.
        "garbled": [*blocks[:2], "truncated"],
        "stub": ["unreadable"],
    }
    actual = Counter(
        (Path(row.file).name.split(".")[0], row.fault or row.payload) for row in rows
    )
    assert actual == Counter(
        (name, value) for name, values in expected.items() for value in values
    )


def test_empty_input(spark, output):
    records_df = read_archives(spark, write_archives(make_pages_df(spark, []), output))
    assert records_df.isEmpty() and extract_html_pages(records_df).isEmpty()


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips_and_rejects_truncated_body(payload, chunk_bytes):
    body = framing.chunked(payload, chunk_bytes)
    assert framing.decode_chunked_body(body) == payload
    assert framing.decode_chunked_body(body[:-4]) is None


def test_sample_matches_duckdb(spark, sample_dir):
    rows = archive_round_trip(spark, sample_dir).collect()
    assert_same_rows(
        (row[:5] for row in rows), query_duckdb(sample_dir, ARCHIVE_ROUND_TRIP)
    )
    assert any(row.n_segments > 1 and row.chunked for row in rows)
