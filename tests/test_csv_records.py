"""Tests that reading CSV in splits matches a sequential read, using synthetic edge-case files."""

import csv
import gzip
import re
from io import StringIO
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline import schemas
from emberline.errors import DataQualityError
from emberline.plans import etl, ingest
from emberline.session import temporary_settings
from emberline.sources import csv_records
from emberline.sources.csv_records import read_csv
from tests import rows
from tests.rows import collect_by_key, values

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2048",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


def to_csv_bytes(records: list, line_end: str = "\n") -> bytes:
    buffer = StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_STRINGS).writerows(
        records
    )
    return buffer.getvalue().encode()


def collect_in_order(df) -> list[list]:
    return [list(row[:-1]) for row in df.orderBy("at").collect()]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_file_split_across_tasks_matches_sequential_read(spark, tmp_path, line_end):
    rng = Random(1)
    fragments = ["\n", "\r\n", "\n\n", '"', '""', ",", '",\n"', " é😀 ", "\\", "1,a,b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(800)]
    # This multiline field spans several whole splits, and its lines look like valid records.
    texts[300] = f"7,looks,real{line_end}" * 700
    records = [[i, text, rng.choice([None, "", "x\n"])] for i, text in enumerate(texts)]
    path = tmp_path / "an export.csv"
    path.write_bytes(
        b"\xef\xbb\xbf"
        + to_csv_bytes([["id", "two\nlines", "a.b"], *records], line_end)
    )

    with temporary_settings(spark, SMALL_SPLITS_CONF):
        df = read_csv(spark, str(path), position="at")
    assert len({re.search(r"part-\d+", name)[0] for name in df.inputFiles()}) > 10
    assert df.columns == ["id", "two\nlines", "a.b", "at"]
    assert collect_in_order(df) == [[str(i), *rest] for i, *rest in records]
    assert sorted(values(df, "at")) == list(range(1, 801))


@settings(deadline=None, max_examples=500)
@given(st.text('a",\n', max_size=25))
def test_quote_tracking_matches_csv_parser_record_boundaries(text):
    lines = text.split("\n")
    parser = csv.reader(line + "\n" for line in lines)
    expected = []
    start = 0
    for record in parser:
        expected += [start] if record else []
        start = parser.line_num
    is_record_start, _, _ = csv_records._LineBatch(pa.array(lines, pa.binary())).follow(
        False
    )
    assert is_record_start.nonzero()[0].tolist() == expected


def test_resolves_headers_per_file_and_numbers_records_globally(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b'\n\na,b\n27" screen,"x\ny"\n\n  \n"",2')
    (tmp_path / "2.csv").write_bytes(b"b,a\n")
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b'c,b,a,a\r\n"3\r\n",4,5,6\r\n'))
    df = read_csv(spark, str(tmp_path), ["a", "b"], "at")
    assert df.columns == ["a", "b", "c", "a_c3", "at"]
    assert values(df.orderBy("at")) == [
        ('27" screen', "x\ny", None, None, 1),
        ("", "2", None, None, 2),
        ("5", "4", "3\r\n", "6", 3),
    ]
    with pytest.raises(DataQualityError, match=r"1\.csv lacks required columns: c$"):
        read_csv(spark, str(tmp_path), ["a", "c"])


@pytest.mark.parametrize(
    "line_ends", [("\n", "\r", "\r\n", "\r"), ("\r", "\r\n", "\n", "\n")]
)
def test_detects_line_endings_per_file(spark, tmp_path, line_ends):
    records = [[str(i), f"x\r{i}\ny\r\n"] for i in range(300)]
    for name, line_end in zip(
        ["1.csv", "2 b.csv", "3.csv", "4.csv.gz"], line_ends, strict=True
    ):
        content = to_csv_bytes([["a", "b"], *records], line_end)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        df = read_csv(spark, str(tmp_path), ["a", "b"], "at")
    assert collect_in_order(df) == records * 4


def test_rejects_mixed_line_endings_that_merge_records_into_header(spark, tmp_path):
    (tmp_path / "x.csv").write_bytes(b"\na,b\r1,2\r3,4\r")
    with pytest.raises(DataQualityError, match=r"x\.csv mixes line ends"):
        read_csv(spark, str(tmp_path / "x.csv"))


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (b'a,b\n1,2\n3,"x\n4,5\n', "never closes a quote of record 2"),
        (b"", "has no header"),
    ],
)
def test_rejects_unclosed_quote_or_missing_header(spark, tmp_path, content, message):
    (tmp_path / "x.csv").write_bytes(content)
    with pytest.raises(DataQualityError, match=message):
        read_csv(spark, str(tmp_path / "x.csv"))


def test_wrong_field_count_raises(spark, tmp_path):
    (tmp_path / "x.csv").write_bytes(b"a,b\n1,2,3\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path / "x.csv")).collect()


def test_quarantines_records_with_wrong_field_count_and_preserves_numbering(
    spark, tmp_path, output
):
    header = schemas.ANSWERS.names
    valid_record = list(rows.answers().values())
    long_record = [*valid_record, "one\ntoo many"]
    short_record = ["note", *valid_record[:-1]]
    (export_dir := tmp_path / "export.csv").mkdir()
    (export_dir / "1.csv").write_bytes(
        to_csv_bytes([header, long_record, valid_record]) + b"NA\n"
    )
    (export_dir / "2.csv").write_bytes(
        to_csv_bytes([["misfit", *header], short_record, ["fits", *valid_record]])
    )

    survey_release = ingest.load_survey(spark, str(export_dir), output)
    accepted = collect_by_key(survey_release.read("answers"), "respondent_id", "misfit")
    assert accepted == {"RSP-000002": None, "RSP-000005": "fits"}
    assert survey_release.read("answers").columns == [
        "respondent_id",
        *header,
        "misfit",
    ]
    rejected_df = survey_release.read("unreadable_answers")
    assert set(values(rejected_df, "rejection_reason")) == {"wrong_field_count"}
    assert collect_by_key(rejected_df, "respondent_id", "rejected_text") == {
        "RSP-000001": to_csv_bytes([long_record], "").decode(),
        "RSP-000003": "NA",
        "RSP-000004": to_csv_bytes([short_record], "").decode(),
    }

    answers = ingest.stored_answers(spark, str(export_dir))
    companies = ingest.SourceTable(
        rows.table(spark, "companies", [rows.company("A")]), [], "companies"
    )
    with pytest.raises(DataQualityError, match="unreadable_answers"):
        etl.run_etl(answers, companies, output, options=etl.EtlOptions(strict=True))


def test_ingest_and_etl_assign_ids_by_record_and_preserve_comments(
    spark, tmp_path, output
):
    comments = ["día\nmás", "NA", ' said "no",\r\n\n']
    records = [
        [text, "own", *rows.answers(age=i).values()] for i, text in enumerate(comments)
    ]
    records.append([None, "own", *rows.answers(age="old").values()])
    path = tmp_path / "export.csv"
    header = ["note", "respondent_id", *schemas.ANSWERS.names]
    path.write_bytes(content := to_csv_bytes([header, *records]))
    expected = {
        "RSP-000001": comments[0],
        "RSP-000002": None,
        "RSP-000003": comments[2],
    }

    survey_release = ingest.load_survey(spark, str(path), output)
    assert (
        collect_by_key(survey_release.read("answers"), "respondent_id", "note")
        == expected
    )
    assert survey_release.read("answers").schema[3:] == schemas.ANSWERS
    rejected = values(
        survey_release.read("unreadable_answers"),
        "respondent_id",
        "respondent_id_source",
    )
    assert rejected == [("RSP-000004", "own")]

    companies = ingest.SourceTable(
        rows.table(spark, "companies", [rows.company("A")]), [], "companies"
    )
    etl_release = etl.run_etl(
        ingest.stored_answers(spark, str(path)), companies, output
    )
    assert (
        collect_by_key(
            etl_release.read("enriched_respondents"), "respondent_id", "note"
        )
        == expected
    )
    assert path.read_bytes() == content
