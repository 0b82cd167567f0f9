"""Tests for reading tables, raw CSV exports and JSON pages. All malformed input is synthetic."""

import json

import pytest

from emberline import schemas
from emberline.errors import DataQualityError, SourceUnavailableError
from emberline.plans import ingest
from emberline.queries import batch, report
from emberline.session import temporary_settings
from emberline.sources import csv_lines
from emberline.sources.company_service import read_pages
from emberline.sources.tables import DataFolder, read_answers, read_table
from tests import rows
from tests.rows import collect_by_key, values

ANSWER_COLUMNS = schemas.ANSWERS.names


def _make_csv_line(columns: list[str] = ANSWER_COLUMNS, **overrides) -> str:
    answers = rows.answers(**overrides)
    return ",".join(str(answers[name]) for name in columns)


def _make_survey_lines_df(spark, *files: list[str]):
    records = (
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, 100 * file_id)
    )
    return rows.table(spark, "survey_lines", records)


def test_csv_columns_resolve_by_name_and_row_order_is_preserved(spark, tmp_path):
    columns = [*reversed(ANSWER_COLUMNS), "team"]
    lines = [
        _make_csv_line(columns, age=age, sleep_hours="NA", team="x")
        for age in (40, 20, 30)
    ]
    (tmp_path / "export.csv").write_text("\r\n".join([",".join(columns), *lines]))
    answers_df, _ = read_answers(spark, str(tmp_path / "export.csv"))
    assert collect_by_key(answers_df, "source_row", "age", "sleep_hours", "team") == {
        1: (40, None, "x"),
        2: (20, None, "x"),
        3: (30, None, "x"),
    }


def test_large_file_among_small_files_is_split_and_preserves_row_order(spark, tmp_path):
    export_dir = tmp_path / "export.csv"
    export_dir.mkdir()
    (export_dir / "_SUCCESS").touch()
    for name, ages in {
        "a": range(1, 301),
        **{f"b{n}": [n] for n in range(301, 305)},
    }.items():
        (export_dir / name).write_text(
            "\n".join(
                [",".join(ANSWER_COLUMNS), *(_make_csv_line(age=age) for age in ages)]
            )
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        large_file_df = read_table(spark, str(export_dir), schemas.ANSWERS).filter(
            "age <= 300"
        )
        assert large_file_df.selectExpr("spark_partition_id()").distinct().count() > 5
        answers_df, _ = read_answers(spark, str(export_dir))
    assert collect_by_key(answers_df, "source_row", "age") == {
        age: age for age in range(1, 305)
    }


@pytest.mark.parametrize("lines", [1, 300])
def test_multiline_csv_fields_parse_by_default_at_any_file_size(spark, tmp_path, lines):
    path = tmp_path / "export.csv"
    path.write_text(
        "\n".join(
            [",".join(ANSWER_COLUMNS), *[_make_csv_line(gender='"a\nb"')] * lines]
        )
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        answers_df = read_table(spark, str(path), schemas.ANSWERS)
        assert values(answers_df, "gender") == ["a\nb"] * lines


def test_rows_with_unparseable_numbers_are_rejected(spark, tmp_path):
    lines = [
        ",".join(ANSWER_COLUMNS),
        _make_csv_line(age=30),
        _make_csv_line(age="many"),
        _make_csv_line(has_therapy="0.5"),
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    source = ingest.stored_answers(spark, str(tmp_path / "export.csv"))
    assert values(source.rows, "source_row", "age") == [(1, 30)]
    rejected_df = source.rejected["unreadable_answers"]
    assert collect_by_key(rejected_df, "source_row", "age", "rejection_reason") == {
        2: ("many", "not_a_number:age"),
        3: ("5.0", "not_a_number:has_therapy"),
    }


@pytest.mark.parametrize(
    "query", [report.view_kpis, report.dashboard_report, batch.quality_report_gate]
)
def test_missing_parquet_column_is_named_in_error(spark, tmp_path, query):
    data_dir = rows.write_dataset(
        tmp_path, companies=[], interventions=[], monthly_operations=[]
    )
    respondents_df = rows.table(spark, "respondents", [rows.make_respondent(1)])
    respondents_df.drop("burnout_score").write.parquet(
        f"{data_dir}/respondents.parquet"
    )
    with pytest.raises(DataQualityError, match="burnout_score$"):
        query(spark, data_dir)


def test_stream_validates_columns_of_initial_files(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/intervention_changes.parquet")
    with pytest.raises(DataQualityError, match="change_id"):
        DataFolder(spark, tmp_path).stream("intervention_changes")


def test_naive_timestamps_are_read_as_utc_in_any_session_timezone(spark, tiny_dir):
    def get_max_timestamp() -> int:
        feed_df = DataFolder(spark, tiny_dir).response_feed
        return feed_df.selectExpr("max(unix_micros(submitted_at))").first()[0]

    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        tokyo_timestamp = get_max_timestamp()
    assert tokyo_timestamp == get_max_timestamp()


def test_missing_columns_are_reported_in_sorted_order(spark, tmp_path):
    columns = [name for name in ANSWER_COLUMNS if name not in ("sleep_hours", "age")]
    (tmp_path / "export.csv").write_text(",".join(columns))
    with pytest.raises(DataQualityError, match="age, sleep_hours$"):
        read_answers(spark, str(tmp_path / "export.csv"))


def test_missing_table_raises_unless_optional(spark, tmp_path):
    data = DataFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        data.read("interventions")
    assert data.or_empty("interventions").schema == schemas.INTERVENTIONS
    assert data.or_empty("interventions").isEmpty()


def test_nan_is_read_as_null(spark, tmp_path):
    data_dir = rows.write_dataset(
        tmp_path, companies=[rows.company("A", latitude=float("nan"))]
    )
    assert values(DataFolder(spark, data_dir).companies, "latitude") == [None]


def test_rejected_lines_include_raw_text_and_rejection_reason(spark, output):
    expected_reasons = {
        _make_csv_line(age="many"): "not_a_number:age",
        _make_csv_line(age='"4,5"'): "not_a_number:age",
        _make_csv_line(sleep_hours="inf"): "not_a_number:sleep_hours",
        _make_csv_line(sleep_hours="1e999"): "not_a_number:sleep_hours",
        _make_csv_line(sleep_hours="7d"): "not_a_number:sleep_hours",
        _make_csv_line(sleep_hours=" "): "not_a_number:sleep_hours",
        _make_csv_line(has_therapy="0.5"): "not_a_number:has_therapy",
        _make_csv_line(gender='"open'): "broken_quoting",
        _make_csv_line(gender='"a"b'): "broken_quoting",
        _make_csv_line() + ",1": "wrong_field_count",
        ",".join(ANSWER_COLUMNS): "not_a_number:age",
    }
    lines_df = _make_survey_lines_df(
        spark,
        [",".join(ANSWER_COLUMNS), _make_csv_line(), "", *expected_reasons],
        ["age,Gender", "1,x"],
    )
    release = ingest.ingest_exports(lines_df, output)
    assert values(release.read("answers"), "line_no") == [1]
    actual_reasons = collect_by_key(
        release.read("rejected_lines"), "line_text", "rejection_reason"
    )
    assert actual_reasons == expected_reasons | {"1,x": "missing_columns"}
    assert values(release.read("rejected_files"), "file_id", "header") == [
        (1, "age,Gender")
    ]


def test_ingest_handles_quotes_null_tokens_and_extra_columns(spark, output):
    comment = 'so "long", ' * 20_000
    quoted_comment = '"' + comment.replace('"', '""') + '"'
    line = _make_csv_line(
        age=" 4.5e1 ", gender='"NA"', job_role='"Lead, Tier 2"', work_mode=" NA"
    )
    lines_df = _make_survey_lines_df(
        spark,
        [",".join([*ANSWER_COLUMNS, '"note"', "age"]), f"{line},{quoted_comment},99"],
    )
    for _ in range(2):
        answers_df = ingest.ingest_exports(lines_df, output).read("answers")
    assert values(
        answers_df, "age", "gender", "job_role", "work_mode", "extra_fields"
    ) == [(45.0, None, "Lead, Tier 2", " NA", {"note": comment})]


def test_read_lines_assigns_line_numbers_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("head\n\nthird\n")
    (tmp_path / "b.csv").write_text("top\r\nnext")
    lines_df = csv_lines.read_lines(spark, str(tmp_path)).orderBy(csv_lines.LINE_KEY)
    expected = [(1, "head"), (2, ""), (3, "third"), (1, "top"), (2, "next")]
    assert values(lines_df, "line_no", "line_text") == expected


def test_all_company_fields_come_from_latest_valid_page(spark, output):
    pages = [
        rows.page(9, [rows.company("A", city="older")], at=0),
        rows.page(2, [rows.company("A", city="tied")], at=1),
        rows.page(3, [rows.company("A", city=None, latitude="1.5", longitude=3)], at=1),
        rows.page(4, [rows.company("A", company_size="Tiny")], at=2),
    ]
    release = ingest.load_company_pages(
        rows.table(spark, "company_feed", pages), output
    )
    companies = values(
        release.read("companies"), "page_id", "city", "latitude", "longitude"
    )
    assert companies == [(3, None, None, 3.0)]
    assert values(release.read("rejected_pages"), "page_id", "verdict") == [
        (4, "unknown_sizes")
    ]


def test_fetches_pages_and_raises_when_service_is_unavailable(spark, tmp_path):
    (tmp_path / "page").write_text(
        json.dumps([rows.company("Ü")], ensure_ascii=False), "utf-8"
    )
    valid_url = (tmp_path / "page").as_uri()
    missing_url = (tmp_path / "gone").as_uri()
    pages_df = read_pages(spark, [valid_url, missing_url])
    source = ingest.parse_company_pages(pages_df, "the service")
    assert values(source.rows, "company_id", "company_source") == [("Ü", valid_url)]
    with pytest.raises(SourceUnavailableError, match="fetch_failed"):
        ingest.parse_company_pages(
            pages_df.filter(pages_df.source_url == missing_url), "the service"
        )
