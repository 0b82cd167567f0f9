"""End-to-end tests for the main batch ETL job and its data quality gate."""

import json
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from emberline import schemas
from emberline.errors import DataQualityError
from emberline.plans import etl, ingest
from emberline.queries import batch, batch_sql, report, report_sql
from emberline.sources.tables import DataFolder
from emberline.storage.releases import list_published_versions
from emberline.vocabulary import COMPANY_SIZES
from tests import rows
from tests.compare import (
    assert_matches_sql,
    assert_same_table,
    create_duckdb_connection,
)
from tests.rows import values

LINKED_TABLES = ["respondents", "companies", "interventions", "monthly_operations"]


def _make_sources(spark, answers, companies):
    numbered_rows = [{"source_row": index} | row for index, row in enumerate(answers)]
    return (
        ingest.SourceTable(
            rows.table(spark, "survey", numbered_rows), ["source_row"], "answers"
        ),
        ingest.SourceTable(
            rows.table(spark, "companies", companies), ["company_id"], "companies"
        ),
    )


@pytest.fixture(scope="module")
def release(spark, messy_dir, tmp_path_factory):
    data = DataFolder(spark, messy_dir)
    return etl.run_etl(
        ingest.stored_answers(spark, data.path("survey")),
        ingest.read_companies(spark, data.path("companies")),
        str(tmp_path_factory.mktemp("etl")),
        data.interventions,
        data.monthly_operations,
    )


@pytest.fixture(scope="module")
def release_as_parquet(spark, release, tmp_path_factory):
    """Export the release's linked tables to Parquet so that DuckDB can read them."""
    parquet_dir = tmp_path_factory.mktemp("linked")
    for name in LINKED_TABLES:
        df = release.read(name).select(schemas.TABLES[name].names)
        df.write.parquet(f"{parquet_dir}/{name}.parquet")
    return parquet_dir


def test_accepted_answers_get_ids_and_flags_and_keep_their_values(release, messy_dir):
    accepted_df = release.read("respondents").drop("experience_group", "company_id")
    assert_matches_sql(accepted_df, batch_sql.ACCEPTED_ANSWERS, messy_dir)


def test_respondents_are_assigned_to_eligible_companies(release):
    for row in release.read("enriched_respondents").collect():
        assert row.company_size == row.company_size_company
        assert row.job_role in row.supported_roles.split("|")
        assert None not in (row.company_alias, row.latitude, row.longitude)


def test_derived_tables_are_consistent_with_linked_tables(release, release_as_parquet):
    for name in ("enriched_respondents", "company_metrics"):
        assert_matches_sql(
            release.read(name), getattr(batch_sql, name.upper()), release_as_parquet
        )


def test_inputs_pass_through_and_row_counts_reconcile(spark, release, messy_dir):
    data = DataFolder(spark, messy_dir)
    for name in LINKED_TABLES[1:]:
        assert_same_table(release.read(name), data.read(name))
    reason_counts = Counter(
        values(release.read("rejected_answers"), "rejection_reason")
    )
    assert (
        sum(reason_counts.values()) + release.read("respondents").count()
        == data.survey.count()
    )
    uncovered_counts = values(release.read("uncovered_pools"), "survey_rows")
    assert sum(uncovered_counts) == reason_counts.get("no_eligible_company", 0)
    assert {"null_job_role", "unexpected_work_mode"} <= reason_counts.keys()
    assert "missing_coordinates" in values(
        release.read("unusable_companies"), "rejection_reason"
    )


def test_report_job_reads_published_csv(spark, release, release_as_parquet):
    report_df = report.dashboard_report(spark, release.path)
    assert_matches_sql(report_df, report_sql.DASHBOARD_REPORT, release_as_parquet)


def test_rerun_with_large_input_plan_produces_same_rows(
    spark, release, messy_dir, as_if_large
):
    rerun_df = batch.survey_etl(spark, messy_dir)
    assert_same_table(
        rerun_df, release.read("enriched_respondents").select(rerun_df.columns)
    )


def test_etl_from_raw_sources_matches_typed_tables(spark, messy_dir, tmp_path):
    enriched_df = batch.survey_etl_from_raw_sources(spark, messy_dir)
    conn = create_duckdb_connection(messy_dir)
    conn.sql(
        "SELECT row_number() OVER (ORDER BY file_id, line_no) AS source_row, *"
        f" FROM ({batch_sql.SURVEY_CSV_INGEST})"
    ).to_parquet(f"{tmp_path}/survey.parquet")
    companies = conn.sql(batch_sql.COMPANY_FEED_LOAD)
    companies.to_parquet(f"{tmp_path}/companies.parquet")

    answers_df = enriched_df.select(
        "respondent_id", *schemas.ANSWERS.names, "high_burnout_risk"
    )
    assert_matches_sql(answers_df, batch_sql.ACCEPTED_ANSWERS, tmp_path)
    sources = set(values(enriched_df, "company_id", "company_source"))
    assert sources and sources <= set(
        companies.select("company_id, company_source").fetchall()
    )


def test_strict_mode_preserves_extra_columns(spark, output):
    company_rows = [rows.company(size, company_size=size) for size in COMPANY_SIZES]
    answers, companies = _make_sources(spark, [rows.answers()], company_rows)
    extended_df = answers.rows.withColumns(
        {"team.name": lit("x"), "country": lit("own")}
    )
    options = etl.EtlOptions(strict=True, file_format="parquet")
    release = etl.run_etl(
        replace(answers, rows=extended_df), companies, output, options=options
    )
    row = release.read("enriched_respondents").first()
    assert (row["team.name"], row.country_source, row.country) == (
        "x",
        "own",
        "Valdoria",
    )


@pytest.mark.parametrize(
    ("answers", "companies", "strict", "message"),
    [
        (rows.answers(), "AA", False, "company_id is repeated"),
        (rows.answers(work_mode="remote"), "A", True, "work_mode"),
        (rows.answers(), "A", True, "no company covers"),
    ],
)
def test_invalid_input_fails_without_publishing(
    spark, output, answers, companies, strict, message
):
    sources = _make_sources(spark, [answers], map(rows.company, companies))
    with pytest.raises(DataQualityError, match=message):
        etl.run_etl(*sources, output, options=etl.EtlOptions(strict=strict))
    assert list_published_versions(spark, output) == []


def test_quality_gate_rejects_duplicate_respondent_ids(spark, output, monkeypatch):
    def add_constant_id(answers, _):
        return answers.select(lit("RSP-1").alias("respondent_id"), "*")

    monkeypatch.setattr(etl, "add_respondent_id", add_constant_id)
    with pytest.raises(DataQualityError, match="respondent_id is not unique"):
        etl.run_etl(
            *_make_sources(spark, [rows.answers()] * 2, [rows.company("A")]), output
        )
    assert list_published_versions(spark, output) == []


def test_answers_are_scanned_at_most_three_times(spark, tiny_dir, output):
    data = DataFolder(spark, tiny_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for record_batch in batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    survey_df = data.survey.mapInArrow(count_rows, data.survey.schema)
    companies = ingest.read_companies(spark, data.path("companies"))
    context = data.interventions, data.monthly_operations
    etl.run_etl(
        ingest.SourceTable(survey_df, ["source_row"], "answers"),
        companies,
        output,
        *context,
    )
    assert rows_read.value <= 3 * data.survey.count()
