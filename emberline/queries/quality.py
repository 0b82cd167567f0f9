"""Data quality and referential integrity checks for the input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline import schemas
from emberline.operators import quality, validation
from emberline.session import create_literal_df, run_concurrently
from emberline.sources import company_pages, csv_lines
from emberline.sources.tables import DataFolder, read_answers

# Natural key columns of each input table.
NATURAL_KEYS = {
    "survey": schemas.ANSWERS.names,
    "respondents": ["respondent_id"],
    "response_feed": ["respondent_id", "submitted_at"],
    "companies": ["company_id"],
    "interventions": ["intervention_id"],
    "monthly_operations": ["company_id", "period_month"],
}


def survey_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each input CSV file's header for the required columns before loading it."""
    headers = csv_lines.read_headers(DataFolder(spark, data_dir).survey_lines)
    return headers.select(
        "file_id", "missing_columns", "extra_columns", "data_lines", "accepted"
    )


def survey_validation_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report nulls and unexpected values in critical survey columns; raise on them if `strict`."""
    answers, malformed_rows = read_answers(
        spark, DataFolder(spark, data_dir).path("survey")
    )
    if malformed_rows is not None:
        parse_errors = malformed_rows.select("source_row", "rejection_reason")
        validation.require_no_findings(
            parse_errors, "some answers can't be read as numbers or split into fields"
        )
    if strict:
        validation.require_valid_answers(answers)
    return validation.build_answer_findings(answers)


def company_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each company feed page for missing columns, duplicate IDs and unknown company sizes."""
    parsed = company_pages.parse_pages(DataFolder(spark, data_dir).company_feed)
    return parsed.select("page_id", *company_pages.PAGE_FINDINGS)


def role_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether any company supports each combination of company size and surveyed role."""
    data = DataFolder(spark, data_dir)
    return validation.compute_role_coverage(data.survey, data.companies)


def enrichment_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the respondents that would fail pre-publish validation, with the failure reasons."""
    data = DataFolder(spark, data_dir)
    return quality.find_enrichment_violations(data.respondents, data.companies)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and conflicting natural keys in each input table."""
    data = DataFolder(spark, data_dir)

    def audit_table(name: str) -> tuple:
        return name, *quality.audit_key_uniqueness(
            data.read(name).drop("source_row"), NATURAL_KEYS[name]
        )

    count_fields = dict.fromkeys(quality.KeyAudit._fields, schemas.LONG)
    rows = run_concurrently(
        spark, *(partial(audit_table, name) for name in NATURAL_KEYS)
    )
    return create_literal_df(
        spark, rows, schemas.record(table_name=schemas.STRING, **count_fields)
    )


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count survey responses by company size, by work mode and by burnout level."""
    return quality.compute_value_distributions(DataFolder(spark, data_dir).survey)
