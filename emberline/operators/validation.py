"""Input validation. Checks return findings as DataFrames; the `require_` functions raise on them."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from emberline.errors import DataQualityError
from emberline.functions.text import unpack_list
from emberline.storage.scratch import stage_if_large
from emberline.vocabulary import COMPANY_SIZES, WORK_MODES

CRITICAL_ANSWERS = ("job_role", "company_size", "work_mode", "burnout_score")

# Allowed values for the categorical answer columns, in validation order.
ANSWER_DOMAINS = {"company_size": COMPANY_SIZES, "work_mode": WORK_MODES}

_MAX_ERROR_EXAMPLES = 10


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from `df`, sorted. Names are case-sensitive."""
    return sorted(name for name in required if name not in df.columns)


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise if `df` is missing any required column."""
    if missing := missing_columns(df, required):
        raise DataQualityError(f"{source} lacks required columns: {', '.join(missing)}")


def require_no_findings(findings: DataFrame, message: str) -> None:
    """Raise if `findings` is not empty, including the first few rows in the error message."""
    if examples := findings.orderBy(*findings.columns).take(_MAX_ERROR_EXAMPLES):
        raise DataQualityError(f"{message}: {[tuple(example) for example in examples]}")


def is_null_or_not_in(column: str, allowed: Sequence[str]) -> Column:
    """Return whether `column` is null or not one of the `allowed` values."""
    return coalesce(~col(column).isin(*allowed), lit(True))


def answer_rejection_reason() -> Column:
    """Return the first rejection reason for a row of answers, or null if the row is valid."""
    return coalesce(
        *(when(isnull(name), f"null_{name}") for name in CRITICAL_ANSWERS),
        *(
            when(is_null_or_not_in(name, allowed), f"unexpected_{name}")
            for name, allowed in ANSWER_DOMAINS.items()
        ),
    )


def submission_rejection_reason() -> Column:
    """Like `answer_rejection_reason`, but for submissions, which also require a `company_id`."""
    return when(isnull("company_id"), "null_company_id").otherwise(
        answer_rejection_reason()
    )


def company_rejection_reason() -> Column:
    """Return the first reason a company can't be assigned respondents, or null if it is valid."""
    return (
        when(
            is_null_or_not_in("company_size", COMPANY_SIZES), "unexpected_company_size"
        )
        .when(isnull("company_alias"), "null_company_alias")
        .when(isnull("latitude") | isnull("longitude"), "missing_coordinates")
        .when(isnull("supported_roles"), "null_supported_roles")
    )


def filter_valid_rows(df: DataFrame, rejection_reason: Column) -> DataFrame:
    """Return the rows that have no rejection reason."""
    return df.filter(rejection_reason.isNull())


def filter_rejected_rows(df: DataFrame, rejection_reason: Column) -> DataFrame:
    """Return the rejected rows with an added `rejection_reason` column."""
    return df.filter(rejection_reason.isNotNull()).withColumn(
        "rejection_reason", rejection_reason
    )


def build_answer_findings(answers: DataFrame) -> DataFrame:
    """Count null critical answers (stage 1), unexpected company sizes (2) and work modes (3).

    `stops_run` marks the findings of the earliest failing stage, which abort a strict run.
    """
    null_checks = [
        when(isnull(name), _finding_struct("null_value", name, lit(""), 1))
        for name in CRITICAL_ANSWERS
    ]
    domain_checks = [
        when(
            ~col(name).isin(*allowed),
            _finding_struct("unexpected_value", name, col(name), stage),
        )
        for stage, (name, allowed) in enumerate(ANSWER_DOMAINS.items(), 2)
    ]
    findings = stage_if_large(
        answers.filter(answer_rejection_reason().isNotNull())
        .select(inline(array_compact(array(*null_checks, *domain_checks))))
        .groupBy("finding", "column_name", "bad_value", "stage")
        .agg(count("*").alias("bad_rows"))
        .select("finding", "column_name", "bad_value", "bad_rows", "stage")
    )
    return findings.withColumn(
        "stops_run", col("stage") == findings.agg(F.min("stage")).scalar()
    )


def _finding_struct(
    finding_type: str, column: str, value: Column, stage: int
) -> Column:
    return struct(
        lit(finding_type).alias("finding"),
        lit(column).alias("column_name"),
        value.alias("bad_value"),
        lit(stage).alias("stage"),
    )


def require_valid_answers(answers: DataFrame) -> None:
    """Raise with the findings of the earliest failing stage of `build_answer_findings`, if any."""
    blocking_findings = (
        build_answer_findings(answers).filter("stops_run").drop("stage", "stops_run")
    )
    require_no_findings(blocking_findings, "the answers fail validation")


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row `count`."""
    return df.groupBy(*key_cols).count().filter("count > 1")


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise if `key` contains nulls or duplicates."""
    invalid_keys = df.groupBy(key).count().filter((col("count") > 1) | isnull(key))
    require_no_findings(invalid_keys, f"{key} is repeated or null")


def explode_company_roles(companies: DataFrame) -> DataFrame:
    """Return one row per company and distinct supported role."""
    role = explode(unpack_list("supported_roles")).alias("job_role")
    return companies.select("company_size", role, "company_id")


def compute_role_coverage(answers: DataFrame, companies: DataFrame) -> DataFrame:
    """Count companies and survey rows for each known company size and each role in `answers`."""
    size_counts = [
        struct(
            lit(size).alias("company_size"),
            count_if(col("company_size") == size).alias("survey_rows"),
        )
        for size in COMPANY_SIZES
    ]
    survey_counts = (
        answers.filter("job_role IS NOT NULL")
        .groupBy("job_role")
        .agg(array(*size_counts).alias("sizes"))
        .select("job_role", inline("sizes"))
    )
    join_keys = ["company_size", "job_role"]
    company_counts = explode_company_roles(companies).groupBy(join_keys).count()
    return survey_counts.join(company_counts, join_keys, "left").selectExpr(
        *join_keys,
        "coalesce(count, 0) AS company_count",
        "survey_rows",
        "count IS NULL AS is_gap",
    )


def require_valid_companies(companies: DataFrame, answers: DataFrame) -> None:
    """Raise unless every company is valid and every company size covers every role in `answers`."""
    rejected = filter_rejected_rows(companies, company_rejection_reason()).select(
        "rejection_reason", "company_id"
    )
    require_no_findings(rejected, "the catalogue has unusable companies")
    gaps = (
        compute_role_coverage(answers, companies)
        .filter("is_gap")
        .select("company_size", "job_role")
    )
    require_no_findings(gaps, "no company covers these sizes and roles")
