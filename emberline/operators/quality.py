"""Data quality checks: violations, value distributions, key audits and the release quality gate."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, desc, expr, isnull, lit

from emberline.errors import DataQualityError
from emberline.functions.numeric import round_half_even
from emberline.operators.enrichment import select_company_attributes
from emberline.operators.groups import add_row_number
from emberline.operators.joins import lookup
from emberline.operators.tallies import headcount, preaggregate
from emberline.operators.validation import repeated_keys
from emberline.storage.scratch import stage_if_large

DISTRIBUTION_COLUMNS = ("company_size", "work_mode", "burnout_level")

# Report counts that must be 0 to pass the quality gate, mapped to the violation each one counts.
GATE_COUNTS = {
    "unmatched_rows": "unmatched",
    "company_size_mismatches": "size_mismatch",
    "missing_coordinates": "missing_coordinates",
}


def _violation_conditions() -> dict[str, Column]:
    size_matches = coalesce(
        col("company_size") == col("company_size_company"), lit(False)
    )
    return {
        "unmatched": isnull("company_alias"),
        "size_mismatch": ~size_matches,
        "missing_coordinates": isnull("latitude") | isnull("longitude"),
    }


def find_enrichment_violations(
    respondents_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Return respondents with an unmatched company, a size mismatch or missing coordinates."""
    base_df = respondents_df.select("respondent_id", "company_id", "company_size")
    violations = _violation_conditions()
    return (
        lookup(base_df, select_company_attributes(companies_df), "company_id")
        .withColumns(violations)
        .filter(" OR ".join(violations))
        .select(*base_df.columns, "company_size_company", *violations)
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value of the given string columns in a single scan."""
    combinations_df = df.groupBy(*columns).agg(F.sum(headcount(df)).alias("count"))
    return (
        combinations_df.unpivot("count", list(columns), "column_name", "column_value")
        .filter("column_value IS NOT NULL")
        .groupBy("column_name", "column_value")
        .agg(F.sum("count").alias("row_count"))
    )


def compute_value_distributions(
    df: DataFrame, columns: Sequence[str] = DISTRIBUTION_COLUMNS
) -> DataFrame:
    """Return `value_counts` with each value's `frequency_rank` within its column."""
    counts_df = stage_if_large(value_counts(df, columns))
    order_by = [desc("row_count"), "column_value"]
    ranked_df = add_row_number(counts_df, "frequency_rank", order_by, ["column_name"])
    return ranked_df.withColumn("frequency_rank", col("frequency_rank").cast("int"))


class KeyAudit(NamedTuple):
    """Key uniqueness statistics for a table."""

    row_count: int
    distinct_keys: int
    surplus_rows: int
    repeated_keys: int
    conflicting_keys: int


def audit_key_uniqueness(df: DataFrame, key_cols: Sequence[str]) -> KeyAudit:
    """Count rows, distinct keys, surplus rows, duplicate keys and keys with conflicting rows.

    The first pass reads only the key columns. Full rows are compared only if a key is duplicated.
    """
    totals = (
        df.groupBy(*key_cols)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS distinct_keys",
            "coalesce(sum(count - 1), 0) AS surplus_rows",
            "count_if(count > 1) AS repeated_keys",
        )
        .first()
    )
    if not totals.repeated_keys or len(key_cols) == len(df.columns):
        return KeyAudit(*totals, conflicting_keys=0)
    return KeyAudit(
        *totals, conflicting_keys=repeated_keys(df.distinct(), key_cols).count()
    )


def report_tally(flagged_df: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Build the pre-aggregation shared by the company metrics, quality gate and distributions."""
    return preaggregate(
        flagged_df, "company_id", *DISTRIBUTION_COLUMNS, **extra_aggregates
    )


def has_unique_ids(respondents_df: DataFrame) -> bool:
    """Return whether `respondent_id` has no duplicates."""
    return repeated_keys(respondents_df, ["respondent_id"]).count() == 0


def build_quality_report(
    preaggregated_df: DataFrame,
    companies_df: DataFrame,
    operations_df: DataFrame,
    threshold: float | None,
    ids_are_unique: bool,
) -> DataFrame:
    """Build a one-row report of respondent count, risk rate, violation counts and gate result.

    `preaggregated_df` is the `report_tally` of the respondents, flagged using `threshold`.
    """
    company_counts_df = preaggregated_df.groupBy("company_id", "company_size").agg(
        F.sum("respondents").alias("people"), F.sum("flagged").alias("flagged")
    )
    checked_df = company_counts_df.join(
        select_company_attributes(companies_df), "company_id", "left"
    ).withColumns(_violation_conditions())
    totals_df = checked_df.selectExpr(
        "coalesce(sum(people), 0) AS respondent_rows",
        "sum(flagged) / sum(people) AS rate",
        *(
            f"coalesce(sum(people) FILTER (WHERE {violation}), 0) AS {name}"
            for name, violation in GATE_COUNTS.items()
        ),
    )
    report_df = totals_df.select(
        "respondent_rows",
        operations_df.agg(count_distinct("period_month"))
        .scalar()
        .alias("operation_months"),
        round_half_even(lit(threshold).cast("double"), 4).alias(
            "burnout_risk_threshold_p75"
        ),
        round_half_even(col("rate"), 4).alias("high_burnout_risk_rate"),
        lit(ids_are_unique).alias("respondent_id_unique"),
        *GATE_COUNTS,
    )
    is_publishable = expr(f"respondent_id_unique AND {' + '.join(GATE_COUNTS)} = 0")
    return report_df.withColumn("publishable", is_publishable)


def get_gate_failures(report: Mapping[str, Any]) -> list[str]:
    """Return a message for each failed quality check in `report`; empty if all checks pass."""
    uniqueness_failures = (
        [] if report["respondent_id_unique"] else ["respondent_id is not unique"]
    )
    return uniqueness_failures + [
        f"{name} is {report[name]}" for name in GATE_COUNTS if report[name]
    ]


def require_publishable(report: Mapping[str, Any]) -> None:
    """Raise `DataQualityError` if `report` fails the quality gate."""
    if failures := get_gate_failures(report):
        raise DataQualityError(f"the quality gate failed: {'; '.join(failures)}")
