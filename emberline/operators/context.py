"""Company context: per-company aggregates of burnout interventions and operations metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from emberline.vocabulary import ACTIVE_STATUSES

INTERVENTION_MEASURES = [
    "interventions_total",
    "active_interventions",
    "planned_monthly_cost",
    "avg_intervention_coverage",
    "max_expected_impact",
]

# Maps each yearly average column to its monthly source column in the operations table.
OPERATION_MEANS = {
    "avg_meetings_per_week": "avg_meetings_per_week",
    "avg_operational_overtime": "avg_overtime_hours",
    "deadline_pressure_index": "deadline_pressure_index",
    "absenteeism_rate": "absenteeism_rate",
    "turnover_risk_rate": "turnover_risk_rate",
    "pulse_engagement_score": "pulse_engagement_score",
}

CONTEXT_MEASURES = [*INTERVENTION_MEASURES, *OPERATION_MEANS]


def is_active_intervention() -> Column:
    """Return a predicate for active interventions, based on status only. Dates are ignored."""
    return col("status").isin(*ACTIVE_STATUSES)


def has_no_active_intervention() -> Column:
    """Return a predicate for companies with zero active interventions.

    A null count (missing context) evaluates to false, so it is not treated as an intervention gap.
    """
    return col("active_interventions").eqNullSafe(0)


def summarize_interventions(interventions: DataFrame) -> DataFrame:
    """Aggregate intervention counts, cost, coverage and maximum expected impact per company.

    Cost and coverage include only active interventions.
    """
    is_active = is_active_intervention()
    summary = interventions.groupBy("company_id").agg(
        count("*").alias("interventions_total"),
        count_if(is_active).alias("active_interventions"),
        F.sum(when(is_active, col("monthly_cost"))).alias("planned_monthly_cost"),
        avg(when(is_active, col("coverage_percent"))).alias(
            "avg_intervention_coverage"
        ),
        F.max("expected_impact").alias("max_expected_impact"),
    )
    return summary.fillna(0, INTERVENTION_MEASURES)


def summarize_operations(operations: DataFrame) -> DataFrame:
    """Average the monthly operations metrics per company."""
    avg_exprs = (
        expr(f"avg({source_col}) AS {name}")
        for name, source_col in OPERATION_MEANS.items()
    )
    return operations.groupBy("company_id").agg(*avg_exprs)


def build_company_context(interventions: DataFrame, operations: DataFrame) -> DataFrame:
    """Full outer join the intervention and operations summaries, giving one row per company.

    Missing intervention metrics are filled with 0; missing operations metrics remain null.
    """
    return (
        summarize_interventions(interventions)
        .join(summarize_operations(operations), "company_id", "full")
        .fillna(0, INTERVENTION_MEASURES)
    )
