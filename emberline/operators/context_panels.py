"""Operations and intervention datasets for the report.

Inputs must already be filtered to the companies in the view.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, desc, expr

from emberline.functions.text import to_display_label
from emberline.vocabulary import INTERVENTION_TYPE_LABELS, STATUS_LABELS

# Metrics plotted in the trend chart, mapped to their display labels.
TREND_LABELS = {
    "deadline_pressure_index": "Presion deadlines",
    "pulse_engagement_score": "Engagement",
    "avg_overtime_hours": "Horas extra",
}


def monthly_means(operations: DataFrame) -> DataFrame:
    """Average the operations metrics per month, without weighting by company size."""
    avg_exprs = (avg(name).alias(name) for name in [*TREND_LABELS, "absenteeism_rate"])
    return (
        operations.dropna(subset="period_month").groupBy("period_month").agg(*avg_exprs)
    )


def monthly_trend(operations: DataFrame) -> DataFrame:
    """Unpivot `monthly_means` to long format, with one row per month and trend metric."""
    unpivoted = monthly_means(operations).unpivot(
        ["period_month", "absenteeism_rate"],
        list(TREND_LABELS),
        "metric",
        "metric_value",
    )
    metric = to_display_label(col("metric"), TREND_LABELS).alias("metric")
    return unpivoted.select(
        "period_month", metric, "metric_value", "absenteeism_rate"
    ).orderBy("period_month", "metric")


def action_mix(interventions: DataFrame) -> DataFrame:
    """Aggregate intervention count, coverage and cost by type and status label, most common first."""
    labels = {
        "intervention_type_label": to_display_label(
            col("intervention_type"), INTERVENTION_TYPE_LABELS
        ),
        "status_label": to_display_label(col("status"), STATUS_LABELS),
    }
    return (
        interventions.dropna(subset=["intervention_type", "status"])
        .withColumns(labels)
        .groupBy(*labels)
        .agg(
            expr("count(*) AS actions"),
            expr("avg(coverage_percent) AS avg_coverage"),
            expr("coalesce(sum(monthly_cost), 0) AS monthly_cost"),
        )
        .orderBy(desc("actions"), *labels)
    )
