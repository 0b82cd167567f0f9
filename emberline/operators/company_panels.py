"""Company-level datasets for the report.

Respondents are always aggregated to one row per company before any join. This avoids data skew
from the largest employer and prevents double-counting company-level amounts. A `view` may be
pre-aggregated by company, which avoids a second scan to compute the baseline.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from emberline.functions.numeric import (
    FLOAT_TOLERANCE,
    bucketize,
    round_float_noise,
    percentage_point_diff,
    round_half_even,
)
from emberline.functions.text import (
    count_text,
    percent_text,
    ordinal_position,
    thousands_text,
)
from emberline.operators.context import has_no_active_intervention
from emberline.operators.groups import get_top_rows
from emberline.operators.tallies import (
    CONDITION_MEANS,
    baseline_rate,
    headcount,
    aggregate_risk_by,
    preaggregate,
)
from emberline.vocabulary import BURNOUT_LEVELS

# Columns required to display a company. Companies with a null in any count only towards totals.
DISPLAY_IDENTITY_COLUMNS = [
    "company_id",
    "company_alias",
    "company_size",
    "country",
    "city",
    "latitude",
    "longitude",
]

# Edges and labels of right-closed buckets. Risk is the difference from the view's baseline in
# percentage points; coverage is the percentage of staff covered by active interventions.
RISK_CATEGORY_EDGES = (-math.inf, -2, 2, math.inf)
RISK_CATEGORIES = ("Bajo el promedio", "Similar al promedio", "Sobre el promedio")
COVERAGE_EDGES = (-0.1, 1, 45, 70, 100)
COVERAGE_BUCKETS = ("Sin cobertura", "Baja", "Media", "Alta")

HIGHLIGHT_THRESHOLD_PP = 2

# Display headers of the executive table.
EXECUTIVE_HEADERS = {
    "company_alias": "Alias",
    "company_size": "Tamano",
    "country": "Pais",
    "city": "Ciudad",
    "respondents": "Registros",
    "high_risk_rate": "Riesgo alto %",
    "risk_delta_pp": "Diferencia pp",
    "active_interventions": "Acciones activas",
    "planned_monthly_cost": "Costo mensual",
    "avg_intervention_coverage": "Cobertura %",
    "deadline_pressure_index": "Presion deadlines",
    "pulse_engagement_score": "Engagement",
    "work_hours_avg": "Horas semanales",
    "overtime_avg": "Horas extra",
    "manager_support_avg": "Soporte manager",
    "work_life_balance_avg": "Balance vida-trabajo",
    "sleep_hours_avg": "Horas sueno",
}


def is_displayable() -> Column:
    """Return a predicate that is true when all `DISPLAY_IDENTITY_COLUMNS` are non-null."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in DISPLAY_IDENTITY_COLUMNS)
    )


def company_rollup(
    view: DataFrame, companies: DataFrame, context: DataFrame | None = None
) -> DataFrame:
    """Aggregate the view to one row per company id, including non-displayable companies.

    The result feeds the panels below. It contains risk and working condition metrics, the
    difference from the view's `baseline_risk_rate` and, if `context` is given, intervention and
    operations metrics.
    """
    delta = percentage_point_diff(col("high_risk_rate"), col("baseline_risk_rate"))
    category = bucketize(
        col("risk_delta_pp") - FLOAT_TOLERANCE, RISK_CATEGORY_EDGES, RISK_CATEGORIES
    )
    rollup = (
        aggregate_risk_by(view, "company_id")
        .join(companies.select(DISPLAY_IDENTITY_COLUMNS), "company_id", "left")
        .withColumn("baseline_risk_rate", baseline_rate(view))
        .withColumn("risk_delta_pp", delta)
        .withColumn("risk_category", category)
    )
    return (
        rollup
        if context is None
        else _add_response_metrics(rollup.join(context, "company_id", "left"))
    )


def _add_response_metrics(rollup: DataFrame) -> DataFrame:
    has_active = col("active_interventions") > 0
    coverage = col("avg_intervention_coverage")
    return rollup.withColumns(
        {
            "action_status": when(has_active, "Con acciones").otherwise("Sin acciones"),
            "intervention_gap_rate": _intervention_gap_count(rollup)
            / col("respondents"),
            "coverage_bucket": bucketize(
                round_float_noise(coverage), COVERAGE_EDGES, COVERAGE_BUCKETS
            ),
        }
    )


def _intervention_gap_count(rollup: DataFrame) -> Column:
    """Count a company's high-risk respondents with no active intervention.

    Uses the context's precomputed `gaps` column if present.
    """
    if "gaps" in rollup.columns:
        return col("gaps")
    return when(has_no_active_intervention(), col("flagged")).otherwise(0)


def view_kpis(rollup: DataFrame, population: DataFrame | int) -> DataFrame:
    """Compute the view's KPIs and their formatted card text. An empty view yields zeros.

    `population` is the unfiltered respondents DataFrame or its row count.
    """
    is_row_count = isinstance(population, int)
    total = (
        lit(population).cast("long")
        if is_row_count
        else population.agg(F.count("*")).scalar()
    )
    respondent_count = F.sum("respondents")
    kpis = rollup.agg(
        respondent_count.alias("view_rows"),
        (100 * F.sum("flagged") / respondent_count).alias("high_risk_pct"),
        (100 * F.sum(_intervention_gap_count(rollup)) / respondent_count).alias(
            "gap_pct"
        ),
        F.sum(when(is_displayable(), col("planned_monthly_cost"))).alias(
            "monthly_investment"
        ),
    )
    return kpis.fillna(0).select(
        total.alias("total_rows"),
        "*",
        count_text(col("view_rows")).alias("rows_text"),
        percent_text(col("high_risk_pct")).alias("risk_text"),
        percent_text(col("gap_pct")).alias("gap_text"),
        thousands_text(col("monthly_investment")).alias("investment_text"),
    )


def company_profile(rollup: DataFrame) -> DataFrame:
    """Return risk, working conditions and risk category for each displayable company."""
    return rollup.filter(is_displayable()).select(
        *DISPLAY_IDENTITY_COLUMNS,
        "respondents",
        "high_risk_rate",
        "burnout_avg",
        *CONDITION_MEANS,
        "risk_delta_pp",
        "risk_category",
    )


def risk_vs_response(rollup: DataFrame) -> DataFrame:
    """Return risk, deadline pressure and intervention metrics, plus the chart's two baselines.

    The pressure baseline is the mean over displayable companies, so `rollup` is scanned twice.
    """
    displayable = rollup.filter(is_displayable())
    return displayable.select(
        *DISPLAY_IDENTITY_COLUMNS[:4],
        "respondents",
        "high_risk_rate",
        "active_interventions",
        "planned_monthly_cost",
        "action_status",
        "intervention_gap_rate",
        "deadline_pressure_index",
        "pulse_engagement_score",
        "baseline_risk_rate",
        displayable.agg(avg("deadline_pressure_index"))
        .scalar()
        .alias("baseline_pressure"),
    )


def investment_vs_risk(rollup: DataFrame) -> DataFrame:
    """Return planned cost, intervention coverage and risk for each displayable company."""
    return rollup.filter(is_displayable()).select(
        *DISPLAY_IDENTITY_COLUMNS[:4],
        "high_risk_rate",
        "active_interventions",
        "planned_monthly_cost",
        "avg_intervention_coverage",
        "coverage_bucket",
        "max_expected_impact",
        "turnover_risk_rate",
    )


def ranking_order() -> list[Column]:
    """Return the sort order: descending risk, with ties broken by most respondents, then id."""
    return [desc("high_risk_rate"), desc("respondents"), asc("company_id")]


def top_risk_companies(rollup: DataFrame, count: int = 12) -> DataFrame:
    """Return the top `count` displayable companies by risk rate."""
    candidates = rollup.filter(is_displayable()).select(
        "company_id", "company_alias", "respondents", "high_risk_rate", "risk_delta_pp"
    )
    return get_top_rows(candidates, count, "risk_rank", ranking_order())


def executive_table(rollup: DataFrame, count: int = 50) -> DataFrame:
    """Return the top `count` displayable companies by risk, with metrics rounded for display.

    `high_risk_rate` is converted to a percentage.
    """
    order = [desc("high_risk_rate"), "company_id"]
    two_decimal_cols = [
        "planned_monthly_cost",
        "avg_intervention_coverage",
        "deadline_pressure_index",
        "pulse_engagement_score",
        "burnout_avg",
        *CONDITION_MEANS,
    ]
    table = get_top_rows(
        rollup.filter(is_displayable()), count, "risk_rank", order
    ).select(
        "risk_rank",
        *DISPLAY_IDENTITY_COLUMNS[1:5],
        "respondents",
        round_half_even(100 * col("high_risk_rate"), 1).alias("high_risk_rate"),
        round_half_even(col("risk_delta_pp"), 1).alias("risk_delta_pp"),
        "active_interventions",
        *(round_half_even(col(name), 2).alias(name) for name in two_decimal_cols),
    )
    return table.withColumn(
        "highlighted", col("risk_delta_pp") >= HIGHLIGHT_THRESHOLD_PP
    )


def apply_display_headers(
    df: DataFrame, headers: Mapping[str, str] = EXECUTIVE_HEADERS
) -> DataFrame:
    """Rename columns for display. Columns not in `headers` keep their names."""
    return df.toDF(*(headers.get(name, name) for name in df.columns))


def burnout_level_distribution(view: DataFrame) -> DataFrame:
    """Return each company's count and share per burnout level, and its most common level."""
    counts = {
        level: F.sum(when(col("burnout_level") == level, headcount(view)).otherwise(0))
        for level in BURNOUT_LEVELS
    }
    total = sum(counts.values())
    max_count = greatest(*counts.values())
    dominant = coalesce(
        *(when(count == max_count, level) for level, count in counts.items())
    )
    return (
        view.dropna(subset=["company_id", "burnout_level"])
        .groupBy("company_id")
        .agg(
            *(count.alias(f"{level.lower()}_count") for level, count in counts.items()),
            *(
                try_divide(count, total).alias(f"{level.lower()}_share")
                for level, count in counts.items()
            ),
            dominant.alias("dominant_burnout_level"),
        )
    )


def company_overview(rollup: DataFrame, view: DataFrame) -> DataFrame:
    """Return all report metrics and the burnout level distribution per displayable company."""
    share_cols = [f"{level.lower()}_share" for level in BURNOUT_LEVELS]
    distribution = burnout_level_distribution(view).select(
        "company_id", *share_cols, "dominant_burnout_level"
    )
    metric_cols = rollup.drop(
        *DISPLAY_IDENTITY_COLUMNS, "flagged", "baseline_risk_rate"
    ).columns
    displayable = rollup.filter(is_displayable()).select(
        *DISPLAY_IDENTITY_COLUMNS, *metric_cols
    )
    return displayable.join(distribution, "company_id", "left")


def level_composition(view: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one map point per displayable company and burnout level, in rendering order."""
    company_window = Window.partitionBy("company_id")
    company_total = F.sum("respondents").over(company_window)
    company_rate = F.sum("flagged").over(company_window) / company_total
    points = aggregate_risk_by(view, "company_id", "burnout_level").select(
        "company_id",
        "burnout_level",
        ordinal_position(col("burnout_level"), BURNOUT_LEVELS).alias("level_order"),
        col("respondents").alias("respondents_level"),
        "burnout_avg",
        "high_risk_rate",
        company_total.alias("respondents"),
        (col("respondents") / company_total).alias("level_share"),
        percentage_point_diff(company_rate, baseline_rate(view)).alias("risk_delta_pp"),
    )
    return (
        companies.select(DISPLAY_IDENTITY_COLUMNS)
        .filter(is_displayable())
        .join(points.filter("burnout_level IS NOT NULL"), "company_id")
        .orderBy(asc_nulls_last("level_order"), "respondents_level", "company_id")
    )


def recovery_profile(view: DataFrame, companies: DataFrame) -> DataFrame:
    """Return work-life balance, sleep, manager support and risk metrics by company.

    Companies with the same alias, size, country and city are aggregated into one row.
    """
    label_cols = DISPLAY_IDENTITY_COLUMNS[1:5]
    labelled = preaggregate(view, "company_id").join(
        companies.select("company_id", *label_cols).dropna(), "company_id"
    )
    return aggregate_risk_by(labelled, *label_cols).select(
        *label_cols,
        "respondents",
        "high_risk_rate",
        "work_life_balance_avg",
        "sleep_hours_avg",
        "manager_support_avg",
        percentage_point_diff(col("high_risk_rate"), baseline_rate(view)).alias(
            "risk_delta_pp"
        ),
    )
