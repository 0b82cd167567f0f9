"""Planning rules that derive a company's interventions, budget and projections from survey data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from emberline import schemas
from emberline.functions.draws import uniform_choice, weighted_choice, uniform
from emberline.functions.months import PLANNING_YEAR, Calendar, month_label
from emberline.functions.numeric import clamp, round_float_noise, round_half_even
from emberline.functions.text import map_lookup, zero_pad
from emberline.operators.groups import add_row_number
from emberline.operators.joins import lookup
from emberline.operators.tallies import aggregate_risk_by
from emberline.storage.scratch import stage_if_large
from emberline.vocabulary import ALL_MODES, ALL_ROLES, INTERVENTION_TYPES, PLANNING_SEED

# Each pressure threshold exceeded adds one intervention. Large companies have an extra threshold.
EXTRA_SLOT_PRESSURE_THRESHOLDS = (0.78, 1.02)
LARGE_COMPANY_PRESSURE_THRESHOLD = 0.66
LARGE_COMPANY_SIZES = ("Large", "MNC")

# Base monthly cost of an intervention, and its multiplier by company size.
BASE_MONTHLY_COST = 3200
COST_FACTORS = {"Startup": 0.75, "Mid-size": 1.0, "Large": 1.45, "MNC": 1.85}

# (keywords, target roles) pairs. The first rule with a keyword in the intervention type applies.
TARGET_ROLE_RULES = (
    (("Manager",), (ALL_ROLES,)),
    (("Meeting", "Focus"), ("Product Manager",)),
    (
        ("Overtime", "Workload"),
        ("Software Engineer", "Backend Developer", "DevOps", "QA Engineer"),
    ),
)
FALLBACK_TARGET_ROLES = (
    ALL_ROLES,
    "Data Scientist",
    "ML Engineer",
    "Frontend Developer",
)
TARGET_MODE_SHARES = {ALL_MODES: 0.46, "Remote": 0.18, "Hybrid": 0.25, "Onsite": 0.11}

# Months from the start of the calendar to a company's first intervention, and possible durations.
FIRST_START_OFFSET = 5
DURATION_MONTHS = range(3, 9)

# Seasonal adjustment added to pressure for each month, from July to June.
SEASONAL_PRESSURE = (
    0.02,
    0.01,
    0.03,
    0.04,
    0.08,
    0.10,
    0.05,
    0.02,
    0.04,
    0.06,
    0.09,
    0.11,
)

# Projected metric -> (SQL expression over the monthly `strain`, lower bound, upper bound).
PROJECTIONS = {
    "avg_meetings_per_week": ("8 + 7 * strain", 5, 22),
    "avg_overtime_hours": ("overtime_avg + 2.5 * strain", 0, 24),
    "deadline_pressure_index": ("45 + 28 * strain", 20, 96),
    "absenteeism_rate": ("0.018 + 0.035 * strain", 0.005, 0.12),
    "turnover_risk_rate": (
        "0.035 + 0.18 * high_burnout_risk_rate + 0.04 * strain",
        0.01,
        0.28,
    ),
    "pulse_engagement_score": ("82 - 18 * strain", 35, 94),
}

# Decimal places for each published planning column.
PUBLISHED_DECIMALS = {
    "coverage_percent": 1,
    "expected_impact": 3,
    "monthly_cost": 2,
    "avg_meetings_per_week": 2,
    "avg_overtime_hours": 2,
    "deadline_pressure_index": 1,
    "absenteeism_rate": 4,
    "turnover_risk_rate": 4,
    "pulse_engagement_score": 1,
}

_RISK_RATE_COLUMN = "high_burnout_risk_rate"
_JULY_INDEX = 6


def compute_planning_metrics(
    flagged_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Compute the planning inputs for each company in `companies_df` that has respondents."""
    metrics_df = aggregate_risk_by(flagged_df, "company_id").withColumnRenamed(
        "high_risk_rate", _RISK_RATE_COLUMN
    )
    return companies_df.select("company_id", "company_size").join(
        metrics_df.select(
            "company_id",
            _RISK_RATE_COLUMN,
            "overtime_avg",
            "manager_support_avg",
            "sleep_hours_avg",
        ),
        "company_id",
    )


def _shortfall(mean_col: str, healthy_level: float) -> Column:
    """Return how far `mean_col` falls below `healthy_level`, or 0 if it is null or not below."""
    return greatest(healthy_level - col(mean_col), lit(0.0))


def score_pressure(metrics_df: DataFrame) -> DataFrame:
    """Add `pressure`, clamped to [0, 1.6], and the resulting `intervention_count`.

    A company without overtime answers has a null pressure and gets one intervention.
    """
    raw_pressure = (
        2.2 * col(_RISK_RATE_COLUMN)
        + col("overtime_avg") / 18
        + _shortfall("manager_support_avg", 5) / 6
        + _shortfall("sleep_hours_avg", 7) / 5
    )
    pressure = round_float_noise(col("pressure"))
    conditions = [pressure > threshold for threshold in EXTRA_SLOT_PRESSURE_THRESHOLDS]
    conditions.append(
        col("company_size").isin(*LARGE_COMPANY_SIZES)
        & (pressure > LARGE_COMPANY_PRESSURE_THRESHOLD)
    )
    intervention_count = sum(
        (when(condition, 1).otherwise(0) for condition in conditions), lit(1)
    )
    return metrics_df.withColumn("pressure", clamp(raw_pressure, 0.0, 1.6)).withColumn(
        "intervention_count", intervention_count
    )


def expand_slots(scored: DataFrame) -> DataFrame:
    """Explode each company into one row per intervention, with a 0-based `slot` index."""
    return scored.withColumn(
        "slot", expr("explode(sequence(0, intervention_count - 1))")
    )


def build_numbered_slots(scored: DataFrame) -> DataFrame:
    """Expand slots and assign each an intervention id and type based on the company's risk rank."""
    ranked_df = add_row_number(
        stage_if_large(scored), "rank", [desc(_RISK_RATE_COLUMN), "company_id"]
    )
    rank, slot = col("rank"), col("slot")
    type_index = ((rank - 1 + 3 * slot) % len(INTERVENTION_TYPES)).cast("int")
    intervention_cols = {
        "intervention_id": concat_ws(
            "-", lit("INT"), zero_pad(rank, 3), zero_pad(slot + 1, 2)
        ),
        "intervention_type": get(lit(list(INTERVENTION_TYPES)), type_index),
    }
    return expand_slots(ranked_df).withColumns(intervention_cols).drop("rank")


def add_budget(slots_df: DataFrame) -> DataFrame:
    """Add each slot's unrounded coverage, expected impact and monthly cost."""
    coverage = clamp(0.28 + col(_RISK_RATE_COLUMN), 0.18, 0.96)
    list_price = BASE_MONTHLY_COST * map_lookup(col("company_size"), COST_FACTORS)
    return slots_df.withColumns(
        {
            "coverage_percent": 100 * coverage,
            "expected_impact": clamp(0.04 + 0.22 * col(_RISK_RATE_COLUMN), 0.03, 0.22),
            "monthly_cost": list_price * (0.85 + coverage) * (1 + 0.16 * col("slot")),
        }
    )


def add_targets(interventions_df: DataFrame, seed: int = PLANNING_SEED) -> DataFrame:
    """Assign `target_role` based on the intervention type, and sample `target_work_mode`."""
    role_draw = uniform(seed, "target role", "intervention_id")
    role_cases = (
        when(
            col("intervention_type").rlike("|".join(keywords)),
            uniform_choice(role_draw, roles),
        )
        for keywords, roles in TARGET_ROLE_RULES
    )
    mode_draw = uniform(seed, "target mode", "intervention_id")
    return interventions_df.withColumns(
        {
            "target_role": coalesce(
                *role_cases, uniform_choice(role_draw, FALLBACK_TARGET_ROLES)
            ),
            "target_work_mode": weighted_choice(mode_draw, TARGET_MODE_SHARES),
        }
    )


def add_status(interventions_df: DataFrame, seed: int = PLANNING_SEED) -> DataFrame:
    """Sample `status` and add `active_probability`, which rises with the company's risk rate."""
    active_weight = 0.38 + least(col(_RISK_RATE_COLUMN), lit(0.45))
    weights = {
        "Active": active_weight,
        "Planned": 0.30,
        "Completed": 0.22,
        "Paused": 0.10,
    }
    return interventions_df.withColumns(
        {
            "active_probability": active_weight / sum(weights.values()),
            "status": weighted_choice(
                uniform(seed, "status", "intervention_id"), weights
            ),
        }
    )


def add_schedule(
    interventions_df: DataFrame,
    calendar: Calendar = PLANNING_YEAR,
    seed: int = PLANNING_SEED,
) -> DataFrame:
    """Stagger a company's slots by one month and sample durations, capped at the calendar's end."""
    last_month = lit(calendar.last)
    start = least(calendar.first + FIRST_START_OFFSET + col("slot"), last_month)
    end = least(
        start
        + uniform_choice(uniform(seed, "duration", "intervention_id"), DURATION_MONTHS),
        last_month,
    )
    return interventions_df.withColumns(
        {"start_month": month_label(start), "end_month": month_label(end)}
    )


def interventions_to_slots(
    interventions_df: DataFrame, flagged_df: DataFrame
) -> DataFrame:
    """Convert existing interventions to slots with their company's risk rate, for replanning."""
    ids_df = interventions_df.select("intervention_id", "company_id")
    numbered_df = add_row_number(ids_df, "slot", ["intervention_id"], ["company_id"])
    risk_df = aggregate_risk_by(flagged_df, "company_id").select(
        "company_id", col("high_risk_rate").alias(_RISK_RATE_COLUMN)
    )
    slots_df = lookup(numbered_df, stage_if_large(risk_df), "company_id", "inner")
    return slots_df.withColumn("slot", (col("slot") - 1).cast("int"))


def plan_interventions(
    scored: DataFrame, calendar: Calendar = PLANNING_YEAR, seed: int = PLANNING_SEED
) -> DataFrame:
    """Build the full plan, with the columns of the interventions schema."""
    interventions_df = add_status(
        add_targets(add_budget(build_numbered_slots(scored)), seed), seed
    )
    return add_schedule(interventions_df, calendar, seed).select(
        schemas.INTERVENTIONS.names
    )


def project_operations(
    scored: DataFrame, calendar: Calendar = PLANNING_YEAR
) -> DataFrame:
    """Project each company's operating metrics for every month of the calendar."""
    month = col("month")
    seasonal_pressure = get(
        lit(list(SEASONAL_PRESSURE)), pmod(month - _JULY_INDEX, lit(12))
    )
    metric_cols = (
        clamp(expr(formula), lower, upper).alias(name)
        for name, (formula, lower, upper) in PROJECTIONS.items()
    )
    return (
        scored.withColumn(
            "month", expr(f"explode(sequence({calendar.first}, {calendar.last}))")
        )
        .withColumn("strain", col("pressure") + seasonal_pressure)
        .select("company_id", month_label(month).alias("period_month"), *metric_cols)
    )


def round_for_publishing(
    df: DataFrame, decimals: Mapping[str, int] = PUBLISHED_DECIMALS
) -> DataFrame:
    """Round the columns listed in `decimals`, skipping any that `df` does not have."""
    cols_to_round = (name for name in decimals if name in df.columns)
    return df.withColumns(
        {name: round_half_even(col(name), decimals[name]) for name in cols_to_round}
    )
