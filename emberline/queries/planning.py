"""Planning queries that derive interventions, budgets and projections from company metrics."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import planning
from emberline.operators.risk import flag_high_risk
from emberline.sources.tables import DataFolder
from emberline.storage.releases import publish
from emberline.storage.scratch import resolve_output_path, stage_if_large
from emberline.vocabulary import PLANNING_SEED


def _load_pressure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    metrics = planning.compute_planning_metrics(
        flag_high_risk(data.respondents), data.companies
    )
    return planning.score_pressure(metrics)


def company_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's pressure score and the number of interventions it needs."""
    return _load_pressure_scores(spark, data_dir).select(
        "company_id",
        "company_size",
        "high_burnout_risk_rate",
        "pressure",
        "intervention_count",
    )


def intervention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an ID and type to each planned intervention, cycling through types by risk rank."""
    slots = planning.build_numbered_slots(_load_pressure_scores(spark, data_dir))
    return slots.select("company_id", "slot", "intervention_id", "intervention_type")


def intervention_budget(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the intervention budget. Publish rounded values and return unrounded ones."""
    slots = planning.expand_slots(
        stage_if_large(_load_pressure_scores(spark, data_dir))
    )
    budget = planning.add_budget(slots).select(
        "company_id", "slot", "coverage_percent", "expected_impact", "monthly_cost"
    )
    publish(
        spark,
        resolve_output_path(spark, output),
        {"budget": planning.round_for_publishing(budget)},
    )
    return budget


def intervention_target_allocation(
    spark: SparkSession, data_dir: str, seed: int = PLANNING_SEED
) -> DataFrame:
    """Propose a target role and work mode for each intervention based on its type."""
    return planning.add_targets(
        DataFolder(spark, data_dir).interventions, seed
    ).selectExpr(
        "intervention_id",
        "intervention_type",
        "target_role AS proposed_role",
        "target_work_mode AS proposed_mode",
    )


def intervention_status_schedule(
    spark: SparkSession, data_dir: str, seed: int = PLANNING_SEED
) -> DataFrame:
    """Propose a schedule and a risk-weighted status for each intervention."""
    data = DataFolder(spark, data_dir)
    slots = planning.interventions_to_slots(
        data.interventions, flag_high_risk(data.respondents)
    )
    return planning.add_schedule(
        planning.add_status(slots, seed), seed=seed
    ).selectExpr(
        "intervention_id",
        "company_id",
        "slot",
        "start_month AS proposed_start",
        "end_month AS proposed_end",
        "active_probability",
        "status AS proposed_status",
    )


def planned_interventions(
    spark: SparkSession, data_dir: str, seed: int = PLANNING_SEED
) -> DataFrame:
    """Build the full intervention plan for every company, in the interventions table schema."""
    plan = planning.plan_interventions(
        _load_pressure_scores(spark, data_dir), seed=seed
    )
    return planning.round_for_publishing(plan)


def operations_projection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project a year of operational metrics. Publish rounded values and return unrounded ones."""
    projection = planning.project_operations(
        stage_if_large(_load_pressure_scores(spark, data_dir))
    )
    rounded = planning.round_for_publishing(projection)
    publish(spark, resolve_output_path(spark, output), {"monthly_operations": rounded})
    return projection
