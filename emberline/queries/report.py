"""Queries for the full report and its datasets. The default `selection` values are examples."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from emberline.operators import (
    company_panels,
    context_panels,
    people_panels,
    saved_views,
    views,
)
from emberline.operators.chart_labels import build_chart_labels
from emberline.operators.context import build_company_context
from emberline.operators.joins import lookup
from emberline.operators.risk import flag_high_risk
from emberline.operators.tallies import preaggregate
from emberline.operators.views import FilterSelection
from emberline.plans.report import publish_report, stage_shared_aggregates
from emberline.sources.tables import DataFolder
from emberline.storage.scratch import resolve_output_path, stage, stage_if_large
from emberline.vocabulary import RISK_FACTORS

EVERYONE = FilterSelection()
OFF_SITE = FilterSelection(work_modes=["Remote", "Hybrid"])
ON_SITE = FilterSelection(work_modes=["Onsite"])
DEVOPS = FilterSelection(job_roles=["DevOps"])
BIG_EMPLOYERS = FilterSelection(company_sizes=["Large", "MNC"])
LARGEST_COUNTRY = FilterSelection(countries=["Valdoria"])
AWAITING_ACTION = FilterSelection(
    company_sizes=["Mid-size", "Large", "MNC"],
    job_roles=["Backend Developer", "DevOps", "Software Engineer"],
    work_modes=["Remote", "Hybrid"],
    countries=["Valdoria", "Marenza"],
    burnout_levels=["Moderate", "High"],
    intervention_statuses=["Planned", "Paused"],
)
UNDER_PREVENTION = FilterSelection(
    company_sizes=["Mid-size", "Large", "MNC"],
    job_roles=["DevOps", "Data Scientist", "Software Engineer"],
    work_modes=["Remote", "Hybrid"],
    countries=["Valdoria", "Marenza"],
    burnout_levels=["Low", "Moderate"],
    intervention_statuses=["Active"],
)


def _apply_selection(
    data: DataFolder, respondents: DataFrame, selection: FilterSelection
) -> DataFrame:
    companies = data.companies if selection.countries else None
    interventions = (
        data.or_empty("interventions") if selection.intervention_statuses else None
    )
    return views.select_view(respondents, selection, companies, interventions)


def _build_unflagged_view(data: DataFolder, selection: FilterSelection) -> DataFrame:
    return _apply_selection(data, data.respondents, selection)


def _build_flagged_view(data: DataFolder, selection: FilterSelection) -> DataFrame:
    return _apply_selection(data, flag_high_risk(data.respondents), selection)


def _build_company_context(data: DataFolder) -> DataFrame:
    return build_company_context(
        data.or_empty("interventions"), data.or_empty("monthly_operations")
    )


def _by_company(
    data: DataFolder, selection: FilterSelection, *keys: str, conditions: bool = False
) -> DataFrame:
    """Pre-aggregate and stage the view so group and baseline metrics share one respondent scan."""
    view = _build_flagged_view(data, selection)
    return stage(
        preaggregate(
            view if conditions else view.drop(*RISK_FACTORS), "company_id", *keys
        )
    )


def _build_rollup(data: DataFolder, view: DataFrame) -> DataFrame:
    return company_panels.company_rollup(view, data.companies)


def _build_rollup_with_context(data: DataFolder, view: DataFrame) -> DataFrame:
    return company_panels.company_rollup(
        view, data.companies, _build_company_context(data)
    )


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    selection: FilterSelection = UNDER_PREVENTION,
) -> DataFrame:
    """Publish all 14 report datasets for a selection and return their row counts."""
    release = publish_report(
        DataFolder(spark, data_dir), resolve_output_path(spark, output), selection
    )
    zero_counts = spark.tvf.explode(lit(release.names)).select("col", lit(0))
    row_markers = (
        release.read(name).select(lit(name), lit(1)) for name in release.names
    )
    combined = reduce(DataFrame.union, row_markers, zero_counts).toDF("dataset", "rows")
    return combined.groupBy("dataset").agg(F.sum("rows").alias("row_count"))


def dashboard_report_unfiltered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report in its initial state, with no filters applied."""
    return dashboard_report(spark, data_dir, output, EVERYONE)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values and labels for the six filters."""
    data = DataFolder(spark, data_dir)
    return views.build_filter_options(
        data.respondents, data.companies, data.or_empty("interventions")
    )


def filtered_view(
    spark: SparkSession, data_dir: str, selection: FilterSelection = AWAITING_ACTION
) -> DataFrame:
    """Return the respondents that match all six filters."""
    data = DataFolder(spark, data_dir)
    company_lookup = data.companies.select("company_id", "company_alias", "country")
    return lookup(
        _build_flagged_view(data, selection), company_lookup, "company_id"
    ).select(
        "respondent_id",
        *company_lookup.columns,
        *views.ANSWER_FILTERS.values(),
        "burnout_score",
        "high_burnout_risk",
    )


def view_kpis(
    spark: SparkSession, data_dir: str, selection: FilterSelection = OFF_SITE
) -> DataFrame:
    """Compute the view's KPIs: respondent count, high-risk rate, intervention gap and spending."""
    data = DataFolder(spark, data_dir)
    rollup = _build_rollup_with_context(data, _build_flagged_view(data, selection))
    return company_panels.view_kpis(rollup, data.respondents)


def saved_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for every saved view in a single run."""
    data = DataFolder(spark, data_dir)
    return saved_views.saved_view_kpis(
        data.saved_views,
        flag_high_risk(data.respondents),
        data.companies,
        data.or_empty("interventions"),
        _build_company_context(data),
    )


def role_risk(
    spark: SparkSession, data_dir: str, selection: FilterSelection = OFF_SITE
) -> DataFrame:
    """Compare each role's high-risk rate with the view's overall rate."""
    return people_panels.role_risk(
        _build_flagged_view(DataFolder(spark, data_dir), selection)
    )


def experience_risk(
    spark: SparkSession, data_dir: str, selection: FilterSelection = EVERYONE
) -> DataFrame:
    """Compare high-risk rate and mean burnout score across experience bands."""
    return people_panels.experience_risk(
        _build_flagged_view(DataFolder(spark, data_dir), selection)
    )


def role_mode_risk(
    spark: SparkSession, data_dir: str, selection: FilterSelection = EVERYONE
) -> DataFrame:
    """Aggregate risk and workload metrics by role and work mode."""
    return people_panels.role_mode_risk(
        _build_flagged_view(DataFolder(spark, data_dir), selection)
    )


def role_mode_matrix(
    spark: SparkSession, data_dir: str, selection: FilterSelection = LARGEST_COUNTRY
) -> DataFrame:
    """Pivot risk deltas into one row per role and one column per work mode."""
    return people_panels.role_mode_matrix(
        _build_flagged_view(DataFolder(spark, data_dir), selection)
    )


def factor_contrast(
    spark: SparkSession, data_dir: str, selection: FilterSelection = EVERYONE
) -> DataFrame:
    """Compare workload, support and recovery between high-risk and other respondents."""
    return people_panels.factor_contrast(
        _build_flagged_view(DataFolder(spark, data_dir), selection)
    )


def stress_sample(
    spark: SparkSession, data_dir: str, selection: FilterSelection = EVERYONE
) -> DataFrame:
    """Return a reproducible sample of up to 6,000 respondents for the stress vs. burnout chart."""
    data = DataFolder(spark, data_dir)
    return people_panels.stress_sample(
        _build_unflagged_view(data, selection), data.companies
    )


def company_profile(
    spark: SparkSession, data_dir: str, selection: FilterSelection = OFF_SITE
) -> DataFrame:
    """Aggregate the view by company, with working condition averages and a risk category."""
    data = DataFolder(spark, data_dir)
    aggregates = _by_company(data, selection, conditions=True)
    return company_panels.company_profile(_build_rollup(data, aggregates))


def company_level_mix(
    spark: SparkSession, data_dir: str, selection: FilterSelection = EVERYONE
) -> DataFrame:
    """Return each company's distribution of reported burnout levels and its most common level."""
    return company_panels.burnout_level_distribution(
        _build_unflagged_view(DataFolder(spark, data_dir), selection)
    )


def company_overview(
    spark: SparkSession, data_dir: str, selection: FilterSelection = EVERYONE
) -> DataFrame:
    """Return one row per company: risk, working conditions, interventions and burnout levels."""
    data = DataFolder(spark, data_dir)
    aggregates = _by_company(data, selection, "burnout_level", conditions=True)
    return company_panels.company_overview(
        _build_rollup_with_context(data, aggregates), aggregates
    )


def level_composition(
    spark: SparkSession, data_dir: str, selection: FilterSelection = EVERYONE
) -> DataFrame:
    """Return map points: respondent count, share and location per company and burnout level."""
    data = DataFolder(spark, data_dir)
    aggregates = _by_company(data, selection, "burnout_level")
    return company_panels.level_composition(aggregates, data.companies)


def risk_vs_response(
    spark: SparkSession, data_dir: str, selection: FilterSelection = EVERYONE
) -> DataFrame:
    """Compare each company's risk and deadline pressure with its intervention activity."""
    data = DataFolder(spark, data_dir)
    rollup = _build_rollup_with_context(data, _by_company(data, selection))
    return company_panels.risk_vs_response(stage_if_large(rollup))


def investment_vs_risk(
    spark: SparkSession, data_dir: str, selection: FilterSelection = EVERYONE
) -> DataFrame:
    """Compare each company's planned spending and intervention coverage with its risk."""
    data = DataFolder(spark, data_dir)
    rollup = _build_rollup_with_context(data, _by_company(data, selection))
    return company_panels.investment_vs_risk(rollup)


def monthly_trend(
    spark: SparkSession, data_dir: str, selection: FilterSelection = DEVOPS
) -> DataFrame:
    """Average deadline pressure, engagement and overtime by month for the view's companies."""
    data = DataFolder(spark, data_dir)
    view = _build_unflagged_view(data, selection)
    return context_panels.monthly_trend(
        views.filter_to_view_companies(data.or_empty("monthly_operations"), view)
    )


def action_mix(
    spark: SparkSession, data_dir: str, selection: FilterSelection = ON_SITE
) -> DataFrame:
    """Aggregate interventions by type and status for the view's companies."""
    data = DataFolder(spark, data_dir)
    view = _build_unflagged_view(data, selection)
    interventions = views.filter_isin(
        data.or_empty("interventions"), "status", selection.intervention_statuses
    )
    return context_panels.action_mix(
        views.filter_to_view_companies(interventions, view)
    )


def recovery_profile(
    spark: SparkSession, data_dir: str, selection: FilterSelection = EVERYONE
) -> DataFrame:
    """Compare work-life balance, sleep and manager support with relative risk by company alias."""
    data = DataFolder(spark, data_dir)
    aggregates = _by_company(data, selection, conditions=True)
    return company_panels.recovery_profile(aggregates, data.companies)


def top_risk_companies(
    spark: SparkSession, data_dir: str, selection: FilterSelection = BIG_EMPLOYERS
) -> DataFrame:
    """Return the view's top 12 companies, ranked by high-risk rate."""
    data = DataFolder(spark, data_dir)
    return company_panels.top_risk_companies(
        _build_rollup(data, _by_company(data, selection))
    )


def chart_label_texts(
    spark: SparkSession, data_dir: str, selection: FilterSelection = OFF_SITE
) -> DataFrame:
    """Return the labels and values for the role, ranking, driver and experience charts."""
    data = DataFolder(spark, data_dir)
    by_company, by_segment = stage_shared_aggregates(
        _build_flagged_view(data, selection)
    )
    return build_chart_labels(_build_rollup(data, by_company), by_segment)


def executive_table(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = EVERYONE,
    display_headers: bool = False,
) -> DataFrame:
    """Return rounded risk, intervention and working condition metrics for the 50 riskiest companies."""
    data = DataFolder(spark, data_dir)
    rollup = _build_rollup_with_context(
        data, _by_company(data, selection, conditions=True)
    )
    table = company_panels.executive_table(rollup)
    return company_panels.apply_display_headers(table) if display_headers else table
