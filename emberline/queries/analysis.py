"""Ad hoc analysis queries: rollups, risk-adjusted comparisons and intervention tracking."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import programmes, rollups, segments, trends, waits
from emberline.operators.risk import flag_high_risk, risk_threshold
from emberline.sources.tables import DataFolder


def risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of risk metrics over the five respondent filter dimensions."""
    data = DataFolder(spark, data_dir)
    return rollups.build_risk_cube(flag_high_risk(data.respondents), data.companies)


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up respondent counts, risk and planned spend by region, country and city."""
    data = DataFolder(spark, data_dir)
    flagged_df = flag_high_risk(data.respondents)
    return rollups.territory_rollup(flagged_df, data.companies, data.interventions)


def country_top_companies(
    spark: SparkSession, data_dir: str, count: int = 12
) -> DataFrame:
    """Return the top `count` companies by risk per country, compared with the country's rate."""
    data = DataFolder(spark, data_dir)
    return rollups.top_companies_by_country(
        flag_high_risk(data.respondents), data.companies, count
    )


def mix_adjusted_company_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected high-risk counts per company, given role and work mode mix."""
    return segments.compute_mix_adjusted_risk(
        flag_high_risk(DataFolder(spark, data_dir).respondents)
    )


def flag_level_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the high-risk flag and the reported burnout level at several percentiles."""
    return segments.flag_level_crosstab(DataFolder(spark, data_dir).respondents)


def small_group_suppression(
    spark: SparkSession, data_dir: str, min_group_size: int = 5
) -> DataFrame:
    """Aggregate risk by company and role, suppressing small groups to preserve anonymity."""
    flagged_df = flag_high_risk(DataFolder(spark, data_dir).respondents)
    return segments.suppress_small_groups(flagged_df, min_group_size)


def targeted_intervention_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-risk respondents not targeted by any active intervention at their company."""
    data = DataFolder(spark, data_dir)
    return programmes.compute_targeting_gap(
        flag_high_risk(data.respondents), data.interventions
    )


def response_gap_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait time from each high-risk submission to an active intervention."""
    data = DataFolder(spark, data_dir)
    threshold = risk_threshold(data.respondents)
    return waits.compute_response_wait_times(
        data.response_feed, threshold, data.interventions, data.intervention_changes
    )


def monthly_intervention_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand interventions to one row per month they run; aggregate spend by month and country."""
    data = DataFolder(spark, data_dir)
    return programmes.compute_monthly_spend(data.interventions, data.companies)


def intervention_before_after(
    spark: SparkSession, data_dir: str, span: int = 3
) -> DataFrame:
    """Compare pressure and engagement `span` months before and after each intervention's start."""
    data = DataFolder(spark, data_dir)
    return programmes.compare_before_after(
        data.interventions, data.monthly_operations, span
    )


def operations_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling pressure and consecutive months above the peer mean, by company and month."""
    return trends.compute_rolling_trend(DataFolder(spark, data_dir).monthly_operations)
