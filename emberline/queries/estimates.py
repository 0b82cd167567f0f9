"""Statistical estimates: sketches, sampling, confidence intervals, weighting and regression."""

from pyspark.sql import DataFrame, SparkSession

from emberline.models import (
    bootstrap,
    raking,
    regression,
    sampling,
    shrinkage,
    sketches,
)
from emberline.models.impact import estimate_programme_effects
from emberline.operators.risk import flag_high_risk
from emberline.plans.training import publish_role_effects
from emberline.sources.tables import DataFolder
from emberline.storage.releases import publish_table
from emberline.storage.scratch import resolve_output_path
from emberline.vocabulary import RESPONDENT_SEED


def approx_risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate burnout score percentiles overall and per country."""
    data = DataFolder(spark, data_dir)
    return sketches.approximate_thresholds(data.respondents, data.companies)


def approx_distinct_respondents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct respondent and company counts."""
    data = DataFolder(spark, data_dir)
    sketches_df = sketches.build_participation_sketches(
        data.response_feed, data.companies
    )
    return sketches.estimate_participation(
        publish_table(resolve_output_path(spark, output), "sketches", sketches_df)
    )


def sampled_segment_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = RESPONDENT_SEED,
) -> DataFrame:
    """Publish a stratified sample and use it to estimate risk by role and work mode."""
    flagged_df = flag_high_risk(DataFolder(spark, data_dir).respondents)
    sample_df = sampling.stratified_sample(flagged_df, seed=seed)
    return sampling.estimate_stratum_risk(
        publish_table(resolve_output_path(spark, output), "sample", sample_df)
    )


def factor_contrast_bootstrap(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 200,
    seed: int = RESPONDENT_SEED,
) -> DataFrame:
    """Bootstrap 95% confidence intervals for contrasts between high-risk and other respondents."""
    flagged_df = flag_high_risk(DataFolder(spark, data_dir).respondents)
    return bootstrap.bootstrap_contrast_intervals(
        flagged_df, resamples=resamples, seed=seed
    )


def survey_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake linked respondents to the full survey's company size and work mode marginals."""
    data = DataFolder(spark, data_dir)
    return raking.compute_raking_weights(data.respondents, data.survey)


def company_risk_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink company risk rates towards the overall mean to keep small samples from ranking high or low by chance."""
    return shrinkage.shrink_company_risk(
        flag_high_risk(DataFolder(spark, data_dir).respondents)
    )


def company_role_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate separate company and role effects on burnout scores."""
    respondents_df = DataFolder(spark, data_dir).respondents
    return publish_role_effects(
        respondents_df, resolve_output_path(spark, output)
    ).read("values")


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each numeric answer with the burnout score, per work mode."""
    return regression.compute_score_correlations(
        DataFolder(spark, data_dir).respondents
    )


def burnout_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple linear regression of burnout score on the risk factors, per work mode."""
    return regression.fit_score_regression(DataFolder(spark, data_dir).respondents)


def intervention_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each programme type's effect on deadline pressure, alongside its expected impact."""
    data = DataFolder(spark, data_dir)
    flagged_df = flag_high_risk(data.respondents)
    return estimate_programme_effects(
        flagged_df, data.companies, data.interventions, data.monthly_operations
    )
