"""Respondent-to-company linking: risk flags, pseudonymisation, assignment and company context."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.operators import assignment, context, risk
from emberline.plans.exports import publish_pseudonyms
from emberline.sources.tables import DataFolder
from emberline.storage.releases import publish
from emberline.storage.scratch import resolve_output_path
from emberline.vocabulary import RESPONDENT_SEED


def respondent_risk_flags(
    spark: SparkSession, data_dir: str, quantile: float = risk.RISK_QUANTILE
) -> DataFrame:
    """Flag high-risk respondents by exact percentile; add burnout segment and experience group."""
    respondents_df = DataFolder(spark, data_dir).respondents
    threshold = risk.risk_threshold(respondents_df, quantile)
    flagged_df = risk.add_burnout_segment(risk.add_risk_flag(respondents_df, threshold))
    return risk.add_experience_group(flagged_df).select(
        "respondent_id",
        "burnout_score",
        lit(threshold).cast("double").alias("threshold"),
        "high_burnout_risk",
        "burnout_segment",
        "experience_group",
    )


def candidate_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate companies for each size and role, with their sampling probabilities."""
    data = DataFolder(spark, data_dir)
    return assignment.compute_candidate_weights(data.survey, data.companies)


def company_assignment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = RESPONDENT_SEED,
) -> DataFrame:
    """Randomly assign a company to each survey row; publish size/role pools with no candidates."""
    data = DataFolder(spark, data_dir)
    answers_df = data.survey.select("source_row", *assignment.POOL_KEYS)
    assigner = assignment.CompanyAssigner(data.companies)
    publish(
        spark,
        resolve_output_path(spark, output),
        {"uncovered_pools": assigner.uncovered(answers_df)},
    )
    return assigner.assign(answers_df, ["source_row"], seed)


def company_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate interventions and monthly operations to one row per company."""
    data = DataFolder(spark, data_dir)
    return context.build_company_context(data.interventions, data.monthly_operations)


def pseudonymise_organisations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign sequential IDs and aliases to organisations; publish the pseudonymised catalogue."""
    return publish_pseudonyms(
        DataFolder(spark, data_dir).organisations, resolve_output_path(spark, output)
    )
