"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same `output` resumes from the checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.context import build_company_context
from emberline.sources.tables import DataFolder
from emberline.storage.scratch import resolve_output_path
from emberline.streaming import submissions
from emberline.streaming.company_context import CompanyContextJob
from emberline.streaming.quality_monitor import QualityMonitor


def stream_response_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate, flag and enrich submissions as they arrive."""
    data = DataFolder(spark, data_dir)
    context_df = build_company_context(data.interventions, data.monthly_operations)
    job = submissions.ResponseIngest(
        resolve_output_path(spark, output), data.respondents, data.companies, context_df
    )
    return job.catch_up(data.stream("response_feed"))


def stream_daily_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the daily submission count and high-risk rate per work mode."""
    data = DataFolder(spark, data_dir)
    job = submissions.DailyRisk(resolve_output_path(spark, output), data.respondents)
    return job.catch_up(data.stream("response_feed"))


def stream_company_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on companies whose high-risk rate over a four-week window exceeds the baseline."""
    data = DataFolder(spark, data_dir)
    job = submissions.CompanyAlerts(
        resolve_output_path(spark, output), data.respondents
    )
    return job.catch_up(data.stream("response_feed"))


def stream_risk_transitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each respondent's transitions into and out of high risk, regardless of arrival order."""
    data = DataFolder(spark, data_dir)
    job = submissions.RiskTransitions(
        resolve_output_path(spark, output), data.respondents
    )
    return job.catch_up(data.stream("response_feed"))


def stream_company_context(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each company's intervention summary from the change feed."""
    data = DataFolder(spark, data_dir)
    job = CompanyContextJob(resolve_output_path(spark, output), data.interventions)
    return job.catch_up(data.stream("intervention_changes"))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count duplicates, late rows, validation failures and unknown companies per day."""
    data = DataFolder(spark, data_dir)
    job = QualityMonitor(resolve_output_path(spark, output), data.companies)
    return job.catch_up(data.stream("response_feed"))
