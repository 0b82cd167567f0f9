"""Machine learning queries: classification, clustering, forecasting and imputation."""

from pyspark.sql import DataFrame, SparkSession

from emberline.models import imputation
from emberline.models.clusters import cluster_working_conditions
from emberline.plans import training
from emberline.sources.tables import DataFolder
from emberline.storage.releases import publish
from emberline.storage.scratch import resolve_output_path


def high_risk_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a high-risk classifier without sensitive features and score all respondents."""
    respondents_df = DataFolder(spark, data_dir).respondents
    release = training.train_risk_classifier(
        respondents_df, resolve_output_path(spark, output)
    )
    return release.read("predictions")


def burnout_level_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a three-class burnout level classifier and score respondents.

    Rows with a missing or unknown label also get a prediction.
    """
    respondents_df = DataFolder(spark, data_dir).respondents
    release = training.train_level_classifier(
        respondents_df, resolve_output_path(spark, output)
    )
    return release.read("predictions")


def working_condition_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, num_clusters: int = 5
) -> DataFrame:
    """Cluster respondents by workload, support and recovery, and publish the cluster profiles."""
    clustering = cluster_working_conditions(
        DataFolder(spark, data_dir).respondents, num_clusters
    )
    publish(
        spark, resolve_output_path(spark, output), {"profiles": clustering.profiles}
    )
    return clustering.members


def operations_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each company's deadline pressure one month ahead, with a backtest."""
    operations_df = DataFolder(spark, data_dir).monthly_operations
    return training.publish_forecast(
        operations_df, resolve_output_path(spark, output)
    ).read("predictions")


def missing_answer_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing overtime, support and sleep answers, and publish the imputed table."""
    estimates_df = imputation.add_estimates(DataFolder(spark, data_dir).respondents)
    publish(
        spark,
        resolve_output_path(spark, output),
        {"respondents": imputation.impute_missing_answers(estimates_df)},
    )
    return imputation.unpivot_estimates(estimates_df)
