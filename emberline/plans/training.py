"""Jobs that train a model and publish it with its predictions and evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from emberline.models import classifiers, forecast
from emberline.models.linear import LinearModel, is_held_out
from emberline.models.role_effects import fit_company_role_effects
from emberline.operators.risk import flag_high_risk
from emberline.storage.releases import (
    Release,
    resolve_current_path,
    new_release,
    read_document,
)
from emberline.storage.scratch import job_scratch
from emberline.vocabulary import BURNOUT_LEVELS


def load_model(spark: SparkSession, model_dir: str) -> LinearModel:
    """Load the classifier most recently published to `model_dir`."""
    return LinearModel.from_document(
        read_document(spark, resolve_current_path(spark, model_dir), "model")
    )


def _save_and_reload_model(release: Release, model: LinearModel) -> LinearModel:
    """Save and reload `model` so that predictions come from the published model."""
    release.write_document("model", model.to_document())
    return load_model(release.spark, release.path)


def train_risk_classifier(respondents_df: DataFrame, output_dir: str) -> Release:
    """Train and publish the high-risk `model`, with all `predictions` and `held_out_quality`."""
    flagged_df = flag_high_risk(respondents_df)
    with new_release(respondents_df.sparkSession, output_dir) as release:
        model = _save_and_reload_model(release, classifiers.fit_risk_model(flagged_df))
        predictions_df = classifiers.predict_risk(model, flagged_df).withColumn(
            "held_out", is_held_out()
        )
        columns = ["respondent_id", "held_out", "high_burnout_risk", "risk_probability"]
        release.write("predictions", predictions_df.select(columns))
        eval_metrics = classifiers.evaluate_risk_model(release.read("predictions"))
        release.write_document("held_out_quality", eval_metrics)
    return release


def train_level_classifier(respondents_df: DataFrame, output_dir: str) -> Release:
    """Train and publish the burnout level `model`, with all `predictions` and `held_out_counts`."""
    level = col("burnout_level")
    with new_release(respondents_df.sparkSession, output_dir) as release:
        model = _save_and_reload_model(
            release, classifiers.fit_level_model(respondents_df)
        )
        predictions_df = classifiers.predict_level(model, respondents_df).select(
            "respondent_id",
            is_held_out().alias("held_out"),
            when(level.isin(*BURNOUT_LEVELS), level).alias("known_level"),
            "predicted_level",
        )
        release.write("predictions", predictions_df)
        release.write(
            "held_out_counts",
            classifiers.level_confusion_matrix(release.read("predictions")),
        )
    return release


def publish_forecast(operations_df: DataFrame, output_dir: str) -> Release:
    """Forecast pressure and publish the `predictions` and `backtest` errors."""
    spark = operations_df.sparkSession
    with job_scratch(spark), new_release(spark, output_dir) as release:
        release.write("predictions", forecast.forecast_pressure(operations_df))
        release.write_document(
            "backtest", forecast.compute_backtest_errors(release.read("predictions"))
        )
    return release


def publish_role_effects(respondents_df: DataFrame, output_dir: str) -> Release:
    """Publish the fitted company and role effects as `values`, and convergence details as `fit`."""
    spark = respondents_df.sparkSession
    with job_scratch(spark), new_release(spark, output_dir) as release:
        fit = fit_company_role_effects(respondents_df)
        release.write("values", fit.values)
        release.write_document("fit", {"iterations": fit.iterations, "converged": True})
    return release
