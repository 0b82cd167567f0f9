"""Early-warning burnout classifiers that use only profile and working-condition features."""

from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    lit,
)

from emberline import schemas
from emberline.errors import DataQualityError
from emberline.functions.text import ordinal_position, map_lookup
from emberline.models.linear import Encoding, LinearModel, is_held_out
from emberline.session import run_concurrently
from emberline.vocabulary import BURNOUT_LEVELS

# Mental health answers, which the early-warning models must not use as features.
SENSITIVE_ANSWERS = (
    "burnout_score",
    "burnout_level",
    "anxiety_score",
    "depression_score",
    "has_therapy",
    "seeks_professional_help",
)
NON_SENSITIVE_ANSWERS = tuple(
    name for name in schemas.ANSWERS.names if name not in SENSITIVE_ANSWERS
)

_SCORE_BINS = 10_000

# Intercepts are clipped to this magnitude because a constant label yields infinite log-odds.
_SATURATED_LOGIT = 50.0


def _fit_logistic(
    labelled_df: DataFrame, family: str, score_names: Sequence[str]
) -> LinearModel:
    """Fit a logistic regression on `label`, weighted by `weight`, with outputs `score_names`."""
    encoding = Encoding.learn(labelled_df, NON_SENSITIVE_ANSWERS)
    train_df = encoding.add_features(labelled_df).select("label", "weight", "features")
    estimator = LogisticRegression(
        family=family, weightCol="weight", regParam=1e-4, tol=1e-4
    )
    lr_model = estimator.fit(train_df)
    intercepts = lr_model.interceptVector.toArray().clip(
        -_SATURATED_LOGIT, _SATURATED_LOGIT
    )
    weights = np.column_stack([intercepts, lr_model.coefficientMatrix.toArray()])
    return LinearModel(encoding, dict(zip(score_names, weights.tolist(), strict=True)))


def fit_risk_model(flagged_df: DataFrame) -> LinearModel:
    """Fit a logistic regression for the high-risk flag, excluding the holdout set."""
    label_cols = {"label": col("high_burnout_risk"), "weight": lit(1.0)}
    return _fit_logistic(
        flagged_df.filter(~is_held_out()).withColumns(label_cols), "binomial", ["odds"]
    )


def predict_risk(model: LinearModel, df: DataFrame) -> DataFrame:
    """Add `risk_probability`, the predicted probability of being flagged as high risk."""
    probability = 1 / (1 + exp(-col("odds")))
    return model.add_scores(df).withColumn("risk_probability", probability).drop("odds")


def fit_level_model(respondents_df: DataFrame) -> LinearModel:
    """Fit a multinomial regression for the self-reported burnout level, with one score per level.

    Class weights are balanced; otherwise the rare high level would never be predicted.
    """
    level = col("burnout_level")
    train_df = respondents_df.filter(~is_held_out() & level.isin(*BURNOUT_LEVELS))
    class_counts = dict(train_df.groupBy(level).count().collect())
    if not class_counts:
        raise DataQualityError(
            "there are no rows with a known burnout level to train on"
        )
    levels = [name for name in BURNOUT_LEVELS if name in class_counts]
    class_weights = {
        name: sum(class_counts.values()) / class_counts[name] for name in levels
    }
    label_cols = {
        "label": ordinal_position(level, levels) - 1,
        "weight": map_lookup(level, class_weights),
    }
    return _fit_logistic(train_df.withColumns(label_cols), "multinomial", levels)


def predict_level(model: LinearModel, df: DataFrame) -> DataFrame:
    """Add `predicted_level`, the highest-scoring class. It is always one of the three levels."""
    candidates = (
        expr(f"struct({name} AS score, '{name}' AS level)") for name in model.scores
    )
    top_level = array_max(array(*candidates))["level"]
    return (
        model.add_scores(df)
        .withColumn("predicted_level", top_level)
        .drop(*model.scores)
    )


def area_under_roc(
    scored_df: DataFrame, probability_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC, or None if either class is absent.

    Probabilities are grouped into `_SCORE_BINS` bins, and rows in the same bin count as ties.
    """
    bins_df = scored_df.groupBy(floor(col(probability_col) * _SCORE_BINS)).agg(
        count_if(col(label_col) == 1), count_if(col(label_col) == 0)
    )
    u_statistic = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(bins_df.collect()):
        u_statistic += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return u_statistic / (positives * negatives) if positives and negatives else None


def evaluate_risk_model(scored_df: DataFrame) -> dict[str, Any]:
    """Return ROC AUC and calibration metrics for `risk_probability` on the holdout set."""
    holdout_df = scored_df.filter(is_held_out())
    calibration_df = holdout_df.selectExpr(
        "count(*) AS held_out_rows",
        "avg(high_burnout_risk) AS flagged_share",
        "avg(risk_probability) AS mean_probability",
        "avg(pow(risk_probability - high_burnout_risk, 2)) AS brier_score",
    )
    metrics, auc = run_concurrently(
        scored_df.sparkSession,
        calibration_df.first,
        lambda: area_under_roc(holdout_df, "risk_probability", "high_burnout_risk"),
    )
    return {**metrics.asDict(), "area_under_roc": auc}


def level_confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Count holdout respondents by `known_level` and `predicted_level`."""
    holdout_df = scored_df.filter(is_held_out())
    return holdout_df.groupBy("known_level", "predicted_level").agg(
        count("*").alias("respondents")
    )
