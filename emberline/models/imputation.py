"""Regression imputation of the answers used in planning, based on a respondent's other answers."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from emberline import schemas
from emberline.errors import DataQualityError
from emberline.functions.numeric import clamp
from emberline.models.gram import compute_gram_matrices
from emberline.models.linear import Encoding, LinearModel, is_held_out
from emberline.session import run_concurrently

PLANNING_ANSWERS = ("overtime_hours", "manager_support", "sleep_hours")

# L2 penalty, weighted like this many rows. It keeps the system solvable with constant or collinear
# features and prevents overfitting to rare categorical values.
_RIDGE_PENALTY = 10


def add_estimates(
    respondents_df: DataFrame, targets: Sequence[str] = PLANNING_ANSWERS
) -> DataFrame:
    """Add `<target>_estimate` to every row, using one linear regression per target.

    An estimate never uses the target's own value and is clamped to the range seen in training.
    """
    train_df = respondents_df.filter(~is_held_out())
    ranges_df = train_df.agg(
        *(array(F.min(name), F.max(name)).alias(name) for name in targets)
    )
    encoding, ranges = run_concurrently(
        respondents_df.sparkSession,
        lambda: Encoding.learn(train_df, schemas.ANSWERS.names),
        ranges_df.first,
    )
    if all_null_targets := [name for name in targets if None in ranges[name]]:
        raise DataQualityError(
            f"no training row has a value for {', '.join(all_null_targets)}"
        )
    estimate_bounds = {f"{name}_estimate": ranges[name] for name in targets}
    scored_df = _fit_imputation_model(train_df, encoding, targets).add_scores(
        respondents_df
    )
    return scored_df.withColumns(
        {name: clamp(col(name), *bounds) for name, bounds in estimate_bounds.items()}
    )


def _fit_imputation_model(
    train_df: DataFrame, encoding: Encoding, targets: Sequence[str]
) -> LinearModel:
    """Regress each target on the other answers, using its non-null rows, all in a single pass."""
    feature_names = ["intercept", *encoding.numbers, *["texts"] * encoding.text_slots]
    dense_features = array_prepend(encoding.numeric_features(), 1.0)
    not_null_masks = [isnotnull(name) for name in targets]
    grams = compute_gram_matrices(
        train_df, dense_features, encoding.slots(), len(feature_names), not_null_masks
    )
    coefficients = {}
    for target, gram in zip(targets, grams, strict=True):
        target_idx = feature_names.index(target)
        predictors = np.delete(np.arange(len(feature_names)), target_idx)
        ridge = _RIDGE_PENALTY * np.diag(predictors > 0)
        weights = np.zeros(len(feature_names))
        weights[predictors] = np.linalg.solve(
            gram[np.ix_(predictors, predictors)] + ridge, gram[predictors, target_idx]
        )
        weights[0] += encoding.numbers[target][0]
        coefficients[f"{target}_estimate"] = weights.tolist()
    return LinearModel(encoding, coefficients)


def unpivot_estimates(
    estimates_df: DataFrame, targets: Sequence[str] = PLANNING_ANSWERS
) -> DataFrame:
    """Return one row per missing target value, plus one per holdout value for evaluation."""
    target_structs = (
        struct(
            lit(target).alias("column_name"),
            col(target).alias("given_value"),
            col(f"{target}_estimate").alias("estimate"),
        )
        for target in targets
    )
    has_null_target = expr(" OR ".join(f"{target} IS NULL" for target in targets))
    return (
        estimates_df.filter(is_held_out() | has_null_target)
        .select("respondent_id", inline(array(*target_structs)))
        .withColumn("held_out", is_held_out())
        .filter("held_out OR given_value IS NULL")
        .select("respondent_id", "column_name", "held_out", "given_value", "estimate")
    )


def impute_missing_answers(
    estimates_df: DataFrame, targets: Sequence[str] = PLANNING_ANSWERS
) -> DataFrame:
    """Fill null targets with their estimates and flag them in `<target>_is_estimated`."""
    flag_cols = {f"{target}_is_estimated": isnull(target) for target in targets}
    imputed_cols = {
        target: coalesce(target, f"{target}_estimate") for target in targets
    }
    return estimates_df.withColumns(flag_cols | imputed_cols).drop(
        *(f"{name}_estimate" for name in targets)
    )
