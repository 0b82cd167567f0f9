"""Forecast next month's deadline pressure with one model pooled across all companies.

A forecast is the recent peer level plus the company's expected deviation from it. That deviation
is a linear combination of the company's historical mean, rolling mean and latest deviation, with
weights fitted on all earlier months of all companies. To avoid leakage, no data from the target
month or later is used.
"""

from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lead, lit, when

from emberline.functions.months import month_label
from emberline.functions.numeric import clamp
from emberline.operators.trends import add_peer_pressure, compute_monthly_pressure
from emberline.storage.scratch import stage

PRESSURE_RANGE = (20.0, 96.0)

_FEATURE_COLUMNS = ["usual", "recent", "latest", "unproven"]
_RECENT_MONTHS = 3

# Without training data, fall back to the company's historical mean deviation.
_DEFAULT_WEIGHTS = np.array([1.0, 0.0, 0.0, 0.0])


def forecast_pressure(operations_df: DataFrame) -> DataFrame:
    """Return a `backtest` of the latest month and a `forecast` of the next for each company.

    A company is included only if it has history before the target month.
    """
    features_df = stage(_build_features(compute_monthly_pressure(operations_df)))
    stats_by_month = {
        row.month: row for row in _aggregate_normal_equations(features_df).collect()
    }
    latest_month = max(stats_by_month, default=0)
    backtest_df = _build_predictions(
        features_df, stats_by_month, latest_month, "backtest"
    )
    return backtest_df.union(
        _build_predictions(features_df, stats_by_month, latest_month + 1, "forecast")
    )


def compute_backtest_errors(predictions_df: DataFrame) -> dict[str, Any]:
    """Return the backtest's mean absolute error for the model and a naive last-value baseline."""
    errors_df = predictions_df.filter(
        "kind = 'backtest' AND actual IS NOT NULL"
    ).selectExpr(
        "count(*) AS companies",
        "avg(abs(predicted - actual)) AS model_error",
        "avg(abs(previous_value - actual)) AS previous_value_error",
    )
    return errors_df.first().asDict()


def _build_features(monthly_df: DataFrame) -> DataFrame:
    """Add point-in-time features and the next observation for each company and month."""
    company_window = Window.partitionBy("company_id").orderBy("month")
    expanding_window = company_window.rowsBetween(Window.unboundedPreceding, 0)
    deviation = col("pressure") - col("peer_pressure")
    return add_peer_pressure(monthly_df).withColumns(
        {
            "usual": avg(deviation).over(expanding_window),
            "recent": avg(deviation).over(
                company_window.rowsBetween(1 - _RECENT_MONTHS, 0)
            ),
            "latest": deviation,
            # Decays as history grows, so the model can shrink a mean based on few months.
            "unproven": avg(deviation).over(expanding_window)
            / count("*").over(expanding_window),
            "next_month": lead("month").over(company_window),
            "next_pressure": lead("pressure").over(company_window),
            "next_distance": lead(deviation).over(company_window),
        }
    )


def _aggregate_normal_equations(features_df: DataFrame) -> DataFrame:
    """Return each month's peer level and the normal equations of the rows that predict it.

    The result has one small row per calendar month, regardless of the number of companies.
    """
    cross_products = (
        f"sum({a} * {b})"
        for a in _FEATURE_COLUMNS
        for b in [*_FEATURE_COLUMNS, "next_distance"]
    )
    equations_df = features_df.groupBy(col("next_month").alias("month")).agg(
        expr(f"array({', '.join(cross_products)}) AS products")
    )
    levels_df = features_df.groupBy("month").agg(F.max("peer_pressure").alias("level"))
    return levels_df.join(equations_df, "month", "left")


def _fit_forecast_expr(history: list[Row]) -> Column:
    """Return a forecast expression fitted on `history`, regularised towards `_DEFAULT_WEIGHTS`."""
    sums = np.zeros((len(_FEATURE_COLUMNS), len(_FEATURE_COLUMNS) + 1))
    for row in history:
        if row.products:
            sums += np.reshape(row.products, sums.shape)
    weights = np.linalg.solve(
        sums[:, :-1] + np.eye(len(_FEATURE_COLUMNS)), sums[:, -1] + _DEFAULT_WEIGHTS
    )
    peer_level = (
        float(np.mean([row.level for row in history[-_RECENT_MONTHS:]]))
        if history
        else 0.0
    )
    return peer_level + sum(
        col(name) * w
        for name, w in zip(_FEATURE_COLUMNS, weights.tolist(), strict=True)
    )


def _build_predictions(
    features_df: DataFrame, stats_by_month: dict[int, Row], target_month: int, kind: str
) -> DataFrame:
    forecast = _fit_forecast_expr(
        [
            stats_by_month[month]
            for month in sorted(stats_by_month)
            if month < target_month
        ]
    )
    last_observed_df = features_df.filter(
        f"month < {target_month} AND coalesce(next_month >= {target_month}, true)"
    )
    return last_observed_df.select(
        "company_id",
        month_label(lit(target_month)).alias("period_month"),
        lit(kind).alias("kind"),
        when(col("next_month") == target_month, col("next_pressure")).alias("actual"),
        col("pressure").alias("previous_value"),
        clamp(forecast, *PRESSURE_RANGE).alias("predicted"),
    )
