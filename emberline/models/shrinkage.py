"""Empirical Bayes shrinkage of company risk rates towards the pooled mean.

Noisier rates are shrunk more. Between-company variance uses the Paule-Mandel (1982) estimator.
Companies with the same headcount have the same sampling variance, so the estimator needs only a
few aggregates per distinct headcount. N respondents yield fewer than sqrt(2N) distinct headcounts:
1.4 million for a trillion respondents.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, var_pop

from emberline.operators.tallies import aggregate_risk_by
from emberline.storage.scratch import stage_if_large

_BISECTION_ITERATIONS = 100


def shrink_company_risk(respondents: DataFrame) -> DataFrame:
    """Return each company's observed rate, the pooled `prior_rate` and its `shrunk_rate`."""
    company_rates = stage_if_large(
        aggregate_risk_by(respondents, "company_id").select(
            "company_id", "respondents", "high_risk_rate"
        )
    )
    rate = col("high_risk_rate")
    by_headcount = company_rates.groupBy("respondents").agg(
        count("*"), avg(rate), var_pop(rate)
    )
    stats = by_headcount.toArrow().sort_by("respondents")
    prior, between_var, within_var = _fit_prior(
        *(column.to_numpy() for column in stats.columns)
    )
    reliability = (
        between_var / (within_var / col("respondents") + between_var)
        if between_var
        else 0.0
    )
    return company_rates.withColumns(
        {
            "prior_rate": lit(prior),
            "between_variance": lit(between_var),
            "shrunk_rate": prior + (rate - prior) * reliability,
        }
    )


def _fit_prior(
    headcount: np.ndarray,
    company_count: np.ndarray,
    mean: np.ndarray,
    variance: np.ndarray,
) -> tuple[float, float, float]:
    """Estimate the prior rate, the between-company variance and the per-respondent variance."""
    overall_rate = (
        float(np.average(mean, weights=headcount * company_count)) if len(mean) else 0.0
    )
    within_var = overall_rate * (1 - overall_rate)
    if within_var == 0 or company_count.sum() < 2:
        return overall_rate, 0.0, within_var

    def compute_weights(between_var: float) -> np.ndarray:
        return company_count / (within_var / headcount + between_var)

    def compute_prior(between_var: float) -> float:
        return float(np.average(mean, weights=compute_weights(between_var)))

    def is_too_low(between_var: float) -> bool:
        q_statistic = compute_weights(between_var) @ (
            variance + (mean - compute_prior(between_var)) ** 2
        )
        return q_statistic > company_count.sum() - 1

    # Rates are in [0, 1], so their variance is bounded by the same interval.
    low, high = 0.0, (1.0 if is_too_low(0.0) else 0.0)
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (mid, high) if is_too_low(mid) else (low, mid)
    return compute_prior(high), high, within_var
