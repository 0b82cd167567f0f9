"""The high-risk flag and other columns derived from a respondent's answers.

The flag marks the top quartile of burnout scores, including ties. It is an operational signal, not
a diagnosis, and is independent of the `burnout_level` label in the source data.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, when

from emberline.functions.numeric import bucketize
from emberline.operators.quantiles import exact_quantiles

RISK_QUANTILE = 0.75

# Right-closed bin edges for years of experience, and the label of each bin.
EXPERIENCE_EDGES = (-0.01, 2, 5, 8, math.inf)
EXPERIENCE_GROUPS = (
    "0-2 junior",
    "3-5 intermedia",
    "6-8 senior",
    "9+ muy experimentada",
)


class RiskBaseline(NamedTuple):
    """A population's risk threshold and high-risk rate. Both are None for an empty population."""

    threshold: float | None
    rate: float | None


def compute_risk_baseline(
    respondents: DataFrame, quantile: float = RISK_QUANTILE
) -> RiskBaseline:
    """Compute the risk threshold and high-risk rate of a reference population."""
    threshold = risk_threshold(respondents, quantile)
    (rate,) = respondents.agg(avg(meets_threshold(threshold).cast("int"))).first()
    return RiskBaseline(threshold, rate)


def risk_threshold(
    respondents: DataFrame, quantile: float = RISK_QUANTILE
) -> float | None:
    """Return the burnout score at `quantile`, or None if there are no respondents."""
    return exact_quantiles(respondents, "burnout_score", [quantile])[0]


def meets_threshold(threshold: float | None) -> Column:
    """Return whether the burnout score is at or above `threshold`. The result is never null."""
    return coalesce(col("burnout_score") >= threshold, lit(False))


def add_risk_flag(respondents: DataFrame, threshold: float | None) -> DataFrame:
    """Add `high_burnout_risk` (1 or 0) using a precomputed threshold."""
    return respondents.withColumn(
        "high_burnout_risk", meets_threshold(threshold).cast("int")
    )


def flag_high_risk(
    respondents: DataFrame, quantile: float = RISK_QUANTILE
) -> DataFrame:
    """Add `high_burnout_risk` using a threshold computed from the input. Call before filtering."""
    return add_risk_flag(respondents, risk_threshold(respondents, quantile))


def add_burnout_segment(flagged_df: DataFrame) -> DataFrame:
    """Add `burnout_segment`, the display label for the risk flag."""
    flag = col("high_burnout_risk")
    segment = when(flag == 1, "High operational risk").when(
        flag == 0, "Lower operational risk"
    )
    return flagged_df.withColumn("burnout_segment", segment)


def add_experience_group(respondents: DataFrame) -> DataFrame:
    """Add `experience_group`, which is null when years of experience are missing or negative."""
    group = bucketize(col("experience_years"), EXPERIENCE_EDGES, EXPERIENCE_GROUPS)
    return respondents.withColumn("experience_group", group)
