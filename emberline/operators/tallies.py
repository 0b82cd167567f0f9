"""Risk rates and mean answers per group, from respondent-level or pre-aggregated data.

Pre-aggregated data holds only counts and sums, so it can be re-aggregated at a coarser grain. Every
function here accepts either form, which lets many outputs share one scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from emberline.vocabulary import RISK_FACTORS

# Maps each working-condition average to its source column.
CONDITION_MEANS = {
    "work_hours_avg": "work_hours_per_week",
    "overtime_avg": "overtime_hours",
    "manager_support_avg": "manager_support",
    "work_life_balance_avg": "work_life_balance",
    "sleep_hours_avg": "sleep_hours",
}

_ANSWER_COLUMNS = ("burnout_score", *RISK_FACTORS)

# Columns present in every pre-aggregated DataFrame.
_PREAGGREGATED_COLUMNS = {
    "respondents",
    "flagged",
    "burnout_score_sum",
    "burnout_score_count",
}


def _is_preaggregated(df: DataFrame) -> bool:
    return _PREAGGREGATED_COLUMNS <= set(df.columns)


def _sum_expressions(df: DataFrame) -> dict[str, str]:
    """Map each count and sum column to its SQL aggregate, for the answers present in `df`."""
    measures = [
        (answer, function)
        for answer in _ANSWER_COLUMNS
        for function in ("sum", "count")
    ]
    if _is_preaggregated(df):
        names = ["respondents", "flagged", *map("_".join, measures)]
        return {name: f"sum({name})" for name in names if name in df.columns}
    return {"respondents": "count(*)", "flagged": "sum(high_burnout_risk)"} | {
        f"{answer}_{function}": f"{function}({answer})"
        for answer, function in measures
        if answer in df.columns
    }


def headcount(df: DataFrame) -> Column:
    """Return the number of respondents that each row represents."""
    return col("respondents") if _is_preaggregated(df) else lit(1)


def preaggregate(df: DataFrame, *keys: Column | str, **extra_aggs: Column) -> DataFrame:
    """Compute counts and sums per group, plus any `extra_aggs`."""
    sum_exprs = (expr(f"{sql} AS {name}") for name, sql in _sum_expressions(df).items())
    return df.groupBy(*keys).agg(
        *sum_exprs, *(agg.alias(name) for name, agg in extra_aggs.items())
    )


def mean_answer(df: DataFrame, answer: str, condition: str | None = None) -> Column:
    """Return an aggregate for the mean of `answer`, optionally filtered by a SQL `condition`."""
    sum_exprs = _sum_expressions(df)
    filter_clause = f"FILTER (WHERE {condition})" if condition else ""
    return expr(
        f"try_divide({sum_exprs[answer + '_sum']} {filter_clause}, {sum_exprs[answer + '_count']} {filter_clause})"
    )


def aggregate_risk_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute headcount, risk and mean working conditions per group.

    Callers select the measures they need, and column pruning skips the unused answers.
    """
    sum_exprs = _sum_expressions(df)
    means = {"burnout_avg": "burnout_score", **CONDITION_MEANS}
    means = {
        name: answer for name, answer in means.items() if f"{answer}_sum" in sum_exprs
    }
    return df.groupBy(*keys).agg(
        expr(f"{sum_exprs['respondents']} AS respondents"),
        expr(f"{sum_exprs['flagged']} AS flagged"),
        _risk_rate(df).alias("high_risk_rate"),
        *(mean_answer(df, answer).alias(name) for name, answer in means.items()),
    )


def baseline_rate(df: DataFrame) -> Column:
    """Return the overall high-risk rate as a scalar subquery, for comparison with group rates."""
    return df.agg(_risk_rate(df)).scalar()


def _risk_rate(df: DataFrame) -> Column:
    sum_exprs = _sum_expressions(df)
    return expr(f"try_divide({sum_exprs['flagged']}, {sum_exprs['respondents']})")
