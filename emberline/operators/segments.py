"""Group-level risk rates: staff mix adjustment, threshold sensitivity and small-cell suppression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from emberline.operators.groups import add_group_aggregates
from emberline.operators.joins import lookup
from emberline.operators.quantiles import exact_quantiles
from emberline.operators.risk import meets_threshold
from emberline.operators.tallies import aggregate_risk_by
from emberline.storage.scratch import stage_if_large
from emberline.vocabulary import BURNOUT_LEVELS


def compute_mix_adjusted_risk(
    flagged_df: DataFrame, segment_cols: Sequence[str] = ("job_role", "work_mode")
) -> DataFrame:
    """Compare each company's observed flagged count with the count expected from its segment mix.

    This is indirect standardisation: a `risk_ratio` above 1 means more flagged respondents than the
    overall rates for the same roles and work modes would predict.
    """
    segment_counts = stage_if_large(
        aggregate_risk_by(flagged_df, *segment_cols).select(
            *segment_cols, "respondents", "flagged"
        )
    )
    segment_rates = segment_counts.select(
        *segment_cols, expr("flagged / respondents AS expectation")
    )
    overall_rate = segment_counts.agg(F.sum("flagged") / F.sum("respondents")).scalar()
    return (
        lookup(flagged_df, segment_rates, segment_cols)
        .groupBy("company_id")
        .agg(
            expr("count(*) AS respondents"),
            expr("sum(high_burnout_risk) AS flagged"),
            expr("sum(expectation) AS expected_flagged"),
        )
        .withColumn("risk_ratio", try_divide("flagged", "expected_flagged"))
        .withColumn("adjusted_rate", col("risk_ratio") * overall_rate)
    )


def flag_level_crosstab(
    respondents: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95)
) -> DataFrame:
    """Count the respondents per reported burnout level who would be flagged at each percentile."""
    thresholds = exact_quantiles(
        respondents, "burnout_score", [pct / 100 for pct in percentiles]
    )
    level = col("burnout_level")
    threshold_counts = (
        struct(
            lit(pct).alias("pct"),
            lit(threshold).cast("double").alias("threshold"),
            count_if(meets_threshold(threshold)).alias("flagged"),
        )
        for pct, threshold in zip(percentiles, thresholds, strict=True)
    )
    level_group = when(level.isin(*BURNOUT_LEVELS), level).otherwise("Other")
    return (
        respondents.groupBy(level_group.alias("level_group"))
        .agg(count("*").alias("respondents"), array(*threshold_counts).alias("cuts"))
        .select("*", inline("cuts"))
        .select("pct", "level_group", "threshold", "respondents", "flagged")
        .withColumn("high_risk_rate", col("flagged") / col("respondents"))
    )


def suppress_small_groups(flagged_df: DataFrame, min_group_size: int = 5) -> DataFrame:
    """Compute risk by company and role, suppressing groups smaller than `min_group_size`.

    If a company has only one small group, its values could be derived from the company total, so
    the next smallest group is also suppressed (complementary suppression).
    """
    groups = aggregate_risk_by(flagged_df, "company_id", "job_role").select(
        "company_id", "job_role", "respondents", "flagged"
    )
    is_small = col("respondents") < min_group_size
    sort_key = struct("respondents", "job_role")
    company_aggs = {
        "small_groups": count_if(is_small),
        "cover": F.min(when(~is_small, sort_key)),
    }
    is_complementary = (col("small_groups") == 1) & sort_key.eqNullSafe(col("cover"))
    return (
        add_group_aggregates(stage_if_large(groups), ["company_id"], company_aggs)
        .withColumn("suppressed", is_small | is_complementary)
        .selectExpr(
            "company_id",
            "job_role",
            "respondents",
            "suppressed",
            "if(suppressed, NULL, flagged) AS flagged",
            "if(suppressed, NULL, flagged / respondents) AS high_risk_rate",
        )
    )
