"""Report datasets on respondent segments.

Each function takes a view of risk-flagged respondents. All except `stress_sample` also accept a
pre-aggregated view in its place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from emberline.functions.draws import uniform
from emberline.functions.numeric import percentage_point_diff
from emberline.functions.text import ordinal_position
from emberline.operators.groups import add_row_number
from emberline.operators.risk import EXPERIENCE_GROUPS, add_experience_group
from emberline.operators.tallies import headcount, mean_answer, aggregate_risk_by
from emberline.sizing import is_small
from emberline.storage.scratch import stage, stage_if_large
from emberline.vocabulary import RESPONDENT_SEED, RISK_FACTOR_LABELS, WORK_MODES

SAMPLE_COLUMNS = [
    "respondent_id",
    "stress_level",
    "burnout_score",
    "work_life_balance",
    "work_mode",
    "job_role",
    "company_size",
]


def _compare_to_view_baseline(
    view_df: DataFrame, key_cols: list[str], *metric_cols: str
) -> DataFrame:
    """Return each group's risk rate, `metric_cols` and difference from the view's overall rate.

    Respondents with a null key are excluded from the output but count towards the overall rate.
    """
    output_cols = [*key_cols, "respondents", "high_risk_rate", *metric_cols]
    groups_df = stage_if_large(
        aggregate_risk_by(view_df, *key_cols).select(*output_cols, "flagged")
    )
    baseline = groups_df.agg(F.sum("flagged") / F.sum("respondents")).scalar()
    delta = percentage_point_diff(col("high_risk_rate"), baseline)
    return groups_df.dropna(subset=key_cols).select(
        *output_cols, delta.alias("risk_delta_pp")
    )


def role_risk(view_df: DataFrame) -> DataFrame:
    """Compare each role's risk rate with the view's baseline, ranked from lowest to highest."""
    roles_df = _compare_to_view_baseline(view_df, ["job_role"])
    ranked_df = add_row_number(
        roles_df, "display_order", ["high_risk_rate", "job_role"]
    )
    return ranked_df.withColumn("display_order", col("display_order").cast("int"))


def experience_risk(view_df: DataFrame) -> DataFrame:
    """Return risk rate and mean burnout score per experience band, in band order with nulls last."""
    banded_df = (
        view_df
        if "experience_group" in view_df.columns
        else add_experience_group(view_df)
    )
    band_position = ordinal_position(col("experience_group"), EXPERIENCE_GROUPS)
    band_order = coalesce(band_position, lit(len(EXPERIENCE_GROUPS) + 1)).alias(
        "band_order"
    )
    return (
        aggregate_risk_by(banded_df, "experience_group")
        .select(
            band_order,
            "experience_group",
            "respondents",
            "high_risk_rate",
            "burnout_avg",
        )
        .orderBy("band_order")
    )


def role_mode_risk(view_df: DataFrame) -> DataFrame:
    """Return risk and workload metrics for each observed combination of role and work mode."""
    return _compare_to_view_baseline(
        view_df, ["job_role", "work_mode"], "work_hours_avg", "overtime_avg"
    )


def role_mode_matrix(view_df: DataFrame) -> DataFrame:
    """Pivot the risk deltas from `role_mode_risk` into one column per work mode."""
    pivot_cols = (
        F.max(when(col("work_mode") == mode, col("risk_delta_pp"))).alias(mode.lower())
        for mode in sorted(WORK_MODES)
    )
    return role_mode_risk(view_df).groupBy("job_role").agg(*pivot_cols)


def factor_contrast(view_df: DataFrame) -> DataFrame:
    """Compare each risk factor's mean for high-risk and other respondents, by ascending delta."""
    contrasts = [
        struct(
            lit(label).alias("driver"),
            lit(description).alias("story"),
            mean_answer(view_df, factor_col, "high_burnout_risk = 1").alias(
                "flagged_avg"
            ),
            mean_answer(view_df, factor_col, "high_burnout_risk = 0").alias(
                "other_avg"
            ),
        )
        for factor_col, (label, description) in RISK_FACTOR_LABELS.items()
    ]
    return (
        view_df.agg(count("*").alias("people"), array(*contrasts).alias("contrasts"))
        .filter("people > 0")
        .select(inline("contrasts"))
        .withColumn("delta", col("flagged_avg") - col("other_avg"))
        .orderBy(asc_nulls_last("delta"), "driver")
    )


def stress_sample(
    view_df: DataFrame,
    companies_df: DataFrame,
    sample_size: int = 6000,
    seed: int = RESPONDENT_SEED,
    tallied: DataFrame | None = None,
) -> DataFrame:
    """Return a uniform sample of exactly `sample_size` respondents, or all if there are fewer.

    Pass the pre-aggregated view as `tallied` to avoid an extra scan to count the rows.
    """
    respondents_df = view_df.select(*SAMPLE_COLUMNS, "company_id").withColumn(
        "draw", uniform(seed, "stress sample", "respondent_id")
    )
    candidates_df = _prefilter_sample_candidates(
        respondents_df, sample_size, respondents_df if tallied is None else tallied
    )
    sample_df = candidates_df.orderBy("draw", "respondent_id").limit(sample_size)
    aliases_df = companies_df.select("company_id", "company_alias")
    return sample_df.join(aliases_df, "company_id", "left").select(
        *SAMPLE_COLUMNS, "company_alias"
    )


def _prefilter_sample_candidates(
    respondents_df: DataFrame, sample_size: int, count_source_df: DataFrame
) -> DataFrame:
    """Return a subset guaranteed to contain the `sample_size` rows with the lowest `draw`.

    Without this filter, each of possibly a million tasks would send `sample_size` rows to the
    single task that merges them.
    """
    if is_small(respondents_df):
        return respondents_df
    total_count = count_source_df.agg(F.sum(headcount(count_source_df))).first()[0] or 0
    candidates_df = stage(
        respondents_df.filter(col("draw") * total_count < 2 * sample_size + 100)
    )
    return (
        candidates_df
        if candidates_df.count() >= min(sample_size, total_count)
        else respondents_df
    )
