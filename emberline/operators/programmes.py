"""Wellbeing programme analytics: targeting gaps, spend, before/after metrics and change history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from emberline.functions.months import (
    PLANNING_YEAR,
    Calendar,
    month_label,
    month_number,
    utc_date,
)
from emberline.operators.context import summarize_interventions, is_active_intervention
from emberline.operators.groups import GroupOps, get_latest_per_key, apply_by_group_size
from emberline.operators.joins import lookup
from emberline.schemas import CHANGE_ORDER
from emberline.storage.scratch import stage_if_large
from emberline.vocabulary import ALL_MODES, ALL_ROLES, FUNDED_STATUSES, STARTED_STATUSES

# Metrics compared before and after an intervention's start, mapped to their monthly source columns.
_COMPARISON_METRICS = {
    "pressure": "deadline_pressure_index",
    "engagement": "pulse_engagement_score",
}


def compute_targeting_gap(
    flagged_df: DataFrame, interventions_df: DataFrame
) -> DataFrame:
    """Count high-risk respondents per company whose role and mode no active intervention targets.

    A respondent can match only four (role, work mode) targets, so these are exploded and
    equi-joined. This avoids comparing each respondent with every intervention of their company.
    """
    join_keys = ["company_id", "target_role", "target_work_mode"]
    active_targets_df = (
        interventions_df.filter(is_active_intervention())
        .groupBy(join_keys)
        .agg(lit(True).alias("offered"))
    )
    segment_cols = ["company_id", "job_role", "work_mode"]
    segments_df = (
        flagged_df.filter("high_burnout_risk = 1")
        .groupBy(segment_cols)
        .count()
        .withColumn("target_role", explode(array("job_role", lit(ALL_ROLES))))
        .withColumn("target_work_mode", explode(array("work_mode", lit(ALL_MODES))))
        .join(active_targets_df, join_keys, "left")
        .groupBy(*segment_cols, "count")
        .agg(expr("count(offered) > 0 AS is_reached"))
    )
    return (
        segments_df.groupBy("company_id")
        .agg(
            expr("sum(count) AS flagged"),
            expr("sum(if(is_reached, count, 0)) AS reached"),
        )
        .join(summarize_interventions(interventions_df), "company_id", "left")
        .selectExpr(
            "company_id",
            "flagged",
            "reached",
            "flagged - reached AS unreached",
            "(flagged - reached) / flagged AS unreached_share",
            "coalesce(active_interventions, 0) AS active_interventions",
        )
    )


def compute_monthly_spend(
    interventions_df: DataFrame,
    companies_df: DataFrame,
    calendar: Calendar = PLANNING_YEAR,
) -> DataFrame:
    """Aggregate running interventions and cost by month and country. A null end is open-ended."""
    start = month_number("start_month")
    month = col("month")
    end = when(isnull("end_month"), calendar.last).otherwise(month_number("end_month"))
    first_month = greatest("start", lit(calendar.first))
    last_month = least("end", lit(calendar.last))
    company_spend_df = (
        interventions_df.filter(col("status").isin(*FUNDED_STATUSES))
        .select("company_id", "monthly_cost", start.alias("start"), end.alias("end"))
        .filter((col("start") <= col("end")) & (first_month <= last_month))
        .withColumn("month", explode(sequence(first_month, last_month)))
        .groupBy("company_id", "month")
        .agg(
            expr("count(*) AS running"),
            expr("count_if(month = start) AS started"),
            expr("sum(monthly_cost) AS monthly_cost"),
        )
    )
    return (
        company_spend_df.join(
            companies_df.select("company_id", "country"), "company_id", "left"
        )
        .groupBy("month", "country")
        .agg(
            expr("sum(running) AS running"),
            expr("sum(started) AS started"),
            expr("count(*) AS company_count"),
            expr("coalesce(sum(monthly_cost), 0) AS monthly_cost"),
        )
        .select(month_label(month).alias("period_month"), "*")
        .drop("month")
    )


def compare_before_after(
    interventions_df: DataFrame, operations_df: DataFrame, window_months: int = 3
) -> DataFrame:
    """Average pressure and engagement over `window_months` before and after each intervention starts.

    Operations are pre-aggregated by company and month and then joined on that key, which avoids a
    many-to-many join between a company's interventions and its monthly rows.
    """
    monthly_df = operations_df.groupBy(
        "company_id", month_number("period_month").alias("month")
    ).agg(
        expr("count(*) AS rows"),
        *(
            expr(f"sum({column}) AS {name}_sum")
            for name, column in _COMPARISON_METRICS.items()
        ),
        *(
            expr(f"count({column}) AS {name}_count")
            for name, column in _COMPARISON_METRICS.items()
        ),
    )
    key_cols = ["intervention_id", "company_id", "start_month"]
    start = month_number("start_month")
    comparison_months_df = (
        interventions_df.filter(
            col("status").isin(*STARTED_STATUSES) & start.isNotNull()
        )
        .select(*key_cols, start.alias("start"))
        .withColumn(
            "offset",
            explode(
                lit(
                    [
                        offset
                        for offset in range(-window_months, window_months + 1)
                        if offset
                    ]
                )
            ),
        )
        .withColumn("month", col("start") + col("offset"))
    )
    period_filters = {
        "before": "FILTER (WHERE offset < 0)",
        "after": "FILTER (WHERE offset > 0)",
    }
    count_exprs = (
        f"coalesce(sum(rows) {clause}, 0) AS rows_{period}"
        for period, clause in period_filters.items()
    )
    mean_exprs = (
        f"try_divide(sum({name}_sum) {clause}, sum({name}_count) {clause}) AS {name}_{period}"
        for name in _COMPARISON_METRICS
        for period, clause in period_filters.items()
    )
    joined_df = lookup(
        comparison_months_df, stage_if_large(monthly_df), ["company_id", "month"]
    )
    return joined_df.groupBy(key_cols).agg(*map(expr, [*count_exprs, *mean_exprs]))


def build_change_log(interventions_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Union the base snapshot with later changes. Snapshot rows have no timestamp and sort first."""
    snapshot_df = interventions_df.withColumn("is_delete", lit(False))
    return snapshot_df.unionByName(changes_df, allowMissingColumns=True)


def interventions_as_of(
    interventions_df: DataFrame, changes_df: DataFrame, as_of_date: date
) -> DataFrame:
    """Return a point-in-time snapshot of the interventions at the end of `as_of_date` (UTC)."""
    change_log_df = build_change_log(
        interventions_df, changes_df.filter(utc_date("changed_at") <= as_of_date)
    )
    latest_df = get_latest_per_key(change_log_df, ["intervention_id"], CHANGE_ORDER)
    return latest_df.filter("NOT is_delete").select(interventions_df.columns)


def build_status_history(
    interventions_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of each intervention's status, including deleted periods.

    The snapshot row is the first version and has a null `valid_from`. A change that leaves the
    status unchanged does not create a new version.
    """
    is_deleted = col("is_delete")
    order_by = CHANGE_ORDER
    state = struct(
        when(~is_deleted, col("status")).alias("status"), is_deleted.alias("is_deleted")
    )

    def build_versions(states_df: DataFrame, ops: GroupOps) -> DataFrame:
        lagged_df = ops.shift(
            ops.distinct(states_df), {"previous": col("state")}, -1, order_by
        )
        transitions_df = lagged_df.filter("previous IS DISTINCT FROM state").drop(
            "previous"
        )
        intervals_df = ops.shift(
            transitions_df, {"valid_to": col("changed_at")}, 1, order_by
        )
        return ops.number(intervals_df, "version_no", order_by)

    change_log_df = build_change_log(interventions_df, changes_df)
    states_df = change_log_df.select("intervention_id", *order_by, state.alias("state"))
    return apply_by_group_size(
        states_df, ["intervention_id"], build_versions
    ).selectExpr(
        "intervention_id",
        "int(version_no) AS version_no",
        "state.*",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
