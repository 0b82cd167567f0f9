"""Wait time from a high-risk submission until the company has an active intervention.

A sweep-line approach avoids joining submissions to interventions. The change log is converted to
+1/-1 deltas in each company's active count and merged with the submissions into one timeline. A
forward pass gives the count at each submission, and a backward pass the next time it is positive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, unix_micros, when

from emberline.operators.context import is_active_intervention
from emberline.operators.groups import GroupOps, apply_by_group_size
from emberline.operators.programmes import build_change_log
from emberline.operators.risk import meets_threshold
from emberline.operators.validation import (
    filter_valid_rows,
    submission_rejection_reason,
)
from emberline.schemas import CHANGE_ORDER
from emberline.storage.scratch import stage_if_large

_MICROSECONDS_PER_DAY = 24 * 3600 * 10**6


def compute_response_wait_times(
    submissions: DataFrame,
    threshold: float | None,
    interventions: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Return one row per valid submission at or above `threshold`, deduplicating redeliveries.

    `active_interventions` is the company's count at submission time, and `covered_at` is the first
    time at or after submission with an active intervention. `covered_at` and `wait_days` are null
    if there is no such time.
    """
    at_risk = filter_valid_rows(submissions, submission_rejection_reason()).filter(
        meets_threshold(threshold)
    )
    id_cols = ["submission_id", "respondent_id", "company_id"]
    submission_events = at_risk.select(
        *id_cols, col("submitted_at").alias("time")
    ).distinct()
    timeline = submission_events.unionByName(
        _compute_active_count_deltas(interventions, changes), allowMissingColumns=True
    )

    def add_coverage(events: DataFrame, group_ops: GroupOps) -> DataFrame:
        # Delta rows have a null submission ID, so they sort before submissions at the same time.
        order_cols = ["time", "submission_id"]
        with_counts = group_ops.running(
            events, "active", F.sum, coalesce("step", lit(0)), order_cols
        )
        covered_time = when(col("active") > 0, col("time"))
        return group_ops.running(
            with_counts, "covered_at", F.min, covered_time, [*map(desc, order_cols)]
        )

    wait_micros = unix_micros("covered_at") - unix_micros("time")
    with_coverage = apply_by_group_size(
        stage_if_large(timeline), ["company_id"], add_coverage
    )
    return with_coverage.filter(isnotnull("submission_id")).select(
        *id_cols,
        col("time").alias("submitted_at"),
        col("active").alias("active_interventions"),
        "covered_at",
        (wait_micros / _MICROSECONDS_PER_DAY).alias("wait_days"),
    )


def _compute_active_count_deltas(
    interventions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute the net change in active interventions per company and timestamp.

    Rows for the initial state have a null `time`.
    """
    active_company_id = when(
        ~col("is_delete") & is_active_intervention(), col("company_id")
    ).alias("holder")
    states = build_change_log(interventions, changes).select(
        "intervention_id", *CHANGE_ORDER, active_company_id
    )

    def add_previous_state(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return group_ops.shift(
            group_ops.distinct(df), {"previous": col("holder")}, -1, CHANGE_ORDER
        )

    return (
        apply_by_group_size(states, ["intervention_id"], add_previous_state)
        .selectExpr(
            "changed_at AS time",
            "stack(2, holder, 1, previous, -1) AS (company_id, step)",
        )
        .dropna(subset="company_id")
        .groupBy("company_id", "time")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
