"""Estimate programme effects on deadline pressure by matched difference-in-differences.

Pressure is seasonal, and companies under strain start more programmes, so a simple pre/post
comparison would be biased. A company's change around a programme's start is therefore compared
with the change, over the same months, in control companies of the same size and risk band that had
not yet started any programme. Matching uses aggregates per stratum and month, so there is no
pairwise join between companies.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, nullifzero, struct

from emberline.functions.months import month_number
from emberline.functions.numeric import bucketize
from emberline.operators.joins import lookup
from emberline.operators.tallies import aggregate_risk_by
from emberline.operators.trends import compute_monthly_pressure
from emberline.storage.scratch import stage, stage_if_large
from emberline.vocabulary import STARTED_STATUSES

# Right-closed bins of the high-risk rate, used to match similar companies.
RISK_BAND_EDGES = (-math.inf, 0.15, 0.35, math.inf)
RISK_BANDS = ("low", "middle", "high")

_STRATUM_KEYS = ["company_size", "risk_band"]
_STRATUM_MONTH_KEYS = [*_STRATUM_KEYS, "month"]
_Z_95 = 1.96


def estimate_programme_effects(
    flagged_df: DataFrame,
    companies_df: DataFrame,
    interventions_df: DataFrame,
    operations_df: DataFrame,
    window_months: int = 3,
    min_controls: int = 2,
) -> DataFrame:
    """Return each programme type's mean `effect` on pressure, in index points, with a 95% CI.

    A start is a company's first programme of a given type. It is `measured` if the company and at
    least `min_controls` matched controls have pressure data within `window_months` both before and
    after it. `observed_impact` is the reduction as a fraction of pre-period pressure, the same
    scale as `expected_impact`. Estimates are null for a type with no measured start. The effects
    of programmes that start close together are confounded.
    """
    changes_df = stage(
        _compute_pre_post_changes(operations_df, window_months)
        .join(_assign_strata(flagged_df, companies_df), "company_id")
        .join(_get_first_exposures(interventions_df), "company_id", "left")
    )
    controls_df = (
        changes_df.filter(f"coalesce(exposed_from > month + {window_months:d}, true)")
        .groupBy(_STRATUM_MONTH_KEYS)
        .agg(
            expr("count(*) AS controls"),
            expr("avg(change) AS control_change"),
            expr("sqrt(var_samp(change) / count(*)) AS control_error"),
        )
        .filter(col("controls") >= min_controls)
    )
    treated_df = _get_first_starts(interventions_df).join(
        changes_df, ["company_id", "month"], "left"
    )
    return _aggregate_effects(
        lookup(treated_df, stage_if_large(controls_df), _STRATUM_MONTH_KEYS)
    )


def _get_first_exposures(interventions_df: DataFrame) -> DataFrame:
    """Return each company's first month of possible exposure, including to paused programmes."""
    exposed_df = interventions_df.filter("status IS DISTINCT FROM 'Planned'")
    return exposed_df.groupBy("company_id").agg(
        F.min(month_number("start_month")).alias("exposed_from")
    )


def _get_first_starts(interventions_df: DataFrame) -> DataFrame:
    """Return the `month` and expected impact of the first start per company and programme type."""
    started_df = interventions_df.filter(
        col("status").isin(*STARTED_STATUSES)
    ).withColumn("month", month_number("start_month"))
    first_start = F.min(struct("month", "intervention_id", "expected_impact")).alias(
        "first"
    )
    return (
        started_df.dropna(subset="month")
        .groupBy("company_id", "intervention_type")
        .agg(first_start)
        .select(
            "company_id", "intervention_type", "first.month", "first.expected_impact"
        )
    )


def _assign_strata(flagged_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    risk_band = bucketize(col("high_risk_rate"), RISK_BAND_EDGES, RISK_BANDS).alias(
        "risk_band"
    )
    bands_df = aggregate_risk_by(flagged_df, "company_id").select(
        "company_id", risk_band
    )
    return companies_df.select("company_id", "company_size").join(
        bands_df, "company_id"
    )


def _compute_pre_post_changes(
    operations_df: DataFrame, window_months: int
) -> DataFrame:
    """Return the pre-period mean pressure (`before`) and pre/post `change` per company-month."""
    return (
        compute_monthly_pressure(operations_df)
        .repartition("company_id")
        .withColumn(
            "offset",
            explode(lit([i for i in range(-window_months, window_months + 1) if i])),
        )
        .groupBy("company_id", (col("month") - col("offset")).alias("month"))
        .agg(
            expr("avg(if(offset < 0, pressure, NULL)) AS before"),
            expr("avg(if(offset > 0, pressure, NULL)) AS after"),
        )
        .dropna()
        .selectExpr("company_id", "month", "before", "after - before AS change")
    )


def _aggregate_effects(starts: DataFrame) -> DataFrame:
    """Average the treated-minus-control differences for each programme type.

    Starts in the same stratum share controls, even across months. Control errors are therefore
    treated as perfectly correlated within a stratum, which gives conservative intervals.
    """
    measured_filter = "FILTER (WHERE controls IS NOT NULL)"
    strata_df = (
        starts.dropna(subset="intervention_type")
        .groupBy("intervention_type", *_STRATUM_KEYS)
        .agg(
            expr("count(*) AS starts"),
            expr("count(controls) AS measured"),
            expr("sum(change - control_change) AS effect"),
            expr("sum(pow(change - control_change, 2)) AS squares"),
            expr("pow(sum(control_error), 2) AS control_noise"),
            expr(f"sum(before) {measured_filter} AS before"),
            expr(f"sum(expected_impact) {measured_filter} AS expected"),
            expr(f"count(expected_impact) {measured_filter} AS expectations"),
        )
    )
    totals_df = strata_df.groupBy("intervention_type").agg(
        *(
            F.sum(name).alias(name)
            for name in strata_df.columns[len(_STRATUM_KEYS) + 1 :]
        )
    )
    variance_sql = "try_divide(greatest(squares - effect * effect / n, 0), n - 1)"
    estimates_df = totals_df.withColumn("n", nullifzero("measured")).selectExpr(
        "intervention_type",
        "starts",
        "measured",
        "before / n AS pressure_before",
        "effect / n AS effect",
        f"sqrt({variance_sql} / n + control_noise / pow(n, 2)) AS standard_error",
        "try_divide(-effect, before) AS observed_impact",
        "try_divide(expected, expectations) AS expected_impact",
    )
    return estimates_df.selectExpr(
        "* EXCEPT (observed_impact, expected_impact)",
        f"effect - {_Z_95} * standard_error AS ci_low",
        f"effect + {_Z_95} * standard_error AS ci_high",
        "observed_impact",
        "expected_impact",
        "observed_impact - expected_impact AS impact_gap",
    )
