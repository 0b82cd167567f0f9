"""Assign anonymous survey responses to pseudonymous companies by weighted random sampling.

A row's candidate pool is the companies that match its company size and support its role, ordered
by id. Weights decrease linearly across the pool, so the cumulative weight of the first k candidates
is quadratic in k. Inverse transform sampling then maps a uniform value to a candidate number, which
reduces assignment to an equi-join and avoids comparing each row with all of its candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, least, lit, sqrt

from emberline.functions.draws import uniform
from emberline.functions.text import map_lookup
from emberline.operators.groups import add_row_number
from emberline.operators.joins import lookup
from emberline.operators.validation import explode_company_roles
from emberline.operators.wide_rows import wide_lookup
from emberline.session import run_concurrently
from emberline.storage.scratch import stage, stage_if_large
from emberline.vocabulary import RESPONDENT_SEED

POOL_KEYS = ["company_size", "job_role"]

# Weights of the first and last candidate by company size. Other sizes use uniform weights.
WEIGHT_RANGES = {"Startup": [1.4, 0.7], "MNC": [1.1, 0.9]}


def _pools(companies: DataFrame) -> DataFrame:
    """Return the candidate count, first weight and weight step per company size and role."""
    weight_range = coalesce(
        map_lookup(col("company_size"), WEIGHT_RANGES), lit([1.0, 1.0])
    )
    num_steps = greatest(F.count("*") - 1, lit(1))
    return (
        explode_company_roles(companies)
        .groupBy(POOL_KEYS)
        .agg(
            F.count("*").alias("candidate_count"),
            weight_range[0].alias("_first_weight"),
            ((weight_range[1] - weight_range[0]) / num_steps).alias("_weight_step"),
        )
    )


def _candidates(companies: DataFrame) -> DataFrame:
    return add_row_number(
        explode_company_roles(companies), "candidate_no", ["company_id"], POOL_KEYS
    )


def _candidate_weight(candidate_no: Column) -> Column:
    return col("_first_weight") + col("_weight_step") * (candidate_no - 1)


def _cumulative_weight(candidate_no: Column) -> Column:
    return candidate_no * (col("_first_weight") + _candidate_weight(candidate_no)) / 2


def _candidate_for_draw(draw: Column) -> Column:
    """Map a uniform draw to a candidate number by inverting the cumulative weight function."""
    count = col("candidate_count")
    step = col("_weight_step")
    target = draw * _cumulative_weight(count)
    linear_coef = col("_first_weight") - step / 2
    # This form of the quadratic formula also holds for equal weights, where the step is 0.
    root = (
        2 * target / (linear_coef + sqrt(linear_coef * linear_coef + 2 * step * target))
    )
    return least(floor(root) + 1, count)


def compute_candidate_weights(responses: DataFrame, companies: DataFrame) -> DataFrame:
    """Return candidate weights and probabilities for each company size and role in `responses`."""
    required_pools = _pools(companies).join(
        responses.select(POOL_KEYS).distinct(), POOL_KEYS, "left_semi"
    )
    candidate_no = col("candidate_no")
    total_weight = _cumulative_weight(col("candidate_count"))
    return lookup(
        _candidates(companies), stage_if_large(required_pools), POOL_KEYS, "inner"
    ).select(
        *POOL_KEYS,
        "company_id",
        "candidate_no",
        _candidate_weight(candidate_no).alias("weight"),
        (_candidate_weight(candidate_no) / total_weight).alias("probability"),
        (_cumulative_weight(candidate_no) / total_weight).alias(
            "cumulative_probability"
        ),
    )


class CompanyAssigner:
    """Assigns survey responses to companies using candidate pools staged from the catalogue."""

    def __init__(self, companies: DataFrame):
        self._pools, self._candidates = run_concurrently(
            companies.sparkSession,
            lambda: stage(_pools(companies)),
            lambda: stage(_candidates(companies)),
        )

    def count_candidates(self, responses: DataFrame) -> DataFrame:
        """Add `candidate_count`, the number of companies that the row could be assigned to."""
        counts = self._pools.select(*POOL_KEYS, "candidate_count")
        return wide_lookup(responses, counts, POOL_KEYS).fillna(0, "candidate_count")

    def assign(
        self, responses: DataFrame, row_key: Sequence[str], seed: int = RESPONDENT_SEED
    ) -> DataFrame:
        """Add `candidate_count` and a sampled `company_id`, which is null if there are no candidates.

        The random draw is deterministic: it depends only on `seed` and the unique `row_key`.
        """
        with_candidate = wide_lookup(responses, self._pools, POOL_KEYS).withColumn(
            "candidate_no", _candidate_for_draw(uniform(seed, "company", *row_key))
        )
        assigned = wide_lookup(
            with_candidate, self._candidates, [*POOL_KEYS, "candidate_no"]
        )
        return assigned.drop("candidate_no", "_first_weight", "_weight_step").fillna(
            0, "candidate_count"
        )

    def uncovered(self, responses: DataFrame) -> DataFrame:
        """Return the size and role pairs with no candidates, with row counts in `survey_rows`."""
        response_counts = responses.groupBy(POOL_KEYS).agg(
            F.count("*").alias("survey_rows")
        )
        return response_counts.join(self._pools, POOL_KEYS, "left_anti")
