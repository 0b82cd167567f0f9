"""Deterministic random sampling based only on a seed and a row key.

Spark's `rand` depends on partitioning, so a retried task could produce different values. Hashing
the key gives the same value regardless of run, row order or cluster.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, shiftrightunsigned, when, xxhash64


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) for each key. Different salts give independent draws."""
    key_hash = xxhash64(lit(f"{seed}:{salt}"), *key_cols)
    return shiftrightunsigned(key_hash, 11) / float(2**53)


def uniform_choice(draw: Column, choices: Sequence[Any]) -> Column:
    """Map a uniform draw to one of `choices` with equal probability."""
    return get(lit([*choices]), (draw * len(choices)).cast("int"))


def weighted_choice(draw: Column, weights: Mapping[Any, Column | float]) -> Column:
    """Map a uniform draw to a key of `weights`. Weights may vary by row and need not sum to 1."""
    *choices, last_choice = weights
    *cumulative_weights, total_weight = accumulate(weights.values())
    scaled_draw = draw * total_weight
    choice_expr = when(lit(False), None)
    for choice, upper_bound in zip(choices, cumulative_weights, strict=True):
        choice_expr = choice_expr.when(scaled_draw < upper_bound, choice)
    return choice_expr.otherwise(last_choice)
