"""Column expressions for bucketing, clamping and rounding."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

# Differences below this are floating-point noise and must not affect threshold comparisons.
FLOAT_TOLERANCE = 1e-9


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the right-closed bucket containing `value`, or null if out of range."""
    bucket_expr = when(value <= edges[0], None)
    for upper_bound, label in zip(edges[1:], labels, strict=True):
        bucket_expr = bucket_expr.when(value <= upper_bound, label)
    return bucket_expr


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double as NumPy does: scale, round half to even, then scale back."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_float_noise(value: Column) -> Column:
    """Round `value` to nine decimals so that summation order cannot affect comparisons."""
    return round_half_even(value, 9)


def percentage_point_diff(rate: Column, baseline: Column | float) -> Column:
    """Return `rate` minus `baseline` in percentage points. Both inputs are fractions."""
    return (rate - baseline) * 100
