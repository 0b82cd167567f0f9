"""Exact quantiles with bounded memory.

Spark's `percentile` collects every distinct value in one task, so values are first aggregated into
a histogram. Only small histograms go to `percentile`; large ones are range-partitioned and
searched one partition at a time.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile

from emberline.operators.groups import add_range_partition_id
from emberline.sizing import get_group_row_limit
from emberline.storage.scratch import stage


def histogram(df: DataFrame, column: str) -> DataFrame:
    """Return the `count` of each non-null `value` in a column."""
    return df.select(col(column).alias("value")).dropna().groupBy("value").count()


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute linearly interpolated quantiles of a column; each is None if it has no values."""
    return histogram_quantiles(histogram(df, column), probabilities)


def histogram_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute linearly interpolated quantiles from the output of `histogram`."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("probabilities must lie between 0 and 1")
    row_limit = get_group_row_limit(histogram_df.sparkSession)
    probs = [*map(float, probabilities)]
    distinct_count, total_count, quantiles = (
        histogram_df.limit(row_limit + 1)
        .agg(F.count("*"), F.sum("count"), percentile("value", probs, col("count")))
        .first()
    )
    if not distinct_count:
        return [None] * len(probs)
    if distinct_count <= row_limit and not any(
        _has_rounding_error(probability, total_count) for probability in probs
    ):
        return quantiles
    return [*map(_PartitionedHistogram(histogram_df).quantile, probs)]


def _quantile_position(probability: float, total_count: int) -> Fraction:
    """Return a quantile's 0-based position among `total_count` sorted values, as an exact fraction."""
    return Fraction(str(probability)) * (total_count - 1)


def _has_rounding_error(probability: float, total_count: int) -> bool:
    """Check whether float rounding misses an integer position, which could skip a run of ties."""
    position = _quantile_position(probability, total_count)
    return position.is_integer() and probability * (total_count - 1) != position


class _PartitionedHistogram:
    """A range-partitioned histogram of any size. The driver holds only per-partition totals."""

    def __init__(self, histogram_df: DataFrame):
        self._sliced = stage(add_range_partition_id(histogram_df, ["value"]))
        partition_totals = sorted(self._sliced.groupBy("_slice").sum("count").collect())
        self._slices = [partition_id for partition_id, _ in partition_totals]
        self._starts = [
            *accumulate((count for _, count in partition_totals), initial=0)
        ]

    def quantile(self, probability: float) -> float:
        position = _quantile_position(probability, self._starts[-1])
        lower = self._value_at(math.floor(position))
        upper = self._value_at(math.ceil(position))
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    def _value_at(self, rank: int) -> float:
        index = bisect_right(self._starts, rank) - 1
        cumulative_count = F.sum("count").over(
            Window.partitionBy("_slice").orderBy("value")
        )
        return float(
            self._sliced.filter(col("_slice") == self._slices[index])
            .withColumn("through", cumulative_count + self._starts[index])
            .filter(col("through") > rank)
            .agg(F.min("value"))
            .first()[0]
        )
