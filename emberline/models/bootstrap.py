"""Confidence intervals for the differences between flagged respondents and the rest.

Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each respondent gets a Poisson(1) weight
in each resample. The weights are derived from a hash of the respondent id, so all resamples are
aggregated in a single pass, without duplicating or shuffling input rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, percentile, xxhash64

from emberline.vocabulary import RESPONDENT_SEED, RISK_FACTORS

MIN_GROUP_VALUES = 30

_SUM_COLUMNS = ["flagged_sum", "flagged_count", "other_sum", "other_count"]

# SplitMix64 constants: the state increment and the mixer's (shift, multiplier) pairs.
_SPLITMIX_STEP = 0x9E3779B97F4A7C15
_SPLITMIX_MIXER = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

_ROWS_PER_BLOCK = 512


def bootstrap_contrast_intervals(
    flagged_df: DataFrame,
    factors: Sequence[str] = RISK_FACTORS,
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = RESPONDENT_SEED,
) -> DataFrame:
    """Return the observed difference in means and its percentile interval for each factor.

    The interval is null if either group has fewer than `MIN_GROUP_VALUES` non-null values.
    """
    hashed_df = flagged_df.select(
        xxhash64(lit(f"{seed}:bootstrap"), "respondent_id"),
        "high_burnout_risk",
        *factors,
    )
    schema = f"factor INT, resample INT, {', '.join(f'{name} DOUBLE' for name in _SUM_COLUMNS)}"
    delta_sql = (
        "try_divide(flagged_sum, flagged_count) - try_divide(other_sum, other_count)"
    )
    tail = (1 - confidence) / 2
    intervals_df = (
        hashed_df.mapInArrow(_make_resample_task(len(factors), resamples), schema)
        .groupBy("factor", "resample")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .selectExpr(
            "*", f"{delta_sql} AS delta", "least(flagged_count, other_count) AS fewest"
        )
        .groupBy("factor")
        .agg(
            expr("max(delta) FILTER (WHERE resample = 0) AS delta"),
            expr(f"any(resample = 0 AND fewest >= {MIN_GROUP_VALUES}) AS has_enough"),
            percentile(expr("if(resample > 0, delta, NULL)"), [tail, 1 - tail]).alias(
                "ends"
            ),
        )
    )
    names_df = flagged_df.sparkSession.tvf.posexplode(lit(list(factors))).toDF(
        "factor", "driver"
    )
    return names_df.join(intervals_df, "factor", "left").selectExpr(
        "driver",
        "delta",
        "if(has_enough, ends[0], NULL) AS ci_low",
        "if(has_enough, ends[1], NULL) AS ci_high",
    )


def _make_resample_task(num_factors: int, resamples: int) -> Callable:
    """Build a `mapInArrow` function that computes `_SUM_COLUMNS` per factor and resample.

    Input rows are (hash, flag, values...). Resample 0 is the original, unweighted sample. The
    function needs only NumPy and Arrow on the executors.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
        inverse_cdf = np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(
            np.uint8
        )
        # Each 64-bit generator output provides four 16-bit random draws.
        offsets = np.arange(1, resamples // 4 + 2, dtype=np.uint64) * np.uint64(
            _SPLITMIX_STEP
        )

        def draw_weights(hashes: np.ndarray) -> np.ndarray:
            words = hashes.view(np.uint64)[:, None] + offsets
            for shift, multiplier in _SPLITMIX_MIXER:
                words = (words ^ (words >> np.uint64(shift))) * np.uint64(multiplier)
            weights = inverse_cdf.take(words.view(np.uint16))[
                :, : resamples + 1
            ].astype(float)
            weights[:, 0] = 1
            return weights

        sums = np.zeros((len(_SUM_COLUMNS) * num_factors, resamples + 1))
        for batch in batches:
            hashes, flags, *factor_arrays = (
                np.asarray(column) for column in batch.columns
            )
            values = np.array(factor_arrays, dtype=float)
            not_null = ~np.isnan(values)
            values_and_counts = np.vstack([np.where(not_null, values, 0), not_null])
            terms = np.vstack(
                [values_and_counts * flags, values_and_counts * (1 - flags)]
            )
            for start in range(0, len(hashes), _ROWS_PER_BLOCK):
                block = slice(start, start + _ROWS_PER_BLOCK)
                sums += terms[:, block] @ draw_weights(hashes[block])

        keys = np.indices((num_factors, resamples + 1), dtype=np.int32).reshape(2, -1)
        columns = [*keys, *sums.reshape(len(_SUM_COLUMNS), -1)]
        yield pa.record_batch(columns, ["factor", "resample", *_SUM_COLUMNS])

    return aggregate_partition
