"""Bounded-size sampling for model fitting."""

from pyspark.sql import Column, DataFrame


def sample_by_random_key(df: DataFrame, random_key: Column, size: int) -> DataFrame:
    """Return up to `size` distinct rows with the lowest uniform `random_key`, sorted by that key.

    A cutoff on the key first reduces the input to about twice the sample size. Otherwise every task
    would emit `size` rows, and the total would grow with the input.
    """
    candidates = df.filter(random_key * df.count() < 2 * size + 100)
    return candidates.distinct().orderBy(random_key).limit(size)
