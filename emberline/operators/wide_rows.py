"""Bucketed joins that avoid shuffling wide rows.

Shuffle data is row-oriented, so answers take about five times as much space as in columnar Parquet.
The wide side is staged as a bucketed table instead, and only the narrow side is shuffled. Small
inputs are joined directly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from emberline import sizing
from emberline.functions.text import quoted_name
from emberline.operators.joins import lookup
from emberline.storage.scratch import stage_bucketed


class BucketedTable:
    """A table bucketed once by `key` and reused for joins and aggregations on that key.

    Rows with hot keys would skew a bucket, so they are left unbucketed. There are few hot keys, so
    their dimension rows are broadcast.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self.rows, self._key = df, list(key)
        self._bucketed = self._frequent = None
        if sizing.is_small(df):
            return
        if hot_keys := sizing.find_hot_keys(df, key):
            self._is_hot = sizing.key_hash(key).isin(list(hot_keys))
            self._frequent, df = df.filter(self._is_hot), df.filter(~self._is_hot)
        self._bucketed = stage_bucketed(df, key)
        self.rows = self._bucketed.union(self._frequent) if hot_keys else self._bucketed

    def lookup(self, dimension: DataFrame, how: str = "left") -> DataFrame:
        """Join to `dimension`, returning the same rows and columns as `joins.lookup`."""
        if self._bucketed is None:
            return lookup(self.rows, dimension, self._key, how)
        # The merge hint gives each task one bucket, which bounds its size and co-locates each key.
        joined = self._bucketed.join(dimension.hint("merge"), self._key, how)
        if self._frequent is not None:
            hot_dimension = broadcast(dimension.filter(self._is_hot))
            joined = joined.union(self._frequent.join(hot_dimension, self._key, how))
        return joined.select(
            *map(quoted_name, dict.fromkeys(self.rows.columns + joined.columns))
        )


def wide_lookup(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup` on a wide fact table, bucketing it unless the dimension can be broadcast."""
    if sizing.is_broadcastable(dimension):
        return lookup(facts, dimension, key, how)
    return BucketedTable(facts, key).lookup(dimension, how)
