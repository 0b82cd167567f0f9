"""Skew-safe many-to-one joins."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from emberline import schemas, sizing
from emberline.functions.text import quoted_name
from emberline.session import create_literal_df

_SALT_COUNTS_SCHEMA = schemas.record(_hot_key=schemas.LONG, _salts=schemas.INT)


def lookup(
    fact_df: DataFrame, dim_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each fact to at most one dimension row; `how` is left, inner, left_semi or left_anti.

    A dimension within the session's broadcast threshold is joined without shuffling the facts.
    Otherwise both sides are shuffled, and keys that exceed the per-task row limit are salted: their
    fact rows are spread across several tasks, and their dimension row is replicated to each. The
    column order of `fact_df` is preserved.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    skip_skew_check = sizing.is_small(fact_df) or sizing.is_broadcastable(dim_df)
    hot_keys = {} if skip_skew_check else sizing.find_hot_keys(fact_df, join_keys)
    if hot_keys:
        joined_df = _salted_join(fact_df, dim_df, join_keys, how, hot_keys)
    else:
        joined_df = fact_df.join(dim_df, join_keys, how)
    return joined_df.selectExpr(
        *map(quoted_name, dict.fromkeys(fact_df.columns + joined_df.columns))
    )


def _salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: list[str],
    how: str,
    hot_keys: Mapping[int, int],
) -> DataFrame:
    spark = fact_df.sparkSession
    row_limit = sizing.get_group_row_limit(spark)
    num_partitions = sizing.get_shuffle_partitions(spark)
    salt_counts = [
        (hot_key, min(math.ceil(row_count / row_limit), num_partitions))
        for hot_key, row_count in hot_keys.items()
    ]
    salt_counts_df = broadcast(
        create_literal_df(spark, salt_counts, _SALT_COUNTS_SCHEMA)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            salt_counts_df, sizing.key_hash(join_keys) == col("_hot_key"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    # The salt is deterministic because a retried task reads the same rows. Hashing the first scalar
    # non-key column, usually the row id, also spreads a key whose rows are all in one partition.
    non_key_cols = [
        name
        for name, dtype in fact_df.dtypes
        if name not in join_keys and "<" not in dtype
    ]
    salt_hash = F.hash(spark_partition_id(), *map(quoted_name, non_key_cols[:1]))
    salted_fact_df = add_salt(fact_df, pmod(salt_hash, num_salts))
    replicated_dim_df = add_salt(dim_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_fact_df.join(replicated_dim_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
