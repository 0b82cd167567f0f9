"""Tests for joining and publishing wide rows without a shuffle."""

import pytest

from emberline import sizing
from emberline.operators.wide_rows import BucketedTable
from tests.compare import assert_same_table
from tests.rows import make_df


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_bucketed_lookup_matches_join_for_skewed_null_and_duplicate_keys(
    spark, as_if_large, how
):
    join_keys = ["hot"] * 20 + [None] * 9 + ["a", "a", "b", "unknown"]
    fact_df = make_df(
        spark,
        "id STRING, `a, b.c` INT",
        [(key, n % 2) for n, key in enumerate(join_keys)],
    )
    dimension_df = make_df(
        spark, "id STRING, x INT", [("hot", 1), ("a", 2), ("a", 3), (None, 4)]
    )
    tables_before = spark.sql("SHOW TABLES").collect()
    bucketed = BucketedTable(fact_df, ["id"])
    assert_same_table(bucketed.rows, fact_df)
    assert_same_table(
        bucketed.lookup(dimension_df, how), fact_df.join(dimension_df, "id", how)
    )
    assert spark.sql("SHOW TABLES").collect() == tables_before


def test_split_size_is_restored_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key)
    managers = [sizing.sortable_splits(spark) for _ in range(2)]
    for manager in managers:
        manager.__enter__()
    for manager in managers:
        assert spark.conf.get(conf_key) != original_value
        manager.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == original_value
