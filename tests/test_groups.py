"""Tests for window operations, lookup joins and quantiles against brute force and under skew."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from emberline import sizing
from emberline.operators import groups
from emberline.operators.joins import lookup
from emberline.operators.quantiles import exact_quantiles
from emberline.session import temporary_settings
from tests.compare import assert_same_table
from tests.rows import collect_by_key, make_df, values

SKEWED_KEYS = (
    ["hot"] * 100 + [None] * 40 + ["warm"] * 20 + [f"k{n // 2}" for n in range(140)]
)
ROWS = list(
    zip(
        SKEWED_KEYS,
        random.Random(1).sample(range(10_000), len(SKEWED_KEYS)),
        strict=True,
    )
)


@pytest.fixture
def skewed(spark):
    return make_df(
        spark, "key STRING, id LONG", random.Random(2).sample(ROWS, len(ROWS))
    )


def _expected_group_members() -> list[list[int]]:
    ids_by_key = defaultdict(list)
    for key, row_id in ROWS:
        ids_by_key[key].append(row_id)
    return [sorted(ids) for ids in ids_by_key.values()]


def test_row_numbers_within_groups(skewed, either_plan):
    numbered_df = groups.add_row_number(skewed, "place", ["id"], ["key"])
    expected = {
        row_id: i
        for ids in _expected_group_members()
        for i, row_id in enumerate(ids, 1)
    }
    assert numbered_df.columns == ["key", "id", "place"]
    assert collect_by_key(numbered_df, "id", "place") == expected


def test_global_row_numbers(skewed, either_plan):
    numbered_df = groups.add_row_number(skewed, "place", [desc("id")])
    descending_ids = sorted((row_id for _, row_id in ROWS), reverse=True)
    assert collect_by_key(numbered_df, "place", "id") == dict(
        enumerate(descending_ids, 1)
    )


def test_running_sums_within_groups(skewed, either_plan):
    def add_running_sum(df, group_ops):
        return group_ops.running(df, "so_far", F.sum, col("id"), ["id"])

    expected = {
        row_id: sum(ids[:i])
        for ids in _expected_group_members()
        for i, row_id in enumerate(ids, 1)
    }
    assert (
        collect_by_key(
            groups.apply_by_group_size(skewed, ["key"], add_running_sum), "id", "so_far"
        )
        == expected
    )


def test_row_numbering_handles_empty_input(skewed):
    assert (
        groups.LargeGroupOps()
        .number(skewed.filter("id < 0"), "place", ["id"])
        .isEmpty()
    )


@pytest.mark.parametrize("step", [-1, 2])
def test_lag_and_lead_within_groups(skewed, either_plan, step):
    def shift(df, group_ops):
        return group_ops.shift(df, {"other": col("id")}, step, ["id"])

    expected = {
        row_id: ids[i + step] if 0 <= i + step < len(ids) else None
        for ids in _expected_group_members()
        for i, row_id in enumerate(ids)
    }
    assert (
        collect_by_key(
            groups.apply_by_group_size(skewed, ["key"], shift), "id", "other"
        )
        == expected
    )


def test_group_aggregates_are_added_to_each_row(skewed, either_plan):
    totals_df = groups.add_group_aggregates(skewed, ["key"], {"total": F.sum("id")})
    assert collect_by_key(totals_df, "id", "total") == {
        n: sum(ids) for ids in _expected_group_members() for n in ids
    }


def test_latest_row_per_key(skewed):
    latest_df = groups.get_latest_per_key(skewed.union(skewed), ["key"], ["id"])
    assert sorted(values(latest_df, "id")) == sorted(
        ids[-1] for ids in _expected_group_members()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    labels_df = make_df(
        spark, "key STRING, label INT", [("hot", 1), ("k3", 2), (None, 3), ("idle", 4)]
    )
    assert_same_table(
        lookup(skewed, labels_df, "key", how), skewed.join(labels_df, "key", how)
    )


def test_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(0, 300_000, 1, 8).selectExpr("if(id % 3 = 0, -1, id) AS key")
    labels_df = spark.range(-1, 1000).selectExpr("id AS key", "id AS label")
    with temporary_settings(spark, {sizing.GROUP_ROW_LIMIT: "5000"}):
        assert len(sizing.find_hot_keys(facts_df, ["key"])) == 1
        joined_df = lookup(facts_df, labels_df, "key")
    tasks_df = joined_df.select("key", spark_partition_id().alias("task"))
    hot_rows_per_task = values(
        tasks_df.groupBy("task").agg(expr("count_if(key = -1) AS hot")), "hot"
    )
    assert sum(hot_rows_per_task) == 100_000
    assert max(hot_rows_per_task) <= 40_000


def test_row_numbering_and_salting_are_correct_after_task_retries(spark, as_if_large):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    def inject_task_failures(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    facts_df = spark.range(0, 600, 1, 3).selectExpr("id", "id % 2 AS key")
    joined_df = lookup(
        inject_task_failures(facts_df),
        spark.range(2).selectExpr("id AS key", "-id AS x"),
        "key",
    )
    numbered_df = groups.LargeGroupOps().number(
        inject_task_failures(joined_df), "place", ["id"]
    )
    assert collect_by_key(numbered_df, "place", "id", "x") == {
        n + 1: (n, -(n % 2)) for n in range(600)
    }


def test_hot_key_count_is_capped_at_shuffle_partition_count(spark, as_if_large):
    large_groups_df = spark.range(2000).selectExpr("id % 100 AS key")
    assert len(
        sizing.find_hot_keys(large_groups_df, ["key"])
    ) == sizing.get_shuffle_partitions(spark)


def test_quantiles_match_numpy(spark, either_plan):
    rng = random.Random(3)
    numbers = [2.5] * 150 + [rng.uniform(-5, 5) for _ in range(300)]
    df = make_df(spark, "x DOUBLE", [(number,) for number in [*numbers, None]])
    probabilities = [0, 0.1, 0.75, 1]
    assert exact_quantiles(df, "x", probabilities) == pytest.approx(
        np.quantile(numbers, probabilities)
    )


def test_quantile_at_integer_rank_is_unaffected_by_floating_point_error(spark):
    assert 0.07 * 100 > 7
    df = make_df(spark, "x DOUBLE", [(1.0,)] * 8 + [(9.0,)] * 93)
    assert exact_quantiles(df, "x", [0.07]) == [1.0]


def test_quantiles_with_all_null_input_or_out_of_range_probability(spark):
    df = make_df(spark, "x DOUBLE", [(None,)])
    assert exact_quantiles(df, "x", [0.5]) == [None]
    with pytest.raises(ValueError):
        exact_quantiles(df, "x", [1.5])
