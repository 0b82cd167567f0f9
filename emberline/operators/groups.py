"""Skew-safe row numbering, lead/lag and aggregates within groups.

A window function processes each group in one task, so it is used only for groups known to be small.
Larger groups are range-partitioned and sorted. A group may then span several partitions, so each
partition is offset by the cumulative result of the preceding ones.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    isnull,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from emberline.sizing import find_hot_keys, key_hash
from emberline.storage.scratch import stage

SortKey = Sequence[Column | str]
Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class SmallGroupOps:
    """Window-based operations for groups that each fit in a single task."""

    key: Sequence[str]

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, partitioning by key so the other operations can reuse the shuffle."""
        return (df.repartition(*self.key) if self.key else df).distinct()

    def number(self, df: DataFrame, output_col: str, order_by: SortKey) -> DataFrame:
        """Add a 1-based row number within each group."""
        window = Window.partitionBy(*self.key).orderBy(*order_by)
        return df.withColumn(output_col, row_number().over(window).cast("long"))

    def shift(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        offset: int,
        order_by: SortKey,
    ) -> DataFrame:
        """Add the lead of `values` by `offset` rows within each group, or the lag if negative."""
        window = Window.partitionBy(*self.key).orderBy(*order_by)
        return df.withColumns(
            {name: lead(value, offset).over(window) for name, value in values.items()}
        )

    def running(
        self,
        df: DataFrame,
        output_col: str,
        agg_func: Aggregate,
        value: Column,
        order_by: SortKey,
    ) -> DataFrame:
        """Add the running sum, minimum or maximum of `value` within each group."""
        window = Window.partitionBy(*self.key).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(output_col, agg_func(value).over(running_window))

    def total(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add group-level `aggregates` to every row."""
        window = Window.partitionBy(*self.key)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )


@dataclass(frozen=True)
class LargeGroupOps:
    """The `SmallGroupOps` operations for a few large groups, or the whole table if there is no key.

    Broadcast tables hold one row per group or range partition. Both counts are bounded by the
    number of shuffle partitions.
    """

    key: Sequence[str] = ()

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows. Range partitioning cannot spread identical rows across partitions."""
        return df.distinct()

    def number(self, df: DataFrame, output_col: str, order_by: SortKey) -> DataFrame:
        """Add a 1-based row number within each group. The result reads from a staged copy."""
        sort_key = [*self.key, *order_by]
        sorted_df = add_range_partition_id(df, sort_key).sortWithinPartitions(*sort_key)
        staged_df = stage(sorted_df.withColumn("_row", monotonically_increasing_id()))
        offset_df = (
            self._with_group_offset(staged_df)
            if self.key
            else _add_global_offset(staged_df)
        )
        numbered_df = offset_df.withColumn(output_col, col("_row") + col("_offset"))
        return numbered_df.drop("_slice", "_row", "_offset")

    def shift(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        offset: int,
        order_by: SortKey,
    ) -> DataFrame:
        """Add the lead of `values` by `offset` rows within each group, or the lag if negative."""
        numbered_df = self._keyed(self.number(df, "_place", order_by))
        shifted_df = numbered_df.select(
            "_group",
            (col("_place") - offset).alias("_place"),
            *(value.alias(name) for name, value in values.items()),
        )
        return numbered_df.join(shifted_df, ["_group", "_place"], "left").drop(
            "_group", "_place"
        )

    def running(
        self,
        df: DataFrame,
        output_col: str,
        agg_func: Aggregate,
        value: Column,
        order_by: SortKey,
    ) -> DataFrame:
        """Add the running sum, minimum or maximum of `value` within each group.

        Each range partition is seeded with a carry row holding the aggregate of the preceding ones.
        """
        staged_df = stage(
            add_range_partition_id(
                df.withColumn(output_col, value), [*self.key, *order_by]
            )
        )
        partition_cols = [*self.key, "_slice"]
        window = Window.partitionBy(*self.key).orderBy("_slice")
        preceding_agg = agg_func(col(output_col)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = staged_df.groupBy(partition_cols).agg(
            agg_func(col(output_col)).alias(output_col)
        )
        carry_df = carry_df.withColumns(
            {output_col: preceding_agg, "_is_carry": lit(True)}
        )
        seeded_df = staged_df.unionByName(carry_df, allowMissingColumns=True)
        carry_first = [desc("_is_carry"), *order_by]
        running_df = SmallGroupOps(partition_cols).running(
            seeded_df, output_col, agg_func, col(output_col), carry_first
        )
        return running_df.filter(isnull("_is_carry")).drop("_slice", "_is_carry")

    def total(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add group-level `aggregates` to every row."""
        keyed_df = self._keyed(df)
        totals_df = keyed_df.groupBy("_group").agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return keyed_df.join(broadcast(totals_df), "_group").drop("_group")

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add the key as a struct so that joins on it are null-safe, matching window semantics."""
        return df.withColumn("_group", struct(*self.key))

    def _with_group_offset(self, partitioned_df: DataFrame) -> DataFrame:
        keyed_df = self._keyed(partitioned_df)
        cumulative_rows = F.sum("rows").over(
            Window.partitionBy("_group").orderBy("_slice")
        )
        offset = cumulative_rows - col("rows") + 1 - col("first_row")
        offsets_df = _compute_slice_extents(keyed_df, "_group", "_slice").select(
            "_group", "_slice", offset.alias("_offset")
        )
        return keyed_df.join(broadcast(offsets_df), ["_group", "_slice"]).drop("_group")


GroupOps = SmallGroupOps | LargeGroupOps


def add_range_partition_id(df: DataFrame, order_by: SortKey) -> DataFrame:
    """Range-partition by `order_by` and add the partition id as `_slice`.

    Range boundaries are resampled on every action, so stage the result before reading it twice.
    """
    return df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())


def _compute_slice_extents(partitioned_df: DataFrame, *key_cols: str) -> DataFrame:
    return partitioned_df.groupBy(*key_cols).agg(
        F.count("*").alias("rows"), F.min("_row").alias("first_row")
    )


def _add_global_offset(partitioned_df: DataFrame) -> DataFrame:
    """Add the `_offset` from `_row` to the global row number, using a per-partition literal array."""
    extents = sorted(_compute_slice_extents(partitioned_df, "_slice").collect())
    preceding_counts = accumulate((extent.rows for extent in extents), initial=0)
    offsets = {
        extent["_slice"]: preceding_count + 1 - extent.first_row
        for extent, preceding_count in zip(extents, preceding_counts, strict=False)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return partitioned_df.withColumn("_offset", expr(f"array({offsets_sql})[_slice]"))


def apply_by_group_size(
    df: DataFrame,
    key_cols: Sequence[str],
    transform: Callable[[DataFrame, GroupOps], DataFrame],
) -> DataFrame:
    """Apply `transform` to small and large groups separately, each with the matching `GroupOps`.

    `df` is read more than once, so stage it if it is expensive to compute.
    """
    hot_keys = find_hot_keys(df, key_cols)
    if not hot_keys:
        return transform(df, SmallGroupOps(key_cols))
    if not key_cols:
        return transform(df, LargeGroupOps())
    is_hot = key_hash(key_cols).isin(list(hot_keys))
    small_groups_df = transform(df.filter(~is_hot), SmallGroupOps(key_cols))
    return small_groups_df.unionByName(
        transform(df.filter(is_hot), LargeGroupOps(key_cols))
    )


def add_row_number(
    df: DataFrame, output_col: str, order_by: SortKey, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` must be unique within a group."""
    return apply_by_group_size(
        df, key_cols, lambda subset_df, ops: ops.number(subset_df, output_col, order_by)
    )


def add_group_aggregates(
    df: DataFrame, key_cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level `aggregates` to every row."""
    return apply_by_group_size(
        df, key_cols, lambda subset_df, ops: ops.total(subset_df, aggregates)
    )


def get_top_rows(
    df: DataFrame, count: int, rank_col: str, order_by: SortKey
) -> DataFrame:
    """Return the top `count` rows, ranked from 1. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `version_cols`, deduplicating map-side before the shuffle."""
    latest = max_by(struct("*"), struct(*version_cols)).alias("latest")
    return df.groupBy(*key_cols).agg(latest).select("latest.*")
