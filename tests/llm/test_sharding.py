"""Tests for hash-tree sharding: load balance, key movement and slot assignment."""

import math
from dataclasses import replace
from functools import partial
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when, xxhash64

from emberline.llm.queries import tree_sharding
from emberline.llm.sharding import (
    Shard,
    assign_shards,
    even_layout,
    shard_for_key,
    write_shards,
)
from emberline.session import temporary_settings
from emberline.sizing import GROUP_ROW_LIMIT
from tests.llm.corpus import make_documents_df, read_sample_rows
from tests.scale import LARGE_INPUT_CONF

NUM_KEYS = 60_000


def compute_shard_assignments(spark, *layouts) -> list[np.ndarray]:
    shard_cols = (
        shard_for_key("id", layout).alias(str(i)) for i, layout in enumerate(layouts)
    )
    return [
        c.to_numpy()
        for c in spark.range(0, NUM_KEYS, 1, 2).select(*shard_cols).toArrow().columns
    ]


def test_adding_a_shard_stays_balanced_and_moves_keys_only_to_the_new_shard(spark):
    assignments = compute_shard_assignments(spark, *map(even_layout, range(1, 28)))
    for new_shard, (before, after) in enumerate(
        zip(assignments, assignments[1:], strict=False), 1
    ):
        assert set(after[before != after]) == {new_shard}
        assert np.bincount(after) == pytest.approx(NUM_KEYS / (new_shard + 1), rel=0.1)


def reference_shard(key: int, layout: list[Shard]) -> int:
    def splitmix64(value: int) -> int:
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def hash_to_uniform(key: int, purpose: str, node: tuple) -> float:
        salt = xxhash.xxh64_intdigest(f"{purpose}:{'/'.join(map(str, node))}".encode())
        return ((splitmix64(key ^ salt) >> 12) + 0.5) / 2**52

    shards = {(shard.region, shard.rack, shard.number): shard for shard in layout}

    def draw_wait_time(key: int, node: tuple) -> float:
        capacity = sum(
            s.capacity for path, s in shards.items() if path[: len(node)] == node
        )
        return -math.log(hash_to_uniform(key, "wait", node)) / capacity

    def sample_until_accepted(key: int, region: tuple) -> tuple[float, int]:
        node = region
        for depth in (1, 2):
            children = {path[: depth + 1] for path in shards if path[:depth] == node}
            node = min(children, key=partial(draw_wait_time, key))
        if (
            hash_to_uniform(key, "take", node) * shards[node].capacity
            < shards[node].weight
        ):
            return draw_wait_time(key, region), node[2]
        retry_wait, shard_number = sample_until_accepted(splitmix64(key), region)
        return draw_wait_time(key, region) + retry_wait, shard_number

    return min(
        sample_until_accepted(key % 2**64, region) for region in {p[:1] for p in shards}
    )[1]


def test_shard_for_key_matches_reference_implementation(spark):
    layout = [
        replace(shard, capacity=1 + shard.number % 3) for shard in even_layout(21)
    ]
    assignments = (
        spark.range(500)
        .select(xxhash64(lit(0), "id"), shard_for_key("id", layout))
        .collect()
    )
    assert [shard for _, shard in assignments] == [
        reference_shard(k, layout) for k, _ in assignments
    ]


def test_laps_spread_out_duplicates_and_keep_slots_contiguous(spark):
    docs_df = make_documents_df(
        spark, [(i, "text") for i in range(200) for _ in range(1 + i % 3)]
    )
    sharded_df = assign_shards(docs_df, even_layout(4), laps=3).select(
        "doc_id", "shard", "slot"
    )
    for _, shard_pdf in sharded_df.toPandas().sort_values("slot").groupby("shard"):
        assert list(shard_pdf.slot) == list(range(len(shard_pdf)))
        assert shard_pdf.groupby("doc_id").slot.diff().min() >= len(shard_pdf) // 3 - 1


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard(0, "east", "a", 1, 1),
        Shard(1, "east", "a", 2, 4),
        Shard(2, "east", "b", 3, 3),
        Shard(3, "west", "a", 0, 2),
        Shard(4, "west", "a", 4, 4),
    ]
    (shards,) = compute_shard_assignments(spark, layout)
    assert np.bincount(shards) / NUM_KEYS == pytest.approx(
        [0.1, 0.2, 0.3, 0, 0.4], abs=0.01
    )


def test_key_movement_is_limited_to_the_changed_subtree(spark):
    layout = even_layout(24)
    drained = [replace(layout[0], weight=0.25), *layout[1:]]
    enlarged = [replace(layout[0], weight=3, capacity=3), *layout[1:]]
    before, after_draining, after_enlarging = compute_shard_assignments(
        spark, layout, drained, enlarged
    )
    assert set(before[before != after_draining]) == {0}

    old = before[before != after_enlarging]
    new = after_enlarging[before != after_enlarging]
    assert (new < 8).all() and (new[old < 8] < 4).all() and (new[old < 4] == 0).all()


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [(i, "text") for i in range(500)]
    rows += [(7, "text"), (7, None), (None, ""), (None, "x" * 500_000)]
    docs_df = make_documents_df(spark, rows)
    sharded_pdf = assign_shards(docs_df, even_layout(5)).toPandas()
    assert list(sharded_pdf) == docs_df.columns and len(sharded_pdf) == len(rows)
    assert all(
        sorted(s) == list(range(len(s))) for _, s in sharded_pdf.groupby("shard").slot
    )

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_pdf = assign_shards(
            docs_df.repartition(3), even_layout(5)
        ).toPandas()
    first, second = (
        pdf.sort_values(["shard", "slot"], ignore_index=True)
        for pdf in (sharded_pdf, repartitioned_pdf)
    )
    assert first.equals(second)


@pytest.mark.parametrize("hot_id", [7, None])
def test_slot_assignment_splits_a_skewed_key_across_tasks(spark, hot_id):
    doc_id = when(col("id") % 2 == 0, col("id")).otherwise(hot_id).alias("doc_id")
    extra_cols = (lit("same").alias(name) for name in ("text", "part", "_slice"))
    docs_df = spark.range(0, 4000, 1, 8).select(doc_id, *extra_cols)
    expected = assign_shards(docs_df, even_layout(5)).collect()
    with temporary_settings(spark, LARGE_INPUT_CONF | {GROUP_ROW_LIMIT: "500"}):
        sharded_df = assign_shards(docs_df, even_layout(5))
        rows = sharded_df.select(struct("*"), spark_partition_id()).collect()

    assert len(rows) == 4000 and {row for row, _ in rows} == set(expected)
    assert (
        np.bincount(
            [partition_id for row, partition_id in rows if row.doc_id == hot_id]
        ).max()
        <= 1000
    )


def test_written_shards_are_sorted_by_slot(spark, output):
    rows = [*((i, f"text {i}") for i in range(300)), (None, None), (7, "text 7")]
    sharded_df = assign_shards(make_documents_df(spark, rows), even_layout(3))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        version_dir = Path(write_shards(sharded_df, output))

    assert len([*version_dir.glob("*/*.parquet")]) > 3
    for shard, expected in sharded_df.toPandas().sort_values("slot").groupby("shard"):
        files = sorted(version_dir.glob(f"shard={shard}/*.parquet"))
        assert (
            pq.read_table(files)["text"]
            .to_pandas()
            .equals(expected.text.reset_index().text)
        )

    next_version_dir = Path(write_shards(sharded_df.limit(0), output))
    assert version_dir.exists() and not any(next_version_dir.glob("shard=*"))


def test_empty_input_and_invalid_layouts(spark):
    assert assign_shards(make_documents_df(spark, []), even_layout(3)).collect() == []
    for layout in ([], [Shard(0, "r", "a"), Shard(0, "r", "b")]):
        with pytest.raises(ValueError):
            shard_for_key("id", layout)


def test_sample_manifest_matches_documents(spark, tiny_dir):
    texts = dict(read_sample_rows(tiny_dir, "documents", "doc_id", "text"))
    manifest = tree_sharding(spark, tiny_dir).collect()
    assert sorted(row.doc_id for row in manifest) == sorted(texts)
    for row in manifest:
        data = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, crc32(data))
        assert 0 <= row.shard < 24 and row.grown_shard in (row.shard, 24)
