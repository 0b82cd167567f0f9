"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level of the tree, every child draws an exponential wait time from a hash of the document id
and its own name, scaled inversely to its weight, and the minimum is selected (straw buckets, Weil
et al., 2006). Draws are independent, so reweighting moves rows only into or out of changed subtrees.

The tree is weighted by each shard's reserved `capacity`. A shard with a lower `weight` rejects the
excess, and its region retries with a new draw. Shards therefore receive rows in proportion to their
weights, and reweighting a shard within its capacity never moves rows between other shards.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from emberline.llm.arrays import splitmix64
from emberline.llm.documents import add_struct_fields, temp_column_name
from emberline.operators.groups import add_row_number
from emberline.sizing import get_shuffle_partitions
from emberline.storage.releases import new_version

# Shard slices per shuffle partition: enough for hash partitioning to balance the tasks.
_SLICES_PER_PARTITION = 16
_SLICE_KEY = ["shard", "part"]


@dataclass(frozen=True)
class Shard:
    """A shard's location in the tree, its relative share of rows, and its reserved capacity."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    capacity: float = 1.0

    def __post_init__(self):
        if self.number < 0:
            raise ValueError("shards are numbered from 0")
        if not 0 <= self.weight <= self.capacity or self.capacity <= 0:
            raise ValueError(
                "a shard needs a positive capacity and a weight from 0 to that"
            )


def even_layout(
    count: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards 0 to `count` - 1, filling regions in order.

    The last region is padded with zero-weight shards, so adding a shard only moves rows into it.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            i,
            f"region-{i // shards_per_region}",
            f"rack-{i // shards_per_rack}",
            float(i < count),
        )
        for i in range(-(-count // shards_per_region) * shards_per_region)
    ]


def shard_for_key(key: Column | str, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for `key`. Null is hashed like any other key."""
    if not any(shard.weight for shard in layout):
        raise ValueError("at least one shard needs a positive weight")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be unique")
    regions = _build_region_tree(layout)

    def map_to_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(
            _map_hashes_to_shards(hashes.to_numpy().view(np.uint64), regions)
        )

    # Marked nondeterministic so Spark doesn't start a second Python worker to null-check the result.
    return arrow_udf(map_to_shards, "int").asNondeterministic()(
        xxhash64(lit(seed), key)
    )


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    seed: int = 0,
    tie_break: Sequence[str] = ("text",),
    laps: int = 1,
) -> DataFrame:
    """Add each document's `shard` and `slot`, its zero-based, contiguous index within the shard.

    The shard depends on `doc_id` and the layout, never on the text, which may be null. Slots are
    ordered by a hash of the id, so each shard is a shuffled sample. Rows with duplicate or null ids
    share a shard and get consecutive slots, ordered by a hash of the `tie_break` columns. Empty
    input gives empty output. Existing `shard` and `slot` columns are overwritten.

    If `laps` > 1, rows are distributed round-robin, in that order, across `laps` equal slot ranges.
    Up to `laps` duplicates of a document then end up a full range apart.

    No task processes a whole shard: rows are numbered within slices of the hash range, using offsets
    computed in a pass over only the ids. A slice that is skewed by a single id is split further.
    """
    slices_per_shard = (
        _SLICES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession) // len(layout)
    )
    sort_hash = xxhash64(lit(f"{seed}:slot"), "doc_id")
    sharded_df = docs.select(
        struct("*").alias("row"),
        shard_for_key("doc_id", layout, seed).alias("shard"),
        shiftright(sort_hash, 63 - slices_per_shard.bit_length()).alias("part"),
        sort_hash.alias("order"),
        xxhash64("doc_id", *tie_break).alias("tie"),
        # Allows range partitioning to split even a large run of identical rows.
        spark_partition_id().alias("origin"),
    )

    # One row per slice, so this scales with the shuffle partitions and layout, not the corpus size.
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
    offsets_df = sharded_df.groupBy(_SLICE_KEY).count()
    shard_size = F.sum("count").over(Window.partitionBy("shard")).alias("size")
    offsets_df = offsets_df.select(
        *_SLICE_KEY, (running_count - col("count")).alias("offset"), shard_size
    )

    numbered_df = add_row_number(
        sharded_df, "position", ["order", "tie", "origin"], _SLICE_KEY
    )
    joined_df = numbered_df.join(broadcast(offsets_df), _SLICE_KEY, "left")
    row_index = "(offset + position - 1)"
    range_start = f"{row_index} % {laps} * (size DIV {laps}) + least({row_index} % {laps}, size % {laps})"
    assignment = struct(
        "shard", expr(f"{range_start} + {row_index} DIV {laps}").alias("slot")
    )
    temp_col = temp_column_name()
    return add_struct_fields(
        joined_df.select("row.*", assignment.alias(temp_col)), col(temp_col)
    ).drop(temp_col)


def write_shards(sharded_df: DataFrame, output: str) -> str:
    """Write the result of `assign_shards` as a new version under `output` and return its path.

    Each non-empty shard becomes a `shard=N` partition directory of Parquet files. Reading the files
    in part-number order yields the rows in slot order. Large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with new_version(sharded_df.sparkSession, output) as path:
        sorted_df.write.partitionBy("shard").parquet(path)
    return path


@dataclass(frozen=True)
class _Node:
    """A region, rack or shard in the placement tree. Shards are the leaves."""

    name: str
    capacity: float
    children: Sequence["_Node"] = ()
    shard: Shard | None = None

    def draw(self, keys: np.ndarray, purpose: str) -> np.ndarray:
        """Hash each key to a uniform value in the open interval (0, 1)."""
        salt = np.uint64(xxhash.xxh64_intdigest(f"{purpose}:{self.name}".encode()))
        return ((splitmix64(keys ^ salt) >> 12) + 0.5) / 2**52

    def wait(self, keys: np.ndarray) -> np.ndarray:
        """Return an exponential wait time for each key, using the node's capacity as the rate."""
        return -np.log(self.draw(keys, "wait")) / self.capacity

    def descend(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard number within this subtree, or -1 if the shard rejects it."""
        if self.shard:
            is_accepted = self.draw(keys, "take") * self.capacity < self.shard.weight
            return np.where(is_accepted, self.shard.number, -1)
        selected = np.argmin([child.wait(keys) for child in self.children], axis=0)
        shard_numbers = np.empty(len(keys), np.int32)
        for i in np.unique(selected):
            shard_numbers[selected == i] = self.children[i].descend(keys[selected == i])
        return shard_numbers


def _build_region_tree(layout: Sequence[Shard]) -> list[_Node]:
    def make_parent(name: str, children: list[_Node]) -> _Node:
        return _Node(name, sum(child.capacity for child in children), children)

    tree = defaultdict(lambda: defaultdict(list))
    for shard in sorted(layout, key=lambda shard: shard.number):
        leaf = _Node(
            f"{shard.region}/{shard.rack}/{shard.number}", shard.capacity, shard=shard
        )
        tree[shard.region][shard.rack].append(leaf)
    return [
        make_parent(
            region,
            [make_parent(f"{region}/{rack}", leaves) for rack, leaves in racks.items()],
        )
        for region, racks in tree.items()
    ]


def _map_hashes_to_shards(hashes: np.ndarray, regions: Sequence[_Node]) -> np.ndarray:
    keys = np.tile(hashes, (len(regions), 1))
    wait_times = np.array([region.wait(hashes) for region in regions])
    shard_numbers = np.full(len(hashes), -1, np.int32)
    while (pending := np.flatnonzero(shard_numbers < 0)).size:
        selected = wait_times[:, pending].argmin(axis=0)
        for i in np.unique(selected):
            rows = pending[selected == i]
            shard_numbers[rows] = regions[i].descend(keys[i, rows])
            keys[i, rows] = splitmix64(keys[i, rows])
            wait_times[i, rows] += regions[i].wait(keys[i, rows])
    return shard_numbers
