"""A distributed hyperplane tree index for tables of any size.

The top-level tree is built on a bounded sample and sent to all tasks. Its leaves partition the rows
into cells. Its distance ranges are computed over all rows, so cell pruning is exact. Each query is
routed only to the cells it can't prune. A task then builds a local subtree from the cell's rows and
searches it, splitting by label for same-label queries.

Skewed cells with too many rows or queries, such as that of a heavily duplicated vector, are split
into tiles. A tile pairs a subset of the cell's rows (`piece`) with a subset of its queries (`block`).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from emberline import schemas
from emberline.functions.draws import uniform
from emberline.llm.arrays import expand_ranges, splitmix64
from emberline.llm.documents import top_n_per_key
from emberline.llm.negatives.tree import Search, Sphere, Tree
from emberline.operators.joins import lookup
from emberline.operators.samples import sample_by_random_key
from emberline.sizing import get_shuffle_partitions
from emberline.storage.scratch import stage

_POINT_COLUMNS = ["row", "id", "label", "vector"]
_TILE_KEY = ["piece", "block"]
_PROBE_BATCH_SIZE = 2048
# Minimum number of sampled rows needed to choose a split for a cell.
_MIN_SPLIT_SIZE = 32


@dataclass(frozen=True)
class TreeConfig:
    """Settings for building and partitioning the tree. They don't affect search results.

    Nodes have `degree` split points and leaves hold up to `leaf_rows` rows. The top-level tree is
    built on at most `sample_size` rows. A task holds up to roughly `tile_bytes` of rows and the
    same amount of queries.
    """

    degree: int = 8
    leaf_rows: int = 256
    sample_size: int = 8192
    tile_bytes: int = 64 * 2**20


class VectorIndex:
    """A tree index over `points`, with a unique `row`, an `id`, a `label` and an integer `vector`.

    A `square` column holds each vector's squared norm. Stage `points`, as it is read several times.
    """

    def __init__(self, points: DataFrame, shape: TreeConfig = TreeConfig()):
        spark, self._shape = points.sparkSession, shape
        stats = points.agg(F.count("*"), F.max(F.size("vector")), F.max("square"))
        n_rows, dimensions, max_squared_norm = stats.first()
        sphere = Sphere(dimensions or 1, max_squared_norm or 0.0)
        self._tile_rows = max(
            1, shape.tile_bytes // (8 * (sphere.dimensions + len(_POINT_COLUMNS)))
        )

        points = points.select(_POINT_COLUMNS)
        sample = sample_by_random_key(
            points, uniform(0, "crown", "row"), shape.sample_size
        ).toArrow()
        scale = n_rows / max(1, len(sample))
        cell_rows = min(self._tile_rows, n_rows / get_shuffle_partitions(spark))
        sample_leaf_rows = max(_MIN_SPLIT_SIZE, int(cell_rows / max(1.0, scale)))
        self._crown = top_tree = Tree(sphere, sample, shape.degree, sample_leaf_rows)
        _update_distance_ranges(top_tree, points)

        # Cell `i` owns the piece IDs in the half-open range [`_pieces[i]`, `_pieces[i + 1]`).
        estimated_sizes = (
            0 if node.children else len(node.rows) * scale for node in top_tree.nodes
        )
        self._pieces = np.cumsum(
            [0, *(math.ceil(size / self._tile_rows) for size in estimated_sizes)]
        )
        self._placed = stage(self._with_piece(points, _partition_points))

    def best_rows(self, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Run a `Search` over all rows. `queries` must be staged points with `lows` and `highs`.

        The result has the query's `row`, the 0-based `window`, and the `rank`, `score` and `id` of
        each match. Score ties are broken by ascending id.
        """
        rows, routed_queries = self._tiles(
            self.visits(queries, count, same_label), queries.count()
        )
        sphere, shape = self._crown.sphere, self._shape

        def search(tile_rows: pa.Table, tile_queries: pa.Table) -> pa.Table:
            return _search_tile(
                tile_rows, tile_queries, sphere, shape, count, same_label
            )

        tiles = rows.groupBy(_TILE_KEY).cogroup(routed_queries.groupBy(_TILE_KEY))
        candidates = tiles.applyInArrow(
            search, "row long, window long, score long, id long"
        )
        return top_n_per_key(
            candidates, ["row", "window"], [desc("score"), "id"], count
        )

    def visits(self, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return one row per query and `piece`, for every cell the query can't prune."""
        route = partial(_route_probes, count=count, same_label=same_label)
        return self._with_piece(queries.select(*_POINT_COLUMNS, "lows", "highs"), route)

    def _with_piece(self, df: DataFrame, partitioner: Callable) -> DataFrame:
        schema = schemas.record(df.schema, piece=schemas.LONG)
        return df.mapInArrow(
            partial(partitioner, tree=self._crown, pieces=self._pieces), schema
        )

    def _tiles(self, queries: DataFrame, n_queries: int) -> list[DataFrame]:
        """Salt each piece's queries into task-sized blocks and replicate its rows to every block."""
        rows, n_blocks = self._placed, lit(1)
        if n_queries > self._tile_rows:
            queries, n_blocks = stage(queries), ceil(col("count") / self._tile_rows)
            query_counts = stage(queries.groupBy("piece").count())
            rows, queries = (
                lookup(df, query_counts, "piece", "inner") for df in (rows, queries)
            )
        rows = rows.withColumn(
            "block", explode(sequence(lit(0).cast("long"), n_blocks - 1))
        )
        queries = queries.withColumn("block", pmod(xxhash64("row"), n_blocks))
        # Tiles are small but compute-heavy, so pin the partition count to prevent AQE coalescing.
        n_partitions = get_shuffle_partitions(rows.sparkSession)
        return [
            df.drop("count").repartition(n_partitions, *_TILE_KEY)
            for df in (rows, queries)
        ]


def _update_distance_ranges(tree: Tree, points: DataFrame) -> None:
    """Replace the sample-based distance ranges (`degree` per node) with ranges over all rows."""
    schema = "node long, split long, near double, far double"
    partial_ranges = points.mapInArrow(
        partial(_compute_distance_ranges, tree=tree), schema
    )
    ranges = partial_ranges.groupBy("node", "split").agg(F.min("near"), F.max("far"))
    for node_id, split, min_dist, max_dist in ranges.collect():
        tree.nodes[node_id].near[split], tree.nodes[node_id].far[split] = (
            min_dist,
            max_dist,
        )


def _compute_distance_ranges(
    batches: Iterator[pa.RecordBatch], tree: Tree
) -> Iterator[pa.RecordBatch]:
    min_dists, max_dists = {}, {}
    for batch in batches:
        for node_id, _, distances in tree.descend(tree.sphere.points(batch)):
            min_dists[node_id] = np.minimum(
                min_dists.get(node_id, np.inf), distances.min(axis=0)
            )
            max_dists[node_id] = np.maximum(
                max_dists.get(node_id, 0.0), distances.max(axis=0)
            )
    if min_dists:
        degrees = np.fromiter(map(len, min_dists.values()), np.int64)
        node_idx, split = expand_ranges(np.zeros_like(degrees), degrees)
        ranges = {
            "near": np.concatenate([*min_dists.values()]),
            "far": np.concatenate([*max_dists.values()]),
        }
        yield pa.record_batch(
            {"node": np.array([*min_dists])[node_idx], "split": split} | ranges
        )


def _partition_points(
    batches: Iterator[pa.RecordBatch], tree: Tree, pieces: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_ids = np.zeros(len(batch), np.int64)
        for node_id, row_idx, _ in tree.descend(tree.sphere.points(batch)):
            cell_ids[row_idx] = node_id
        salt = (splitmix64(batch["row"].to_numpy().view(np.uint64)) >> 1).view(np.int64)
        yield batch.append_column(
            "piece", pa.array(pieces[cell_ids] + salt % np.diff(pieces)[cell_ids])
        )


def _route_probes(
    batches: Iterator[pa.RecordBatch],
    tree: Tree,
    pieces: np.ndarray,
    count: int,
    same_label: bool,
) -> Iterator[pa.RecordBatch]:
    """Route each query to every piece of the cells it can't prune.

    The sample is a subset of the table, so searching it first safely tightens the score windows.
    """
    for batch in batches:
        for start in range(0, len(batch), _PROBE_BATCH_SIZE):
            queries = batch[start : start + _PROBE_BATCH_SIZE]
            search = tree.run(Search(tree.sphere, queries, count, same_label))
            offsets = queries["lows"].offsets.to_numpy()
            kth_scores = search.scores[:, :, -1]
            lower_bounds = kth_scores[
                np.arange(kth_scores.shape[1]) < np.diff(offsets)[:, None]
            ]
            lows = pa.ListArray.from_arrays(
                offsets - offsets[0], lower_bounds, queries["lows"].type
            )
            queries = queries.set_column(
                queries.schema.get_field_index("lows"), "lows", lows
            )
            for cell_id, query_idx in tree.open_leaves(search):
                cell_queries = queries.take(query_idx)
                for piece in range(pieces[cell_id], pieces[cell_id + 1]):
                    yield cell_queries.append_column(
                        "piece", pa.array(np.full(len(query_idx), piece))
                    )


def _search_tile(
    rows: pa.Table,
    queries: pa.Table,
    sphere: Sphere,
    shape: TreeConfig,
    count: int,
    same_label: bool,
) -> pa.Table:
    results = [np.zeros((4, 0), np.int64)]
    groups = (
        _split_by_label(rows, queries, shape.leaf_rows)
        if same_label
        else [(rows, queries)]
    )
    for group_rows, group_queries in groups:
        if not (len(group_rows) and len(group_queries)):
            continue
        tree = Tree(sphere, group_rows, shape.degree, shape.leaf_rows)
        for batch in group_queries.to_batches(_PROBE_BATCH_SIZE):
            query_idx, window, score, row_idx = tree.run(
                Search(sphere, batch, count, same_label)
            ).found()
            results.append(
                [
                    batch["row"].to_numpy()[query_idx],
                    window,
                    score,
                    tree.points.ids[row_idx],
                ]
            )
    return pa.table(
        [*np.concatenate(results, axis=1)], ["row", "window", "score", "id"]
    )


def _split_by_label(
    rows: pa.Table, queries: pa.Table, group_size: int
) -> Iterator[tuple[pa.Table, ...]]:
    """Range-partition a tile's rows and queries on the same label boundaries.

    Rare labels are combined into groups of about `group_size` rows.
    """
    boundaries = np.unique(np.sort(rows["label"].to_numpy())[group_size::group_size])

    def split_table(table: pa.Table) -> list[pa.Table]:
        table = table.sort_by("label")
        starts = np.searchsorted(table["label"].to_numpy(), boundaries).tolist()
        return [table[start:end] for start, end in pairwise([0, *starts, len(table)])]

    return zip(split_table(rows), split_table(queries), strict=True)
