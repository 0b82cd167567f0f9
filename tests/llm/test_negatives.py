"""Test tree-based hard negative mining against brute-force scoring of every anchor-row pair."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from emberline.llm.negatives.index import TreeConfig, VectorIndex
from emberline.llm.negatives.mining import MiningConfig, mine_hard_negatives
from emberline.llm.negatives.tree import Search, Sphere, Tree
from emberline.storage.scratch import stage
from tests.compare import assert_same_rows
from tests.llm.corpus import read_sample_rows, table

# Force a deep tree, cells split into multiple partitions, and several anchor blocks for each.
SMALL_TREE_SHAPE = TreeConfig(degree=3, leaf_rows=4, sample_size=200, tile_bytes=4000)


def make_embeddings_df(spark, rows):
    df = table(spark, rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        dict.fromkeys(["id", "row", "vector", "rank", "a.b"], lit("extra"))
    )


def brute_force_negatives(
    rows, every: int, mining: MiningConfig = MiningConfig()
) -> list[tuple]:
    points = {
        (vec_id, tuple(math.floor(256 * x) for x in vector), label)
        for vec_id, vector, label in rows
        if None not in (label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    points = [point for point in points if math.hypot(*point[1]) < 2**31]
    triplets = []
    for anchor_id, anchor, anchor_label in points:
        if anchor_id is None or anchor_id % every:
            continue
        scored = [
            (sum(map(int.__mul__, anchor, v)), id_, label) for id_, v, label in points
        ]
        scored.sort(key=lambda row: (-row[0], row[1] is None, row[1] or 0))
        positives = [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ]
        for positive_score, positive_id, _ in positives[: mining.positives]:
            low, high = (
                mining.low_percent * positive_score,
                mining.high_percent * positive_score,
            )
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negatives[: mining.negatives], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return triplets


def assert_matches_brute_force(
    spark, rows, every, mining=MiningConfig(), shape=TreeConfig()
) -> list:
    is_anchor = col("vec_id") % every == 0
    triplets = mine_hard_negatives(
        make_embeddings_df(spark, rows), is_anchor, mining, shape
    ).collect()
    assert_same_rows(triplets, brute_force_negatives(rows, every, mining))
    return triplets


@pytest.mark.parametrize(
    ("mining", "shape"),
    [(MiningConfig(), TreeConfig()), (MiningConfig(2, 3, 33, 95), SMALL_TREE_SHAPE)],
)
def test_edge_case_rows_match_brute_force(spark, mining, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 4)) * rng.uniform(0.01, 1, (400, 1))
    rows = [(i - 50, vector.tolist(), i % 7) for i, vector in enumerate(vectors)]
    # A third of the rows share one vector to produce tied scores.
    rows += [(1000 + i, [1.0, 1.0, -1.0, 0.5], i % 4) for i in range(200)]
    rows += [rows[50], (5, [2.0, 0, 0, 0], 3), (None, [3.0, 3.0, 0, 0], 1)]
    rows += [
        (2000, [], 1),
        (2005, [0.0] * 4, 2),
        (2010, [1.5], 2),
        (2015, [0.1] * 9, 3),
    ]
    rows += [(2020, None, 1), (2025, [1.0] * 4, None), (2030, [1e30, 0, 0, 0], 1)]
    rows += [
        (2035 + 5 * i, [x, 9, 9, 9], 1)
        for i, x in enumerate([None, math.nan, -math.inf])
    ]
    # Label 20 has only two rows, whose dot product is negative. Label 21 has no positive pair.
    rows += [
        (3000, [1.0, 0, 0, 0], 20),
        (3005, [-1.0, 0, 0, 0], 20),
        (3010, [1.0, 1, 0, 0], 21),
    ]
    assert len(assert_matches_brute_force(spark, rows, 5, mining, shape)) > 500


def test_skewed_labels_match_brute_force(spark):
    rng = np.random.default_rng(3)
    labels = np.where(rng.random(600) < 1 / 3, 7, rng.integers(-60, 60, 600)).tolist()
    rows = [(i, rng.normal(size=5).tolist(), label) for i, label in enumerate(labels)]
    assert (
        len(
            assert_matches_brute_force(
                spark, rows, 3, shape=TreeConfig(leaf_rows=6, sample_size=40)
            )
        )
        > 500
    )


def test_caps_indexed_duplicate_vectors_without_losing_triplets(spark, monkeypatch):
    indexed_counts = []
    original_init = VectorIndex.__init__

    def spy_init(index, points, shape) -> None:
        indexed_counts.append(points.count())
        original_init(index, points, shape)

    monkeypatch.setattr(VectorIndex, "__init__", spy_init)
    triplets = assert_matches_brute_force(
        spark, [(i, [1.0, 0.5], i % 2) for i in range(300)], every=1
    )
    assert len(triplets) == 300 * 5 * 5 and indexed_counts == [2 * 6]


def test_scores_stay_exact_beyond_double_precision(spark):
    rng = np.random.default_rng(2)
    vectors = (2**29 + rng.integers(-2, 3, (80, 3))) / 256
    triplets = assert_matches_brute_force(
        spark, [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)], 4
    )
    assert any(row.negative_score != float(row.negative_score) for row in triplets)


@pytest.mark.parametrize("rows", [[], [(0, None, 1)], [(1, [1.0], 1), (2, [1.0], 1)]])
def test_returns_no_rows_without_anchors(spark, rows):
    assert assert_matches_brute_force(spark, rows, 100) == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert assert_matches_brute_force(spark, rows, 50)


def _make_circle_vectors(count: int) -> list[list[int]]:
    angles = np.linspace(0, 2 * np.pi, count, endpoint=False)
    return (
        np.rint(10_000 * np.stack([np.cos(angles), np.sin(angles)], 1))
        .astype(int)
        .tolist()
    )


def test_prunes_subtrees_on_both_sides_of_annulus():
    vectors = _make_circle_vectors(4000)
    rows = pa.table({"id": range(4000), "label": [0] * 4000, "vector": vectors})
    sphere = Sphere(2, float(max(x * x + y * y for x, y in vectors)))
    tree = Tree(sphere, rows, degree=4, leaf_rows=8)
    probe = {
        "id": [0],
        "label": [1],
        "vector": [[10_000, 0]],
        "lows": [[0]],
        "highs": [[10**6]],
    }
    search = Search(sphere, pa.record_batch(probe), count=100, same_label=False)
    rows_scanned = sum(
        len(tree.nodes[leaf].rows) for leaf, _ in tree.open_leaves(search)
    )
    expected_ids = [i for i, (x, _) in enumerate(vectors) if 0 <= x <= 100]
    assert sorted(tree.run(search).found()[3]) == expected_ids and rows_scanned < 100


def test_routes_probes_only_to_unpruned_cells(spark):
    rows = [
        (i, i, 0, [x, y], float(x * x + y * y))
        for i, (x, y) in enumerate(_make_circle_vectors(4000))
    ]
    schema = "row long, id long, label long, vector array<long>, square double"
    points_df = stage(table(spark, rows, schema))
    index = VectorIndex(points_df, TreeConfig(sample_size=2000, tile_bytes=8000))
    probes_df = points_df.withColumns({"lows": lit([-(2**62)]), "highs": lit([2**62])})
    visited_partitions = (
        index.visits(probes_df, count=5, same_label=True)
        .select("piece")
        .toArrow()["piece"]
    )
    assert len(visited_partitions.unique()) > 25 and len(
        visited_partitions
    ) < 1.5 * len(rows)
