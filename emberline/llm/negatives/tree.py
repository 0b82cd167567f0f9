"""A multiway hyperplane tree (GNAT; Brin, 1995) for inner product search.

Each vector is augmented with one coordinate that lifts it onto a common sphere. Its distance from a
probe (query vector) then decreases as their inner product increases (Bachrach et al., 2014), so a
score window corresponds to an annulus around the probe.

A node assigns each row to its nearest split point and stores the range of distances from each split
point to each subtree. By the triangle inequality, these ranges bound the distance from a probe to a
subtree, which is pruned if the bounds overlap none of the probe's annuli. Distances are used only
for pruning; leaves compare exact integer scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Annuli are widened by this fraction of the sphere's radius, well above any rounding error.
_TOLERANCE = 1e-6
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class Points:
    """Labelled vectors with their squared norms and the coordinates lifting them onto the sphere."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    lifts: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows) -> "Points":
        return Points(*(column[rows] for column in vars(self).values()))

    def scores(self, other: "Points") -> np.ndarray:
        """Return the exact pairwise inner products between these points and `other`."""
        return self.vectors @ other.vectors.T

    def distances(self, other: "Points") -> np.ndarray:
        """Return the pairwise distances between these points and `other` in the lifted space."""
        unlifted_sq_distances = (
            self.squares[:, None] + other.squares - 2.0 * self.scores(other)
        )
        return np.sqrt(
            np.maximum(unlifted_sq_distances, 0)
            + (self.lifts[:, None] - other.lifts) ** 2
        )


@dataclass(frozen=True)
class Sphere:
    """The bounding sphere, given by the maximum dimension and squared norm of the vectors."""

    dimensions: int
    square: float

    def points(self, rows: pa.Table | pa.RecordBatch, lifted: bool = True) -> Points:
        """Convert rows of `id`, `label` and `vector` to `Points`, zero-padding short vectors."""
        # Doubles multiply much faster, and are exact as long as no sum exceeds their precision.
        vectors = np.zeros(
            (len(rows), self.dimensions), float if self.square < 2**52 else np.int64
        )
        sizes = pc.list_value_length(rows["vector"]).to_numpy()
        vectors[np.arange(self.dimensions) < sizes[:, None]] = pc.list_flatten(
            rows["vector"]
        )
        squared_norms = np.einsum("ij,ij->i", vectors, vectors).astype(float)
        lifts = np.sqrt(np.maximum(self.square - squared_norms, 0)) * lifted
        return Points(
            rows["id"].to_numpy(),
            rows["label"].to_numpy(),
            vectors,
            squared_norms,
            lifts,
        )


class Search:
    """Tracks the top `count` rows in each score window for a batch of probes.

    A probe's `lows` and `highs` are the inclusive bounds of its windows. If `same_label` is set,
    the candidates are the other rows with the probe's label; otherwise they are the rows with a
    different label. Rows are ranked by descending score, then by row index. Once a window is full,
    its lower bound tightens to its lowest retained score.
    """

    _NO_ROW = np.iinfo(np.int64).max

    def __init__(
        self, sphere: Sphere, probes: pa.RecordBatch, count: int, same_label: bool
    ):
        self.probes = sphere.points(probes, lifted=False)
        self._sphere = sphere
        self._same_label = same_label
        window_counts = pc.list_value_length(probes["lows"]).to_numpy()
        is_used = np.arange(window_counts.max(initial=1)) < window_counts[:, None]
        lows = np.full(is_used.shape, 2**63 - 1)
        self._highs = np.zeros(is_used.shape, np.int64)
        lows[is_used], self._highs[is_used] = (
            probes["lows"].flatten(),
            probes["highs"].flatten(),
        )
        # Empty slots hold the window's lower bound and a sentinel row index that sorts last.
        self.scores = np.repeat(lows[:, :, None], count, axis=2)
        self.rows = np.full(self.scores.shape, self._NO_ROW)

    def meets(
        self, active: np.ndarray, min_distances: np.ndarray, max_distances: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the `active` probes with an annulus overlapping their distance range."""
        lows = self.scores[active, :, -1]
        highs = self._highs[active]
        squared_norm_sums = self.probes.squares[active, None] + self._sphere.square
        inner_radii, outer_radii = (
            np.sqrt(np.maximum(squared_norm_sums - 2.0 * score, 0))
            for score in (highs, lows)
        )
        margin = _TOLERANCE * np.sqrt(self._sphere.square)
        overlaps = (min_distances[:, None] <= outer_radii + margin) & (
            max_distances[:, None] >= inner_radii - margin
        )
        return (overlaps & (lows <= highs)).any(axis=1)

    def offer(self, active: np.ndarray, points: Points, rows: np.ndarray) -> None:
        """Score the given `rows` of `points` against the `active` probes and update the top rows."""
        probes = self.probes[active]
        candidates = points[rows]
        scores = probes.scores(candidates)
        min_scores = self.scores[active, :, -1].min(axis=1).astype(scores.dtype)
        probe_idx, row_idx = np.nonzero(scores >= min_scores[:, None])
        is_eligible = (
            probes.labels[probe_idx] == candidates.labels[row_idx]
        ) == self._same_label
        if self._same_label:
            is_eligible &= probes.ids[probe_idx] != candidates.ids[row_idx]
        probe_idx = probe_idx[is_eligible]
        row_idx = row_idx[is_eligible]
        pair_scores = scores[probe_idx, row_idx, None].astype(np.int64)
        probe_idx = active[probe_idx]
        row_idx = rows[row_idx, None]

        cutoffs = self.scores[probe_idx, :, -1]
        is_better = (pair_scores > cutoffs) | (pair_scores == cutoffs) & (
            row_idx < self.rows[probe_idx, :, -1]
        )
        pair_idx, window_idx = np.nonzero(
            is_better & (pair_scores <= self._highs[probe_idx])
        )
        if pair_idx.size:
            self._keep(
                probe_idx[pair_idx] * self._highs.shape[1] + window_idx,
                pair_scores[pair_idx, 0],
                row_idx[pair_idx, 0],
            )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the probe index, window index, score and row index of every result."""
        is_filled = self.rows != self._NO_ROW
        probe_idx, window_idx, _ = np.nonzero(is_filled)
        return probe_idx, window_idx, self.scores[is_filled], self.rows[is_filled]

    def _keep(self, windows: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> None:
        count = self.scores.shape[2]
        top_scores = self.scores.reshape(-1, count)
        top_rows = self.rows.reshape(-1, count)
        updated_windows = np.unique(windows)
        windows = np.append(windows, np.repeat(updated_windows, count))
        scores = np.append(scores, top_scores[updated_windows])
        rows = np.append(rows, top_rows[updated_windows])
        order = np.lexsort([rows, -scores, windows])
        top_idx = order[
            np.searchsorted(windows[order], updated_windows)[:, None] + np.arange(count)
        ]
        top_scores[updated_windows], top_rows[updated_windows] = (
            scores[top_idx],
            rows[top_idx],
        )


@dataclass
class Node:
    """A tree node. `rows` holds a leaf's rows, or an internal node's split points (one per child).

    `near` and `far` bound the distances from each of the parent's split points to this subtree.
    """

    rows: np.ndarray
    near: np.ndarray = field(default_factory=lambda: np.zeros(0))
    far: np.ndarray = field(default_factory=lambda: np.zeros(0))
    children: range = range(0)


class Tree:
    """A GNAT over rows of `id`, `label` and `vector`, stored as a node list with the root first.

    A leaf has at most `leaf_rows` rows, unless all of its vectors are identical.
    """

    def __init__(self, sphere: Sphere, rows: pa.Table, degree: int, leaf_rows: int):
        self.sphere = sphere
        self.points = sphere.points(rows.sort_by("id"))
        self.nodes = [Node(np.arange(len(rows)))]
        rng = np.random.default_rng(0)
        for node in self.nodes:
            if len(node.rows) > leaf_rows:
                self._split(node, degree, rng)

    def descend(self, points: Points) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Route `points` down the tree, breadth-first.

        Yields the index of each visited node below the root, the rows routed to it, and their
        distances to the parent's split points.
        """
        queue = [(0, np.arange(len(points)))]
        for node_idx, rows in queue:
            if not (node := self.nodes[node_idx]).children:
                continue
            distances = points[rows].distances(self.points[node.rows])
            nearest = distances.argmin(axis=1)
            for split_idx in np.unique(nearest):
                queue.append((node.children[split_idx], rows[nearest == split_idx]))
                yield *queue[-1], distances[nearest == split_idx]

    def open_leaves(self, search: Search) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf's index with the probes whose current windows cannot prune it."""
        all_probes = np.arange(len(search.probes))
        stack = [
            (0, all_probes, np.zeros(len(all_probes)), np.full(len(all_probes), np.inf))
        ]
        while stack:
            node_idx, active, min_distances, max_distances = stack.pop()
            node = self.nodes[node_idx]
            active = active[search.meets(active, min_distances, max_distances)]
            if not active.size:
                continue
            if not node.children:
                yield node_idx, active
                continue
            split_distances = search.probes[active].distances(self.points[node.rows])
            for child in node.children:
                near = self.nodes[child].near
                far = self.nodes[child].far
                min_distances = np.maximum(
                    near - split_distances, split_distances - far
                ).max(axis=1)
                stack.append(
                    (child, active, min_distances, (split_distances + far).min(axis=1))
                )

    def run(self, search: Search) -> Search:
        """Update `search` with the rows of every leaf that cannot be pruned, and return it."""
        for node_idx, active in self.open_leaves(search):
            rows = self.nodes[node_idx].rows
            for start in range(0, len(rows), _ROW_BATCH_SIZE):
                search.offer(active, self.points, rows[start : start + _ROW_BATCH_SIZE])
        return search

    def _split(self, node: Node, degree: int, rng: np.random.Generator) -> None:
        """Sample spread-out split points (as in k-means++) and assign each row to the nearest."""
        points = self.points[node.rows]
        splits = []
        distance_columns = []
        weights = np.ones(len(points))
        while len(splits) < degree and weights.any():
            splits.append(rng.choice(len(points), p=weights / weights.sum()))
            distance_columns.append(points.distances(points[splits[-1:]])[:, 0])
            sq_distances = distance_columns[-1] ** 2
            weights = (
                np.minimum(weights, sq_distances) if len(splits) > 1 else sq_distances
            )
        if len(splits) == 1:
            return
        distances = np.stack(distance_columns, axis=1)
        nearest = distances.argmin(axis=1)
        node.children = range(len(self.nodes), len(self.nodes) + len(splits))
        for split_idx in range(len(splits)):
            child_distances = distances[nearest == split_idx]
            self.nodes.append(
                Node(
                    node.rows[nearest == split_idx],
                    child_distances.min(axis=0),
                    child_distances.max(axis=0),
                )
            )
        node.rows = node.rows[splits]
