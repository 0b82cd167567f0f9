"""K-means clustering of respondents by workload, support and recovery."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, count, expr, when

from emberline.functions.draws import uniform
from emberline.operators.samples import sample_by_random_key
from emberline.schemas import DOUBLE, INT, LONG, record
from emberline.session import create_literal_df
from emberline.vocabulary import RESPONDENT_SEED, RISK_FACTORS

# K-means has converged when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02
_RESTARTS = 5


class ClusteringResult(NamedTuple):
    """Cluster assignments per respondent, and each cluster's size and means in original units."""

    members: DataFrame
    profiles: DataFrame


def cluster_working_conditions(
    respondents_df: DataFrame,
    num_clusters: int = 5,
    feature_cols: Sequence[str] = RISK_FACTORS,
    seed: int = RESPONDENT_SEED,
    start_sample: int = 10_000,
) -> ClusteringResult:
    """Cluster the respondents that have no nulls in `feature_cols`.

    Clusters are numbered by ascending mean burnout score. Features are scaled to unit variance so
    that none dominates because of its unit. Initial centroids are fitted on `start_sample`
    respondents, sampled by id hash, and then refined on the full dataset, so the result doesn't
    depend on the partitioning.
    """
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in feature_cols))
    complete = respondents_df.filter(is_complete)
    row_count, *scales = complete.selectExpr(
        "count(*)",
        *(
            f"if(min({c}) < max({c}), try_divide(1, stddev_pop({c})), 0)"
            for c in feature_cols
        ),
    ).first()
    axes = [
        f"{name} * {scale!r}D" for name, scale in zip(feature_cols, scales, strict=True)
    ]
    centres = np.zeros((1, len(axes)))
    if row_count:
        random_key = uniform(seed, "centres", "respondent_id")
        sample_df = sample_by_random_key(
            complete.select("respondent_id", *feature_cols), random_key, start_sample
        )
        points = sample_df.select(array(*map(expr, axes)).alias("point")).toArrow()[
            "point"
        ]
        initial_centres = _init_centroids(
            np.array(points.to_pylist()), num_clusters, seed
        )
        centres = _run_lloyd_iterations(
            initial_centres, partial(_compute_cluster_means, complete, axes)
        )

    assigned_df = respondents_df.withColumn(
        "centre", when(is_complete, _nearest_centroid(axes, centres))
    )
    profiles_df = _build_cluster_profiles(
        assigned_df.filter(is_complete), ["burnout_score", *feature_cols]
    )
    scaled_means = [
        f"{name}_avg * {scale!r}D"
        for name, scale in zip(feature_cols, scales, strict=True)
    ]
    # The profiles table has one row per cluster, so it is safe to broadcast.
    members_df = assigned_df.join(broadcast(profiles_df), "centre", "left").select(
        "respondent_id",
        is_complete.alias("complete"),
        "cluster_no",
        expr(_squared_distance_sql(axes, scaled_means)).alias("squared_distance"),
    )
    return ClusteringResult(members_df, profiles_df.drop("centre"))


def _run_lloyd_iterations(
    centres: np.ndarray, update_centres: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run Lloyd's algorithm to convergence. It terminates because each step reduces the inertia."""
    while True:
        previous_centres = centres
        centres = update_centres(centres)
        if (
            np.linalg.norm(centres - previous_centres, axis=1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            return centres


def _init_centroids(points: np.ndarray, num_clusters: int, seed: int) -> np.ndarray:
    """Return the centroids of the best of `_RESTARTS` k-means++ runs.

    Returns fewer than `num_clusters` centroids if there aren't enough distinct points.
    """
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def update_centres(centres: np.ndarray) -> np.ndarray:
        labels = squared_distances(centres).argmin(axis=1)
        means = centres.copy()
        for label in np.unique(labels):
            means[label] = points[labels == label].mean(axis=0)
        return means

    def fit() -> np.ndarray:
        centres = rng.choice(points, 1)
        while (
            len(centres) < num_clusters
            and (min_sq_dist := squared_distances(centres).min(axis=1)).any()
        ):
            centres = np.vstack(
                [centres, rng.choice(points, p=min_sq_dist / min_sq_dist.sum())]
            )
        return _run_lloyd_iterations(centres, update_centres)

    return min(
        (fit() for _ in range(_RESTARTS)),
        key=lambda candidate: squared_distances(candidate).min(axis=1).sum(),
    )


def _compute_cluster_means(
    complete: DataFrame, axes: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    means_df = complete.groupBy(_nearest_centroid(axes, centres)).agg(
        *(expr(f"avg({a})") for a in axes)
    )
    means = centres.copy()
    for label, *mean in means_df.collect():
        means[label] = mean
    return means


def _nearest_centroid(axes: Sequence[str], centres: np.ndarray) -> Column:
    candidates = (
        f"struct({_squared_distance_sql(axes, [f'{x!r}D' for x in centre])} AS gap, {label} AS centre)"
        for label, centre in enumerate(centres.tolist())
    )
    return expr(f"array_min(array({', '.join(candidates)})).centre")


def _squared_distance_sql(left: Sequence[str], right: Sequence[str]) -> str:
    return " + ".join(f"pow({a} - {b}, 2)" for a, b in zip(left, right, strict=True))


def _build_cluster_profiles(
    assigned_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return each cluster's size and means, numbered by ascending mean of the first measure."""
    rows = assigned_df.groupBy("centre").agg(count("*"), *map(avg, measures)).collect()
    sorted_rows = sorted(rows, key=lambda row: (row[2], row.centre))
    mean_fields = {f"{name}_avg": DOUBLE for name in measures}
    return create_literal_df(
        assigned_df.sparkSession,
        ((cluster_no, *row) for cluster_no, row in enumerate(sorted_rows, 1)),
        record(cluster_no=INT, centre=INT, respondents=LONG, **mean_fields),
    )
