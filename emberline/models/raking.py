"""Raking weights that match linked respondents to a broader sample by company size and work mode."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emberline.schemas import BOOLEAN, DOUBLE, LONG, STRING, record
from emberline.session import create_literal_df, run_concurrently
from emberline.vocabulary import COMPANY_SIZES, WORK_MODES

_WEIGHTS_SCHEMA = record(
    company_size=STRING,
    work_mode=STRING,
    respondents=LONG,
    weight=DOUBLE,
    weighted_share=DOUBLE,
    converged=BOOLEAN,
)


def compute_raking_weights(
    respondents_df: DataFrame,
    population_df: DataFrame,
    tolerance: float = 1e-9,
    max_iterations: int = 200,
) -> DataFrame:
    """Compute weights per company size and work mode so that both margins match `population_df`.

    Spark aggregates each table to counts by the four known sizes and three known modes. Iterative
    proportional fitting then runs on those twelve cells on the driver.
    """
    spark = respondents_df.sparkSession
    counts, target_counts = run_concurrently(
        spark,
        lambda: _collect_cell_counts(respondents_df),
        lambda: _collect_cell_counts(population_df),
    )
    shares, converged = _fit_margins(
        _normalize_counts(counts),
        _normalize_counts(target_counts),
        tolerance,
        max_iterations,
    )
    weights = _safe_divide(shares * counts.sum(), counts)
    rows = (
        (
            COMPANY_SIZES[cell[0]],
            WORK_MODES[cell[1]],
            count,
            weights[cell],
            shares[cell],
            converged,
        )
        for cell, count in np.ndenumerate(counts)
        if count
    )
    return create_literal_df(spark, rows, _WEIGHTS_SCHEMA)


def _collect_cell_counts(df: DataFrame) -> np.ndarray:
    is_known = col("company_size").isin(*COMPANY_SIZES) & col("work_mode").isin(
        *WORK_MODES
    )
    counts_df = df.filter(is_known).groupBy("company_size", "work_mode").count()
    counts = np.zeros((len(COMPANY_SIZES), len(WORK_MODES)), dtype=np.int64)
    for size, mode, count in counts_df.collect():
        counts[COMPANY_SIZES.index(size), WORK_MODES.index(mode)] = count
    return counts


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(numerator.shape), where=denominator > 0
    )


def _normalize_counts(cells: np.ndarray) -> np.ndarray:
    return _safe_divide(cells, cells.sum())


def _fit_margins(
    shares: np.ndarray, target_shares: np.ndarray, tolerance: float, max_iterations: int
) -> tuple[np.ndarray, bool]:
    """Run iterative proportional fitting; return the shares and whether both margins converged."""
    margins = {axis: target_shares.sum(axis, keepdims=True) for axis in (1, 0)}
    for _ in range(max_iterations):
        for axis, target_margin in margins.items():
            shares = _normalize_counts(
                shares * _safe_divide(target_margin, shares.sum(axis, keepdims=True))
            )
        errors = (
            abs(shares.sum(axis, keepdims=True) - margins[axis]).max()
            for axis in margins
        )
        if target_shares.any() and max(errors) <= tolerance:
            return shares, True
    return shares, False
