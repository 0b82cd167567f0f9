"""Pairwise correlations and multiple regression of the burnout score on other answers."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
)

from emberline.schemas import NUMERIC_ANSWERS
from emberline.vocabulary import RISK_FACTORS

OTHER_MEASURES = tuple(name for name in NUMERIC_ANSWERS if name != "burnout_score")

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_SINGULARITY_TOLERANCE = 1e-11


def compute_score_correlations(
    respondents_df: DataFrame, feature_cols: Sequence[str] = OTHER_MEASURES
) -> DataFrame:
    """Return Pearson's r with the burnout score and the OLS slope per work mode and feature.

    Constant columns are detected by comparing min and max, because a variance merged across
    tasks may be slightly non-zero due to floating-point error.
    """
    pairs_df = respondents_df.select(
        "work_mode",
        "burnout_score",
        posexplode(array(*feature_cols)).alias("answer", "x"),
    ).withColumn("y", when(isnotnull("x"), col("burnout_score")))
    moments_df = pairs_df.groupBy("work_mode", "answer").agg(
        expr("count(x) AS pair_count"),
        expr("covar_pop(x, y) AS xy"),
        expr("if(min(x) < max(x), var_pop(x), NULL) AS xx"),
        expr("if(min(y) < max(y), var_pop(y), NULL) AS yy"),
    )
    return moments_df.select(
        "work_mode",
        get(lit(list(feature_cols)), "answer").alias("driver"),
        "pair_count",
        expr("try_divide(xy, sqrt(xx * yy)) AS correlation"),
        expr("try_divide(if(yy IS NULL, 0, xy), xx) AS slope"),
    )


def fit_score_regression(
    respondents_df: DataFrame, factors: Sequence[str] = RISK_FACTORS, min_rows: int = 30
) -> DataFrame:
    """Fit an OLS regression of the burnout score on `factors` per work mode, one row per term.

    A single aggregation computes each mode's means and covariances, from which the coefficients
    are solved on the executors. Modes with too few complete rows or no unique solution are omitted.
    """
    columns = [*factors, "burnout_score"]
    covariance_exprs = (
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    moments_df = (
        respondents_df.dropna(subset=columns)
        .groupBy("work_mode")
        .agg(
            expr("count(*) AS rows_used"),
            expr(f"array({', '.join(f'avg({name})' for name in columns)}) AS means"),
            array(*(F.min(name) < F.max(name) for name in columns)).alias("varies"),
            expr(f"array({', '.join(covariance_exprs)}) AS covariances"),
        )
        .where(col("rows_used") >= min_rows)
    )

    def solve_ols(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            if not all(row.varies[:-1]):
                continue
            cov = np.zeros((len(columns), len(columns)))
            upper_indices = np.triu_indices(len(columns))
            cov[upper_indices] = cov.T[upper_indices] = row.covariances
            stddevs = np.sqrt(cov.diagonal()[:-1])
            correlations = cov[:-1, :-1] / np.outer(stddevs, stddevs)
            score_cov = cov[:-1, -1]
            if np.linalg.eigvalsh(correlations)[0] < _SINGULARITY_TOLERANCE:
                continue
            slopes = np.linalg.solve(correlations, score_cov / stddevs) / stddevs
            yield pd.DataFrame(
                {
                    "work_mode": row.work_mode,
                    "term": ["intercept", *factors],
                    "coefficient": [row.means[-1] - slopes @ row.means[:-1], *slopes],
                    "rows_used": row.rows_used,
                    "r_squared": (
                        slopes @ score_cov / cov[-1, -1] if row.varies[-1] else None
                    ),
                }
            )

    return moments_df.mapInPandas(
        solve_ols,
        "work_mode STRING, term STRING, coefficient DOUBLE, rows_used LONG, r_squared DOUBLE",
    )
