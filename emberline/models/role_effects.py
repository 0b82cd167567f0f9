"""Two-way fixed-effects model of burnout scores by company and job role.

Given the role effects, each company's value is a simple mean. Eliminating the company values
leaves a linear system in the role effects, which is solved by the conjugate gradient method with
all vectors stored in DataFrames.

This yields the minimum-norm solution, weighted by respondent count. Its mean role effect is zero
within each connected component of the company-role graph, so the components don't need to be
computed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from emberline.errors import ConvergenceError
from emberline.operators.joins import lookup
from emberline.storage.scratch import stage

_SQUARED_ERROR_SQL = "error * error / people"


class RoleEffects(NamedTuple):
    """Fitted values for every company and role, and the number of solver iterations."""

    values: DataFrame
    iterations: int


def fit_company_role_effects(
    respondents_df: DataFrame, tolerance: float = 1e-11, max_iterations: int = 1000
) -> RoleEffects:
    """Fit score = company value + role value - overall mean by least squares.

    The fit converges when the respondent-weighted root mean square of the roles' mean residuals
    is within `tolerance`. Raises `ConvergenceError` if that takes more than `max_iterations`.
    """
    cells = stage(
        respondents_df.groupBy("company_id", "job_role").agg(
            count("*").alias("people"), avg("burnout_score").alias("score")
        )
    )
    effects_df, iterations = _solve_role_effects(cells, tolerance, max_iterations)
    overall_mean = cells.agg(expr("sum(people * score) / sum(people)")).scalar()
    fitted_df = lookup(cells, effects_df, "job_role")
    agg_exprs = [
        expr("sum(people) AS respondents"),
        expr("sum(people * score) / sum(people) AS raw_avg"),
        expr("sum(people * effect) / sum(people) AS role_effect"),
    ]
    adjusted_avgs = {
        ("company", "company_id"): col("raw_avg") - col("role_effect"),
        ("role", "job_role"): overall_mean + col("role_effect"),
    }
    company_df, role_df = (
        fitted_df.groupBy(lit(factor).alias("factor"), col(key).alias("factor_value"))
        .agg(*agg_exprs)
        .withColumn("adjusted_avg", adjusted_avg)
        .drop("role_effect")
        for (factor, key), adjusted_avg in adjusted_avgs.items()
    )
    return RoleEffects(company_df.union(role_df), iterations)


def _sum_residuals_by_role(cells: DataFrame, value_col: str) -> DataFrame:
    """Demean `value_col` within each company and sum the weighted residuals by role as `excess`."""
    means_df = cells.groupBy("company_id").agg(
        expr(f"sum(people * {value_col}) / sum(people) AS mean")
    )
    return (
        lookup(cells, means_df, "company_id", "inner")
        .groupBy("job_role")
        .agg(
            expr("sum(people) AS people"),
            expr(f"sum(people * ({value_col} - mean)) AS excess"),
        )
    )


def _collect_sum(df: DataFrame, sql_expr: str) -> float:
    return df.selectExpr(f"sum({sql_expr})").first()[0] or 0.0


def _solve_role_effects(
    cells: DataFrame, tolerance: float, max_iterations: int
) -> tuple[DataFrame, int]:
    """Run preconditioned conjugate gradient; return each role's `effect` and the iteration count."""
    state_df = stage(_sum_residuals_by_role(cells, "score")).selectExpr(
        "job_role",
        "people",
        "excess AS error",
        "excess / people AS direction",
        "0D AS effect",
    )
    threshold = tolerance**2 * _collect_sum(state_df, "people")
    squared_error = _collect_sum(state_df, _SQUARED_ERROR_SQL)
    iterations = 0
    while squared_error > threshold:
        if iterations == max_iterations:
            raise ConvergenceError(
                f"the role effects didn't converge in {iterations} iterations"
            )
        directions_df = lookup(
            cells, state_df.select("job_role", "direction"), "job_role"
        )
        state_df = stage(
            state_df.join(
                _sum_residuals_by_role(directions_df, "direction").drop("people"),
                "job_role",
            )
        )
        step_size = squared_error / _collect_sum(state_df, "direction * excess")
        direction = col("direction")
        state_df = state_df.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "error": col("error") - step_size * col("excess"),
            }
        ).drop("excess")
        prev_squared_error = squared_error
        squared_error = _collect_sum(state_df, _SQUARED_ERROR_SQL)
        next_direction = (
            col("error") / col("people")
            + squared_error / prev_squared_error * direction
        )
        state_df = state_df.withColumn("direction", next_direction)
        iterations += 1
    return state_df.select("job_role", "effect"), iterations
