"""DuckDB SQL for the estimates that can be computed exactly."""

from emberline.queries.shared_sql import ANSWER_COLUMN_NAMES

_NON_NUMERIC_COLUMNS = """
    gender job_role company_size work_mode has_therapy burnout_score burnout_level
    seeks_professional_help""".split()

SCORE_CORRELATIONS = " UNION ALL ".join(
    f"""
    SELECT work_mode, '{name}' AS driver, count(x) AS pair_count,
           if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope
    FROM (SELECT work_mode, {name} AS x, if(x IS NULL, NULL, burnout_score) AS y FROM respondents)
    GROUP BY work_mode"""
    for name in ANSWER_COLUMN_NAMES
    if name not in _NON_NUMERIC_COLUMNS
)
