"""DuckDB SQL for the batch jobs."""

from emberline.queries.shared_sql import (
    ANSWER_COLUMN_NAMES,
    ANSWER_COLUMNS_SQL,
    CONTEXT_CTE,
    CSV_LINES_CTE,
    EXPERIENCE_GROUP,
    FLAGGED_CTE,
    METRICS_CTE,
    WORK_MODES_SQL,
    PAGES_CTE,
    COMPANY_SIZES_SQL,
    SUPPORTED_ROLES_CTE,
    threshold_sql,
)

# Expected ETL output, excluding the columns that depend on the random company assignment.
ACCEPTED_ANSWERS = f"""
WITH {SUPPORTED_ROLES_CTE}, accepted AS (
    FROM survey SEMI JOIN (FROM supported WHERE is_usable) USING (company_size, job_role)
    WHERE burnout_score IS NOT NULL AND company_size IN {COMPANY_SIZES_SQL} AND work_mode IN {WORK_MODES_SQL}
)
SELECT printf('RSP-%06d', row_number() OVER (ORDER BY source_row)) AS respondent_id, {ANSWER_COLUMNS_SQL},
       (burnout_score >= {threshold_sql("accepted")})::INT AS high_burnout_risk
FROM accepted
"""

_TEXTS = ("gender", "job_role", "company_size", "work_mode", "burnout_level")
_INTEGER = ("INT", "[-+]?[0-9]+")
_DECIMAL = ("DOUBLE", "[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?")
_NUMBERS = {
    name: _INTEGER if name in ("has_therapy", "seeks_professional_help") else _DECIMAL
    for name in ANSWER_COLUMN_NAMES
    if name not in _TEXTS
}
_BY_HEADER = ", ".join(
    f"cells[list_position(names, '{name}')] AS {name}" for name in ANSWER_COLUMN_NAMES
)
_AS_NUMBERS = ", ".join(
    f"try_cast({name} AS {sql_type}) AS {name}"
    for name, (sql_type, _) in _NUMBERS.items()
)
_ARE_NUMBERS = " AND ".join(
    f"({name} IS NULL OR regexp_full_match({name}, ' *{pattern} *')"
    f" AND isfinite(try_cast({name} AS {sql_type})))"
    for name, (sql_type, pattern) in _NUMBERS.items()
)

SURVEY_CSV_INGEST = f"""
WITH {CSV_LINES_CTE}, fitting AS (
    SELECT file_id, line_no, names, [
        CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NaN', 'nan', 'NULL',
                                'null', 'None') THEN field END FOR field IN fields
    ] AS cells
    FROM split JOIN headers USING (file_id)
    WHERE NOT is_header AND len(fields) = len(names) AND list_has_all(names, {ANSWER_COLUMN_NAMES})
)
SELECT * REPLACE ({_AS_NUMBERS})
FROM (SELECT file_id, line_no, {_BY_HEADER} FROM fitting)
WHERE {_ARE_NUMBERS}
"""

COMPANY_FEED_LOAD = f"WITH {PAGES_CTE} SELECT * FROM served"

QUALITY_REPORT_GATE = f"""
WITH {FLAGGED_CTE}
SELECT count(*) AS respondent_rows,
       (SELECT count(*) FROM companies) AS company_aliases,
       (SELECT count(*) FROM interventions) AS intervention_rows,
       (SELECT count(*) FROM monthly_operations) AS operation_rows,
       (SELECT count(DISTINCT period_month) FROM monthly_operations) AS operation_months,
       round_even({threshold_sql("respondents")} * 1e4, 0) / 1e4 AS burnout_risk_threshold_p75,
       round_even(avg(flag) * 1e4, 0) / 1e4 AS high_burnout_risk_rate,
       count(DISTINCT respondent_id) = count(*) AS respondent_id_unique,
       count(*) FILTER (company_alias IS NULL) AS unmatched_rows,
       count(*) FILTER (f.company_size IS DISTINCT FROM c.company_size) AS company_size_mismatches,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS missing_coordinates,
       respondent_id_unique AND unmatched_rows + company_size_mismatches + missing_coordinates = 0
           AS publishable
FROM flagged f LEFT JOIN companies c USING (company_id)
"""

CONTEXT_TABLES_PUBLISH = """
SELECT 'wellbeing_interventions' AS table_name, company_id, count(*) AS row_count,
       min(start_month) AS first_month, max(start_month) AS last_month,
       sum(monthly_cost) AS control_sum
FROM interventions GROUP BY company_id
UNION ALL
SELECT 'company_monthly_operations', company_id, count(*), min(period_month), max(period_month),
       sum(avg_overtime_hours)
FROM monthly_operations GROUP BY company_id
"""

ENRICHED_RESPONDENTS = f"""
WITH {FLAGGED_CTE}, {CONTEXT_CTE}, catalogue AS (
    SELECT * RENAME (company_size AS company_size_company) FROM companies
)
SELECT respondent_id, {ANSWER_COLUMNS_SQL}, flag AS high_burnout_risk, {EXPERIENCE_GROUP} AS experience_group,
       company_id, catalogue.* EXCLUDE (company_id), context.* EXCLUDE (company_id),
       coalesce(flag = 1 AND active_interventions = 0, false)::INT AS intervention_gap
FROM flagged LEFT JOIN catalogue USING (company_id) LEFT JOIN context USING (company_id)
"""

COMPANY_METRICS = f"WITH {METRICS_CTE} SELECT * FROM metrics"
