"""DuckDB SQL for the input data quality checks."""

from emberline.queries.shared_sql import (
    ANSWER_COLUMN_NAMES,
    ANSWER_COLUMNS_SQL,
    CSV_LINES_CTE,
    WORK_MODES_SQL,
    PAGES_CTE,
    COMPANY_SIZES_SQL,
    SUPPORTED_ROLES_CTE,
)

SURVEY_HEADER_CHECK = f"""
WITH {CSV_LINES_CTE}, compared AS (
    SELECT file_id,
           [name FOR name IN {ANSWER_COLUMN_NAMES} IF NOT list_contains(names, name)] AS missing,
           [name FOR name IN names IF NOT list_contains({["", *ANSWER_COLUMN_NAMES]}, name)] AS extra
    FROM headers
)
SELECT file_id,
       coalesce(array_to_string(list_sort(missing), '|'), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(extra)), '|'), '') AS extra_columns,
       (SELECT count(*) FROM split
        WHERE split.file_id = compared.file_id AND NOT is_header AND line_text != '') AS data_lines,
       len(missing) = 0 AS accepted
FROM compared
"""

_NULL_CHECKS = " UNION ALL ".join(
    f"SELECT 'null_value', '{name}', '', 1 FROM survey WHERE {name} IS NULL"
    for name in ("job_role", "company_size", "work_mode", "burnout_score")
)

SURVEY_VALIDATION_GATE = f"""
WITH faults (finding, column_name, bad_value, stage) AS (
    {_NULL_CHECKS}
    UNION ALL
    SELECT 'unexpected_value', 'company_size', company_size, 2
    FROM survey WHERE company_size NOT IN {COMPANY_SIZES_SQL}
    UNION ALL
    SELECT 'unexpected_value', 'work_mode', work_mode, 3 FROM survey WHERE work_mode NOT IN {WORK_MODES_SQL}
)
SELECT finding, column_name, bad_value, count(*) AS bad_rows, stage,
       stage = (SELECT min(stage) FROM faults) AS stops_run
FROM faults GROUP BY finding, column_name, bad_value, stage
"""

COMPANY_FEED_VALIDATION = f"""
WITH {PAGES_CTE}
SELECT page_id, verdict, records, missing_columns, duplicate_ids, unknown_sizes FROM verdicts
"""

ROLE_COVERAGE = f"""
WITH {SUPPORTED_ROLES_CTE}, pairs AS (
    SELECT DISTINCT unnest(list_value{COMPANY_SIZES_SQL}) AS size, job_role AS role
    FROM survey WHERE job_role IS NOT NULL
), counted AS (
    SELECT size AS company_size, role AS job_role,
           (SELECT count(*) FROM supported s
            WHERE s.company_size = size AND s.job_role = role) AS company_count,
           (SELECT count(*) FROM survey s
            WHERE s.company_size = size AND s.job_role = role) AS survey_rows
    FROM pairs
)
SELECT *, company_count = 0 AS is_gap FROM counted
"""

ENRICHMENT_VIOLATIONS = """
SELECT respondent_id, company_id, r.company_size, c.company_size AS company_size_company,
       company_alias IS NULL AS unmatched,
       r.company_size IS DISTINCT FROM c.company_size AS size_mismatch,
       latitude IS NULL OR longitude IS NULL AS missing_coordinates
FROM respondents r LEFT JOIN companies c USING (company_id)
WHERE unmatched OR size_mismatch OR missing_coordinates
"""

DUPLICATE_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           count(*) AS distinct_keys, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
           count(*) FILTER (n > 1) AS repeated_keys,
           count(*) FILTER (variants > 1) AS conflicting_keys
    FROM (
        SELECT sum(copies) AS n, count(*) AS variants
        FROM (SELECT {columns}, count(*) AS copies FROM {table} GROUP BY ALL) GROUP BY {key}
    )"""
    for table, columns, key in [
        ("survey", ANSWER_COLUMNS_SQL, ANSWER_COLUMNS_SQL),
        ("respondents", "*", "respondent_id"),
        ("response_feed", "*", "respondent_id, submitted_at"),
        ("companies", "*", "company_id"),
        ("interventions", "*", "intervention_id"),
        ("monthly_operations", "*", "company_id, period_month"),
    ]
)

VALUE_DISTRIBUTIONS = """
SELECT column_name, column_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value)::INT
           AS frequency_rank
FROM (UNPIVOT survey ON company_size, work_mode, burnout_level
      INTO NAME column_name VALUE column_value)
GROUP BY column_name, column_value
"""
