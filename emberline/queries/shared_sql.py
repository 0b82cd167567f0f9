"""Shared SQL fragments that the tests run in DuckDB, against views named after the tables.

This reference SQL favors simplicity over scalability and deliberately shares no constants with
the Spark code under test.
"""

ANSWER_COLUMNS_SQL = """
    age, gender, job_role, experience_years, company_size, work_mode, work_hours_per_week,
    overtime_hours, meetings_per_day, deadlines_missed, job_satisfaction, manager_support,
    work_life_balance, sleep_hours, physical_activity_days, screen_time_hours, caffeine_intake,
    social_support_score, has_therapy, stress_level, anxiety_score, depression_score,
    burnout_score, burnout_level, seeks_professional_help"""
ANSWER_COLUMN_NAMES = [name.strip() for name in ANSWER_COLUMNS_SQL.split(",")]

COMPANY_COLUMNS_SQL = """
    company_id, company_alias, company_size, supported_roles, primary_segment, remote_policy,
    country, city, region, latitude, longitude, timezone"""
COMPANY_COLUMN_NAMES = [name.strip() for name in COMPANY_COLUMNS_SQL.split(",")]

COMPANY_SIZES_SQL = "('Startup', 'Mid-size', 'Large', 'MNC')"
WORK_MODES_SQL = "('Remote', 'Hybrid', 'Onsite')"
IS_ACTIVE = "status IN ('Active', 'Planned')"

WORKING_CONDITION_AVERAGES = """
    avg(work_hours_per_week) AS work_hours_avg, avg(overtime_hours) AS overtime_avg,
    avg(manager_support) AS manager_support_avg, avg(work_life_balance) AS work_life_balance_avg,
    avg(sleep_hours) AS sleep_hours_avg"""

EXPERIENCE_GROUP = """
    CASE WHEN experience_years > 8 THEN '9+ muy experimentada'
         WHEN experience_years > 5 THEN '6-8 senior'
         WHEN experience_years > 2 THEN '3-5 intermedia'
         WHEN experience_years > -0.01 THEN '0-2 junior' END"""


def threshold_sql(table: str, fraction: str = "0.75") -> str:
    """Return SQL for a burnout score percentile, rounded to avoid floating-point drift on ties."""
    return f"(SELECT round(quantile_cont(burnout_score, {fraction}), 12) FROM {table})"


def parse_month_sql(column: str) -> str:
    """Return SQL that parses a `yyyy-MM` string to the first day of the month, or null if invalid."""
    is_month = f"regexp_full_match({column}, '[0-9]{{4}}-(0[1-9]|1[0-2])')"
    return f"CASE WHEN {is_month} THEN try_cast({column} || '-01' AS DATE) END"


def intervention_metrics_sql(table: str) -> str:
    """Return SQL that aggregates intervention metrics per company."""
    return f"""
    SELECT company_id, count(*) AS interventions_total,
           count(*) FILTER ({IS_ACTIVE}) AS active_interventions,
           coalesce(sum(monthly_cost) FILTER ({IS_ACTIVE}), 0) AS planned_monthly_cost,
           coalesce(avg(coverage_percent) FILTER ({IS_ACTIVE}), 0) AS avg_intervention_coverage,
           coalesce(max(expected_impact), 0) AS max_expected_impact
    FROM {table} WHERE company_id IS NOT NULL GROUP BY company_id"""


FLAGGED_CTE = f"""flagged AS (
    SELECT *, (burnout_score >= {threshold_sql("respondents")})::INT AS flag FROM respondents
)"""

COMPANY_DISPLAY_CTE = """shown AS (
    SELECT company_id, company_alias, company_size, country, city, latitude, longitude
    FROM companies
    WHERE company_alias IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL
)"""

CONTEXT_CTE = f"""context AS (
    SELECT company_id,
           coalesce(interventions_total, 0) AS interventions_total,
           coalesce(active_interventions, 0) AS active_interventions,
           coalesce(planned_monthly_cost, 0) AS planned_monthly_cost,
           coalesce(avg_intervention_coverage, 0) AS avg_intervention_coverage,
           coalesce(max_expected_impact, 0) AS max_expected_impact,
           means.* EXCLUDE (company_id)
    FROM ({intervention_metrics_sql("interventions")})
    FULL JOIN (
        SELECT company_id, avg(avg_meetings_per_week) AS avg_meetings_per_week,
               avg(avg_overtime_hours) AS avg_operational_overtime,
               avg(deadline_pressure_index) AS deadline_pressure_index,
               avg(absenteeism_rate) AS absenteeism_rate,
               avg(turnover_risk_rate) AS turnover_risk_rate,
               avg(pulse_engagement_score) AS pulse_engagement_score
        FROM monthly_operations GROUP BY company_id
    ) means USING (company_id)
)"""

METRICS_CTE = f"""{FLAGGED_CTE}, {CONTEXT_CTE}, metrics AS (
    SELECT *
    FROM (
        FROM (
            SELECT company_id, company_alias, company_size, country, city, region, latitude,
                   longitude, remote_policy, primary_segment
            FROM companies
        ) WHERE COLUMNS(*) IS NOT NULL
    )
    JOIN (
        SELECT company_id, count(*) AS respondents, avg(burnout_score) AS burnout_score_avg,
               avg(flag) AS high_burnout_risk_rate, {WORKING_CONDITION_AVERAGES}
        FROM flagged GROUP BY company_id
    ) USING (company_id)
    LEFT JOIN context USING (company_id)
)"""

SUPPORTED_ROLES_CTE = """supported AS (
    SELECT DISTINCT company_id, company_size,
           unnest(string_split(supported_roles, '|')) AS job_role,
           company_alias IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS is_usable
    FROM companies
)"""

VALID_SUBMISSIONS_CTE = f"""valid AS (
    SELECT DISTINCT * FROM response_feed
    WHERE company_id IS NOT NULL AND job_role IS NOT NULL AND burnout_score IS NOT NULL
      AND company_size IN {COMPANY_SIZES_SQL} AND work_mode IN {WORK_MODES_SQL}
)"""

CURRENT_INTERVENTIONS_CTE = """current AS (
    SELECT *, NULL::BIGINT AS change_id
    FROM interventions ANTI JOIN intervention_changes USING (intervention_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, is_delete) FROM intervention_changes
    QUALIFY NOT is_delete AND 1 = row_number() OVER (
        PARTITION BY intervention_id ORDER BY changed_at DESC, change_id DESC)
)"""

_RECORD_FIELDS = ", ".join(
    (
        f"CASE WHEN json_type(item -> '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
        f" THEN (item ->> '{name}')::DOUBLE END AS {name}"
        if name in ("latitude", "longitude")
        else f"item ->> '{name}' AS {name}"
    )
    for name in COMPANY_COLUMN_NAMES
)

PAGES_CTE = f"""arrays AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
                   THEN json_extract(try_cast(body AS JSON), '$[*]') END AS items
    FROM company_feed
), findings AS (
    SELECT page_id, len(items) AS records,
           coalesce(array_to_string([
               name FOR name IN {sorted(COMPANY_COLUMN_NAMES)}
               IF NOT list_contains(flatten([json_keys(item) FOR item IN items]), name)
           ], '|'), '') AS missing_columns,
           len(items) - list_unique([item ->> 'company_id' FOR item IN items])::BIGINT
               AS duplicate_ids,
           len([1 FOR item IN items IF coalesce(item ->> 'company_size', '') NOT IN {COMPANY_SIZES_SQL}])
               AS unknown_sizes
    FROM arrays
    WHERE len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
), verdicts AS (
    SELECT *, CASE WHEN body IS NULL THEN 'fetch_failed'
                   WHEN records IS NULL THEN 'malformed'
                   WHEN missing_columns != '' THEN 'missing_columns'
                   WHEN duplicate_ids > 0 THEN 'duplicate_ids'
                   WHEN unknown_sizes > 0 THEN 'unknown_sizes' ELSE 'ok' END AS verdict
    FROM arrays LEFT JOIN findings USING (page_id)
), served AS (
    SELECT {_RECORD_FIELDS}, page_id, source_url AS company_source
    FROM (SELECT *, unnest(items) AS item FROM verdicts WHERE verdict = 'ok')
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY fetched_at DESC, page_id DESC) = 1
)"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

CSV_LINES_CTE = f"""split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
               CASE WHEN field ^@ '"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
           ] END AS fields
    FROM survey_lines
), headers AS (
    SELECT file_id, coalesce(fields, []) AS names FROM split WHERE is_header
)"""
