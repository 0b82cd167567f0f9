"""DuckDB SQL for the report datasets, each using its default filter selection."""

from emberline.queries.shared_sql import (
    WORKING_CONDITION_AVERAGES,
    CONTEXT_CTE,
    EXPERIENCE_GROUP,
    FLAGGED_CTE,
    COMPANY_DISPLAY_CTE,
)

_IS_REMOTE_OR_HYBRID = "work_mode IN ('Remote', 'Hybrid')"
_RISK_DELTA_PP = "100 * (avg(flag) - (SELECT avg(flag) FROM seen))"


def _filtered_view_cte(condition: str = "true") -> str:
    return f"{FLAGGED_CTE}, {COMPANY_DISPLAY_CTE}, seen AS (SELECT * FROM flagged WHERE {condition})"


def _per_company_cte(condition: str = "true") -> str:
    return f"""{_filtered_view_cte(condition)}, {CONTEXT_CTE}, per_company AS (
    SELECT * FROM shown JOIN (
        SELECT company_id, count(*) AS respondents, avg(flag) AS high_risk_rate,
               avg(burnout_score) AS burnout_avg, {WORKING_CONDITION_AVERAGES}, {_RISK_DELTA_PP} AS risk_delta_pp
        FROM seen GROUP BY company_id
    ) USING (company_id)
)"""


def _build_filter_predicate(roles: str, levels: str, statuses: str) -> str:
    return f"""
    company_size IN ('Mid-size', 'Large', 'MNC') AND job_role IN ({roles}) AND {_IS_REMOTE_OR_HYBRID}
    AND burnout_level IN ({levels})
    AND company_id IN (SELECT company_id FROM companies WHERE country IN ('Valdoria', 'Marenza'))
    AND (company_id IN (SELECT company_id FROM interventions WHERE status IN ({statuses}))
         OR NOT EXISTS (FROM interventions))"""


_UNDER_PREVENTION_FILTER = _build_filter_predicate(
    "'DevOps', 'Data Scientist', 'Software Engineer'", "'Low', 'Moderate'", "'Active'"
)
_AWAITING_ACTION_FILTER = _build_filter_predicate(
    "'Backend Developer', 'DevOps', 'Software Engineer'",
    "'Moderate', 'High'",
    "'Planned', 'Paused'",
)

_STATUS_LABEL = """
    CASE status WHEN 'Active' THEN 'Activa' WHEN 'Planned' THEN 'Planificada'
                WHEN 'Completed' THEN 'Completada' WHEN 'Paused' THEN 'Pausada' ELSE status END"""

_TYPE_LABEL = """
    CASE intervention_type
        WHEN 'Manager enablement' THEN 'Liderazgo y soporte manager'
        WHEN 'Meeting load reduction' THEN 'Reduccion de reuniones'
        WHEN 'Focus time program' THEN 'Tiempo protegido de foco'
        WHEN 'Mental health support' THEN 'Apoyo en salud mental'
        WHEN 'Overtime control' THEN 'Control de horas extra'
        WHEN 'Recovery and sleep campaign' THEN 'Recuperacion y descanso'
        WHEN 'Workload triage' THEN 'Priorizacion de carga'
        WHEN 'Flexible schedule reset' THEN 'Ajuste de flexibilidad horaria'
        ELSE intervention_type END"""


def _dataset_row_counts_sql(condition: str, status_condition: str) -> str:
    return f"""
WITH {_per_company_cte(condition)}
SELECT 'view_kpis' AS dataset, 1::BIGINT AS row_count
UNION ALL SELECT 'risk_vs_response', count(*) FROM per_company
UNION ALL SELECT 'investment_vs_risk', count(*) FROM per_company
UNION ALL SELECT 'top_risk_companies', least(count(*), 12) FROM per_company
UNION ALL SELECT 'executive_table', least(count(*), 50) FROM per_company
UNION ALL SELECT 'level_composition', count(DISTINCT (company_id, burnout_level))
          FROM seen SEMI JOIN shown USING (company_id) WHERE burnout_level IS NOT NULL
UNION ALL SELECT 'monthly_trend', 3 * count(DISTINCT period_month)
          FROM monthly_operations SEMI JOIN seen USING (company_id)
UNION ALL SELECT 'action_mix', count(DISTINCT ({_TYPE_LABEL}, {_STATUS_LABEL}))
          FROM interventions SEMI JOIN seen USING (company_id)
          WHERE intervention_type IS NOT NULL AND {status_condition}
UNION ALL SELECT 'role_risk', count(DISTINCT job_role) FROM seen
UNION ALL SELECT 'role_mode_matrix', count(DISTINCT job_role) FROM seen
UNION ALL SELECT 'experience_risk', count(DISTINCT coalesce({EXPERIENCE_GROUP}, '')) FROM seen
UNION ALL SELECT 'recovery_profile', count(DISTINCT (company_alias, company_size, country, city))
          FROM companies SEMI JOIN seen USING (company_id)
          WHERE company_alias IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL
UNION ALL SELECT 'driver_contrast', if(count(*) > 0, 6, 0) FROM seen
UNION ALL SELECT 'stress_sample', least(count(*), 6000) FROM seen
"""


DASHBOARD_REPORT = _dataset_row_counts_sql(
    _UNDER_PREVENTION_FILTER, "status = 'Active'"
)
DASHBOARD_REPORT_UNFILTERED = _dataset_row_counts_sql("true", "status IS NOT NULL")

FILTER_OPTIONS = f"""
WITH offered (filter_name, option_value, option_label) AS (
    SELECT name, value, value
    FROM (UNPIVOT respondents ON company_size, job_role, work_mode, burnout_level)
    UNION SELECT 'country', country, country FROM companies SEMI JOIN respondents USING (company_id)
    UNION SELECT 'intervention_status', status, {_STATUS_LABEL} FROM interventions
)
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value)::INT AS option_order
FROM offered WHERE option_value IS NOT NULL
"""

FILTERED_VIEW = f"""
WITH {_filtered_view_cte(_AWAITING_ACTION_FILTER)}
SELECT respondent_id, company_id, company_alias, country, seen.company_size, job_role, work_mode,
       burnout_level, burnout_score, flag AS high_burnout_risk
FROM seen JOIN companies USING (company_id)
"""

VIEW_KPIS = f"""
WITH {_per_company_cte(_IS_REMOTE_OR_HYBRID)}, figures AS (
    SELECT (SELECT count(*) FROM respondents) AS total_rows, count(*) AS view_rows,
           coalesce(100 * avg(flag), 0) AS high_risk_pct,
           coalesce(100 * avg(if(active_interventions = 0, flag, 0)), 0) AS gap_pct,
           (SELECT coalesce(sum(planned_monthly_cost), 0)
            FROM per_company JOIN context USING (company_id)) AS monthly_investment
    FROM seen LEFT JOIN context USING (company_id)
)
SELECT *, replace(format('{{:,}}', view_rows), ',', '.') AS rows_text,
       printf('%.1f%%', high_risk_pct) AS risk_text, printf('%.1f%%', gap_pct) AS gap_text,
       printf('$%.0fk', monthly_investment / 1000) AS investment_text
FROM figures
"""

_MATCHES_SAVED_FILTERS = " AND ".join(
    f"(coalesce(len({filter_column}), 0) = 0 OR list_has_any({filter_column}, {row_values}))"
    for filter_column, row_values in [
        ("company_sizes", "[company_size]"),
        ("job_roles", "[job_role]"),
        ("work_modes", "[work_mode]"),
        ("countries", "[country]"),
        ("burnout_levels", "[burnout_level]"),
        ("chosen_statuses", "statuses"),
    ]
)

SAVED_VIEW_KPIS = f"""
WITH {FLAGGED_CTE}, {COMPANY_DISPLAY_CTE}, {CONTEXT_CTE}, people AS (
    SELECT flagged.*, country, statuses, if(active_interventions = 0, flag, 0) AS gap
    FROM flagged LEFT JOIN companies USING (company_id) LEFT JOIN context USING (company_id)
    LEFT JOIN (
        SELECT company_id, list(DISTINCT status) AS statuses FROM interventions GROUP BY company_id
    ) USING (company_id)
), selections AS (
    SELECT *, if(EXISTS (FROM interventions), intervention_statuses, []) AS chosen_statuses
    FROM saved_views
), members AS (
    SELECT view_id, company_id, flag, gap FROM selections JOIN people ON {_MATCHES_SAVED_FILTERS}
), spending AS (
    SELECT view_id, sum(planned_monthly_cost) AS cost
    FROM (SELECT DISTINCT view_id, company_id FROM members)
    JOIN shown USING (company_id) JOIN context USING (company_id)
    GROUP BY view_id
)
SELECT view_id, count(flag) AS view_rows, coalesce(avg(flag), 0) AS high_risk_rate,
       coalesce(avg(gap), 0) AS gap_rate, coalesce(max(cost), 0) AS monthly_investment
FROM saved_views LEFT JOIN members USING (view_id) LEFT JOIN spending USING (view_id)
GROUP BY view_id
"""

ROLE_RISK = f"""
WITH {_filtered_view_cte(_IS_REMOTE_OR_HYBRID)}
SELECT job_role, count(*) AS respondents, avg(flag) AS high_risk_rate, {_RISK_DELTA_PP} AS risk_delta_pp,
       row_number() OVER (ORDER BY avg(flag), job_role)::INT AS display_order
FROM seen GROUP BY job_role
"""

EXPERIENCE_RISK = f"""
WITH {FLAGGED_CTE}, banded AS (SELECT *, {EXPERIENCE_GROUP} AS experience_group FROM flagged)
SELECT coalesce(strpos('0369', experience_group[1]), 5)::INT AS band_order, experience_group,
       count(*) AS respondents, avg(flag) AS high_risk_rate, avg(burnout_score) AS burnout_avg
FROM banded GROUP BY experience_group
"""

ROLE_MODE_RISK = f"""
WITH {_filtered_view_cte()}
SELECT job_role, work_mode, count(*) AS respondents, avg(flag) AS high_risk_rate,
       avg(work_hours_per_week) AS work_hours_avg, avg(overtime_hours) AS overtime_avg,
       {_RISK_DELTA_PP} AS risk_delta_pp
FROM seen GROUP BY job_role, work_mode
"""

ROLE_MODE_MATRIX = f"""
WITH {_filtered_view_cte("company_id IN (SELECT company_id FROM companies WHERE country = 'Valdoria')")}
SELECT job_role, max(delta) FILTER (work_mode = 'Hybrid') AS hybrid,
       max(delta) FILTER (work_mode = 'Onsite') AS onsite,
       max(delta) FILTER (work_mode = 'Remote') AS remote
FROM (SELECT job_role, work_mode, {_RISK_DELTA_PP} AS delta FROM seen GROUP BY job_role, work_mode)
GROUP BY job_role
"""

_CONTRASTS = " UNION ALL ".join(
    f"""
    SELECT '{label}' AS driver, '{category}' AS story, avg({column}) FILTER (flag = 1) AS flagged_avg,
           avg({column}) FILTER (flag = 0) AS other_avg, flagged_avg - other_avg AS delta
    FROM seen HAVING count(*) > 0"""
    for label, column, category in [
        ("Balance vida-trabajo", "work_life_balance", "recuperacion"),
        ("Horas de sueno", "sleep_hours", "recuperacion"),
        ("Soporte manager", "manager_support", "soporte"),
        ("Horas semanales", "work_hours_per_week", "carga"),
        ("Horas extra", "overtime_hours", "carga"),
        ("Estres percibido", "stress_level", "carga"),
    ]
)

FACTOR_CONTRAST = f"WITH {_filtered_view_cte()} {_CONTRASTS}"

_SELECT_WITH_RISK_CATEGORY = """
SELECT *, CASE WHEN risk_delta_pp <= -2 + 1e-9 THEN 'Bajo el promedio'
               WHEN risk_delta_pp > 2 + 1e-9 THEN 'Sobre el promedio'
               ELSE 'Similar al promedio' END AS risk_category
FROM per_company
"""

COMPANY_PROFILE = (
    f"WITH {_per_company_cte(_IS_REMOTE_OR_HYBRID)} {_SELECT_WITH_RISK_CATEGORY}"
)

COMPANY_LEVEL_MIX = """
WITH counts AS (
    SELECT company_id, count(*) FILTER (burnout_level = 'Low') AS low_count,
           count(*) FILTER (burnout_level = 'Moderate') AS moderate_count,
           count(*) FILTER (burnout_level = 'High') AS high_count,
           nullif(low_count + moderate_count + high_count, 0) AS known
    FROM respondents WHERE burnout_level IS NOT NULL GROUP BY company_id
)
SELECT * EXCLUDE (known), low_count / known AS low_share, moderate_count / known AS moderate_share,
       high_count / known AS high_share,
       CASE WHEN high_count > greatest(low_count, moderate_count) THEN 'High'
            WHEN moderate_count > low_count THEN 'Moderate' ELSE 'Low' END AS dominant_burnout_level
FROM counts
"""

LEVEL_COMPOSITION = f"""
WITH {_per_company_cte()}, levels AS (
    SELECT company_id, burnout_level, count(*) AS respondents_level,
           avg(burnout_score) AS burnout_avg, avg(flag) AS high_risk_rate
    FROM seen WHERE burnout_level IS NOT NULL GROUP BY ALL
)
SELECT company_id, company_alias, company_size, country, city, latitude, longitude, burnout_level,
       list_position(['Low', 'Moderate', 'High'], burnout_level) AS level_order, respondents_level,
       levels.burnout_avg, levels.high_risk_rate, respondents,
       respondents_level / respondents AS level_share, risk_delta_pp
FROM per_company JOIN levels USING (company_id)
"""

RISK_VS_RESPONSE = f"""
WITH {_per_company_cte()}
SELECT company_id, company_alias, company_size, country, respondents, high_risk_rate,
       active_interventions, planned_monthly_cost,
       if(active_interventions > 0, 'Con acciones', 'Sin acciones') AS action_status,
       if(active_interventions = 0, high_risk_rate, 0) AS intervention_gap_rate,
       deadline_pressure_index, pulse_engagement_score,
       (SELECT avg(flag) FROM seen) AS baseline_risk_rate,
       avg(deadline_pressure_index) OVER () AS baseline_pressure
FROM per_company LEFT JOIN context USING (company_id)
"""

INVESTMENT_VS_RISK = f"""
WITH {_per_company_cte()}
SELECT company_id, company_alias, company_size, country, high_risk_rate, active_interventions,
       planned_monthly_cost, avg_intervention_coverage,
       CASE WHEN coverage > 100 THEN NULL WHEN coverage > 70 THEN 'Alta'
            WHEN coverage > 45 THEN 'Media' WHEN coverage > 1 THEN 'Baja'
            WHEN coverage > -0.1 THEN 'Sin cobertura' END AS coverage_bucket,
       max_expected_impact, turnover_risk_rate
FROM per_company
LEFT JOIN (
    SELECT *, round(avg_intervention_coverage, 9) AS coverage FROM context
) USING (company_id)
"""

COMPANY_OVERVIEW = f"""
WITH {CONTEXT_CTE}
SELECT * FROM (WITH {_per_company_cte()} {_SELECT_WITH_RISK_CATEGORY})
LEFT JOIN context USING (company_id)
JOIN (
    SELECT company_id, action_status, intervention_gap_rate FROM ({RISK_VS_RESPONSE})
) USING (company_id)
JOIN (SELECT company_id, coverage_bucket FROM ({INVESTMENT_VS_RISK})) USING (company_id)
LEFT JOIN (
    SELECT * EXCLUDE (low_count, moderate_count, high_count) FROM ({COMPANY_LEVEL_MIX})
) USING (company_id)
"""

MONTHLY_TREND = """
SELECT period_month, unnest(['Presion deadlines', 'Engagement', 'Horas extra']) AS metric,
       unnest([avg(deadline_pressure_index), avg(pulse_engagement_score), avg(avg_overtime_hours)])
           AS metric_value,
       avg(absenteeism_rate) AS absenteeism_rate
FROM monthly_operations
WHERE company_id IN (SELECT company_id FROM respondents WHERE job_role = 'DevOps')
GROUP BY period_month
"""

ACTION_MIX = f"""
SELECT {_TYPE_LABEL} AS intervention_type_label,
       {_STATUS_LABEL} AS status_label, count(*) AS actions,
       avg(coverage_percent) AS avg_coverage, coalesce(sum(monthly_cost), 0) AS monthly_cost
FROM interventions
WHERE company_id IN (SELECT company_id FROM respondents WHERE work_mode = 'Onsite')
  AND intervention_type IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
"""

RECOVERY_PROFILE = f"""
WITH {_filtered_view_cte()}
SELECT company_alias, c.company_size, country, city, count(*) AS respondents,
       avg(flag) AS high_risk_rate, avg(work_life_balance) AS work_life_balance_avg,
       avg(sleep_hours) AS sleep_hours_avg, avg(manager_support) AS manager_support_avg,
       {_RISK_DELTA_PP} AS risk_delta_pp
FROM seen JOIN companies c USING (company_id)
WHERE company_alias IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL
GROUP BY company_alias, c.company_size, country, city
"""

TOP_RISK_COMPANIES = f"""
WITH {_per_company_cte("company_size IN ('Large', 'MNC')")}
SELECT row_number() OVER (ORDER BY high_risk_rate DESC, respondents DESC, company_id)::INT
           AS risk_rank,
       company_id, company_alias, respondents, high_risk_rate, risk_delta_pp
FROM per_company QUALIFY risk_rank <= 12
"""

_ROUNDED_COLUMNS = ", ".join(
    f"round_even({name} * 100, 0) / 100 AS {name}" for name in """
        planned_monthly_cost avg_intervention_coverage deadline_pressure_index
        pulse_engagement_score burnout_avg work_hours_avg overtime_avg manager_support_avg
        work_life_balance_avg sleep_hours_avg""".split()
)

# A mean on a rounding midpoint may round up or down, depending on floating-point summation order.
EXECUTIVE_TABLE = f"""
WITH {_per_company_cte()}, printed AS (
    SELECT row_number() OVER (ORDER BY p.high_risk_rate DESC, company_id)::INT AS risk_rank,
           company_alias, company_size, country, city, respondents,
           round_even(100 * p.high_risk_rate * 10, 0) / 10 AS high_risk_rate,
           round_even(p.risk_delta_pp * 10, 0) / 10 AS risk_delta_pp,
           active_interventions, {_ROUNDED_COLUMNS}
    FROM per_company p LEFT JOIN context USING (company_id)
)
SELECT *, risk_delta_pp >= 2 AS highlighted FROM printed WHERE risk_rank <= 50
"""

CHART_LABEL_TEXTS = f"""
WITH {_per_company_cte(_IS_REMOTE_OR_HYBRID)}, bars AS (
    SELECT 'role_risk' AS chart, job_role AS item, {_RISK_DELTA_PP} AS value, ' pp' AS unit
    FROM seen GROUP BY job_role
    UNION ALL (
        SELECT 'top_risk_companies', company_id, risk_delta_pp, ' pp' FROM per_company
        ORDER BY high_risk_rate DESC, respondents DESC, company_id LIMIT 12)
    UNION ALL
    SELECT 'driver_contrast', driver, delta, '' FROM ({_CONTRASTS})
    UNION ALL
    SELECT 'experience_risk', {EXPERIENCE_GROUP} AS band, avg(flag), '%' FROM seen GROUP BY band
), scaled AS (
    SELECT *, round(value * if(unit = '%', 1e11, 1e9)) AS billionths FROM bars
)
SELECT chart, item, value,
       CASE WHEN unit = '%' THEN '' WHEN billionths < 0 THEN '-' ELSE '+' END
           || printf('%.1f', round_even(abs(billionths) / 1e8, 0) / 10) || unit AS label
FROM scaled WHERE item IS NOT NULL
"""
