"""DuckDB reference SQL for the streaming jobs' results after all input has been processed."""

from emberline.queries.shared_sql import (
    CONTEXT_CTE,
    CURRENT_INTERVENTIONS_CTE,
    FLAGGED_CTE,
    WORK_MODES_SQL,
    COMPANY_SIZES_SQL,
    VALID_SUBMISSIONS_CTE,
    intervention_metrics_sql,
    threshold_sql,
)

_FLAGGED_SUBMISSIONS_CTE = f"""{VALID_SUBMISSIONS_CTE}, arrived AS (
    SELECT *, (burnout_score >= {threshold_sql("respondents")})::INT AS flag FROM valid
)"""

STREAM_RESPONSE_INGEST = f"""
WITH {_FLAGGED_SUBMISSIONS_CTE}, {CONTEXT_CTE}
SELECT submission_id, respondent_id, company_id, submitted_at, job_role, work_mode, burnout_score,
       flag AS high_burnout_risk, company_alias, country, active_interventions,
       if(active_interventions = 0, flag, 0) AS intervention_gap
FROM arrived LEFT JOIN companies USING (company_id) LEFT JOIN context USING (company_id)
"""

STREAM_DAILY_RISK = f"""
WITH {_FLAGGED_SUBMISSIONS_CTE}
SELECT submitted_at::DATE AS submitted_on, work_mode, count(*) AS submissions,
       sum(flag)::BIGINT AS flagged, avg(flag) AS high_risk_rate, avg(burnout_score) AS burnout_avg
FROM arrived GROUP BY ALL
"""

STREAM_COMPANY_ALERTS = f"""
WITH {_FLAGGED_SUBMISSIONS_CTE}, {FLAGGED_CTE}, in_periods AS (
    SELECT *, date_trunc('week', submitted_at)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM arrived
), periods AS (
    SELECT company_id, window_start, count(*) AS submissions, avg(flag) AS high_risk_rate,
           100 * (avg(flag) - (SELECT avg(flag) FROM flagged)) AS risk_delta_pp
    FROM in_periods GROUP BY company_id, window_start
)
SELECT * FROM periods WHERE submissions >= 5 AND round(risk_delta_pp, 9) > 2
"""

STREAM_RISK_TRANSITIONS = f"""
WITH {_FLAGGED_SUBMISSIONS_CTE}, steps AS (
    SELECT *, flag - lag(flag) OVER person AS step, row_number() OVER person AS place
    FROM arrived WINDOW person AS (PARTITION BY respondent_id ORDER BY submitted_at, submission_id)
)
SELECT respondent_id, count(*) AS submissions, count(*) FILTER (step = 1) AS entered_risk,
       count(*) FILTER (step = -1) AS left_risk, max_by(submission_id, place) AS last_submission_id,
       max_by(company_id, place) AS company_id, max_by(flag, place) = 1 AS is_flagged
FROM steps GROUP BY respondent_id
"""

STREAM_COMPANY_CONTEXT = (
    f"WITH {CURRENT_INTERVENTIONS_CTE} {intervention_metrics_sql('current')}"
)

STREAM_QUALITY_MONITOR = f"""
SELECT received_at::DATE AS received_on, count(*) AS deliveries,
       count(DISTINCT submission_id) AS submissions,
       count(DISTINCT submission_id) FILTER (
           received_at > submitted_at + INTERVAL 24 HOURS
       ) AS late,
       count(DISTINCT submission_id) FILTER (
           job_role IS NULL OR company_size IS NULL OR work_mode IS NULL OR burnout_score IS NULL
       ) AS null_critical,
       count(DISTINCT submission_id) FILTER (
           company_size NOT IN {COMPANY_SIZES_SQL} OR work_mode NOT IN {WORK_MODES_SQL}
       ) AS unexpected_value,
       count(DISTINCT submission_id) FILTER (known_id IS NULL) AS unknown_company
FROM response_feed
LEFT JOIN (SELECT company_id AS known_id FROM companies) ON company_id = known_id
GROUP BY received_on
"""
