"""DuckDB SQL for the ad hoc analysis queries."""

from emberline.queries.shared_sql import (
    CONTEXT_CTE,
    FLAGGED_CTE,
    IS_ACTIVE,
    COMPANY_DISPLAY_CTE,
    VALID_SUBMISSIONS_CTE,
    parse_month_sql,
    threshold_sql,
)

RISK_CUBE = f"""
WITH {FLAGGED_CTE}
SELECT grouping(f.company_size, job_role, work_mode, country, burnout_level)::INT AS rolled_up,
       f.company_size, job_role, work_mode, country, burnout_level, count(*) AS respondents,
       sum(flag)::BIGINT AS flagged, count(DISTINCT company_id) AS company_count,
       avg(flag) AS high_risk_rate, avg(burnout_score) AS burnout_avg
FROM flagged f LEFT JOIN companies USING (company_id)
GROUP BY CUBE (f.company_size, job_role, work_mode, country, burnout_level)
HAVING count(*) > 0
"""

TERRITORY_ROLLUP = f"""
WITH {FLAGGED_CTE}, {CONTEXT_CTE}, staff AS (
    SELECT company_id, count(*) AS people, sum(flag) AS at_risk FROM flagged GROUP BY company_id
), totals AS (
    SELECT CASE grouping(region, country, city)
               WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'region' ELSE 'all'
           END AS territory_level,
           region, country, city, count(*) AS company_count,
           coalesce(sum(people), 0)::BIGINT AS respondents,
           coalesce(sum(at_risk), 0)::BIGINT AS flagged,
           coalesce(sum(planned_monthly_cost), 0) AS planned_monthly_cost
    FROM companies LEFT JOIN staff USING (company_id) LEFT JOIN context USING (company_id)
    WHERE region IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL
    GROUP BY ROLLUP (region, country, city)
)
SELECT *, flagged / nullif(respondents, 0) AS high_risk_rate,
       planned_monthly_cost / nullif(flagged, 0) AS cost_per_flagged
FROM totals
"""

COUNTRY_TOP_COMPANIES = f"""
WITH {FLAGGED_CTE}, {COMPANY_DISPLAY_CTE}, countries AS (
    SELECT country, avg(flag) AS country_risk_rate
    FROM flagged JOIN companies USING (company_id) GROUP BY country
), staff AS (
    SELECT company_id, count(*) AS respondents, avg(flag) AS high_risk_rate
    FROM flagged GROUP BY company_id
)
SELECT country,
       row_number() OVER (
           PARTITION BY country ORDER BY high_risk_rate DESC, respondents DESC, company_id
       )::INT AS risk_rank,
       company_id, company_alias, respondents, high_risk_rate, country_risk_rate,
       100 * (high_risk_rate - country_risk_rate) AS risk_delta_pp
FROM shown JOIN staff USING (company_id) JOIN countries USING (country)
QUALIFY risk_rank <= 12
"""

MIX_ADJUSTED_COMPANY_RISK = f"""
WITH {FLAGGED_CTE}, expected AS (
    SELECT *, avg(flag) OVER (PARTITION BY job_role, work_mode) AS expectation,
           avg(flag) OVER () AS overall
    FROM flagged
)
SELECT company_id, count(*) AS respondents, sum(flag)::BIGINT AS flagged,
       sum(expectation) AS expected_flagged, sum(flag) / nullif(expected_flagged, 0) AS risk_ratio,
       risk_ratio * max(overall) AS adjusted_rate
FROM expected GROUP BY company_id
"""

FLAG_LEVEL_CROSSTAB = " UNION ALL ".join(f"""
    SELECT {pct} AS pct,
           if(burnout_level IN ('Low', 'Moderate', 'High'), burnout_level, 'Other') AS level_group,
           threshold, count(*) AS respondents,
           count(*) FILTER (burnout_score >= threshold) AS flagged,
           avg((burnout_score >= threshold)::INT) AS high_risk_rate
    FROM (SELECT *, {threshold_sql("respondents", f"0.{pct}")} AS threshold FROM respondents)
    GROUP BY ALL""" for pct in (50, 75, 90, 95))

SMALL_GROUP_SUPPRESSION = f"""
WITH {FLAGGED_CTE}, pairs AS (
    SELECT company_id, job_role, count(*) AS n, sum(flag)::BIGINT AS at_risk
    FROM flagged GROUP BY ALL
), judged AS (
    SELECT *, n < 5 OR (
               count(*) FILTER (n < 5) OVER company = 1
               AND row_number() OVER (company ORDER BY n, job_role) = 2) AS suppressed
    FROM pairs WINDOW company AS (PARTITION BY company_id)
)
SELECT company_id, job_role, n AS respondents, suppressed, if(suppressed, NULL, at_risk) AS flagged,
       if(suppressed, NULL, at_risk / n) AS high_risk_rate
FROM judged
"""

TARGETED_INTERVENTION_GAP = f"""
WITH {FLAGGED_CTE}, {CONTEXT_CTE}, at_risk AS (
    SELECT company_id, EXISTS (
               FROM interventions i
               WHERE i.company_id = f.company_id AND {IS_ACTIVE}
                 AND target_role IN (job_role, 'All roles')
                 AND target_work_mode IN (work_mode, 'All')
           ) AS is_reached
    FROM flagged f WHERE flag = 1
)
SELECT company_id, count(*) AS flagged, count(*) FILTER (is_reached) AS reached,
       count(*) - reached AS unreached, unreached / count(*) AS unreached_share,
       coalesce(max(active_interventions), 0) AS active_interventions
FROM at_risk LEFT JOIN context USING (company_id) GROUP BY company_id
"""

MONTHLY_INTERVENTION_SPEND = f"""
WITH dated AS (
    SELECT company_id, monthly_cost, {parse_month_sql("start_month")} AS first_month,
           if(end_month IS NULL, DATE '9999-12-01', {parse_month_sql("end_month")}) AS last_month,
           DATE '2025-07-01' + to_months(unnest(range(12))::INT) AS month
    FROM interventions WHERE status IN ('Active', 'Planned', 'Completed')
)
SELECT strftime(month, '%Y-%m') AS period_month, country, count(*) AS running,
       count(*) FILTER (month = first_month) AS started,
       count(DISTINCT company_id) AS company_count, coalesce(sum(monthly_cost), 0) AS monthly_cost
FROM dated LEFT JOIN companies USING (company_id)
WHERE month BETWEEN first_month AND last_month
GROUP BY ALL
"""

INTERVENTION_BEFORE_AFTER = f"""
WITH paired AS (
    SELECT *, date_diff('month', {parse_month_sql("start_month")}, {parse_month_sql("period_month")}) AS gap,
           gap BETWEEN -3 AND -1 AS is_before, gap BETWEEN 1 AND 3 AS is_after
    FROM interventions LEFT JOIN monthly_operations USING (company_id)
    WHERE status IN ('Active', 'Completed') AND {parse_month_sql("start_month")} IS NOT NULL
)
SELECT intervention_id, company_id, start_month,
       count(*) FILTER (is_before) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       avg(deadline_pressure_index) FILTER (is_before) AS pressure_before,
       avg(deadline_pressure_index) FILTER (is_after) AS pressure_after,
       avg(pulse_engagement_score) FILTER (is_before) AS engagement_before,
       avg(pulse_engagement_score) FILTER (is_after) AS engagement_after
FROM paired GROUP BY ALL
"""

MONTHLY_PRESSURE = f"""
SELECT company_id, period_month, {parse_month_sql("period_month")} AS month,
       avg(deadline_pressure_index) AS pressure
FROM monthly_operations WHERE deadline_pressure_index IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
"""

OPERATIONS_ROLLING_TREND = f"""
WITH compared AS (
    SELECT *, year(month) * 12 + month(month) AS n,
           avg(pressure) OVER (PARTITION BY month) AS peer_pressure,
           pressure - peer_pressure > 1e-9 AS is_above
    FROM ({MONTHLY_PRESSURE})
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY company_id, is_above ORDER BY n) AS run
    FROM compared
)
SELECT company_id, period_month, pressure,
       max(pressure) OVER (history RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_pressure,
       avg(pressure) OVER (history RANGE 2 PRECEDING) AS pressure_3m, peer_pressure,
       if(is_above, row_number() OVER (PARTITION BY company_id, is_above, run ORDER BY n), 0)::INT
           AS months_above
FROM runs WINDOW history AS (PARTITION BY company_id ORDER BY n)
"""

RESPONSE_GAP_WAITS = f"""
WITH {VALID_SUBMISSIONS_CTE}, states AS (
    SELECT intervention_id, company_id, {IS_ACTIVE} AS is_active,
           TIMESTAMP '0001-01-01' AS since, NULL AS change_id
    FROM interventions
    UNION
    SELECT intervention_id, company_id, {IS_ACTIVE} AND NOT is_delete, changed_at, change_id
    FROM intervention_changes
), spells AS (
    SELECT *, lead(since, 1, TIMESTAMP '9999-01-01')
                  OVER (PARTITION BY intervention_id ORDER BY since, change_id) AS until
    FROM states QUALIFY is_active AND since < until
), sent AS (
    SELECT DISTINCT submission_id, respondent_id, company_id, submitted_at FROM valid
    WHERE burnout_score >= {threshold_sql("respondents")}
)
SELECT sent.*, count(*) FILTER (since <= submitted_at) AS active_interventions,
       min(greatest(since, submitted_at)) FILTER (since IS NOT NULL) AS covered_at,
       (epoch_us(covered_at) - epoch_us(submitted_at)) / 86400e6 AS wait_days
FROM sent LEFT JOIN spells ON spells.company_id = sent.company_id AND until > submitted_at
GROUP BY submission_id, respondent_id, sent.company_id, submitted_at
"""
