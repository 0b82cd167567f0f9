"""DuckDB SQL for risk flags, sampling weights, company context and pseudonymisation."""

from emberline.queries.shared_sql import (
    CONTEXT_CTE,
    EXPERIENCE_GROUP,
    FLAGGED_CTE,
    COMPANY_SIZES_SQL,
    SUPPORTED_ROLES_CTE,
    threshold_sql,
)

RESPONDENT_RISK_FLAGS = f"""
WITH {FLAGGED_CTE}
SELECT respondent_id, burnout_score, {threshold_sql("respondents")} AS threshold,
       flag AS high_burnout_risk,
       if(flag = 1, 'High operational risk', 'Lower operational risk') AS burnout_segment,
       {EXPERIENCE_GROUP} AS experience_group
FROM flagged
"""

CANDIDATE_WEIGHTS = f"""
WITH {SUPPORTED_ROLES_CTE}, weighted AS (
    SELECT company_size, job_role, company_id, row_number() OVER pool AS candidate_no,
           CASE company_size WHEN 'Startup' THEN 1.4 - 0.7 * percent_rank() OVER pool
                             WHEN 'MNC' THEN 1.1 - 0.2 * percent_rank() OVER pool
                             ELSE 1 END AS weight
    FROM supported SEMI JOIN survey USING (company_size, job_role)
    WINDOW pool AS (PARTITION BY company_size, job_role ORDER BY company_id)
)
SELECT *, weight / sum(weight) OVER pool AS probability,
       sum(weight) OVER (pool ORDER BY candidate_no) / sum(weight) OVER pool
           AS cumulative_probability
FROM weighted WINDOW pool AS (PARTITION BY company_size, job_role)
"""

COMPANY_CONTEXT = f"WITH {CONTEXT_CTE} SELECT * FROM context"

PSEUDONYMISE_ORGANISATIONS = f"""
SELECT org_id, 'ORG-' || code AS company_id, 'Alias ' || code AS company_alias, company_size,
       country, city
FROM (
    SELECT *, printf('%s-%03d', upper(replace(company_size, '-', '')),
                     row_number() OVER (PARTITION BY company_size ORDER BY org_id)) AS code
    FROM organisations WHERE company_size IN {COMPANY_SIZES_SQL}
)
"""
