"""DuckDB SQL for the merge jobs. Each query fully recomputes its table."""

from emberline.queries.batch_sql import ENRICHED_RESPONDENTS
from emberline.queries.shared_sql import (
    ANSWER_COLUMNS_SQL,
    COMPANY_COLUMNS_SQL,
    COMPANY_COLUMN_NAMES,
    CURRENT_INTERVENTIONS_CTE,
    PAGES_CTE,
    VALID_SUBMISSIONS_CTE,
    intervention_metrics_sql,
    threshold_sql,
)

_MERGED_CTE = f"""{VALID_SUBMISSIONS_CTE}, winners AS (
    SELECT * FROM valid
    QUALIFY 1 = row_number() OVER (
        PARTITION BY respondent_id ORDER BY submitted_at DESC, submission_id DESC)
), merged AS (
    SELECT respondent_id, company_id, {ANSWER_COLUMNS_SQL}, submission_id,
           if(respondent_id IN (SELECT respondent_id FROM respondents), 'replaced', 'inserted')
               AS merge_action
    FROM winners
    UNION ALL
    SELECT *, NULL, 'kept' FROM respondents ANTI JOIN winners USING (respondent_id)
)"""

RESPONDENTS_UPSERT = f"WITH {_MERGED_CTE} SELECT * FROM merged"


def _company_metrics_sql(table_name: str) -> str:
    return f"""
    SELECT company_id, count(*) AS people, avg(burnout_score) AS score,
           avg((burnout_score >= {threshold_sql(table_name)})::INT) AS rate
    FROM {table_name} GROUP BY company_id"""


COMPANY_METRICS_REFRESH = f"""
WITH {_MERGED_CTE}
SELECT company_id, coalesce(earlier.people, 0) AS old_respondents,
       coalesce(later.people, 0) AS new_respondents,
       {threshold_sql("respondents")} AS old_threshold, {threshold_sql("merged")} AS new_threshold,
       earlier.rate AS old_risk_rate, later.rate AS new_risk_rate, later.score AS new_burnout_avg
FROM ({_company_metrics_sql("respondents")}) earlier FULL JOIN ({_company_metrics_sql("merged")}) later USING (company_id)
"""

INTERVENTIONS_MERGE = f"WITH {CURRENT_INTERVENTIONS_CTE} SELECT * FROM current"

COMPANY_CONTEXT_AS_OF = f"""
WITH intervention_changes AS (
    FROM main.intervention_changes WHERE changed_at::DATE <= DATE '2026-03-31'
), {CURRENT_INTERVENTIONS_CTE}
{intervention_metrics_sql("current")}
"""

INTERVENTION_STATUS_HISTORY = """
WITH states AS (
    SELECT intervention_id, status, false AS is_deleted, NULL AS changed_at, NULL AS change_id
    FROM interventions
    UNION
    SELECT intervention_id, if(is_delete, NULL, status), is_delete, changed_at, change_id
    FROM intervention_changes
), starts AS (
    SELECT * FROM states
    WINDOW log AS (PARTITION BY intervention_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY lag(status) OVER log IS DISTINCT FROM status
         OR lag(is_deleted) OVER log IS DISTINCT FROM is_deleted
)
SELECT intervention_id, (row_number() OVER log)::INT AS version_no, status, is_deleted,
       changed_at AS valid_from, lead(changed_at) OVER log AS valid_to,
       lead(is_deleted) OVER log IS NULL AS is_current
FROM starts WINDOW log AS (PARTITION BY intervention_id ORDER BY changed_at NULLS FIRST, change_id)
"""

_IS_UNCHANGED = " AND ".join(
    f"s.{name} IS NOT DISTINCT FROM c.{name}" for name in COMPANY_COLUMN_NAMES
)

COMPANY_CATALOG_UPSERT = f"""
WITH {PAGES_CTE}
SELECT s.*, CASE WHEN c.company_id IS NULL THEN 'inserted' WHEN {_IS_UNCHANGED} THEN 'unchanged'
                 ELSE 'updated' END AS merge_action
FROM (SELECT {COMPANY_COLUMNS_SQL} FROM served) s LEFT JOIN companies c ON s.company_id = c.company_id
UNION ALL
SELECT *, 'kept' FROM companies ANTI JOIN served USING (company_id)
"""

RELEASE_REFRESH = f"""
WITH people AS MATERIALIZED ({RESPONDENTS_UPSERT}),
     catalogue AS MATERIALIZED ({COMPANY_CATALOG_UPSERT}),
     programmes AS MATERIALIZED ({INTERVENTIONS_MERGE})
SELECT later.*, earlier.high_burnout_risk AS old_high_burnout_risk,
       earlier.intervention_gap AS old_intervention_gap
FROM (
    WITH respondents AS (SELECT * EXCLUDE (submission_id, merge_action) FROM people),
         companies AS (SELECT * EXCLUDE (merge_action) FROM catalogue),
         interventions AS (SELECT * EXCLUDE (change_id) FROM programmes)
    FROM ({ENRICHED_RESPONDENTS})
) later LEFT JOIN ({ENRICHED_RESPONDENTS}) earlier USING (respondent_id)
"""
