"""DuckDB SQL for the release maintenance queries. Each snapshot is recomputed from scratch."""

from emberline.queries.batch_sql import COMPANY_METRICS
from emberline.queries.merges_sql import INTERVENTIONS_MERGE
from emberline.queries.shared_sql import CONTEXT_CTE, FLAGGED_CTE


def _context_snapshot_sql(stage_number: int, change_filter: str) -> str:
    return f"""(
    WITH intervention_changes AS (FROM main.intervention_changes WHERE {change_filter}),
         programmes AS MATERIALIZED ({INTERVENTIONS_MERGE})
    FROM (
        WITH interventions AS (FROM programmes), {CONTEXT_CTE}, {FLAGGED_CTE}
        SELECT {stage_number} AS stage, context.*, (
            SELECT count(*) FROM flagged
            WHERE flagged.company_id = context.company_id AND flag = 1 AND active_interventions = 0
        ) AS gap_respondents
        FROM context WHERE company_id IS NOT NULL
    ))"""


RELEASE_CONTEXT_SYNC = f"""
{_context_snapshot_sql(0, "false")}
UNION ALL {_context_snapshot_sql(1, "changed_at < TIMESTAMP '2026-04-01'")}
UNION ALL {_context_snapshot_sql(2, "true")}
"""

RELEASE_INVENTORY = f"""
SELECT 'respondents' AS table_name, count(*) AS row_count, 29 AS column_count FROM respondents
UNION ALL SELECT 'enriched_respondents', count(*), 52 FROM respondents
UNION ALL SELECT 'companies', count(*), 12 FROM companies
UNION ALL SELECT 'company_index', count(*), 13 FROM companies
UNION ALL SELECT 'company_metrics', count(*), 29 FROM ({COMPANY_METRICS})
UNION ALL SELECT 'interventions', count(*), 11 FROM interventions
UNION ALL SELECT 'monthly_operations', count(*), 8 FROM monthly_operations
"""
