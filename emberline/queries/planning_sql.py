"""DuckDB SQL for the planning rules that involve no random sampling."""

from emberline.queries.shared_sql import FLAGGED_CTE

_SCORED_CTE = f"""{FLAGGED_CTE}, measured AS (
    SELECT company_id, c.company_size, avg(flag) AS risk, avg(overtime_hours) AS overtime,
           2.2 * risk + overtime / 18 + greatest(0, 5 - avg(manager_support)) / 6
               + greatest(0, 7 - avg(sleep_hours)) / 5 AS unlimited,
           if(unlimited IS NULL, NULL, least(greatest(unlimited, 0), 1.6)) AS pressure
    FROM flagged JOIN companies c USING (company_id) GROUP BY company_id, c.company_size
), scored AS (
    SELECT *, 1 + if(round(pressure, 9) > 0.78, 1, 0) + if(round(pressure, 9) > 1.02, 1, 0)
               + if(round(pressure, 9) > 0.66 AND company_size IN ('Large', 'MNC'), 1, 0) AS slots,
           row_number() OVER (ORDER BY risk DESC, company_id) - 1 AS place
    FROM measured
), slotted AS (
    SELECT *, unnest(range(slots))::INT AS slot FROM scored
)"""

COMPANY_PRESSURE = f"""
WITH {_SCORED_CTE}
SELECT company_id, company_size, risk AS high_burnout_risk_rate, pressure,
       slots AS intervention_count
FROM scored
"""

INTERVENTION_PLAN = f"""
WITH {_SCORED_CTE}
SELECT company_id, slot, printf('INT-%03d-%02d', place + 1, slot + 1) AS intervention_id,
       ['Manager enablement', 'Meeting load reduction', 'Focus time program',
        'Mental health support', 'Overtime control', 'Recovery and sleep campaign',
        'Workload triage', 'Flexible schedule reset'][(place + 3 * slot) % 8 + 1]
           AS intervention_type
FROM slotted
"""

INTERVENTION_BUDGET = f"""
WITH {_SCORED_CTE}
SELECT company_id, slot, 100 * least(0.28 + risk, 0.96) AS coverage_percent,
       least(0.04 + 0.22 * risk, 0.22) AS expected_impact,
       3200 * CASE company_size WHEN 'Startup' THEN 0.75 WHEN 'Mid-size' THEN 1
                                WHEN 'Large' THEN 1.45 WHEN 'MNC' THEN 1.85 END
            * (0.85 + coverage_percent / 100) * (1 + 0.16 * slot) AS monthly_cost
FROM slotted
"""

_PROJECTED_METRICS = ", ".join(
    f"if(p IS NULL, NULL, least(greatest({formula}, {lower_bound}), {upper_bound})) AS {name}"
    for name, formula, lower_bound, upper_bound in [
        ("avg_meetings_per_week", "8 + 7 * p", 5, 22),
        ("avg_overtime_hours", "overtime + 2.5 * p", 0, 24),
        ("deadline_pressure_index", "45 + 28 * p", 20, 96),
        ("absenteeism_rate", "0.018 + 0.035 * p", 0.005, 0.12),
        ("turnover_risk_rate", "0.035 + 0.18 * risk + 0.04 * p", 0.01, 0.28),
        ("pulse_engagement_score", "82 - 18 * p", 35, 94),
    ]
)

OPERATIONS_PROJECTION = f"""
WITH {_SCORED_CTE}, months AS (
    SELECT *, DATE '2025-07-01' + to_months(unnest(range(12))::INT) AS month,
           pressure + unnest(
               [0.02, 0.01, 0.03, 0.04, 0.08, 0.10, 0.05, 0.02, 0.04, 0.06, 0.09, 0.11]) AS p
    FROM scored
)
SELECT company_id, strftime(month, '%Y-%m') AS period_month, {_PROJECTED_METRICS} FROM months
"""
