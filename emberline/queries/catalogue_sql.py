"""DuckDB SQL for the company service queries. Case folding is approximated with `lower`."""

from emberline.queries.shared_sql import METRICS_CTE

CATALOG_HEALTH = f"""
WITH {METRICS_CTE}
SELECT 'ok' AS status, count(*) AS companies, count(DISTINCT country) AS countries,
       (SELECT count(*) FROM metrics) AS company_metrics
FROM companies
"""

COMPANY_SEARCH = """
SELECT * FROM companies
WHERE lower(company_size) = 'large' AND lower(country) = 'valdoria'
  AND list_contains(string_split(lower(supported_roles), '|'), 'devops')
"""

COMPANY_DETAIL_LOOKUP = """
SELECT requested_id, c.company_id IS NOT NULL AS found, c.*
FROM (SELECT DISTINCT company_id AS requested_id FROM response_feed WHERE company_id IS NOT NULL)
LEFT JOIN companies c ON lower(c.company_id) = lower(requested_id)
QUALIFY row_number() OVER (PARTITION BY requested_id ORDER BY c.company_id) = 1
"""

COMPANY_LOCATIONS = """
SELECT * EXCLUDE (company_size), count(*) AS companies,
       string_agg(DISTINCT company_size, '|' ORDER BY company_size) AS company_sizes
FROM (SELECT country, city, region, latitude, longitude, timezone, company_size FROM companies)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
"""

COMPANY_RISK_CONTEXT = f"""
WITH {METRICS_CTE}
SELECT * FROM metrics
WHERE lower(company_size) = 'large' AND lower(country) = 'valdoria'
  AND high_burnout_risk_rate >= 0.25
"""

COMPANY_SERVICE_FROM_RELEASE = f"""
WITH {METRICS_CTE}, answers AS (
    SELECT 'risk_all' AS request, * FROM metrics
    UNION ALL
    SELECT 'risk_segment', * FROM metrics
    WHERE lower(company_size) = 'mnc' AND lower(country) = 'valdoria'
      AND high_burnout_risk_rate >= 0.25
    UNION ALL
    SELECT 'risk_country', * FROM metrics WHERE replace(lower(country), 'ß', 'ss') = 'grossvenn'
    UNION ALL BY NAME (
        SELECT request, companies.*
        FROM (VALUES ('detail_1', 'org-mnc-1000'), ('detail_2', 'org-none-0')) asked(request, id)
        JOIN companies ON lower(company_id) = id
        QUALIFY row_number() OVER (PARTITION BY request ORDER BY company_id) = 1)
)
SELECT request, row_number() OVER (
           PARTITION BY request ORDER BY high_burnout_risk_rate DESC, company_id) AS position,
       * EXCLUDE (request)
FROM answers
"""
