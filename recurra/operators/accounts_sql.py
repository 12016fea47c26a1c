"""Reference SQL (DuckDB dialect) for the account operators at their default parameters."""

from recurra.operators.revenue_sql import CURRENT_SUBSCRIPTION_CTE

ACCOUNT_STATUS_SQL = f"""
WITH {CURRENT_SUBSCRIPTION_CTE}
SELECT c.id AS company_id, COALESCE(cur.plan_name, 'none') AS plan_name, COALESCE(cur.status, 'none') AS status,
       CAST(COALESCE(cur.mrr_amount, 0) AS DECIMAL(10,2)) AS mrr_amount,
       COALESCE(cur.status = 'canceled' AND cur.end_date IS NOT NULL AND cur.end_date <= DATE '2026-06-30', false) AS is_churned
FROM companies c LEFT JOIN cur ON cur.company_id = c.id
"""

COMPANY_COUNTS_SQL = f"""
WITH s AS ({ACCOUNT_STATUS_SQL})
SELECT CAST(COUNT(*) AS BIGINT) AS total_companies,
       CAST(COUNT(*) FILTER (WHERE NOT is_churned) AS BIGINT) AS active_companies,
       CAST(COUNT(*) FILTER (WHERE is_churned) AS BIGINT) AS churned_companies
FROM s
"""

COMPANY_LIST_SQL = f"""
WITH {CURRENT_SUBSCRIPTION_CTE}
SELECT c.id, c.name, c.industry, c.plan_tier, c.customer_stage,
       CAST(COALESCE(cur.mrr_amount, 0) AS DECIMAL(10,2)) AS mrr,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM companies) AS total
FROM companies c LEFT JOIN cur ON cur.company_id = c.id
ORDER BY c.id LIMIT 25
"""

NAME_SEARCH_SQL = "SELECT id AS company_id, name FROM companies"

PAGINATE_SQL = """
SELECT id AS company_id, name,
       CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS position,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM companies) AS total,
       (SELECT CAST(greatest(1, ceil(COUNT(*) / 25.0)) AS BIGINT) FROM companies) AS pages
FROM companies ORDER BY id LIMIT 25
"""

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "account_status": ACCOUNT_STATUS_SQL,
    "company_counts": COMPANY_COUNTS_SQL,
    "company_list": COMPANY_LIST_SQL,
    "name_search": NAME_SEARCH_SQL,
    "paginate": PAGINATE_SQL,
}

ACCOUNT_SURVIVAL_SQL = """
WITH cur AS (
  SELECT DISTINCT ON (company_id) company_id, status, end_date FROM subscriptions ORDER BY company_id, start_date DESC, id DESC),
lives AS (
  SELECT plan_tier, coalesce(status = 'canceled' AND end_date <= DATE '2026-06-30', false) AS churned,
         greatest(0, date_diff('month', signup_date, CASE WHEN churned THEN end_date ELSE DATE '2026-06-30' END)) AS lifetime
  FROM companies c LEFT JOIN cur ON cur.company_id = c.id WHERE signup_date <= DATE '2026-06-30'),
spine AS (SELECT plan_tier, unnest(range(0, max(lifetime) + 1)) AS month FROM lives GROUP BY plan_tier),
counted AS (
  SELECT s.plan_tier, month, count(*) FILTER (WHERE lifetime >= month) AS at_risk,
         count(*) FILTER (WHERE churned AND lifetime = month) AS churned
  FROM spine s JOIN lives l ON l.plan_tier = s.plan_tier GROUP BY 1, 2)
SELECT plan_tier, month, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY plan_tier ORDER BY month) AS survival
FROM counted"""
