"""Reference SQL for the billing reports, written plainly and row by row."""

BILLING_RECONCILIATION_SQL = """
WITH moves AS (SELECT DISTINCT ON (subscription_event_id) * FROM subscription_events),
ids AS (SELECT id AS company_id FROM companies UNION SELECT company_id FROM subscriptions UNION SELECT company_id FROM moves),
current AS (
    SELECT * FROM subscriptions QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY start_date DESC, id DESC) = 1
),
billed AS (
    SELECT company_id, plan_name, mrr_amount FROM current
    WHERE NOT coalesce(status = 'canceled' AND end_date <= DATE '2026-06-30', false)
),
both_sides AS (
    SELECT i.company_id, b.plan_name AS billed_plan,
           (SELECT m.new_plan FROM moves m WHERE m.company_id = i.company_id AND m.event_date <= DATE '2026-06-30'
            ORDER BY m.event_date DESC, m.subscription_event_id DESC LIMIT 1) AS ledger_plan,
           coalesce(b.mrr_amount, 0) AS billed_mrr,
           coalesce((SELECT sum(m.mrr_change) FROM moves m
                     WHERE m.company_id = i.company_id AND m.event_date <= DATE '2026-06-30'), 0) AS ledger_mrr
    FROM ids i LEFT JOIN billed b ON b.company_id = i.company_id
)
SELECT company_id, billed_plan, ledger_plan, billed_mrr, ledger_mrr, billed_mrr - ledger_mrr AS mrr_gap,
       CASE WHEN company_id NOT IN (SELECT id FROM companies) THEN 'unknown_company'
            WHEN billed_mrr <> ledger_mrr THEN 'mrr_differs'
            WHEN billed_plan IS DISTINCT FROM ledger_plan THEN 'plan_differs'
            ELSE 'match' END AS finding
FROM both_sides
"""

REVENUE_COHORT_RETENTION_SQL = """
WITH moves AS (SELECT DISTINCT ON (subscription_event_id) * FROM subscription_events),
signups AS (
    SELECT id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM companies WHERE signup_date <= DATE '2026-06-30'
),
points AS (
    SELECT cohort_month, accounts, CAST(unnest(range(0, date_diff('month', cohort_month, DATE '2026-06-01') + 1)) AS INT) AS months
    FROM (SELECT cohort_month, count(*) AS accounts FROM signups GROUP BY 1)
),
sums AS (
    SELECT p.cohort_month, p.months, any_value(p.accounts) AS accounts, coalesce(sum(c.mrr_change), 0) AS mrr
    FROM points p
    LEFT JOIN (SELECT s.cohort_month, m.event_date, m.mrr_change FROM moves m JOIN signups s ON s.id = m.company_id) c
      ON c.cohort_month = p.cohort_month AND c.event_date < p.cohort_month + to_months(p.months + 1)
    GROUP BY 1, 2
)
SELECT s.cohort_month, s.months AS "offset", s.accounts, s.mrr,
       CASE WHEN f.mrr = 0 THEN 0.0 ELSE CAST(s.mrr AS DOUBLE) / CAST(f.mrr AS DOUBLE) * 100 END AS retention_pct
FROM sums s JOIN sums f ON f.cohort_month = s.cohort_month AND f.months = 0
"""
