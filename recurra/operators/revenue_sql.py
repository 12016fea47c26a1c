"""Reference SQL (DuckDB dialect) for the revenue operators at the default ``as_of``.

Written the naive way — one correlated subquery per month, window functions for
"current subscription" — so that it checks the running-sum and interval-delta
plans of :mod:`recurra.operators.revenue` instead of repeating them. The default
``as_of`` is 2026-06-30 23:59:59 UTC: D = 2026-06-30, M0 = 2026-06-01.
"""

LEDGER_CTE = "ledger AS (SELECT DISTINCT * FROM subscription_events)"

CURRENT_SUBSCRIPTION_CTE = """cur AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY company_id ORDER BY start_date DESC, id DESC) AS rn
    FROM subscriptions s) WHERE rn = 1)"""

MONTHS_CTE = """months AS (
  SELECT CAST(m AS DATE) AS month
  FROM generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH) t(m))"""

MRR_TREND_SQL = f"""
WITH {LEDGER_CTE}, {MONTHS_CTE}
SELECT month,
       CAST(COALESCE((SELECT SUM(mrr_change) FROM ledger WHERE event_date <= last_day(month)), 0) AS DECIMAL(20,2)) AS mrr
FROM months ORDER BY month
"""

MRR_WATERFALL_SQL = f"""
WITH {LEDGER_CTE},
w AS (
  SELECT
    COALESCE(SUM(mrr_change) FILTER (WHERE event_date < DATE '2026-05-31'), 0) AS s,
    COALESCE(SUM(mrr_change) FILTER (WHERE event_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30' AND event_type = 'new_subscription'), 0) AS n,
    COALESCE(SUM(mrr_change) FILTER (WHERE event_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30' AND event_type = 'upgrade'), 0) AS e,
    COALESCE(SUM(mrr_change) FILTER (WHERE event_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30' AND event_type = 'downgrade'), 0) AS c,
    COALESCE(SUM(mrr_change) FILTER (WHERE event_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30' AND event_type = 'cancellation'), 0) AS x
  FROM ledger)
SELECT CAST(s AS DECIMAL(20,2)) AS starting_mrr, CAST(n AS DECIMAL(20,2)) AS new_mrr,
       CAST(e AS DECIMAL(20,2)) AS expansion_mrr, CAST(c AS DECIMAL(20,2)) AS contraction_mrr,
       CAST(x AS DECIMAL(20,2)) AS churned_mrr, CAST(s + n + e + c + x AS DECIMAL(20,2)) AS ending_mrr
FROM w
"""

MRR_BRIDGE_SQL = f"""
WITH wf AS ({MRR_WATERFALL_SQL}),
steps AS (
  SELECT 1 AS step, 'start' AS label, NULL AS before, starting_mrr AS delta FROM wf
  UNION ALL SELECT 2, 'new', starting_mrr, new_mrr FROM wf
  UNION ALL SELECT 3, 'expansion', starting_mrr + new_mrr, expansion_mrr FROM wf
  UNION ALL SELECT 4, 'contraction', starting_mrr + new_mrr + expansion_mrr, contraction_mrr FROM wf
  UNION ALL SELECT 5, 'churn', starting_mrr + new_mrr + expansion_mrr + contraction_mrr, churned_mrr FROM wf
  UNION ALL SELECT 6, 'end', NULL, ending_mrr FROM wf)
SELECT CAST(step AS INTEGER) AS step, label,
       CASE WHEN step IN (1, 6) THEN 'total' WHEN delta >= 0 THEN 'good' ELSE 'critical' END AS kind,
       CAST(CASE WHEN step IN (1, 6) THEN 0 ELSE least(before, before + delta) END AS DECIMAL(20,2)) AS base,
       CAST(CASE WHEN step IN (1, 6) THEN delta ELSE abs(delta) END AS DECIMAL(20,2)) AS value,
       CAST(delta AS DECIMAL(20,2)) AS delta
FROM steps ORDER BY step
"""

CUSTOMER_GROWTH_SQL = f"""
WITH {CURRENT_SUBSCRIPTION_CTE}, {MONTHS_CTE}
SELECT m.month, CAST((
  SELECT COUNT(*) FROM companies c JOIN cur ON cur.company_id = c.id
  WHERE c.signup_date <= last_day(m.month)
    AND (cur.status <> 'canceled' OR (cur.end_date IS NOT NULL AND cur.end_date > last_day(m.month)))
) AS BIGINT) AS active_customers
FROM months m ORDER BY m.month
"""

SUBSCRIPTION_BREAKDOWN_SQL = """
SELECT plan_name AS plan,
       CAST(list_position(['free', 'starter', 'professional', 'enterprise'], plan_name) AS INTEGER) AS position,
       CAST(COUNT(*) AS BIGINT) AS subscriptions,
       CAST(SUM(mrr_amount) AS DECIMAL(20,2)) AS mrr
FROM subscriptions
WHERE status = 'active' AND plan_name IN ('free', 'starter', 'professional', 'enterprise')
GROUP BY plan_name ORDER BY position
"""


def _churn_for_month(m0: str, m1: str) -> str:
    return f"""
  SELECT CAST(COUNT(*) FILTER (WHERE cur.status = 'canceled' AND cur.end_date BETWEEN DATE '{m0}' AND DATE '{m1}') AS BIGINT) AS churned,
         CAST(COUNT(*) AS BIGINT) AS base
  FROM companies c JOIN cur ON cur.company_id = c.id
  WHERE c.signup_date < DATE '{m0}'
    AND (cur.status <> 'canceled' OR cur.end_date IS NULL OR cur.end_date >= DATE '{m0}')"""


CHURN_RATE_SQL = f"""
WITH {CURRENT_SUBSCRIPTION_CTE}, r AS ({_churn_for_month('2026-06-01', '2026-06-30')})
SELECT churned, base, CASE WHEN base = 0 THEN 0.0 ELSE churned / base END AS churn_rate FROM r
"""

NET_REVENUE_RETENTION_SQL = f"""
WITH {LEDGER_CTE},
x AS (SELECT * FROM ledger WHERE company_id IN (SELECT id FROM companies WHERE signup_date < DATE '2026-06-01')),
r AS (
  SELECT CAST(COALESCE(SUM(mrr_change) FILTER (WHERE event_date < DATE '2026-06-01'), 0) AS DECIMAL(20,2)) AS start_mrr,
         CAST(COALESCE(SUM(mrr_change) FILTER (WHERE event_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
                                                 AND event_type <> 'new_subscription'), 0) AS DECIMAL(20,2)) AS net_change
  FROM x)
SELECT start_mrr, net_change,
       CASE WHEN start_mrr = 0 THEN 0.0 ELSE CAST(start_mrr + net_change AS DOUBLE) / CAST(start_mrr AS DOUBLE) END AS nrr
FROM r
"""

NEW_PAYING_BY_MONTH_SQL = f"""
WITH {LEDGER_CTE}
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS new_paying
FROM ledger WHERE event_type = 'new_subscription' AND mrr_change > 0
GROUP BY 1 ORDER BY 1
"""


def _cac_for(month: str) -> str:
    return f"""
  SELECT DATE '{month}' AS month,
         CAST(COALESCE((SELECT SUM(amount) FROM marketing_spend
                        WHERE CAST(date_trunc('month', month) AS DATE) = DATE '{month}'), 0) AS DECIMAL(22,2)) AS spend,
         CAST((SELECT COUNT(*) FROM ledger WHERE event_type = 'new_subscription' AND mrr_change > 0
               AND CAST(date_trunc('month', event_date) AS DATE) = DATE '{month}') AS BIGINT) AS new_paying"""


ACQUISITION_COST_SQL = f"""
WITH {LEDGER_CTE}, r AS ({_cac_for('2026-06-01')})
SELECT month, spend, new_paying,
       CASE WHEN new_paying = 0 THEN 0.0 ELSE CAST(spend AS DOUBLE) / new_paying END AS cac FROM r
"""

LIFETIME_VALUE_SQL = f"""
WITH {CURRENT_SUBSCRIPTION_CTE},
ch AS ({_churn_for_month('2026-06-01', '2026-06-30')}),
a AS (SELECT COALESCE(AVG(CAST(mrr_amount AS DOUBLE)) FILTER (WHERE status = 'active' AND mrr_amount > 0), 0.0) AS arpu FROM subscriptions)
SELECT a.arpu,
       CASE WHEN ch.base = 0 THEN 0.0 ELSE ch.churned / ch.base END AS churn_rate,
       CASE WHEN a.arpu = 0 OR ch.churned = 0 THEN 0.0 ELSE a.arpu / (ch.churned / ch.base) END AS clv
FROM a, ch
"""

KPI_DELTAS_SQL = f"""
WITH t AS ({MRR_TREND_SQL}), g AS ({CUSTOMER_GROWTH_SQL}),
p AS (
  SELECT (SELECT mrr FROM t WHERE month = DATE '2026-06-01') AS m1, (SELECT mrr FROM t WHERE month = DATE '2026-05-01') AS m0,
         (SELECT active_customers FROM g WHERE month = DATE '2026-06-01') AS c1,
         (SELECT active_customers FROM g WHERE month = DATE '2026-05-01') AS c0)
SELECT CASE WHEN m0 IS NULL OR m0 = 0 THEN NULL ELSE (CAST(m1 AS DOUBLE) - CAST(m0 AS DOUBLE)) / CAST(m0 AS DOUBLE) * 100 END AS mrr_delta_pct,
       CASE WHEN m0 IS NULL OR m0 = 0 THEN NULL ELSE (CAST(m1 AS DOUBLE) - CAST(m0 AS DOUBLE)) / CAST(m0 AS DOUBLE) * 100 END AS arr_delta_pct,
       CASE WHEN c0 IS NULL OR c0 = 0 THEN NULL ELSE (CAST(c1 AS DOUBLE) - CAST(c0 AS DOUBLE)) / CAST(c0 AS DOUBLE) * 100 END AS customers_delta_pct
FROM p
"""

EXECUTIVE_OVERVIEW_SQL = f"""
WITH t AS ({MRR_TREND_SQL}), g AS ({CUSTOMER_GROWTH_SQL}), cac AS ({ACQUISITION_COST_SQL}),
clv AS ({LIFETIME_VALUE_SQL}), nrr AS ({NET_REVENUE_RETENTION_SQL}),
p AS (SELECT (SELECT mrr FROM t WHERE month = DATE '2026-06-01') AS m1, (SELECT mrr FROM t WHERE month = DATE '2026-05-01') AS m0)
SELECT CAST(p.m1 AS DOUBLE) AS mrr, CAST(p.m1 * 12 AS DOUBLE) AS arr,
       CASE WHEN p.m0 = 0 THEN 0.0 ELSE (CAST(p.m1 AS DOUBLE) - CAST(p.m0 AS DOUBLE)) / CAST(p.m0 AS DOUBLE) * 100 END AS revenue_growth_pct,
       (SELECT active_customers FROM g WHERE month = DATE '2026-06-01') AS customer_count,
       cac.cac, clv.clv, clv.churn_rate * 100 AS churn_rate_pct, nrr.nrr * 100 AS nrr_pct
FROM p, cac, clv, nrr
"""

MONTHLY_CHURN_RATE_SERIES_SQL = f"""
WITH {CURRENT_SUBSCRIPTION_CTE}, {MONTHS_CTE},
r AS (
  SELECT m.month,
    CAST(COUNT(c.id) FILTER (WHERE cur.status = 'canceled' AND cur.end_date BETWEEN m.month AND last_day(m.month)) AS BIGINT) AS churned,
    CAST(COUNT(c.id) AS BIGINT) AS base
  FROM months m
  LEFT JOIN (companies c JOIN cur ON cur.company_id = c.id)
    ON c.signup_date < m.month AND (cur.status <> 'canceled' OR cur.end_date IS NULL OR cur.end_date >= m.month)
  GROUP BY m.month)
SELECT month, churned, base, CASE WHEN base = 0 THEN 0.0 ELSE churned / base END AS churn_rate FROM r ORDER BY month
"""

MONTHLY_NRR_SERIES_SQL = f"""
WITH {LEDGER_CTE}, {MONTHS_CTE},
r AS (
  SELECT m.month,
    CAST(COALESCE((SELECT SUM(l.mrr_change) FROM ledger l JOIN companies c ON c.id = l.company_id
                   WHERE c.signup_date < m.month AND l.event_date < m.month), 0) AS DECIMAL(20,2)) AS start_mrr,
    CAST(COALESCE((SELECT SUM(l.mrr_change) FROM ledger l JOIN companies c ON c.id = l.company_id
                   WHERE c.signup_date < m.month AND l.event_date BETWEEN m.month AND last_day(m.month)
                     AND l.event_type <> 'new_subscription'), 0) AS DECIMAL(20,2)) AS net_change
  FROM months m)
SELECT month, start_mrr, net_change,
       CASE WHEN start_mrr = 0 THEN 0.0 ELSE CAST(start_mrr + net_change AS DOUBLE) / CAST(start_mrr AS DOUBLE) END AS nrr
FROM r ORDER BY month
"""

MONTHLY_CAC_SERIES_SQL = f"""
WITH {LEDGER_CTE}, {MONTHS_CTE},
r AS (
  SELECT m.month,
    CAST(COALESCE((SELECT SUM(amount) FROM marketing_spend s
                   WHERE CAST(date_trunc('month', s.month) AS DATE) = m.month), 0) AS DECIMAL(22,2)) AS spend,
    CAST((SELECT COUNT(*) FROM ledger WHERE event_type = 'new_subscription' AND mrr_change > 0
          AND CAST(date_trunc('month', event_date) AS DATE) = m.month) AS BIGINT) AS new_paying
  FROM months m)
SELECT month, spend, new_paying, CASE WHEN new_paying = 0 THEN 0.0 ELSE CAST(spend AS DOUBLE) / new_paying END AS cac
FROM r ORDER BY month
"""

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "mrr_trend": MRR_TREND_SQL,
    "mrr_waterfall": MRR_WATERFALL_SQL,
    "mrr_bridge": MRR_BRIDGE_SQL,
    "customer_growth": CUSTOMER_GROWTH_SQL,
    "subscription_breakdown": SUBSCRIPTION_BREAKDOWN_SQL,
    "churn_rate": CHURN_RATE_SQL,
    "net_revenue_retention": NET_REVENUE_RETENTION_SQL,
    "new_paying_by_month": NEW_PAYING_BY_MONTH_SQL,
    "acquisition_cost": ACQUISITION_COST_SQL,
    "lifetime_value": LIFETIME_VALUE_SQL,
    "kpi_deltas": KPI_DELTAS_SQL,
    "executive_overview": EXECUTIVE_OVERVIEW_SQL,
    "monthly_churn_rate_series": MONTHLY_CHURN_RATE_SERIES_SQL,
    "monthly_nrr_series": MONTHLY_NRR_SERIES_SQL,
    "monthly_cac_series": MONTHLY_CAC_SERIES_SQL,
}
