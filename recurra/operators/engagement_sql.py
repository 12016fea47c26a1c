"""Reference SQL (DuckDB dialect) for the engagement operators at the default ``as_of``.

Rolling counts are plain ``COUNT(DISTINCT)`` per report day over each window, the
naive form the Spark interval plan must agree with.
"""

EVENT_DAYS_CTE = """ev AS (
  SELECT user_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM product_events)"""

REPORT_DAYS_CTE = """days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-06-01', DATE '2026-06-30', INTERVAL 1 DAY) t(d))"""

ENGAGEMENT_TREND_SQL = f"""
WITH {EVENT_DAYS_CTE}, {REPORT_DAYS_CTE}
SELECT d.day,
  CAST((SELECT COUNT(DISTINCT user_id) FROM ev WHERE ev.day = d.day) AS BIGINT) AS dau,
  CAST((SELECT COUNT(DISTINCT user_id) FROM ev WHERE ev.day BETWEEN d.day - 6 AND d.day) AS BIGINT) AS wau,
  CAST((SELECT COUNT(DISTINCT user_id) FROM ev WHERE ev.day BETWEEN d.day - 29 AND d.day) AS BIGINT) AS mau
FROM days d ORDER BY d.day
"""

STICKINESS_SQL = f"""
WITH t AS ({ENGAGEMENT_TREND_SQL})
SELECT day, dau, mau, CASE WHEN mau = 0 THEN 0.0 ELSE CAST(dau AS DOUBLE) / mau * 100 END AS stickiness_pct FROM t
"""

FEATURE_ADOPTION_RATE_SQL = """
WITH u AS (
  SELECT user_id, COUNT(DISTINCT NULLIF(feature_name, '')) AS n
  FROM product_events WHERE "timestamp" >= TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY user_id)
SELECT CAST(COUNT(*) AS BIGINT) AS active_users,
       CAST(COUNT(*) FILTER (WHERE n >= 3) AS BIGINT) AS adopting_users,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE CAST(COUNT(*) FILTER (WHERE n >= 3) AS DOUBLE) / COUNT(*) * 100 END AS adoption_pct
FROM u
"""

ACTIVATION_FUNNEL_SQL = """
WITH f AS (SELECT user_id, COUNT(DISTINCT NULLIF(feature_name, '')) AS n FROM product_events GROUP BY user_id),
paid AS (SELECT DISTINCT company_id FROM subscriptions WHERE plan_name <> 'free'),
s AS (
  SELECT u.first_login_at IS NOT NULL AS s2,
         u.first_login_at IS NOT NULL AND COALESCE(f.n, 0) >= 1 AS s3,
         u.first_login_at IS NOT NULL AND COALESCE(f.n, 0) >= 3 AS s4,
         u.first_login_at IS NOT NULL AND COALESCE(f.n, 0) >= 3 AND p.company_id IS NOT NULL AS s5
  FROM users u LEFT JOIN f ON f.user_id = u.id LEFT JOIN paid p ON p.company_id = u.company_id)
SELECT 1 AS position, 'signup' AS stage, CAST(COUNT(*) AS BIGINT) AS users FROM s
UNION ALL SELECT 2, 'first_login', CAST(COUNT(*) FILTER (WHERE s2) AS BIGINT) FROM s
UNION ALL SELECT 3, 'first_feature_usage', CAST(COUNT(*) FILTER (WHERE s3) AS BIGINT) FROM s
UNION ALL SELECT 4, 'product_adoption', CAST(COUNT(*) FILTER (WHERE s4) AS BIGINT) FROM s
UNION ALL SELECT 5, 'paid_conversion', CAST(COUNT(*) FILTER (WHERE s5) AS BIGINT) FROM s
"""

FEATURE_USAGE_RANKING_SQL = """
WITH c AS (
  SELECT feature_name, CAST(COUNT(DISTINCT event_id) AS BIGINT) AS events
  FROM product_events WHERE feature_name IS NOT NULL AND feature_name <> '' GROUP BY feature_name)
SELECT feature_name, events, CAST(row_number() OVER (ORDER BY events DESC, feature_name) AS INTEGER) AS rank
FROM c ORDER BY rank
"""

COHORT_RETENTION_SQL = """
WITH u AS (SELECT id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS cm FROM users),
sizes AS (SELECT cm, COUNT(*) AS size FROM u WHERE cm BETWEEN DATE '2025-07-01' AND DATE '2026-06-01' GROUP BY cm),
cells AS (SELECT cm, size, unnest(generate_series(0, date_diff('month', cm, DATE '2026-06-01'))) AS o FROM sizes),
act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS m FROM product_events),
r AS (
  SELECT c.cm, c.o, c.size,
    (SELECT COUNT(*) FROM u JOIN act ON act.user_id = u.id
     WHERE u.cm = c.cm AND act.m = CAST(c.cm + to_months(CAST(c.o AS INTEGER)) AS DATE)) AS retained
  FROM cells c)
SELECT cm AS cohort_month, CAST(o AS INTEGER) AS "offset", CAST(size AS BIGINT) AS cohort_size,
       CAST(retained AS BIGINT) AS retained, CAST(retained AS DOUBLE) / size * 100 AS retention_pct
FROM r ORDER BY cm, o
"""

COHORT_MATRIX_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL})
SELECT cohort_month, cohort_size,
""" + ",\n".join(
    f"  MAX(retention_pct) FILTER (WHERE \"offset\" = {i}) AS m{i}" for i in range(12)
) + """
FROM r GROUP BY cohort_month, cohort_size ORDER BY cohort_month
"""

PRODUCT_OVERVIEW_SQL = f"""
WITH t AS ({ENGAGEMENT_TREND_SQL}), a AS ({FEATURE_ADOPTION_RATE_SQL})
SELECT t.dau, t.wau, t.mau, CASE WHEN t.mau = 0 THEN 0.0 ELSE CAST(t.dau AS DOUBLE) / t.mau * 100 END AS stickiness_pct,
       a.adoption_pct AS feature_adoption_pct
FROM t, a WHERE t.day = DATE '2026-06-30'
"""

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "engagement_trend": ENGAGEMENT_TREND_SQL,
    "stickiness": STICKINESS_SQL,
    "feature_adoption_rate": FEATURE_ADOPTION_RATE_SQL,
    "activation_funnel": ACTIVATION_FUNNEL_SQL,
    "feature_usage_ranking": FEATURE_USAGE_RANKING_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "cohort_matrix": COHORT_MATRIX_SQL,
    "product_overview": PRODUCT_OVERVIEW_SQL,
}

ACCOUNT_DAILY_USAGE_SQL = """
WITH first_copies AS (
    SELECT DISTINCT ON (event_id) * FROM product_events ORDER BY event_id, received_at
)
SELECT company_id, CAST(timestamp AS DATE) AS day, count(*) AS events, count(DISTINCT user_id) AS active_users,
       count(DISTINCT nullif(feature_name, '')) AS features_used, max(timestamp) AS last_event_at
FROM first_copies
GROUP BY 1, 2
"""

PLAN_AT_EVENT_SQL = """
WITH first_copies AS (
    SELECT DISTINCT ON (event_id) * FROM product_events ORDER BY event_id, received_at
),
changes AS (
    SELECT DISTINCT ON (company_id, event_date) company_id, event_date, new_plan
    FROM subscription_events ORDER BY company_id, event_date, subscription_event_id DESC
)
SELECT coalesce(c.new_plan, 'none') AS plan, feature_name, count(*) AS events,
       count(DISTINCT user_id) AS active_users, count(DISTINCT e.company_id) AS accounts
FROM (SELECT *, CAST(timestamp AS DATE) AS day FROM first_copies WHERE feature_name <> '') e
ASOF LEFT JOIN changes c ON e.company_id = c.company_id AND e.day >= c.event_date
GROUP BY 1, 2
"""

ACTIVE_USERS_ANY_RANGE_SQL = """
WITH months AS (SELECT unnest(range(DATE '2025-07-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS month),
ranges AS (
    SELECT CAST(a.month AS DATE) AS first_day, last_day(b.month) AS last_day FROM months a JOIN months b ON a.month <= b.month
),
active AS (SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS day FROM product_events)
SELECT first_day, last_day, count(DISTINCT user_id) AS active_users
FROM ranges LEFT JOIN active ON day BETWEEN first_day AND last_day
GROUP BY 1, 2
"""

USAGE_BREAKS_SQL = """
WITH first_copies AS (
    SELECT DISTINCT ON (event_id) company_id, CAST(timestamp AS DATE) AS day FROM product_events ORDER BY event_id, received_at
),
counts AS (SELECT company_id, day, count(*) AS n FROM first_copies WHERE day <= DATE '2026-06-30' GROUP BY ALL),
days AS (
    SELECT company_id, CAST(unnest(range(min(day), DATE '2026-07-01', INTERVAL 1 DAY)) AS DATE) AS day FROM counts GROUP BY company_id
),
series AS (SELECT company_id, day, CAST(coalesce(n, 0) AS DOUBLE) AS n FROM days LEFT JOIN counts USING (company_id, day)),
splits AS (
    SELECT company_id, day, avg(n) OVER before AS level_before, avg(n) OVER after AS level_after,
           count(*) OVER before AS days_before, count(*) OVER after AS days_after,
           var_pop(n) OVER before * count(*) OVER before + var_pop(n) OVER after * count(*) OVER after AS rest,
           var_pop(n) OVER (PARTITION BY company_id) * count(*) OVER (PARTITION BY company_id) AS spread
    FROM series
    WINDOW before AS (PARTITION BY company_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           after AS (PARTITION BY company_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
best AS (
    SELECT *, min(rest) OVER (PARTITION BY company_id) AS least FROM splits WHERE days_before >= 28 AND days_after >= 28 AND spread > 0
)
SELECT DISTINCT ON (company_id) company_id, day AS break_day, level_before, level_after, 1 - rest / spread AS explained
FROM best WHERE rest <= least * (1 + 1e-9) AND 1 - rest / spread >= 0.1
ORDER BY company_id, day
"""
