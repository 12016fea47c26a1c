"""Reference SQL (DuckDB dialect) for account health, features and lifecycle at the default ``as_of``.

Stored scores are rounded from the decimal a double prints as (0.125 to 0.13),
which is what a decimal column does with a value handed over as text.

One CTE chain computes every per-account input the naive way (``EXISTS`` for the
roster check, ``COUNT(DISTINCT)`` per user, a plain ``MAX`` for recency); each
query selects its columns from it. Windows: 30 days from 2026-06-01 00:00 UTC,
90 days from 2026-04-02 00:00 UTC; ``as_of`` is 2026-06-30 23:59:59 UTC.
"""

from recurra.operators.revenue_sql import CURRENT_SUBSCRIPTION_CTE

SCORED_ACCOUNTS_CTE = f"""{CURRENT_SUBSCRIPTION_CTE},
win AS (SELECT * FROM product_events WHERE "timestamp" >= TIMESTAMPTZ '2026-06-01 00:00:00+00'),
seat_counts AS (SELECT company_id, COUNT(*) AS seats FROM users GROUP BY company_id),
roster_active AS (
  SELECT u.company_id, COUNT(*) AS active_users FROM users u
  WHERE EXISTS (SELECT 1 FROM win e WHERE e.user_id = u.id AND e.company_id = u.company_id)
  GROUP BY u.company_id),
adoption AS (
  SELECT company_id, COUNT(*) AS event_users, COUNT(*) FILTER (WHERE n >= 3) AS adopters
  FROM (SELECT company_id, user_id, COUNT(DISTINCT NULLIF(feature_name, '')) AS n FROM win GROUP BY company_id, user_id)
  GROUP BY company_id),
tickets AS (
  SELECT company_id,
         SUM(CASE priority WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 WHEN 'urgent' THEN 5 ELSE 0 END) AS penalty
  FROM (SELECT DISTINCT * FROM support_tickets)
  WHERE created_at >= TIMESTAMPTZ '2026-04-02 00:00:00+00' GROUP BY company_id),
latest AS (SELECT company_id, MAX("timestamp") AS last_ts FROM product_events GROUP BY company_id),
facts AS (
  SELECT c.id AS company_id, c.name, c.company_size, c.signup_date,
         COALESCE(cur.plan_name, 'none') AS plan_name, COALESCE(cur.status, 'none') AS status,
         cur.id IS NOT NULL AS has_subscription, cur.end_date,
         COALESCE(cur.status = 'canceled' AND cur.end_date IS NOT NULL AND cur.end_date <= DATE '2026-06-30', false) AS is_churned,
         COALESCE(s.seats, 0) AS seats, COALESCE(r.active_users, 0) AS active_users,
         COALESCE(a.event_users, 0) AS event_users, COALESCE(a.adopters, 0) AS adopters,
         COALESCE(t.penalty, 0) AS penalty, l.last_ts
  FROM companies c
  LEFT JOIN cur ON cur.company_id = c.id
  LEFT JOIN seat_counts s ON s.company_id = c.id
  LEFT JOIN roster_active r ON r.company_id = c.id
  LEFT JOIN adoption a ON a.company_id = c.id
  LEFT JOIN tickets t ON t.company_id = c.id
  LEFT JOIN latest l ON l.company_id = c.id),
subscores AS (
  SELECT *,
    CASE WHEN seats = 0 THEN 0.0 ELSE CAST(active_users AS DOUBLE) / seats * 25.0 END AS usage_score,
    CASE WHEN event_users = 0 THEN 0.0 ELSE CAST(adopters AS DOUBLE) / event_users * 100.0 END / 4.0 AS adoption_score,
    greatest(0.0, 25.0 - penalty) AS support_score,
    (CASE plan_name WHEN 'free' THEN 5.0 WHEN 'starter' THEN 12.0 WHEN 'professional' THEN 18.0
                    WHEN 'enterprise' THEN 25.0 ELSE 0.0 END) / (CASE WHEN status = 'past_due' THEN 2.0 ELSE 1.0 END) AS revenue_score,
    CASE WHEN company_size <= 0 THEN 0.0
         ELSE least(25.0, greatest(0.0, CAST(active_users AS DOUBLE) / company_size * 25.0)) END AS seat_penetration_score,
    CAST(greatest(0, floor((epoch_us(TIMESTAMPTZ '2026-06-30 23:59:59+00') - epoch_us(CAST(signup_date AS TIMESTAMP)))
                           / 86400000000.0 + 0.5)) AS INTEGER) AS tenure_days
  FROM facts),
scored AS (
  SELECT *,
    CASE WHEN last_ts IS NULL THEN tenure_days
         ELSE CAST(greatest(0, floor((epoch_us(TIMESTAMPTZ '2026-06-30 23:59:59+00') - epoch_us(last_ts))
                                     / 86400000000.0 + 0.5)) AS INTEGER) END AS recency_days,
    usage_score + adoption_score + support_score + revenue_score AS overall_score
  FROM subscores),
banded AS (
  SELECT *,
    CASE WHEN overall_score >= 70 THEN 'low' WHEN overall_score >= 40 THEN 'medium' ELSE 'high' END AS risk_level,
    CASE WHEN usage_score <= adoption_score AND usage_score <= support_score AND usage_score <= revenue_score THEN 'reengage'
         WHEN adoption_score <= support_score AND adoption_score <= revenue_score THEN 'feature_training'
         WHEN support_score <= revenue_score THEN 'support_checkin'
         ELSE 'renewal_review' END AS weakest_topic
  FROM scored),
accounts AS (
  SELECT *,
    CASE WHEN risk_level = 'low' THEN
           CASE WHEN revenue_score > usage_score AND revenue_score > adoption_score AND revenue_score > support_score
                THEN 'upgrade_discussion' ELSE 'maintain' END
         WHEN risk_level = 'medium' THEN weakest_topic
         ELSE 'urgent_' || weakest_topic END AS recommended_action
  FROM banded)"""

CARD_FILTER = "(NOT has_subscription OR NOT (status = 'canceled' AND end_date <= DATE '2026-06-30'))"

ACTIVE_USERS_SQL = f"WITH {SCORED_ACCOUNTS_CTE} SELECT company_id, CAST(seats AS BIGINT) AS seats, CAST(active_users AS BIGINT) AS active_users FROM accounts"
USAGE_SCORE_SQL = f"WITH {SCORED_ACCOUNTS_CTE} SELECT company_id, usage_score FROM accounts"
ADOPTION_SCORE_SQL = f"WITH {SCORED_ACCOUNTS_CTE} SELECT company_id, adoption_score FROM accounts"
SUPPORT_SCORE_SQL = f"WITH {SCORED_ACCOUNTS_CTE} SELECT company_id, CAST(penalty AS BIGINT) AS penalty, support_score FROM accounts"
REVENUE_SCORE_SQL = f"WITH {SCORED_ACCOUNTS_CTE} SELECT company_id, plan_name, status, revenue_score FROM accounts"
SEAT_PENETRATION_SCORE_SQL = f"WITH {SCORED_ACCOUNTS_CTE} SELECT company_id, seat_penetration_score FROM accounts"
TENURE_DAYS_SQL = f"WITH {SCORED_ACCOUNTS_CTE} SELECT company_id, tenure_days FROM accounts"
RECENCY_DAYS_SQL = f"WITH {SCORED_ACCOUNTS_CTE} SELECT company_id, recency_days FROM accounts"
HEALTH_SCORE_SQL = f"""WITH {SCORED_ACCOUNTS_CTE}
SELECT company_id, usage_score, adoption_score, support_score, revenue_score, overall_score, risk_level FROM accounts"""
HEALTH_ACTION_SQL = f"WITH {SCORED_ACCOUNTS_CTE} SELECT company_id, risk_level, recommended_action FROM accounts"

ACCOUNT_FEATURES_COLUMNS = """company_id, usage_score, adoption_score, support_score, revenue_score, seat_penetration_score,
       CAST(tenure_days AS DOUBLE) AS tenure_days, CAST(recency_days AS DOUBLE) AS recency_days"""

ACCOUNT_FEATURES_SQL = f"WITH {SCORED_ACCOUNTS_CTE} SELECT {ACCOUNT_FEATURES_COLUMNS}, NOT is_churned AS is_active FROM accounts"
CHURN_TRAINING_SET_SQL = f"WITH {SCORED_ACCOUNTS_CTE} SELECT {ACCOUNT_FEATURES_COLUMNS}, is_churned AS churned FROM accounts"

HEALTH_CARDS_SQL = f"""WITH {SCORED_ACCOUNTS_CTE},
cards AS (SELECT * FROM accounts WHERE {CARD_FILTER})
SELECT company_id, name AS company_name, plan_name AS plan_tier, usage_score, adoption_score, support_score, revenue_score,
       overall_score, risk_level, recommended_action, (SELECT CAST(COUNT(*) AS BIGINT) FROM cards) AS total
FROM cards ORDER BY company_id LIMIT 25"""

LIFECYCLE_STAGE_SQL = f"""WITH {SCORED_ACCOUNTS_CTE},
m AS (SELECT *, CAST((2026 * 12 + 6) - (year(signup_date) * 12 + month(signup_date)) AS INTEGER) AS months FROM accounts)
SELECT company_id, months, overall_score,
  CASE WHEN is_churned THEN 'churned' WHEN months < 1 THEN 'trial' WHEN months < 3 THEN 'onboarding'
       WHEN overall_score >= 80 THEN CASE WHEN months >= 6 THEN 'power_user' ELSE 'growing' END
       WHEN overall_score < 40 THEN 'at_risk' ELSE 'active' END AS stage
FROM m"""

FEATURE_NAMES = ["usage_score", "adoption_score", "support_score", "revenue_score", "seat_penetration_score", "tenure_days", "recency_days"]

POPULATION_AVERAGES_SQL = f"""WITH f AS ({ACCOUNT_FEATURES_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{name}' AS feature, COALESCE(AVG({name}) FILTER (WHERE is_active), 0.0) AS mean FROM f"
    for i, name in enumerate(FEATURE_NAMES)
)

SEGMENT_LABELS = ["High Product Usage", "Strong Feature Adoption", "Low Support Burden", "High Plan Value", "Deep Organizational Adoption"]

SEGMENT_DRIVERS_SQL = f"""WITH f AS ({ACCOUNT_FEATURES_SQL}),
mean AS (SELECT {", ".join(f"AVG({n}) AS m_{n}" for n in FEATURE_NAMES[:5])} FROM f WHERE is_active),
dev AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT company_id, {i + 1} AS pos, '{label}' AS label, round({name} - m_{name}, 9) AS d FROM f, mean WHERE is_active"
    for i, (name, label) in enumerate(zip(FEATURE_NAMES[:5], SEGMENT_LABELS))
) + """),
ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY d DESC, pos) AS rn FROM dev)
SELECT company_id, MAX(label) FILTER (WHERE rn = 1) AS primary_driver, MAX(label) FILTER (WHERE rn = 2) AS secondary_driver
FROM ranked GROUP BY company_id"""

HEALTH_SCORE_SNAPSHOTS_SQL = f"""WITH {SCORED_ACCOUNTS_CTE}
SELECT CAST(company_id AS VARCHAR) || ':2026-06-30' AS id, company_id, DATE '2026-06-30' AS score_date,
       CAST(round(CAST(CAST(usage_score AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DECIMAL(5,2)) AS usage_score, CAST(round(CAST(CAST(adoption_score AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DECIMAL(5,2)) AS adoption_score,
       CAST(round(CAST(CAST(support_score AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DECIMAL(5,2)) AS support_score, CAST(round(CAST(CAST(revenue_score AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DECIMAL(5,2)) AS revenue_score,
       CAST(round(CAST(CAST(overall_score AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DECIMAL(5,2)) AS overall_score, risk_level, recommended_action
FROM accounts WHERE {CARD_FILTER}"""

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "active_users": ACTIVE_USERS_SQL,
    "usage_score": USAGE_SCORE_SQL,
    "adoption_score": ADOPTION_SCORE_SQL,
    "support_score": SUPPORT_SCORE_SQL,
    "revenue_score": REVENUE_SCORE_SQL,
    "seat_penetration_score": SEAT_PENETRATION_SCORE_SQL,
    "tenure_days": TENURE_DAYS_SQL,
    "recency_days": RECENCY_DAYS_SQL,
    "health_score": HEALTH_SCORE_SQL,
    "health_action": HEALTH_ACTION_SQL,
    "account_features": ACCOUNT_FEATURES_SQL,
    "churn_training_set": CHURN_TRAINING_SET_SQL,
    "health_cards": HEALTH_CARDS_SQL,
    "lifecycle_stage": LIFECYCLE_STAGE_SQL,
    "population_averages": POPULATION_AVERAGES_SQL,
    "segment_drivers": SEGMENT_DRIVERS_SQL,
    "health_score_snapshots": HEALTH_SCORE_SNAPSHOTS_SQL,
}
