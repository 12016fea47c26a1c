"""Reference SQL (DuckDB dialect) for the final state of the usage-log streams.

Once a stream is drained, its tables must equal these batch statements over the
whole log, whatever the batch boundaries and restarts were.
"""

CLEAN_EVENTS_SQL = """
WITH valid AS (
  SELECT * FROM product_events
  WHERE device_type IN ('desktop', 'mobile', 'tablet')
    AND user_id IN (SELECT id FROM users)
    AND company_id IN (SELECT id FROM companies))
SELECT event_id, user_id, company_id, "timestamp", event_name, feature_name, session_duration, device_type, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS k FROM valid)
WHERE k = 1"""

# An event counts for its UTC day when received at most 3 days after that day ends.
DAILY_ACTIVES_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, user_id, received_at, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM product_events),
flagged AS (
  SELECT *, timezone('UTC', received_at) <= CAST(day + 4 AS TIMESTAMP) AS counted FROM ev)
SELECT day, CAST(count(DISTINCT user_id) FILTER (WHERE counted) AS BIGINT) AS active_users,
       CAST(count(DISTINCT event_id) FILTER (WHERE NOT counted) AS BIGINT) AS late_dropped
FROM flagged GROUP BY day HAVING count(*) FILTER (WHERE counted) > 0"""

# An event counts when received at most 3 days after it happened.
USAGE_SESSIONS_SQL = """
WITH first_copies AS (
  SELECT DISTINCT ON (event_id) * FROM product_events ORDER BY event_id, received_at),
counted AS (SELECT * FROM first_copies WHERE received_at <= "timestamp" + INTERVAL 3 DAY),
opened AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER seat >= INTERVAL 30 MINUTE, true) AS opens
  FROM counted WINDOW seat AS (PARTITION BY user_id ORDER BY "timestamp", event_id)),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY "timestamp", event_id) AS session FROM opened)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events,
       count(DISTINCT nullif(feature_name, '')) AS features_used
FROM numbered GROUP BY user_id, session"""
