"""Reference SQL (DuckDB dialect) for the ingest counts, rule checks and bulk-load counts.

Written the naive way, one scan per rule, as an independent statement of what the
Spark jobs compute at the default ``as_of`` (2026-06-30 23:59:59 UTC).
"""

# (table, first-column key, expression of the row's own time, the bound it may not pass)
_LATE_RULES = [
    ("companies", "id", "signup_date", "DATE '2026-06-30'"),
    ("users", "id", "created_at", "TIMESTAMPTZ '2026-06-30 23:59:59+00'"),
    ("subscriptions", "id", "start_date", "DATE '2026-06-30'"),
    ("subscription_events", "subscription_event_id", "event_date", "DATE '2026-06-30'"),
    ("product_events", "event_id", '"timestamp"', "TIMESTAMPTZ '2026-06-30 23:59:59+00'"),
    ("support_tickets", "id", "created_at", "TIMESTAMPTZ '2026-06-30 23:59:59+00'"),
    ("marketing_spend", "id", "month", "DATE '2026-06-30'"),
]


def _ingest_row(table: str, key: str, time: str, bound: str) -> str:
    # The usage log keeps the earliest received copy of an event; other tables repeat exact copies.
    pick = f"arg_min({time}, received_at)" if table == "product_events" else f"any_value({time})"
    return f"""SELECT '{table}' AS table_name, rows_read, rows_read - kept AS rows_duplicate, late AS rows_late,
       rows_read - (rows_read - kept) - late AS rows_written
FROM (SELECT CAST(count(*) AS BIGINT) AS rows_read FROM {table}),
     (SELECT CAST(count(*) AS BIGINT) AS kept, CAST(count(*) FILTER (WHERE t > {bound}) AS BIGINT) AS late
      FROM (SELECT {key}, {pick} AS t FROM {table} GROUP BY {key}))"""


INGEST_COUNTS_SQL = "\nUNION ALL\n".join(_ingest_row(*rule) for rule in _LATE_RULES)

LOADED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {table}" for table, *_ in _LATE_RULES
)

# (table, column, allowed values) of the value-list rules.
_DOMAINS = [
    ("companies", "plan_tier", "'free', 'starter', 'professional', 'enterprise'"),
    ("companies", "customer_stage", "'trial', 'onboarding', 'active', 'growing', 'power_user', 'at_risk', 'churned'"),
    ("subscriptions", "billing_cycle", "'monthly', 'annual'"),
    ("subscriptions", "status", "'active', 'canceled', 'trialing', 'past_due'"),
    ("subscription_events", "event_type", "'new_subscription', 'upgrade', 'downgrade', 'cancellation', 'renewal'"),
    ("product_events", "device_type", "'desktop', 'mobile', 'tablet'"),
    ("support_tickets", "priority", "'low', 'medium', 'high', 'urgent'"),
    ("support_tickets", "status", "'open', 'closed', 'pending'"),
]

_CHECKS = (
    [f"SELECT '{t}' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT {k}) AS violations FROM {t}"
     for t, k, *_ in _LATE_RULES]
    + [f"SELECT '{t}', 'domain_{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({v})) FROM {t}"
       for t, c, v in _DOMAINS]
    + [f"SELECT '{t}', 'fk_company', count(*) FILTER (WHERE company_id IS NULL OR company_id NOT IN (SELECT id FROM companies)) FROM {t}"
       for t in ["users", "subscriptions", "subscription_events", "product_events", "support_tickets"]]
    + [f"SELECT '{t}', 'fk_user', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)) FROM {t}"
       for t in ["product_events", "support_tickets"]]
    + ["SELECT 'subscriptions', 'canceled_without_end_date', count(*) FILTER (WHERE status = 'canceled' AND end_date IS NULL) FROM subscriptions",
       "SELECT 'subscriptions', 'extra_subscriptions', count(*) - count(DISTINCT company_id) FROM subscriptions"]
)

CONSTRAINT_VIOLATIONS_SQL = (
    "SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (\n"
    + "\nUNION ALL\n".join(_CHECKS)
    + "\n)"
)
