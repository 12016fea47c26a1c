"""Declared schemas of the seven source tables and the two stored tables.

The schema is fixed: every reader projects and casts to these types, and a source
column that is missing or cannot be widened to its declared type fails the job.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
SPEND = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMPANIES = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("industry", T.StringType()),
    ("company_size", T.IntegerType()),
    ("plan_tier", T.StringType()),
    ("customer_stage", T.StringType()),
    ("signup_date", T.DateType()),
    ("created_at", T.TimestampType()),
)

USERS = _schema(
    ("id", T.LongType()),
    ("company_id", T.LongType()),
    ("email", T.StringType()),
    ("role", T.StringType()),
    ("first_login_at", T.TimestampType()),
    ("last_login_at", T.TimestampType()),
    ("is_active", T.BooleanType()),
    ("created_at", T.TimestampType()),
)

SUBSCRIPTIONS = _schema(
    ("id", T.LongType()),
    ("company_id", T.LongType()),
    ("plan_name", T.StringType()),
    ("mrr_amount", MONEY),
    ("billing_cycle", T.StringType()),
    ("status", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
)

SUBSCRIPTION_EVENTS = _schema(
    ("subscription_event_id", T.LongType()),
    ("company_id", T.LongType()),
    ("event_date", T.DateType()),
    ("event_type", T.StringType()),
    ("previous_plan", T.StringType()),
    ("new_plan", T.StringType()),
    ("mrr_change", MONEY),
)

PRODUCT_EVENTS = _schema(
    ("event_id", T.LongType()),
    ("user_id", T.LongType()),
    ("company_id", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("event_name", T.StringType()),
    ("feature_name", T.StringType()),
    ("session_duration", T.IntegerType()),
    ("device_type", T.StringType()),
    ("received_at", T.TimestampType()),
)

SUPPORT_TICKETS = _schema(
    ("id", T.LongType()),
    ("company_id", T.LongType()),
    ("user_id", T.LongType()),
    ("subject", T.StringType()),
    ("priority", T.StringType()),
    ("status", T.StringType()),
    ("created_at", T.TimestampType()),
    ("resolved_at", T.TimestampType()),
)

MARKETING_SPEND = _schema(
    ("id", T.LongType()),
    ("month", T.DateType()),
    ("amount", SPEND),
)

#: Source tables in load order, with their declared schemas.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "companies": COMPANIES,
    "users": USERS,
    "subscriptions": SUBSCRIPTIONS,
    "subscription_events": SUBSCRIPTION_EVENTS,
    "product_events": PRODUCT_EVENTS,
    "support_tickets": SUPPORT_TICKETS,
    "marketing_spend": MARKETING_SPEND,
}

#: First-column key of each source table.
PRIMARY_KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in SOURCE_SCHEMAS.items()}

#: Stored model output, one row per company and prediction type.
PREDICTIONS = _schema(
    ("id", T.StringType()),
    ("company_id", T.LongType()),
    ("prediction_type", T.StringType()),
    ("prediction_date", T.DateType()),
    ("churn_probability", T.DecimalType(5, 4)),
    ("segment_label", T.StringType()),
    ("main_drivers", T.StringType()),
    ("recommendation", T.StringType()),
    ("model_version", T.StringType()),
)

#: Dated health snapshots.
HEALTH_SNAPSHOTS = _schema(
    ("id", T.StringType()),
    ("company_id", T.LongType()),
    ("score_date", T.DateType()),
    ("usage_score", T.DecimalType(5, 2)),
    ("adoption_score", T.DecimalType(5, 2)),
    ("support_score", T.DecimalType(5, 2)),
    ("revenue_score", T.DecimalType(5, 2)),
    ("overall_score", T.DecimalType(5, 2)),
    ("risk_level", T.StringType()),
    ("recommended_action", T.StringType()),
)
