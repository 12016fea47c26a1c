"""Feature usage by the plan that each account was on when the feature was used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.operators.engagement import feature_of
from recurra.operators.revenue import ledger

#: Plan of accounts without one, before their first ledger row or after a cancellation.
NO_PLAN = "none"


def plan_changes(subscription_events: DataFrame) -> DataFrame:
    """Per account the days on which its plan changed hands: company_id, changes (day, id, plan).

    Of a day's ledger rows the one with the highest id holds from the start of that day.
    """
    last = F.max(F.struct(F.col("event_date").alias("day"), F.col("subscription_event_id").alias("id"), F.col("new_plan").alias("plan")))
    daily = ledger(subscription_events).groupBy("company_id", "event_date").agg(last.alias("change"))
    return daily.groupBy("company_id").agg(F.collect_list("change").alias("changes"))


def plan_at_event(product_events: DataFrame, subscription_events: DataFrame) -> DataFrame:
    """Events, users and accounts per feature and plan in force on the day of use.

    Of an event's copies the one received first counts. Events are first summed up per
    account, day, seat and feature. Each sum then meets one row, its account's plan history,
    and picks the latest change from it, so no event is paired with every ledger row.
    """
    used = feature_of().alias("feature_name")
    first = F.min_by(F.struct("company_id", "user_id", used, F.to_date("timestamp").alias("day")), "received_at")
    sums = (
        product_events.groupBy("event_id").agg(first.alias("e")).select("e.*").where(F.col("feature_name").isNotNull())
        .groupBy("company_id", "day", "user_id", "feature_name").agg(F.count(F.lit(1)).alias("events"))
    )
    so_far = F.array_max(F.filter("changes", lambda change: change["day"] <= F.col("day")))
    placed = sums.join(plan_changes(subscription_events), "company_id", "left").select(
        F.coalesce(so_far["plan"], F.lit(NO_PLAN)).alias("plan"), "feature_name", "company_id", "user_id", "events"
    )
    # One row per seat first, so that the distinct counts see few rows.
    seats = placed.groupBy("plan", "feature_name", "company_id", "user_id").agg(F.sum("events").alias("events"))
    return seats.groupBy("plan", "feature_name").agg(
        F.sum("events").alias("events"), F.count_distinct("user_id").alias("active_users"), F.count_distinct("company_id").alias("accounts")
    )
