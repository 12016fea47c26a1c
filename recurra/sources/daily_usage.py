"""A daily usage table per account, kept up to date from successive loads of the usage log.

Each load stores the events that no earlier load brought and new versions of the days they
fall on, then commits both at once. Readers take the newest committed version of every day,
so a late event corrects its own day and a load that stopped half-way leaves no trace. Nothing
stored is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators.engagement import feature_of
from recurra.sources import commits

EVENTS_SCHEMA = "event_id bigint, company_id bigint, user_id bigint, feature string, timestamp timestamp, day date, run string, month date"
DAILY_SCHEMA = (
    "company_id bigint, events bigint, active_users bigint, features_used bigint, last_event_at timestamp, day date, run string, month date"
)


def _write(frame: DataFrame, path: str, *order: str) -> None:
    """A folder per month with rows in order of days, from ranges of rows, so that no day is one task's alone."""
    parts = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    laid = frame.withColumn("month", F.trunc("day", "month")).repartitionByRange(parts, "day", *order)
    laid.sortWithinPartitions("day", *order).write.partitionBy("month").parquet(path)


def add_usage_load(events: DataFrame, store: str) -> None:
    """Add one load of the usage log to the store; events that it already holds change nothing.

    Of an event's copies the one received first counts, so loads come in order of received_at.
    """
    spark = events.sparkSession
    fields = ["event_id", "company_id", "user_id", feature_of().alias("feature"), "timestamp"]
    known = commits.committed_rows(spark, store, "events", EVENTS_SCHEMA)
    ids = events.agg(F.min("event_id").alias("low"), F.max("event_id").alias("high")).first()
    # Stored files are in order of days and ids, so only those with ids of this load are read.
    same_ids = known.where(F.col("event_id").between(ids["low"], ids["high"])).select("event_id")
    first = events.select(*fields, "received_at").join(same_ids, "event_id", "left_anti").groupBy("event_id").agg(
        F.min_by(F.struct("company_id", "user_id", "feature", "timestamp"), "received_at").alias("e")
    )
    run = commits.new_run_id()
    _write(first.select("event_id", "e.*").withColumn("day", F.to_date("timestamp")), f"{store}/events/run={run}", "event_id")
    added = spark.read.schema(EVENTS_SCHEMA).parquet(f"{store}/events/run={run}").withColumn("run", F.lit(run))
    days = [row.day for row in added.select("day").distinct().collect()]
    if not days:
        return
    months = sorted({day.replace(day=1) for day in days})
    touched = known.unionByName(added).where(F.col("month").isin(months) & F.col("day").isin(days))
    daily = touched.groupBy("company_id", "day").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("feature").alias("features_used"), F.max("timestamp").alias("last_event_at"),
    )
    _write(daily, f"{store}/daily/run={run}", "company_id")
    commits.commit(spark, store, "load", run, run)


def account_daily_usage(spark: SparkSession, store: str) -> DataFrame:
    """One row per account and UTC day with an event: events, active users, features used, latest event."""
    daily = commits.committed_rows(spark, store, "daily", DAILY_SCHEMA)
    newest = daily.groupBy("day").agg(F.max("run").alias("run"))
    return daily.join(newest, ["day", "run"]).select(
        "company_id", "day", "events", "active_users", "features_used", "last_event_at"
    )
