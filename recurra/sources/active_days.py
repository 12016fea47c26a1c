"""A small stored table that answers exact distinct active users for any range of days.

A user is active in a range exactly if one of their active days lies in it whose previous
active day, if any, lies before it. So it is enough to store how many users have each pair
of an active day and the active day before. The table has at most one row per pair of days,
however many users there are, and sums of its rows are exact.

Later events may fall between two stored days of a user and part them. Each load therefore
stores the pairs it adds as positive and those it breaks up as negative counts, beside the
users' new active days. Both are committed together, and nothing stored is rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf, add_months, last_day
from recurra.sources import commits

DAYS_SCHEMA = "user_id bigint, day date, run string"
PAIRS_SCHEMA = "day date, previous date, users bigint, run string"


def _pairs(days: DataFrame, sign: int) -> DataFrame:
    """Every active day of the users with the one before, counted with a sign."""
    before = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    return days.select("user_id", "day", before.alias("previous"), F.lit(sign).alias("users")).drop("user_id")


def add_active_days(events: DataFrame, store: str) -> None:
    """Add events (user_id, timestamp) to the store; days on which a user is already known as active change nothing."""
    spark = events.sparkSession
    known = commits.committed_rows(spark, store, "days", DAYS_SCHEMA).select("user_id", "day")
    loaded = events.where("user_id is not null").select("user_id", F.to_date("timestamp").alias("day")).distinct()
    run = commits.new_run_id()
    loaded.join(known, ["user_id", "day"], "left_anti").write.parquet(f"{store}/days/run={run}")
    added = spark.read.schema("user_id bigint, day date").parquet(f"{store}/days/run={run}")
    if added.isEmpty():
        return
    touched = known.join(added.select("user_id").distinct(), "user_id", "left_semi")
    change = _pairs(touched.union(added), 1).union(_pairs(touched, -1)).groupBy("day", "previous").agg(F.sum("users").alias("users"))
    change.where("users <> 0").coalesce(1).write.parquet(f"{store}/pairs/run={run}")
    commits.commit(spark, store, "load", run, run)


def active_users(spark: SparkSession, store: str, ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct active users per range of days, both ends included: first_day, last_day, active_users.

    Reads the stored pairs of days only. Ranges given twice come up once; a range without
    events has 0 users.
    """
    asked = spark.createDataFrame(sorted(set(ranges)), "first_day date, last_day date")
    pairs = commits.committed_rows(spark, store, "pairs", PAIRS_SCHEMA).groupBy("day", "previous").agg(F.sum("users").alias("users"))
    first = F.col("previous").isNull() | (F.col("previous") < F.col("first_day"))
    # The list of ranges came from the caller and fits in each task.
    counted = pairs.join(F.broadcast(asked), F.col("day").between(F.col("first_day"), F.col("last_day")) & first)
    sums = counted.groupBy("first_day", "last_day").agg(F.sum("users").alias("active_users"))
    return asked.join(sums, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users")
    )


def month_ranges(as_of=None, months: int = 12) -> list[tuple[dt.date, dt.date]]:
    """All ranges from the start of one of the last ``months`` months to the end of the same or a later one."""
    starts = [add_months(AsOf.of(as_of).first_month(months), i) for i in range(months)]
    return [(a, last_day(b)) for a in starts for b in starts if a <= b]
