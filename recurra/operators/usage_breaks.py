"""The day on which an account's usage level changed for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf

#: Days that each side of a break needs.
SHORTEST_SIDE = 28


def usage_breaks(product_events: DataFrame, as_of=None, min_explained: float = 0.1) -> DataFrame:
    """Accounts whose daily events are best described by two levels, with the day the second one begins.

    Each account has a series of events per UTC day, from its first event's day to that of
    ``as_of``, quiet days as 0. The break is the split that leaves the smallest squared
    distance to the mean of either side, the earliest of equal ones. Returns company_id,
    break_day, level_before, level_after and explained, the share of the series' squared
    distance to its mean that the split removes, where that is at least ``min_explained``.
    Short and constant series give no row. An event's copy received first counts.

    Quiet days need no rows. Within a run of them a later split only lengthens the first side,
    and the distance is smallest at one of the run's ends, so two splits per active day suffice.
    """
    last = F.lit(AsOf.of(as_of).day)
    first_copy = F.min_by(F.struct("company_id", F.to_date("timestamp").alias("day")), "received_at")
    daily = (
        product_events.groupBy("event_id").agg(first_copy.alias("e")).where(F.col("e.day") <= last)
        .groupBy("e.company_id", "e.day").agg(F.count(F.lit(1)).cast("double").alias("events"))
    )
    account = Window.partitionBy("company_id")
    by_day = account.orderBy("day")
    series = daily.select(
        "company_id", "day",
        F.sum("events").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.coalesce(F.lead("day").over(by_day), F.date_add(last, 1)).alias("next_day"),
        F.min("day").over(account).alias("first_day"),
        F.sum("events").over(account).alias("total"),
        F.sum(F.col("events") * F.col("events")).over(account).alias("squares"),
    )
    earliest = F.greatest(F.date_add("day", 1), F.date_add("first_day", SHORTEST_SIDE))
    latest = F.least("next_day", F.date_sub(last, SHORTEST_SIDE - 1))
    splits = series.where(earliest <= latest).withColumn("break_day", F.explode(F.array_distinct(F.array(earliest, latest))))

    days_before, days_after = F.datediff("break_day", "first_day"), F.datediff(last, "break_day") + 1
    days = days_before + days_after
    step = F.col("level_after") - F.col("level_before")
    measured = (
        splits.withColumn("level_before", F.col("before") / days_before)
        .withColumn("level_after", (F.col("total") - F.col("before")) / days_after)
        .withColumn("spread", F.col("squares") - F.col("total") * F.col("total") / days)
        .withColumn("removed", days_before * days_after / days * step * step)
        .where("spread > 0")
        .withColumn("left", F.greatest(F.col("spread") - F.col("removed"), F.lit(0.0)))
        .withColumn("least", F.min("left").over(account))
    )
    # Sums that differ by rounding alone are equal.
    best = measured.where(F.col("left") <= F.col("least") * (1 + 1e-9)).groupBy("company_id").agg(
        F.min_by(
            F.struct("break_day", "level_before", "level_after", (F.col("removed") / F.col("spread")).alias("explained")), "break_day"
        ).alias("b")
    )
    return best.select("company_id", "b.*").where(F.col("explained") >= min_explained)
