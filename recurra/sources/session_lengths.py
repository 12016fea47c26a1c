"""Quantiles of session lengths for any period, from one stored table with a sketch per day.

Quantiles of days don't add up to those of a week, but sketches of their values can be merged.
Each load of the usage log stores the ids it brought and a new version of the days they fall
on: the day's stored sketch merged with one of the new events. Both are committed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.sources import commits

EVENTS_SCHEMA = "event_id bigint, day date, seconds bigint, run string"
DAILY_SCHEMA = "day date, events bigint, lengths binary, run string"
#: Size of the sketches: a rank is off by 0.3% at most, with 99% confidence, and small periods are exact.
KLL_K = 1600


def _newest_days(spark: SparkSession, store: str) -> DataFrame:
    """The last committed version of every day: day, events, lengths."""
    daily = commits.committed_rows(spark, store, "daily", DAILY_SCHEMA)
    return daily.join(daily.groupBy("day").agg(F.max("run").alias("run")), ["day", "run"]).select("day", "events", "lengths")


def add_session_lengths(events: DataFrame, store: str) -> None:
    """Add one load of the usage log (event_id, timestamp, session_duration, received_at) to the store.

    Of an event's copies the one received first counts, so loads come in order of received_at.
    Events without a duration of 0 or more are remembered but not counted.
    """
    spark = events.sparkSession
    ids = events.agg(F.min("event_id").alias("low"), F.max("event_id").alias("high")).first()
    # Stored files are in order of ids, so only those with ids of this load are read.
    known = commits.committed_rows(spark, store, "events", EVENTS_SCHEMA).where(F.col("event_id").between(ids.low, ids.high))
    fields = F.struct(F.to_date("timestamp").alias("day"), F.col("session_duration").cast("bigint").alias("seconds"))
    first = events.join(known.select("event_id"), "event_id", "left_anti").groupBy("event_id").agg(F.min_by(fields, "received_at").alias("e"))
    run = commits.new_run_id()
    target = f"{store}/events/run={run}"
    first.select("event_id", "e.*").repartitionByRange("event_id").sortWithinPartitions("event_id").write.parquet(target)

    added = spark.read.schema("event_id bigint, day date, seconds bigint").parquet(target)
    if added.isEmpty():
        return
    new = added.where("seconds >= 0").groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.kll_sketch_agg_bigint("seconds", KLL_K).alias("lengths")
    )
    touched = _newest_days(spark, store).join(added.select("day").distinct(), "day", "left_semi")
    merged = touched.union(new).groupBy("day").agg(
        F.sum("events").alias("events"), F.kll_merge_agg_bigint("lengths", KLL_K).alias("lengths")
    )
    merged.write.parquet(f"{store}/daily/run={run}")
    commits.commit(spark, store, "load", run, run)


def session_length_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """Median and 95th percentile session length per UTC day, week (from Monday) and month with a counted event.

    Reads the stored days only. Returns period ('day', 'week' or 'month'), period_start, the exact
    number of events, median_seconds and p95_seconds.
    """
    starts = [F.struct(F.lit(unit).alias("period"), F.trunc("day", unit).alias("period_start")) for unit in ("week", "month")]
    day = F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start"))
    periods = _newest_days(spark, store).select(F.explode(F.array(day, *starts)).alias("p"), "events", "lengths")
    merged = periods.groupBy("p.period", "p.period_start").agg(
        F.sum("events").alias("events"), F.kll_merge_agg_bigint("lengths", KLL_K).alias("lengths")
    )
    quantile = lambda share: F.kll_sketch_get_quantile_bigint("lengths", F.lit(share)).cast("double")
    return merged.select(
        "period", "period_start", "events", quantile(0.5).alias("median_seconds"), quantile(0.95).alias("p95_seconds")
    )
