"""Distinct daily active users from the usage stream, with a fixed late-data cutoff.

An event counts for the UTC day of its timestamp only when it was received at
most ``cutoff_days`` after the end of that day. Each micro-batch appends new
distinct (day, user) and late (day, event) pairs to two state tables (anti-joined
against what is stored, so replays add nothing), then recomputes the per-day
rows of every day it touched from the state and commits a new version of the
per-day table: the previous version's other days plus the recomputed ones. The
per-day table is small (one row per day with a counted event), and no file is ever rewritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.sources import commits
from recurra.streaming.ingest import MAX_FILES, usage_stream

CUTOFF_DAYS = 3
DAILY_SCHEMA = "day date, active_users bigint, late_dropped bigint"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _append_new(pairs: DataFrame, path: str, key: str, days: list) -> None:
    stored = _read(pairs.sparkSession, path)
    if stored is not None and days:
        pairs = pairs.join(stored.where(F.col("day").isin(days)).select("day", key), ["day", key], "left_anti")
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # Range on (day, key): each task writes a few day folders, not every day.
    pairs.repartitionByRange(parts, "day", key).write.mode("append").partitionBy("day").parquet(path)


def daily_batch(batch: DataFrame, state: str, daily: str, cutoff_days: int = CUTOFF_DAYS) -> None:
    spark = batch.sparkSession
    rows = batch.select(
        "event_id", "user_id", "received_at", F.to_date("timestamp").alias("day")
    ).withColumn(
        "counted",
        F.col("received_at") <= F.to_utc_timestamp(F.date_add("day", 1 + cutoff_days).cast("timestamp"), "UTC"),
    ).persist()
    try:
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        if not days:
            return
        _append_new(rows.where("counted").select("day", "user_id").distinct(), f"{state}/users", "user_id", days)
        _append_new(rows.where(~F.col("counted")).select("day", "event_id").distinct(), f"{state}/late", "event_id", days)
        stored = _read(spark, f"{state}/users")
        if stored is None:  # only late events so far
            stored = spark.createDataFrame([], "day date, user_id bigint")
        users = stored.where(F.col("day").isin(days))
        active = users.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))
        late = _read(spark, f"{state}/late")
        late_counts = (
            late.where(F.col("day").isin(days)).groupBy("day").agg(F.count(F.lit(1)).alias("late_dropped"))
            if late is not None
            else None
        )
        fresh = active if late_counts is None else active.join(late_counts, "day", "left")
        fresh = fresh.select(
            "day",
            F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
            F.coalesce(F.col("late_dropped") if late_counts is not None else F.lit(0), F.lit(0)).cast("bigint").alias("late_dropped"),
        )
        kept = read_daily(spark, daily).where(~F.col("day").isin(days))
        commits.write_run(kept.unionByName(fresh).coalesce(1), daily, "table", "daily")
    finally:
        rows.unpersist()


def daily_actives_stream(
    spark: SparkSession,
    source_dir: str,
    state: str,
    daily: str,
    checkpoint: str,
    cutoff_days: int = CUTOFF_DAYS,
    file_glob: str | None = None,
    max_files: int | None = MAX_FILES,
) -> DataFrame:
    """Drain the stream and return (day, active_users, late_dropped)."""
    stream = usage_stream(spark, source_dir, file_glob, max_files)
    query = (
        stream.writeStream.foreachBatch(lambda df, i: daily_batch(df, state, daily, cutoff_days))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily(spark, daily)


def read_daily(spark: SparkSession, daily: str) -> DataFrame:
    """The current version of the per-day table: (day, active_users, late_dropped)."""
    rows = commits.read_current(spark, daily, "table", "daily", DAILY_SCHEMA)
    return rows.orderBy("day")
