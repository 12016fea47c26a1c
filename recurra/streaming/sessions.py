"""Usage sessions per seat from the usage stream, with late events put in their place.

A session goes on while a seat's next event comes less than half an hour after the last.
Each micro-batch builds sessions from its new events and joins them with the stored ones that
they touch; a late event may so join two sessions into one. Changed sessions are stored as new
versions beside the ids of the events seen, and both are committed at once. A batch that runs
again after a crash or restart finds its events known and changes nothing.

An event received more than ``cutoff_days`` after it happened is dropped. That is judged by
each event's own times, so a clock that runs ahead makes no other event late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from recurra.operators.engagement import feature_of
from recurra.sources import commits
from recurra.streaming.ingest import MAX_FILES, usage_stream

CUTOFF_DAYS = 3
GAP = "30 minutes"
SESSIONS_SCHEMA = (
    "user_id bigint, session_start timestamp, session_end timestamp, events bigint, features array<string>, run string"
)


def _committed(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame | None:
    """Rows of one part of the store that belong to committed batches, or None before the first one."""
    runs = commits.current_runs(spark, store, "batch")
    if runs is None:
        return None
    # One row per batch.
    return spark.read.schema(schema).parquet(f"{store}/{part}").join(F.broadcast(runs.select(F.col("run_id").alias("run"))), "run")


def joined_sessions(pieces: DataFrame) -> DataFrame:
    """Pieces of sessions (user_id, session_start, session_end, events, features, stored) joined where they are close enough.

    ``changed`` tells whether a session has pieces that weren't stored before, ``stored_starts`` where its stored ones began.
    """
    seat = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    end_so_far = F.max("session_end").over(seat.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("session_start") >= end_so_far + F.expr(f"INTERVAL {GAP}")
    numbered = pieces.withColumn("_opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn(
        "_session", F.sum("_opens").over(seat.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events"),
        F.array_distinct(F.flatten(F.collect_set("features"))).alias("features"),
        F.bool_or(~F.col("stored")).alias("changed"), F.collect_set(F.when(F.col("stored"), F.col("session_start"))).alias("stored_starts"),
    ).drop("_session")


def session_versions(joined: DataFrame) -> DataFrame:
    """What to store of joined sessions: those that changed, and an empty version under each start that is no longer one."""
    starts = F.array_union(F.array("session_start"), "stored_starts")
    return joined.where("changed").withColumn("start", F.explode(starts)).select(
        "user_id", F.col("start").alias("session_start"), "session_end",
        F.when(F.col("start") == F.col("session_start"), F.col("events")).otherwise(0).alias("events"), "features",
    )


def newest_sessions(versions: DataFrame) -> DataFrame:
    """The last version of every session, without those that became part of another."""
    columns = [c for c in versions.columns if c not in ("user_id", "session_start", "run")]
    newest = versions.groupBy("user_id", "session_start").agg(F.max_by(F.struct(*columns), "run").alias("s"))
    return newest.select("user_id", "session_start", "s.*").where("events > 0")


def sessions_batch(batch: DataFrame, store: str, cutoff_days: int = CUTOFF_DAYS) -> None:
    """Add one batch of events to the stored sessions; of an event's copies the one received first counts."""
    spark = batch.sparkSession
    run = commits.new_run_id()
    fresh = batch.groupBy("event_id").agg(
        F.min_by(F.struct("user_id", "timestamp", feature_of().alias("feature"), "received_at"), "received_at").alias("e")
    )
    known = _committed(spark, store, "events", "event_id bigint, run string")
    if known is not None:
        ids = batch.agg(F.min("event_id").alias("low"), F.max("event_id").alias("high")).first()
        if ids["low"] is None:
            return
        # Reads only the stored row groups and pages within the batch's range of ids.
        known = known.where(F.col("event_id").between(ids["low"], ids["high"]))
        fresh = fresh.join(known.select("event_id"), "event_id", "left_anti")
    fresh = fresh.select("event_id", "e.*")
    in_time = F.col("received_at") <= F.col("timestamp") + F.expr(f"INTERVAL {cutoff_days} DAYS")
    seen = Observation()
    observed = fresh.observe(
        seen, F.count("event_id").alias("ids"),
        F.min(F.when(in_time, F.col("timestamp"))).alias("low"), F.max(F.when(in_time, F.col("timestamp"))).alias("high"),
    )
    # The rows leave the aggregation in this order already.
    observed.sortWithinPartitions("event_id").write.parquet(f"{store}/events/run={run}")
    span = seen.get
    if known is None and not span["ids"]:
        return

    counted = spark.read.schema(fresh.schema).parquet(f"{store}/events/run={run}").where(in_time)
    pieces = counted.select(
        "user_id", F.col("timestamp").alias("session_start"), F.col("timestamp").alias("session_end"),
        F.lit(1).cast("bigint").alias("events"), F.array_compact(F.array("feature")).alias("features"), F.lit(False).alias("stored"),
    )
    stored = _committed(spark, store, "sessions", SESSIONS_SCHEMA)
    if stored is not None:
        # Later versions of a session never end earlier, so this keeps the newest of each that the batch can touch.
        gap = F.expr(f"INTERVAL {GAP}")
        near = (
            (F.col("session_end") > F.lit(span["low"]).cast("timestamp") - gap)
            & (F.col("session_start") < F.lit(span["high"]).cast("timestamp") + gap)
        )
        touched = newest_sessions(stored.where(near)).join(counted.select("user_id").distinct(), "user_id", "left_semi")
        pieces = pieces.unionByName(touched.withColumn("stored", F.lit(True)))
    session_versions(joined_sessions(pieces)).write.parquet(f"{store}/sessions/run={run}")
    commits.commit(spark, store, "batch", run, run)


def read_sessions(spark: SparkSession, store: str) -> DataFrame:
    """All sessions so far, open ones included: user_id, session_start, session_end, events, features_used."""
    versions = _committed(spark, store, "sessions", SESSIONS_SCHEMA)
    if versions is None:
        versions = spark.createDataFrame([], SESSIONS_SCHEMA)
    # Counted before the versions are compared, so that the lists aren't shuffled.
    used = F.size("features").cast("bigint").alias("features_used")
    return newest_sessions(versions.select("user_id", "session_start", "session_end", "events", used, "run"))


def usage_sessions(
    spark: SparkSession, source: str, store: str, checkpoint: str, cutoff_days: int = CUTOFF_DAYS, max_files: int | None = MAX_FILES
) -> DataFrame:
    """Drain the stream of the usage log and return all sessions."""
    query = (
        usage_stream(spark, source, max_files=max_files)
        .writeStream.foreachBatch(lambda batch, _: sessions_batch(batch, store, cutoff_days))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_sessions(spark, store)
