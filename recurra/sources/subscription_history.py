"""A dated history of every subscription, kept from successive full loads.

A load tells how all subscriptions stood on its date, and holds until the next load. The
history stores each unbroken run of equal states once, with the dates between which it held.
A load is added by clearing its time from the stored runs, putting its rows there, and
joining equal neighbours. That is the same for a new load and for one that corrects an
earlier copy, however old.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.sources import commits

STATE = ["company_id", "plan_name", "mrr_amount", "billing_cycle", "status", "end_date"]
HISTORY_SCHEMA = (
    "id bigint, company_id bigint, plan_name string, mrr_amount decimal(10,2), billing_cycle string, status string, end_date date, "
    "valid_from date, valid_to date"
)
LOADS_SCHEMA = "load_date date"


def _current(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    """The history or the dates of its loads as the last complete load left them."""
    run = commits.current_run(spark, store, "table", "history")
    return spark.createDataFrame([], schema) if run is None else spark.read.schema(schema).parquet(f"{store}/{part}/run={run}")


def _joined_runs(pieces: DataFrame) -> DataFrame:
    """History rows in which a run that follows an equal one without a gap is part of it."""
    row = Window.partitionBy("id").orderBy("valid_from")
    state = F.struct(*STATE)
    follows = F.lag("valid_to").over(row).eqNullSafe(F.col("valid_from")) & F.lag(state).over(row).eqNullSafe(state)
    breaks = F.sum((~F.col("_follows")).cast("int")).over(row.rowsBetween(Window.unboundedPreceding, 0))
    numbered = pieces.withColumn("_follows", follows).withColumn("_run", breaks)
    return numbered.groupBy("id", *STATE, "_run").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to")
    ).drop("_run")


def add_subscription_load(load: DataFrame, load_date: dt.date, store: str) -> None:
    """Add a full copy of the subscriptions as of ``load_date``; it replaces an earlier copy of that date.

    The new history is written beside the old one, which is of the size of a few loads, and
    takes its place once it is complete.
    """
    spark = load.sparkSession
    dates = _current(spark, store, "loads", LOADS_SCHEMA)
    later = dates.where(F.col("load_date") > F.lit(load_date)).agg(F.min("load_date").alias("next")).first()["next"]
    start, end = F.lit(load_date), F.lit(later).cast("date")
    history = read_subscription_history(spark, store)
    before = history.where(F.col("valid_from") < start).withColumn("valid_to", F.least("valid_to", start))
    pieces = before.unionByName(
        load.dropDuplicates(["id"]).select("id", *STATE, start.alias("valid_from"), end.alias("valid_to"))
    )
    if later is not None:
        after = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > end))
        pieces = pieces.unionByName(after.withColumn("valid_from", F.greatest("valid_from", end)))
    run = commits.new_run_id()
    _joined_runs(pieces).write.parquet(f"{store}/history/run={run}")
    dates.union(spark.createDataFrame([(load_date,)], LOADS_SCHEMA)).distinct().coalesce(1).write.parquet(f"{store}/loads/run={run}")
    commits.commit(spark, store, "table", "history", run)


def read_subscription_history(spark: SparkSession, store: str) -> DataFrame:
    """One row per subscription and unbroken run of equal loads; valid_to is NULL while it lasts."""
    return _current(spark, store, "history", HISTORY_SCHEMA)
