"""Append-only versioned tables: data goes to a new run folder, then a commit row names it.

A logical unit (a prediction type, a snapshot date, a whole dataset) is replaced by
writing its new rows under a fresh ``run=<id>`` folder and then appending one row to
the commit log. Readers take the latest committed run of each unit, so they never
see a half-written run, and no writer ever deletes or rewrites a file: superseded
runs stay on disk until an operator prunes them.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COMMITS = "_commits"
#: Spark's writers to one folder share its temporary files, and the first to end deletes them.
_APPENDING = threading.Lock()


def new_run_id() -> str:
    """Sortable by time, unique across writers."""
    return f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def run_path(root: str, unit_col: str, unit: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{unit_col}={unit}/run={run_id}"


def commit(spark: SparkSession, root: str, unit_col: str, unit: str, run_id: str) -> None:
    """Append the commit row that makes ``run_id`` the current run of ``unit``."""
    row = spark.createDataFrame([(str(unit), run_id)], f"{unit_col} string, run_id string")
    with _APPENDING:
        row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{COMMITS}")


def current_runs(spark: SparkSession, root: str, unit_col: str) -> DataFrame | None:
    """(unit, run_id) of the latest commit of each unit, or None when nothing is committed."""
    try:
        log = spark.read.parquet(f"{root.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        return None
    # One row per commit: a small log, one window partition per unit.
    latest = F.row_number().over(Window.partitionBy(unit_col).orderBy(F.desc("run_id")))
    return log.withColumn("_k", latest).where("_k = 1").select(unit_col, "run_id")


def current_run(spark: SparkSession, root: str, unit_col: str, unit: str) -> str | None:
    runs = current_runs(spark, root, unit_col)
    if runs is None:
        return None
    found = runs.where(F.col(unit_col) == F.lit(str(unit))).select("run_id").limit(1).collect()
    return found[0]["run_id"] if found else None


def write_run(df: DataFrame, root: str, unit_col: str, unit: str) -> str:
    """Write ``df`` as a new run of ``unit`` and commit it; returns the run id."""
    run_id = new_run_id()
    df.write.parquet(run_path(root, unit_col, unit, run_id))
    commit(df.sparkSession, root, unit_col, unit, run_id)
    return run_id


def read_current(spark: SparkSession, root: str, unit_col: str, unit: str, schema) -> DataFrame:
    """Rows of the current run of ``unit`` (empty with ``schema`` when none is committed)."""
    run_id = current_run(spark, root, unit_col, unit)
    if run_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(run_path(root, unit_col, unit, run_id))


def committed_rows(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    """Rows of one part of a store of loads, from the loads that were committed."""
    runs = current_runs(spark, store, "load")
    ids = [] if runs is None else [row.run_id for row in runs.select("run_id").collect()]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{store}/{part}").where(F.col("run").isin(ids))
