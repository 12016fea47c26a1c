"""Intermediate tables: written to the cluster's shared folder and read back, which cuts lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recurra.session import fresh_run_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet into a new shared folder and return a reader of it.

    Later steps read the files, so neither a lost executor nor a second use
    computes the frame again.
    """
    path = fresh_run_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
