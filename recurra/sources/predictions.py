"""The prediction store: one versioned Parquet dataset per ``prediction_type``.

Each type is written as one unit: its rows go to a new run folder, then a commit
row makes that run the type's current one (:mod:`recurra.sources.commits`). A
refresh replaces exactly that type and leaves the other untouched; readers see
either the old run or the new one, never a mix, and no file is rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurra.functions.frames import add_positions
from recurra.sources import commits
from recurra.sources.schemas import PREDICTIONS

ID_PREFIX = {"segment": "SEG-", "churn_probability": "CHURN-"}

# Payload fields that read_predictions unpacks, per prediction type.
_READ_FIELDS = {
    "segment": {"primary_driver": "primary_driver", "secondary_driver": "secondary_driver", "confidence": "confidence"},
    "churn_probability": {
        "primary_driver": "primary_risk_driver",
        "secondary_driver": "secondary_risk_driver",
        "churn_risk_level": "churn_risk_level",
    },
}


def _stored_schema():
    return T.StructType([f for f in PREDICTIONS.fields if f.name != "prediction_type"])


def stored_rows(spark: SparkSession, store: str, prediction_type: str) -> DataFrame:
    """All stored rows of the type's current run, with the table's columns (empty if none)."""
    rows = commits.read_current(spark, store, "prediction_type", prediction_type, _stored_schema())
    return rows.withColumn("prediction_type", F.lit(prediction_type)).select(*PREDICTIONS.fieldNames())


def type_exists(spark: SparkSession, store: str, prediction_type: str) -> bool:
    return commits.current_run(spark, store, "prediction_type", prediction_type) is not None


def write_predictions(
    predictions: DataFrame,
    store: str,
    prediction_type: str,
    prediction_date: dt.date,
    model_version: str,
    refresh: bool = False,
    payload: list[str] | None = None,
) -> DataFrame:
    """Persist one type's rows unless that type exists (or ``refresh`` is set).

    ``predictions`` has one row per company_id, with churn_probability (churn),
    segment_label (segment), recommendation (churn) and the payload columns,
    which become the JSON ``main_drivers`` object. Returns the stored rows.
    """
    if prediction_type not in ID_PREFIX:
        raise ValueError(f"unknown prediction type {prediction_type!r}")
    spark = predictions.sparkSession
    if not refresh and type_exists(spark, store, prediction_type):
        return stored_rows(spark, store, prediction_type)
    reserved = {"company_id", "churn_probability", "segment_label", "recommendation"}
    fields = payload if payload is not None else [c for c in predictions.columns if c not in reserved]
    is_churn = prediction_type == "churn_probability"
    cols = set(predictions.columns)
    rows = predictions.select(
        "company_id",
        (F.round(F.col("churn_probability"), 4) if is_churn else F.lit(None)).cast(T.DecimalType(5, 4)).alias("churn_probability"),
        (F.col("segment_label") if not is_churn and "segment_label" in cols else F.lit(None)).cast("string").alias("segment_label"),
        F.to_json(F.struct(*fields)).alias("main_drivers"),
        (F.col("recommendation") if is_churn and "recommendation" in cols else F.lit(None)).cast("string").alias("recommendation"),
    )
    numbered = add_positions(rows, "company_id")
    out = numbered.select(
        F.concat(F.lit(ID_PREFIX[prediction_type]), F.format_string("%05d", F.col("position"))).alias("id"),
        "company_id",
        F.lit(prediction_date).cast("date").alias("prediction_date"),
        "churn_probability",
        "segment_label",
        "main_drivers",
        "recommendation",
        F.lit(model_version).alias("model_version"),
    )
    commits.write_run(out, store, "prediction_type", prediction_type)
    return stored_rows(spark, store, prediction_type)


def read_predictions(stored: DataFrame, prediction_type: str, extra: dict[str, str] | None = None) -> DataFrame:
    """Stored rows of one type with the JSON payload unpacked into typed columns.

    ``extra`` maps further payload fields to Spark SQL types to unpack as well.
    """
    fields = _READ_FIELDS[prediction_type]
    ddl = {
        "primary_driver": "string",
        "secondary_driver": "string",
        "primary_risk_driver": "string",
        "secondary_risk_driver": "string",
        "confidence": "double",
        "churn_risk_level": "string",
    }
    wanted = {src: ddl[src] for src in fields.values()}
    wanted.update(extra or {})
    schema = ", ".join(f"`{k}` {v}" for k, v in wanted.items())
    rows = stored.where(F.col("prediction_type") == F.lit(prediction_type)).withColumn(
        "p", F.from_json("main_drivers", schema)
    )
    payload = [F.col(f"p.{src}").alias(dst) for dst, src in fields.items()]
    for name in ("confidence", "churn_risk_level"):
        if name not in fields:
            payload.append(F.lit(None).cast(ddl[name]).alias(name))
    payload += [F.col(f"p.{k}").alias(k) for k in (extra or {})]
    return rows.select(
        "company_id",
        "prediction_date",
        F.col("churn_probability").cast("double").alias("churn_probability"),
        "segment_label",
        "recommendation",
        "model_version",
        *payload,
    ).select(
        "company_id", "prediction_date", "churn_probability", "segment_label", "recommendation", "model_version",
        "primary_driver", "secondary_driver", "confidence", "churn_risk_level", *(extra or {}).keys(),
    )
