"""Dated health snapshots in a history table with one versioned unit per ``score_date``.

Rerunning a date commits a new run for that date, which replaces the date's rows
as a whole for every reader; other dates keep their current runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurra.functions.dates import AsOf
from recurra.functions.rules import HEALTH_SUBSCORES
from recurra.operators.health import card_accounts, scored_accounts
from recurra.sources import commits
from recurra.sources.schemas import HEALTH_SNAPSHOTS
from recurra.sources.tables import Tables


def health_score_snapshots(tables: Tables, history: str, as_of=None) -> DataFrame:
    """Write today's scores for every non-churned account, replacing that date only.

    Band and action are chosen on the unrounded scores; the stored scores are
    rounded to two places afterwards.
    """
    as_of = AsOf.of(as_of)
    cards = card_accounts(scored_accounts(tables, as_of), as_of)
    day = F.lit(as_of.day)
    stored_fields = [f for f in HEALTH_SNAPSHOTS.fields if f.name != "score_date"]
    rows = cards.select(
        F.concat(F.col("company_id").cast("string"), F.lit(":"), F.date_format(day, "yyyy-MM-dd")).alias("id"),
        "company_id",
        *[F.round(c, 2).cast("decimal(5,2)").alias(c) for c in HEALTH_SUBSCORES + ["overall_score"]],
        "risk_level",
        "recommended_action",
    )
    unit = as_of.day.isoformat()
    commits.write_run(rows, history, "score_date", unit)
    return read_snapshot(tables.spark, history, as_of.day, T.StructType(stored_fields))


def read_snapshot(spark, history: str, score_date, stored_schema=None) -> DataFrame:
    """The current snapshot rows of one date."""
    schema = stored_schema or T.StructType([f for f in HEALTH_SNAPSHOTS.fields if f.name != "score_date"])
    rows = commits.read_current(spark, history, "score_date", score_date.isoformat(), schema)
    return rows.withColumn("score_date", F.lit(score_date)).select(*HEALTH_SNAPSHOTS.fieldNames())
