"""Typed reads, rule checks, loads, the prediction store and health snapshots."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recurra.sources import ingest, predictions, quality, snapshots
from recurra.sources.quality_sql import CONSTRAINT_VIOLATIONS_SQL
from recurra.sources.schemas import COMPANIES, SOURCE_SCHEMAS
from recurra.sources.tables import SchemaMismatch, Tables, conform, load_tables
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import d, ts


def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_conform_rejects_missing_and_mistyped_columns(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, name string")
    with pytest.raises(SchemaMismatch):
        conform(df, COMPANIES, "companies")
    wrong = spark.createDataFrame([("1",)], "id string").select(
        "id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in COMPANIES.fields[1:]]
    )
    with pytest.raises(SchemaMismatch):
        conform(wrong, COMPANIES, "companies")


def test_constraint_violations_match_naive_sql_on_odd_rows(spark):
    got = quality.constraint_violations(load_tables(spark, odd_dir()))
    want = rows_of_duck(duck(odd_dir()), CONSTRAINT_VIOLATIONS_SQL)
    assert not diff(rows_of_spark(got), want)
    assert got.count() == 24


def test_ingest_counts_add_up_and_written_tables_hold_no_repeats(spark, scratch):
    stats = {r["table_name"]: r for r in ingest.ingest_source_tables(spark, odd_dir(), scratch).collect()}
    assert set(stats) == set(SOURCE_SCHEMAS)
    written = Tables(spark, scratch)
    for name, r in stats.items():
        assert r["rows_written"] == r["rows_read"] - r["rows_duplicate"] - r["rows_late"]
        df = written.get(name)
        key = df.columns[0]
        assert df.count() == r["rows_written"] == df.select(key).distinct().count()


def test_load_once_skips_a_complete_load_and_repairs_a_partial_one(spark, scratch):
    target = os.path.join(scratch, "dataset")
    # An interrupted earlier run: one table written, no completion marker.
    spark.range(3).write.parquet(os.path.join(target, "companies.parquet"))
    first = {r["table_name"]: r["row_count"] for r in ingest.load_once(spark, odd_dir(), target).collect()}
    source = load_tables(spark, odd_dir())
    assert first == {name: source.get(name).count() for name in SOURCE_SCHEMAS}
    stamp = {f: os.path.getmtime(os.path.join(dp, f)) for dp, _, fs in os.walk(target) for f in fs}
    again = {r["table_name"]: r["row_count"] for r in ingest.load_once(spark, odd_dir(), target).collect()}
    assert again == first
    assert stamp == {f: os.path.getmtime(os.path.join(dp, f)) for dp, _, fs in os.walk(target) for f in fs}
    loaded = ingest.read_loaded(spark, target)
    assert sorted(loaded.companies.collect()) == sorted(source.companies.collect())


def _segment_rows(spark):
    return spark.createDataFrame(
        [(5, "At Risk", 0.25, "Low Support Burden", "High Plan Value"), (3, "Power Users", 0.75, "High Product Usage", None)],
        "company_id bigint, segment_label string, confidence double, primary_driver string, secondary_driver string",
    )


def _churn_rows(spark, p=0.123456):
    return spark.createDataFrame(
        [(4, p, "maintain", "low", "Short Tenure", "Inactive Recently")],
        "company_id bigint, churn_probability double, recommendation string, churn_risk_level string, "
        "primary_risk_driver string, secondary_risk_driver string",
    )


def test_prediction_store_round_trip_skip_and_refresh(spark, scratch):
    store = os.path.join(scratch, "store")
    day = dt.date(2026, 6, 30)
    seg = predictions.write_predictions(_segment_rows(spark), store, "segment", day, "v1")
    assert sorted((r["id"], r["company_id"]) for r in seg.collect()) == [("SEG-00001", 3), ("SEG-00002", 5)]
    read = {r["company_id"]: r for r in predictions.read_predictions(seg, "segment").collect()}
    assert read[5]["confidence"] == 0.25 and read[3]["secondary_driver"] is None and read[5]["segment_label"] == "At Risk"
    churn = predictions.write_predictions(_churn_rows(spark), store, "churn_probability", day, "v1")
    row = predictions.read_predictions(churn, "churn_probability").first()
    assert row["churn_probability"] == 0.1235 and row["churn_risk_level"] == "low" and row["primary_driver"] == "Short Tenure"
    # A second run of an existing type writes nothing; a refresh replaces only that type.
    skipped = predictions.write_predictions(_churn_rows(spark, 0.9), store, "churn_probability", day, "v2")
    assert skipped.first()["model_version"] == "v1"
    refreshed = predictions.write_predictions(_churn_rows(spark, 0.9), store, "churn_probability", day, "v2", refresh=True)
    assert refreshed.count() == 1 and refreshed.first()["model_version"] == "v2"
    assert predictions.stored_rows(spark, store, "segment").count() == 2


def test_ids_keep_counting_past_five_digits(spark, scratch):
    rows = spark.range(1, 100_003).select(F.col("id").alias("company_id"), F.lit("At Risk").alias("segment_label"))
    out = predictions.write_predictions(rows, os.path.join(scratch, "store"), "segment", dt.date(2026, 6, 30), "v1")
    ids = {r["company_id"]: r["id"] for r in out.where("company_id IN (1, 99999, 100002)").collect()}
    assert ids == {1: "SEG-00001", 99999: "SEG-99999", 100002: "SEG-100002"}


def test_snapshots_replace_only_their_date(rows, scratch):
    t = rows.tables(companies=[dict(id=1), dict(id=2)], subscriptions=[dict(company_id=2, status="canceled", end_date=d("2026-01-01"))])
    history = os.path.join(scratch, "history")
    first = snapshots.health_score_snapshots(t, history, ts("2026-06-29 12:00")).collect()
    assert [r["id"] for r in first] == ["1:2026-06-29"]
    t2 = rows.tables(companies=[dict(id=1), dict(id=2), dict(id=3)])
    second = snapshots.health_score_snapshots(t2, history, ts("2026-06-30 12:00"))
    assert sorted(r["company_id"] for r in second.collect()) == [1, 2, 3]
    t3 = rows.tables(companies=[dict(id=3)])
    third = snapshots.health_score_snapshots(t3, history, ts("2026-06-30 13:00"))
    assert [r["company_id"] for r in third.collect()] == [3]
    kept = snapshots.health_score_snapshots(t, history, ts("2026-06-29 12:00"))
    assert [r["id"] for r in kept.collect()] == ["1:2026-06-29"]


def test_usage_metrics_read_the_ingested_layout_alike(spark, scratch):
    from recurra.operators import engagement

    ingest.ingest_source_tables(spark, odd_dir(), scratch)
    ingested = Tables(spark, scratch).product_events
    raw = load_tables(spark, odd_dir()).product_events
    assert sorted(engagement.engagement_trend(ingested).collect()) == sorted(engagement.engagement_trend(raw).collect())
    days = [p for p in os.listdir(os.path.join(scratch, "product_events.parquet")) if p.startswith("event_day=")]
    assert len(days) > 30
