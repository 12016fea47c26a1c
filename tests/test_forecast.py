"""Billing checks, dated training rows, the churn worklist and the daily usage table."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recurra.operators import billing, billing_sql, churn, engagement_sql
from recurra.plans import churn_forecast, jobs
from recurra.sources import daily_usage
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import d, money, ts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.billing_reconciliation, billing_sql.BILLING_RECONCILIATION_SQL),
    (jobs.revenue_cohort_retention, billing_sql.REVENUE_COHORT_RETENTION_SQL),
    (jobs.account_daily_usage, engagement_sql.ACCOUNT_DAILY_USAGE_SQL),
])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert diff(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql)) == []


def test_billing_findings(rows):
    t = rows.tables(
        companies=[dict(id=1), dict(id=2), dict(id=3)],
        subscriptions=[
            dict(company_id=1), dict(company_id=2, plan_name="free"),
            dict(company_id=3, status="canceled", end_date=d("2026-06-30")), dict(company_id=9),
        ],
        subscription_events=[
            dict(company_id=1, mrr_change=99), dict(company_id=2, mrr_change=99), dict(company_id=3, mrr_change=5),
            dict(company_id=8, mrr_change=5, event_date=d("2026-07-10")),
        ],
    )
    got = {r.company_id: (r.finding, r.mrr_gap) for r in billing.billing_reconciliation(t.companies, t.subscriptions, t.subscription_events).collect()}
    assert got == {
        1: ("match", money(0)), 2: ("plan_differs", money(0)), 3: ("mrr_differs", money(-5)),
        8: ("unknown_company", money(0)), 9: ("unknown_company", money(99)),
    }


def test_nothing_after_the_feature_date_changes_a_feature(rows):
    before = dict(
        companies=[dict(id=1), dict(id=2), dict(id=3, signup_date=d("2026-03-01"))],
        users=[dict(id=1, company_id=1)],
        subscriptions=[dict(company_id=1, status="canceled", end_date=d("2026-03-01")), dict(company_id=2)],
        subscription_events=[dict(subscription_event_id=1, company_id=1, new_plan="enterprise")],
        product_events=[dict(event_id=1, timestamp=ts("2025-12-30"))],
        support_tickets=[dict(id=1, company_id=1, created_at=ts("2025-12-30"))],
    )
    later = dict(
        users=[dict(id=2, company_id=1, created_at=ts("2026-01-02"))],
        subscription_events=[dict(subscription_event_id=2, company_id=1, new_plan="free", event_date=d("2026-01-02"))],
        product_events=[dict(event_id=2, timestamp=ts("2026-01-02"))],
        support_tickets=[dict(id=2, company_id=1, created_at=ts("2026-01-02"))],
    )
    after = {name: part + later.get(name, []) for name, part in before.items()}
    found, again = (
        sorted(churn_forecast.dated_churn_training_set(rows.tables(**tables)).collect()) for tables in (before, after)
    )
    assert found == again
    assert [(r.company_id, r.usage_score, r.support_score, r.revenue_score, r.churned) for r in found] == [
        (1, 25.0, 24.0, 25.0, True), (2, 0.0, 25.0, 0.0, False),
    ]


def test_worklist_ranks_revenue_at_risk(rows, spark):
    t = rows.tables(
        companies=[dict(id=i) for i in range(1, 41)],
        subscriptions=[dict(company_id=i, mrr_amount=0 if i % 3 else 10 * (i % 2 + 1)) for i in range(1, 40)],
    )
    predictions = spark.createDataFrame(
        [(i, 0.53875, "high", "Short Tenure", "urgent_onboarding" if i % 2 else "onboarding") for i in range(1, 41)],
        "company_id bigint, churn_probability double, churn_risk_level string, primary_risk_driver string, recommendation string",
    )
    got = churn_forecast.retention_worklist(t, predictions).collect()
    expected = sorted(got, key=lambda r: (-r.revenue_at_risk, r.company_id))
    assert [r["rank"] for r in expected] == list(range(1, 41))
    assert expected[0].company_id == 3 and expected[0].revenue_at_risk == Decimal("10.776000")
    assert len({r.next_step for r in got}) == 2 and all(r.next_step.endswith(".") for r in got)


def test_worklist_works_predictions_out_once(rows, spark):
    t = rows.tables(companies=[dict(id=i) for i in range(1, 41)], subscriptions=[dict(company_id=i) for i in range(1, 41)])
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(i):
        seen.add(1)
        return i / 100

    predictions = spark.range(1, 41, numPartitions=1).select(
        F.col("id").alias("company_id"), counted("id").alias("churn_probability"), F.lit("high").alias("churn_risk_level"),
        F.lit("Short Tenure").alias("primary_risk_driver"), F.lit("onboarding").alias("recommendation"),
    )
    assert len(churn_forecast.retention_worklist(t, predictions).collect()) == 40 and seen.value == 40


def test_late_events_correct_their_day_and_repeats_change_nothing(rows, spark, scratch):
    event = lambda i, day, received, **more: dict(event_id=i, timestamp=ts(day), received_at=ts(received), **more)
    first = rows.frame("product_events", [event(1, "2026-01-01", "2026-01-01"), event(2, "2026-01-02", "2026-01-02")])
    second = rows.frame("product_events", [
        event(1, "2026-01-05", "2026-01-06", company_id=7),  # a later copy that names another day
        event(3, "2026-01-01", "2026-01-06", user_id=2, feature_name="charts"),
    ])
    for load in (first, second, second, first):
        daily_usage.add_usage_load(load, scratch)
    got = sorted((r.company_id, r.day, r.events, r.active_users, r.features_used)
                 for r in daily_usage.account_daily_usage(spark, scratch).collect())
    assert got == [(1, d("2026-01-01"), 2, 2, 1), (1, d("2026-01-02"), 1, 1, 0)]


def test_split_keeps_exact_shares(spark):
    training = spark.range(10_003).selectExpr("id as company_id", "id % 7 = 0 as churned")
    split = churn.stratified_split(training)
    counts = {(r.churned, r.split): r["count"] for r in split.groupBy("churned", "split").count().collect()}
    assert counts == {(True, "test"): 286, (True, "train"): 1143, (False, "test"): 1715, (False, "train"): 6859}
    assert sorted(split.collect()) == sorted(churn.stratified_split(training.repartition(9)).collect())
