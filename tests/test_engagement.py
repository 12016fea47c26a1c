"""Engagement metrics on small hand-built usage logs, plus exactness at scale against a naive count."""

import os

import pytest
from pyspark.sql import functions as F

from recurra.operators import engagement
from recurra.sources.tables import load_tables
from tests.conftest import d, ts


def ev(user, when, feature=None, company=1, **extra):
    return dict(user_id=user, company_id=company, timestamp=ts(when), feature_name=feature, **extra)


def test_engagement_trend_golden(rows):
    t = rows.tables(product_events=[ev(1, "2026-07-30 09:00"), ev(2, "2026-07-25 10:00"), ev(3, "2026-06-01 10:00")])
    out = engagement.engagement_trend(t.product_events, ts("2026-07-30 12:00"), days=30).orderBy("day").collect()
    assert len(out) == 30 and out[0]["day"] == d("2026-07-01")
    last = out[-1]
    assert (last["dau"], last["wau"], last["mau"]) == (1, 2, 2)


def test_engagement_trend_counts_users_once_and_keeps_quiet_days(rows):
    t = rows.tables(product_events=[
        ev(1, "2026-07-01 09:00"), ev(1, "2026-07-01 10:00"), ev(1, "2026-07-03 10:00"),
        ev(2, "2026-07-03 11:00", event_id=50), ev(2, "2026-07-03 11:00", event_id=50),
        ev(3, "2026-08-02 11:00"),
    ])
    out = {r["day"]: r for r in engagement.engagement_trend(t.product_events, ts("2026-07-04 01:00"), days=4).collect()}
    assert (out[d("2026-07-01")]["dau"], out[d("2026-07-02")]["dau"], out[d("2026-07-03")]["dau"]) == (1, 0, 2)
    assert out[d("2026-07-02")]["wau"] == 1 and out[d("2026-07-04")]["mau"] == 2 and out[d("2026-07-04")]["dau"] == 0


def test_stickiness_zero_without_monthly_users(rows):
    t = rows.tables(product_events=[ev(1, "2026-01-01 09:00")])
    out = engagement.stickiness(t.product_events, ts("2026-07-30"), days=2).collect()
    assert all(r["stickiness_pct"] == 0.0 for r in out)


def test_feature_adoption_rate_and_blank_features(rows):
    t = rows.tables(product_events=[
        ev(1, "2026-07-20", "a"), ev(1, "2026-07-21", "b"), ev(1, "2026-07-22", "c"),
        ev(2, "2026-07-20", "a"), ev(2, "2026-07-21", ""), ev(2, "2026-07-22", None), ev(2, "2026-07-23", "A"),
        ev(3, "2026-05-01", "a"), ev(3, "2026-05-02", "b"), ev(3, "2026-07-29", "c"),
    ])
    r = engagement.feature_adoption_rate(t.product_events, ts("2026-07-30")).first()
    assert (r["active_users"], r["adopting_users"]) == (3, 1)
    assert r["adoption_pct"] == pytest.approx(100.0 / 3, rel=1e-12)


def test_activation_funnel_cascades(rows):
    t = rows.tables(
        users=[dict(id=1, company_id=1, first_login_at=None), dict(id=2, company_id=2, first_login_at=ts("2026-01-01")),
               dict(id=3, company_id=1, first_login_at=ts("2026-01-01"))],
        subscriptions=[dict(company_id=1, plan_name="starter", status="canceled"), dict(company_id=2, plan_name="free")],
        product_events=[ev(1, "2026-01-02", f) for f in "abc"] + [ev(3, "2026-01-02", f) for f in "abc"]
        + [ev(2, "2026-01-02", "a")],
    )
    out = engagement.activation_funnel(t.users, t.subscriptions, t.product_events).orderBy("position").collect()
    assert [r["stage"] for r in out] == ["signup", "first_login", "first_feature_usage", "product_adoption", "paid_conversion"]
    assert [r["users"] for r in out] == [3, 2, 2, 1, 1]


def test_feature_usage_ranking_breaks_ties_by_name(rows):
    t = rows.tables(product_events=[
        ev(1, "2026-01-01", "dashboard"), ev(1, "2026-01-01", "dashboard"), ev(1, "2026-01-01", "reports"),
        ev(1, "2026-01-01", None), ev(1, "2026-01-01", ""), ev(1, "2026-01-01", "alerts"),
    ])
    out = [(r["feature_name"], r["events"], r["rank"]) for r in engagement.feature_usage_ranking(t.product_events).orderBy("rank").collect()]
    assert out == [("dashboard", 2, 1), ("alerts", 1, 2), ("reports", 1, 3)]


def test_cohort_retention_golden_and_matrix(rows):
    t = rows.tables(
        users=[dict(id=1, created_at=ts("2026-01-05")), dict(id=2, created_at=ts("2026-01-20"))],
        product_events=[ev(1, "2026-01-06"), ev(2, "2026-01-21"), ev(2, "2026-03-02"), ev(1, "2025-12-30")],
    )
    out = engagement.cohort_retention(t.users, t.product_events, ts("2026-03-15"), cohorts=3).orderBy("offset").collect()
    assert [(r["offset"], r["retention_pct"]) for r in out] == [(0, 100.0), (1, 0.0), (2, 50.0)]
    grid = engagement.cohort_matrix(t.users, t.product_events, ts("2026-03-15")).collect()
    assert len(grid) == 1 and (grid[0]["m0"], grid[0]["m1"], grid[0]["m2"], grid[0]["m3"]) == (100.0, 0.0, 50.0, None)


def test_product_overview_laws(rows):
    t = rows.tables(product_events=[ev(u, f"2026-07-{day:02d} 10:00", "a") for u in range(1, 6) for day in range(u, 30, 3)])
    r = engagement.product_overview(t.product_events, ts("2026-07-30")).first()
    assert r["dau"] <= r["wau"] <= r["mau"] and 0 <= r["stickiness_pct"] <= 100


def _exact_trend(events):
    return {r["day"]: r for r in engagement.engagement_trend(events).collect()}


def test_approximate_counts_stay_within_five_percent(spark):
    events = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).product_events
    exact = _exact_trend(events)
    for r in engagement.approx_engagement_trend(events).collect():
        for col in ("dau", "wau", "mau"):
            want = exact[r["day"]][col]
            assert abs(r[col] - want) <= max(5, 0.05 * want), (r["day"], col, r[col], want)
    truth = {
        r["feature_name"]: r["users"]
        for r in events.where("feature_name IS NOT NULL AND feature_name <> ''")
        .groupBy("feature_name").agg(F.count_distinct("user_id").alias("users")).collect()
    }
    approx = {r["feature_name"]: r["users"] for r in engagement.approx_feature_reach(events).collect()}
    assert set(approx) == set(truth)
    for name, want in truth.items():
        assert abs(approx[name] - want) <= max(5, 0.05 * want)
