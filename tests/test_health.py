"""Per-account sub-scores, health bands, actions and features on hand-built accounts."""

from recurra.operators import health, profiles
from tests.conftest import d, ts

AS_OF = ts("2026-07-30 12:00")


def by_company(df):
    return {r["company_id"]: r for r in df.collect()}


def test_usage_score_counts_own_active_seats(rows):
    t = rows.tables(
        companies=[dict(id=1), dict(id=2)],
        users=[dict(id=i, company_id=1) for i in range(1, 5)] + [dict(id=9, company_id=2)],
        product_events=[
            dict(user_id=1, company_id=1, timestamp=ts("2026-07-10")),
            dict(user_id=2, company_id=2, timestamp=ts("2026-07-10")),
            dict(user_id=3, company_id=1, timestamp=ts("2026-06-30 23:00")),
            dict(user_id=77, company_id=1, timestamp=ts("2026-07-10")),
        ],
    )
    out = by_company(health.active_users(t, AS_OF))
    assert (out[1]["seats"], out[1]["active_users"]) == (4, 1) and (out[2]["seats"], out[2]["active_users"]) == (1, 0)
    assert by_company(health.usage_score(t, AS_OF))[1]["usage_score"] == 6.25


def test_adoption_score_has_no_roster_check(rows):
    t = rows.tables(
        companies=[dict(id=1), dict(id=2)],
        product_events=[dict(user_id=5, company_id=1, timestamp=ts("2026-07-20"), feature_name=f) for f in "abc"]
        + [dict(user_id=6, company_id=1, timestamp=ts("2026-07-20"), feature_name="a")],
    )
    out = by_company(health.adoption_score(t, AS_OF))
    assert out[1]["adoption_score"] == 12.5 and out[2]["adoption_score"] == 0.0


def test_support_score_weights_and_floor(rows):
    t = rows.tables(
        companies=[dict(id=1), dict(id=2), dict(id=3)],
        support_tickets=[
            dict(company_id=1, priority="low", created_at=ts("2026-07-01")),
            dict(company_id=1, priority="high", created_at=ts("2026-07-02")),
            dict(company_id=1, priority="urgent", created_at=ts("2026-07-03")),
            dict(company_id=1, priority="critical", created_at=ts("2026-07-03")),
            dict(company_id=1, priority="urgent", created_at=ts("2026-01-03")),
        ] + [dict(company_id=2, priority="urgent", created_at=ts("2026-07-01")) for _ in range(10)],
    )
    out = by_company(health.support_score(t, AS_OF))
    assert [out[i]["support_score"] for i in (1, 2, 3)] == [16.0, 0.0, 25.0]
    assert out[1]["penalty"] == 9


def test_revenue_score_plans_and_past_due(rows):
    t = rows.tables(
        companies=[dict(id=i) for i in (1, 2, 3, 4)],
        subscriptions=[dict(company_id=1, plan_name="enterprise", status="past_due"),
                       dict(company_id=2, plan_name="professional", status="trialing"),
                       dict(company_id=3, plan_name="Starter")],
    )
    out = by_company(health.revenue_score(t, AS_OF))
    assert [out[i]["revenue_score"] for i in (1, 2, 3, 4)] == [12.5, 18.0, 0.0, 0.0]
    assert out[4]["plan_name"] == "none" and out[4]["status"] == "none"


def test_seat_penetration_clamps(rows):
    users = [dict(id=i, company_id=c) for c, n in ((1, 10), (2, 10), (3, 10)) for i in range(c * 100, c * 100 + n)]
    events = [dict(user_id=u["id"], company_id=u["company_id"], timestamp=ts("2026-07-20")) for u in users]
    t = rows.tables(
        companies=[dict(id=1, company_size=50), dict(id=2, company_size=4), dict(id=3, company_size=0)],
        users=users, product_events=events,
    )
    out = by_company(health.seat_penetration_score(t, AS_OF))
    assert [out[i]["seat_penetration_score"] for i in (1, 2, 3)] == [5.0, 25.0, 0.0]


def test_tenure_and_recency_round_half_up(rows):
    t = rows.tables(
        companies=[dict(id=1, signup_date=d("2026-01-01")), dict(id=2, signup_date=d("2026-06-18")),
                   dict(id=3, signup_date=d("2026-08-01"))],
        product_events=[dict(company_id=1, timestamp=ts("2026-01-26 00:00"))],
    )
    assert by_company(health.tenure_days(t.companies, ts("2026-01-31")))[1]["tenure_days"] == 30
    same_day = by_company(health.tenure_days(t.companies, ts("2026-06-18 12:00")))
    assert same_day[2]["tenure_days"] == 1 and same_day[3]["tenure_days"] == 0
    rec = by_company(health.recency_days(t.companies, t.product_events, ts("2026-01-31")))
    assert rec[1]["recency_days"] == 5 and rec[2]["recency_days"] == 0


def test_health_bands_and_actions(rows):
    # Sub-scores (usage, adoption, support, revenue) are steered through plain inputs.
    t = rows.tables(
        companies=[dict(id=1), dict(id=2), dict(id=3)],
        users=[dict(id=1, company_id=1), dict(id=2, company_id=2), dict(id=3, company_id=3)],
        subscriptions=[dict(company_id=1, plan_name="enterprise"), dict(company_id=2, plan_name="free"),
                       dict(company_id=3, plan_name="starter")],
        product_events=[dict(user_id=1, company_id=1, timestamp=ts("2026-07-20"), feature_name=f) for f in "abc"]
        + [dict(user_id=3, company_id=3, timestamp=ts("2026-07-20"))],
        support_tickets=[dict(company_id=3, priority="urgent", created_at=ts("2026-07-20")) for _ in range(5)],
    )
    out = by_company(health.health_action(t, AS_OF))
    scores = by_company(health.health_score(t, AS_OF))
    assert scores[1]["overall_score"] == 100.0 and out[1]["risk_level"] == "low"
    assert out[1]["recommended_action"] == "maintain"
    assert scores[2]["overall_score"] == 30.0 and out[2]["recommended_action"] == "urgent_reengage"
    assert scores[3]["overall_score"] == 37.0 and out[3]["recommended_action"] == "urgent_feature_training"


def test_action_rules_golden(spark):
    from pyspark.sql import functions as F

    cases = [(18.0, 18.0, 18.0, 25.0, "upgrade_discussion"), (5.0, 5.0, 15.0, 15.0, "reengage"), (5.0, 5.0, 10.0, 15.0, "urgent_reengage"),
             (10.0, 10.0, 2.0, 10.0, "urgent_support_checkin"), (12.0, 10.0, 12.0, 12.0, "feature_training"),
             (25.0, 25.0, 25.0, 25.0, "maintain")]
    df = spark.createDataFrame(cases, "u double, a double, s double, r double, want string")
    overall = F.col("u") + F.col("a") + F.col("s") + F.col("r")
    got = df.select("want", health.health_action_of(F.col("u"), F.col("a"), F.col("s"), F.col("r"),
                                                     health.risk_level_of(overall)).alias("got")).collect()
    assert all(r["got"] == r["want"] for r in got), got


def test_health_cards_skip_churned_and_page(rows):
    t = rows.tables(
        companies=[dict(id=i, name=f"Acme {i}") for i in range(1, 6)] + [dict(id=6, name="Globex")],
        subscriptions=[dict(company_id=1, status="canceled", end_date=d("2026-07-01")),
                       dict(company_id=2, status="canceled", end_date=None),
                       dict(id=10, company_id=3, plan_name="enterprise", start_date=d("2025-01-01")),
                       dict(id=11, company_id=3, plan_name="starter", start_date=d("2026-03-01"))],
    )
    cards = profiles.health_cards(t, AS_OF, q="  ACME ", page=1, page_size=2).collect()
    assert [r["company_id"] for r in cards] == [3, 4] and cards[0]["total"] == 3
    assert cards[0]["plan_tier"] == "starter" and profiles.health_cards(t, AS_OF, page=5, page_size=2).count() == 0


def test_lifecycle_stage_rules(rows):
    t = rows.tables(
        companies=[dict(id=1, signup_date=d("2026-07-02")), dict(id=2, signup_date=d("2026-05-20")),
                   dict(id=3, signup_date=d("2025-01-01")), dict(id=4, signup_date=d("2026-09-01"))],
        subscriptions=[dict(company_id=3, status="canceled", end_date=d("2026-07-01"))],
    )
    out = by_company(profiles.lifecycle_stage(t, AS_OF))
    assert [out[i]["stage"] for i in (1, 2, 3, 4)] == ["trial", "onboarding", "churned", "trial"]
    assert out[4]["months"] == -2
