"""Plan, device, ticket and health-trend reports against hand-computed answers."""

import datetime as dt
from decimal import Decimal

from recurra.operators import engagement, health, revenue
from tests.conftest import d, money, ts


def test_revenue_follows_an_account_to_its_latest_plan(rows):
    ledger = rows.frame("subscription_events", [
        dict(subscription_event_id=1, company_id=1, event_date=d("2026-04-10"), new_plan="starter", mrr_change=99),
        dict(subscription_event_id=2, company_id=1, event_date=d("2026-05-10"), previous_plan="starter", new_plan="enterprise", mrr_change=400),
        dict(subscription_event_id=2, company_id=1, event_date=d("2026-05-10"), previous_plan="starter", new_plan="enterprise", mrr_change=400),
        dict(subscription_event_id=3, company_id=2, event_date=d("2025-01-10"), new_plan="Starter", mrr_change=50),
        dict(subscription_event_id=4, company_id=2, event_date=d("2026-06-10"), previous_plan="free", new_plan=None, mrr_change=-50),
    ])
    got = {(r.month, r.plan): r.mrr for r in revenue.revenue_by_plan_series(ledger, months=3).collect()}
    assert len(got) == 15
    filled = {k: v for k, v in got.items() if v}
    assert filled == {
        (d("2026-04-01"), "starter"): money(99), (d("2026-04-01"), "other"): money(50),
        (d("2026-05-01"), "enterprise"): money(499), (d("2026-05-01"), "other"): money(50),
        (d("2026-06-01"), "enterprise"): money(499),
    }


def test_active_users_by_device_group_unknown_types(rows):
    events = rows.frame("product_events", [
        dict(user_id=1, timestamp=ts("2026-06-30 10:00"), device_type="desktop"),
        dict(user_id=1, timestamp=ts("2026-06-30 11:00"), device_type="Desktop"),
        dict(user_id=1, timestamp=ts("2026-06-30 12:00"), device_type=""),
        dict(user_id=2, timestamp=ts("2026-06-29 12:00"), device_type="tablet"),
        dict(user_id=2, timestamp=ts("2026-06-28 12:00"), device_type="tablet"),
    ])
    got = {(r.day, r.device_type): r.active_users for r in engagement.engagement_by_device(events, days=2).collect()}
    assert len(got) == 8
    assert {k: v for k, v in got.items() if v} == {
        (d("2026-06-30"), "desktop"): 1, (d("2026-06-30"), "unknown"): 1, (d("2026-06-29"), "tablet"): 1,
    }


def test_ticket_hours_are_interpolated_and_skip_bad_rows(rows):
    start = ts("2026-06-01")
    solved = lambda i, hours: dict(id=i, company_id=1, created_at=start, resolved_at=start + dt.timedelta(hours=hours))
    tickets = rows.frame("support_tickets", [
        solved(1, 0), solved(2, 10), solved(2, 10), solved(3, -5), dict(id=4, company_id=1, created_at=start),
        dict(id=5, company_id=2, created_at=ts("2026-01-01"), resolved_at=ts("2026-01-02")),
    ])
    got = health.ticket_resolution_times(tickets).collect()
    assert [(r.company_id, r.resolved_tickets, r.median_hours, r.p90_hours) for r in got] == [(1, 2, 5.0, 9.0)]


def test_health_history_compares_with_the_previous_snapshot(spark):
    part = "decimal(5,2)"
    schema = (
        f"id bigint, company_id bigint, score_date date, usage_score {part}, adoption_score {part}, support_score {part}, "
        f"revenue_score {part}, overall_score {part}, risk_level string"
    )
    zero = Decimal("0.00")
    snapshot = lambda i, day, overall: (i, 1, d(day), zero, zero, zero, zero, Decimal(overall), "High")
    frame = spark.createDataFrame(
        [snapshot(1, "2026-01-31", "50.00"), snapshot(2, "2026-03-31", "40.00"), snapshot(3, "2026-03-31", "45.50")], schema
    )
    got = [(r.score_date, r.overall_score, r.previous_score_date, r.overall_change)
           for r in health.account_health_history(frame).orderBy("score_date").collect()]
    assert got == [
        (d("2026-01-31"), Decimal("50.00"), None, None),
        (d("2026-03-31"), Decimal("45.50"), d("2026-01-31"), Decimal("-4.50")),
    ]
