"""Random small inputs: the interval-delta algorithms equal brute-force counts."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recurra.operators import engagement, revenue
from tests.conftest import ts

AS_OF = ts("2026-06-30 23:59:59")
DAY0 = dt.date(2026, 4, 1)

events = st.lists(st.tuples(st.integers(1, 6), st.integers(0, 95), st.integers(0, 23)), min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events)
def test_engagement_trend_equals_brute_force(rows, sample):
    log = [dict(user_id=u, timestamp=ts(f"{DAY0 + dt.timedelta(days=o)} {h:02d}:00")) for u, o, h in sample]
    t = rows.tables(product_events=log)
    got = {r["day"]: (r["dau"], r["wau"], r["mau"]) for r in engagement.engagement_trend(t.product_events, AS_OF, 10).collect()}
    assert len(got) == 10
    for day, counts in got.items():
        def users(width):
            lo = day - dt.timedelta(days=width - 1)
            return len({u for u, o, _ in sample if lo <= DAY0 + dt.timedelta(days=o) <= day})
        assert counts == (users(1), users(7), users(30)), day


subs = st.lists(
    st.tuples(st.integers(0, 20), st.sampled_from(["active", "canceled", "trialing", "past_due"]), st.one_of(st.none(), st.integers(-5, 30))),
    min_size=0, max_size=12,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(subs)
def test_customer_growth_equals_brute_force(rows, sample):
    def month(i):
        return dt.date(2025 + (i // 12), i % 12 + 1, 1)

    companies = [dict(id=i + 1, signup_date=month(s) + dt.timedelta(days=9)) for i, (s, _, _) in enumerate(sample)]
    subscriptions = [
        dict(company_id=i + 1, status=status, start_date=month(s),
             end_date=None if e is None else month(max(0, s + e)) + dt.timedelta(days=14))
        for i, (s, status, e) in enumerate(sample)
    ]
    t = rows.tables(companies=companies, subscriptions=subscriptions)
    got = {r["month"]: r["active_customers"] for r in revenue.customer_growth(t.companies, t.subscriptions, AS_OF, 12).collect()}
    for m, n in got.items():
        last = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        want = sum(
            1 for c, s in zip(companies, subscriptions)
            if c["signup_date"] <= last and (s["status"] != "canceled" or (s["end_date"] is not None and s["end_date"] > last))
        )
        assert n == want, m


ledger = st.lists(
    st.tuples(st.integers(1, 5), st.integers(0, 17), st.sampled_from(["new_subscription", "upgrade", "downgrade", "cancellation", "renewal"]),
              st.integers(-300, 300)),
    min_size=0, max_size=15,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ledger, st.lists(st.integers(0, 17), min_size=5, max_size=5))
def test_monthly_nrr_series_equals_single_months(rows, sample, signups):
    def month(i):
        return dt.date(2025 + (i // 12), i % 12 + 1, 1)

    t = rows.tables(
        companies=[dict(id=i + 1, signup_date=month(s) + dt.timedelta(days=3)) for i, s in enumerate(signups)],
        subscription_events=[dict(company_id=c, event_date=month(m) + dt.timedelta(days=5), event_type=k, mrr_change=v)
                             for c, m, k, v in sample],
    )
    series = {r["month"]: r for r in revenue.monthly_nrr_series(t.companies, t.subscription_events, ts("2026-06-15"), 4).collect()}
    assert len(series) == 4
    for m, r in series.items():
        single = revenue.net_revenue_retention(t.companies, t.subscription_events, dt.datetime(m.year, m.month, 15, tzinfo=dt.timezone.utc)).first()
        assert (r["start_mrr"], r["net_change"], r["nrr"]) == (single["start_mrr"], single["net_change"], single["nrr"]), m
