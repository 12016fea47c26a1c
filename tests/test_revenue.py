"""Revenue metrics on small hand-built ledgers, with hand-computed answers."""

import datetime as dt

from recurra.operators import revenue
from tests.conftest import d, ts


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_mrr_trend_is_a_running_sum_with_quiet_months(rows):
    t = rows.tables(subscription_events=[
        dict(event_date=d("2026-05-10"), mrr_change=100),
        dict(event_date=d("2026-06-05"), mrr_change=200),
        dict(event_date=d("2026-06-20"), mrr_change=50),
    ])
    out = revenue.mrr_trend(t.subscription_events, ts("2026-07-15"), months=3).orderBy("month").collect()
    assert [r["month"] for r in out] == [d("2026-05-01"), d("2026-06-01"), d("2026-07-01")]
    assert [float(r["mrr"]) for r in out] == [100.0, 350.0, 350.0]


def test_mrr_trend_counts_repeated_ledger_rows_once_and_empty_history_is_zero(rows):
    t = rows.tables(subscription_events=[
        dict(subscription_event_id=7, event_date=d("2026-06-05"), mrr_change=200),
        dict(subscription_event_id=7, event_date=d("2026-06-05"), mrr_change=200),
    ])
    out = revenue.mrr_trend(t.subscription_events, ts("2026-06-15"), months=3).orderBy("month").collect()
    assert [float(r["mrr"]) for r in out] == [0.0, 0.0, 200.0]


def test_mrr_trend_folds_history_before_the_first_month(rows):
    t = rows.tables(subscription_events=[dict(event_date=d("2020-01-01"), mrr_change=40)])
    out = revenue.mrr_trend(t.subscription_events, ts("2026-06-15"), months=2).collect()
    assert [float(r["mrr"]) for r in out] == [40.0, 40.0]


def test_waterfall_adds_up(rows):
    t = rows.tables(subscription_events=[
        dict(event_date=d("2026-05-01"), mrr_change=500),
        dict(event_date=d("2026-06-01"), mrr_change=200),
        dict(event_date=d("2026-06-01"), mrr_change=300),
        dict(event_date=d("2026-07-10"), event_type="new_subscription", mrr_change=100),
        dict(event_date=d("2026-07-11"), event_type="upgrade", mrr_change=50),
        dict(event_date=d("2026-07-12"), event_type="downgrade", mrr_change=-80),
        dict(event_date=d("2026-07-13"), event_type="cancellation", mrr_change=-300),
        dict(event_date=d("2026-07-14"), event_type="renewal", mrr_change=5),
    ])
    r = one(revenue.mrr_waterfall(t.subscription_events, ts("2026-07-30")))
    assert float(r["starting_mrr"]) == 1000.0
    assert [float(r[c]) for c in ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]] == [100, 50, -80, -300]
    assert float(r["ending_mrr"]) == 770.0


def test_waterfall_window_is_thirty_days_back(rows):
    t = rows.tables(subscription_events=[dict(event_date=d("2026-06-29"), mrr_change=100)])
    r = one(revenue.mrr_waterfall(t.subscription_events, ts("2026-07-30")))
    assert float(r["starting_mrr"]) == 100.0 and float(r["new_mrr"]) == 0.0


def test_bridge_bases_float(rows):
    t = rows.tables(subscription_events=[
        dict(event_date=d("2026-05-01"), mrr_change=1000),
        dict(event_date=d("2026-07-10"), event_type="new_subscription", mrr_change=100),
        dict(event_date=d("2026-07-13"), event_type="cancellation", mrr_change=-300),
    ])
    out = revenue.mrr_bridge(t.subscription_events, ts("2026-07-30")).orderBy("step").collect()
    assert [r["label"] for r in out] == ["start", "new", "expansion", "contraction", "churn", "end"]
    churn = out[4]
    assert churn["kind"] == "critical" and float(churn["base"]) == 800.0 and float(churn["value"]) == 300.0
    assert out[1]["kind"] == "good" and float(out[1]["base"]) == 1000.0
    assert float(out[5]["value"]) == 800.0 and out[5]["kind"] == "total"


def test_customer_growth_counts_intervals(rows):
    t = rows.tables(
        companies=[dict(id=1, signup_date=d("2026-05-10")), dict(id=2, signup_date=d("2026-06-01"))],
        subscriptions=[
            dict(company_id=1, status="canceled", start_date=d("2026-05-10"), end_date=d("2026-07-05")),
            dict(company_id=2, status="active", start_date=d("2026-06-01")),
        ],
    )
    out = revenue.customer_growth(t.companies, t.subscriptions, ts("2026-08-01"), months=4).orderBy("month").collect()
    assert [r["active_customers"] for r in out] == [1, 2, 1, 1]


def test_customer_growth_ignores_canceled_without_end_and_missing_subscription(rows):
    t = rows.tables(
        companies=[dict(id=1), dict(id=2), dict(id=3)],
        subscriptions=[dict(company_id=1, status="canceled", end_date=None), dict(company_id=2, status="trialing")],
    )
    out = revenue.customer_growth(t.companies, t.subscriptions, ts("2026-06-30"), months=1).collect()
    assert out[0]["active_customers"] == 1


def test_subscription_breakdown_uses_active_rows_and_known_plans(rows):
    t = rows.tables(subscriptions=[
        dict(plan_name="starter", mrr_amount=99), dict(plan_name="starter", mrr_amount=99),
        dict(plan_name="enterprise", mrr_amount=5000), dict(plan_name="professional", status="canceled"),
        dict(plan_name="Starter", mrr_amount=1), dict(plan_name="", mrr_amount=1),
    ])
    out = [(r["plan"], r["position"], r["subscriptions"], float(r["mrr"]))
           for r in revenue.subscription_breakdown(t.subscriptions).orderBy("position").collect()]
    assert out == [("starter", 2, 2, 198.0), ("enterprise", 4, 1, 5000.0)]


def test_churn_rate_golden(rows):
    t = rows.tables(
        companies=[dict(id=i, signup_date=d("2026-01-10")) for i in (1, 2, 3)],
        subscriptions=[
            dict(company_id=1, status="canceled", end_date=d("2026-06-15")),
            dict(company_id=2, status="canceled", end_date=d("2026-07-20")),
            dict(company_id=3, status="active"),
        ],
    )
    r = one(revenue.churn_rate(t.companies, t.subscriptions, ts("2026-07-15")))
    assert (r["churned"], r["base"], r["churn_rate"]) == (1, 2, 0.5)


def test_churn_rate_leaves_out_new_signups_and_is_zero_without_base(rows):
    t = rows.tables(
        companies=[dict(id=1, signup_date=d("2026-01-10")), dict(id=2, signup_date=d("2026-07-05"))],
        subscriptions=[dict(company_id=1, status="canceled", end_date=d("2026-07-20")), dict(company_id=2)],
    )
    assert one(revenue.churn_rate(t.companies, t.subscriptions, ts("2026-07-15")))["churn_rate"] == 1.0
    empty = rows.tables()
    assert one(revenue.churn_rate(empty.companies, empty.subscriptions, ts("2026-07-15")))["churn_rate"] == 0.0


def test_churn_rate_takes_the_latest_subscription(rows):
    t = rows.tables(
        companies=[dict(id=1, signup_date=d("2026-01-10"))],
        subscriptions=[
            dict(id=1, company_id=1, status="canceled", start_date=d("2026-01-10"), end_date=d("2026-07-02")),
            dict(id=2, company_id=1, status="active", start_date=d("2026-03-01")),
        ],
    )
    r = one(revenue.churn_rate(t.companies, t.subscriptions, ts("2026-07-15")))
    assert (r["churned"], r["base"]) == (0, 1)


def test_nrr_golden(rows):
    t = rows.tables(
        companies=[dict(id=1, signup_date=d("2026-01-05")), dict(id=2, signup_date=d("2026-07-02"))],
        subscription_events=[
            dict(company_id=1, event_date=d("2026-01-05"), mrr_change=1000),
            dict(company_id=1, event_date=d("2026-01-20"), mrr_change=500),
            dict(company_id=1, event_date=d("2026-07-03"), event_type="downgrade", mrr_change=-100),
            dict(company_id=1, event_date=d("2026-07-04"), event_type="cancellation", mrr_change=-500),
            dict(company_id=2, event_date=d("2026-07-05"), event_type="upgrade", mrr_change=300),
        ],
    )
    r = one(revenue.net_revenue_retention(t.companies, t.subscription_events, ts("2026-07-15")))
    assert float(r["start_mrr"]) == 1500.0 and abs(r["nrr"] - 0.6) < 1e-12


def test_cac_and_monthly_series(rows):
    t = rows.tables(
        subscription_events=[
            dict(event_date=d("2026-07-02"), mrr_change=99),
            dict(event_date=d("2026-07-03"), mrr_change=499),
            dict(event_date=d("2026-07-04"), mrr_change=0),
        ],
        marketing_spend=[dict(month=d("2026-07-01"), amount=1000), dict(month=d("2026-07-15"), amount=2000)],
    )
    r = one(revenue.acquisition_cost(t.subscription_events, t.marketing_spend, ts("2026-07-15")))
    assert (float(r["spend"]), r["new_paying"], r["cac"]) == (3000.0, 2, 1500.0)
    series = revenue.monthly_cac_series(t.subscription_events, t.marketing_spend, ts("2026-07-15"), 2).collect()
    assert [(r["month"], r["cac"]) for r in series] == [(d("2026-06-01"), 0.0), (d("2026-07-01"), 1500.0)]


def test_lifetime_value(rows):
    t = rows.tables(
        companies=[dict(id=i, signup_date=d("2026-01-10")) for i in (1, 2, 3)],
        subscriptions=[
            dict(company_id=1, mrr_amount=100), dict(company_id=2, mrr_amount=500), dict(company_id=3, mrr_amount=0),
        ],
    )
    r = one(revenue.lifetime_value(t.companies, t.subscriptions, ts("2026-07-15")))
    assert r["arpu"] == 300.0 and r["churn_rate"] == 0.0 and r["clv"] == 0.0


def test_kpi_deltas_null_on_zero_prior(rows):
    t = rows.tables(
        companies=[dict(id=1, signup_date=d("2026-07-01"))],
        subscriptions=[dict(company_id=1)],
        subscription_events=[dict(event_date=d("2026-06-10"), mrr_change=100), dict(event_date=d("2026-07-10"), mrr_change=10)],
    )
    r = one(revenue.kpi_deltas(t.companies, t.subscriptions, t.subscription_events, ts("2026-07-15")))
    assert abs(r["mrr_delta_pct"] - 10.0) < 1e-9 and r["arr_delta_pct"] == r["mrr_delta_pct"]
    assert r["customers_delta_pct"] is None


def test_executive_overview_agrees_with_its_parts(rows):
    t = rows.tables(
        companies=[dict(id=1, signup_date=d("2026-01-10")), dict(id=2, signup_date=d("2026-01-10"))],
        subscriptions=[dict(company_id=1, mrr_amount=100), dict(company_id=2, status="canceled", end_date=d("2026-07-03"))],
        subscription_events=[dict(company_id=1, event_date=d("2026-01-10"), mrr_change=100)],
        marketing_spend=[dict(month=d("2026-07-01"), amount=500)],
    )
    r = one(revenue.executive_overview(t.companies, t.subscriptions, t.subscription_events, t.marketing_spend, ts("2026-07-15")))
    assert r["mrr"] == 100.0 and r["arr"] == 1200.0 and r["revenue_growth_pct"] == 0.0
    assert r["customer_count"] == 1 and r["churn_rate_pct"] == 50.0 and r["clv"] == 200.0
    assert r["nrr_pct"] == 100.0 and r["cac"] == 0.0


def test_monthly_series_agree_with_single_month_metrics(rows):
    t = rows.tables(
        companies=[dict(id=i, signup_date=d("2025-12-10")) for i in range(1, 6)],
        subscriptions=[
            dict(company_id=1, status="canceled", end_date=d("2026-05-03")),
            dict(company_id=2, status="canceled", end_date=d("2026-06-20")),
            dict(company_id=3, status="canceled", end_date=None),
            dict(company_id=4),
        ],
        subscription_events=[
            dict(company_id=1, event_date=d("2026-01-01"), mrr_change=100),
            dict(company_id=2, event_date=d("2026-02-01"), mrr_change=50),
            dict(company_id=1, event_date=d("2026-05-03"), event_type="cancellation", mrr_change=-100),
            dict(company_id=9, event_date=d("2026-05-04"), event_type="upgrade", mrr_change=70),
        ],
    )
    as_of = ts("2026-06-30 23:59:59")
    churn = {r["month"]: r for r in revenue.monthly_churn_rate_series(t.companies, t.subscriptions, as_of, 4).collect()}
    nrr = {r["month"]: r for r in revenue.monthly_nrr_series(t.companies, t.subscription_events, as_of, 4).collect()}
    for month in [d("2026-03-01"), d("2026-04-01"), d("2026-05-01"), d("2026-06-01")]:
        at = dt.datetime(month.year, month.month, 15, tzinfo=dt.timezone.utc)
        single = one(revenue.churn_rate(t.companies, t.subscriptions, at))
        assert (churn[month]["churned"], churn[month]["base"]) == (single["churned"], single["base"])
        single_nrr = one(revenue.net_revenue_retention(t.companies, t.subscription_events, at))
        assert nrr[month]["start_mrr"] == single_nrr["start_mrr"] and nrr[month]["net_change"] == single_nrr["net_change"]
