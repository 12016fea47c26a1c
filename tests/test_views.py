"""Views over stored predictions: profiles, briefs, ranking, risk distribution and persona summary."""

import datetime as dt

from recurra.operators import churn, profiles, segments
from recurra.sources import predictions
from tests.conftest import d, ts

DAY = dt.date(2026, 6, 30)


def _store(spark, scratch):
    seg = spark.createDataFrame(
        [(1, "Power Users", 20.0, 10.0, 25.0, 25.0, 5.0), (2, "At Risk", 0.0, 0.0, 25.0, 5.0, 0.0),
         (3, "At Risk", 10.0, 0.0, 20.0, 5.0, 1.0), (9, "Unknown Persona", 1.0, 1.0, 1.0, 1.0, 1.0)],
        "company_id bigint, segment_label string, usage_score double, adoption_score double, "
        "support_score double, revenue_score double, seat_penetration_score double",
    )
    ch = spark.createDataFrame(
        [(1, 0.02, "maintain", "low", "Short Tenure"), (2, 0.61, "urgent_reengage", "high", "Low Product Usage"),
         (3, 0.61, "urgent_outreach", "high", "Inactive Recently"), (9, 0.3, "reengage", "medium", None)],
        "company_id bigint, churn_probability double, recommendation string, churn_risk_level string, primary_risk_driver string",
    )
    store = f"{scratch}/store"
    s = predictions.write_predictions(seg, store, "segment", DAY, "v1")
    c = predictions.write_predictions(ch, store, "churn_probability", DAY, "v1")
    return s, c


def test_profiles_and_briefs_join_stored_predictions(rows, spark, scratch):
    seg, ch = _store(spark, scratch)
    t = rows.tables(
        companies=[dict(id=1, name="Acme"), dict(id=2, name="Globex"), dict(id=3, name="Initech"), dict(id=4, name="Gone")],
        subscriptions=[dict(company_id=4, status="canceled", end_date=d("2026-01-01"))],
    )
    read_seg = predictions.read_predictions(seg, "segment")
    read_ch = predictions.read_predictions(ch, "churn_probability")
    prof = {r["company_id"]: r for r in profiles.company_profiles(t, read_seg, read_ch, ts("2026-06-30 12:00")).collect()}
    assert set(prof) == {1, 2, 3, 4}
    assert prof[2]["segment_label"] == "At Risk" and prof[2]["churn_probability"] == 0.61
    assert prof[2]["primary_risk_driver"] == "Low Product Usage" and prof[4]["is_churned"]
    assert prof[4]["segment_label"] is None and prof[4]["churn_probability"] is None
    briefs = {r["company_id"]: r for r in profiles.account_briefs(profiles.company_profiles(t, read_seg, read_ch)).collect()}
    assert "61%" in briefs[2]["brief"] and "Low Product Usage" in briefs[2]["brief"]
    assert briefs[2]["brief"].index("Globex") < briefs[2]["brief"].index("At Risk") < briefs[2]["brief"].index("61%")
    assert "not available" in briefs[4]["brief"] and "not available" in briefs[4]["churn_summary"]
    assert "61%" in briefs[2]["churn_summary"] and "high" in briefs[2]["churn_summary"]


def test_ranking_distribution_and_summary(rows, spark, scratch):
    seg, ch = _store(spark, scratch)
    t = rows.tables(companies=[dict(id=1, name="Acme"), dict(id=2, name="Globex"), dict(id=3, name="Initech")])
    read_ch = predictions.read_predictions(ch, "churn_probability")
    ranked = churn.churn_risk_ranking(read_ch, t.companies).collect()
    assert [(r["rank"], r["company_id"]) for r in ranked] == [(1, 2), (2, 3), (3, 1)] and ranked[0]["total"] == 3
    page = churn.churn_risk_ranking(read_ch, t.companies, page=2, page_size=2).collect()
    assert [(r["rank"], r["company_id"]) for r in page] == [(3, 1)]
    top = churn.churn_risk_ranking(read_ch, t.companies, q="INI", top_k=0).collect()
    assert [(r["rank"], r["company_id"], r["total"]) for r in top] == [(1, 3, 1)]
    dist = churn.churn_risk_distribution(read_ch, t.companies).first()
    assert (dist["high"], dist["medium"], dist["low"], dist["total"]) == (2, 0, 1, 3)
    assert abs(dist["high_pct"] - 200 / 3) < 1e-9
    scores = {c: "double" for c in ["usage_score", "adoption_score", "support_score", "revenue_score", "seat_penetration_score"]}
    summary = segments.segment_summary(predictions.read_predictions(seg, "segment", scores)).collect()
    assert [r["segment_label"] for r in summary] == ["Power Users", "Expansion Opportunity", "High Value, Low Engagement", "At Risk"]
    assert [r["company_count"] for r in summary] == [1, 0, 0, 2] and summary[3]["pct_of_total"] == 50.0
    assert summary[3]["avg_usage_score"] == 5.0 and summary[1]["avg_usage_score"] == 0.0
