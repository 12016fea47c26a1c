"""Account status, listing, search, paging and name resolution."""

import random
import re

from recurra.operators import accounts
from tests.conftest import d, ts

AS_OF = ts("2026-06-30 23:59:59")


def test_account_status_current_subscription_and_churn(rows):
    t = rows.tables(
        companies=[dict(id=i) for i in range(1, 6)],
        subscriptions=[
            dict(id=1, company_id=1, status="canceled", start_date=d("2025-01-01"), end_date=d("2026-06-01")),
            dict(id=2, company_id=1, status="active", plan_name="professional", start_date=d("2026-02-01"), mrr_amount=499),
            dict(id=3, company_id=2, status="canceled", end_date=d("2026-06-30")),
            dict(id=4, company_id=3, status="canceled", end_date=None),
            dict(id=5, company_id=4, status="canceled", end_date=d("2026-07-10")),
            dict(id=6, company_id=99, status="active"),
        ],
    )
    out = {r["company_id"]: r for r in accounts.account_status(t.companies, t.subscriptions, AS_OF).collect()}
    assert out[1]["plan_name"] == "professional" and not out[1]["is_churned"]
    assert out[2]["is_churned"] and not out[3]["is_churned"] and not out[4]["is_churned"]
    assert out[5]["plan_name"] == "none" and float(out[5]["mrr_amount"]) == 0.0 and len(out) == 5
    c = accounts.company_counts(t.companies, t.subscriptions, AS_OF).first()
    assert (c["total_companies"], c["active_companies"], c["churned_companies"]) == (5, 4, 1)


def test_name_search_trims_query_and_ignores_case(rows):
    t = rows.tables(companies=[dict(id=1, name="Acme Corp"), dict(id=2, name="Globex"), dict(id=3, name="acme labs"),
                               dict(id=4, name="50%_off")])

    def ids(q):
        return sorted(r["company_id"] for r in accounts.name_search(t.companies, q).collect())

    assert ids(" ACME\t") == [1, 3] and ids("") == [1, 2, 3, 4] and ids("%_") == [4] and ids("_") == [4]


def test_company_list_filters_and_pages(rows):
    t = rows.tables(
        companies=[dict(id=i, plan_tier="starter" if i % 2 else "free", industry="Retail") for i in range(1, 8)],
        subscriptions=[dict(company_id=1, mrr_amount=10, status="canceled")],
    )
    out = accounts.company_list(t.companies, t.subscriptions, plan_tier="starter", page=1, page_size=2).collect()
    assert [r["id"] for r in out] == [1, 3] and out[0]["total"] == 4 and float(out[0]["mrr"]) == 10.0
    assert accounts.company_list(t.companies, t.subscriptions, plan_tier="Starter").count() == 0
    assert accounts.company_list(t.companies, t.subscriptions, page=9).count() == 0


def test_paginate_positions_and_page_count(rows):
    t = rows.tables(companies=[dict(id=i) for i in range(10, 61)])
    out = accounts.paginate(t.companies, page=3, page_size=25).collect()
    assert [(r["company_id"], r["position"], r["total"], r["pages"]) for r in out] == [(60, 51, 51, 3)]
    assert accounts.paginate(t.companies, page=0, page_size=500).count() == 51


def test_resolve_companies_exact_then_pattern(rows, spark):
    t = rows.tables(companies=[dict(id=5, name="Acme"), dict(id=3, name="ACME"), dict(id=7, name="Big Acme Labs"),
                               dict(id=9, name="Q_R"), dict(id=11, name="QxyR co")])
    queries = spark.createDataFrame([("acme",), ("acme lab",), ("q_r",), ("x_r",), ("nothing",), (None,), ("acme",),
                                     ("big%labs",), ("q%co",), ("",), ("me l",), ("cm",)], "query string")
    out = {r["query"]: (r["company_id"], r["match_kind"], r["found"])
           for r in accounts.resolve_companies(t.companies, queries).collect()}
    assert out == {"acme": (3, "exact", True), "acme lab": (7, "pattern", True), "q_r": (9, "exact", True),
                   "x_r": (11, "pattern", True), "nothing": (None, "none", False),
                   "big%labs": (7, "pattern", True), "q%co": (11, "pattern", True), "": (3, "pattern", True),
                   "me l": (7, "pattern", True), "cm": (3, "pattern", True)}


def test_resolve_companies_buckets_loose_patterns(rows, spark, monkeypatch):
    t = rows.tables(companies=[dict(id=i, name=f"Name{i}x") for i in range(1, 30)])
    queries = spark.createDataFrame([(f"{i}_",) for i in range(1, 30)] + [("n%",)], "query string")
    whole = {r["query"]: r["company_id"] for r in accounts.resolve_companies(t.companies, queries).collect()}
    monkeypatch.setattr(accounts, "LOOSE_BROADCAST_LIMIT", 4)
    split = {r["query"]: r["company_id"] for r in accounts.resolve_companies(t.companies, queries).collect()}
    assert split == whole and whole["n%"] == 1 and whole["2_"] == 2


def test_name_lookup_equals_matching_every_name(rows, spark):
    """Invented names from few parts, so that common parts are shared by many."""
    rng = random.Random(4)
    part = lambda: rng.choice(["acme", "Acme", "nord", "lab", "group", "sud ab", "x", "100%", "a_b", "é"])
    names = [(i, " ".join(part() for _ in range(rng.randint(1, 4)))) for i in range(1, 250)]
    queries = {name[rng.randint(0, 3):rng.randint(4, 12)] for _, name in names}
    queries |= {rng.choice(sorted(queries)).replace(rng.choice(" ab"), rng.choice("%_")) for _ in range(80)} | {"%", "%%nord_", "_"}
    companies = rows.tables(companies=[dict(id=i, name=name) for i, name in names]).companies
    got = {r["query"]: r["company_id"] for r in accounts.resolve_companies(companies, spark.createDataFrame([(q,) for q in queries], "query string")).collect()}
    for query in queries:
        pattern = re.compile(".*".join(".".join(map(re.escape, x.split("_"))) for x in query.lower().split("%")))
        equal = [i for i, name in names if name.lower() == query.lower()]
        assert got[query] == min(equal or [i for i, name in names if pattern.search(name.lower())], default=None), query


def test_name_pieces_meet_only_texts_they_equal(spark):
    """All names share their ends, but each text is found in one name only."""
    names = spark.range(1000).selectExpr("id", "concat('customer ', lpad(id, 4, '0'), ' systems') as lname")
    texts = spark.range(0, 1000, 2).selectExpr("concat(lpad(id, 4, '0'), ' systems') as text")
    assert accounts.names_containing(names, texts).count() == 500
