"""Duplicate accounts, survival and the subscription history: brute force and hand-made cases."""

import datetime as dt
import os
import random

import pytest

from recurra.operators import accounts_sql, survival
from recurra.plans import jobs
from recurra.sources import subscription_history as history
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import d


def near(a, b):
    """Equal once one character is inserted, deleted or replaced."""
    if a == b:
        return True
    if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def groups(names, emails):
    plain = lambda text: " ".join((text or "").split()).lower()
    group = {i: i for i in names}
    links = [(i, j) for i in names for j in names if plain(names[i]) and plain(names[j]) and near(plain(names[i]), plain(names[j]))]
    links += [(i, j) for i, a in emails for j, b in emails if i in names and j in names and plain(a) and plain(a) == plain(b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    size = {g: list(group.values()).count(g) for g in group.values()}
    return {(i, names[i], g, size[g]) for i, g in group.items() if size[g] > 1}


def test_survival_of_running_and_churned_accounts(rows):
    t = rows.tables(
        companies=[dict(id=i, signup_date=d("2026-01-31")) for i in range(1, 5)] + [dict(id=9, signup_date=d("2026-07-01"))],
        subscriptions=[
            dict(company_id=1, status="canceled", end_date=d("2026-03-01")), dict(company_id=2, status="canceled", end_date=d("2025-12-01")),
            dict(company_id=3, status="canceled", end_date=d("2026-08-01")),
        ],
    )
    got = [tuple(r) for r in survival.account_survival(t.companies, t.subscriptions).orderBy("month").collect()]
    assert got == [
        ("starter", 0, 4, 1, 0.75), ("starter", 1, 3, 0, 0.75), ("starter", 2, 3, 1, pytest.approx(0.5)),
        *(("starter", month, 2, 0, pytest.approx(0.5)) for month in (3, 4, 5)),
    ]


def test_survival_equals_reference_sql(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    assert not diff(rows_of_spark(jobs.account_survival(spark, odd)), rows_of_duck(duck(odd), accounts_sql.ACCOUNT_SURVIVAL_SQL))


def test_history_gives_back_every_load(rows, spark, scratch):
    """Invented loads in any order, some of them corrected later."""
    rng = random.Random(9)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=10 * i) for i in range(5)]
    loads = {}
    for day in [days[1], days[3], days[0], days[4], days[2], days[1], days[4], days[4]]:
        load = [dict(id=i, plan_name=rng.choice(["free", "starter"]), end_date=rng.choice([None, d("2026-01-05")])) for i in range(8) if rng.random() < 0.8]
        loads[day] = {(row["id"], row["plan_name"], row["end_date"]) for row in load}
        history.add_subscription_load(rows.frame("subscriptions", load), day, scratch)
        kept = history.read_subscription_history(spark, scratch).collect()
        for known, state in loads.items():
            then = [r for r in kept if r.valid_from <= known and (r.valid_to is None or r.valid_to > known)]
            assert len(then) == len(state) and {(r.id, r.plan_name, r.end_date) for r in then} == state
        # No run could be joined with the next one.
        runs = {(r.id, r.plan_name, r.end_date, r.valid_from) for r in kept}
        assert not any((r.id, r.plan_name, r.end_date, r.valid_to) in runs for r in kept)
