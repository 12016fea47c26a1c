"""Breaks in usage, session lengths, features used together and orders of take-up, against plain computations."""

import collections
import datetime as dt
import itertools
import math
import os
import random

import pytest

from recurra.operators import engagement_sql, feature_use
from recurra.operators.usage_breaks import usage_breaks
from recurra.plans import jobs
from recurra.sources import session_lengths
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import d, ts


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_breaks_equal_reference_sql(spark, folder):
    assert not diff(rows_of_spark(jobs.usage_breaks(spark, folder)), rows_of_duck(duck(folder), engagement_sql.USAGE_BREAKS_SQL))


def test_breaks_of_plain_series(rows):
    """Two events a day until a quiet day, then one every fourth day; a constant, a short and a single-day series."""
    start = d("2026-01-01")
    days = lambda company, offsets, n=1: [
        dict(company_id=company, timestamp=ts(f"{start + dt.timedelta(days=i)} 12:00")) for i in offsets for _ in range(n)
    ]
    events = days(1, range(40), 2) + days(1, range(43, 100, 4)) + days(2, range(100)) + days(3, range(60, 100), 5) + days(4, [0])
    events = [dict(e, event_id=i) for i, e in enumerate(events)]
    later_copy = dict(events[0], timestamp=ts("2026-04-01"), received_at=ts("2026-04-09"))
    got = usage_breaks(rows.frame("product_events", events + [later_copy]), as_of="2026-04-10").collect()
    assert [(r.company_id, r.break_day, r.level_before, r.level_after) for r in got] == [(1, start + dt.timedelta(days=40), 2.0, 0.25)]
    assert got[0].explained == pytest.approx(1 - 11.25 / 84.75)
    assert usage_breaks(rows.frame("product_events", []), as_of="2026-04-10").count() == 0


def near_rank(values, value, share):
    """Whether a value lies within one percent of the ranks around a share, or one position for few values."""
    n = len(values)
    slack = max(0.01 * n, 1)
    low, high = math.floor(share * n - slack) - 1, math.ceil(share * n + slack)
    return values[max(low, 0)] <= value <= values[min(high, n - 1)]


def test_session_lengths_near_exact_ranks(spark, folder):
    exact = """
        SELECT CAST(timestamp AS DATE), session_duration
        FROM (SELECT DISTINCT ON (event_id) * FROM product_events ORDER BY event_id, received_at) WHERE session_duration >= 0
    """
    lengths = collections.defaultdict(list)
    for day, seconds in rows_of_duck(duck(folder), exact):
        for key in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            lengths[key].append(seconds)
    got = {(r.period, r.period_start): r for r in jobs.session_length_quantiles(spark, folder, loads=3).collect()}
    assert got.keys() == lengths.keys()
    for key, values in lengths.items():
        values.sort()
        assert got[key].events == len(values)
        assert near_rank(values, got[key].median_seconds, 0.5) and near_rank(values, got[key].p95_seconds, 0.95)


def test_session_lengths_count_an_event_once(rows, spark, scratch):
    at = lambda i, seconds, received, day="2026-03-01": dict(
        event_id=i, session_duration=seconds, timestamp=ts(day), received_at=ts(received)
    )
    loads = [
        [], [at(1, 10, "2026-03-01"), at(2, -1, "2026-03-01"), at(1, 99, "2026-03-02")],
        [at(1, 50, "2026-03-03"), at(2, 50, "2026-03-03"), at(3, 30, "2026-03-03"), at(4, 20, "2026-03-03", "2026-03-02")],
        [at(4, 20, "2026-03-03", "2026-03-02")],
    ]
    for load in loads:
        session_lengths.add_session_lengths(rows.frame("product_events", load), scratch)
    got = {(r.period, str(r.period_start), r.events, r.p95_seconds) for r in session_lengths.session_length_quantiles(spark, scratch).collect()}
    assert got == {
        ("day", "2026-03-01", 2, 30.0), ("day", "2026-03-02", 1, 20.0),
        ("week", "2026-02-23", 2, 30.0), ("week", "2026-03-02", 1, 20.0), ("month", "2026-03-01", 3, 30.0),
    }


def test_overlap_near_exact_counts(spark, folder):
    users = collections.defaultdict(set)
    for feature, user in rows_of_duck(duck(folder), "SELECT DISTINCT feature_name, user_id FROM product_events WHERE feature_name <> ''"):
        users[feature].add(user)
    got = {(r.feature_a, r.feature_b): r for r in jobs.feature_overlap(spark, folder).collect()}
    assert got.keys() == set(itertools.combinations(sorted(users), 2))
    for (a, b), row in got.items():
        both, either = len(users[a] & users[b]), len(users[a] | users[b])
        assert abs(row.shared_users - both) <= max(0.05 * either, 5) and abs(row.either_users - either) <= max(0.05 * either, 5)


def test_overlap_of_more_users_than_a_sketch_holds(spark):
    users = spark.range(60_000).selectExpr("id as user_id", "explode(array('a', if(id % 3 = 0, 'b', null), if(id < 20000, 'c', ''))) as feature_name")
    got = {r.feature_a + r.feature_b: (r.shared_users, r.either_users) for r in feature_use.feature_overlap(users).collect()}
    exact = {"ab": (20_000, 60_000), "ac": (20_000, 60_000), "bc": (6_667, 33_333)}
    assert got.keys() == exact.keys()
    assert all(abs(x - y) <= 0.05 * exact[k][1] for k in exact for x, y in zip(got[k], exact[k]))


def test_frequent_paths_equal_brute_force(spark):
    """Invented orders of up to six features."""
    rng = random.Random(4)
    orders = [(rng.sample("abcdef", rng.choice([1, 2, 4, 6])), rng.random() < 0.3) for _ in range(200)]
    followers = collections.Counter(
        ("".join(path), churned) for order, churned in orders for n in range(2, 7) for path in itertools.combinations(order, n)
    )
    rows = spark.createDataFrame([(order, churned, 1) for order, churned in orders], "rest array<string>, churned boolean, seats long")
    got = {"".join(r.path): (r.kept_seats, r.churned_seats) for r in feature_use.frequent_paths(rows, 12).collect()}
    paths = {path for path, _ in followers}
    assert got == {p: (followers[p, False], followers[p, True]) for p in paths if followers[p, False] + followers[p, True] >= 12}
    assert max(map(len, got)) > 2


def test_feature_paths_of_new_seats(rows):
    use = lambda user, feature, when, **more: dict(user_id=user, feature_name=feature, timestamp=ts(when), **more)
    t = rows.tables(
        companies=[dict(id=1), dict(id=2)],
        subscriptions=[dict(company_id=1), dict(company_id=2, status="canceled", end_date=d("2026-02-01"))],
        users=[
            dict(id=1, company_id=1), dict(id=2, company_id=2), dict(id=3, company_id=1), dict(id=4, company_id=1, created_at=ts("2024-12-31 23:59")),
            dict(id=5, company_id=9), dict(id=6, company_id=1, created_at=ts("2026-07-01")),
        ],
        product_events=[
            use(1, "charts", "2026-01-03"), use(1, "export", "2026-01-02"), use(1, "charts", "2026-01-01", company_id=7), use(1, "", "2026-01-01"),
            use(2, "export", "2026-01-01"), use(2, "charts", "2026-01-01"), use(2, "api", "2026-07-02"),
            *(use(user, feature, "2026-01-01") for user in (4, 5, 6) for feature in ("a", "b")),
        ],
    )
    got = feature_use.feature_paths(t.companies, t.users, t.subscriptions, t.product_events)
    assert [tuple(r) for r in got.collect()] == [("charts > export", 1, 1, 50.0, 100.0)]
    assert feature_use.feature_paths(t.companies, t.users, t.subscriptions, t.product_events, first_day=d("2026-03-01")).count() == 0
