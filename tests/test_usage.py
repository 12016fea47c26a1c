"""Usage by plan, active users of any range, and sessions: hand-made cases and repeated loads."""

import datetime as dt
import os
import random

import pytest

from recurra.operators import engagement_sql, plan_usage
from recurra.plans import jobs
from recurra.sources import active_days
from recurra.streaming import sessions, streams_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import d, ts


@pytest.mark.parametrize("job, sql", [
    (jobs.plan_at_event, engagement_sql.PLAN_AT_EVENT_SQL),
    (jobs.active_users_any_range, engagement_sql.ACTIVE_USERS_ANY_RANGE_SQL),
    (jobs.usage_sessions, streams_sql.USAGE_SESSIONS_SQL),
])
def test_equal_reference_sql(spark, data_dir, job, sql):
    odd = os.path.join(data_dir, "odd")
    assert not diff(rows_of_spark(job(spark, odd)), rows_of_duck(duck(odd), sql))


def test_plan_holds_from_the_start_of_its_day(rows):
    use = lambda i, when, **more: {"event_id": i, "timestamp": ts(when), "feature_name": "charts", **more}
    change = lambda i, day, plan: dict(subscription_event_id=i, company_id=1, event_date=d(day), new_plan=plan)
    t = rows.tables(
        product_events=[
            use(1, "2026-01-01 23:59:59"), use(2, "2026-01-02 00:00:00"), use(3, "2026-01-05 12:00:00", user_id=2), use(4, "2026-02-01"),
            use(4, "2026-01-03", received_at=ts("2026-02-02")), use(5, "2026-01-03", company_id=9), use(6, "2026-01-03", feature_name=""),
            use(7, "2026-01-03", feature_name=None),
        ],
        subscription_events=[
            change(1, "2026-01-02", "free"), change(3, "2026-01-02", "starter"), change(2, "2026-01-02", "enterprise"),
            change(3, "2026-01-02", "starter"), change(4, "2026-02-01", None), change(5, "2026-03-01", "professional"),
        ],
    )
    got = {tuple(r) for r in plan_usage.plan_at_event(t.product_events, t.subscription_events).collect()}
    assert got == {("none", "charts", 3, 1, 2), ("starter", "charts", 2, 2, 1)}


def test_active_days_added_in_any_order(spark, scratch):
    """Invented active days; later loads fall between known days, and one load comes twice."""
    rng = random.Random(6)
    first = dt.date(2026, 1, 1)
    active = {(user, first + dt.timedelta(days=rng.randint(0, 40))) for user in range(60) for _ in range(rng.choice([1, 3, 15]))}
    loads = [[], [], [], []]
    for pair in sorted(active):
        rng.choice(loads[:3]).append(pair)
    loads[3] = loads[1] + loads[0][:5]
    for load in loads:
        events = [(user, ts(f"{day} 23:30")) for user, day in load] + [(None, ts("2026-01-05"))]
        active_days.add_active_days(spark.createDataFrame(events * 2, "user_id long, timestamp timestamp"), scratch)
    ranges = [(first + dt.timedelta(days=a), first + dt.timedelta(days=b)) for a in range(0, 60, 7) for b in range(a, 60, 9)]
    got = {(r.first_day, r.last_day): r.active_users for r in active_days.active_users(spark, scratch, ranges * 2).collect()}
    assert got == {(a, b): len({user for user, day in active if a <= day <= b}) for a, b in ranges}
    runs = len(os.listdir(f"{scratch}/pairs"))
    assert runs == 3  # the repeated load added nothing


def test_no_active_days(spark, scratch):
    active_days.add_active_days(spark.createDataFrame([], "user_id long, timestamp timestamp"), scratch)
    day = dt.date(2026, 1, 1)
    assert [tuple(r) for r in active_days.active_users(spark, scratch, [(day, day)]).collect()] == [(day, day, 0)]


def test_month_ranges():
    ranges = active_days.month_ranges("2026-03-15", months=3)
    assert len(ranges) == 6 and (dt.date(2026, 1, 1), dt.date(2026, 3, 31)) in ranges


def test_late_event_joins_two_sessions(rows, spark, scratch):
    at = lambda i, when, **more: dict(event_id=i, timestamp=ts(f"2026-01-01 {when}"), **more)
    batches = [
        # Received over three days late: known from now on, but in no session.
        [at(9, "10:20:00", received_at=ts("2026-01-05"))],
        [at(1, "10:00:00", feature_name="charts"), at(2, "10:40:00", feature_name="export"), at(3, "11:10:00"), at(4, "10:00:00", user_id=2)],
        [at(9, "10:20:00", received_at=ts("2026-01-06")), at(5, "10:15:00", feature_name="charts", received_at=ts("2026-01-03"))],
    ]
    seen = []
    for events in [*batches, batches[1], batches[2]]:
        sessions.sessions_batch(rows.frame("product_events", events), scratch)
        seen.append(sorted((r.user_id, f"{r.session_start:%H:%M}", f"{r.session_end:%H:%M}", r.events, r.features_used)
                           for r in sessions.read_sessions(spark, scratch).collect()))
    other, alone = (2, "10:00", "10:00", 1, 0), (1, "11:10", "11:10", 1, 0)
    apart = [(1, "10:00", "10:00", 1, 1), (1, "10:40", "10:40", 1, 1), alone, other]
    whole = [(1, "10:00", "10:40", 3, 2), alone, other]
    assert seen == [[], apart, whole, whole, whole]


def test_sessions_of_odd_events(rows, spark, scratch):
    """Without an id or a seat, or with times missing; such rows are made up."""
    at = lambda i, when, **more: dict(event_id=i, timestamp=when and ts(f"2026-01-01 {when}"), **more)
    batches = [
        [],
        [at(None, "09:00:00")],
        [at(None, "09:00:00"), at(1, "10:00:00", user_id=None), at(2, "10:10:00", user_id=None, feature_name=""), at(3, "10:00:00")],
        [],
        [at(None, "12:00:00")],
        [at(4, "10:10:00"), at(4, "10:10:00"), at(5, "10:20:00", user_id=None), at(6, None, received_at=ts("2026-01-01"))],
        [at(7, "10:05:00", received_at=None), at(8, "09:50:00", feature_name="charts")],
    ]
    for events in batches:
        sessions.sessions_batch(rows.frame("product_events", events), scratch)
    got = sorted((r.user_id or 0, f"{r.session_start:%H:%M}", f"{r.session_end:%H:%M}", r.events, r.features_used)
                 for r in sessions.read_sessions(spark, scratch).collect())
    nobody = [(0, "10:00", "10:10", 2, 0), (0, "10:20", "10:20", 1, 0)]
    assert got == [*nobody, (1, "09:00", "09:00", 1, 0), (1, "09:50", "10:10", 3, 1)]


def test_first_batch_of_sessions_is_read_once(rows, spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    events = rows.frame("product_events", [dict(timestamp=ts(f"2026-01-01 1{i}:00:00")) for i in range(5)])
    sessions.sessions_batch(events.mapInArrow(counted, events.schema), scratch)
    assert read.value == 5 and sessions.read_sessions(spark, scratch).count() == 5


def test_sessions_resume_from_the_checkpoint(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    log = spark.read.parquet(f"{odd}/product_events.parquet")
    cuts = ["2025-01-01", "2025-09-01", "2026-02-10", "2027-01-01"]
    for i, (low, high) in enumerate(zip([None, *cuts[1:]], cuts[1:])):
        part = log.where(f"received_at < '{high}'" + (f" and received_at >= '{low}'" if low else ""))
        part.coalesce(1).write.parquet(f"{scratch}/log/part-{i}")
        got = sessions.usage_sessions(spark, f"{scratch}/log", f"{scratch}/store", f"{scratch}/checkpoint", max_files=1)
    assert not diff(rows_of_spark(got), rows_of_duck(duck(odd), streams_sql.USAGE_SESSIONS_SQL))
