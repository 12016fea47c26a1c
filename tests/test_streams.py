"""The usage-log streams: final tables equal a batch computation, across restarts and replays."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from recurra.sources.tables import load_tables
from recurra.streaming import daily_actives, ingest
from recurra.streaming.streams_sql import CLEAN_EVENTS_SQL, DAILY_ACTIVES_SQL
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import d, ts


def _split_source(spark, scratch, parts=3):
    """The odd usage log cut into files by receipt order, so the stream sees several batches."""
    events = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).product_events
    ordered = events.withColumn("part", F.ntile(parts).over(Window.orderBy("received_at", "event_id")))
    dirs = []
    for i in range(1, parts + 1):
        path = os.path.join(scratch, f"part-{i}")
        ordered.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        dirs.append(path)
    return events, dirs


def _feed(dirs, source, upto):
    os.makedirs(source, exist_ok=True)
    for i, path in enumerate(dirs[:upto]):
        for f in os.listdir(path):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(source, f"{i}-{f}")):
                os.link(os.path.join(path, f), os.path.join(source, f"{i}-{f}"))


def test_stream_ingest_resumes_without_loss_or_repeats(spark, scratch):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables = load_tables(spark, odd)
    _, dirs = _split_source(spark, scratch)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    args = (tables.users, tables.companies, f"{out}/clean", f"{out}/quarantine", f"{out}/checkpoint")
    _feed(dirs, source, 1)
    ingest.product_events_stream_ingest(spark, source, *args, max_files=1)
    _feed(dirs, source, 3)
    got = ingest.product_events_stream_ingest(spark, source, *args, max_files=1)
    assert not diff(rows_of_spark(got), rows_of_duck(duck(odd), CLEAN_EVENTS_SQL))
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.where("reason IS NULL").count() == 0 and quarantined.count() > 0


def test_replayed_batch_adds_nothing(spark, scratch):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables = load_tables(spark, odd)
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "q")
    batch = tables.product_events
    ingest.ingest_batch(batch, 0, tables.users, tables.companies, clean, quarantine)
    ingest.ingest_batch(batch, 0, tables.users, tables.companies, clean, quarantine)
    got = ingest.read_clean_events(spark, clean)
    assert got.count() == got.select("event_id").distinct().count()
    assert not diff(rows_of_spark(got), rows_of_duck(duck(odd), CLEAN_EVENTS_SQL))


def test_daily_actives_resume_and_match_batch(spark, scratch):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    _, dirs = _split_source(spark, scratch)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    args = (f"{out}/state", f"{out}/daily", f"{out}/checkpoint")
    _feed(dirs, source, 2)
    daily_actives.daily_actives_stream(spark, source, *args, max_files=1)
    _feed(dirs, source, 3)
    got = daily_actives.daily_actives_stream(spark, source, *args, max_files=1)
    assert not diff(rows_of_spark(got), rows_of_duck(duck(odd), DAILY_ACTIVES_SQL))


def test_repeat_dated_to_another_day_is_dropped(rows, scratch):
    t = rows.tables(companies=[dict(id=1)], users=[dict(id=1, company_id=1)])
    event = lambda i, day, **more: dict(event_id=i, timestamp=ts(day), **more)
    for batch_id, events in enumerate([
        [event(1, "2026-01-01"), event(5, "2026-01-01")],
        [event(1, "2026-01-04"), event(3, "2026-01-04")],
    ]):
        batch = rows.frame("product_events", events)
        ingest.ingest_batch(batch, batch_id, t.users, t.companies, f"{scratch}/clean", f"{scratch}/quarantine")
    got = ingest.read_clean_events(rows.spark, f"{scratch}/clean")
    assert sorted((r.event_id, r.timestamp.day) for r in got.collect()) == [(1, 1), (3, 4), (5, 1)]


def test_first_failing_rule_is_the_reason(rows):
    t = rows.tables(companies=[dict(id=1)], users=[dict(id=1, company_id=1)])
    cases = [
        (dict(), None), (dict(device_type="fridge", user_id=9), "device_type"), (dict(device_type=None), "device_type"),
        (dict(user_id=9, company_id=9), "unknown_user"), (dict(user_id=None), "unknown_user"),
        (dict(company_id=9), "unknown_company"), (dict(company_id=None), "unknown_company"),
    ]
    events = rows.frame("product_events", [dict(timestamp=ts("2026-01-01"), **case) for case, _ in cases])
    got = ingest.classify(events, t.users, t.companies).orderBy("event_id").collect()
    assert [r.reason for r in got] == [reason for _, reason in cases]


def test_days_with_only_late_events_have_no_row(rows, spark, scratch):
    late = dict(event_id=1, timestamp=ts("2026-01-01"), received_at=ts("2026-01-09"))
    fresh = dict(event_id=2, timestamp=ts("2026-01-01"))
    seen = []
    for event in (late, fresh):
        daily_actives.daily_batch(rows.frame("product_events", [event]), f"{scratch}/state", f"{scratch}/daily")
        seen.append([tuple(r) for r in daily_actives.read_daily(spark, f"{scratch}/daily").collect()])
    assert seen == [[], [(d("2026-01-01"), 1, 1)]]
