"""The as_of instant and its calendar bounds."""

import datetime as dt

import pytest

from recurra.functions.dates import AsOf, add_months, last_day

UTC = dt.timezone.utc


@pytest.mark.parametrize("text", ["2026-06-30 23:59:59", "2026-06-30T23:59:59Z", "2026-06-30 23:59:59 UTC"])
def test_text_forms_read_as_utc(text):
    assert AsOf.of(text).ts == dt.datetime(2026, 6, 30, 23, 59, 59, tzinfo=UTC)


def test_default_and_other_zones():
    assert AsOf.of(None).day == dt.date(2026, 6, 30)
    east = dt.datetime(2026, 7, 1, 1, 0, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert AsOf.of(east).day == dt.date(2026, 6, 30)
    assert AsOf.of(dt.date(2026, 2, 14)).ts == dt.datetime(2026, 2, 14, tzinfo=UTC)


def test_calendar_bounds():
    a = AsOf.of("2024-02-29 12:00:00")
    assert (a.month_start, a.month_end) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert a.first_month(12) == dt.date(2023, 3, 1)
    assert a.trailing_window_start(30) == dt.datetime(2024, 1, 31, tzinfo=UTC)
    assert add_months(dt.date(2025, 12, 1), 1) == dt.date(2026, 1, 1) and last_day(dt.date(2025, 2, 10)) == dt.date(2025, 2, 28)


def test_page_bounds_clamp():
    from recurra.operators.accounts import page_bounds

    assert page_bounds(None, None) == (1, 25)
    assert page_bounds(0, 0) == (1, 1)
    assert page_bounds(-3, 500) == (1, 100)
    assert page_bounds(4, 10) == (4, 10)
