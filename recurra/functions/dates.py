"""The ``as_of`` moment, its calendar bounds, and small calendar spines.

Every metric takes one explicit ``as_of`` instant instead of reading a clock. ``D``
is its UTC date, ``M0`` and ``M1`` the first and last day of its month. Bounds are
folded into literals, so Catalyst can push them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2026, 6, 30, 23, 59, 59, tzinfo=UTC)
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_DAY = 86_400_000_000


def add_months(day: dt.date, months: int) -> dt.date:
    """First-of-month arithmetic; ``day`` must be a first of month."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def last_day(day: dt.date) -> dt.date:
    return add_months(day.replace(day=1), 1) - dt.timedelta(days=1)


@dataclass(frozen=True)
class AsOf:
    """An analysis instant in UTC."""

    ts: dt.datetime

    @classmethod
    def of(cls, value: "AsOf | dt.datetime | dt.date | str | None" = None) -> "AsOf":
        if value is None:
            return cls(DEFAULT_AS_OF)
        if isinstance(value, AsOf):
            return value
        if isinstance(value, str):
            text = value.strip().removesuffix(" UTC").removesuffix("Z")
            if len(text) > 10 and text[10] == "T":
                text = text[:10] + " " + text[11:]
            value = dt.datetime.fromisoformat(text) if " " in text or ":" in text else dt.date.fromisoformat(text)
        if isinstance(value, dt.datetime):
            ts = value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
            return cls(ts)
        if isinstance(value, dt.date):
            return cls(dt.datetime(value.year, value.month, value.day, tzinfo=UTC))
        raise TypeError(f"cannot read an as_of from {value!r}")

    @property
    def day(self) -> dt.date:
        """``D``: the UTC date of the instant."""
        return self.ts.date()

    @property
    def month_start(self) -> dt.date:
        """``M0``."""
        return self.day.replace(day=1)

    @property
    def month_end(self) -> dt.date:
        """``M1``."""
        return last_day(self.day)

    @property
    def micros(self) -> int:
        return (self.ts - _EPOCH) // dt.timedelta(microseconds=1)

    def days_before(self, n: int) -> dt.date:
        return self.day - dt.timedelta(days=n)

    def trailing_window_start(self, days: int) -> dt.datetime:
        """Midnight UTC of ``D - (days - 1)``: the start of a ``days``-long trailing window."""
        start = self.days_before(days - 1)
        return dt.datetime(start.year, start.month, start.day, tzinfo=UTC)

    def first_month(self, months: int) -> dt.date:
        """First day of the month ``months - 1`` months before ``M0``."""
        return add_months(self.month_start, -(months - 1))

    def lit(self) -> Column:
        return F.lit(self.ts)


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def month_spine(spark: SparkSession, first: dt.date, count: int) -> DataFrame:
    """``count`` consecutive month starts from ``first``: one column ``month``."""
    return spark.range(count).select(F.add_months(F.lit(first), F.col("id").cast("int")).alias("month"))


def day_spine(spark: SparkSession, first: dt.date, count: int) -> DataFrame:
    """``count`` consecutive days from ``first``: one column ``day``."""
    return spark.range(count).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))


def rounded_days_since(start_micros: Column, as_of: AsOf) -> Column:
    """Elapsed days from an instant (epoch microseconds) to ``as_of``, halves up, at least 0."""
    elapsed = F.lit(as_of.micros) - start_micros
    days = F.floor(elapsed.cast("double") / F.lit(float(MICROS_PER_DAY)) + F.lit(0.5))
    return F.greatest(days, F.lit(0)).cast("int")


def date_micros(day: Column) -> Column:
    """Epoch microseconds of midnight UTC of a date column."""
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)


def month_index(day: Column) -> Column:
    """``12 * year + month``: calendar-month arithmetic without fractions."""
    return F.year(day) * 12 + F.month(day)
