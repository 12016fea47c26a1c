"""Frame-level helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column, scale: float = 1.0, zero: float | None = 0.0) -> Column:
    """``numerator / denominator * scale`` as a double; ``zero`` (or NULL) on a zero denominator."""
    value = F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(scale)
    guarded = F.when(denominator.isNull() | (denominator == 0), F.lit(zero).cast("double")).otherwise(value)
    return guarded


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` is a global aggregate (exactly one row by construction), so it is
    broadcast; this never pairs rows of two data-sized inputs.
    """
    return df.join(F.broadcast(one_row), how="cross")


def top_two(values: Sequence[Column], labels: Sequence[str], descending: bool = True, digits: int = 9) -> Column:
    """Per-row top two labels of ``values``: array of two label strings.

    Values are rounded to ``digits`` places before ranking so that last-bit noise
    of distributed means cannot reorder them; ties follow the given order.
    """
    entries = [
        F.struct(
            (-F.round(v, digits) if descending else F.round(v, digits)).alias("key"),
            F.lit(i).alias("pos"),
            F.lit(label).alias("label"),
        )
        for i, (v, label) in enumerate(zip(values, labels))
    ]
    ordered = F.array_sort(F.array(*entries))
    return F.array(ordered[0]["label"], ordered[1]["label"])


def dedupe_on(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, where rows sharing a key are promised copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def add_positions(df: DataFrame, order_col: str, name: str = "position") -> DataFrame:
    """Append a 1-based dense position in ``order_col`` order (values must be unique).

    The ranges are bounded once, by a few quantiles of the key, and every row finds its range
    with a plain comparison. Each range is numbered on its own and starts after the rows of
    all earlier ranges, so no task holds more than a range and all steps agree on the ranges.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = df.agg(F.percentile_approx(order_col, shares, 100 * parts).alias("b")).first()["b"] or []
    ranges = F.array(*(F.lit(bound) for bound in sorted(set(bounds))))
    keyed = df.withColumn("_range", F.size(F.filter(ranges, lambda bound: bound < F.col(order_col))) if bounds else F.lit(0))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a tiny frame, so one task is enough.
    sizes = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    out = keyed.withColumn("_local", inside).join(F.broadcast(offsets), "_range")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_range", "_local", "_offset")
