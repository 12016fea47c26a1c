"""Product engagement: active users over rolling windows, adoption, funnel, ranking, cohorts.

A user is active in a period when they have any product event in it. Exact rolling
distinct counts are computed without a per-day rescan: events are reduced to
distinct (user, day); each such day covers the window days until the user's next
active day (or the window width), so every user contributes non-overlapping
intervals whose +1/-1 edges are summed per day and folded into a running sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf, add_months, day_spine, midnight, month_index
from recurra.functions.frames import ratio, with_one_row
from recurra.functions.rules import DEVICE_TYPES, FUNNEL_STAGES

WIDTHS = {"dau": 1, "wau": 7, "mau": 30}


def feature_of(col: str = "feature_name"):
    """A feature is a non-NULL, non-empty name, compared exactly as stored."""
    return F.nullif(F.col(col), F.lit(""))


def _day_range(product_events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Events with a timestamp in whole UTC days ``first .. last``."""
    ts = F.col("timestamp")
    return product_events.where((ts >= F.lit(midnight(first))) & (ts < F.lit(midnight(last + dt.timedelta(days=1)))))


def engagement_trend(product_events: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Exact dau, wau and mau for each of the last ``days`` UTC days."""
    as_of = AsOf.of(as_of)
    last = as_of.day
    first_report = last - dt.timedelta(days=days - 1)
    widest = max(WIDTHS.values())
    first_needed = first_report - dt.timedelta(days=widest - 1)
    # One shuffle: each user's distinct active days (at most days + 29 of them),
    # collected with a map-side partial set, then paired with the next active day.
    per_user = _day_range(product_events, first_needed, last).groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.to_date("timestamp"))).alias("days")
    )
    covered = per_user.select(
        F.explode(
            F.transform("days", lambda d, i: F.struct(d.alias("day"), F.try_element_at("days", i + 2).alias("next_day")))
        ).alias("c")
    ).select("c.day", "c.next_day")

    def end(width: int):
        reach = F.date_add("day", width)
        return F.when(F.col("next_day").isNull(), reach).otherwise(F.least(reach, F.col("next_day")))

    edges = [F.struct(F.col("day").alias("day"), *[F.lit(1).alias(k) for k in WIDTHS])]
    for key, width in WIDTHS.items():
        edges.append(
            F.struct(end(width).alias("day"), *[F.lit(-1 if k == key else 0).alias(k) for k in WIDTHS])
        )
    deltas = (
        covered.select(F.explode(F.array(*edges)).alias("e"))
        .select("e.*")
        .groupBy("day")
        .agg(*[F.sum(k).alias(k) for k in WIDTHS])
    )
    count = (last - first_needed).days + 1
    spine = day_spine(product_events.sparkSession, first_needed, count)
    # The spine has days + 29 rows: a single small task.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = spine.join(F.broadcast(deltas), "day", "left").select(
        "day", *[F.coalesce(F.sum(k).over(w), F.lit(0)).cast("bigint").alias(k) for k in WIDTHS]
    )
    return running.where(F.col("day") >= F.lit(first_report)).orderBy("day")


def stickiness(product_events: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Daily over monthly active users, in percent, per day."""
    trend = engagement_trend(product_events, as_of, days)
    return trend.select("day", "dau", "mau", ratio(F.col("dau"), F.col("mau"), 100.0).alias("stickiness_pct"))


def _recent(product_events: DataFrame, as_of: AsOf, days: int = 30) -> DataFrame:
    """Events at or after midnight of ``D - (days - 1)``; no upper bound."""
    return product_events.where(F.col("timestamp") >= F.lit(as_of.trailing_window_start(days)))


def user_feature_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct features per ``keys`` group (users with featureless events get 0).

    Two partial aggregations: first to distinct (keys, feature), then a count.
    """
    pairs = events.select(*keys, feature_of().alias("f")).distinct()
    return pairs.groupBy(*keys).agg(F.count("f").alias("features"))


def feature_adoption_rate(product_events: DataFrame, as_of=None, min_features: int = 3, days: int = 30) -> DataFrame:
    """Percent of users active in the last 30 days with 3+ distinct features there."""
    as_of = AsOf.of(as_of)
    per_user = user_feature_counts(_recent(product_events, as_of, days), ["user_id"])
    counts = per_user.agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("features") >= min_features).alias("adopting_users"),
    )
    return counts.withColumn("adoption_pct", ratio(F.col("adopting_users"), F.col("active_users"), 100.0))


def activation_funnel(users: DataFrame, subscriptions: DataFrame, product_events: DataFrame, min_features: int = 3) -> DataFrame:
    """Five cascading all-time stages over every seat."""
    per_user = user_feature_counts(product_events, ["user_id"]).withColumnRenamed("user_id", "id")
    paid = subscriptions.where(F.col("plan_name") != "free").select("company_id").distinct()
    paid = paid.withColumn("paid", F.lit(True))
    seats = users.select("id", "company_id", "first_login_at").join(per_user, "id", "left").join(
        paid, "company_id", "left"
    )
    features = F.coalesce(F.col("features"), F.lit(0))
    s2 = F.col("first_login_at").isNotNull()
    s3 = s2 & (features >= 1)
    s4 = s3 & (features >= min_features)
    s5 = s4 & F.coalesce(F.col("paid"), F.lit(False))
    counts = seats.agg(
        F.count(F.lit(1)).alias(FUNNEL_STAGES[0]),
        F.count_if(s2).alias(FUNNEL_STAGES[1]),
        F.count_if(s3).alias(FUNNEL_STAGES[2]),
        F.count_if(s4).alias(FUNNEL_STAGES[3]),
        F.count_if(s5).alias(FUNNEL_STAGES[4]),
    )
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("users"))
            for i, s in enumerate(FUNNEL_STAGES)
        ]
    )
    return counts.select(F.inline(rows))


def feature_usage_ranking(product_events: DataFrame) -> DataFrame:
    """All-time event count per feature (distinct event ids), most used first."""
    rows = product_events.select("event_id", feature_of().alias("feature_name")).where(
        F.col("feature_name").isNotNull()
    )
    counts = rows.groupBy("feature_name").agg(F.count_distinct("event_id").alias("events"))
    # One row per distinct feature name: a small frame.
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("feature_name")))
    return counts.select("feature_name", "events", rank.cast("int").alias("rank")).orderBy("rank")


def cohort_retention(users: DataFrame, product_events: DataFrame, as_of=None, cohorts: int = 12) -> DataFrame:
    """Monthly seat cohorts and the percent active in each later month."""
    as_of = AsOf.of(as_of)
    first = as_of.first_month(cohorts)
    last = as_of.month_start
    members = users.select(
        F.col("id").alias("user_id"), F.trunc(F.to_date("created_at"), "month").alias("cohort_month")
    ).where((F.col("cohort_month") >= F.lit(first)) & (F.col("cohort_month") <= F.lit(last)))
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    ts = F.col("timestamp")
    months = (
        product_events.where((ts >= F.lit(midnight(first))) & (ts < F.lit(midnight(add_months(last, 1)))))
        .select("user_id", F.trunc(F.to_date("timestamp"), "month").alias("month"))
        .distinct()
    )
    active = (
        months.join(members, "user_id")
        .where(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", (month_index(F.col("month")) - month_index(F.col("cohort_month"))).alias("offset"))
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    age = month_index(F.lit(last)) - month_index(F.col("cohort_month"))
    cells = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), age)).alias("offset"))
    out = cells.join(active, ["cohort_month", "offset"], "left").select(
        "cohort_month",
        F.col("offset").cast("int").alias("offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
    )
    return out.withColumn("retention_pct", ratio(F.col("retained"), F.col("cohort_size"), 100.0)).orderBy(
        "cohort_month", "offset"
    )


def cohort_matrix(users: DataFrame, product_events: DataFrame, as_of=None, cohorts: int = 12) -> DataFrame:
    """Cohort retention as a grid: one row per cohort, columns ``m0`` .. ``m{cohorts-1}``."""
    cells = cohort_retention(users, product_events, as_of, cohorts)
    offsets = list(range(cohorts))
    grid = cells.groupBy("cohort_month", "cohort_size").pivot("offset", offsets).agg(F.first("retention_pct"))
    return grid.select(
        "cohort_month", "cohort_size", *[F.col(str(i)).cast("double").alias(f"m{i}") for i in offsets]
    ).orderBy("cohort_month")


def product_overview(product_events: DataFrame, as_of=None) -> DataFrame:
    """One row: dau, wau, mau of the last day, stickiness and feature adoption."""
    as_of = AsOf.of(as_of)
    # The last point only needs the trailing 30 days, not the whole 30-day report.
    last = engagement_trend(product_events, as_of, days=1)
    adoption = feature_adoption_rate(product_events, as_of).select(F.col("adoption_pct").alias("feature_adoption_pct"))
    row = with_one_row(last, adoption)
    return row.select(
        "dau", "wau", "mau", ratio(F.col("dau"), F.col("mau"), 100.0).alias("stickiness_pct"), "feature_adoption_pct"
    )


# Sketch precision: log2 of the HLL register count (2^14 registers, about 0.8% error).
HLL_LG_K = 14


def approx_engagement_trend(product_events: DataFrame, as_of=None, days: int = 30, lg_k: int = HLL_LG_K) -> DataFrame:
    """dau, wau and mau with bounded error from mergeable per-day HLL sketches.

    One sketch per UTC day (a partial aggregate, so hot users cost nothing extra);
    each report day unions the sketches of its trailing 1, 7 and 30 days. Only
    ``days + 29`` sketches ever leave the aggregation.
    """
    as_of = AsOf.of(as_of)
    last = as_of.day
    first_report = last - dt.timedelta(days=days - 1)
    first_needed = first_report - dt.timedelta(days=max(WIDTHS.values()) - 1)
    sketches = (
        _day_range(product_events, first_needed, last)
        .groupBy(F.to_date("timestamp").alias("sketch_day"))
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    )
    spine = day_spine(product_events.sparkSession, first_report, days)
    lag = F.datediff(F.col("day"), F.col("sketch_day"))
    pairs = spine.join(F.broadcast(sketches), (lag >= 0) & (lag < max(WIDTHS.values())))
    merged = pairs.groupBy("day").agg(
        *[
            F.hll_union_agg(F.when(lag < width, F.col("sketch")), True).alias(key)
            for key, width in WIDTHS.items()
        ]
    )
    estimates = merged.select(
        "day",
        *[F.coalesce(F.hll_sketch_estimate(F.col(k)), F.lit(0)).cast("bigint").alias(k) for k in WIDTHS],
    )
    return spine.join(estimates, "day", "left").select(
        "day", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in WIDTHS]
    ).orderBy("day")


def approx_feature_reach(product_events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct users per feature with bounded error; the feature set itself is exact."""
    rows = product_events.select("user_id", feature_of().alias("feature_name")).where(
        F.col("feature_name").isNotNull()
    )
    return rows.groupBy("feature_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("users")
    ).orderBy("feature_name")


def engagement_by_device(product_events: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Distinct active users per UTC day and device type: (day, device_type, active_users), zeros included.

    Device types outside the value list count as 'unknown'.
    """
    as_of = AsOf.of(as_of)
    first = as_of.days_before(days - 1)
    device = F.when(F.col("device_type").isin(DEVICE_TYPES), F.col("device_type")).otherwise("unknown")
    counts = (
        _day_range(product_events, first, as_of.day)
        .groupBy(F.to_date("timestamp").alias("day"), device.alias("device_type"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    spine = day_spine(product_events.sparkSession, first, days).select(
        "day", F.explode(F.array(*(F.lit(d) for d in [*DEVICE_TYPES, "unknown"]))).alias("device_type")
    )
    return spine.join(F.broadcast(counts), ["day", "device_type"], "left").fillna(0, ["active_users"])
