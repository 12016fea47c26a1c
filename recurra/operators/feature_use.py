"""How features are used together and in which order new seats take them up."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf, midnight
from recurra.functions.frames import ratio
from recurra.operators.accounts import account_status
from recurra.operators.engagement import feature_of
from recurra.sources.staging import stored

#: Sketches keep up to 2**14 hashed users per feature, for a standard error below 1% of a pair's users.
THETA_LG_K = 14
LOG_START = dt.date(2025, 1, 1)


def feature_overlap(product_events: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """Approximate users per pair of features: feature_a, feature_b, shared_users (both), either_users (at least one).

    Every two different features have one row, feature_a first in code-point order. The log is
    reduced to one sketch per feature; pairs are made of sketches, never of users. Up to
    2**``lg_k`` users of either feature are counted exactly.
    """
    sketches = stored(
        product_events.select("user_id", feature_of().alias("feature")).where("feature is not null")
        .groupBy("feature").agg(F.theta_sketch_agg("user_id", lg_k).alias("users")),
        "feature-sketches",
    )
    a, b = (sketches.select(F.col("feature").alias(f"feature_{x}"), F.col("users").alias(x)) for x in "ab")
    either = F.theta_sketch_estimate(F.theta_union("a", "b", lg_k))
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return a.join(b, F.col("feature_a") < F.col("feature_b")).select(
        "feature_a", "feature_b", F.least(shared, either).alias("shared_users"), either.alias("either_users")
    )


def frequent_paths(orders: DataFrame, least_seats: float) -> DataFrame:
    """Paths that enough seats follow, from rows (rest, churned, seats): seats with one order of features.

    Returns path (an array of two or more features), kept_seats and churned_seats. A seat follows
    a path if its order has the path's features in that sequence, gaps allowed. Paths grow by one
    feature a round. Seats that have the same features left after a path go on as one row, and
    only frequent paths grow, since a longer path never has more followers.
    """
    rows = orders.select(F.array().cast("array<string>").alias("path"), "rest", "churned", "seats")
    found = []
    while True:
        grown = rows.select("path", "rest", "churned", "seats", F.posexplode("rest").alias("at", "feature")).select(
            F.concat("path", F.array("feature")).alias("path"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "churned", "seats",
        )
        grown = stored(grown.groupBy("path", "rest", "churned").agg(F.sum("seats").alias("seats")), "feature-paths")
        followers = lambda churned: F.coalesce(F.sum(F.when(F.col("churned") == churned, F.col("seats"))), F.lit(0))
        counts = grown.groupBy("path").agg(followers(False).alias("kept_seats"), followers(True).alias("churned_seats"))
        frequent = stored(counts.where(F.col("kept_seats") + F.col("churned_seats") >= least_seats), "frequent-paths")
        found.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.union, found).where(F.size("path") > 1)
        rows = grown.where(F.size("rest") > 0).join(frequent.select("path"), "path", "left_semi")


def feature_paths(
    companies: DataFrame, users: DataFrame, subscriptions: DataFrame, product_events: DataFrame,
    as_of=None, first_day: dt.date = LOG_START, min_pct: float = 2,
) -> DataFrame:
    """Frequent orders in which new seats take up features, for accounts that stayed and that churned.

    New seats were created from ``first_day`` to ``as_of`` in an existing account. A seat's order
    lists its features by first use, ties by name. Returns every path of two or more features
    that at least ``min_pct`` percent of all new seats follow: path, kept_seats, churned_seats,
    kept_pct and churned_pct, the shares of new seats of such accounts. Without new seats there are no rows.
    """
    as_of = AsOf.of(as_of)
    new = F.col("created_at").between(F.lit(midnight(first_day)), as_of.lit())
    seats = users.where(new).select(F.col("id").alias("user_id"), "company_id").join(
        account_status(companies, subscriptions, as_of).select("company_id", F.col("is_churned").alias("churned")), "company_id"
    )
    totals = seats.agg(F.count_if(~F.col("churned")).alias("kept"), F.count_if("churned").alias("churned")).first()
    first_uses = (
        product_events.where(F.col("timestamp") <= as_of.lit())
        .select("user_id", feature_of().alias("feature"), "timestamp").where("feature is not null")
        .groupBy("user_id", "feature").agg(F.min("timestamp").alias("at"))
    )
    # A seat has one entry per feature, however many events.
    order = F.transform(F.array_sort(F.collect_list(F.struct("at", "feature"))), lambda use: use["feature"])
    orders = seats.join(first_uses, "user_id").groupBy("user_id", "churned").agg(order.alias("rest"))
    orders = orders.groupBy("rest", "churned").agg(F.count(F.lit(1)).alias("seats"))
    paths = frequent_paths(orders, max(min_pct / 100 * (totals.kept + totals.churned) - 1e-9, 1))
    return paths.select(
        F.array_join("path", " > ").alias("path"), "kept_seats", "churned_seats",
        ratio(F.col("kept_seats"), F.lit(totals.kept), 100).alias("kept_pct"),
        ratio(F.col("churned_seats"), F.lit(totals.churned), 100).alias("churned_pct"),
    )
