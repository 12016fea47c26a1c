"""How long accounts stay, with running accounts counted only as long as they were observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf, month_index
from recurra.operators.accounts import account_state


def account_survival(companies: DataFrame, subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Share of accounts still alive after each month since signup, per signup plan (the Kaplan-Meier estimate).

    Returns plan_tier, month, at_risk (accounts that lived to this month), churned (those that
    left in it) and survival. An account that still runs leaves the accounts at risk after its
    last month without counting as churned. Every month up to a plan's longest life has a row.
    """
    as_of = AsOf.of(as_of)
    today = F.lit(as_of.day)
    left = account_state(companies, subscriptions, as_of).where("is_churned").select(
        F.col("company_id").alias("id"), "end_date", F.lit(True).alias("churned")
    )
    last = F.when(F.col("churned"), F.col("end_date")).otherwise(today)
    months = F.greatest(month_index(last) - month_index(F.col("signup_date")), F.lit(0)).cast("int")
    lives = companies.where(F.col("signup_date") <= today).join(left, "id", "left").groupBy("plan_tier", months.alias("month")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("churned").alias("churned")
    )
    # From here on one row per plan and month.
    spine = lives.groupBy("plan_tier").agg(F.max("month").alias("longest")).select(
        "plan_tier", F.explode(F.sequence(F.lit(0), "longest")).alias("month")
    )
    plan = Window.partitionBy("plan_tier").orderBy("month")
    later = plan.rowsBetween(0, Window.unboundedFollowing)
    so_far = plan.rowsBetween(Window.unboundedPreceding, 0)
    counted = spine.join(lives, ["plan_tier", "month"], "left").select(
        "plan_tier", "month", F.sum("ended").over(later).alias("at_risk"), F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned")
    )
    return counted.withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far))
