"""Billing reports that compare accounts with their revenue ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf, month_index
from recurra.functions.frames import ratio
from recurra.operators.accounts import current_subscriptions
from recurra.operators.revenue import MONEY_SUM, ledger


def ledger_plans(subscription_events: DataFrame, as_of=None) -> DataFrame:
    """Per account in the ledger: its revenue and plan by ``as_of``'s day, as ledger_mrr and ledger_plan.

    The plan is what the latest row names as new, so it is NULL after a cancellation.
    """
    past = F.col("event_date") <= F.lit(AsOf.of(as_of).day)
    latest = F.max(F.when(past, F.struct("event_date", "subscription_event_id", "new_plan")))
    return ledger(subscription_events).groupBy("company_id").agg(
        F.coalesce(F.sum(F.when(past, F.col("mrr_change"))), F.lit(0)).cast(MONEY_SUM).alias("ledger_mrr"),
        latest["new_plan"].alias("ledger_plan"),
    )


def billing_reconciliation(
    companies: DataFrame, subscriptions: DataFrame, subscription_events: DataFrame, as_of=None
) -> DataFrame:
    """Current subscription against ledger for every account that any of the three tables names.

    An ended subscription bills nothing and has no plan. ``finding`` is the first that
    applies: unknown_company, mrr_differs, plan_differs, match.
    """
    ended = F.coalesce((F.col("status") == "canceled") & (F.col("end_date") <= F.lit(AsOf.of(as_of).day)), F.lit(False))
    billed = current_subscriptions(subscriptions).select(
        "company_id", F.when(~ended, F.col("plan_name")).alias("billed_plan"), F.when(~ended, F.col("mrr_amount")).alias("billed")
    )
    known = companies.select(F.col("id").alias("company_id"), F.lit(True).alias("known"))
    rows = (
        known.join(billed, "company_id", "full")
        .join(ledger_plans(subscription_events, as_of), "company_id", "full")
        .withColumn("billed_mrr", F.coalesce("billed", F.lit(0)).cast(MONEY_SUM))
        .withColumn("ledger_mrr", F.coalesce("ledger_mrr", F.lit(0)).cast(MONEY_SUM))
        .withColumn("mrr_gap", (F.col("billed_mrr") - F.col("ledger_mrr")).cast(MONEY_SUM))
    )
    finding = (
        F.when(F.col("known").isNull(), "unknown_company")
        .when(F.col("mrr_gap") != 0, "mrr_differs")
        .when(~F.col("billed_plan").eqNullSafe(F.col("ledger_plan")), "plan_differs")
        .otherwise("match")
    )
    return rows.select(
        "company_id", "billed_plan", "ledger_plan", "billed_mrr", "ledger_mrr", "mrr_gap", finding.alias("finding")
    )


def revenue_cohort_retention(companies: DataFrame, subscription_events: DataFrame, as_of=None) -> DataFrame:
    """MRR of each signup month's accounts at every later month end, and its share of the first month's.

    The ledger is summed up per cohort and month, and a running sum carries revenue forward.
    Rows dated before the cohort's month count from its first month on.
    """
    as_of = AsOf.of(as_of)
    signups = companies.where(F.col("signup_date") <= F.lit(as_of.month_end)).select(
        F.col("id").alias("company_id"), F.trunc("signup_date", "month").alias("cohort_month")
    )
    offset = F.greatest(month_index(F.col("event_date")) - month_index(F.col("cohort_month")), F.lit(0)).cast("int")
    changes = (
        ledger(subscription_events.where(F.col("event_date") <= F.lit(as_of.month_end)))
        .join(signups, "company_id")
        .groupBy("cohort_month", offset.alias("offset"))
        .agg(F.sum("mrr_change").alias("change"))
    )
    last = month_index(F.lit(as_of.month_start)) - month_index(F.col("cohort_month"))
    months = signups.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("accounts")).select(
        "cohort_month", F.explode(F.sequence(F.lit(0), last)).alias("offset"), "accounts"
    )
    so_far = Window.partitionBy("cohort_month").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    summed = months.join(changes, ["cohort_month", "offset"], "left").withColumn(
        "mrr", F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast(MONEY_SUM)
    )
    share = ratio(F.col("mrr"), F.first("mrr").over(so_far)) * 100.0
    return summed.select("cohort_month", "offset", "accounts", "mrr", share.alias("retention_pct"))
