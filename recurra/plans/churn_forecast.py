"""Forecast churn from past account states, and turn stored risk into a worklist."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf
from recurra.functions.frames import add_positions
from recurra.functions.rules import MODEL_FEATURES, PLAN_SCORES, lookup, next_step
from recurra.operators.accounts import account_state
from recurra.operators.billing import ledger_plans
from recurra.operators.churn import churn_risk_level_of, fit_churn_model, holdout_metrics, score_churn
from recurra.operators.health import account_features
from recurra.sources.commits import new_run_id
from recurra.sources.staging import stored
from recurra.sources.tables import Tables

HORIZON_DAYS = 180


def _day_end(day: dt.date | str) -> AsOf:
    return AsOf.of(f"{day} 23:59:59")


def dated_churn_training_set(
    tables: Tables, feature_date: dt.date | str = "2026-01-01", label_date: dt.date | str = "2026-06-30"
) -> DataFrame:
    """Accounts alive on ``feature_date`` with their features on that day and whether they churned by ``label_date``.

    Only what had happened by the feature date enters a feature. Subscriptions keep just
    their present state, so the plan on that day comes from the ledger, and a past due payment
    can't be seen.
    """
    seen, labelled = _day_end(feature_date), _day_end(label_date)
    companies = tables.companies.where(F.col("signup_date") <= F.lit(seen.day))
    started = lambda at: tables.subscriptions.where(F.col("start_date") <= F.lit(at.day))
    then = Tables.from_frames(
        tables.spark,
        companies=companies,
        subscriptions=started(seen),
        users=tables.users.where(F.col("created_at") <= seen.lit()),
        product_events=tables.product_events.where(F.col("timestamp") <= seen.lit()),
        support_tickets=tables.support_tickets.where(F.col("created_at") <= seen.lit()),
    )
    plans = ledger_plans(tables.subscription_events, seen).select(
        "company_id", lookup(PLAN_SCORES, F.col("ledger_plan"), 0.0).alias("revenue_score")
    )
    outcome = account_state(companies, started(labelled), labelled).select("company_id", F.col("is_churned").alias("churned"))
    return (
        account_features(then, seen).where("is_active").drop("revenue_score")
        .join(plans, "company_id", "left")
        .join(outcome, "company_id")
        .select("company_id", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in MODEL_FEATURES), "churned")
    )


def churn_forecast(tables: Tables, work_dir: str, as_of=None, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Probability that each present account churns within ``horizon_days``, with the AUC of a later-period test.

    One model learns from the older period and is tested on the newer one; a second learns from
    both and scores the accounts as they are now. ``auc`` is NULL where a period has only one
    class; without both classes in the two periods together the fit fails.
    """
    as_of = AsOf.of(as_of)

    def examples(feature_days_back: int, label_days_back: int) -> DataFrame:
        path = f"{work_dir}/dated-features-{feature_days_back}-{new_run_id()}"
        rows = dated_churn_training_set(tables, as_of.days_before(feature_days_back), as_of.days_before(label_days_back))
        rows.orderBy("company_id").write.parquet(path)
        return tables.spark.read.parquet(path)

    older, newer, present = examples(2 * horizon_days, horizon_days), examples(horizon_days, 0), examples(0, 0)
    final = fit_churn_model(older.unionByName(newer))
    auc = None
    if older.select("churned").distinct().count() == 2:
        auc = holdout_metrics(score_churn(fit_churn_model(older), newer)).first()["auc"]
    return score_churn(final, present).select(
        "company_id", "churn_probability", churn_risk_level_of(F.col("churn_probability")).alias("churn_risk_level"),
        F.lit(auc).cast("double").alias("auc"),
    )


def retention_worklist(tables: Tables, predictions: DataFrame, as_of=None) -> DataFrame:
    """Active accounts by the monthly revenue that churn puts at stake, each with a readable next step.

    ``predictions`` has company_id, churn_probability, churn_risk_level, primary_risk_driver and
    recommendation. Ranks go by revenue at risk, then by id.
    """
    state = account_state(tables.companies, tables.subscriptions, as_of).where("not is_churned")
    names = tables.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    rows = (
        state.select("company_id", "plan_name", "mrr_amount")
        .join(names, "company_id")
        .join(predictions, "company_id")
        .withColumn("churn_probability", F.round("churn_probability", 4).cast("decimal(5,4)"))
        .withColumn("revenue_at_risk", (F.col("mrr_amount") * F.col("churn_probability")).cast("decimal(16,6)"))
    )
    # One number that sorts like (revenue_at_risk descending, company_id), so that many equal amounts split into ranges too.
    above_ids = (tables.companies.agg(F.max("id")).first()[0] or 0) + 1
    millionths = (F.col("revenue_at_risk") * 1_000_000).cast("decimal(17,0)")
    order = F.col("company_id").cast("decimal(20,0)") - millionths * F.lit(above_ids).cast("decimal(20,0)")
    # Written once: ranking reads the rows several times.
    return add_positions(stored(rows.withColumn("_order", order), "worklist"), "_order", "rank").select(
        F.col("rank").cast("bigint").alias("rank"), "company_id", "company_name", "plan_name", "mrr_amount", "churn_probability", "churn_risk_level",
        "primary_risk_driver", "recommendation", next_step(F.col("recommendation")).alias("next_step"), "revenue_at_risk",
    )
