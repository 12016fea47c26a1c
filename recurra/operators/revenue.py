"""Revenue: MRR trend and waterfall, customer growth, churn, NRR, CAC, CLV and KPI deltas.

The billing ledger is a signed MRR log, so MRR at a date is the prefix sum of
``mrr_change``. Time series are computed as per-month totals (or +1/-1 interval
deltas) folded into a running sum over a small calendar spine; no per-point rescan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf, add_months, month_spine
from recurra.functions.frames import dedupe_on, ratio, with_one_row
from recurra.functions.rules import PLANS
from recurra.operators.accounts import current_subscriptions

MONEY_SUM = "decimal(20,2)"


def ledger(subscription_events: DataFrame) -> DataFrame:
    """The billing ledger with replayed copies removed (copies share their id)."""
    return dedupe_on(subscription_events, "subscription_event_id")


def _running(spine: DataFrame, deltas: DataFrame, key: str, value: str, out: str, cast: str) -> DataFrame:
    """Left-join per-key totals onto a spine and take their running sum in key order.

    The spine has one row per month or day of the report, so the un-partitioned
    window runs over a few dozen rows only.
    """
    w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = spine.join(F.broadcast(deltas), key, "left")
    return joined.select(key, F.coalesce(F.sum(value).over(w), F.lit(0)).cast(cast).alias(out))


def mrr_trend(subscription_events: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """MRR at each of the last ``months`` month ends: (month, mrr)."""
    as_of = AsOf.of(as_of)
    first = as_of.first_month(months)
    rows = ledger(subscription_events).where(F.col("event_date") <= F.lit(as_of.month_end))
    totals = rows.groupBy(F.greatest(F.trunc("event_date", "month"), F.lit(first)).alias("month")).agg(
        F.sum("mrr_change").alias("change")
    )
    spine = month_spine(subscription_events.sparkSession, first, months)
    return _running(spine, totals, "month", "change", "mrr", MONEY_SUM)


def mrr_waterfall(subscription_events: DataFrame, as_of=None, window_days: int = 30) -> DataFrame:
    """Starting MRR, new, expansion, contraction, churned and ending MRR over ``[D-30, D]``."""
    as_of = AsOf.of(as_of)
    start = F.lit(as_of.days_before(window_days))
    day = F.col("event_date")
    inside = (day >= start) & (day <= F.lit(as_of.day))
    rows = ledger(subscription_events).where(day <= F.lit(as_of.day))

    def part(condition, name):
        return F.coalesce(F.sum(F.when(condition, F.col("mrr_change"))), F.lit(0)).cast(MONEY_SUM).alias(name)

    kind = F.col("event_type")
    sums = rows.agg(
        part(day < start, "starting_mrr"),
        part(inside & (kind == "new_subscription"), "new_mrr"),
        part(inside & (kind == "upgrade"), "expansion_mrr"),
        part(inside & (kind == "downgrade"), "contraction_mrr"),
        part(inside & (kind == "cancellation"), "churned_mrr"),
    )
    ending = sum(
        (F.col(c) for c in ["starting_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]),
        F.lit(0),
    )
    return sums.withColumn("ending_mrr", ending.cast(MONEY_SUM))


def mrr_bridge(subscription_events: DataFrame, as_of=None) -> DataFrame:
    """The waterfall as six chart steps with floating bar bases."""
    w = mrr_waterfall(subscription_events, as_of)
    steps = [("new", "new_mrr"), ("expansion", "expansion_mrr"), ("contraction", "contraction_mrr"), ("churn", "churned_mrr")]
    rows = [F.struct(F.lit(1).alias("step"), F.lit("start").alias("label"), F.lit("total").alias("kind"),
                     F.lit(0).alias("base"), F.col("starting_mrr").alias("value"), F.col("starting_mrr").alias("delta"))]
    before = F.col("starting_mrr")
    for i, (label, col) in enumerate(steps, start=2):
        delta = F.col(col)
        rows.append(
            F.struct(
                F.lit(i).alias("step"),
                F.lit(label).alias("label"),
                F.when(delta >= 0, "good").otherwise("critical").alias("kind"),
                F.least(before, before + delta).alias("base"),
                F.abs(delta).alias("value"),
                delta.alias("delta"),
            )
        )
        before = before + delta
    rows.append(F.struct(F.lit(6).alias("step"), F.lit("end").alias("label"), F.lit("total").alias("kind"),
                         F.lit(0).alias("base"), F.col("ending_mrr").alias("value"), F.col("ending_mrr").alias("delta")))
    cast_rows = [
        F.struct(
            r["step"].cast("int").alias("step"),
            r["label"].alias("label"),
            r["kind"].alias("kind"),
            r["base"].cast(MONEY_SUM).alias("base"),
            r["value"].cast(MONEY_SUM).alias("value"),
            r["delta"].cast(MONEY_SUM).alias("delta"),
        )
        for r in rows
    ]
    return w.select(F.inline(F.array(*cast_rows)))


def _customer_intervals(companies: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per company with a current subscription: the months in which it counts as a customer.

    A company counts at a month end from its signup month on; a canceled one with
    an end date stops counting from its end month (it counts while the end date is
    after the month end). Canceled without an end date never counts.
    """
    current = current_subscriptions(subscriptions)
    joined = companies.select(F.col("id").alias("company_id"), "signup_date").join(current, "company_id")
    canceled = F.col("status") == "canceled"
    return joined.where(~canceled | F.col("end_date").isNotNull()).select(
        F.trunc("signup_date", "month").alias("first"),
        F.when(canceled, F.trunc("end_date", "month")).alias("stop"),
    )


def customer_growth(companies: DataFrame, subscriptions: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Customers at each of the last ``months`` month ends: (month, active_customers)."""
    as_of = AsOf.of(as_of)
    first = as_of.first_month(months)
    spans = _customer_intervals(companies, subscriptions).where(
        F.col("stop").isNull() | (F.col("stop") > F.col("first"))
    )
    edges = spans.select(
        F.explode(
            F.array(
                F.struct(F.greatest("first", F.lit(first)).alias("month"), F.lit(1).alias("d")),
                F.struct(F.greatest("stop", F.lit(first)).alias("month"), F.when(F.col("stop").isNotNull(), -1).alias("d")),
            )
        ).alias("e")
    ).select("e.month", "e.d").where(F.col("d").isNotNull())
    deltas = edges.groupBy("month").agg(F.sum("d").alias("d"))
    spine = month_spine(companies.sparkSession, first, months)
    return _running(spine, deltas, "month", "d", "active_customers", "bigint")


def subscription_breakdown(subscriptions: DataFrame) -> DataFrame:
    """Count and MRR of ``active`` subscriptions per known plan, in plan order."""
    plans = F.array(*[F.lit(p) for p in PLANS])
    rows = subscriptions.where((F.col("status") == "active") & F.col("plan_name").isin(PLANS))
    return (
        rows.groupBy(F.col("plan_name").alias("plan"))
        .agg(F.count(F.lit(1)).alias("subscriptions"), F.sum("mrr_amount").cast(MONEY_SUM).alias("mrr"))
        .select("plan", F.array_position(plans, F.col("plan")).cast("int").alias("position"), "subscriptions", "mrr")
        .orderBy("position")
    )


def _customers_with_current(companies: DataFrame, subscriptions: DataFrame) -> DataFrame:
    current = current_subscriptions(subscriptions)
    return companies.select(F.col("id").alias("company_id"), "signup_date").join(current, "company_id")


def churn_rate(companies: DataFrame, subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Share of start-of-month customers whose current subscription ended this month."""
    as_of = AsOf.of(as_of)
    m0, m1 = F.lit(as_of.month_start), F.lit(as_of.month_end)
    rows = _customers_with_current(companies, subscriptions)
    canceled = F.col("status") == "canceled"
    end = F.col("end_date")
    in_base = (F.col("signup_date") < m0) & (~canceled | end.isNull() | (end >= m0))
    left = in_base & canceled & (end >= m0) & (end <= m1)
    counts = rows.agg(F.count_if(left).alias("churned"), F.count_if(in_base).alias("base"))
    return counts.select("churned", "base", ratio(F.col("churned"), F.col("base")).alias("churn_rate"))


def monthly_churn_rate_series(companies: DataFrame, subscriptions: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """``churn_rate`` for each of the last ``months`` months, from interval deltas.

    A company is in month ``m``'s base from the month after its signup month through
    its end month (canceled with an end date), or indefinitely otherwise; it churns
    in ``m`` when its end date falls in ``m`` and it was in the base.
    """
    as_of = AsOf.of(as_of)
    first = as_of.first_month(months)
    rows = _customers_with_current(companies, subscriptions)
    canceled = F.col("status") == "canceled"
    enter = F.add_months(F.trunc("signup_date", "month"), 1)
    stop_month = F.when(canceled & F.col("end_date").isNotNull(), F.trunc("end_date", "month"))
    spans = rows.select(enter.alias("enter"), stop_month.alias("stop")).where(
        F.col("stop").isNull() | (F.col("stop") >= F.col("enter"))
    )
    edges = spans.select(
        F.explode(
            F.array(
                F.struct(F.greatest("enter", F.lit(first)).alias("month"), F.lit(1).alias("d"), F.lit(0).alias("c")),
                F.struct(
                    F.greatest(F.add_months("stop", 1), F.lit(first)).alias("month"),
                    F.when(F.col("stop").isNotNull(), -1).alias("d"),
                    F.lit(0).alias("c"),
                ),
                F.struct(F.col("stop").alias("month"), F.lit(0).alias("d"), F.lit(1).alias("c")),
            )
        ).alias("e")
    ).select("e.month", "e.d", "e.c").where(F.col("month").isNotNull() & F.col("d").isNotNull())
    deltas = edges.groupBy("month").agg(F.sum("d").alias("d"), F.sum("c").alias("c"))
    spine = month_spine(companies.sparkSession, first, months)
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = spine.join(F.broadcast(deltas), "month", "left")
    out = joined.select(
        "month",
        F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("churned"),
        F.coalesce(F.sum("d").over(w), F.lit(0)).cast("bigint").alias("base"),
    )
    return out.select("month", "churned", "base", ratio(F.col("churned"), F.col("base")).alias("churn_rate"))


def net_revenue_retention(companies: DataFrame, subscription_events: DataFrame, as_of=None) -> DataFrame:
    """NRR of accounts signed up before this month: (start + net change) / start."""
    as_of = AsOf.of(as_of)
    m0, m1 = F.lit(as_of.month_start), F.lit(as_of.month_end)
    cohort = companies.where(F.col("signup_date") < m0).select(F.col("id").alias("company_id"))
    rows = ledger(subscription_events).where(F.col("event_date") <= m1).join(cohort, "company_id", "left_semi")
    day = F.col("event_date")
    sums = rows.agg(
        F.coalesce(F.sum(F.when(day < m0, F.col("mrr_change"))), F.lit(0)).cast(MONEY_SUM).alias("start_mrr"),
        F.coalesce(
            F.sum(F.when((day >= m0) & (F.col("event_type") != "new_subscription"), F.col("mrr_change"))), F.lit(0)
        ).cast(MONEY_SUM).alias("net_change"),
    )
    return sums.withColumn("nrr", ratio(F.col("start_mrr") + F.col("net_change"), F.col("start_mrr")))


def monthly_nrr_series(companies: DataFrame, subscription_events: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """NRR for each of the last ``months`` months, from per-month ledger totals.

    A ledger row of month ``e`` for a company signed up in month ``s`` adds to the
    starting MRR of every month after both ``e`` and ``s``, and to the net change
    of month ``e`` itself when ``s`` is earlier and it is not a new subscription.
    """
    as_of = AsOf.of(as_of)
    first = as_of.first_month(months)
    last = as_of.month_start
    signup = companies.select(F.col("id").alias("company_id"), F.trunc("signup_date", "month").alias("s"))
    rows = (
        ledger(subscription_events)
        .where(F.col("event_date") <= F.lit(as_of.month_end))
        .join(signup, "company_id")
        .select("s", F.trunc("event_date", "month").alias("e"), "event_type", "mrr_change")
    )
    starts = rows.groupBy(
        F.greatest(F.add_months(F.greatest("e", "s"), 1), F.lit(first)).alias("month")
    ).agg(F.sum("mrr_change").alias("d"))
    nets = (
        rows.where((F.col("s") < F.col("e")) & (F.col("event_type") != "new_subscription") & (F.col("e") >= F.lit(first)))
        .groupBy(F.col("e").alias("month"))
        .agg(F.sum("mrr_change").alias("net"))
    )
    spine = month_spine(companies.sparkSession, first, months)
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = spine.join(F.broadcast(starts.where(F.col("month") <= F.lit(last))), "month", "left").join(
        F.broadcast(nets), "month", "left"
    )
    out = joined.select(
        "month",
        F.coalesce(F.sum("d").over(w), F.lit(0)).cast(MONEY_SUM).alias("start_mrr"),
        F.coalesce(F.col("net"), F.lit(0)).cast(MONEY_SUM).alias("net_change"),
    )
    return out.withColumn("nrr", ratio(F.col("start_mrr") + F.col("net_change"), F.col("start_mrr"))).orderBy("month")


def new_paying_by_month(subscription_events: DataFrame) -> DataFrame:
    """New paying subscriptions (``new_subscription`` with a positive change) per month."""
    rows = ledger(subscription_events).where(
        (F.col("event_type") == "new_subscription") & (F.col("mrr_change") > 0)
    )
    return rows.groupBy(F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_paying")
    ).orderBy("month")


def _monthly_spend(marketing_spend: DataFrame) -> DataFrame:
    return marketing_spend.groupBy(F.trunc("month", "month").alias("month")).agg(
        F.sum("amount").cast("decimal(22,2)").alias("spend")
    )


def acquisition_cost(subscription_events: DataFrame, marketing_spend: DataFrame, as_of=None) -> DataFrame:
    """This month's marketing spend per new paying subscription."""
    as_of = AsOf.of(as_of)
    return monthly_cac_series(subscription_events, marketing_spend, as_of, months=1)


def monthly_cac_series(subscription_events: DataFrame, marketing_spend: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Acquisition cost for each of the last ``months`` months."""
    as_of = AsOf.of(as_of)
    first = as_of.first_month(months)
    last = as_of.month_start
    in_range = (F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last))
    spend = _monthly_spend(marketing_spend.where(F.col("month") < F.lit(add_months(last, 1)))).where(in_range)
    paying = new_paying_by_month(
        subscription_events.where(
            (F.col("event_date") >= F.lit(first)) & (F.col("event_date") < F.lit(add_months(last, 1)))
        )
    )
    spine = month_spine(subscription_events.sparkSession, first, months)
    joined = spine.join(F.broadcast(spend), "month", "left").join(F.broadcast(paying), "month", "left")
    out = joined.select(
        "month",
        F.coalesce("spend", F.lit(0).cast("decimal(22,2)")).alias("spend"),
        F.coalesce("new_paying", F.lit(0)).cast("bigint").alias("new_paying"),
    )
    return out.withColumn("cac", ratio(F.col("spend"), F.col("new_paying"))).orderBy("month")


def lifetime_value(companies: DataFrame, subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Average paying MRR over the monthly churn rate."""
    paying = subscriptions.where((F.col("status") == "active") & (F.col("mrr_amount") > 0))
    arpu = paying.agg(F.coalesce(F.avg(F.col("mrr_amount").cast("double")), F.lit(0.0)).alias("arpu"))
    churn = churn_rate(companies, subscriptions, as_of).select("churn_rate")
    out = with_one_row(arpu, churn)
    clv = F.when((F.col("arpu") == 0) | (F.col("churn_rate") == 0), F.lit(0.0)).otherwise(
        F.col("arpu") / F.col("churn_rate")
    )
    return out.select("arpu", "churn_rate", clv.alias("clv"))


def _last_two(series: DataFrame, key: str, value: str, prefix: str) -> DataFrame:
    """Last and prior point of a small spine-shaped series as one row."""
    ordered = series.agg(F.array_sort(F.collect_list(F.struct(key, value))).alias("p"))
    return ordered.select(
        F.element_at("p", -1)[value].alias(f"{prefix}_last"),
        F.when(F.size("p") >= 2, F.element_at("p", -2)[value]).alias(f"{prefix}_prior"),
    )


def _delta_pct(last, prior):
    return F.when(prior.isNull() | (prior == 0), F.lit(None).cast("double")).otherwise(
        (last.cast("double") - prior.cast("double")) / prior.cast("double") * 100.0
    )


def kpi_deltas(companies: DataFrame, subscriptions: DataFrame, subscription_events: DataFrame, as_of=None) -> DataFrame:
    """Month-over-month percent change of MRR, ARR and customers; NULL on a missing or zero prior."""
    # Running sums fold all earlier history into the first month, so a two-month
    # series has exactly the last two points of the twelve-month one.
    mrr = _last_two(mrr_trend(subscription_events, as_of, months=2), "month", "mrr", "mrr")
    customers = _last_two(customer_growth(companies, subscriptions, as_of, months=2), "month", "active_customers", "cust")
    row = with_one_row(mrr, customers)
    delta = _delta_pct(F.col("mrr_last"), F.col("mrr_prior"))
    return row.select(
        delta.alias("mrr_delta_pct"),
        delta.alias("arr_delta_pct"),
        _delta_pct(F.col("cust_last"), F.col("cust_prior")).alias("customers_delta_pct"),
    )


def executive_overview(
    companies: DataFrame,
    subscriptions: DataFrame,
    subscription_events: DataFrame,
    marketing_spend: DataFrame,
    as_of=None,
) -> DataFrame:
    """One row of headline revenue KPIs, each equal to its own operator's result."""
    as_of = AsOf.of(as_of)
    mrr = _last_two(mrr_trend(subscription_events, as_of, months=2), "month", "mrr", "mrr")
    customers = customer_growth(companies, subscriptions, as_of, months=1)
    cac = acquisition_cost(subscription_events, marketing_spend, as_of).select(F.col("cac"))
    clv = lifetime_value(companies, subscriptions, as_of).select("clv", "churn_rate")
    nrr = net_revenue_retention(companies, subscription_events, as_of).select("nrr")
    row = with_one_row(with_one_row(with_one_row(with_one_row(mrr, customers), cac), clv), nrr)
    growth = F.when(F.col("mrr_prior").isNull() | (F.col("mrr_prior") == 0), F.lit(0.0)).otherwise(
        (F.col("mrr_last").cast("double") - F.col("mrr_prior").cast("double")) / F.col("mrr_prior").cast("double") * 100.0
    )
    return row.select(
        F.col("mrr_last").cast("double").alias("mrr"),
        (F.col("mrr_last") * 12).cast("double").alias("arr"),
        growth.alias("revenue_growth_pct"),
        F.col("active_customers").cast("bigint").alias("customer_count"),
        F.col("cac").cast("double").alias("cac"),
        F.col("clv").cast("double").alias("clv"),
        (F.col("churn_rate") * 100.0).alias("churn_rate_pct"),
        (F.col("nrr") * 100.0).alias("nrr_pct"),
    )


def revenue_by_plan_series(subscription_events: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """MRR per plan at each of the last ``months`` month ends: (month, plan, mrr), zeros included.

    An account's whole MRR belongs to the plan of its latest ledger row, or to that row's
    previous plan where it names no new one. Plans outside the price list are 'other'. Each row
    moves the account's running MRR from its former plan to its present one, and the moves add up.
    """
    as_of = AsOf.of(as_of)
    first = as_of.first_month(months)
    history = Window.partitionBy("company_id").orderBy("event_date", "subscription_event_id")
    named = F.coalesce("new_plan", "previous_plan")
    rows = (
        ledger(subscription_events.where(F.col("event_date") <= F.lit(as_of.month_end)))
        .withColumn("plan", F.when(named.isin(PLANS), named).otherwise("other"))
        .select(
            F.greatest(F.trunc("event_date", "month"), F.lit(first)).alias("month"), "plan", "mrr_change",
            F.sum("mrr_change").over(history.rowsBetween(Window.unboundedPreceding, 0)).alias("mrr"),
            F.lag("plan").over(history).alias("old_plan"),
        )
    )
    move = lambda plan, amount: F.struct(plan.alias("plan"), amount.cast(MONEY_SUM).alias("change"))
    moves = rows.select(
        "month", F.inline(F.array(move(F.col("plan"), F.col("mrr")), move(F.col("old_plan"), F.col("mrr_change") - F.col("mrr"))))
    )
    totals = moves.where("plan is not null").groupBy("month", "plan").agg(F.sum("change").alias("change"))
    spine = month_spine(subscription_events.sparkSession, first, months).select(
        "month", F.explode(F.array(*(F.lit(plan) for plan in [*PLANS, "other"]))).alias("plan")
    )
    until = Window.partitionBy("plan").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spine.join(totals, ["month", "plan"], "left").select(
        "month", "plan", F.coalesce(F.sum("change").over(until), F.lit(0)).cast(MONEY_SUM).alias("mrr")
    )
