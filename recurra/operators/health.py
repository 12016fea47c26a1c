"""Account health: four 0..25 sub-scores, overall score, risk band, action, model features.

All per-account facts come from one reduction of the usage log. Events are first
aggregated to (company, user, feature) with the latest timestamp of each (a
map-side partial aggregate, so the account holding a tenth of all events is spread
over its many seats), then to (company, user), then to company. Because the
trailing windows have no upper bound, "used in the window" is simply "latest use
at or after the window start", so the same reduction also yields recency.
Every fact is reduced to one row per company *before* it is joined to the account
table, so no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf, date_micros, rounded_days_since
from recurra.functions.frames import dedupe_on, ratio
from recurra.functions.rules import HEALTH_SUBSCORES, HEALTH_TOPICS, PLAN_SCORES, PRIORITY_WEIGHTS, lookup
from recurra.operators.accounts import account_state
from recurra.operators.engagement import feature_of
from recurra.sources.tables import Tables

ACTIVE_DAYS = 30
TICKET_DAYS = 90
MIN_FEATURES = 3


def usage_facts(product_events: DataFrame, as_of=None, days: int = ACTIVE_DAYS) -> DataFrame:
    """Per (company_id, user_id): latest event, whether active in the window, window features."""
    as_of = AsOf.of(as_of)
    start = F.lit(as_of.trailing_window_start(days))
    per_feature = product_events.groupBy("company_id", "user_id", feature_of().alias("f")).agg(
        F.max("timestamp").alias("last_ts")
    )
    return per_feature.groupBy("company_id", "user_id").agg(
        F.max("last_ts").alias("last_ts"),
        (F.max("last_ts") >= start).alias("active"),
        F.count_if(F.col("f").isNotNull() & (F.col("last_ts") >= start)).alias("features"),
    )


def company_usage(users: DataFrame, product_events: DataFrame, as_of=None, days: int = ACTIVE_DAYS) -> DataFrame:
    """Per company: roster-active seats, event-active users, adopters and the latest event.

    The roster check is a join at (company, user) grain, so the usage log is
    reduced once and every count comes out of one aggregation per company.
    """
    facts = usage_facts(product_events, as_of, days)
    roster = users.select(F.col("id").alias("user_id"), "company_id").distinct().withColumn("on_roster", F.lit(True))
    flagged = facts.join(roster, ["company_id", "user_id"], "left")
    return flagged.groupBy("company_id").agg(
        F.count_if("active").alias("event_users"),
        F.count_if(F.col("active") & (F.col("features") >= MIN_FEATURES)).alias("adopters"),
        F.max("last_ts").alias("last_ts"),
        F.count_if(F.col("active") & F.col("on_roster")).alias("active_users"),
    )


def seat_counts(users: DataFrame) -> DataFrame:
    return users.groupBy("company_id").agg(F.count(F.lit(1)).alias("seats"))


def ticket_penalties(support_tickets: DataFrame, as_of=None, days: int = TICKET_DAYS) -> DataFrame:
    """Per company: priority-weighted count of distinct tickets created in the window."""
    as_of = AsOf.of(as_of)
    recent = support_tickets.where(F.col("created_at") >= F.lit(as_of.trailing_window_start(days)))
    weight = lookup(PRIORITY_WEIGHTS, F.col("priority"), 0)
    return dedupe_on(recent, "id").groupBy("company_id").agg(F.sum(weight).cast("bigint").alias("penalty"))


def revenue_score_of(plan_name, status):
    base = lookup(PLAN_SCORES, plan_name, 0.0)
    return F.when(status == "past_due", base / 2.0).otherwise(base).cast("double")


def risk_level_of(overall):
    return F.when(overall >= 70, "low").when(overall >= 40, "medium").otherwise("high")


def health_action_of(usage, adoption, support, revenue, risk):
    """Low risk: upgrade talk when revenue strictly leads, else maintain; otherwise act on the weakest."""
    scores = F.array(usage, adoption, support, revenue)
    weakest = F.array_position(scores, F.array_min(scores)).cast("int")
    topic = F.element_at(F.array(*[F.lit(t) for t in HEALTH_TOPICS]), weakest)
    leads = (revenue > usage) & (revenue > adoption) & (revenue > support)
    return (
        F.when(risk == "low", F.when(leads, "upgrade_discussion").otherwise("maintain"))
        .when(risk == "medium", topic)
        .otherwise(F.concat(F.lit("urgent_"), topic))
    )


def account_facts(tables: Tables, as_of=None, history: bool = False) -> DataFrame:
    """One row per company with every health and model input (the shared plan).

    Scores look at a trailing window, so only that part of the usage log is read; ``history``
    reads all of it, which ``last_ts`` needs to be the latest event ever.

    Columns: company_id, name, company_size, signup_date, plan_name, status,
    is_churned, end_date, has_subscription, seats, active_users, event_users,
    adopters, last_ts, penalty.
    """
    as_of = AsOf.of(as_of)
    companies = tables.companies
    state = account_state(companies, tables.subscriptions, as_of)
    events = tables.product_events
    if not history:
        events = events.where(F.col("timestamp") >= F.lit(as_of.trailing_window_start(ACTIVE_DAYS)))
    usage = company_usage(tables.users, events, as_of)
    seats = seat_counts(tables.users)
    tickets = ticket_penalties(tables.support_tickets, as_of)
    base = companies.select(F.col("id").alias("company_id"), "name", "company_size", "signup_date")
    joined = (
        base.join(state, "company_id", "left")
        .join(seats, "company_id", "left")
        .join(usage, "company_id", "left")
        .join(tickets, "company_id", "left")
    )
    return joined.select(
        "company_id",
        "name",
        "company_size",
        "signup_date",
        "plan_name",
        "status",
        "is_churned",
        "end_date",
        "has_subscription",
        F.coalesce("seats", F.lit(0)).alias("seats"),
        F.coalesce("active_users", F.lit(0)).alias("active_users"),
        F.coalesce("event_users", F.lit(0)).alias("event_users"),
        F.coalesce("adopters", F.lit(0)).alias("adopters"),
        "last_ts",
        F.coalesce("penalty", F.lit(0)).cast("bigint").alias("penalty"),
    )


def score_columns(as_of: AsOf) -> dict:
    """Column expressions of the scores over :func:`account_facts` rows."""
    usage = ratio(F.col("active_users"), F.col("seats"), 25.0)
    adoption = ratio(F.col("adopters"), F.col("event_users"), 100.0) / 4.0
    support = F.greatest(F.lit(0.0), F.lit(25.0) - F.col("penalty").cast("double"))
    revenue = revenue_score_of(F.col("plan_name"), F.col("status"))
    size = F.col("company_size")
    seat = F.when(size <= 0, F.lit(0.0)).otherwise(
        F.least(F.lit(25.0), F.greatest(F.lit(0.0), F.col("active_users").cast("double") / size.cast("double") * 25.0))
    )
    tenure = rounded_days_since(date_micros(F.col("signup_date")), as_of)
    recency = F.when(F.col("last_ts").isNull(), tenure).otherwise(
        rounded_days_since(F.unix_micros(F.col("last_ts")), as_of)
    )
    return {
        "usage_score": usage,
        "adoption_score": adoption,
        "support_score": support,
        "revenue_score": revenue,
        "seat_penetration_score": seat,
        "tenure_days": tenure,
        "recency_days": recency,
    }


def scored_accounts(tables: Tables, as_of=None, history: bool = False) -> DataFrame:
    """Every company with all scores, overall score, band and action; recency_days only with ``history``."""
    as_of = AsOf.of(as_of)
    facts = account_facts(tables, as_of, history)
    scores = score_columns(as_of)
    if not history:
        del scores["recency_days"]
    scored = facts.select("*", *[expr.alias(name) for name, expr in scores.items()])
    overall = F.col("usage_score") + F.col("adoption_score") + F.col("support_score") + F.col("revenue_score")
    scored = scored.withColumn("overall_score", overall).withColumn("risk_level", risk_level_of(F.col("overall_score")))
    action = health_action_of(*[F.col(c) for c in HEALTH_SUBSCORES], F.col("risk_level"))
    return scored.withColumn("recommended_action", action)


def active_users(tables: Tables, as_of=None) -> DataFrame:
    """Per company: seats and seats with one of the company's own events in the last 30 days."""
    facts = account_facts(tables, as_of)
    return facts.select("company_id", F.col("seats").cast("bigint"), F.col("active_users").cast("bigint"))


def usage_score(tables: Tables, as_of=None) -> DataFrame:
    return scored_accounts(tables, as_of).select("company_id", "usage_score")


def adoption_score(tables: Tables, as_of=None) -> DataFrame:
    return scored_accounts(tables, as_of).select("company_id", "adoption_score")


def support_score(tables: Tables, as_of=None) -> DataFrame:
    return scored_accounts(tables, as_of).select("company_id", "penalty", "support_score")


def revenue_score(tables: Tables, as_of=None) -> DataFrame:
    state = account_state(tables.companies, tables.subscriptions, as_of)
    return state.select(
        "company_id", "plan_name", "status", revenue_score_of(F.col("plan_name"), F.col("status")).alias("revenue_score")
    )


def seat_penetration_score(tables: Tables, as_of=None) -> DataFrame:
    return scored_accounts(tables, as_of).select("company_id", "seat_penetration_score")


def tenure_days(companies: DataFrame, as_of=None) -> DataFrame:
    as_of = AsOf.of(as_of)
    return companies.select(
        F.col("id").alias("company_id"), rounded_days_since(date_micros(F.col("signup_date")), as_of).alias("tenure_days")
    )


def recency_days(companies: DataFrame, product_events: DataFrame, as_of=None) -> DataFrame:
    as_of = AsOf.of(as_of)
    latest = product_events.groupBy("company_id").agg(F.max("timestamp").alias("last_ts"))
    rows = companies.select(F.col("id").alias("company_id"), "signup_date").join(latest, "company_id", "left")
    tenure = rounded_days_since(date_micros(F.col("signup_date")), as_of)
    recency = F.when(F.col("last_ts").isNull(), tenure).otherwise(rounded_days_since(F.unix_micros("last_ts"), as_of))
    return rows.select("company_id", recency.alias("recency_days"))


def health_score(tables: Tables, as_of=None) -> DataFrame:
    return scored_accounts(tables, as_of).select("company_id", *HEALTH_SUBSCORES, "overall_score", "risk_level")


def health_action(tables: Tables, as_of=None) -> DataFrame:
    return scored_accounts(tables, as_of).select("company_id", "risk_level", "recommended_action")


def account_features(tables: Tables, as_of=None) -> DataFrame:
    """Per company model features in fixed order, with ``is_active``."""
    scored = scored_accounts(tables, as_of, history=True)
    return scored.select(
        "company_id",
        "usage_score",
        "adoption_score",
        "support_score",
        "revenue_score",
        "seat_penetration_score",
        F.col("tenure_days").cast("double").alias("tenure_days"),
        F.col("recency_days").cast("double").alias("recency_days"),
        (~F.col("is_churned")).alias("is_active"),
    )


def card_accounts(scored: DataFrame, as_of=None) -> DataFrame:
    """Accounts shown on health cards: no current subscription, or not ended by ``D``.

    A canceled subscription without an end date is left out here, unlike the churn flag.
    """
    as_of = AsOf.of(as_of)
    ended = (F.col("status") == "canceled") & (F.col("end_date") <= F.lit(as_of.day))
    return scored.where(~F.col("has_subscription") | ~ended)


def ticket_resolution_times(support_tickets: DataFrame, as_of=None, days: int = TICKET_DAYS) -> DataFrame:
    """Median and 90th percentile hours from creation to resolution per account, over recent tickets.

    Unresolved tickets and those resolved before they were created don't count.
    """
    recent = F.col("created_at") >= F.lit(AsOf.of(as_of).trailing_window_start(days))
    solved = dedupe_on(support_tickets.where(recent & (F.col("resolved_at") >= F.col("created_at"))), "id")
    hours = (F.unix_micros("resolved_at") - F.unix_micros("created_at")) / 3_600_000_000
    return (
        solved.withColumn("hours", hours)
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("resolved_tickets"), F.percentile("hours", [0.5, 0.9]).alias("p"))
        .select("company_id", "resolved_tickets", F.col("p")[0].alias("median_hours"), F.col("p")[1].alias("p90_hours"))
    )


def account_health_history(health_scores: DataFrame) -> DataFrame:
    """Stored health snapshots per account and date with the change since the account's previous one.

    Where an account was scored twice on a date, the run with the higher id counts.
    """
    scores = [*HEALTH_SUBSCORES, "overall_score", "risk_level"]
    latest = health_scores.groupBy("company_id", "score_date").agg(F.max_by(F.struct(*scores), "id").alias("s"))
    before = Window.partitionBy("company_id").orderBy("score_date")
    return latest.select("company_id", "score_date", "s.*").select(
        "*",
        F.lag("score_date").over(before).alias("previous_score_date"),
        (F.col("overall_score") - F.lag("overall_score").over(before)).cast("decimal(6,2)").alias("overall_change"),
    )
