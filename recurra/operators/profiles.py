"""Per-account views: health cards, lifecycle stage, profiles and text briefs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf, month_index
from recurra.functions.frames import with_one_row
from recurra.functions.rules import HEALTH_SUBSCORES
from recurra.operators.accounts import DEFAULT_PAGE_SIZE, account_state, name_filter, page_bounds
from recurra.operators.health import card_accounts, scored_accounts
from recurra.sources.tables import Tables


def health_cards(
    tables: Tables, as_of=None, q: str = "", page: int = 1, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Health card of every non-churned account, searched by name and paged by id.

    Two phases. Which accounts are on the page, and how many match, depend only
    on names and current subscriptions, so a light plan over those two tables
    finds the page's ids (at most 100) and the total. The scores, which need the
    usage log, are then computed for those ids only: the id list is pushed into
    every fact scan as a filter.
    """
    as_of = AsOf.of(as_of)
    page, size = page_bounds(page, page_size)
    state = account_state(tables.companies, tables.subscriptions, as_of)
    listed = card_accounts(
        tables.companies.select(F.col("id").alias("company_id"), "name").join(state, "company_id"), as_of
    )
    predicate = name_filter("name", q)
    if predicate is not None:
        listed = listed.where(predicate)
    total = listed.agg(F.count(F.lit(1)).alias("total"))
    ids = [r["company_id"] for r in listed.orderBy("company_id").offset(size * (page - 1)).limit(size).select("company_id").collect()]
    cards = scored_accounts(tables.restricted_to(ids), as_of).select(
        "company_id",
        F.col("name").alias("company_name"),
        F.col("plan_name").alias("plan_tier"),
        *HEALTH_SUBSCORES,
        "overall_score",
        "risk_level",
        "recommended_action",
    )
    return with_one_row(cards, total).orderBy("company_id")


def lifecycle_stage(tables: Tables, as_of=None) -> DataFrame:
    """Lifecycle stage from churn, calendar months since signup and overall health."""
    as_of = AsOf.of(as_of)
    scored = scored_accounts(tables, as_of)
    months = (month_index(F.lit(as_of.day)) - month_index(F.col("signup_date"))).cast("int")
    score = F.col("overall_score")
    stage = (
        F.when(F.col("is_churned"), "churned")
        .when(F.col("months") < 1, "trial")
        .when(F.col("months") < 3, "onboarding")
        .when(score >= 80, F.when(F.col("months") >= 6, "power_user").otherwise("growing"))
        .when(score < 40, "at_risk")
        .otherwise("active")
    )
    return scored.select("company_id", months.alias("months"), "overall_score", "is_churned").select(
        "company_id", "months", "overall_score", stage.alias("stage")
    )


def company_profiles(tables: Tables, segments: DataFrame, churn: DataFrame, as_of=None) -> DataFrame:
    """Identity, health, persona and churn outlook for every account.

    ``segments`` and ``churn`` are stored predictions as read back by
    :func:`recurra.sources.predictions.read_predictions` (one row per company).
    """
    as_of = AsOf.of(as_of)
    scored = scored_accounts(tables, as_of)
    identity = tables.companies.select(
        F.col("id").alias("company_id"), "industry", "plan_tier", "customer_stage"
    )
    seg = segments.select("company_id", "segment_label")
    ch = churn.select(
        "company_id",
        "churn_probability",
        "churn_risk_level",
        F.col("primary_driver").alias("primary_risk_driver"),
    )
    out = scored.join(identity, "company_id").join(seg, "company_id", "left").join(ch, "company_id", "left")
    return out.select(
        "company_id",
        "name",
        "industry",
        "plan_tier",
        "customer_stage",
        F.col("plan_name").alias("current_plan"),
        "status",
        "is_churned",
        *HEALTH_SUBSCORES,
        "overall_score",
        "risk_level",
        "recommended_action",
        "segment_label",
        F.col("churn_probability").cast("double").alias("churn_probability"),
        "churn_risk_level",
        "primary_risk_driver",
    )


NOT_AVAILABLE = "churn prediction not available"


def _half_up(value) -> F.Column:
    """Round half up to an integer, as text."""
    return F.floor(value + F.lit(0.5)).cast("bigint").cast("string")


def account_briefs(profiles: DataFrame) -> DataFrame:
    """A short text brief and a one-line churn summary per account profile."""
    # As a decimal: 0.285 has no exact double, and its product with 100 would fall below 28.5.
    pct = F.round(F.col("churn_probability").cast("decimal(5,4)") * 100).cast("int").cast("string")
    has_churn = F.col("churn_probability").isNotNull()
    outlook = F.when(
        has_churn,
        F.concat(F.lit("churn risk "), pct, F.lit("%, driven by "), F.coalesce("primary_risk_driver", F.lit("unknown"))),
    ).otherwise(F.lit(NOT_AVAILABLE))
    brief = F.concat_ws(
        " | ",
        F.col("name"),
        F.concat(F.lit("industry "), F.coalesce("industry", F.lit(""))),
        F.concat(F.lit("plan "), F.coalesce("plan_tier", F.lit(""))),
        F.concat(F.lit("health "), _half_up(F.col("overall_score")), F.lit(" ("), F.col("risk_level"), F.lit(" risk)")),
        F.concat(F.lit("action "), F.col("recommended_action")),
        F.concat(F.lit("persona "), F.coalesce("segment_label", F.lit("none"))),
        outlook,
    )
    summary = F.when(
        has_churn, F.concat(F.lit("Churn risk "), pct, F.lit("% ("), F.coalesce("churn_risk_level", F.lit("unknown")), F.lit(")"))
    ).otherwise(F.lit(NOT_AVAILABLE))
    return profiles.select("company_id", brief.alias("brief"), summary.alias("churn_summary"))
