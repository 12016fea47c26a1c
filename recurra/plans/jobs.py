"""Runnable jobs: each reads the dataset folder ``root`` and returns one result DataFrame.

Every job takes ``(spark, root)`` plus keyword parameters whose defaults are the
documented ones. Jobs that persist tables (ingest, loads, predictions, snapshots,
streams) write under a fresh folder below the session's ``spark.checkpoint.dir``
unless a target is given.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.functions.rules import SCORE_FEATURES
from recurra.operators import (
    accounts, billing, churn, duplicates, engagement, feature_use, health, plan_usage, profiles, revenue, segments, survival,
)
from recurra.operators import usage_breaks as breaks
from recurra.plans import churn_forecast as forecast
from recurra.plans import churn_prediction, segmentation
from recurra.session import fresh_run_dir
from recurra.sources import active_days, daily_usage, ingest, predictions, quality, session_lengths, snapshots
from recurra.sources.tables import Tables, load_tables, table_path
from recurra.streaming import daily_actives, ingest as stream_ingest, sessions


def _tables(spark: SparkSession, root: str) -> Tables:
    return load_tables(spark, root)


# Sources and sinks


def ingest_source_tables(spark: SparkSession, root: str, target: str | None = None, as_of=None) -> DataFrame:
    return ingest.ingest_source_tables(spark, root, target or fresh_run_dir(spark, "ingest"), as_of)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_violations(_tables(spark, root))


def load_once(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return ingest.load_once(spark, root, target or fresh_run_dir(spark, "load"))


# Accounts


def account_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return accounts.account_status(t.companies, t.subscriptions, as_of)


def company_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return accounts.company_counts(t.companies, t.subscriptions, as_of)


def company_list(spark: SparkSession, root: str, plan_tier: str = "", industry: str = "", page: int = 1, page_size: int = 25) -> DataFrame:
    t = _tables(spark, root)
    return accounts.company_list(t.companies, t.subscriptions, plan_tier, industry, page, page_size)


def name_search(spark: SparkSession, root: str, q: str = "") -> DataFrame:
    return accounts.name_search(_tables(spark, root).companies, q)


def paginate(spark: SparkSession, root: str, page: int = 1, page_size: int = 25) -> DataFrame:
    return accounts.paginate(_tables(spark, root).companies, page, page_size)


def lifecycle_stage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return profiles.lifecycle_stage(_tables(spark, root), as_of)


def health_cards(spark: SparkSession, root: str, as_of=None, q: str = "", page: int = 1, page_size: int = 25) -> DataFrame:
    return profiles.health_cards(_tables(spark, root), as_of, q, page, page_size)


# Revenue


def mrr_trend(spark: SparkSession, root: str, as_of=None, months: int = 12) -> DataFrame:
    return revenue.mrr_trend(_tables(spark, root).subscription_events, as_of, months)


def mrr_waterfall(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return revenue.mrr_waterfall(_tables(spark, root).subscription_events, as_of)


def mrr_bridge(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return revenue.mrr_bridge(_tables(spark, root).subscription_events, as_of)


def customer_growth(spark: SparkSession, root: str, as_of=None, months: int = 12) -> DataFrame:
    t = _tables(spark, root)
    return revenue.customer_growth(t.companies, t.subscriptions, as_of, months)


def subscription_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return revenue.subscription_breakdown(_tables(spark, root).subscriptions)


def churn_rate(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return revenue.churn_rate(t.companies, t.subscriptions, as_of)


def net_revenue_retention(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return revenue.net_revenue_retention(t.companies, t.subscription_events, as_of)


def new_paying_by_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.new_paying_by_month(_tables(spark, root).subscription_events)


def acquisition_cost(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return revenue.acquisition_cost(t.subscription_events, t.marketing_spend, as_of)


def lifetime_value(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return revenue.lifetime_value(t.companies, t.subscriptions, as_of)


def kpi_deltas(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return revenue.kpi_deltas(t.companies, t.subscriptions, t.subscription_events, as_of)


def executive_overview(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return revenue.executive_overview(t.companies, t.subscriptions, t.subscription_events, t.marketing_spend, as_of)


def monthly_churn_rate_series(spark: SparkSession, root: str, as_of=None, months: int = 12) -> DataFrame:
    t = _tables(spark, root)
    return revenue.monthly_churn_rate_series(t.companies, t.subscriptions, as_of, months)


def monthly_nrr_series(spark: SparkSession, root: str, as_of=None, months: int = 12) -> DataFrame:
    t = _tables(spark, root)
    return revenue.monthly_nrr_series(t.companies, t.subscription_events, as_of, months)


def monthly_cac_series(spark: SparkSession, root: str, as_of=None, months: int = 12) -> DataFrame:
    t = _tables(spark, root)
    return revenue.monthly_cac_series(t.subscription_events, t.marketing_spend, as_of, months)


# Engagement


def engagement_trend(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    return engagement.engagement_trend(_tables(spark, root).product_events, as_of, days)


def stickiness(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    return engagement.stickiness(_tables(spark, root).product_events, as_of, days)


def feature_adoption_rate(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return engagement.feature_adoption_rate(_tables(spark, root).product_events, as_of)


def activation_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return engagement.activation_funnel(t.users, t.subscriptions, t.product_events)


def feature_usage_ranking(spark: SparkSession, root: str) -> DataFrame:
    return engagement.feature_usage_ranking(_tables(spark, root).product_events)


def cohort_retention(spark: SparkSession, root: str, as_of=None, cohorts: int = 12) -> DataFrame:
    t = _tables(spark, root)
    return engagement.cohort_retention(t.users, t.product_events, as_of, cohorts)


def cohort_matrix(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return engagement.cohort_matrix(t.users, t.product_events, as_of)


def product_overview(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return engagement.product_overview(_tables(spark, root).product_events, as_of)


def approx_engagement_trend(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    return engagement.approx_engagement_trend(_tables(spark, root).product_events, as_of, days)


def approx_feature_reach(spark: SparkSession, root: str) -> DataFrame:
    return engagement.approx_feature_reach(_tables(spark, root).product_events)


# Account health


def active_users(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.active_users(_tables(spark, root), as_of)


def usage_score(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.usage_score(_tables(spark, root), as_of)


def adoption_score(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.adoption_score(_tables(spark, root), as_of)


def support_score(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.support_score(_tables(spark, root), as_of)


def revenue_score(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.revenue_score(_tables(spark, root), as_of)


def seat_penetration_score(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.seat_penetration_score(_tables(spark, root), as_of)


def tenure_days(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.tenure_days(_tables(spark, root).companies, as_of)


def recency_days(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return health.recency_days(t.companies, t.product_events, as_of)


def health_score(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.health_score(_tables(spark, root), as_of)


def health_action(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.health_action(_tables(spark, root), as_of)


def account_features(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.account_features(_tables(spark, root), as_of)


def health_score_snapshots(spark: SparkSession, root: str, history: str | None = None, as_of=None) -> DataFrame:
    return snapshots.health_score_snapshots(_tables(spark, root), history or fresh_run_dir(spark, "health-history"), as_of)


# Segmentation


def _active_points(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    work = fresh_run_dir(spark, "points")
    feats = segmentation.stage_features(_tables(spark, root), as_of, work)
    return feats.where("is_active")


def kmeans_segments(spark: SparkSession, root: str, as_of=None, restarts: int = 10) -> DataFrame:
    return segments.kmeans_segments(_active_points(spark, root, as_of), restarts=restarts)


def silhouette_sweep(spark: SparkSession, root: str, as_of=None, restarts: int = 10) -> DataFrame:
    return segments.silhouette_sweep(_active_points(spark, root, as_of), restarts=restarts)


def population_averages(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return segments.population_averages(health.account_features(_tables(spark, root), as_of))


def segment_drivers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    feats = health.account_features(_tables(spark, root), as_of)
    return segments.segment_drivers(feats, segments.population_averages(feats))


def segment_accounts(
    spark: SparkSession, root: str, as_of=None, store: str | None = None, model_version: str = "segment-v1",
    refresh: bool = False,
) -> DataFrame:
    work = fresh_run_dir(spark, "segment")
    return segmentation.segment_accounts(
        _tables(spark, root), store or f"{work}/predictions", work, as_of, model_version, refresh=refresh
    )


# Churn


def churn_training_set(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return churn.churn_training_set(health.account_features(_tables(spark, root), as_of))


def stratified_split(spark: SparkSession, root: str, as_of=None, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    training = churn_training_set(spark, root, as_of)
    return churn.stratified_split(training, test_fraction, seed)


def _staged_training(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    work = fresh_run_dir(spark, "churn-training")
    return churn.churn_training_set(segmentation.stage_features(_tables(spark, root), as_of, work))


def churn_probabilities(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    training = _staged_training(spark, root, as_of)
    return churn.churn_probabilities(training, churn.fit_churn_model(training))


def feature_importances(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    training = _staged_training(spark, root, as_of)
    return churn.importance_frame(spark, churn.feature_importances(churn.fit_churn_model(training)))


def predict_churn(
    spark: SparkSession, root: str, as_of=None, store: str | None = None, model_version: str = "churn-v1",
    refresh: bool = False,
) -> DataFrame:
    work = fresh_run_dir(spark, "churn")
    return churn_prediction.predict_churn(
        _tables(spark, root), store or f"{work}/predictions", work, as_of, model_version, refresh=refresh
    )


def dated_churn_training_set(
    spark: SparkSession, root: str, feature_date: str = "2026-01-01", label_date: str = "2026-06-30"
) -> DataFrame:
    return forecast.dated_churn_training_set(_tables(spark, root), feature_date, label_date)


def churn_forecast(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return forecast.churn_forecast(_tables(spark, root), fresh_run_dir(spark, "churn-forecast"), as_of)


def retention_worklist(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    columns = ["company_id", "churn_probability", "churn_risk_level", "primary_risk_driver", "recommendation"]
    return forecast.retention_worklist(_tables(spark, root), predict_churn(spark, root, as_of).select(*columns), as_of)


# Reports


def billing_reconciliation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return billing.billing_reconciliation(t.companies, t.subscriptions, t.subscription_events, as_of)


def revenue_cohort_retention(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return billing.revenue_cohort_retention(t.companies, t.subscription_events, as_of)


def _parts_by_receipt(log: DataFrame, parts: int) -> list[DataFrame]:
    """A usage log in parts of about equal size, in order of receipt."""
    received = F.unix_micros("received_at")
    cuts = log.agg(F.percentile_approx(received, [i / parts for i in range(1, parts)] or [0.5]).alias("c")).first()["c"]
    cuts = sorted(set(cuts or []))[: parts - 1]
    out = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        after = F.lit(True) if low is None else F.col("received_at") > F.timestamp_micros(F.lit(low))
        until = F.lit(True) if high is None else F.col("received_at") <= F.timestamp_micros(F.lit(high))
        out.append(log.where(after & until))
    return out


def account_daily_usage(spark: SparkSession, root: str, store: str | None = None, loads: int = 3) -> DataFrame:
    """The daily usage table after the log was added in ``loads`` parts of about equal size, in order of receipt."""
    target = store or fresh_run_dir(spark, "daily-usage")
    for part in _parts_by_receipt(_tables(spark, root).product_events, loads):
        daily_usage.add_usage_load(part, target)
    return daily_usage.account_daily_usage(spark, target)


def session_length_quantiles(spark: SparkSession, root: str, store: str | None = None, loads: int = 2) -> DataFrame:
    """Session lengths per day, week and month after the log was added in ``loads`` parts, in order of receipt."""
    target = store or fresh_run_dir(spark, "session-lengths")
    for part in _parts_by_receipt(_tables(spark, root).product_events, loads):
        session_lengths.add_session_lengths(part, target)
    return session_lengths.session_length_quantiles(spark, target)


def usage_breaks(spark: SparkSession, root: str, as_of=None, min_explained: float = 0.1) -> DataFrame:
    return breaks.usage_breaks(_tables(spark, root).product_events, as_of, min_explained)


def feature_overlap(spark: SparkSession, root: str) -> DataFrame:
    return feature_use.feature_overlap(_tables(spark, root).product_events)


def feature_paths(spark: SparkSession, root: str, as_of=None, first_day=feature_use.LOG_START, min_pct: float = 2) -> DataFrame:
    t = _tables(spark, root)
    return feature_use.feature_paths(t.companies, t.users, t.subscriptions, t.product_events, as_of, first_day, min_pct)


def plan_at_event(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return plan_usage.plan_at_event(t.product_events, t.subscription_events)


def active_users_any_range(spark: SparkSession, root: str, as_of=None, ranges=None, store: str | None = None) -> DataFrame:
    """Distinct active users per range of days; a given ``store`` answers without the usage log."""
    if store is None:
        store = fresh_run_dir(spark, "active-days")
        active_days.add_active_days(_tables(spark, root).product_events, store)
    return active_days.active_users(spark, store, active_days.month_ranges(as_of) if ranges is None else ranges)


def duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return duplicates.duplicate_accounts(t.companies, t.users)


def account_survival(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return survival.account_survival(t.companies, t.subscriptions, as_of)


def revenue_by_plan_series(spark: SparkSession, root: str, as_of=None, months: int = 12) -> DataFrame:
    return revenue.revenue_by_plan_series(_tables(spark, root).subscription_events, as_of, months)


def engagement_by_device(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    return engagement.engagement_by_device(_tables(spark, root).product_events, as_of, days)


def ticket_resolution_times(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return health.ticket_resolution_times(_tables(spark, root).support_tickets, as_of)


def account_health_history(spark: SparkSession, root: str) -> DataFrame:
    return health.account_health_history(spark.read.parquet(table_path(root, "customer_health_scores")))


# Streams


def _usage_log(root: str) -> str:
    """The usage log as a path pattern, which a file stream accepts for one file and for a folder."""
    return f"{root.rstrip('/')}/{{product_events.parquet}}"


def product_events_stream_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    out = target or fresh_run_dir(spark, "stream-ingest")
    return stream_ingest.product_events_stream_ingest(
        spark, _usage_log(root), t.users, t.companies, f"{out}/clean", f"{out}/quarantine", f"{out}/checkpoint"
    )


def daily_actives_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    out = target or fresh_run_dir(spark, "daily-actives")
    return daily_actives.daily_actives_stream(
        spark, _usage_log(root), f"{out}/state", f"{out}/daily", f"{out}/checkpoint"
    )


def usage_sessions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    out = target or fresh_run_dir(spark, "sessions")
    return sessions.usage_sessions(spark, _usage_log(root), f"{out}/store", f"{out}/checkpoint")


# Stored predictions and the views over them

def prediction_store(
    spark: SparkSession, root: str, types: tuple[str, ...], as_of=None, store: str | None = None
) -> str:
    """A prediction store holding the given types for ``root`` at ``as_of``.

    Types missing from ``store`` are computed and written, types already there are kept.
    Without ``store`` a fresh one is filled from the data as they are now. Only the models of
    the given types are fitted, side by side.
    """
    target = store or f"{fresh_run_dir(spark, 'predictions')}/store"
    missing = [kind for kind in types if not predictions.type_exists(spark, target, kind)]
    if missing:
        work = fresh_run_dir(spark, "prediction-run")
        tables = _tables(spark, root)
        feats = segmentation.stage_features(tables, as_of, work)
        models = {"segment": segmentation.segment_accounts, "churn_probability": churn_prediction.predict_churn}
        with ThreadPoolExecutor(len(missing)) as pool:
            runs = [pool.submit(models[kind], tables, target, work, as_of, features=feats) for kind in missing]
        for run in runs:
            run.result()
    return target


def _stored(spark: SparkSession, root: str, prediction_type: str, as_of=None, store: str | None = None) -> DataFrame:
    return predictions.stored_rows(spark, prediction_store(spark, root, (prediction_type,), as_of, store), prediction_type)


def write_predictions(spark: SparkSession, root: str, prediction_type: str = "segment", as_of=None, store: str | None = None) -> DataFrame:
    """Stored rows of one type after the segmentation and churn jobs wrote them."""
    return _stored(spark, root, prediction_type, as_of, store)


def read_predictions(spark: SparkSession, root: str, prediction_type: str = "churn_probability", as_of=None, store: str | None = None) -> DataFrame:
    return predictions.read_predictions(_stored(spark, root, prediction_type, as_of, store), prediction_type)


def _read_both(spark: SparkSession, root: str, as_of=None, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    target = prediction_store(spark, root, ("segment", "churn_probability"), as_of, store)
    seg = predictions.read_predictions(predictions.stored_rows(spark, target, "segment"), "segment")
    churn = predictions.read_predictions(predictions.stored_rows(spark, target, "churn_probability"), "churn_probability")
    return seg, churn


def company_profiles(spark: SparkSession, root: str, as_of=None, store: str | None = None) -> DataFrame:
    seg, churn = _read_both(spark, root, as_of, store)
    return profiles.company_profiles(_tables(spark, root), seg, churn, as_of)


def account_briefs(spark: SparkSession, root: str, as_of=None, store: str | None = None) -> DataFrame:
    return profiles.account_briefs(company_profiles(spark, root, as_of, store))


def churn_risk_ranking(
    spark: SparkSession, root: str, as_of=None, q: str = "", page: int = 1, page_size: int = 25,
    top_k: int | None = None, store: str | None = None,
) -> DataFrame:
    stored = read_predictions(spark, root, "churn_probability", as_of, store)
    return churn.churn_risk_ranking(stored, _tables(spark, root).companies, q, page, page_size, top_k)


def churn_risk_distribution(spark: SparkSession, root: str, as_of=None, store: str | None = None) -> DataFrame:
    stored = read_predictions(spark, root, "churn_probability", as_of, store)
    return churn.churn_risk_distribution(stored, _tables(spark, root).companies)


def segment_summary(spark: SparkSession, root: str, as_of=None, store: str | None = None) -> DataFrame:
    rows = predictions.read_predictions(
        _stored(spark, root, "segment", as_of, store), "segment", {c: "double" for c in SCORE_FEATURES}
    )
    return segments.segment_summary(rows)


# Steps over fitted values, run on this dataset's own fits


def _fitted_points(spark: SparkSession, root: str, as_of=None, restarts: int = 10):
    points = _active_points(spark, root, as_of).select("company_id", *SCORE_FEATURES)
    fit = segments.fit_kmeans(points, 4, 42, restarts)
    return points, fit, segments.centroid_frame(spark, fit.centroids)


def persona_labels(spark: SparkSession, root: str, as_of=None, restarts: int = 10) -> DataFrame:
    """Persona names of the four centroids fitted on the active accounts."""
    _, _, centroids = _fitted_points(spark, root, as_of, restarts)
    return segments.persona_labels(centroids)


def cluster_confidence(spark: SparkSession, root: str, as_of=None, restarts: int = 10) -> DataFrame:
    """Distances and confidence of each active account under the fitted k-means model."""
    points, fit, centroids = _fitted_points(spark, root, as_of, restarts)
    return segments.cluster_confidence(segments.assign_clusters(points, fit), centroids)


def _churn_run(spark: SparkSession, root: str, as_of=None):
    work = fresh_run_dir(spark, "churn-steps")
    feats = segmentation.stage_features(_tables(spark, root), as_of, work)
    return feats, churn_prediction.train_churn(feats)


def holdout_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Held-out accuracy, precision, recall and AUC of the evaluation model."""
    _, run = _churn_run(spark, root, as_of)
    return run.metrics


def churn_risk_level(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Risk band and stored value of every account's fitted churn probability."""
    _, run = _churn_run(spark, root, as_of)
    return churn.churn_risk_level(run.scored.select("company_id", run.scored["churn_probability"].alias("p")))


def churn_drivers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Top two churn drivers per active account, weighted by the final model's importances."""
    feats, run = _churn_run(spark, root, as_of)
    importances = churn.importance_frame(spark, churn.feature_importances(run.final))
    return churn.churn_drivers(feats, segments.population_averages(feats), importances)


def churn_action(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Retention action per active account from its fitted band and primary driver."""
    feats, run = _churn_run(spark, root, as_of)
    importances = churn.importance_frame(spark, churn.feature_importances(run.final))
    drivers = churn.churn_drivers(feats, segments.population_averages(feats), importances)
    banded = churn.churn_risk_level(run.scored.select("company_id", run.scored["churn_probability"].alias("p")))
    return churn.churn_action(drivers.join(banded.select("company_id", "churn_risk_level"), "company_id"))


def resolve_companies(spark: SparkSession, root: str, queries: DataFrame, query_col: str = "query") -> DataFrame:
    """Resolve a frame of typed names against this dataset's accounts."""
    return accounts.resolve_companies(_tables(spark, root).companies, queries, query_col)
