"""Train the churn model, score and explain active accounts, store one prediction each."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf
from recurra.functions.frames import with_one_row
from recurra.functions.rules import MODEL_FEATURES
from recurra.operators.boosted_trees import BoostedTrees
from recurra.operators.churn import (
    churn_action_of,
    churn_drivers,
    churn_risk_level_of,
    churn_training_set,
    feature_importances,
    fit_churn_model,
    holdout_metrics,
    importance_frame,
    score_churn,
    stratified_split,
)
from recurra.operators.segments import population_averages
from recurra.sources.commits import new_run_id
from recurra.plans.segmentation import stage_features
from recurra.sources.predictions import write_predictions
from recurra.sources.staging import stored
from recurra.sources.tables import Tables

ALGORITHM = "boosted-trees"
CHURN_COLUMNS = [
    "company_id", "churn_probability", "churn_risk_level", "primary_risk_driver", "secondary_risk_driver",
    "recommendation", "accuracy", "precision", "recall", "auc",
]


@dataclass
class ChurnRun:
    training: DataFrame
    split: DataFrame
    evaluation: BoostedTrees
    final: BoostedTrees
    metrics: DataFrame
    scored: DataFrame


def train_churn(features: DataFrame, rounds: int = 100, depth: int = 4, step: float = 0.3, seed: int = 42) -> ChurnRun:
    """Split, fit the evaluation model, measure it on held-out rows, refit on all rows, score all."""
    training = churn_training_set(features)
    split = stratified_split(training, 0.2, seed)

    def evaluate() -> tuple[BoostedTrees, DataFrame]:
        # Written once: the fit and the metrics read these rows several times.
        labelled = stored(training.join(split.select("company_id", "split"), "company_id"), "churn-split")
        fit = fit_churn_model(labelled.where(F.col("split") == "train").drop("split"), rounds, depth, step)
        return fit, holdout_metrics(score_churn(fit, labelled.where(F.col("split") == "test").drop("split")))

    # The evaluation and the final fit are independent: run them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        evaluating = pool.submit(evaluate)
        finishing = pool.submit(fit_churn_model, training, rounds, depth, step)
        (evaluation, metrics), final = evaluating.result(), finishing.result()
    scored = score_churn(final, training)
    return ChurnRun(training, split, evaluation, final, metrics, scored)


def predict_churn(
    tables: Tables,
    store: str,
    work_dir: str,
    as_of=None,
    model_version: str = "churn-v1",
    rounds: int = 100,
    depth: int = 4,
    seed: int = 42,
    refresh: bool = False,
    features: DataFrame | None = None,
) -> DataFrame:
    """Churn probability, band, two drivers and action for every active account."""
    as_of = AsOf.of(as_of)
    spark = tables.spark
    feats = features if features is not None else stage_features(tables, as_of, work_dir)
    run = train_churn(feats, rounds, depth, 0.3, seed)
    importances = importance_frame(spark, feature_importances(run.final))
    drivers = churn_drivers(feats, population_averages(feats), importances)
    active = feats.where("is_active").select("company_id", *MODEL_FEATURES)
    scored = run.scored.select("company_id", "churn_probability")
    rows = active.join(scored, "company_id", "left").join(drivers, "company_id", "left")
    level = churn_risk_level_of(F.col("churn_probability"))
    rows = rows.withColumn("churn_risk_level", level).withColumn(
        "recommendation", churn_action_of(F.col("churn_risk_level"), F.col("primary_risk_driver"))
    )
    rows = with_one_row(rows, run.metrics.drop("rows"))
    path = f"{work_dir}/churn-{new_run_id()}"
    rows.write.parquet(path)
    result = spark.read.parquet(path)
    if result.where(F.col("churn_probability").isNull()).limit(1).count():
        raise RuntimeError("an active account was left without a churn probability")
    payload = result.select(
        "company_id", "churn_probability", "recommendation", *MODEL_FEATURES, "churn_risk_level",
        "primary_risk_driver", "secondary_risk_driver",
        F.lit(ALGORITHM).alias("algorithm"), F.lit(model_version).alias("model_version"), F.lit(seed).alias("seed"),
        "accuracy", "precision", "recall", "auc",
    )
    write_predictions(payload, store, "churn_probability", as_of.day, model_version, refresh=refresh)
    return result.select(*CHURN_COLUMNS)
