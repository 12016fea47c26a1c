"""Churn prediction: training rows, stratified split, boosted trees, metrics and explanations.

Trees are fitted by :mod:`recurra.operators.boosted_trees`. The driver only receives the
model, seven importances and four metric scalars; every per-account step is a
column expression over the scored frame.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.frames import top_two, with_one_row
from recurra.functions.rules import CHURN_DRIVER_LABELS, CHURN_FALLBACK_TOPIC, CHURN_TOPICS, MODEL_FEATURES, lookup
from recurra.operators.boosted_trees import BoostedTrees, fit_boosted_trees
from recurra.operators.segments import averages_row


def churn_training_set(features: DataFrame) -> DataFrame:
    """Every account with its seven features and ``churned = not is_active``."""
    return features.select("company_id", *[F.col(c).cast("double") for c in MODEL_FEATURES], (~F.col("is_active")).alias("churned"))


def _uniform(seed: int):
    """A uniform value in [0, 1) that depends only on the seed and company id."""
    bits = F.xxhash64(F.lit(seed), F.col("company_id")).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / float(1 << 53)


def stratified_split(training: DataFrame, test_fraction: float = 0.2, seed: int = 42, slots: int = 4096) -> DataFrame:
    """Exactly ``round(n * test_fraction)`` rows of each class go to ``test``.

    Rows are ordered within a class by a seeded hash of company_id (then id). The hash
    range is cut into equal slots, and counts per slot tell how many test rows each one
    holds, so rows are ranked within a slot only and no task sorts a whole class.
    """
    rows = training.select("company_id", "churned").withColumn("u", _uniform(seed))
    rows = rows.withColumn("slot", F.floor(F.col("u") * slots))
    whole = Window.partitionBy("churned")
    wanted = F.floor(F.sum("n").over(whole) * test_fraction + 0.5)
    before = F.sum("n").over(whole.orderBy("slot")) - F.col("n")
    # At most ``slots`` rows per class reach this window.
    sizes = rows.groupBy("churned", "slot").agg(F.count(F.lit(1)).alias("n")).select("churned", "slot", (wanted - before).alias("tests"))
    place = F.row_number().over(Window.partitionBy("churned", "slot").orderBy("u", "company_id"))
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(sizes), ["churned", "slot"])
        .select("company_id", "churned", F.when(F.col("place") <= F.col("tests"), "test").otherwise("train").alias("split"))
    )


def fit_churn_model(training: DataFrame, rounds: int = 100, depth: int = 4, step: float = 0.3) -> BoostedTrees:
    """Fit boosted trees for binary log loss on labelled training rows."""
    labels = training.agg(F.count_if("churned").alias("pos"), F.count_if(~F.col("churned")).alias("neg")).first()
    if not labels["pos"] or not labels["neg"]:
        raise ValueError("churn training needs both churned and active accounts")
    return fit_boosted_trees(training, MODEL_FEATURES, "churned", rounds, depth, step)


def score_churn(fit: BoostedTrees, rows: DataFrame) -> DataFrame:
    """Attach ``churn_probability`` (the model's probability of churned)."""

    @F.pandas_udf("double")
    def probability(*features: pd.Series) -> pd.Series:
        return pd.Series(fit.probability(np.column_stack(features)))

    return rows.withColumn("churn_probability", probability(*(F.col(c).cast("double") for c in MODEL_FEATURES)))


def churn_probabilities(training: DataFrame, fit: BoostedTrees) -> DataFrame:
    return score_churn(fit, training).select("company_id", "churned", "churn_probability")


def holdout_metrics(held_out: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall at ``p > threshold`` and exact ROC AUC (ties count half).

    ``held_out`` has churned and churn_probability. AUC comes from MLlib's exact
    (unbinned) ROC curve, computed by a distributed sort of the scores.
    """
    predicted = F.col("churn_probability") > threshold
    actual = F.col("churned")
    counts = held_out.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(predicted == actual).alias("correct"),
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted).alias("pp"),
        F.count_if(actual).alias("ap"),
    )
    c = counts.first()
    both = c["ap"] > 0 and c["ap"] < c["rows"]
    auc = None
    if both:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="churn_probability", labelCol="label", metricName="areaUnderROC", numBins=0
        )
        auc = float(evaluator.evaluate(held_out.select("churn_probability", actual.cast("double").alias("label"))))
    spark = held_out.sparkSession

    def frac(a, b):
        return float(a) / float(b) if b else 0.0

    return spark.createDataFrame(
        [(int(c["rows"]), frac(c["correct"], c["rows"]), frac(c["tp"], c["pp"]), frac(c["tp"], c["ap"]), auc)],
        "rows bigint, accuracy double, precision double, recall double, auc double",
    )


def feature_importances(fit: BoostedTrees) -> list[tuple[int, str, float]]:
    total = sum(fit.importances)
    values = [v / total if total else 0.0 for v in fit.importances]
    return [(i + 1, name, values[i]) for i, name in enumerate(MODEL_FEATURES)]


def importance_frame(spark, importances) -> DataFrame:
    """Seven (position, feature, importance) rows from a list of seven values or tuples."""
    if importances and not isinstance(importances[0], tuple):
        importances = [(i + 1, name, float(v)) for i, (name, v) in enumerate(zip(MODEL_FEATURES, importances))]
    return spark.createDataFrame(importances, "position int, feature string, importance double")


def churn_risk_level_of(p):
    return F.when(p >= 0.5, "high").when(p >= 0.2, "medium").otherwise("low")


def churn_risk_level(probabilities: DataFrame, col: str = "p") -> DataFrame:
    """Band the unrounded probability; store it rounded to 4 places (halves away from zero).

    Rounding applies to the decimal the probability prints as, so 0.53875 stores
    as 0.5388 although its binary value lies a hair below the half.
    """
    p = F.col(col)
    return probabilities.select(
        "company_id",
        p.alias("p"),
        churn_risk_level_of(p).alias("churn_risk_level"),
        F.round(p, 4).cast("decimal(5,4)").alias("stored_probability"),
    )


def churn_drivers(features: DataFrame, averages: DataFrame, importances: DataFrame) -> DataFrame:
    """Per active account, the two features contributing most to churn risk."""
    weights = importances.agg(
        *[F.max(F.when(F.col("feature") == c, F.col("importance"))).alias(f"w_{c}") for c in MODEL_FEATURES]
    )
    active = features.where(F.col("is_active"))
    joined = with_one_row(with_one_row(active, averages_row(averages)), weights)
    contributions = []
    for c in MODEL_FEATURES:
        gap = (F.col(c) - F.col(f"mean_{c}")) if c == "recency_days" else (F.col(f"mean_{c}") - F.col(c))
        contributions.append(gap * F.coalesce(F.col(f"w_{c}"), F.lit(0.0)))
    top = top_two(contributions, CHURN_DRIVER_LABELS)
    return joined.select("company_id", top[0].alias("primary_risk_driver"), top[1].alias("secondary_risk_driver"))


def churn_action_of(level, driver):
    topic = lookup(CHURN_TOPICS, driver, CHURN_FALLBACK_TOPIC)
    return (
        F.when(level == "low", "maintain")
        .when(level == "medium", topic)
        .otherwise(F.concat(F.lit("urgent_"), topic))
    )


def churn_action(rows: DataFrame) -> DataFrame:
    """Recommended retention action from risk band and primary driver."""
    return rows.select("company_id", churn_action_of(F.col("churn_risk_level"), F.col("primary_risk_driver")).alias("recommendation"))


def churn_risk_distribution(predictions: DataFrame, companies: DataFrame) -> DataFrame:
    """Counts and shares of stored churn predictions per band, for known companies only."""
    known = predictions.join(companies.select(F.col("id").alias("company_id")), "company_id", "left_semi")
    level = F.col("churn_risk_level")
    counts = known.agg(
        F.count_if(level == "high").alias("high"),
        F.count_if(level == "medium").alias("medium"),
        F.count_if(level == "low").alias("low"),
    ).withColumn("total", F.col("high") + F.col("medium") + F.col("low"))

    def share(c):
        return F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col(c) / F.col("total") * 100.0)

    return counts.select("high", "medium", "low", "total", *[share(c).alias(f"{c}_pct") for c in ["high", "medium", "low"]])


def churn_risk_ranking(
    predictions: DataFrame, companies: DataFrame, q: str = "", page: int = 1, page_size: int = 25, top_k: int | None = None
) -> DataFrame:
    """Stored churn predictions by probability (highest first, then id), searched and paged.

    ``rank`` is the position in the whole ordered list of matching accounts: the
    count of matching rows ahead of the row, found with a distributed numbering.
    """
    from recurra.operators.accounts import name_filter, page_bounds

    joined = predictions.join(companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name")), "company_id")
    predicate = name_filter("company_name", q)
    if predicate is not None:
        joined = joined.where(predicate)
    if top_k is not None:
        start, size = 0, min(50, max(1, int(top_k)))
    else:
        page, size = page_bounds(page, page_size)
        start = size * (page - 1)
    total = joined.agg(F.count(F.lit(1)).alias("total"))
    ordered = joined.select(
        "company_id",
        "company_name",
        F.col("churn_probability").cast("double").alias("churn_probability"),
        "churn_risk_level",
        F.col("primary_driver").alias("primary_risk_driver"),
        "recommendation",
    )
    ordered = ordered.orderBy(F.desc("churn_probability"), F.asc("company_id")).offset(start).limit(size)
    # Only the requested page (<= 100 rows) is numbered here.
    rank = (F.row_number().over(Window.orderBy(F.desc("churn_probability"), F.asc("company_id"))) + F.lit(start)).cast("bigint")
    out = with_one_row(ordered.withColumn("rank", rank), total)
    return out.select(
        "rank", "company_id", "company_name", "churn_probability", "churn_risk_level", "primary_risk_driver", "recommendation", "total"
    ).orderBy("rank")
