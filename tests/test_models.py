"""Segmentation and churn: golden rule cases, separable fixtures and model invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recurra.functions.rules import MODEL_FEATURES, SCORE_FEATURES
from recurra.functions.together import train
from recurra.operators import boosted_trees, churn, segments
from recurra.plans import churn_prediction

COORDS = "cluster_id int, usage double, adoption double, support double, revenue double, seat double"


def test_persona_labels_golden(spark):
    cents = spark.createDataFrame(
        [(0, 23.0, 22.0, 20.0, 21.0, 22.0), (1, 5.0, 5.0, 8.0, 5.0, 5.0), (2, 6.0, 6.0, 14.0, 24.0, 6.0),
         (3, 20.0, 19.0, 14.0, 7.0, 19.0)], COORDS)
    out = {r["cluster_id"]: r["segment_label"] for r in segments.persona_labels(cents).collect()}
    assert out == {0: "Power Users", 1: "At Risk", 2: "High Value, Low Engagement", 3: "Expansion Opportunity"}


def test_persona_labels_needs_four_centroids(spark):
    cents = spark.createDataFrame([(0, 1.0, 1.0, 1.0, 1.0, 1.0)], COORDS)
    with pytest.raises(Exception):
        segments.persona_labels(cents).collect()


def test_cluster_confidence_golden(spark):
    cents = spark.createDataFrame([(0, 0.0, 0.0, 0.0, 0.0, 0.0), (1, 10.0, 10.0, 10.0, 10.0, 10.0)], COORDS)
    pts = spark.createDataFrame(
        [(1, 0, 0.0, 0.0, 0.0, 0.0, 0.0), (2, 0, 5.0, 5.0, 5.0, 5.0, 5.0), (3, 0, 3.0, 4.0, 0.0, 0.0, 0.0)],
        "company_id bigint, cluster_id int, " + ", ".join(f"{c} double" for c in SCORE_FEATURES),
    )
    out = {r["company_id"]: r for r in segments.cluster_confidence(pts, cents).collect()}
    assert out[1]["confidence"] == 1.0 and out[2]["confidence"] == 0.0 and out[3]["d1"] == 5.0


def test_segment_drivers_golden(spark):
    feats = spark.createDataFrame(
        [(1, 15.0, 15.0, 20.0, 20.0, 10.0, 0.0, 0.0, True), (2, 15.0, 15.0, 10.0, 10.0, 20.0, 0.0, 0.0, True)],
        "company_id bigint, " + ", ".join(f"{c} double" for c in MODEL_FEATURES) + ", is_active boolean",
    )
    out = {r["company_id"]: r for r in segments.segment_drivers(feats, segments.population_averages(feats)).collect()}
    assert (out[1]["primary_driver"], out[1]["secondary_driver"]) == ("Low Support Burden", "High Plan Value")


def test_churn_drivers_and_actions_golden(spark):
    feats = spark.createDataFrame(
        [(1, 5.0, 15.0, 15.0, 15.0, 15.0, 300.0, 20.0, True), (2, 25.0, 15.0, 15.0, 15.0, 15.0, 300.0, 0.0, True)],
        "company_id bigint, " + ", ".join(f"{c} double" for c in MODEL_FEATURES) + ", is_active boolean",
    )
    imps = churn.importance_frame(spark, [0.3, 0.1, 0.1, 0.1, 0.1, 0.1, 0.2])
    out = {r["company_id"]: r for r in churn.churn_drivers(feats, segments.population_averages(feats), imps).collect()}
    assert (out[1]["primary_risk_driver"], out[1]["secondary_risk_driver"]) == ("Low Product Usage", "Inactive Recently")
    rows = spark.createDataFrame(
        [(1, "high", "Mystery"), (2, "medium", "Short Tenure"), (3, "low", "Low Product Usage"), (4, "high", None)],
        "company_id bigint, churn_risk_level string, primary_risk_driver string",
    )
    got = {r["company_id"]: r["recommendation"] for r in churn.churn_action(rows).collect()}
    assert got == {1: "urgent_account_review", 2: "onboarding", 3: "maintain", 4: "urgent_account_review"}


def test_churn_risk_level_bands_before_rounding(spark):
    rows = spark.createDataFrame([(1, 0.5), (2, 0.49), (3, 0.2), (4, 0.19), (5, 0.49996), (6, 0.53875)], "company_id bigint, p double")
    out = {r["company_id"]: r for r in churn.churn_risk_level(rows).collect()}
    assert [out[i]["churn_risk_level"] for i in range(1, 7)] == ["high", "medium", "medium", "low", "medium", "high"]
    assert str(out[5]["stored_probability"]) == "0.5000" and str(out[6]["stored_probability"]) == "0.5388"


def test_holdout_metrics_counts_ties_as_half(spark):
    rows = spark.createDataFrame(
        [(True, 0.9), (True, 0.4), (False, 0.4), (False, 0.1), (False, 0.6)], "churned boolean, churn_probability double"
    )
    r = churn.holdout_metrics(rows).first()
    assert r["rows"] == 5 and r["accuracy"] == 0.6 and r["precision"] == 0.5 and r["recall"] == 0.5
    assert r["auc"] == pytest.approx((1 + 1 + 1 + 0.5 + 1 + 0) / 6, abs=1e-12)
    single = churn.holdout_metrics(rows.where("churned")).first()
    assert single["auc"] is None and single["precision"] == 1.0


def test_stratified_split_is_exact_per_class_and_stable(spark):
    rows = spark.createDataFrame([(i, i % 3 == 0) for i in range(1, 502)], "company_id bigint, churned boolean")
    split = churn.stratified_split(rows, 0.2, 42)
    counts = {(r["churned"], r["split"]): r["n"] for r in split.groupBy("churned", "split").agg(F.count("*").alias("n")).collect()}
    assert counts[(True, "test")] == round(167 * 0.2) and counts[(False, "test")] == int(334 * 0.2 + 0.5)
    again = churn.stratified_split(rows.repartition(7), 0.2, 42)
    assert sorted(split.collect()) == sorted(again.collect())


def _pairs(spark):
    base = [(2.0, 2.0, 2.0, 2.0, 2.0), (20.0, 2.0, 2.0, 20.0, 2.0), (2.0, 20.0, 20.0, 2.0, 20.0), (20.0, 20.0, 20.0, 20.0, 20.0)]
    rows = []
    for i, b in enumerate(base):
        rows.append((2 * i + 1, *b))
        rows.append((2 * i + 2, *[v + 0.5 for v in b]))
    return spark.createDataFrame(rows, "company_id bigint, " + ", ".join(f"{c} double" for c in SCORE_FEATURES))


def test_kmeans_finds_the_four_pairs_and_is_repeatable(spark):
    pts = _pairs(spark)
    first = segments.kmeans_segments(pts)
    out = {r["company_id"]: r["cluster_id"] for r in first.collect()}
    assert len(set(out.values())) == 4
    assert all(out[2 * i + 1] == out[2 * i + 2] for i in range(4))
    again = {r["company_id"]: r["cluster_id"] for r in segments.kmeans_segments(pts).collect()}
    assert again == out
    sweep = {r["k"]: r["silhouette"] for r in segments.silhouette_sweep(pts).collect()}
    assert set(sweep) == {3, 4, 5, 6} and sweep[4] > 0.9


def test_churn_model_finds_the_feature_that_decides(spark):
    # Only recency decides; the other features run through their ranges in both classes.
    rows = [
        (i, *(float(i * k % 26) for k in (3, 5, 7, 9, 11)), float(i * 13 % 97), float(i), i >= 36) for i in range(60)
    ]
    training = spark.createDataFrame(
        rows, "company_id bigint, " + ", ".join(f"{c} double" for c in MODEL_FEATURES) + ", churned boolean"
    )
    fit = churn.fit_churn_model(training)
    probs = churn.churn_probabilities(training, fit)
    means = {r["churned"]: r["m"] for r in probs.groupBy("churned").agg(F.avg("churn_probability").alias("m")).collect()}
    assert means[True] > means[False]
    assert probs.where("churn_probability < 0 OR churn_probability > 1").count() == 0
    imps = churn.feature_importances(fit)
    assert abs(sum(v for _, _, v in imps) - 1.0) < 1e-9 and all(v >= 0 for _, _, v in imps)
    assert max(imps, key=lambda row: row[2])[1] == "recency_days"
    with pytest.raises(ValueError):
        churn.fit_churn_model(training.where("NOT churned"))


def test_fitted_step_jobs_on_the_smallest_dataset(spark):
    import os

    from recurra.plans import jobs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    labels = jobs.persona_labels(spark, root).collect()
    assert sorted(r["segment_label"] for r in labels) == sorted(
        ["Power Users", "Expansion Opportunity", "High Value, Low Engagement", "At Risk"]
    )
    conf = jobs.cluster_confidence(spark, root).collect()
    assert conf and all(0 <= r["confidence"] <= 1 and r["d1"] <= r["d2"] + 1e-9 for r in conf)
    metrics = jobs.holdout_metrics(spark, root).first()
    assert 0 <= metrics["accuracy"] <= 1 and metrics["rows"] > 0


def _accounts(spark, n):
    """Invented accounts whose churn depends on two features and some noise."""
    rng = np.random.default_rng(1)
    x = rng.random((n, len(MODEL_FEATURES))).round(3) * 25
    churned = x[:, 0] + x[:, 6] + rng.normal(0, 4, n) > 25
    rows = [(i, *map(float, row), bool(c)) for i, (row, c) in enumerate(zip(x, churned))]
    return spark.createDataFrame(rows, "company_id bigint, " + ", ".join(f"{c} double" for c in MODEL_FEATURES) + ", churned boolean").cache()


def _jobs(spark, group, step):
    """Number of Spark jobs that a step starts."""
    spark.sparkContext.setJobGroup(group, group)
    step()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_boosted_trees_equal_mllibs_in_a_handful_of_jobs(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    training = _accounts(spark, 1500)
    fits = []
    assert _jobs(spark, "boosting", lambda: fits.append(churn.fit_churn_model(training, rounds=8))) < 10
    vectors = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features").transform(training.withColumn("label", F.col("churned").cast("double")))
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, lossType="logistic").fit(vectors)
    other = model.transform(vectors).select("company_id", vector_to_array("probability")[1].alias("p"))
    both = churn.score_churn(fits[0], training).join(other, "company_id")
    assert both.count() == 1500 and both.where("abs(churn_probability - p) > 1e-6").count() == 0


def test_boosted_trees_are_the_same_from_several_tasks(spark):
    training = _accounts(spark, 12_000)
    one, several = (
        boosted_trees.fit_boosted_trees(training, MODEL_FEATURES, "churned", 2, 2, 0.3, rows_per_task=size) for size in (20_000, 5_000)
    )
    for name in ("feature", "threshold", "leaf"):
        assert np.array_equal(getattr(one, name), getattr(several, name))


def test_kmeans_moves_all_restarts_in_one_job(spark):
    points = _accounts(spark, 1500)
    fit = segments.fit_kmeans(points, restarts=2)
    several = segments.fit_kmeans(points, restarts=2, max_iter=4, rows_per_task=800)
    one = segments.fit_kmeans(points, restarts=2, max_iter=4)
    assert np.allclose(several.centroids, one.centroids) and several.inertia == pytest.approx(one.inertia) and fit.inertia <= one.inertia
    members = segments.assign_clusters(points, fit).groupBy("cluster_id").agg(*(F.avg(c) for c in SCORE_FEATURES)).collect()
    assert all(np.allclose(row[1:], fit.centroids[row[0]]) for row in members) and len(members) == 4
    # Choosing first centres takes some jobs, moving them only one more.
    few, many = (_jobs(spark, f"kmeans-{n}", lambda: segments.fit_kmeans(points, restarts=1, max_iter=n)) for n in (1, 300))
    assert few == many


def test_training_deals_rows_to_tasks_of_bounded_size(spark):
    # More tasks than the session has cores; each change is seen by all later steps.
    def loop(training):
        sizes = training.total(lambda rows: np.array([[1, len(rows) <= 110, rows.sum()]]))
        for _ in range(45):
            training.change(lambda rows, more: rows + more, 1)
        return np.concatenate([sizes, training.total(lambda rows: np.array([[1, len(rows) <= 110, rows.sum()]]))])

    rows = spark.range(1000).select(F.col("id").cast("double"))
    assert train(rows, 1000, loop, rows_per_task=100).tolist() == [[10, 10, 499_500], [10, 10, 499_500 + 45_000]]
    assert train(rows, 1000, loop).tolist() == [[1, 0, 499_500], [1, 0, 499_500 + 45_000]]


def test_evaluation_rows_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(churned):
        seen.add(1)
        return not churned

    features = _accounts(spark, 300).withColumn("is_active", counted("churned"))
    assert churn_prediction.train_churn(features, rounds=1).metrics.first()["rows"] == 60
    # The final fit and the split read the accounts, evaluation steps don't.
    assert seen.value <= 8 * 300


def test_training_steps_repeat_few_earlier_changes(spark):
    made = spark.sparkContext.accumulator(0)

    def change(rows):
        made.add(1)
        return rows + 1

    def loop(training):
        for _ in range(60):
            training.change(change)
            total = training.total(lambda rows: np.array([[rows.sum()]]))
        return total

    rows = spark.range(8).select(F.col("id").cast("double"))
    assert train(rows, 8, loop, rows_per_task=2).tolist() == [[28 + 8 * 60]]
    assert made.value <= 4 * 60 * 7


def test_cluster_sums_give_each_point_to_the_first_nearest_centre():
    points = np.random.default_rng(2).integers(0, 5, (7_000, 2)).astype(float)  # many lie halfway between centres
    centres = np.array([[[0, 0], [1, 1]], [[4, 4], [3, 1]], [[4, 0], [1, 1]]], float)  # three centres of two starts
    sums = segments._cluster_sums(points, centres).reshape(3, 2, 3)
    for start in range(2):
        nearest = np.argmin([((points - c) ** 2).sum(axis=1) for c in centres[:, start]], axis=0)
        for i in range(3):
            own = points[nearest == i]
            assert sums[i, start].tolist() == [*own.sum(axis=0), len(own)]
