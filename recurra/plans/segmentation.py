"""Segment active accounts into four personas and store one prediction per account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf
from recurra.functions.rules import SCORE_FEATURES
from recurra.operators.health import account_features
from recurra.operators.segments import (
    assign_clusters,
    centroid_frame,
    cluster_confidence,
    fit_kmeans,
    persona_labels,
    population_averages,
    segment_drivers,
)
from recurra.sources.commits import new_run_id
from recurra.sources.predictions import write_predictions
from recurra.sources.tables import Tables

ALGORITHM = "spark-mllib-kmeans"
SEGMENT_COLUMNS = [
    "company_id", "cluster_id", *SCORE_FEATURES, "segment_label", "distance", "confidence", "primary_driver", "secondary_driver",
]


def stage_features(tables: Tables, as_of, work_dir: str) -> DataFrame:
    """Write the account feature table to a new folder under ``work_dir`` and read it back.

    Model fitting runs many jobs over these rows; reading a written table keeps
    each job's lineage short and makes a lost executor cost one re-read.
    """
    path = f"{work_dir}/account_features-{new_run_id()}"
    account_features(tables, as_of).orderBy("company_id").write.parquet(path)
    return tables.spark.read.parquet(path)


def segment_accounts(
    tables: Tables,
    store: str,
    work_dir: str,
    as_of=None,
    model_version: str = "segment-v1",
    k: int = 4,
    seed: int = 42,
    restarts: int = 10,
    refresh: bool = False,
    features: DataFrame | None = None,
) -> DataFrame:
    """Cluster active accounts, name personas, explain each account, store predictions."""
    as_of = AsOf.of(as_of)
    spark = tables.spark
    feats = features if features is not None else stage_features(tables, as_of, work_dir)
    points = feats.where("is_active").select("company_id", *SCORE_FEATURES)
    n_points = points.count()
    if n_points < k:
        raise ValueError(f"segmentation needs at least {k} active accounts, found {n_points}")
    fit = fit_kmeans(points, k, seed, restarts)
    centroids = centroid_frame(spark, fit.centroids)
    assigned = assign_clusters(points, fit)
    used = assigned.select("cluster_id").distinct().count()
    if used < k:
        raise RuntimeError(f"k-means produced {used} non-empty clusters, expected {k}")
    labels = persona_labels(centroids).select("cluster_id", "segment_label")
    confidence = cluster_confidence(assigned, centroids).select(
        "company_id", F.col("d1").alias("distance"), "confidence"
    )
    drivers = segment_drivers(feats, population_averages(feats))
    rows = (
        assigned.join(F.broadcast(labels), "cluster_id")
        .join(confidence, "company_id")
        .join(drivers, "company_id")
        .select(*SEGMENT_COLUMNS)
    )
    path = f"{work_dir}/segments-{new_run_id()}"
    rows.write.parquet(path)
    result = spark.read.parquet(path)
    if result.count() != n_points:
        raise RuntimeError("an active account was left without a segment")
    meta = [
        F.lit(ALGORITHM).alias("algorithm"),
        F.lit(model_version).alias("model_version"),
        F.lit(seed).alias("seed"),
        F.lit(dt.datetime.now(dt.timezone.utc).isoformat()).alias("created_at"),
    ]
    payload = result.select(
        "company_id", "segment_label", "cluster_id", *SCORE_FEATURES, "distance", "confidence",
        "primary_driver", "secondary_driver", *meta,
    )
    write_predictions(payload, store, "segment", as_of.day, model_version, refresh=refresh)
    return result
