"""Segmentation: k-means personas on the five health scores, with explanations.

MLlib chooses the first centres and a training loop over tasks moves them; only the
k centroids (k x 5 doubles) ever reach the driver. Every step after the fit takes centroids as a small frame,
broadcast onto the accounts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurra.functions.frames import top_two, with_one_row
from recurra.functions.rules import MODEL_FEATURES, PERSONAS, SCORE_FEATURES, SEGMENT_DRIVER_LABELS
from recurra.functions.together import ROWS_PER_TASK, Training, train

CENTROID_COLS = ["c_usage", "c_adoption", "c_support", "c_revenue", "c_seat"]


@dataclass
class KMeansFit:
    seed: int
    inertia: float
    centroids: list[list[float]]


#: Points whose distances are held in memory at once.
BLOCK_POINTS = 5_000


def _cluster_sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Sums and numbers of the points nearest to each centre; ``centres`` has k rows of one centre per start."""
    k, n, width = centres.shape
    flat = centres.reshape(-1, width)
    sums = np.zeros((k, n, width + 1))
    for at in range(0, len(x), BLOCK_POINTS):
        block = x[at:at + BLOCK_POINTS]
        away = ((flat**2).sum(axis=1)[:, None] - 2 * flat @ block.T).reshape(k, n, -1)
        least, free = away.min(axis=0), np.ones((n, len(block)), bool)
        counted = np.column_stack([block, np.ones(len(block))])
        for i in range(k):  # the first of equally near centres gets the point
            own = free & (away[i] == least)
            free &= ~own
            sums[i] += own.astype(float) @ counted
    return sums.reshape(-1, width + 1)


def _inertia(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    inertia = np.zeros(len(starts))
    for at in range(0, len(x), BLOCK_POINTS):
        block = x[at:at + BLOCK_POINTS]
        for i, centres in enumerate(starts):
            inertia[i] += np.min([((block - c) ** 2).sum(axis=1) for c in centres], axis=0).sum()
    return inertia


def _settle(training: Training, starts: np.ndarray, max_iter: int) -> np.ndarray:
    """Move each start's centres to the means of their points until none moves; per start its inertia and centres.

    All starts advance side by side, so a step adds up their sums at once. A centre that
    loses all its points stays where it is.
    """
    starts, (n, k, width) = starts.copy(), starts.shape
    moving = np.arange(n)
    for _ in range(max_iter):
        centres = starts[moving].swapaxes(0, 1)
        sums = training.total(_cluster_sums, centres).reshape(k, -1, width + 1)
        held = sums[:, :, -1:]
        means = np.where(held > 0, sums[:, :, :-1] / np.maximum(held, 1), centres)
        starts[moving] = means.swapaxes(0, 1)
        moving = moving[(means != centres).any(axis=(0, 2))]
        if not len(moving):
            break
    return np.column_stack([training.total(_inertia, starts), starts.reshape(n, -1)])


def fit_kmeans(
    points: DataFrame,
    k: int = 4,
    seed: int = 42,
    restarts: int = 10,
    max_iter: int = 300,
    parallelism: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> KMeansFit:
    """Fit k-means ``restarts`` times (seeds ``seed .. seed+restarts-1``), keep the lowest inertia.

    ``points`` needs the five score columns. MLlib chooses the first centres of each restart
    (k-means||), in concurrent Spark jobs over one cached vector frame, up to ``parallelism`` at
    a time (by default the cluster's default parallelism). One training loop then moves the
    centres of all restarts. It stops only when no centre moves, so the kept centres are the
    means of their members.
    """
    vectors = VectorAssembler(inputCols=SCORE_FEATURES, outputCol="features").transform(points).select("features").cache()
    try:
        def first_centres(s: int) -> np.ndarray:
            km = KMeans(k=k, seed=s, maxIter=0, initMode="k-means||", featuresCol="features")
            return np.array(km.fit(vectors).clusterCenters())

        seeds = list(range(seed, seed + restarts))
        workers = parallelism or points.sparkSession.sparkContext.defaultParallelism
        with ThreadPoolExecutor(max_workers=max(1, min(workers, restarts))) as pool:
            starts = list(pool.map(first_centres, seeds))
        n_points = vectors.count()
    finally:
        vectors.unpersist()
    # Points with few distinct values have fewer centres in some restarts; a repeated centre gets no points.
    starts = np.stack([np.concatenate([c, np.repeat(c[-1:], k - len(c), axis=0)]) for c in starts])
    scores = points.select(*(F.col(c).cast("double") for c in SCORE_FEATURES))
    settled = train(scores, n_points, lambda training: _settle(training, starts, max_iter), rows_per_task)
    best = min(range(restarts), key=lambda i: (settled[i, 0], i))
    centres = settled[best, 1:].reshape(k, -1)[: len(np.unique(starts[best], axis=0))]
    return KMeansFit(seeds[best], float(settled[best, 0]), centres.tolist())


def centroid_frame(spark, centroids: list[list[float]]) -> DataFrame:
    """Centroids as a frame: cluster_id plus the five coordinates (usage .. seat)."""
    rows = [(i, *map(float, c)) for i, c in enumerate(centroids)]
    schema = T.StructType(
        [T.StructField("cluster_id", T.IntegerType(), False)]
        + [T.StructField(name, T.DoubleType(), False) for name in ["usage", "adoption", "support", "revenue", "seat"]]
    )
    return spark.createDataFrame(rows, schema)


def assign_clusters(points: DataFrame, fit: KMeansFit) -> DataFrame:
    """Attach ``cluster_id`` (nearest centroid, the first of equally near ones) to each point."""
    away = [sum((F.col(c) - v) * (F.col(c) - v) for c, v in zip(SCORE_FEATURES, centre)) for centre in fit.centroids]
    nearest = F.array_min(F.array(*(F.struct(d.alias("away"), F.lit(i).alias("cluster_id")) for i, d in enumerate(away))))
    return points.withColumn("cluster_id", nearest["cluster_id"])


def kmeans_segments(points: DataFrame, k: int = 4, seed: int = 42, restarts: int = 10) -> DataFrame:
    """Assignments with the kept model's centroid coordinates and inertia."""
    if points.limit(k).count() < k:
        raise ValueError(f"k-means needs at least {k} accounts")
    fit = fit_kmeans(points, k, seed, restarts)
    cents = centroid_frame(points.sparkSession, fit.centroids).select(
        "cluster_id", *[F.col(src).alias(dst) for src, dst in zip(["usage", "adoption", "support", "revenue", "seat"], CENTROID_COLS)]
    )
    assigned = assign_clusters(points, fit).select("company_id", "cluster_id")
    return assigned.join(F.broadcast(cents), "cluster_id").select(
        "company_id", "cluster_id", *CENTROID_COLS, F.lit(fit.inertia).alias("inertia")
    )


#: Width of the cells, in score points, that accounts are grouped into for the silhouette.
CELL_POINTS = 2.5


def silhouette(assigned: DataFrame, cell_points: float = CELL_POINTS) -> float:
    """Mean Euclidean silhouette of clustered points (a point alone in its cluster scores 0).

    The accounts of each cluster are summed up in cells of a fixed width per score. The
    distance between points of two cells is taken as the root of the squared distance of
    the cell means plus both variances, so every account counts and the work depends on the
    range of the scores, not on the number of accounts.
    """
    cell = [F.floor(F.col(c) / cell_points).alias(f"cell_{c}") for c in SCORE_FEATURES]
    spread = sum((F.var_pop(c) for c in SCORE_FEATURES), F.lit(0.0))
    means = [F.avg(c).alias(c) for c in SCORE_FEATURES]
    # At most one row per cluster and cell of the score range.
    cells = assigned.groupBy("cluster_id", *cell).agg(F.count(F.lit(1)).alias("n"), spread.alias("spread"), *means)
    table = cells.select("cluster_id", "n", "spread", *SCORE_FEATURES).toPandas()
    if table["cluster_id"].nunique() < 2:
        return 0.0
    spark = assigned.sparkSession
    shared = spark.sparkContext.broadcast(
        tuple(table[c].to_numpy(dtype=float) for c in ("cluster_id", "n", "spread")) + (table[SCORE_FEATURES].to_numpy(dtype=float),)
    )

    def score(batches):
        cluster, n, spread, x = shared.value
        clusters = np.unique(cluster)
        sizes = np.array([n[cluster == c].sum() for c in clusters])
        for batch in batches:
            out = np.zeros(len(batch))
            for row, i in enumerate(batch["id"].to_numpy()):
                away = np.sqrt(((x - x[i]) ** 2).sum(axis=1) + spread + spread[i])
                weight = n.copy()
                weight[i] -= 1
                if n[i] > 1:  # two different points of one cell
                    away[i] = np.sqrt(2 * spread[i] * n[i] / (n[i] - 1))
                total = np.array([(away * weight)[cluster == c].sum() for c in clusters])
                own = clusters == cluster[i]
                if sizes[own][0] > 1:
                    a, b = total[own][0] / (sizes[own][0] - 1), (total / sizes)[~own].min()
                    out[row] = n[i] * (b - a) / max(a, b) if max(a, b) > 0 else 0.0
            yield pd.DataFrame({"s": out})

    value = spark.range(len(table)).mapInPandas(score, "s double").agg(F.sum("s")).first()[0]
    shared.unpersist()
    return float(value / table["n"].sum())


def silhouette_sweep(points: DataFrame, ks=(3, 4, 5, 6), seed: int = 42, restarts: int = 10) -> DataFrame:
    """Mean silhouette and inertia for each k with more points than k; reporting only."""
    spark = points.sparkSession
    cached = points.select("company_id", *SCORE_FEATURES).cache()
    n = cached.count()
    rows = []
    try:
        for k in ks:
            if n <= k:
                continue
            fit = fit_kmeans(cached, k, seed, restarts)
            assigned = assign_clusters(cached, fit)
            rows.append((int(k), silhouette(assigned), fit.inertia))
    finally:
        cached.unpersist()
    schema = "k int, silhouette double, inertia double"
    return spark.createDataFrame(rows, schema)


def persona_labels(centroids: DataFrame) -> DataFrame:
    """Name exactly four centroids: Power Users, At Risk, and the two middle personas.

    ``centroids`` has cluster_id and usage, adoption, support, revenue, seat.
    """
    total = F.col("usage") + F.col("adoption") + F.col("support") + F.col("revenue") + F.col("seat")
    gap = F.col("revenue") - (F.col("usage") + F.col("adoption") + F.col("seat")) / 3.0
    # Exactly four centroids are required (checked below), so the window is tiny.
    ranked = centroids.select(
        "cluster_id", total.alias("total"), gap.alias("gap"), "revenue"
    ).withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("cluster_id"))).cast("int"))
    middle = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("rank") == 2, F.col("gap"))).alias("g2"),
        F.max(F.when(F.col("rank") == 3, F.col("gap"))).alias("g3"),
        F.max(F.when(F.col("rank") == 2, F.col("revenue"))).alias("r2"),
        F.max(F.when(F.col("rank") == 3, F.col("revenue"))).alias("r3"),
    )
    second_is_value = (F.col("g2") > F.col("g3")) | ((F.col("g2") == F.col("g3")) & (F.col("r2") >= F.col("r3")))
    label = (
        F.when(F.col("n") != 4, F.raise_error(F.lit("persona labels need exactly four centroids")))
        .when(F.col("rank") == 1, PERSONAS[0])
        .when(F.col("rank") == 4, PERSONAS[3])
        .when((F.col("rank") == 2) == second_is_value, PERSONAS[2])
        .otherwise(PERSONAS[1])
    )
    return with_one_row(ranked, middle).select("cluster_id", "total", "rank", label.cast("string").alias("segment_label"))


def cluster_confidence(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Distance to the own centroid, to the nearest other, and the margin-based confidence.

    ``points``: company_id, cluster_id and the five scores. ``centroids``: the
    centroid frame (at most a handful of rows), collapsed into one broadcast array.
    """
    coords = ["usage", "adoption", "support", "revenue", "seat"]
    table = centroids.agg(F.collect_list(F.struct("cluster_id", F.array(*coords).alias("c"))).alias("cents"))
    x = F.array(*[F.col(c) for c in SCORE_FEATURES])

    def dist(c):
        return F.sqrt(F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v))

    joined = with_one_row(points.select("company_id", "cluster_id", *SCORE_FEATURES), table)
    own = F.filter("cents", lambda e: e["cluster_id"] == F.col("cluster_id"))
    other = F.filter("cents", lambda e: e["cluster_id"] != F.col("cluster_id"))
    d1 = F.when(F.size(own) == 0, F.raise_error(F.concat(F.lit("no centroid for cluster "), F.col("cluster_id").cast("string")))).otherwise(
        dist(own[0]["c"])
    )
    d2 = F.array_min(F.transform(other, lambda e: dist(e["c"])))
    out = joined.select("company_id", "cluster_id", d1.cast("double").alias("d1"), d2.alias("d2"))
    conf = F.when(F.col("d2").isNull() | (F.col("d2") == 0), F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("d2") - F.col("d1")) / F.col("d2")))
    )
    return out.withColumn("confidence", conf)


def population_averages(features: DataFrame) -> DataFrame:
    """Mean of each model feature over active accounts (0 when there are none), one row per feature."""
    active = features.where(F.col("is_active"))
    means = active.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in MODEL_FEATURES])
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("mean"))
            for i, c in enumerate(MODEL_FEATURES)
        ]
    )
    return means.select(F.inline(rows))


def averages_row(averages: DataFrame) -> DataFrame:
    """The seven feature means as one row with ``mean_<feature>`` columns."""
    return averages.agg(
        *[F.max(F.when(F.col("feature") == c, F.col("mean"))).alias(f"mean_{c}") for c in MODEL_FEATURES]
    )


def segment_drivers(features: DataFrame, averages: DataFrame) -> DataFrame:
    """Per active account, the two scores that most exceed the population mean."""
    active = features.where(F.col("is_active"))
    joined = with_one_row(active, averages_row(averages))
    deviations = [F.col(c) - F.col(f"mean_{c}") for c in SCORE_FEATURES]
    top = top_two(deviations, SEGMENT_DRIVER_LABELS)
    return joined.select("company_id", top[0].alias("primary_driver"), top[1].alias("secondary_driver"))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Four persona rows with count, share and average scores from stored segment rows.

    ``segments`` has segment_label and the five score columns.
    """
    spark = segments.sparkSession
    personas = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PERSONAS)], "position int, segment_label string")
    stats = segments.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("company_count"), *[F.avg(c).alias(f"avg_{c}") for c in SCORE_FEATURES]
    )
    total = segments.agg(F.count(F.lit(1)).alias("all_rows"))
    joined = with_one_row(personas.join(F.broadcast(stats), "segment_label", "left"), total)
    count = F.coalesce("company_count", F.lit(0)).cast("bigint")
    pct = F.when(F.col("all_rows") == 0, F.lit(0.0)).otherwise(count.cast("double") / F.col("all_rows") * 100.0)
    return joined.select(
        "position",
        "segment_label",
        count.alias("company_count"),
        pct.alias("pct_of_total"),
        *[F.coalesce(f"avg_{c}", F.lit(0.0)).cast("double").alias(f"avg_{c}") for c in SCORE_FEATURES],
    ).orderBy("position")
