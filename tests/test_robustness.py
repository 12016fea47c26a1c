"""Numbering, loads, streams, name lookup and silhouettes on inputs that are easy to get wrong."""

import re
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import functions as F

from recurra.functions.frames import add_positions
from recurra.functions.rules import SCORE_FEATURES
from recurra.operators import accounts, health, profiles, segments
from recurra.plans import jobs
from recurra.sources import commits, ingest


def test_positions_are_dense_over_many_files(spark, scratch):
    n = 100_000
    frame = spark.range(n).select((F.col("id") * 7919 % 1_000_003).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    frame.repartition(9).write.parquet(scratch)
    got = add_positions(spark.read.parquet(scratch), "key").orderBy("key").select("position").toPandas()["position"]
    assert (got.to_numpy() == np.arange(1, n + 1)).all()


def test_load_survives_an_interrupted_marker(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    # What a run leaves that died while it wrote its marker.
    spark.range(1).write.parquet(f"{scratch}/attempt-0/{ingest.MANIFEST}/_temporary/0")
    first = {r.table_name: r.row_count for r in ingest.load_once(spark, source, scratch, ["companies", "marketing_spend"]).collect()}
    assert first["companies"] == spark.read.parquet(f"{source}/companies.parquet").count()
    folder = ingest.read_manifest(spark, scratch).first().folder
    assert {r.table_name: r.row_count for r in ingest.load_once(spark, source, scratch).collect()} == first
    assert ingest.read_manifest(spark, scratch).first().folder == folder


def test_streams_read_a_log_of_any_layout(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{source}/product_events.parquet").where("event_id % 10 = 0")
    counts = []
    for layout in ("one", "many", "days"):
        root = f"{scratch}/{layout}"
        writer = log.coalesce(1) if layout == "one" else log.repartition(3)
        if layout == "days":
            writer = writer.withColumn("event_day", F.trunc("timestamp", "month")).write.partitionBy("event_day")
        else:
            writer = writer.write
        writer.parquet(f"{root}/product_events.parquet")
        counts.append([(r.day, r.active_users, r.late_dropped) for r in jobs.daily_actives_stream(spark, root).collect()])
    assert counts[0] and counts[0] == counts[1] == counts[2]


def test_backslash_in_a_name_query_is_text(spark):
    names = spark.createDataFrame([(1, "Acme\\Nord GmbH"), (2, "Acme Nord")], "id long, name string")
    queries = spark.createDataFrame([("acme\\nord",), ("acme\\%gmbh",), ("x\\y",)], "query string")
    got = {r.query: r.company_id for r in accounts.resolve_companies(names, queries).collect()}
    assert got == {"acme\\nord": 1, "acme\\%gmbh": 1, "x\\y": None}


def test_silhouette_counts_every_account(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(c, 2.0, (n, 5)) for c, n in ((5, 700), (12, 300), (20, 1))]).clip(0, 25)
    cluster = np.repeat([0, 1, 2], [700, 300, 1])
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    sums = np.stack([distance[:, cluster == c].sum(1) for c in range(3)], 1)
    sizes = np.bincount(cluster)
    own = np.arange(3) == cluster[:, None]
    a = sums[own] / np.maximum(sizes[cluster] - 1, 1)
    b = np.where(own, np.inf, sums / sizes).min(1)
    want = np.where(sizes[cluster] > 1, (b - a) / np.maximum(a, b), 0).mean()
    rows = [(i, int(c), *map(float, p)) for i, (c, p) in enumerate(zip(cluster, x))]
    frame = spark.createDataFrame(rows, ["company_id", "cluster_id", *SCORE_FEATURES])
    assert abs(segments.silhouette(frame) - want) < 0.02


def test_scores_read_only_their_window(spark, data_dir):
    from recurra.sources.tables import load_tables

    plan = health.usage_score(load_tables(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(timestamp" in plan


def test_churn_percent_rounds_half_up(spark):
    frame = spark.createDataFrame([(1, "A", 0.285), (2, "B", 0.145), (3, "C", 0.575)], ["company_id", "name", "churn_probability"])
    texts = ["industry", "plan_tier", "risk_level", "recommended_action", "segment_label", "churn_risk_level", "primary_risk_driver"]
    frame = frame.select("*", F.lit(50.0).alias("overall_score"), *[F.lit("x").alias(c) for c in texts])
    briefs = [str(r) for r in profiles.account_briefs(frame).orderBy("company_id").collect()]
    assert [re.search(r"churn risk (\d+)%", text)[1] for text in briefs] == ["29", "15", "58"]


def test_commits_at_the_same_time_are_all_kept(spark, scratch):
    def write(i):
        commits.commit(spark, scratch, "kind", str(i), commits.new_run_id())

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(12)))
    assert commits.current_runs(spark, scratch, "kind").count() == 12
