"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.sources.staging import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each first end's smallest neighbour, itself included; pre-aggregated, so a hub is no hot spot."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in ``links`` (a, b): columns id, component.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to its smallest neighbour. The number of rounds grows with the
    logarithm of the longest chain; the number of links never grows. Links from a node to
    itself, repeated links and links with a null end add nothing; no links give no rows.
    """
    edges = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = now
        both = edges.union(edges.select("b", "a"))
        larger = both.join(_nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.filter("a <> b").distinct()
        low = _nearest(larger)
        smaller = larger.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(low.select("a", "low")).distinct(), "links")
