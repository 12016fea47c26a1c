"""Mix document sources to target shares by weighted fair queueing.

Every source sends its shuffled documents one after another. A document's virtual finish
time is the number of words its source has sent by then, divided by the source's target, so
all sources use up their targets at time one. Sorting all documents by that time interleaves
the sources in the wanted proportions all along the mix, which ends with the total budget.
Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.sources.staging import stored

WORD = "[^ \\t-\\r]+"
#: Times that a document may be used.
REPEATS = 2


def with_running_total(frame: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over all earlier rows in ``order``, and ``<name>_row``, a unique number in that order.

    The rows are range-sorted and written. Each range is summed on its own and starts after
    the total of the earlier ranges, of which there is one row each.
    """
    row = f"{name}_row"
    ranged = stored(frame.orderBy(*order).withColumn(row, F.monotonically_increasing_id()), "ranges")
    ranged = ranged.withColumn("_range", F.shiftright(row, 33))  # the upper bits number the sorted range
    earlier = lambda window: F.coalesce(F.sum("_value").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_value"))
    offsets = totals.select("_range", earlier(Window.orderBy("_range")).alias("_offset"))
    inside = ranged.withColumn("_value", F.col(value)).withColumn("_inside", earlier(Window.partitionBy("_range").orderBy(row)))
    return inside.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_offset") + F.col("_inside")).drop(
        "_range", "_offset", "_inside", "_value"
    )


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Adds weight to rows (source, ...): ``weights`` in turn, by code point order of the sources, null last."""
    numbered = with_running_total(sources.withColumn("_one", F.lit(1)), [F.col("source").asc_nulls_last()], "_one", "place")
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod("place", F.lit(len(weights))).cast("int"))
    return numbered.withColumn("weight", weight).drop("_one", "place", "place_row")


def with_targets(sources: DataFrame, share: float, repeats: int = REPEATS) -> DataFrame:
    """Adds target to rows (source, source_size, weight): ``share`` of all sizes, dealt out by weight.

    No target exceeds ``repeats`` times its source; what such sources cannot take goes to the
    others by weight. Each pass caps more sources at one common level of words per weight.
    """
    sources = stored(sources, "sources")
    limit = repeats * F.col("source_size")
    level, capped = 0.0, -1
    while True:
        full = limit <= level * F.col("weight")
        now = sources.agg(
            F.count_if(full).alias("capped"), F.sum("source_size").alias("size"),
            F.sum(F.when(full, limit)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if now.capped == capped or not now.open:
            return sources.withColumn("target", F.when(full, limit).otherwise(level * F.col("weight")).cast("double"))
        level, capped = (share * now.size - (now.taken or 0)) / now.open, now.capped


def queue_sources(documents: DataFrame, weights: Sequence[float], share: float, repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """One row per use of a document: what the mix takes of it, and where.

    ``documents`` has doc_id, source and text; ``share`` is the length of the mix as a part of
    all words. Columns: row (numbers the documents), doc_id, source, size (words), source_size,
    target, use (from 0), taken (words) and place (words of the mix before it, null if nothing
    is taken). A source's last document is taken in part, so that each source meets its target
    to the word. Null and blank texts have no words and are never taken; null is a source of
    its own; rows that repeat an id count as documents of their own; an empty table gives no
    rows. The order depends on ``seed`` and the ids alone, so another run gives the same mix.
    """
    # Sorting reads its rows twice, once for the bounds of the ranges, so the texts are measured before.
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sized = stored(documents.select("doc_id", "source", size), "sizes")
    shuffled = [F.col("source").asc_nulls_last(), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("size")]
    sent = with_running_total(sized, shuffled, "size", "sent")
    sources = sent.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("sent").alias("before_source"))
    sources = with_targets(cyclic_weights(sources, weights), share, repeats)
    # One row per source, held in each task: a few bytes for each of the sources.
    shares = sources.select(F.col("source").alias("_source"), "source_size", "before_source", "target")
    uses = sent.join(shares, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "use", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    )
    start = F.col("sent") - F.col("before_source") + F.col("use") * F.col("source_size")
    within = F.greatest(F.lit(0), F.least(F.round("target").cast("long") - start, F.col("size")))
    uses = uses.withColumn("wanted", within).withColumn("finish", F.try_divide(start + within, F.col("target")))
    queued = with_running_total(
        uses.select(F.col("sent_row").alias("row"), "doc_id", "source", "size", "source_size", "target", "use", "wanted", "finish"),
        [F.when(F.col("wanted") > 0, F.col("finish")).asc_nulls_last(), F.col("row"), F.col("use")], "wanted", "place",
    )
    budget = sources.agg(F.round(F.sum("target")).cast("long").alias("budget"))
    taken = F.greatest(F.lit(0), F.least("wanted", F.col("budget") - F.col("place")))
    return queued.crossJoin(F.broadcast(budget)).withColumn("taken", taken).select(
        "row", "doc_id", "source", "size", "source_size", "target", "use", "taken",
        F.when(F.col("taken") > 0, F.col("place")).alias("place"),
    )


def mix_report(documents: DataFrame, weights: Sequence[float], share: float, repeats: int = REPEATS) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (words, all uses) and first_place in the mix."""
    return queue_sources(documents, weights, share, repeats).groupBy("row").agg(
        *(F.first(name).alias(name) for name in ("doc_id", "size", "source_size", "target")),
        F.sum("taken").alias("taken"), F.min("place").alias("first_place"),
    ).drop("row")
