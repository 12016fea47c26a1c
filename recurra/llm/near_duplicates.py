"""Near-duplicate documents by an inverted join of MinHash coordinates.

Every document's set of word shingles is sketched as a few dozen minima. Two sets with
similarity s agree on a coordinate with probability s, so similar documents collide on
many (coordinate, value) pairs. Documents are posted under those pairs, candidates are
found through short prefixes of rare pairs, collisions are counted against a match
threshold, and links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.arrays import mix, shingles, slices
from recurra.functions.components import connected_components
from recurra.sources.staging import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
COORDINATES = 48
#: Collisions that a candidate pair needs. A pair at 80% similarity has fewer with probability 3e-6.
MATCHES = 25
#: Texts of one family that are compared with each other at once, and about how many bytes they may have.
BLOCK = 512
BLOCK_BYTES = 16_000_000

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(column: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of some texts at a time, text by text, and where each text's begin."""
    for texts in slices(column):
        texts = texts.lower()
        start, end, first = texts.words()
        every, at = shingles(texts.hashes(start, end), first, words)
        own = [np.unique(every[at[i]:at[i + 1]]) for i in range(len(texts))]
        yield np.concatenate(own), np.concatenate([[0], np.cumsum([len(x) for x in own])])


def _coordinates(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of minima per set; a set without shingles gets zeros."""
    out = np.zeros((len(at) - 1, COORDINATES), np.uint64)
    filled = np.flatnonzero(np.diff(at))
    if len(filled):
        for k, factor in enumerate(_FACTORS):
            out[filled, k] = np.minimum.reduceat(values * factor, at[filled])
    return out


def _sketch(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            n_bytes = pc.binary_length(batch.column("text")).cast(pa.int64()).fill_null(0)
            for values, at in _sets(batch.column("text"), words):
                n = len(at) - 1
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (values, mix(values))]
                minima = mix(_coordinates(values, at) + np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.arange(n + 1, dtype=np.int32) * COORDINATES), pa.array(minima.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[done:done + n], n_bytes[done:done + n], pa.array(np.diff(at)),
                     *(pa.array((x[at[1:]] - x[at[:-1]]).view(np.int64)) for x in sums), tokens],
                    ["doc_id", "n_bytes", "n_shingles", "set_a", "set_b", "tokens"],
                )
                done += n

    return sketch


def _families(sketches: DataFrame, similar: int) -> DataFrame:
    """Rows (family, doc_id): any two documents with enough collisions share a family.

    Documents whose pairs are mostly unique cannot reach the threshold and drop out. Two
    documents with enough collisions share one of their rarest (all - threshold + 1) pairs
    each, so only those prefixes are posted, less the unique ones, and the long lists of
    common pairs are skipped. Each list then names one central document, the same for most
    lists of a group of copies, and its members meet there once instead of once per list.
    """
    posted = sketches.select("doc_id", F.explode("tokens").alias("token"))
    common = posted.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1")
    prefix = F.lit(COORDINATES - MATCHES + 1) - (F.lit(COORDINATES) - F.size("shared"))
    heads = stored(
        posted.join(common, "token")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("n", "token")).alias("shared"), F.sum("n").alias("weight"))
        .filter(F.size("shared") >= MATCHES)
        .select("doc_id", "weight", F.explode(F.slice(F.array_sort("shared"), F.lit(1), prefix)).alias("head"))
        .select("doc_id", "weight", "head.token"),
        "minhash-prefixes",
    )
    centre = F.max(F.struct("weight", (-F.col("doc_id")).alias("minus")))
    lists = heads.groupBy("token").agg(centre.alias("centre"), F.count("*").alias("n")).filter("n > 1")
    return (
        heads.join(lists.select("token", (-F.col("centre.minus")).alias("family")), "token")
        .select("family", "doc_id")
        .distinct()
    )


def _confirm(words: int, percent: int):
    """Links within one cell of a family, as a star around the family's centre or else the group's smallest id.

    Two settled texts are not compared with each other.
    """

    def confirm(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        settled = table.column("settled").to_numpy()
        parts = list(_sets(table.column("text"), words))
        sizes = np.concatenate([np.diff(at) for _, at in parts])
        at = np.concatenate([[0], np.cumsum(sizes)])
        values = np.concatenate([x for x, _ in parts])
        minima = _coordinates(values, at)
        n = len(ids)
        matches = np.zeros((n, n), np.uint8)
        for k in range(COORDINATES):
            matches += minima[:, k, None] == minima[None, :, k]
        open_pairs = (matches >= MATCHES) & ~(settled[:, None] & settled[None, :])
        np.fill_diagonal(open_pairs, False)
        _, codes = np.unique(values, return_inverse=True)
        present = np.zeros(len(codes) + 1, bool)
        group = np.arange(n)
        for i in np.argsort(-open_pairs.sum(axis=1), kind="stable"):
            if not (open_pairs[i] & (group != group[i])).any():
                continue
            own = codes[at[i]:at[i + 1]]
            present[own] = True
            both = np.add.reduceat(present[codes], at[:-1], dtype=np.int64)
            present[own] = False
            linked = open_pairs[i] & (100 * both >= percent * (sizes + sizes[i] - both))
            joined = np.unique(group[linked])
            group[np.isin(group, joined)] = group[i]
        low = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(low, group, ids)
        family = table.column("family").to_numpy()
        low[group[ids == family]] = family[0]
        other = ids != low[group]
        ends = {"family": family, "a": ids, "b": low[group]}
        return pa.table({name: pa.array(values[other], pa.int64()) for name, values in ends.items()})

    return confirm


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members (family, doc_id, n_bytes) of families of two and more, dealt over ``blocks`` blocks of bounded size."""
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_bytes") / BLOCK_BYTES)).alias("blocks")
    sizes = members.groupBy("family").agg(F.count("*").alias("n"), blocks)
    return members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))


def _links(texts: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all similar members (family, doc_id, n_bytes) of each family.

    At first each block is compared within itself and with the family's centre. Texts linked
    with the centre need no further links with each other. Only the others, few in a group of
    near copies, then meet every block.
    """

    def compared(cells: DataFrame) -> DataFrame:
        cell = ["family", "part", "block"]
        links = texts.join(cells, "doc_id").groupBy(*cell)
        return stored(links.applyInArrow(_confirm(words, percent), "family long, a long, b long"), "similar")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    members = stored(_in_blocks(families).filter("n > 1"), "family-blocks")
    one, no, yes = F.lit(0).cast("long").alias("part"), F.lit(False).alias("settled"), F.lit(True).alias("settled")
    centres = members.filter("doc_id = family").withColumn("other", every("blocks")).filter("other <> block")
    cells = members.select("family", "doc_id", one, "block", no).union(centres.select("family", "doc_id", one, "other", no))
    near = compared(cells.hint("shuffle_hash"))
    linked = near.filter("b = family").select("family", F.col("a").alias("doc_id"))
    apart = members.filter("blocks > 1 and doc_id <> family").join(linked, ["family", "doc_id"], "left_anti")
    apart = stored(
        _in_blocks(apart.select("family", "doc_id", "n_bytes", F.col("blocks").alias("all_blocks")))
        .select("family", "doc_id", "all_blocks", F.col("blocks").alias("parts"), F.col("block").alias("part")),
        "apart",
    )
    parts = apart.select("family", "parts").distinct()
    cells = apart.select("family", "doc_id", "part", every("all_blocks").alias("block"), no).union(
        members.join(parts, "family").select("family", "doc_id", every("parts").alias("part"), "block", yes)
    )
    # Mostly few rows. Once stored, their size is known, and texts need no second shuffle to meet them.
    far = compared(stored(cells, "far-cells"))
    return near.union(far).select("a", "b")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Group documents (doc_id, text) whose word-shingle sets are similar.

    Words are runs without white space, A-Z in lower case. Two documents are linked when
    their intersection is at least ``similarity_percent`` of their union; groups are the
    connected components. Returns doc_id, n_shingles, component_id (the smallest id of the
    group) and kept (true for that document). A text with fewer words than a shingle is one
    shingle; a null or blank text has none and stays alone. Equal sets are compared once, so
    copies cost nothing; rows that repeat an id share its group. The match threshold suits
    similarities of 80% and more.
    """
    if similarity_percent < 80:
        raise ValueError("similarity_percent must be 80 or more")
    schema = "doc_id long, n_bytes long, n_shingles long, set_a long, set_b long, tokens array<long>"
    texts = documents.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketch(shingle_words), schema), "minhash")
    key = ["n_shingles", "set_a", "set_b"]
    sets = sketches.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first_id"))
    firsts = sketches.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    families = _families(firsts, similarity_percent).join(sketches.select("doc_id", "n_bytes"), "doc_id")
    linked = connected_components(_links(texts, families, shingle_words, similarity_percent))
    groups = sets.join(linked, sets.first_id == linked.id, "left").select(
        *key, F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(groups, key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
