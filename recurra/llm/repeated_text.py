"""Remove long passages that occur more than once anywhere in a corpus.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts elsewhere.
Every such string is tied to an anchor, a short piece of it chosen by content, so equal
strings have equal anchors and only suffixes around repeated anchors have to be compared.
These are sorted by merging; two suffixes are compared by the length of their common
extension, which a binary search over prefix-polynomial hashes finds in a few steps, and
equal neighbours are verified byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.arrays import Texts, slices
from recurra.sources.staging import stored

LENGTH = 200
#: Bytes of an anchor.
ANCHOR = 64
#: Text around anchors that is sorted at once; one anchor's texts always stay together.
SORTED_BYTES = 4_000_000
#: Different stretches around one anchor that are still sorted together. With more, their strings are told apart by a second
#: anchor first, and those that share it are compared by their digests.
SORTED_KINDS = 10_000
#: The second anchor reaches from a string's first cut to its last; one place in so many is a cut, by the bytes that follow it.
CUT_EVERY, CUT_BYTES = 24, 8

_PLACE = np.uint64((1 << 28) - 1)


def _runs(texts: Texts) -> tuple[np.ndarray, ...]:
    """String starts with one anchor in a row: text, first start, last start, anchor place, hashes of both.

    The anchor of a string is the piece with the smallest hash, the leftmost of equal ones.
    """
    n = len(texts.data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 6
    at = np.arange(len(texts.data) - ANCHOR + 1)
    low = (texts.hashes(at, at + ANCHOR) & ~_PLACE) | at.astype(np.uint64)
    span, width = 1, LENGTH - ANCHOR + 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if width > span:
        low = np.minimum(low[:span - width], low[width - span:])
    anchor = (low & _PLACE).astype(np.int64)
    whole = np.ones(n, bool)
    for end in texts.at[1:-1]:
        whole[max(end - LENGTH + 1, 0):end] = False
    change = np.ones(n, bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    first = np.flatnonzero(change & whole)
    stop = np.ones(n, bool)
    stop[:-1] = (anchor[1:] != anchor[:-1]) | ~whole[1:]
    last = np.flatnonzero(stop & whole)
    place = anchor[first]
    text = np.searchsorted(texts.at, first, "right") - 1
    # The anchor's place inside the stretch is part of what has to be equal.
    stretch = texts.hashes(first, last + LENGTH) + (place - first).astype(np.uint64)
    return text, first, last, place, texts.hashes(place, place + ANCHOR), stretch


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for texts in slices(batch.column("text")):
            text, first, last, place, anchor, stretch = _runs(texts)
            begin = texts.at[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[texts.first + text]), pa.array((first - begin).astype(np.int32)), pa.array((last - first).astype(np.int32)),
                 pa.array((place - first).astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64))],
                ["key", "start", "more", "place", "anchor", "stretch"],
            )


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed run, one row per run."""
    for batch in batches:
        for row in batch.to_pylist():
            raw = row["text"].encode()
            runs = row["runs"]
            parts = [raw[r["start"]:r["start"] + r["more"] + LENGTH] for r in runs]
            columns = [pa.array([r[name] for r in runs], kind) for name, kind in (
                ("anchor", pa.int64()), ("place", pa.int32()), ("more", pa.int32()), ("start", pa.int32()), ("single", pa.bool_()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["key"]] * len(runs), pa.int64()), *columns, pa.array(parts, pa.binary())],
                ["key", "anchor", "place", "more", "start", "single", "bytes"],
            )


def _second_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of the listed runs, one row for each row of strings with the same first and last cut.

    Cuts depend on the bytes at their place alone, so equal strings have equal text between them.
    """
    for batch in batches:
        for texts, row in zip(slices(batch.column("text"), 1), batch.select(["key", "runs"]).to_pylist(), strict=True):
            at = np.arange(max(len(texts.data) - CUT_BYTES + 1, 0))
            cuts = np.flatnonzero(texts.hashes(at, at + CUT_BYTES) % np.uint64(CUT_EVERY) == 0)
            for run in row["runs"]:
                starts = np.arange(run["start"], run["start"] + run["more"] + 1)
                low = np.searchsorted(cuts, starts)
                high = np.searchsorted(cuts, starts + LENGTH - CUT_BYTES, "right") - 1
                has_cut = low <= high
                # A string without a cut is its own second anchor.
                first = np.where(has_cut, np.append(cuts, 0)[low], starts)
                last = np.where(has_cut, np.append(cuts, 0)[high] + CUT_BYTES, starts + LENGTH)
                new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (last[1:] != last[:-1])]))
                more = np.diff(np.append(new, len(starts))) - 1
                second = texts.hashes(first[new], last[new]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(new), row["key"])), pa.array(starts[new].astype(np.int32)), pa.array(more.astype(np.int32)),
                     pa.array(np.full(len(new), run["single"])), pa.array(second)],
                    ["key", "start", "more", "single", "second"],
                )


def _cut_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all strings that start in the listed runs, one row per string."""
    for batch in batches:
        for row in batch.to_pylist():
            raw = row["text"].encode()
            strings = [(k, run["single"]) for run in row["runs"] for k in range(run["start"], run["start"] + run["more"] + 1)]
            digests = [hashlib.blake2b(raw[k:k + LENGTH], digest_size=16).digest() for k, _ in strings]
            starts, single = zip(*strings)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["key"]] * len(starts), pa.int64()), pa.array(starts, pa.int32()), pa.array(single, pa.bool_()), pa.array(digests, pa.binary())],
                ["key", "start", "single", "digest"],
            )


def common_extension(texts: Texts, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes from a and from b on are equal, up to ``limit``: binary search over hashes."""
    low, step = np.zeros(len(a), np.int64), 1 << (limit.bit_length() - 1)
    while step:
        more = np.minimum(low + step, limit)
        same = texts.hashes(a + low, a + more) == texts.hashes(b + low, b + more)
        low = np.where(same, more, low)
        step //= 2
    return low


def _less(texts: Texts, a: np.ndarray, b: np.ndarray, or_equal: bool) -> np.ndarray:
    same = common_extension(texts, a, b, LENGTH)
    inside = np.minimum(same, LENGTH - 1)
    return np.where(same == LENGTH, or_equal, texts.data[a + inside] < texts.data[b + inside])


def sort_suffixes(texts: Texts, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Suffixes sorted within their groups by their first LENGTH bytes: a bottom-up mergesort.

    ``group`` numbers the groups in ascending order. All merges of one level run together:
    each suffix finds by binary search how many of the other half go before it.
    """
    suffixes = suffixes.copy()
    begin = np.searchsorted(group, group, "left")
    size = np.searchsorted(group, group, "right") - begin
    index, run = np.arange(len(suffixes)) - begin, 1
    while len(size) and run < size.max():
        active = np.flatnonzero(size > run)
        mine = index[active] // run
        other = (mine ^ 1) * run
        low = begin[active] + np.minimum(other, size[active])
        high = begin[active] + np.minimum(other + run, size[active])
        first, is_right = low.copy(), mine % 2 == 1
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            there, here = suffixes[middle], suffixes[active[busy]]
            before = np.where(is_right[busy], _less(texts, there, here, True), _less(texts, there, here, False))
            low[busy] = np.where(before, middle + 1, low[busy])
            high[busy] = np.where(before, high[busy], middle)
        target = begin[active] + (mine // 2) * 2 * run + index[active] % run + (low - first)
        suffixes[target] = suffixes[active]
        run *= 2
    return suffixes


def _repeated_starts(table: pa.Table) -> np.ndarray:
    """Which string starts of the stretches also occur in another one; stretches in a row, starts in order."""
    texts = next(slices(table.column("bytes").combine_chunks().cast(pa.large_binary()).view(pa.large_string()), 1 << 62))
    counts = table.column("more").to_numpy() + 1
    edges = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(edges[-1]) - edges[owner] + texts.at[owner]
    # Strings can only be equal if their anchors are, at the same distance from the start.
    anchor = table.column("anchor").to_numpy().view(np.uint64)[owner]
    away = (table.column("place").to_numpy()[owner] + texts.at[owner] - starts).astype(np.uint64)
    content = texts.hashes(starts, starts + LENGTH)
    order = np.argsort(content, kind="stable")
    twin = np.zeros(len(starts), bool)
    equal = content[order][1:] == content[order][:-1]
    twin[order[1:][equal]] = twin[order[:-1][equal]] = True
    # A string whose hash occurs once is unique; only the others are sorted.
    some = np.flatnonzero(twin)
    some = some[np.lexsort((away[some], anchor[some]))]
    new = np.ones(len(some), bool)
    new[1:] = (anchor[some][1:] != anchor[some][:-1]) | (away[some][1:] != away[some][:-1])
    group = np.cumsum(new)
    ordered = sort_suffixes(texts, starts[some], group)
    a, b = ordered[:-1], ordered[1:]
    same = (group[1:] == group[:-1]) & (common_extension(texts, a, b, LENGTH) == LENGTH) if len(some) else np.zeros(0, bool)
    at = np.flatnonzero(same)
    for k in range(0, LENGTH, 8):  # verify in pieces, so that memory stays small
        piece = np.arange(k, k + 8)
        at = at[(texts.data[a[at][:, None] + piece] == texts.data[b[at][:, None] + piece]).all(axis=1)]
    repeated = np.zeros(len(texts.data) + 1, bool)
    repeated[a[at]] = repeated[b[at]] = True
    return repeated[starts]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans (key, start, end) of single stretches; rows come ordered by anchor."""

    def result(table: pa.Table) -> pa.RecordBatch:
        repeated = _repeated_starts(table)
        counts = table.column("more").to_numpy() + 1
        edges = np.concatenate([[0], np.cumsum(counts)])
        owner = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(owner)) - edges[owner] + table.column("start").to_numpy()[owner]
        repeated &= table.column("single").to_numpy(zero_copy_only=False)[owner]
        padded = np.concatenate([[False], repeated, [False]])
        other = np.concatenate([[True], owner[1:] != owner[:-1], [True]])
        first = np.flatnonzero(repeated & (~padded[:-2] | other[:-1]))
        last = np.flatnonzero(repeated & (~padded[2:] | other[1:]))
        keys = table.column("key").to_numpy()[owner[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(at[first].astype(np.int32)), pa.array((at[last] + LENGTH).astype(np.int32))], ["key", "start", "end"]
        )

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
            held.append(part)
            size += part.column("bytes").nbytes
            if size < SORTED_BYTES:
                continue
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1], "left"))
            if cut:
                yield result(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(x.column("bytes").nbytes for x in held)
    if held:
        yield result(pa.Table.from_batches(held))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans (key, start, end) in bytes of texts (key, text, ...) that repeat; spans may overlap.

    Runs of strings around an anchor that occurs once are unique. Where the whole stretch
    around an anchor occurs again, all of it is repeated, which settles copies by counting.
    Only stretches that differ around an equal anchor are compared as texts, one of each kind.
    Where an anchor has very many kinds, such as a line that stands in a third of all texts,
    most of their strings differ in a second anchor, which takes in the text beside the first.
    The others are counted by digest, which spreads them over tasks.
    """
    runs = stored(texts.select("key", "text").mapInArrow(_find_runs, "key long, start int, more int, place int, anchor long, stretch long"), "runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    shared = stored(runs.join(anchors, "anchor"), "shared-runs")
    first = F.min(F.struct("key", "start", "more", "place")).alias("run")
    kinds = stored(shared.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), first), "run-kinds")
    copied = shared.join(kinds.filter("n > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select(
        "key", "start", (F.col("start") + F.col("more") + LENGTH).alias("end")
    )
    differing = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")

    def with_runs(runs: DataFrame, columns: str = "start, more, single") -> DataFrame:
        """Texts that have some of the listed runs (key, start, ...), each with its runs."""
        by_text = runs.groupBy("key").agg(F.expr(f"collect_list(struct({columns}))").alias("runs"))
        # All columns of the texts are kept, so that every such join reads one shuffle of them.
        return texts.join(by_text.hint("shuffle_hash"), "key").select(*texts.columns, "runs")

    kinds = kinds.select("anchor", "run.*", (F.col("n") == 1).alias("single"))
    sorted_kinds = kinds.join(differing.filter(F.col("kinds") <= SORTED_KINDS), "anchor")
    stretches = with_runs(sorted_kinds, "anchor, place, more, start, single").mapInArrow(
        _cut_stretches, "key long, anchor long, place int, more int, start int, single boolean, bytes binary"
    )
    compared = stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "key long, start int, end int")
    spans = copied.union(compared)
    crowded = differing.filter(F.col("kinds") > SORTED_KINDS)
    if not crowded.isEmpty():
        # Not written on the way: in one plan with the other joins, these read the same shuffle of the texts.
        seconds = with_runs(kinds.join(crowded, "anchor")).mapInArrow(
            _second_anchors, "key long, start int, more int, single boolean, second long"
        )
        shared_seconds = seconds.groupBy("second").agg(F.count("*").alias("n")).filter("n > 1").select("second")
        strings = with_runs(seconds.join(shared_seconds, "second")).mapInArrow(
            _cut_strings, "key long, start int, single boolean, digest binary"
        )
        repeated = strings.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
        spans = spans.union(strings.filter("single").join(repeated, "digest").select("key", "start", (F.col("start") + LENGTH).alias("end")))
    return spans


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
            raw, kept, done, count = text.encode(), [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if start > done or not count:
                    kept.append(raw[done:start])
                    count += 1
                done = max(done, end)
            kept.append(raw[done:])
            rest = b"".join(kept)
            rows.append((doc_id, rest, len(raw), len(raw) - len(rest), count, hashlib.sha256(rest).hexdigest()))
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)


def without_repeats(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with every repeated passage taken out.

    Columns: doc_id, text (the remaining bytes, which may cut a character), n_bytes, n_removed,
    n_spans (removed stretches) and kept_sha256. All copies of a passage go, the first
    included, and passages are judged on the input. A null or empty text has no bytes; texts
    shorter than a passage stay whole.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.join(spans.hint("shuffle_hash"), "key", "left").select(*texts.columns, "spans").mapInArrow(
        _kept, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
