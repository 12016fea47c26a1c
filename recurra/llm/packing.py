"""Pack tokenised documents into training sequences of a fixed length.

The plan is made over a histogram of piece lengths, not over documents: best-fit
decreasing places all pieces of one length at once, so planning costs depend on the
sequence length and not on the corpus. Documents then take the planned places by
their rank among the pieces of equal length.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.llm.arrays import Texts, slices
from recurra.sources.staging import stored

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
#: Pieces of one length that one task numbers.
RANKED_TOGETHER = 50_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"


class ChunkTokenizer:
    """Byte-level BPE ids of whole columns, remembering the ids of recurring words.

    The vocabulary's split pattern never joins a blank to the character before it,
    so a text can be cut before every blank that follows a visible character and
    each chunk has the same ids wherever it stands. Chunks are looked up by hash in
    a table with one place per slot; a later chunk may take over a slot, which costs
    time and not correctness. Texts that spell a special token go through the
    vocabulary's own tokenizer whole.
    """

    SLOTS = 1 << 21
    POOL = 12_000_000

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)
        self.folder, self.whole = folder, None
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.begin = np.zeros(self.SLOTS, np.int32)
        self.count = np.zeros(self.SLOTS, np.int32)
        self.pool, self.used = np.zeros(1 << 20, np.uint32), 0

    def _keep(self, ids: np.ndarray) -> int:
        at = self.used
        while at + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[at:at + len(ids)] = ids
        self.used += len(ids)
        return at

    def _chunks(self, texts: Texts) -> np.ndarray:
        """Chunk starts: text starts and blanks after a visible character.

        A two-byte character that starts with 0xC3 or more is never white space; after
        any longer character there is no cut, which only makes a chunk longer.
        """
        data, n = texts.data, len(texts.data)
        cut = np.zeros(n, bool)
        last = data[:-1]
        visible = (last < 0x80) & (last != 32) & ((last < 9) | (last > 13))
        visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
        cut[1:] = (data[1:] == 32) & visible
        starts = texts.at[:-1]
        cut[starts[starts < n]] = True
        return np.flatnonzero(cut)

    def _encode_new(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some chunks, each encoded once: their places in the pool and counts.

        Chunks that begin with a blank and end visibly keep their ids when joined, so
        they are encoded in one call and told apart by their lengths in bytes.
        """
        begin, count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        last = texts.data[end - 1]
        ends_visible = ~np.isin(end, texts.at) | ((last < 0x80) & (last > 32))
        joined = (texts.data[start] == 32) & ends_visible
        sizes = (end - start)[joined]
        if len(sizes):
            edges = np.concatenate([[0], np.cumsum(sizes)])
            take = np.arange(edges[-1]) + np.repeat(start[joined] - edges[:-1], sizes)
            ids = np.asarray(self.bpe.encode_ordinary(texts.data[take].tobytes().decode()), np.uint32)
            stops = np.searchsorted(np.cumsum(self.token_bytes[ids]), edges, "left") + 1
            stops[0] = 0
            begin[joined], count[joined] = self._keep(ids) + stops[:-1], np.diff(stops)
        for i in np.flatnonzero(~joined):
            ids = self.bpe.encode_ordinary(texts.data[start[i]:end[i]].tobytes().decode())
            begin[i], count[i] = self._keep(np.asarray(ids, np.uint32)), len(ids)
        return begin, count

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's begin."""
        if self.used > self.POOL:
            self._forget()
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        start = self._chunks(texts)
        end = np.append(start[1:], len(texts.data))
        keys = texts.hashes(start, end)
        slot = (keys >> np.uint64(43)).astype(np.int64)
        known = self.keys[slot] == keys
        begin, count = self.begin[slot].astype(np.int64), self.count[slot].astype(np.int64)
        new = np.flatnonzero(~known)
        if len(new):
            _, one, back = np.unique(keys[new], return_index=True, return_inverse=True)
            some = new[one]
            at, size = self._encode_new(texts, start[some], end[some])
            begin[new], count[new] = at[back], size[back]
            self.keys[slot[some]], self.begin[slot[some]], self.count[slot[some]] = keys[some], at, size
            # where two new chunks share a slot, the entries above are all of the last one
        edges = np.concatenate([[0], np.cumsum(count)])
        ids = self.pool[np.arange(edges[-1]) + np.repeat(begin - edges[:-1], count)]
        return ids, edges[np.searchsorted(start, texts.at)]

    def encode_special(self, text: str) -> np.ndarray:
        if self.whole is None:
            from tokenizers import Tokenizer

            self.whole = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        return np.asarray(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)


def _pieces(tokenizer_dir: str, limit: int, separator: int):
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChunkTokenizer(tokenizer_dir)
        for batch in batches:
            column = batch.column("text")
            special = pc.fill_null(pc.match_substring(column, _SPECIAL), False).to_numpy(zero_copy_only=False)
            doc_ids = batch.column("doc_id").to_pylist()
            for texts in slices(column):
                ids, begin = tokenizer.encode(texts)
                rows = []
                for i in range(len(texts)):
                    own = ids[begin[i]:begin[i + 1]]
                    if special[texts.first + i]:
                        own = tokenizer.encode_special(column[texts.first + i].as_py())
                    own = np.append(own, np.uint32(separator)).astype("<u4")
                    stops = [*range(len(own) % limit or limit, len(own) + 1, limit)]
                    for k, stop in enumerate(stops):
                        start = stops[k - 1] if k else 0
                        rows.append((doc_ids[texts.first + i], k, start, stop - start,
                                     zlib.crc32(own[start:stop].tobytes())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), types, strict=True)], names
                )

    return cut


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns intervals (length, first rank, past the last rank, first sequence, offset): the
    pieces of that length with those ranks go to consecutive sequences, all at one offset.
    Sequences with the same free space are kept as groups, so a step places as many
    pieces as the group has sequences.
    """
    places, opened = [], 0
    spaces: list[int] = []
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def free(space: int, first: int, count: int) -> None:
        if space:
            if not groups[space]:
                bisect.insort(spaces, space)
            groups[space].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = groups[space].pop()
                if not groups[space]:
                    spaces.pop(at)
                take = min(left, count)
                free(space, first + take, count - take) if count > take else None
                places.append((length, rank, rank + take, first, capacity - space))
                free(space - length, first, take)
                rank, left = rank + take, left - take
                continue
            each = min(capacity // length, left)
            count = left // each
            for k in range(each):
                places.append((length, rank, rank + count, opened, k * length))
                rank += count
            left -= each * count
            free(capacity - each * length, opened, count)
            opened += count
    return places


def pack_documents(
    documents: DataFrame,
    tokenizer_dir: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Places for all documents (doc_id, text) in as few sequences as best fit finds.

    A document's ids end with the separator id; a null or empty text is the separator
    alone. Only documents longer than a sequence are cut, into full pieces after a first
    one that may be shorter. Returns a row per piece: doc_id, piece, start, length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and offset.
    Repeated documents are packed as often as they occur; an empty table gives no rows.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(
        documents.select("doc_id", "text").mapInArrow(_pieces(tokenizer_dir, sequence_tokens, separator_id), schema),
        "pieces",
    )
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    spark = documents.sparkSession
    plan = spark.createDataFrame(
        plan_best_fit(counts, sequence_tokens),
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    # A length that very many pieces share is numbered in parts, each from its own first rank.
    parts = max(counts.values(), default=0) // RANKED_TOGETHER + 1
    keyed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = keyed.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("part_rank")
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        keyed.withColumn("row", F.row_number().over(within))
        .join(firsts, ["length", "part"])
        .withColumn("rank", F.col("part_rank") + F.col("row") - 1)
    )
    # The plan's size depends on the sequence length alone.
    fits = (ranked.length == plan.length) & (ranked["rank"] >= plan.first_rank) & (ranked["rank"] < plan.end_rank)
    return ranked.join(F.broadcast(plan), fits).select(
        "doc_id", "piece", "start", ranked.length, "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
    )
