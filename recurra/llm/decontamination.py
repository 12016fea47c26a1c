"""Find benchmark passages in training texts, also where words were replaced.

Spaced seeds are masks over a few consecutive words that look at some positions and
ignore the others. Two passages that differ in single words still agree under some mask
near every stretch, so equal seed hashes name the places to compare. There the passages are
laid over each other word by word, and the longest stretch with enough equal words decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.arrays import SPACE, Texts, mix, slices

#: Word positions that each seed compares. Every stretch of 13 words or more with 80% equal words has one of these seeds.
MASKS = ((0, 1, 2, 3, 4, 6), (0, 1, 2, 3, 5, 6), (0, 1, 5, 6, 8, 9), (0, 1, 3, 7, 9, 10))
#: The same for items of 6 to 12 words.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 3, 4))
#: Items with fewer words than this are looked up as they are.
SHORTEST_SEEDED = 6
#: Shortest overlap that counts, in words; a shorter passage has to be there whole.
OVERLAP_WORDS = 13
#: Share of equal words within an overlap.
EQUAL_PERCENT = 80
#: Benchmark text held in memory at once. A larger benchmark is compared in several passes.
BLOCK_BYTES = 4_000_000

_FILTER_BITS = 22
#: Common seeds looked at together.
_PAIRS = 50_000
#: Bytes between words: everything in ASCII but letters and digits.
_BETWEEN = SPACE.copy()
_BETWEEN[:128] = [not chr(c).isalnum() for c in range(128)]


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of some texts, and the first word of each."""
    texts = texts.lower()
    start, end, first = texts.words(_BETWEEN)
    return texts.hashes(start, end), first


def _seeds(words: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    """Hash of the selected words after every start that has room for the mask."""
    n = max(len(words) - positions[-1], 0)
    out = np.full(n, len(positions) * 1000 + positions[-1], np.uint64)
    for position in positions:
        out = (out + words[position:position + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return mix(out)


def _gains(equal: np.ndarray) -> np.ndarray:
    """What each word adds to its stretch; a stretch has enough equal words if the sum is not negative."""
    return np.where(equal, 100 - EQUAL_PERCENT, -EQUAL_PERCENT)


def longest_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Start and end of the longest stretch with enough equal words that begins and ends with an equal one."""
    at = np.flatnonzero(equal)
    level = np.concatenate([[0], np.cumsum(_gains(equal))])
    # The highest level still ahead never rises, so a search finds the last end that is high enough for each start.
    ahead = np.maximum.accumulate(level[at + 1][::-1])[::-1]
    last = np.searchsorted(-ahead, -level[at], "right") - 1
    best = int(np.argmax(at[last] - at))
    return int(at[best]), int(at[last[best]]) + 1


class Passages:
    """A block of benchmark items with an index of their seeds."""

    def __init__(self, item_ids: list[int], texts: list[str | None], shortest_item: int = 1):
        parts = [_words(part) for part in slices(pa.array(texts, pa.string()))]
        self.item_ids = item_ids
        self.words = np.concatenate([np.zeros(0, np.uint64), *(words for words, _ in parts)])
        self.first = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *(np.diff(f) for _, f in parts)]))]).astype(np.int64)
        self.owner = np.repeat(np.arange(len(item_ids)), np.diff(self.first))
        self.needed = np.minimum(np.diff(self.first), OVERLAP_WORDS)
        size = self.needed[self.owner]
        whole = [((tuple(range(n)),), size == n) for n in range(shortest_item, SHORTEST_SEEDED)]
        seeded = (size >= SHORTEST_SEEDED) & (np.diff(self.first)[self.owner] >= shortest_item)
        short = size < OVERLAP_WORDS
        self.indexes = []
        for masks, indexed in ((MASKS, seeded & ~short), (SHORT_MASKS, seeded & short), *whole):
            for mask in masks:
                seeds = _seeds(self.words, mask)
                at = np.flatnonzero(indexed[:len(seeds)] & (self.owner[:len(seeds)] == self.owner[mask[-1]:]))
                if len(at):
                    at = at[np.argsort(seeds[at], kind="stable")]
                    maybe = np.zeros(1 << _FILTER_BITS, bool)
                    maybe[(seeds[at] >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
                    self.indexes.append((mask, seeds[at], at, maybe))

    def _common_seeds(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of equal seeds in the words and in the benchmark, some at a time."""
        for mask, seeds, at, maybe in self.indexes:
            own = _seeds(words, mask)
            here = np.flatnonzero(maybe[(own >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
            low, high = (np.searchsorted(seeds, own[here], side) for side in ("left", "right"))
            total = np.cumsum(high - low)
            cuts = np.searchsorted(total, np.arange(_PAIRS, total[-1] if len(total) else 0, _PAIRS))
            for part in np.split(np.arange(len(here)), np.unique(cuts)):
                count = high[part] - low[part]
                which = np.repeat(low[part] - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield np.repeat(here[part], count), at[which]

    def _alignments(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (text, item, benchmark word laid over word 0) that have a long enough overlap near a common seed."""
        found = [np.zeros((0, 3), np.int64)]
        # Any longer overlap can be halved, and one half has enough equal words again.
        longest = 2 * OVERLAP_WORDS - 1
        around = np.arange(1 - longest, longest)
        for place, at in self._common_seeds(words):
            text, item, shift = np.searchsorted(first, place, "right") - 1, self.owner[at], place - at
            start = np.maximum(first[text], shift + self.first[item])
            stop = np.minimum(first[text + 1], shift + self.first[item + 1])
            here = place[:, None] + around
            inside = (here >= start[:, None]) & (here < stop[:, None])
            here = np.where(inside, here, place[:, None])
            equal = inside & (words[here] == self.words[here - shift[:, None]])
            level = np.zeros((len(place), len(around) + 1), np.int16)
            np.cumsum(_gains(equal), axis=1, out=level[:, 1:])
            enough = np.zeros(len(place), bool)
            for size in range(int(self.needed[item].min(initial=OVERLAP_WORDS)), longest + 1):
                enough |= (self.needed[item] <= size) & (level[:, size:] >= level[:, :-size]).any(axis=1)
            found.append(np.unique(np.stack([text, item, shift], axis=1)[enough], axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Per text and item, the longest overlap: (text, item id, first word, words, equal words)."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, shift in self._alignments(words, first).tolist():
            start = max(int(first[text]), shift + int(self.first[item]))
            stop = min(int(first[text + 1]), shift + int(self.first[item + 1]))
            equal = words[start:stop] == self.words[start - shift:stop - shift]
            low, high = longest_stretch(equal)
            if high - low >= self.needed[item]:
                # Of equally long ones the first, then the one with more equal words.
                found = (high - low, int(first[text]) - start - low, int(equal[low:high].sum()))
                best[text, item] = max(found, best.get((text, item), found))
        for (text, item), (size, before, same) in best.items():
            yield text, self.item_ids[item], -before, size, same


def _blocks(benchmark: DataFrame, shortest_item: int = 1) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, each read from the table when it is its turn."""
    items = benchmark.select("item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    for k in range(count):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()
        yield Passages([row.item_id for row in rows], [row.text for row in rows], shortest_item)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that overlap.

    Columns doc_id, item_id, first_word, n_words and n_equal describe the longest overlap of
    the pair, which begins and ends with an equal word. Words are runs of letters and digits, A-Z in lower case.
    Items of one to five words have to occur word for word. Null and empty texts overlap with nothing.
    An empty table gives no rows; repeated rows are reported as often as they occur.
    """
    names = ["doc_id", "item_id", "first_word", "n_words", "n_equal"]
    schema = ", ".join(f"{name} long" for name in names)
    out = documents.sparkSession.createDataFrame([], schema)
    for passages in _blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch.column("doc_id")
                for texts in slices(batch.column("text")):
                    found = [(doc_ids[texts.first + i].as_py(), *rest) for i, *rest in passages.overlaps(*_words(texts))]
                    columns = zip(*found) if found else [[]] * len(names)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        out = out.union(documents.select("doc_id", "text").mapInArrow(search, schema))
    return out


def without_benchmark(documents: DataFrame, benchmark: DataFrame, shortest_item: int = 6) -> DataFrame:
    """The documents, with their own columns, that overlap with no benchmark item.

    Items of fewer than ``shortest_item`` words remove nothing: a name or a common phrase is no
    sign that a text holds the benchmark.
    """
    for passages in _blocks(benchmark, shortest_item):

        def clean(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for texts in slices(batch.column(batch.schema.get_field_index("text"))):
                    for i, *_ in passages.overlaps(*_words(texts)):
                        keep[texts.first + i] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
