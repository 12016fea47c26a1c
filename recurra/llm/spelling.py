"""Group spelling variants: words one edit apart, found through suffix order indexes of the vocabulary.

If one edit separates two words, one half of the word is untouched. So a search matches
either half exactly and extends the match across the other half, allowing one error. The
index is an FM-index over the vocabulary, each word between delimiters: a match is an
interval of ranks in the order of all suffixes, and one more character to the left narrows
it. A second index over the reversed words extends matches to the right.

Words are dealt to tasks by their halves, so that each task indexes and searches a bounded
part of the vocabulary, and no pair of words is formed that doesn't match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.arrays import Texts, slices
from recurra.sources.staging import stored

#: Shortest and rarest words that count.
MIN_LENGTH, MIN_COUNT = 5, 3
#: A form has to occur this many times as often as its variant.
FORM_FACTOR = 2
#: Bytes of text whose words are counted at once; hashing them takes about 50 times as much memory.
COUNT_BYTES = 500_000
#: Words that one task indexes; the words of a more common half are dealt to several tasks.
INDEX_WORDS = 50_000
#: Words searched at once, which bounds the memory of a search.
SEARCH_WORDS = 2_000

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: First byte of the characters from U+00C0 to U+00FF, which take two bytes in UTF-8.
_ACCENTED = 0xC3


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z in lower case, counted a few texts at a time."""
    for batch in batches:
        for texts in slices(batch.column("text"), COUNT_BYTES):
            texts = texts.lower()
            accented = np.flatnonzero(texts.data == _ACCENTED)
            letter = _LETTERS[texts.data]
            letter[accented] = letter[accented + 1] = True
            runs = Texts(np.where(letter, texts.data, 32).astype(np.uint8), texts.at, texts.first)
            start, end, _ = runs.words()
            _, first, counts = np.unique(runs.hashes(start, end), return_index=True, return_counts=True)
            raw = runs.data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])


def _delimited(words: Iterable[str]) -> np.ndarray:
    """Code points of all words in a row, with a 0 before each word and after the last."""
    return np.frombuffer("".join(["\0", *(word + "\0" for word in words)]).encode("utf-32-le"), np.uint32).astype(np.int64)


class SuffixRanks:
    """FM-index of a delimited vocabulary: matches are intervals of suffix ranks, extended leftwards."""

    def __init__(self, vocabulary: np.ndarray):
        text = vocabulary[:-1]  # read in a circle, where the first delimiter ends the last word
        self.n = len(text)
        rank = np.unique(text, return_inverse=True)[1]
        step = 1
        while True:  # order all suffixes by their first 2, 4, 8, ... characters
            distinct, rank = np.unique(rank * self.n + np.roll(rank, -step), return_inverse=True)
            if len(distinct) == self.n or step > self.n:
                break
            step *= 2
        order = np.argsort(rank, kind="stable")
        self.word = (np.cumsum(text == 0) - 1)[order]
        self.before = text[order - 1]  # the character before each suffix
        self.letters = np.unique(self.before[self.before > 0])
        # Ranks grouped by that character: a binary search here counts its occurrences before a rank.
        self.places = np.sort(self.before * (self.n + 1) + np.arange(self.n))

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that have ``letter`` before the matches of [low, high)."""
        at = letter.astype(np.int64) * (self.n + 1)
        return np.searchsorted(self.places, at + low), np.searchsorted(self.places, at + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters that stand before matches of each interval: interval number, letter."""
        wide = high - low > len(self.letters)
        some = np.flatnonzero(~wide)
        size = (high - low)[some]
        owner = np.repeat(some, size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[owner]
        pairs = np.unique(owner * (1 << 32) + self.before[at])
        owner, letter = pairs >> 32, pairs & 0xFFFFFFFF
        every = np.flatnonzero(wide)
        owner = np.concatenate([owner[letter > 0], np.repeat(every, len(self.letters))])
        return owner, np.concatenate([letter[letter > 0], np.tile(self.letters, len(every))])


def _within_one_error(index: SuffixRanks, words: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (searched word, indexed word) with the last ``exact`` letters equal and one edit before them.

    A state is a searched word, how many of its letters are still to match, and the interval
    of what has matched. Words without an error and words with one advance side by side, and
    equal states are merged, so words of one repeated letter don't multiply.
    """
    start = np.flatnonzero(words == 0)
    length = np.diff(start) - 1
    rows = np.arange(len(length))

    def narrowed(state: tuple, letter: np.ndarray, used: int) -> tuple:
        row, left, low, high = state
        low, high = index.extend(letter, low, high)
        some = low < high
        return row[some], left[some] - used, low[some], high[some]

    def chosen(state: tuple, which: np.ndarray) -> tuple:
        return tuple(x[which] for x in state)

    def together(*states: tuple) -> tuple:
        return tuple(np.concatenate(x) for x in zip(*states))

    def next_letter(state: tuple) -> np.ndarray:
        return words[start[state[0]] + state[1]]

    # All searches start at the delimiter after the word.
    low, high = index.extend(np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, index.n))
    state = (rows, length, np.repeat(low, len(rows)), np.repeat(high, len(rows)))
    half = [chosen(state, rows[:0])]
    while len(state[0]):
        done = length[state[0]] - state[1] == exact[state[0]]
        half.append(chosen(state, done))
        state = chosen(state, ~done)
        state = narrowed(state, next_letter(state), 1)
    right = together(*half)
    wrong, found = chosen(right, rows[:0]), [chosen(right, rows[:0])]
    while len(right[0]) or len(wrong[0]):
        owner, letter = index.letters_before(*right[2:])
        wider = chosen(right, owner)
        inserted = narrowed(wider, letter, 0)
        differs = np.flatnonzero(wider[1] > 0)
        differs = differs[letter[differs] != next_letter(chosen(wider, differs))]
        replaced = narrowed(chosen(wider, differs), letter[differs], 1)
        right = chosen(right, right[1] > 0)
        deleted = (right[0], right[1] - 1, *right[2:])
        wrong = together(wrong, inserted)
        whole = wrong[1] == 0
        found.append(narrowed(chosen(wrong, whole), np.zeros(whole.sum(), np.int64), 0))
        wrong = chosen(wrong, ~whole)
        wrong = together(narrowed(wrong, next_letter(wrong), 1), replaced, deleted)
        same = (wrong[0] * (index.n + 1) + wrong[2]) * (index.n + 1) + wrong[3]
        wrong = chosen(wrong, np.unique(same, return_index=True)[1])
        right = narrowed(right, next_letter(right), 1)
    row, _, low, _ = together(*found)
    return row, index.word[low]  # words are distinct, so a whole word is one suffix


def _search(table: pa.Table) -> pa.Table:
    """Near words of the searched words of one task: word, near, near_n."""
    searched = table.column("exact").is_valid().to_numpy()
    frame = table.select(["word", "backwards", "n", "exact"]).to_pandas()
    out = {"word": [], "near": [], "near_n": []}
    for backwards in (False, True):
        mine = frame.backwards == backwards
        posted = frame[mine & ~searched].drop_duplicates("word")
        asked = frame[mine & searched]
        if posted.empty or asked.empty:
            continue
        spell = lambda words: _delimited(word[::-1] if backwards else word for word in words)
        near, near_n = posted.word.to_numpy(), posted.n.to_numpy()
        index = SuffixRanks(spell(posted.word))
        for at in range(0, len(asked), SEARCH_WORDS):
            part = asked.iloc[at:at + SEARCH_WORDS]
            row, other = _within_one_error(index, spell(part.word), part.exact.to_numpy().astype(np.int64))
            word = part.word.to_numpy()[row]
            differ = word != near[other]
            out["word"].append(word[differ])
            out["near"].append(near[other][differ])
            out["near_n"].append(near_n[other][differ])
    kinds = {"word": pa.string(), "near": pa.string(), "near_n": pa.int64()}
    return pa.table({name: pa.array(np.concatenate(x) if x else [], kinds[name]) for name, x in out.items()})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of distinct words exactly one inserted, deleted or replaced character apart.

    ``vocabulary`` has distinct words (word, n) of ``MIN_LENGTH`` characters or more. Returns
    word, near, near_n, every pair both ways; a pair may come up more than once. A word is
    posted under the ends that words of nearly its length would match exactly, and searched
    for under its own two halves.
    """
    length = F.length("word")
    halves = F.explode(F.array(F.struct(F.lit(False).alias("backwards")), F.struct(F.lit(True).alias("backwards"))))
    sided = vocabulary.select("word", "n", halves.alias("side")).select("word", "n", "side.backwards")
    # Of a word of k letters the first k // 2 are one half; the other half is one longer if k is odd.
    half = lambda k: F.when(F.col("backwards"), F.floor(k / 2)).otherwise(F.ceil(k / 2)).cast("int")
    end = lambda size: F.when(F.col("backwards"), F.left("word", size)).otherwise(F.right("word", size))
    posted = sided.withColumn("size", F.explode(F.array_distinct(F.array(*(half(length + k) for k in (-1, 0, 1))))))
    posted = posted.withColumn("half", end(F.col("size")))
    asked = sided.withColumn("exact", half(length)).withColumn("half", end(F.col("exact")))

    # Halves shared by very many words are dealt to several tasks, and their searches go to each.
    common = posted.groupBy("backwards", "half").count().filter(F.col("count") > INDEX_WORDS)
    common = common.select("backwards", "half", F.ceil(F.col("count") / INDEX_WORDS).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    posted = posted.join(common, ["backwards", "half"], "left").select(
        "word", "backwards", "n", F.lit(None).cast("int").alias("exact"), "half", F.pmod(F.xxhash64("word"), parts).alias("part")
    )
    asked = asked.join(common, ["backwards", "half"], "left").select(
        "word", "backwards", "n", "exact", "half", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")
    )
    shards = 4 * vocabulary.count() // INDEX_WORDS + 1
    shard = F.pmod(F.xxhash64("half", "part"), F.lit(shards)).alias("shard")
    rows = posted.union(asked).select("word", "backwards", "n", "exact", shard)
    return rows.groupBy("shard").applyInArrow(_search, "word string, near string, near_n long")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The vocabulary of documents (text) with each word's usual form.

    Words are runs of letters (A-Z in lower case) of ``MIN_LENGTH`` characters or more that
    occur ``MIN_COUNT`` times or more. Returns word, n (occurrences), n_near (words one edit
    apart), form and form_n: its most frequent near word (the first in code point order, if
    several are) where that occurs ``FORM_FACTOR`` times as often, else null; and root, the
    last word reached through forms, the word itself if it has none. Null and empty texts have
    no words; an empty table gives no rows.
    """
    counted = documents.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = stored(counted.filter((F.col("n") >= MIN_COUNT) & (F.length("word") >= MIN_LENGTH)), "vocabulary")
    # At most as many near words as single edits of the word.
    near = F.collect_set(F.struct((-F.col("near_n")).alias("minus"), "near"))
    best = near_words(vocabulary).groupBy("word").agg(F.size(near).cast("long").alias("n_near"), F.array_min(near).alias("best"))
    is_form = -F.col("best.minus") >= FORM_FACTOR * F.col("n")
    forms = stored(
        vocabulary.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus")).alias("form_n"),
        ), "forms",
    )
    # Forms grow in frequency, so chains are short and have no loops; each round doubles the steps taken.
    steps = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        steps = longer.select("word", "root")
        if longer.filter("next is not null").isEmpty():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
