"""Quality rules for documents, run as a short-circuit cascade.

Rules are independent tests that reject a document. Their order does not change the
verdict, only the work: each rule's cost and share of rejections are measured on a
sample, and the rules run by rejections per second, so most rejected documents meet few
tests. Everything is built-in column functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.llm.columns import once
from recurra.sources.staging import stored

#: White space is the ASCII blank and the controls from tab to carriage return.
SPACE = "[ \\t-\\r]+"
VISIBLE = "[^ \\t-\\r]"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8
#: Rows on which rule costs are measured; they settle the order of the rules, not the verdict.
SAMPLE_ROWS = 400
#: Longest text on which they are measured, which bounds the size of the sample.
SAMPLE_CHARACTERS = 20_000


def _repeated_words(words: Column) -> Column:
    """How many of the words lie inside eight-word windows that occur twice or more.

    Window hashes are built by doubling: of two words, of four, of eight. Only where a text
    has fewer distinct hashes than windows are they sorted with their places, so that equal
    ones are neighbours.
    """
    def joined(hashes: Column, apart: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))

    def repeated_places(windows: Column) -> Column:
        def as_neighbour(placed: Column, x: Column, k: Column) -> Column:
            return F.coalesce(F.get(placed, k)["hash"] == x["hash"], F.lit(False))

        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        twice = lambda placed: F.filter(placed, lambda x, k: as_neighbour(placed, x, k - 1) | as_neighbour(placed, x, k + 1))
        return F.sort_array(F.transform(once(placed, twice), lambda x: x["at"]))

    def covered(places: Column) -> Column:
        """Words in windows from these places on; overlapping windows share words."""
        step = lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(places, k + 1) - at, F.lit(WINDOW_WORDS)))
        return F.aggregate(F.transform(places, step), F.lit(0).cast("long"), lambda total, x: total + x)

    def counted(windows: Column) -> Column:
        some = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(some, once(repeated_places(windows), covered)).otherwise(F.lit(0).cast("long"))

    eights = lambda words: once(joined(words, 1), lambda twos: once(joined(twos, 2), lambda fours: joined(fours, 4)))
    whole = lambda words: F.slice(eights(words), F.lit(1), F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
    return once(words, lambda words: once(whole(words), counted))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def measures(text: Column, words: Column | None = None) -> dict[str, Column]:
    """What the rules look at, each computed from the text alone, or from its words where these are given.

    n_words, word_chars (characters inside words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line), n_repeat_words (words inside an eight-word window found twice
    or more), n_lines, n_letters and n_capitals.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(VISIBLE))
    found = {
        "n_words": F.regexp_count(text, F.lit(VISIBLE + "+")) if words is None else F.size(words),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "") if words is None else F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": once(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": _repeated_words(words_of(text) if words is None else words),
        "n_lines": F.size(F.split(text, "\n")),
        "n_letters": F.length(F.regexp_replace(text, "[^\\p{L}]+", "")),
        "n_capitals": F.length(F.regexp_replace(text, "[^\\p{Lu}]+", "")),
    }
    return {name: column.cast("long") for name, column in found.items()}


#: Measures that reports show.
REPORTED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: A rule takes the measures by name and gives a test that rejects a document.
Rule = Callable[[Mapping[str, Column]], Column]


def too_short(m: Mapping[str, Column]) -> Column:
    return m["n_words"] < 20


def too_repetitive(m: Mapping[str, Column]) -> Column:
    """More than 30% of the words lie in repeated windows."""
    return 100 * m["n_repeat_words"] > 30 * m["n_words"]


RULES: dict[str, Rule] = {
    "length": too_short,
    "repetition": too_repetitive,
    "symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 25 * m["n_words"]),
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "capitals": lambda m: 2 * m["n_capitals"] > m["n_letters"],
}


def order_rules(texts: DataFrame, rules: Mapping[str, Rule]) -> list[str]:
    """Rule names by rejected share per second over ``texts``, the rules' measures included."""
    merit = {}
    every = measures(F.col("text"))
    for name, rule in rules.items():
        share = texts.select(F.avg(F.coalesce(rule(every), F.lit(False)).cast("double")).alias("share"))
        share.first()
        began = time.perf_counter()
        found = share.first().share or 0.0
        merit[name] = found / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -merit[name])


def first_texts(documents: DataFrame) -> DataFrame:
    """A few texts as a table of their own; fetching them reads only as many files as it takes."""
    short = documents.select("text").filter(F.length("text") <= SAMPLE_CHARACTERS)
    texts = [row.text for row in short.limit(SAMPLE_ROWS).collect()]
    values = F.array(*(F.lit(text) for text in texts)).cast("array<string>")
    return documents.sparkSession.range(1).select(F.explode(values).alias("text"))


def rule_order(documents: DataFrame, rules: Mapping[str, Rule]) -> list[str]:
    """Rule names in the order of the cascade for these documents."""
    return order_rules(stored(first_texts(documents), "quality-sample"), rules)


def rejected_by(order: list[str], rules: Mapping[str, Rule], m: Mapping[str, Column]) -> Column:
    """The first rule of the cascade that rejects, or null; later rules and their measures are not computed then.

    A rule that gives null does not reject.
    """
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name](m), name).otherwise(verdict)
    return verdict


def quality_report(documents: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """One row per document: doc_id, its measures, base_failed (too short or too repetitive) and kept (no rule rejects it).

    A null text measures as empty. An empty table gives no rows.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words_of(F.col("text")))
    found = measures(F.col("text"), F.col("words"))
    measured = texts.select("doc_id", "text", *(found[name].alias(name) for name in REPORTED))
    # The other measures are left to the rules that need them.
    m = found | {name: F.col(name) for name in REPORTED}
    return measured.select(
        "doc_id", *REPORTED,
        (too_short(m) | too_repetitive(m)).alias("base_failed"), rejected_by(rule_order(documents, rules), rules, m).isNull().alias("kept"),
    )


def keep_good(documents: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their own columns.

    Each document meets the rules one after another, and the first that rejects it spares it
    the measures of all later ones.
    """
    order, m = rule_order(documents, rules), measures(F.coalesce("text", F.lit("")))
    # Most rules compare with the number of words, so it is counted once.
    verdict = once(m["n_words"], lambda n_words: rejected_by(order, rules, {**m, "n_words": n_words}))
    return documents.filter(verdict.isNull())
