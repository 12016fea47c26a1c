"""Find credentials in texts: known formats, and strings that look like random key material.

Random-looking strings go through a battery of randomness tests in the encoding their
characters suggest. Since ordinary names sometimes pass on short strings, the number of
false reports is controlled: each string gets the chance that an ordinary name looks like
this, and the Benjamini-Hochberg procedure over the strings of all documents picks which to
report. All of it is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.llm.columns import once

#: Known formats, in the order that breaks ties between spans with one start. The second
#: group of an assignment is the secret.
ASSIGNMENT = "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "[0-9a-f]{24,}"
SECRET_CHARACTERS = 6
#: Strings that may be key material in some encoding.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"

#: The first marks matches; the second stands in for it where a text has it. Both are private-use characters.
_MARK, _STAND_IN = "\ue000", "\ue001"
#: Parts of a text whose lengths are summed up together.
_BLOCK = 128
_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_="
#: In ordinary names, how many bits of surprise each letter from a to z is after each letter from a to z. Counted in
#: English, German, French, Spanish, Italian, Dutch and Portuguese words, with a share of any pair for abbreviations.
_LETTER_PAIRS = (
    "75457656575343757343566767 36672766357477477456377757 37674772574567377564577777 36752676367566467556477767 "
    "56546666476453767244666567 37763467277476377455477767 36772765476565467445476777 37772777377465377464476777 "
    "55454547776452467534757676 27762777376776367767377777 27763765476576367554475777 36652667377476467754577757 "
    "24762777377646447756577777 46533537475675467743567766 65547657675442547354455777 37663675477477347354477767 "
    "47776777577676676566176777 36652656376655467544566766 47363665375666547643466767 37662674377567467445576756 "
    "45564557576442657344777777 37771777377776377667677777 27762775377675477457577777 46363576377567537652677557 "
    "36664667476544437544576767 37771776377677577775375776"
)
#: In ordinary names, how often a digit, capital, small letter or sign is followed by each of these.
_KINDS = ((0.7, 0.07, 0.08, 0.15), (0.05, 0.6, 0.28, 0.07), (0.03, 0.05, 0.85, 0.07), (0.2, 0.15, 0.55, 0.1))
#: Encodings that a string can be read in, small and capital letters apart.
_READINGS = 6
#: Random strings stay within this many standard deviations in all three tests, but for one in a thousand.
RANDOM_LIMIT = 3.5
#: Share of false reports to accept among the reported random strings of all documents.
FALSE_SHARE = 0.01
#: Largest rarity told apart; its chance is still above zero as a double.
_RAREST = 700.0


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as structs (start, end, value), offsets in characters.

    Matches are wrapped in a mark that the text cannot contain, and the text is split there:
    every second part is a match, and the lengths before it give its place. Lengths are summed
    up in blocks first, so a text with very many matches costs little more for each.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit(_STAND_IN)), pattern, f"{_MARK}$0{_MARK}")
    total = lambda lengths: F.aggregate(lengths, F.lit(0), lambda so_far, x: so_far + x)
    block = lambda i: F.floor(i / _BLOCK).cast("int")

    def placed(parts: Column, lengths: Column, before: Column) -> Column:
        def span(i: Column) -> Column:
            start = F.get(before, block(i)) + total(F.slice(lengths, block(i) * _BLOCK + 1, i % _BLOCK))
            part = F.get(parts, i)
            return F.struct(start.alias("start"), (start + F.length(part)).alias("end"), part.alias("value"))

        return F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), span)

    def before_blocks(lengths: Column) -> Column:
        blocks = F.sequence(F.lit(0), block(F.size(lengths)))
        sums = F.transform(blocks, lambda b: total(F.slice(lengths, b * _BLOCK + 1, F.lit(_BLOCK))))
        return once(sums, lambda sums: F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b))))

    found = once(F.split(marked, _MARK, -1), lambda parts: once(
        F.transform(parts, F.length), lambda lengths: once(before_blocks(lengths), lambda before: placed(parts, lengths, before))
    ))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _sum(values: Column, term) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + term(x))


def _pair_costs() -> list[float]:
    """Negative log chance in ordinary names of each character of the alphabet after each other, row by row."""
    pairs = _LETTER_PAIRS.split(" ")
    kind = lambda c: 0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3

    def chance(a: str, b: str) -> float:
        if a.isalpha() and b.isalpha():
            return 2.0 ** -int(pairs[ord(a.lower()) - ord("a")][ord(b.lower()) - ord("a")])
        return (1 / 10, 1 / 26, 1 / 26, 1 / 5)[kind(b)]

    return [-math.log(_KINDS[kind(a)][kind(b)] * chance(a, b)) for a in _ALPHABET for b in _ALPHABET]


def _encoded(found: Column) -> Column:
    """Candidates as numbers in the encoding their characters suggest."""

    def read(x: Column) -> Column:
        hexadecimal = x["value"].rlike("^([0-9a-f]+|[0-9A-F]+)$")
        one_case = x["value"].rlike("^([0-9a-z]+|[0-9A-Z]+)$")
        letters = F.when(hexadecimal, 16.0).when(x["value"].rlike("^[A-Z2-7]+=*$"), 32.0).when(one_case, 36.0).otherwise(64.0)
        value = F.when(one_case, F.upper(x["value"])).otherwise(x["value"])
        codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_ALPHABET), c).cast("double"))
        return F.struct(
            x["start"].alias("start"), x["end"].alias("end"), letters.alias("letters"),
            F.length(x["value"]).cast("double").alias("n"), codes.alias("codes"),
        )

    return F.transform(found, read)


def _counted(encoded: Column) -> Column:
    """Adds what the tests need: squared letter counts, changes between alphabet halves, products and costs of neighbours."""
    costs = F.split(F.lit(" ".join(f"{cost:.3f}" for cost in _pair_costs())), " ").cast("array<double>")

    def count(x: Column) -> Column:
        codes, n = x["codes"], x["n"]
        half = F.when(x["letters"] == 16, 8.5).when(x["letters"] == 32, 20.5).when(x["letters"] == 36, 18.5).otherwise(32.5)
        following = F.slice(codes, F.lit(2), F.size(codes) - 1)
        pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"), following.alias("b"))
        squares = _sum(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda y: y == c)), F.lit(2.0)))
        return F.struct(
            x["start"].alias("start"), x["end"].alias("end"), x["letters"].alias("letters"), n.alias("n"),
            squares.alias("squares"),
            _sum(pairs, lambda p: ((p["a"] > half) != (p["b"] > half)).cast("double")).alias("changes"),
            _sum(pairs, lambda p: p["a"] * p["b"]).alias("products"),
            _sum(pairs, lambda p: F.get(costs, ((p["a"] - 1) * len(_ALPHABET) + p["b"] - 1).cast("int"))).alias("cost"),
            (_sum(codes, lambda c: c) / n).alias("mean"), (_sum(codes, lambda c: c * c) / n).alias("power"),
        )

    return F.transform(encoded, count)


def _tested(counted: Column) -> Column:
    """All candidates with their rarity: the negative log chance that an ordinary name looks as random, in tenths.

    Key material has every string of an encoding equally often. How much more often it has this
    one than ordinary names do is at least r for at most one in r ordinary names (Markov's
    inequality), which gives the chance. Candidates that fail a randomness test have chance 1.
    """

    def is_random(x: Column) -> Column:
        n, free = x["n"], x["letters"] - 1
        uneven = (x["squares"] * x["letters"] / n - n - free) / F.sqrt(2 * free)
        runs = (2 * x["changes"] - (n - 1)) / F.sqrt(n - 1)
        variance = x["power"] - x["mean"] * x["mean"]
        serial = F.when(variance > 0, (x["products"] / (n - 1) - x["mean"] * x["mean"]) / variance * F.sqrt(n))
        return (uneven < RANDOM_LIMIT) & (F.abs(runs) < RANDOM_LIMIT) & (F.abs(serial) < RANDOM_LIMIT)

    def rarity(x: Column) -> Column:
        # The first character counts as one of its alphabet in both.
        gain = x["cost"] - (x["n"] - 1) * F.log(x["letters"]) - math.log(_READINGS)
        return F.when(is_random(x), F.floor(F.greatest(F.lit(0.0), F.least(gain, F.lit(_RAREST))) * 10) / 10).otherwise(0.0)

    return F.transform(counted, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), rarity(x).alias("rarity")))


def _reported_from(tested: DataFrame) -> DataFrame:
    """One row with the least rarity to report, null for none: Benjamini-Hochberg over the candidates of all documents."""
    counts = tested.select(F.explode("tested.rarity").alias("rarity")).groupBy("rarity").count()

    def step(state: Column, x: Column) -> Column:
        rarer = state["rarer"] + x["count"]
        enough = F.exp(-x["rarity"]) * F.col("total") <= FALSE_SHARE * rarer
        return F.struct(rarer.alias("rarer"), F.when(enough, x["rarity"]).otherwise(state["least"]).alias("least"))

    start = F.struct(F.lit(0).cast("long").alias("rarer"), F.lit(None).cast("double").alias("least"))
    return counts.agg(
        F.sort_array(F.collect_list(F.struct("rarity", "count")), asc=False).alias("counts"), F.sum("count").alias("total")
    ).select(F.aggregate("counts", start, step, lambda state: state["least"]).alias("least"))


def _outside_known(candidates: Column, assigned: Column) -> Column:
    """Candidates that no known secret overlaps.

    Access and hexadecimal keys consist of characters of candidates, so a candidate that one
    overlaps contains it. Assignments are handed down in a struct, which finds them once per
    text; named inside the filter, they would be searched for again with every candidate.
    """
    rest = F.filter(candidates, lambda x: ~x["value"].rlike(f"{ACCESS_KEY}|{HEX_KEY}"))
    overlap = lambda x: lambda known: (known["start"] < x["end"]) & (x["start"] < known["end"])
    both = F.struct(rest.alias("candidates"), assigned.alias("assigned"))
    return once(both, lambda s: F.filter(s["candidates"], lambda x: ~F.exists(s["assigned"], overlap(x))))


def _labelled(spans: Column, kind: str, order: int) -> Column:
    return F.transform(
        spans, lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def find_secrets(documents: DataFrame) -> DataFrame:
    """Documents as one column ``row`` with ``known`` and ``spans``: arrays of (start, order, end, kind).

    ``known`` holds the matches of the known formats (assign, access, hex); ``spans`` adds
    random-looking strings outside them. Offsets count characters, ends are exclusive, spans
    are ordered by start, then kind. A null or empty text has no spans. Which random-looking
    strings are reported depends on all documents given, which are read twice for it.
    """
    text = F.col("text")
    frame = documents.select(F.struct("*").alias("row")).withColumn("text", F.coalesce("row.text", F.lit("")))
    secret = lambda x: F.length(F.regexp_extract(x["value"], ASSIGNMENT, 2)) >= SECRET_CHARACTERS
    frame = frame.withColumns({
        "assign": F.filter(matches(text, ASSIGNMENT), secret),
        "access": matches(text, ACCESS_KEY),
        "hex": matches(text, HEX_KEY),
        "candidates": matches(text, CANDIDATE),
    }).withColumn(
        "known",
        F.array_sort(F.concat(*(_labelled(F.col(kind), kind, i) for i, kind in enumerate(("assign", "access", "hex"))))),
    )
    apart = _outside_known(F.col("candidates"), F.col("assign"))
    tested = frame.select("row", "known", _tested(_counted(_encoded(apart))).alias("tested"))
    random = F.filter("tested", lambda x: F.coalesce(x["rarity"] >= F.col("least"), F.lit(False)))
    return tested.crossJoin(F.broadcast(_reported_from(tested))).select(
        "row", "known", F.array_sort(F.concat("known", _labelled(random, "random", 3))).alias("spans")
    )


def secret_report(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, known secrets by kind, a digest of their places, and all spans as text."""
    spelled = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents).select(
        "row.doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(spelled(F.col("known")), 256).alias("base_sha256"), spelled(F.col("spans")).alias("spans"),
    )
