"""Format preference pairs: one shared prompt, two completions with training masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written before and after its text, and the role whose text is trained on.
OPENING, CLOSING = "<|{role}|>\n", "\n"
TRAINED_ROLE = "assistant"


def _turns(conversations: DataFrame) -> DataFrame:
    """One row per pair_id with its turns in order; equal turn numbers are ordered by role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.filter("pair_id is not null").groupBy("pair_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def _written(turns: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.transform(
        turns, lambda t: F.struct(F.concat(F.lit(before), t["role"], F.lit(after)).alias("head"), t["text"].alias("text"), t["role"].alias("role"))
    )


def _joined(written: Column) -> Column:
    return F.array_join(F.transform(written, lambda t: F.concat(t["head"], t["text"], F.lit(CLOSING))), "")


def _mask(written: Column) -> Column:
    """Trained stretches (start, end) in characters of the joined text: texts of the trained role."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["head"])
        end = begin + F.length(turn["text"])
        spans = F.when(
            turn["role"] == TRAINED_ROLE, F.array_append(state["spans"], F.struct(begin.alias("start"), end.alias("end")))
        ).otherwise(state["spans"])
        return F.struct((end + len(CLOSING)).alias("at"), spans.alias("spans"))

    return F.aggregate(written, start, step, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Training pairs from two tables of turns (pair_id, turn, role, text).

    The longest run of first turns that both conversations of a pair share, in role and text,
    becomes the prompt and is written once; the rest of each is its completion, with the
    stretches to train on. Columns: pair_id, prompt_turns, prompt, chosen, chosen_mask,
    rejected, rejected_mask. Equal conversations have empty completions; a pair that is missing
    on one side, or has no id, is left out. A null role or text counts as empty.
    """
    both = _turns(chosen).withColumnRenamed("turns", "good").join(_turns(rejected).withColumnRenamed("turns", "bad"), "pair_id")
    differs = lambda t, i: (t["role"] != F.get("bad", i)["role"]) | (t["text"] != F.get("bad", i)["text"])
    shorter = F.least(F.size("good"), F.size("bad"))
    first = F.array_min(F.filter(F.transform(F.slice("good", F.lit(1), shorter), lambda t, i: F.when(differs(t, i), i)), lambda i: i.isNotNull()))
    rest = lambda side: _written(F.slice(side, F.col("prompt_turns") + 1, F.size(side)))
    return (
        both.withColumn("prompt_turns", F.coalesce(first, shorter))
        .withColumns({"shared": _written(F.slice("good", F.lit(1), F.col("prompt_turns"))), "good": rest("good"), "bad": rest("bad")})
        .select(
            "pair_id", "prompt_turns", _joined(F.col("shared")).alias("prompt"),
            _joined(F.col("good")).alias("chosen"), _mask(F.col("good")).alias("chosen_mask"),
            _joined(F.col("bad")).alias("rejected"), _mask(F.col("bad")).alias("rejected_mask"),
        )
    )
