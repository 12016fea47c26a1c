"""Repair the turn structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Turns may be kept, given another role, deleted, or inserted. The cheapest
repair is the shortest path through a graph of turns and roles. An edge's weight is one
integer: its high digits are the cost of the edit, its low digits the edit's letter at the
place it has in the list of edits. So the smallest sum is the cheapest repair and, among
equal ones, the first in alphabetical order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters and costs of the edits.
KEEP, RELABEL, DELETE = "K", "R", "D"
RELABEL_COST, DELETE_COST = 1, 2
#: For an inserted turn, whose text is empty. As long as this exceeds two deletions, no cheapest repair inserts a turn: taking
#: out an inserted turn and one beside it leaves the roles in order, and where that strands a system turn, it goes too.
INSERT_COST = 5
#: For a turn that breaks off and isn't deleted.
CUT_COST = 5

#: Roles by first letter, as nodes of the graph; the empty text is the start.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
#: Edits whose letters share one integer; earlier ones are replaced by their rank.
_PLACES = 64
_DIGIT = 7  # bits of an ASCII letter

_REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class _Path:
    """The best repair so far that ends in one role: weight, edits before the digits of the weight, and text."""

    __slots__ = ("weight", "edits", "digest")

    def __init__(self, weight: int, edits: tuple, digest):
        self.weight, self.edits, self.digest = weight, edits, digest


class Repair:
    """Reads the turns of one conversation in order; memory doesn't grow with their texts."""

    def __init__(self):
        self.paths = {"": _Path(0, (), hashlib.sha256())}
        self.place = _PLACES
        self.blank = self.duplicate = self.truncated = self.illegal = self.gaps = 0
        self.role = self.first_turn = self.turn = None

    def _edges(self, role: str, fault: str) -> Iterator[tuple[str, str, str, int]]:
        """Edits of one turn: role before, role after, letter, cost."""
        for before in self.paths:
            yield before, before, DELETE, DELETE_COST
            if fault in ("blank", "duplicate"):
                continue
            cut = CUT_COST if fault == "truncated" else 0
            for after in _NEXT[before]:
                if role[:1] == after:
                    yield before, after, KEEP, cut
                elif after in _NAMES:
                    yield before, after, RELABEL, cut + RELABEL_COST

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.turn:
            # Missing numbers between this turn and the one before.
            self.gaps += turn - self.turn - 1 if self.turn is not None else 0
            self.turn = turn
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        if not self.place:
            self._settle()
        self.place -= 1
        best: dict[str, tuple] = {}
        for before, after, letter, cost in self._edges(role, fault):
            weight = self.paths[before].weight + (cost << _DIGIT * (_PLACES + 1)) + (ord(letter) << _DIGIT * self.place)
            if after not in best or weight < best[after][0]:
                best[after] = weight, before, letter
        paths = {}
        for after, (weight, before, letter) in best.items():
            path = self.paths[before]
            digest = path.digest
            if letter != DELETE:
                named = role if letter == KEEP else _NAMES[after]
                digest = digest.copy()
                digest.update(f"{chr(10) if before else ''}{named}:{text}".encode())
            paths[after] = _Path(weight, path.edits, digest)
        self.paths = paths

    def _settle(self) -> None:
        """Move the letters of all weights into lists of edits and put the lists' alphabetical rank in their place."""
        digits = (1 << _DIGIT * (_PLACES + 1)) - 1
        ranks = {low: rank for rank, low in enumerate(sorted({path.weight & digits for path in self.paths.values()}))}
        for path in self.paths.values():
            path.edits = path.edits, self._letters(path.weight)
            path.weight = path.weight - (path.weight & digits) + (ranks[path.weight & digits] << _DIGIT * _PLACES)
        self.place = _PLACES

    def _letters(self, weight: int) -> str:
        return "".join(chr(weight >> _DIGIT * at & (1 << _DIGIT) - 1) for at in range(_PLACES - 1, self.place - 1, -1))

    def report(self) -> tuple:
        path = min((self.paths[end] for end in ("", "a") if end in self.paths), key=lambda path: path.weight)
        parts, edits = [self._letters(path.weight)], path.edits
        while edits:
            edits, part = edits
            parts.append(part)
        return (
            self.gaps, self.blank, self.duplicate, self.truncated, self.illegal,
            path.weight >> _DIGIT * (_PLACES + 1), "".join(reversed(parts)), path.digest.hexdigest(),
        )


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports of conversations whose turns come in order, a batch at a time."""
    names = [part.split(" ")[0] for part in _REPORT.split(", ")]
    kinds = [pa.string() if name in ("audit", "repaired_sha256") else pa.int64() for name in names]

    def reported(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds, strict=True)], names)

    open_id, repair = None, None
    for batch in batches:
        done = []
        for conv_id, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if repair is None or conv_id != open_id:
                if repair is not None:
                    done.append((open_id, *repair.report()))
                open_id, repair = conv_id, Repair()
            repair.add(turn, role, text, fault)
        if done:
            yield reported(done)
    if repair is not None:
        yield reported([(open_id, *repair.report())])


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``conversations`` (conv_id) names the conversations to report on; ``turns`` has conv_id,
    turn, role and text. Turns are taken in order of their number, null first; turns with one
    number by role, then text. A null role or text counts as one blank. A turn's first fault
    counts: blank, duplicate (role and text as in an earlier turn) or truncated (the last
    visible character ends no sentence). Blank and duplicate turns have to be deleted.

    Returns one row per distinct conv_id: gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours with roles in the wrong order), cost, audit (a letter per
    edit: K keep, R change the role, D delete) and repaired_sha256, the digest of the repaired
    ``role:text`` lines. A conversation without turns has zeros, no edits and the digest of an
    empty text. One task reads the turns of one conversation, since the digest needs them in
    order; it sorts them on disk and holds one batch of them at a time.
    """
    visible = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(visible == "", "blank").when(F.col("earlier") > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    )
    blank = F.lit(" ")
    ordered = (
        turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
        .repartition("conv_id")
        .withColumn("earlier", F.row_number().over(same))
        .select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", fault.alias("fault"))
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault") == "duplicate")
    )
    repaired = ordered.mapInArrow(_repair, _REPORT).withColumnRenamed("conv_id", "_id")
    missing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    names = [name for name in repaired.columns if name != "_id"]
    return (
        conversations.select("conv_id").distinct()
        .join(repaired, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
        .select("conv_id", *(F.coalesce(name, F.lit(missing.get(name, 0))).alias(name) for name in names))
    )
