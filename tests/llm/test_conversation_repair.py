"""Conversation repair against a search over all repairs."""

import hashlib
import heapq
import random
import re

import pytest

from recurra.llm import conversation_repair

ALLOWED = re.compile("(s?(ua)+)?")
NOTHING = hashlib.sha256().hexdigest()


def cheapest(turns):
    """Cost, letters and text of the best repair by a shortest-path search that also inserts turns."""
    seen, rows = set(), []
    for role, text in turns:
        visible = re.findall("[^\x20\x09-\x0d]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    queue = [(0, "", 0, "", ())]
    done = set()
    while queue:
        cost, edits, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and ALLOWED.fullmatch(roles):
            return rows, cost, edits, "\n".join(out)
        last = roles[-1:]
        if (at, last) in done:
            continue
        done.add((at, last))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for new in ("user", "assistant"):
            if new[0] in follows:
                heapq.heappush(queue, (cost + 5, edits + "I", at, roles + new[0], (*out, new + ":")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles, out))
            if fault in ("", "truncated"):
                cut = 5 * (fault == "truncated")
                for new, letter in ((role, "K"), ("user", "R"), ("assistant", "R")):
                    if new[:1] and new[:1] in follows:
                        heapq.heappush(queue, (cost + cut + (letter == "R"), edits + letter, at + 1, roles + new[0], (*out, f"{new}:{text}")))
    raise AssertionError("deleting all turns is a repair")


@pytest.fixture(scope="module")
def conversations():
    """Invented turns with faults of all kinds."""
    rng = random.Random(11)
    out = {}
    for i in range(150):
        turns = []
        for turn in range(rng.choice([1, 2, 3, 5, 8, 12])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "User", None])
            text = rng.choice([f"Text {rng.randint(0, 4)}.", f"Question {turn}?\n", f"Text {turn}.", f"Broken {turn}", "", " \t\x0b\r\n", None, "Good! "])
            turns += [(rng.choice([turn, turn, turn + 3, None]), role, text)] * rng.choice([1, 1, 1, 2])
        out[i] = turns
    out[900] = [(turn, rng.choice(["user", "assistant"]), f"Long {turn}{rng.choice('...,')}") for turn in range(300)]
    return out


@pytest.mark.parametrize("places", [conversation_repair._PLACES, 1, 3])
def test_repairs_are_the_cheapest(spark, conversations, places, monkeypatch):
    monkeypatch.setattr(conversation_repair, "_PLACES", places)
    ordered = lambda turns: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", " " if t[2] is None else t[2]))
    for i, turns in conversations.items():
        given = [(t, role or " ", " " if text is None else text) for t, role, text in ordered(turns)]
        rows, cost, edits, text = cheapest([x[1:] for x in given])
        repair = conversation_repair.Repair()
        for (turn, role, words), (_, _, fault) in zip(given, rows):
            repair.add(turn, role, words, fault)
        assert repair.report()[5:] == (cost, edits, hashlib.sha256(text.encode()).hexdigest()), i


def test_report(spark, conversations):
    rows = [(i, *turn, "kept") for i, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    ids = spark.createDataFrame([(i,) for i in [*conversations, 901, None]], "conv_id long")
    got = {r.conv_id: r for r in conversation_repair.repair_report(ids.union(ids), turns).collect()}
    assert set(got) == {*conversations, 901, None}
    assert tuple(got[901])[1:] == tuple(got[None])[1:] == (0, 0, 0, 0, 0, 0, "", NOTHING)
    for i, given in conversations.items():
        given = sorted(((t, role or " ", " " if text is None else text) for t, role, text in given), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        faulty, cost, edits, text = cheapest([x[1:] for x in given])
        numbers = {t for t, *_ in given if t is not None}
        roles = [role[:1] for _, role, _ in given]
        assert tuple(got[i])[1:] == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(fault == kind for *_, fault in faulty) for kind in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            cost, edits, hashlib.sha256(text.encode()).hexdigest(),
        )
    assert conversation_repair.repair_report(ids.limit(0), turns).collect() == []
    assert conversation_repair.repair_report(ids, turns.limit(0)).count() == len(got)
