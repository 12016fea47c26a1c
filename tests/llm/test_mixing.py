"""Mixing sources: exact shares, and an even mixture from beginning to end."""

import random

import pytest

from recurra.llm import mixing


@pytest.fixture(scope="module")
def documents(spark):
    """Invented documents of very different lengths; one source holds most, one only empty texts."""
    rng = random.Random(2)
    rows = [(i, rng.choice(["b", "b", "b", "b", "b", "a", "é", None]), "word " * rng.choice([0, 1, 4, 30, 90]), 7) for i in range(400)]
    rows += [(1000, "long", " x\n" * 4000, 7), (1001, "empty", None, 7), (1002, "empty", "\t\n", 7), (3, "b", "one two", 7), (3, "b", "one two", 7)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size long").repartition(5)


def targets(sizes, weights, share, repeats):
    """Deal words out by weight; what a full source cannot take is dealt out again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, left = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    while left > 1e-6:
        hungry = [s for s in order if out[s] < repeats * sizes[s] - 1e-9]
        if not hungry:
            break
        part = left / sum(weight[s] for s in hungry)
        for s in hungry:
            given = min(part * weight[s], repeats * sizes[s] - out[s])
            out[s] += given
            left -= given
    return out


@pytest.mark.parametrize("share", [0.3, 1.5, 2.5])
def test_shares_and_order(documents, share):
    rows = mixing.queue_sources(documents, (3, 1, 2), share).collect()
    sizes = {}
    for r in rows:
        if r.use == 0:
            sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    want = targets(sizes, (3, 1, 2), share, 2)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        assert 0 <= r.taken <= r["size"] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= len(sizes) for s in sizes)
    # The places of the mix have no gap, and at any place every source is within one document of its share.
    mix = sorted((r for r in rows if r.taken), key=lambda r: r.place)
    at, sent, total = 0, dict.fromkeys(sizes, 0), sum(want.values())
    longest = {s: max(r["size"] for r in rows if r.source == s) for s in sizes}
    for r in mix:
        assert r.place == at
        at += r.taken
        sent[r.source] += r.taken
        now = sent[r.source] / want[r.source]
        assert all(want[s] * now - sent[s] <= longest[s] + 2 and sent[s] - want[s] * now <= 2 for s in sizes)
    assert at == pytest.approx(total, abs=len(sizes))


def test_report_has_every_document(documents):
    report = mixing.mix_report(documents, (3, 1, 2), 1.5)
    rows = sorted(map(tuple, report.collect()), key=str)
    assert len(rows) == 405 and rows == sorted(map(tuple, mixing.mix_report(documents.repartition(2), (3, 1, 2), 1.5).collect()), key=str)
    assert all(r.taken <= 2 * r["size"] for r in report.collect())
    assert mixing.mix_report(documents.limit(0), (3, 1, 2), 1.5).collect() == []
