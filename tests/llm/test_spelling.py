"""Spelling variants against a comparison of all words with each other."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from recurra.llm import spelling


def edits(word, alphabet):
    """All words one inserted, deleted or replaced character away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    return (out | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def variants(texts):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in Counter(runs).items() if n >= 3 and len(word) >= 5}
    alphabet = {c for word in counts for c in word}
    near = {word: edits(word, alphabet) & set(counts) for word in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    out = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (n, len(near[word]), form[word], counts.get(form[word]), root)
    return out


@pytest.fixture(scope="module")
def texts():
    """Invented words with typing errors, made up for the test."""
    rng = random.Random(3)
    stems = ["".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "a" * 300, "a" * 299, "Ñandúes", "ÉTÉÉÉ"]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([3, 9, 30, 70])
        for other in rng.sample(sorted(edits(stem, "abc")), 3):
            words += [other] * rng.choice([2, 3, 4, 10, 20])
    rng.shuffle(words)
    joined = [rng.choice([" ", ", ", "\n", "1", "-"]).join(words[i:i + 40]) for i in range(0, len(words), 40)]
    return [*joined, "", None, "42 !", "łąka 日本 \U0001f600 word"]


@pytest.mark.parametrize("index_words", [spelling.INDEX_WORDS, 7])
def test_variants_equal_brute_force(spark, texts, index_words, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    documents = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    want = variants(texts)
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(documents).collect()}
    assert len(want) > 100 and any(v[2] and v[4] != v[2] for v in want.values())
    assert got == want


def test_no_words(spark):
    documents = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert spelling.spelling_variants(documents).collect() == []
    assert spelling.spelling_variants(documents.limit(0)).collect() == []


def test_counting_words_takes_little_memory():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(2000)]  # invented words
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(rng.choices(words, k=250)) for _ in range(3000)]})
    list(spelling._count_words([batch.slice(0, 1000)]))  # fills the table of powers
    tracemalloc.start()
    counted = sum(sum(out.column("n").to_pylist()) for out in spelling._count_words([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 750_000
    assert peak < 20_000_000
