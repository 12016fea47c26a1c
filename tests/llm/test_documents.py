"""Document operators against brute force on small tables with odd rows."""

import hashlib
import itertools
import os
import random
import re
import textwrap
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from recurra.llm import decontamination, licenses, near_duplicates, packing, personal_data, quality, repeated_text, secrets
from tests.llm.test_pages_and_chats import best_fit_one_by_one

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def texts():
    """Invented word salad with copies, near copies, shared passages, an empty and a null text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = prose(120), prose(60)
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in base.split(" ")) for _ in range(12)]
    out = [base, base, *near, prose(40) + "\n" + passage, passage + " " + prose(30), prose(2500), "a" * 700, "one two", "ONE two", "x", "", None, " \n\t "]
    return dict(enumerate(out + [prose(rng.randint(5, 90)) for _ in range(20)]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "kept", i) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_words long").repartition(3)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
    got = by_id(near_duplicates.near_duplicates(documents, shingle_words=4))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts
    }


@pytest.mark.parametrize("limit, value", [("BLOCK", 4), ("BLOCK_BYTES", 3000)])
def test_large_families_are_compared_in_blocks(spark, documents, monkeypatch, limit, value):
    """Chains of invented texts, each a little further from the first, so that few are linked with a family's centre."""
    rng = random.Random(8)
    rows = []
    for chain in range(4):
        words = [f"{chain}-{k}" for k in range(150)]
        for step in range(25):
            rows.append((10_000 + 100 * chain + step, " ".join(words)))
            at = rng.randrange(140)
            words[at:at + 2] = [f"new{chain}-{step}"] * 2
    documents = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    want = {i: r.component_id for i, r in by_id(near_duplicates.near_duplicates(documents)).items()}
    assert [want[i] for i, _ in rows] == [i - i % 100 for i, _ in rows]
    monkeypatch.setattr(near_duplicates, limit, value)
    assert {i: r.component_id for i, r in by_id(near_duplicates.near_duplicates(documents)).items()} == want


@pytest.mark.parametrize("sorted_kinds", [repeated_text.SORTED_KINDS, 2, 1])
def test_repeated_passages_equal_brute_force(documents, texts, sorted_kinds, monkeypatch):
    monkeypatch.setattr(repeated_text, "SORTED_KINDS", sorted_kinds)
    raw = {i: (text or "").encode() for i, text in texts.items()}
    seen = Counter(b[k:k + 200] for b in raw.values() for k in range(len(b) - 199))
    got = by_id(repeated_text.without_repeats(documents))
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])[:len(b)]).sum()) if b else 0
        assert (got[i].text, got[i].n_removed, got[i].n_spans) == (kept, int(gone.sum()), spans)


def test_packing_covers_every_token_once(documents, texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = packing.pack_documents(documents, folder, sequence_tokens=256).toPandas()
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 256).all()
        for r in own.itertuples():
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    assert rows.sequence_id.nunique() == len(best_fit_one_by_one(rows.length.tolist(), 256))


def test_quality_measures_and_columns(documents, texts):
    got = by_id(quality.quality_report(documents))
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
    kept = quality.keep_good(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_empty_tables_give_no_rows(spark, documents):
    none = documents.where("false")
    for operator in (near_duplicates.near_duplicates, repeated_text.without_repeats, quality.quality_report, secrets.secret_report,
                     personal_data.personal_data_report, licenses.licensed_texts,
                     lambda d: packing.pack_documents(d, os.environ["TOKENIZER_DIR"])):
        assert operator(none).count() == 0


def test_secrets_known_and_random(spark):
    # Credentials made up for this test.
    key = "q7Zr9KpX2mVt4LwB8nYc6HdJ3sGf5TaE1uRoQi0P"
    text = f"ü Password = 'hunter22' then AKIA{'Q7' * 8} and {'0a1b2c3d' * 4} with {key} beside anordinaryverylongwordwithoutdigits token: abc"
    frame = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = by_id(secrets.secret_report(frame))
    at = lambda part: f"{text.index(part)}:{text.index(part) + len(part)}"
    assert got[1].spans.split(",") == [
        f"assign:{at(chr(80) + 'assword = ' + chr(39) + 'hunter22')}", f"access:{at('AKIA' + 'Q7' * 8)}", f"hex:{at('0a1b2c3d' * 4)}", f"random:{at(key)}",
    ]
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex) == (1, 1, 1)
    assert got[2].base_sha256 == got[3].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_random_keys_are_told_from_names_over_all_documents(spark):
    # Keys and paths made up for this test.
    rng = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=n)) for n in (20, 24, 32) for _ in range(100)]
    names = ["river", "garden", "update", "market", "winter", "report", "travel", "music"]
    paths = [f"/20{rng.randint(10, 26)}/{rng.randint(10, 12)}/{rng.randint(10, 28)}/{rng.choice(names)}-{rng.choice(names)}" for _ in range(1000)]
    frame = spark.createDataFrame(list(enumerate(keys + paths)), "doc_id long, text string")
    found = {r.doc_id for r in secrets.secret_report(frame).where("spans like '%random%'").collect()}
    assert not [i for i in found if i >= len(keys)]
    assert [len([i for i in found if i // 100 == k]) >= least for k, least in enumerate((90, 95, 98))] == [True] * 3


def test_personal_data_is_found_and_masked():
    # Addresses and numbers made up for this test; the card and account numbers have valid check digits.
    text = "mail é jo.doe@mail.example.com, 10.0.0.1 or 999.1.1.1, card 4111 1111 1111 1111, +1 (555) 010-9999, DE89 3704 0044 0532 0130 00"
    kinds = [s.kind for s in personal_data.find_personal_data(text)]
    assert kinds == ["email", "ip", "card", "phone", "iban"]
    assert personal_data.mask_personal_data(text) == "mail é <EMAIL>, <IP> or 999.1.1.1, card <CARD>, <PHONE>, <IBAN>"


def test_benchmark_passages_with_substitutions(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    item = words[:30]
    changed = [w if k % 9 != 4 else "other" for k, w in enumerate(item)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "not there")], "item_id long, text string")
    rows = [(1, " ".join(words[100:150] + [w.upper() + "," for w in changed] + words[200:220])), (2, " ".join(words[300:400])), (3, None), (4, " ".join(item[:9]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_equal) for r in decontamination.benchmark_overlaps(documents, benchmark).collect()]
    assert got == [(1, 7, 50, 30, 27)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(documents, benchmark).collect()) == [2, 3, 4]


def test_short_benchmark_items_word_for_word(spark):
    texts = ["Paris", "the river Seine", "a b c d e", "a b c d e f"]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    rows = [(1, "In paris, the river seine"), (2, "the river, seine-paris"), (3, "a b c d x"), (4, "a b c d e"), (5, "x a b c d e f"), (6, "the river")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in decontamination.benchmark_overlaps(documents, benchmark).collect()}
    assert got == {(1, 0, 1, 1), (1, 1, 2, 3), (2, 0, 3, 1), (2, 1, 0, 3), (4, 2, 0, 5), (5, 2, 1, 5), (5, 3, 1, 6)}
    assert sorted(r.doc_id for r in decontamination.without_benchmark(documents, benchmark).collect()) == [1, 2, 3, 4, 6]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(documents, benchmark, shortest_item=2).collect()) == [3, 6]


@pytest.mark.parametrize("size", range(6, 26))
def test_every_allowed_substitution_is_found(size):
    passages = decontamination.Passages([7], [" ".join(f"w{k}" for k in range(size))])
    replaced = np.array(list(itertools.combinations(range(1, size - 1), size // 5)))
    words = np.tile(passages.words, (len(replaced), 1))
    words[np.arange(len(replaced))[:, None], replaced] = 1
    found = sorted(passages.overlaps(words.ravel(), np.arange(len(replaced) + 1) * size))
    assert found == [(i, 7, 0, size, size - size // 5) for i in range(len(replaced))]


def test_longest_overlap_equals_brute_force():
    rng = random.Random(3)
    items = [[rng.choice("abcdefghijklmnop") for _ in range(n)] for n in (9, 13, 20, 60)]
    texts = [[w if rng.random() < share else "x" for w in rng.choices("abcdefgh", k=5) + item[cut:] + rng.choices("abcdefgh", k=9)]
             for item in items for share in (0.75, 0.8, 0.85, 0.95) for cut in (0, 3) for _ in range(4)]
    texts.append([w if k % 5 != 4 else "x" for k, w in enumerate(items[3])])
    want = {}
    for (t, text), (i, item) in itertools.product(enumerate(texts), enumerate(items)):
        for shift in range(-len(item), len(text)):
            level = [0]
            for k, w in enumerate(text):
                level.append(level[-1] + (0 <= k - shift < len(item) and w == item[k - shift]))
            ends = [k for k in range(len(text)) if level[k + 1] > level[k]]
            for a, b in itertools.combinations_with_replacement(ends, 2):
                size, same = b + 1 - a, level[b + 1] - level[a]
                if size >= min(13, len(item)) and 100 * same >= 80 * size and b - shift < len(item) and a >= shift:
                    want[t, i] = max(want.get((t, i), (0,)), (size, -a, same))
    passages = decontamination.Passages(list(range(4)), [" ".join(item) for item in items])
    codes = {w: c for item, at in zip(items, passages.first) for w, c in zip(item, passages.words[at:])}
    words = np.array([codes.get(w, 1) for text in texts for w in text], np.uint64)
    got = {(t, i): (size, -a, same) for t, i, a, size, same in passages.overlaps(words, np.cumsum([0, *map(len, texts)]))}
    assert got == want and len(want) > 50


def test_licence_notices_in_any_spelling(spark):
    rows = [(1, "Released under the MIT Licence"), (2, "Some text.\nCopyright 2020 A. Nobody\nLICENSED UNDER CC-BY-NC 4.0"), (3, "the MIT license"), (4, None)]
    got = licenses.licensed_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.licence_id) for r in got) == [(1, 0, "MIT"), (2, 3, "CC-BY-NC-4.0")]


def test_licences_at_any_line_width(spark):
    texts = [(licence, text) for licence, known in licenses.KNOWN_TEXTS.items() for text in known if len(text) > 100]
    rows = [(i, width, "Copyright (c) 2020 A. Nobody\n\n" + "\n".join(textwrap.fill(part, width) for part in text.split("\n")))
            for i, (_, text) in enumerate(texts) for width in range(30, 121)]
    frame = spark.createDataFrame([(1000 * i + width, text) for i, width, text in rows], "doc_id long, text string")
    found = {(r.doc_id, r.licence_id) for r in licenses.licensed_texts(frame).where("line = 0").collect()}
    assert found == {(1000 * i + width, texts[i][0]) for i, width, _ in rows}


def test_copyright_lines_are_told_from_wording(spark):
    stated = ["Copyright 2020 A. Nobody", "copyright (c) 1999-2001, x", " * Copyright © Somebody", "(c) 2020 Nobody", "© Nobody", "(C) Nobody and Sons Inc.",
              "Copyright [yyyy] [name of copyright owner]", "Copyright The Authors", "Copyright by A. Nobody"]
    wording = ["copyright notice and this permission notice", "COPYRIGHT HOLDERS BE LIABLE", "(c) You must retain, in the Source form", "Copyright and Related Rights", "copyright"]
    frame = spark.createDataFrame([(line,) for line in stated + wording], "text string")
    assert {r.text for r in frame.where(licenses.canonical_lines(frame.text)[0] == "").collect()} == set(stated)


@pytest.mark.skipif(not Path("/usr/share/common-licenses/GPL-3").exists(), reason="needs the licence texts of a Debian system")
def test_whole_licences_are_known(spark):
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only",
             "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0"}
    texts = {name: Path("/usr/share/common-licenses", name).read_text() for name in names}
    apache = texts["Apache-2.0"]
    rows = [*texts.items(), ("Apache-2.0", apache[apache.index("1. Definitions"):]), ("Apache-2.0", apache[apache.index("   Licensed under"):]),
            ("GPL-3", "\n\n".join(" ".join(part.split()) for part in texts["GPL-3"].split("\n\n")))]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {(r.doc_id, r.licence_id) for r in licenses.licensed_texts(frame).where("line = 0").collect()}
    assert found == {(i, names[name]) for i, (name, _) in enumerate(rows)}
