"""Secrets, personal data and quality measures against plain regular expressions over made-up texts."""

import hashlib
import random
import re

import pytest

from recurra.llm import personal_data, quality, secrets

SECRETS = {
    "assign": (r"((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))"
               r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def luhn(digits):
    doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(int(c) for c in reversed(digits))]
    return sum(doubled) % 10 == 0


def digits(m):
    return re.sub("[^0-9]", "", m[0])


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def spans(text, kinds):
    return {kind: [m.span() for m in re.finditer(pattern, text or "") if holds(m)] for kind, (pattern, holds) in kinds.items()}


@pytest.fixture(scope="module")
def texts():
    """Invented credentials, addresses and numbers, whole, cut and run together."""
    rng = random.Random(12)
    key = lambda letters, n: "".join(rng.choices(letters, k=n))
    part = lambda: rng.choice([
        "PassWord", "token", "api_key", "secret", "'", '"', ":", "=", " ", "  ", "\n", ". ", "é", "@", "+", "-", "abc", "jo.doe@mail.example.com", "a@b",
        "10.0.0.1", "1.2.3.4.5", "999.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "0", "AKIA", "\U0001f511", "",
        key("0123456789abcdef", rng.randint(3, 40)), "AKIA" + key("ABC012", rng.randint(10, 20)), key("abcXYZ019+/", rng.randint(3, 45)),
    ])
    return ["".join(part() for _ in range(rng.randint(1, 40))) for _ in range(1500)] + [None, ""]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)


def digest(found):
    return hashlib.sha256(",".join(f"{kind}:{a}:{b}" for kind, a, b in found).encode()).hexdigest()


def test_secrets(documents, texts):
    for r in secrets.secret_report(documents).collect():
        want = spans(texts[r.doc_id], SECRETS)
        known = [(kind, *span) for kind in SECRETS for span in want[kind]]
        known.sort(key=lambda x: (x[1], list(SECRETS).index(x[0])))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(len(want[kind]) for kind in SECRETS)
        assert r.base_sha256 == digest(known)
        assert {f"{kind}:{a}:{b}" for kind, a, b in known} <= set(r.spans.split(","))| {""}


def test_personal_data(documents, texts):
    for r in personal_data.personal_data_report(documents).collect():
        want = spans(texts[r.doc_id], PERSONAL)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(len(want[kind]) for kind in PERSONAL)
        found = [(kind, *span) for kind in PERSONAL for span in want[kind]]
        assert r.base_sha256 == digest(found)
        assert {f"{kind}:{a}:{b}" for kind, a, b in found} <= set(r.spans.split(",")) | {""}


def test_quality_counts(spark):
    rng = random.Random(13)
    lines = ["one two three", " \t", "", "#1 | $5", "one two three ", "# # #", "word " * 12]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 9))) for _ in range(300)] + [None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.quality_report(frame).collect():
        text = texts[r.doc_id] or ""
        filled = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall("[#*$%&|<>]", text)), len(filled) - len(set(filled)))
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_many_secrets_in_one_text(spark):
    """A list of checksums, made up here, as long as those of large archives."""
    text = "\n".join(f"{hashlib.sha256(str(i).encode()).hexdigest()}  file{i}" for i in range(5000))
    found = secrets.secret_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.n_hex == 5000 and found.base_sha256 == digest([("hex", *span) for span in spans(text, SECRETS)["hex"]])
