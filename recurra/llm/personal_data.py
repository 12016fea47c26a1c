"""Find and mask personal data in texts.

Regular expressions propose spans, checksums and number ranges confirm them, and words
nearby raise the score of weaker formats. Expressions for digits start only at the first
digit of a run, which finds the same spans as a plain search and keeps long runs cheap.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in report order. The first four are always reported when they are valid.
KINDS = ("email", "ip", "card", "phone", "iban", "account", "national_id")
CERTAIN = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
#: Words that make a bare number likelier to be personal.
_CONTEXT = {
    "account": re.compile(r"\b(?:card|visa|amex|mastercard|credit|debit|account|konto|carte|tarjeta)\b", re.I),
    "national_id": re.compile(r"\b(?:ssn|social security|national id|tax id|insurance number)\b", re.I),
}
CONTEXT_CHARACTERS = 60
REPORT_SCORE = 0.6


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the rest."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number without blanks passes the ISO 7064 check."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield Span("email", start, done, 0.95)
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_personal_data(text: str) -> list[Span]:
    """All spans of a text by kind and start; offsets in characters, ends exclusive."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(Span("ip", *m.span(), 0.7))
    weaker = []
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if len(m[0]) >= 13 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span("card", *m.span(), 0.95))
        elif 13 <= len(digits) <= 15 and luhn(digits):
            weaker.append(Span("account", *m.span(), 0.4))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            spans.append(Span("phone", *m.span(), 0.8))
    weaker += [Span("iban", *m.span(), 0.95) for m in _IBAN.finditer(text) if mod97(m[0].replace(" ", ""))]
    weaker += [Span("national_id", *m.span(), 0.4) for m in _NATIONAL.finditer(text)]
    certain = sorted((s.start, s.end) for s in spans)
    for span in weaker:
        near = _CONTEXT.get(span.kind)
        if near and near.search(text[max(0, span.start - CONTEXT_CHARACTERS):span.end + CONTEXT_CHARACTERS]):
            span = span._replace(score=span.score + 0.3)
        if span.score >= REPORT_SCORE and not any(a < span.end and span.start < b for a, b in certain):
            spans.append(span)
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def mask_personal_data(text: str) -> str:
    """The text with every found span replaced by its kind in angle brackets; overlaps become one mask."""
    out, done = [], 0
    for span in sorted(find_personal_data(text), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done:span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def _spelled(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", *(f"n_{kind}" for kind in CERTAIN), "base_sha256", "spans"]
    for batch in batches:
        found = [find_personal_data(text.as_py() or "") for text in batch.column("text")]
        known = [[s for s in spans if s.kind in CERTAIN] for spans in found]
        counts = [pa.array([sum(s.kind == kind for s in spans) for spans in known], pa.int64()) for kind in CERTAIN]
        digests = pa.array([hashlib.sha256(_spelled(spans).encode()).hexdigest() for spans in known], pa.string())
        all_spans = pa.array([_spelled(spans) for spans in found], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, digests, all_spans], names)


def personal_data_report(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): counts of the certain kinds, a digest of their places, all spans.

    A null or empty text has none. Repeated rows are reported as often as they occur.
    """
    counts = ", ".join(f"n_{kind} long" for kind in CERTAIN)
    schema = f"doc_id long, {counts}, base_sha256 string, spans string"
    return documents.select("doc_id", "text").mapInArrow(_report, schema)


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = [None if text is None else mask_personal_data(text) for text in batch.column(at).to_pylist()]
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def masked(documents: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` masked; null texts stay null."""
    return documents.mapInArrow(_mask, documents.schema)
