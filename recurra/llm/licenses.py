"""Recognise licence texts by the digest of their normalised form.

Texts that differ in case, punctuation, line breaks, copyright lines or spelling variants
share one digest, so a hash join with the digests of known licences finds them. A whole
document is looked up, and each of its lines, since notices often stand on a line of their
own below other text.
"""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Digests of whole licences and their standard headers, with and without titles and appendices, in several wrappings.
#: They hold for canonical texts as ``joined_lines`` gives them.
DIGESTS = Path(__file__).with_name("licence_digests.csv")
#: Further licences and notices, by SPDX identifier.
KNOWN_TEXTS = {
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ],
    "MIT": [
        "Released under the MIT License.",
        "MIT License\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
        "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:\nThe above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.\nTHE "
        "SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
        "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
        "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
        "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
}
#: Spellings that mean the same, as whole words after normalisation: variant, common form.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "noncommercial": "nc",
    "organisation": "organization", "favour": "favor", "judgement": "judgment",
    "merchantibility": "merchantability", "http": "https", "v2": "version 2", "v3": "version 3",
}
#: A line that states a copyright: the word or sign before a year, another sign, a blank to fill in or a holder's name.
#: Wrapped sentences also have lines that begin with "copyright notice" or with a list's "(c)"; those are wording.
COPYRIGHT_LINE = (
    "^[^\\p{L}\\p{N}(©]*(?:©|(?i:copyright|\\(c\\))[\\s,:]*(?i:by\\s+)?(?:©|(?i:\\(c\\)|copyright\\s+\\d)|[0-9\\[{<])"
    "|(?i:copyright)[\\s:]+(?i:by\\s+)?(?!(?i:notices?|holders?|owners?|ownership|laws?|licen[sc]es?|statements?|interests?|and|or|in|to|is|of|act)\\b)\\p{Lu}"
    "|\\((?i:c)\\)(?:\\s+(?:\\p{Lu}\\S*|and|of|the|rights|reserved\\.?))+\\s*$)"
    "|^\\W*(?i:all\\s+rights\\s+reserved)\\W*$"
)


def canonical_lines(text: Column) -> Column:
    """Each line as lower-case words with single blanks: no punctuation, spellings made equal, copyright lines empty."""

    def canonical(line: Column) -> Column:
        words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(line), "[^\\p{L}\\p{N}]+", " ")), F.lit(" "))
        for variant, common in SPELLINGS.items():
            words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {common} "))
        return F.when(line.rlike(COPYRIGHT_LINE), "").otherwise(F.trim(words))

    return F.transform(F.split(text, "\n"), canonical)


def joined_lines(lines: Column) -> Column:
    """The whole text's canonical form from that of its lines."""
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def known_digests(spark: SparkSession, known: dict[str, list[str]] | None = None) -> DataFrame:
    """Digest and licence_id of every known text: of those given, or else of all that come with this module."""
    rows = [(licence, text) for licence, texts in (known or KNOWN_TEXTS).items() for text in texts]
    frame = spark.createDataFrame(rows, "licence_id string, text string")
    digests = frame.select(F.sha2(joined_lines(canonical_lines(F.col("text"))), 256).alias("digest"), "licence_id")
    if not known:
        with DIGESTS.open(newline="") as file:
            stored = [(row["digest"], row["licence_id"]) for row in csv.DictReader(file)]
        digests = digests.union(spark.createDataFrame(stored, "digest string, licence_id string"))
    return digests.distinct()


def licensed_texts(documents: DataFrame, known: dict[str, list[str]] | None = None) -> DataFrame:
    """Where documents (doc_id, text) are or contain a known licence text.

    Columns doc_id, line (0 for the whole text, else the line's number from 1) and
    licence_id. A document of one line is reported as a whole text. Null and empty texts match
    nothing. Repeated rows are reported as often as they occur.
    """
    units = F.when(F.size("lines") > 1, F.concat(F.array(joined_lines(F.col("lines"))), "lines")).otherwise(F.col("lines"))
    looked_up = (
        documents.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
        .select("doc_id", F.posexplode(units).alias("line", "unit"))
        .where("unit <> ''")
        .select("doc_id", "line", F.sha2("unit", 256).alias("digest"))
    )
    digests = known_digests(documents.sparkSession, known)
    # The known texts are a constant of some hundred rows.
    return looked_up.join(F.broadcast(digests), "digest").select("doc_id", "line", "licence_id")
