"""Entry points: each takes (spark, dataset folder) and applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recurra.llm import near_duplicates as near
from recurra.llm import decontamination, html_text, licenses, mixing, packing, quality, repeated_text, secrets
from recurra.llm import personal_data as pii


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into 2,048-token training sequences; see :func:`packing.pack_documents`."""
    return packing.pack_documents(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents on four-word shingles at 80% similarity."""
    return near.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict per document; see :mod:`recurra.llm.quality`."""
    return quality.quality_report(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found per document; see :mod:`recurra.llm.secrets`."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found per document; see :mod:`recurra.llm.personal_data`."""
    return pii.personal_data_report(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark passages; see :mod:`recurra.llm.decontamination`."""
    return decontamination.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page; see :mod:`recurra.llm.html_text`."""
    return html_text.extract_pages(_table(spark, folder, "pages"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are or contain a known licence text; see :mod:`recurra.llm.licenses`."""
    return licenses.licensed_texts(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages; see :mod:`recurra.llm.repeated_text`."""
    return repeated_text.without_repeats(_table(spark, folder, "documents")).drop("text")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the documents' sources takes of each document; see :mod:`recurra.llm.mixing`."""
    return mixing.mix_report(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5)
