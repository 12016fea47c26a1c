"""A training corpus from raw documents: filter, de-duplicate, decontaminate, mask, pack.

Each stage takes (spark, docs, folder) and returns a table; ``run`` writes every stage's
result as Parquet to the shared folder and hands the next stage a reader of it, so a stage
that fails can start again from its predecessor's files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recurra.llm import decontamination, near_duplicates, packing, personal_data, quality
from recurra.sources.staging import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of rows with the same id and text one stays. Rows with one id and different texts count as
    one document, and stay or go together.
    """
    groups = near_duplicates.near_duplicates(docs)
    kept = docs.join(groups.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    twice = stored(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    if twice.isEmpty():
        return kept
    repeated = kept.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return kept.join(twice, "doc_id", "left_anti").select(*docs.columns).union(repeated)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark table."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with personal data masked and their length brought up to date."""
    return personal_data.masked(docs).selectExpr(
        *(f"cast(length(text) as long) as {c}" if c == "n_chars" else f"`{c}`" for c in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", mask_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
