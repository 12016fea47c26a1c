"""All stages of the corpus pipeline over a small folder with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, remark string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented prose; 1 and 2 are near copies, 3 holds a benchmark passage, 4 an address, 5 is too short."""
    rng = random.Random(21)
    one = prose(rng, 200)
    leak = prose(rng, 40)
    return {
        1: one, 2: one + " end", 3: prose(rng, 50) + " " + leak + " " + prose(rng, 50), 4: prose(rng, 60) + " jo.doe@mail.example.com",
        5: "short", 6: None, 7: "", **{i: prose(rng, 80) for i in range(8, 14)},
    }, leak


def test_stages_take_effect(spark, scratch, texts):
    texts, leak = texts
    rows = [(i, text, "en", None, len(text or ""), "kept") for i, text in texts.items()]
    rows += [rows[0], rows[7], rows[7]]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
        seen.append(sorted(r.doc_id for r in docs.collect()))
    good = [1, 3, 4, *range(8, 14)]
    assert seen[0] == sorted([*good, 1, 2, 8, 8])  # short and empty texts go
    assert seen[1] == good  # one of the near copies and one of each repeated row stays
    assert seen[2] == seen[3] == [i for i in good if i != 3]
    masked = {r.doc_id: r for r in docs.collect()}[4]
    assert "jo.doe" not in masked.text and masked.n_chars == len(masked.text)
    packed = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in packed.select("doc_id").distinct().collect()) == seen[3]


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
