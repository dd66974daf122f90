"""All stages of the corpus pipeline, on documents made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from doorcount.llm.shared import scratch_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept boolean"


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["river", "stone", "garden", "window", "letter", "summer", "paper", "north"]) + str(draw.randint(0, 99))
                    for _ in range(n))


def write(spark, rows, labels) -> str:
    folder = scratch_folder(spark, "test-pipeline")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_drop_what_they_should_and_keep_the_rest(spark):
    base = prose(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    texts = {1: base, 2: base.replace(" ", "  "), 3: near, 4: None, 5: "", 6: " \n"} | {i: prose(i) for i in range(10, 60)}
    # Invented insults, as the labelled toxic texts.
    rude = {i: f"{prose(i, 8)} you vile grumblewort, vile grumblewort {i}" for i in range(100, 140)}
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 2}" if i % 7 else None, None, None) for i, t in (texts | rude).items()]
    folder = write(spark, rows + [rows[10]], [(i, None, int(i >= 100)) for i in (texts | rude) if i % 4])
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        path = scratch_folder(spark, "test-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        ids[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
        assert set(docs.columns) == {"doc_id", "text", "lang", "source", "n_chars", "kept"}
    assert set(ids["toxicity"]) == set(texts)
    assert ids["exact dedup"] == [1, 3, 4, 6, *range(10, 60)]
    assert ids["near dedup"] == [1, 4, 6, *range(10, 60)]

    packed = corpus_pipeline.run(spark, folder).collect()
    assert packed and {r.doc_id for r in packed} <= set(ids["near dedup"])
    assert max(r.offset + r.length for r in packed) <= 2048


def test_no_documents_give_no_sequences(spark):
    assert corpus_pipeline.run(spark, write(spark, [], [])).count() == 0
