"""The document pipeline keeps clean documents and acts on the planted ones."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_take_effect(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    benchmark = spark.read.parquet(os.path.join(small, "benchmark.parquet")).first().text
    clean = "A calm and wholly new text about rivers, birds and the weather of last week, number "
    # Made up for the test: a copied pair, a benchmark passage and a credential.
    planted = [(90_001, clean + "one"), (90_002, clean + "one"), (90_003, "Seen before: " + benchmark),
               (90_004, "Our notes say that password = hunter2hunter2 opens the door of the river house")]
    rows = [(i, t, "en", "planted", len(t)) for i, t in planted]
    left = docs.limit(20).unionByName(spark.createDataFrame(rows, docs.schema))
    for name, stage in corpus_pipeline.STAGES[1:4]:
        left = stage(spark, left, small)
        assert left.columns == docs.columns, name
    texts = {r.doc_id: r.text for r in left.collect()}
    assert 90_001 in texts and 90_002 not in texts and 90_003 not in texts
    assert texts[90_004] == "Our notes say that password = [secret] opens the door of the river house"


def test_whole_run(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    mixed = corpus_pipeline.run(spark, small)
    assert mixed.columns == docs.columns
    assert 0 < mixed.select("doc_id").distinct().count() <= docs.count()
