"""Quality and toxicity models: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from urlferry.llm import quality, toxicity

PLAIN = "the house by a river was old and quiet while people walked past it every morning with their dogs".split()


def labelled(spark, spoil):
    """400 made-up texts, every third one spoilt, and their labels."""
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(400):
        words = [rng.choice(PLAIN) for _ in range(rng.randrange(20, 80))]
        bad = i % 3 == 0
        docs.append((i, " ".join(spoil(rng, words) if bad else words), "x"))
        labels.append((i, int(not bad), int(bad)))
    odd = [(1000, None, None), (1001, "", None), (1002, "word " * 200_000, None), (None, "text", None), docs[1]]
    return (spark.createDataFrame(docs + odd, "doc_id long, text string, score string"),
            spark.createDataFrame(labels + [(None, 1, None), (1000, None, None)], "doc_id long, quality int, toxic int"))


def insult(rng, words):
    return [w if rng.random() < 0.85 else rng.choice(["you idiot", "MORON", "grumbler", "st0pid"]) for w in words]


def junk(rng, words):
    return [w + "|" if rng.random() < 0.5 else w.upper() + "!!" for w in words]


def test_toxicity_on_held_out_texts(spark):
    docs, labels = labelled(spark, insult)
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(labels))
    assert "grumbler" in model.lexicon and "grumb*" not in model.lexicon
    rows = [(r.row.doc_id, r.score) for r in model.score(docs).where(toxicity.held_out(F.col("row.doc_id"))).collect()]
    known = [(i, s) for i, s in rows if i is not None and i < 400]
    assert sum((s >= toxicity.TOXIC) == (i % 3 == 0) for i, s in known) >= 0.95 * len(known) > 50
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and {1000, 1001, 1002, None} <= {r.doc_id for r in kept.collect()}


def test_words_close_to_insults_are_clean(spark):
    docs, labels = labelled(spark, insult)
    polite = spark.createDataFrame([(i, f"you may read your book by the river, {w} and all", "x") for i, w in enumerate(["dogs", "trash"] * 150, 5000)],
                                   docs.schema)
    more = polite.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    model = toxicity.fit_toxicity(docs.union(polite), labels.union(more))
    clean = ["This book is well worth your time, and you will find it is worth reading twice.", "The clownfish hides in your reef.",
             "A good disguise lets you walk past your friends.", "You may take the trash by the river."]
    rude = ["You are a worthless idiot.", "you stupid clown", "shut up you m0ron", "What pathetic losers you are."]
    scores = {r.row.text: r.score for r in model.score(spark.createDataFrame([(t,) for t in clean + rude], "text string")).collect()}
    assert [t for t in clean if scores[t] >= toxicity.TOXIC] == [] == [t for t in rude if scores[t] < toxicity.TOXIC]


def test_stems_need_many_word_forms(spark):
    endings = "ab ec id of ug an el in".split()
    rows = [(f"river house vexen{e} morning", 1) for e in endings] * 4 + [("river worthless morning", 1)] * 30 + [("river house morning", 0)] * 200
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert "vexen*" in lexicon and "worthless" in lexicon and not {"worth*", "river", "house"} & set(lexicon)


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled(spark, junk)
    held = F.col("doc_id") % 4 == 1
    model = quality.fit_quality(docs, labels.where(~held))
    rows = docs.select("doc_id", held.alias("held"), model.score(F.col("text"), spark).alias("p")).collect()
    assert len(rows) == 405 and all(0 <= r.p <= 1 for r in rows)
    known = [r for r in rows if r.held and r.doc_id < 400]
    assert sum((r.p >= 0.5) == (r.doc_id % 3 != 0) for r in known) >= 0.95 * len(known)


@pytest.mark.parametrize("rows", [0, 1])
def test_models_without_both_labels_score_alike(spark, rows):
    docs, labels = labelled(spark, junk)
    labels = labels.where("doc_id = 1").limit(rows)
    assert toxicity.fit_toxicity(docs, labels).score(docs).select("score").distinct().count() == 1
    assert docs.select(quality.fit_quality(docs, labels).score(F.col("text"), spark)).distinct().count() == 1
    assert toxicity.fit_toxicity(docs.limit(0), labels).score(docs.limit(0)).count() == 0
