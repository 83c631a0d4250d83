"""Toxicity scores from gradient-boosted trees over dense text features.

The features are the density of words from a lexicon, how close they stand to
second-person words, and the rates of capitals, punctuation and obfuscated
spelling. The lexicon is learned from labelled texts. Isotonic regression turns
the trees' output into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urlferry.llm.columns import named
from urlferry.llm.labelled import MARKS, TokenTable, labelled_sample, remainder
from urlferry.session import ship_package
from urlferry.tables import read_table

#: Labelled texts that the model learns from, at most.
SAMPLE = 10_000
#: Toxic texts that an entry of the lexicon needs, and the log odds of its uses less two standard errors.
LEAST_TEXTS, LEAST_ODDS = 5, 1.0
#: Letters of a stem, and the different words that must share it before it stands for all words that start so.
STEM, LEAST_FORMS = 5, 6
#: Common insults and their endings. Each counts as used in so many toxic texts before any is seen, so that its
#: uses in clean texts lower its weight.
INSULTS, ENDINGS, PRIOR_USES = (
    "idiot moron stupid dumb loser scum trash pathetic worthless disgusting clown jerk imbecile filth vermin".split(),
    ("", "s"), 20)
#: Words between an insult and the person addressed, at most.
NEAR = 5
#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner euch euer ihr tu te toi ton tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro".split())
#: Characters that stand for letters in obfuscated words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
INNER = re.compile(r"[^\W\d_][\d@$!|*.\-_]+[^\W\d_]")
OTHERS, STRETCHED = re.compile(r"[\W\d_]+"), re.compile(r"([^\W\d_])\1\1")

FEATURES = (
    "lexicon_weight", "lexicon_rate", "lexicon_total", "lexicon_top", "lexicon_near_person", "person_rate", "capitals", "shouted",
    "punctuation", "exclamation", "obfuscated", "obfuscated_hits", "stretched", "log_words")


def plain(word: str) -> tuple[str, bool]:
    """A word in lower case and without disguise, and whether it was disguised."""
    word = word.lower()
    if not word.isalpha() and INNER.search(word):
        return OTHERS.sub("", word.translate(DISGUISES)), True
    return word, False


def describe(token: str, lexicon: dict[str, float]) -> tuple:
    """Numbers of one token, which :func:`features` sums up."""
    word = token.strip(MARKS)
    known, disguised = plain(word)
    weight = lexicon.get(known) or lexicon.get(known[:STEM] + "*", 0.0)
    letters = len(word) if word.isalpha() else sum(map(str.isalpha, word))
    upper = 0 if word.islower() else letters if word.isupper() else sum(map(str.isupper, word))
    return (weight, weight > 0, word.lower() in SECOND_PERSON, letters, upper, upper == letters > 2, len(token) - letters,
            token.count("!"), disguised, disguised and weight > 0, STRETCHED.search(word) is not None)


def features(text: str, table: TokenTable) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    tokens = text.split()
    total, top, near = np.zeros(11), 0.0, 0
    for at in range(0, len(tokens), TokenTable.SIZE):
        rows = table.rows[table.places(tokens[at:at + TokenTable.SIZE])]
        total += rows.sum(axis=0)
        top = max(top, float(rows[:, 0].max()))
        hits, persons = np.flatnonzero(rows[:, 1]), np.flatnonzero(rows[:, 2])
        if len(hits) and len(persons):
            after = np.searchsorted(persons, hits)
            left = hits - persons[np.maximum(after - 1, 0)]
            right = persons[np.minimum(after, len(persons) - 1)] - hits
            near += int(((np.abs(left) <= NEAR) | (np.abs(right) <= NEAR)).sum())
    weight, hit, person, letters, upper, shouted, marks, exclaimed, disguised, disguised_hits, stretched = total.tolist()
    n, chars = max(1, len(tokens)), max(1.0, letters + marks)
    return [weight / n, hit / n, float(np.log1p(weight)), top, near / n, person / n, upper / max(1.0, letters), shouted / n, marks / chars,
            exclaimed / n, disguised / n, disguised_hits / n, stretched / n, float(np.log1p(len(tokens)))]


def text_features(text: Column, lexicon: dict[str, float]) -> Column:
    """:func:`features` of a text column as an array; a null text is empty."""
    def rows(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = TokenTable(11, lambda tokens: [describe(t, lexicon) for t in tokens])
        for texts in batches:
            yield pd.Series([features(t or "", table) for t in texts], dtype=object)

    return F.pandas_udf(rows, "array<double>")(text)


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """The words that stand out in toxic texts, with the log odds of their uses.

    ``sample`` has the columns text and label. An entry that ends in ``*``
    stands for a stem with many endings. Common insults start with a prior, and
    leave the lexicon where clean texts use them as much.
    """
    def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[str, int], list[float]] = {}
            for text, label in zip(batch["text"], batch["label"]):
                for word, n in Counter(plain(token.strip(MARKS))[0] for token in text.split()).items():
                    if len(word) > 2:
                        entry = found.setdefault((word, label), [0, 0.0])
                        entry[0] += 1
                        entry[1] += n ** 0.5  # a text that repeats one word isn't many texts
            yield pd.DataFrame([(w, y, t, n) for (w, y), (t, n) in found.items()], columns=["word", "label", "texts", "uses"])

    spark, toxic = sample.sparkSession, F.col("label") == 1
    counts = sample.select("text", "label").mapInPandas(uses, "word string, label int, texts double, uses double")
    prior = spark.createDataFrame([(w + e, 1, float(LEAST_TEXTS), float(PRIOR_USES)) for w in INSULTS for e in ENDINGS], counts.schema)
    words = counts.union(prior).groupBy("word").agg(*[
        F.sum(F.when(F.col("label") == label, F.col(of)).otherwise(0)).alias(name)
        for name, of, label in (("texts", "texts", 1), ("bad", "uses", 1), ("good", "uses", 0))])
    stems = words.where(F.length("word") >= STEM).groupBy(F.concat(F.substring("word", 1, STEM), F.lit("*")).alias("word")).agg(
        F.sum("texts").alias("texts"), F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count_if(F.col("texts") > 0).alias("forms"))
    share = sample.agg(F.sum(F.when(toxic, F.length("text")).otherwise(0)), F.sum(F.when(toxic, 0).otherwise(F.length("text")))).first()
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(bad / good) - F.lit(float(np.log(((share[0] or 0) + 1) / ((share[1] or 0) + 1))))
    found = (
        words.unionByName(stems.where(F.col("forms") >= LEAST_FORMS).drop("forms"))
        .where((F.col("texts") >= LEAST_TEXTS) & (odds - 2 * F.sqrt(1 / bad + 1 / good) > LEAST_ODDS))
        .select("word", odds.alias("odds"))
    )
    return {r.word: r.odds for r in found.collect()}  # from the labelled sample, which is bounded


@dataclass
class ToxicityModel:
    """A fitted model; without both labels to learn from, every score is ``prior``."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float = 0.0

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """(row, score): the rows of ``df`` as a struct, with their probability to be toxic."""
        ship_package(df.sparkSession)
        rows = df.select(F.struct("*").alias("row"), text_features(named(text_col), self.lexicon).alias("values"))
        if self.trees is None:
            return rows.select("row", F.lit(self.prior).alias("score"))
        return self.calibration.transform(_raw(self.trees, rows)).select("row", F.col("score").cast("double"))


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    scored = trees.transform(rows.withColumn("features", array_to_vector("values")))
    return scored.withColumn("raw", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", most: int = SAMPLE) -> ToxicityModel:
    """Learns from up to ``most`` labelled texts of ``docs``.

    Three quarters of them train the lexicon and the trees, the rest calibrate.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, label_col, most, id_col, text_col)
    held = F.pmod(F.xxhash64(F.lit("calibration"), "id"), F.lit(4)) == 0
    counts = {(r.held, r.label): r["count"] for r in sample.groupBy(held.alias("held"), "label").count().collect()}
    if len(counts) < 4:
        return ToxicityModel({}, None, None, float(sum(n for (_, y), n in counts.items() if y) > sum(counts.values()) / 2))
    lexicon = learn_lexicon(sample.where(~held))
    rows = sample.select("id", "label", text_features(F.col("text"), lexicon).alias("values")).withColumn("held", held)
    rows = rows.coalesce(4).cache()
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, seed=1).fit(
        rows.where("not held").withColumn("features", array_to_vector("values")))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(_raw(trees, rows.where("held")))
    rows.unpersist()
    return ToxicityModel(lexicon, trees, calibration)


#: Score from which a document counts as toxic.
TOXIC = 0.3


def drop_toxic(df: DataFrame, model: ToxicityModel, text_col: str = "text", least: float = TOXIC) -> DataFrame:
    """The rows of ``df``, all columns, that score below ``least``."""
    return model.score(df, text_col).where(F.col("score") < least).select("row.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the model on."""
    return remainder(doc_id, 4).eqNullSafe(2)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels of documents that aren't held out."""
    return labels.where(~held_out(F.col("doc_id")))


def document_toxicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of documents that aren't ``held_out``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return model.score(docs).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))
