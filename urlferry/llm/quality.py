"""Quality scores from word vectors and a small neural network.

Word vectors come from random indexing: every word unit has a fixed random
vector, and a unit's meaning is the sum of its neighbours' vectors over the
sample. A document is the mean of its units' vectors; a network with one hidden
layer scores it, and a temperature fitted on held-back texts makes the scores
probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urlferry.llm.labelled import MARKS, TokenTable, labelled_sample, remainder
from urlferry.session import ship_package
from urlferry.tables import read_table

#: Labelled texts that the model learns from, at most.
SAMPLE = 10_000
#: Length of a word vector, and the number of hashed units that have one.
WIDTH, UNITS = 64, 1 << 14
HIDDEN, EPOCHS, SEED = 32, 60, 7
#: The unit of a word that repeats the one before it.
REPEATED = "<again>"


@lru_cache(maxsize=1 << 17)
def units(token: str) -> tuple[int, ...]:
    """A token's five hashed units: the word in lower case, the marks before and after it, its shape and length.

    ``UNITS`` stands for a unit that the token lacks.
    """
    word = token.strip(MARKS)
    before, _, after = token.partition(word) if word else (token, "", "")
    shape = ""
    if not word.islower():
        shape = "<upper>" if len(word) > 1 and word.isupper() else "<digits>" if word.isdigit() else "<other>" if not word.isalpha() else ""
    parts = (word.lower(), before and before + "<", after and ">" + after, shape, f"<{min(len(word), 20)}>")
    return tuple(zlib.crc32(p.encode("utf-8", "replace")) % UNITS if p else UNITS for p in parts)


def index_vectors() -> np.ndarray:
    """The fixed random vectors of all units, a few entries of +1 and -1 each, and a zero one for lacking units."""
    rng = np.random.default_rng(SEED)
    vectors = rng.choice(np.array([-1, 0, 1], dtype=np.float32), size=(UNITS, WIDTH), p=[0.05, 0.9, 0.05])
    return np.vstack([vectors, np.zeros((1, WIDTH), dtype=np.float32)])


def word_vectors(sample: DataFrame) -> np.ndarray:
    """One unit-length vector per unit: its own random vector plus those of its neighbours in the texts."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fixed = index_vectors()
        total = np.zeros((UNITS + 1, WIDTH), dtype=np.float32)
        for batch in batches:
            for text in batch["text"]:
                tokens = np.array([units(t) for t in text.split()], dtype=np.int64)
                if not len(tokens):
                    continue
                each = fixed[tokens].sum(axis=1)
                around = np.zeros_like(each)
                around[1:] += each[:-1]
                around[:-1] += each[1:]
                np.add.at(total, tokens.ravel(), np.repeat(around, tokens.shape[1], axis=0))
        yield pd.DataFrame({"total": [total.tobytes()]})

    learned = np.zeros((UNITS + 1, WIDTH), dtype=np.float32)
    for row in sample.select("text").coalesce(8).mapInPandas(add, "total binary").collect():
        learned += np.frombuffer(row.total, dtype=np.float32).reshape(learned.shape)
    learned[UNITS] = 0
    learned /= np.linalg.norm(learned, axis=1, keepdims=True) + 1e-6
    fixed = index_vectors()
    vectors = learned + fixed / (np.linalg.norm(fixed, axis=1, keepdims=True) + 1e-6)
    return (vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-6)).astype(np.float32)


def pool(text: str, table: TokenTable, again: np.ndarray) -> np.ndarray:
    """The mean vector of a text's tokens; zero for a text without words."""
    tokens = text.split()
    total = np.zeros(WIDTH, dtype=np.float64)
    for at in range(0, len(tokens), TokenTable.SIZE):
        places = table.places(tokens[at:at + TokenTable.SIZE])
        total += table.rows[places].sum(axis=0)
        total += again * float((places[1:] == places[:-1]).sum())
    return total / max(1, len(tokens))


def _pooler(vectors: np.ndarray) -> tuple[TokenTable, np.ndarray]:
    return TokenTable(WIDTH, lambda tokens: vectors[np.array([units(t) for t in tokens])].sum(axis=1)), vectors[zlib.crc32(REPEATED.encode()) % UNITS]


@dataclass
class Network:
    """Weights of a network with one hidden layer, its input scaling and its temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0) @ self.w2 + self.b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def train(x: np.ndarray, y: np.ndarray) -> Network:
    """Fits the network with Adam on three quarters of the rows, and the temperature on the rest."""
    rng = np.random.default_rng(SEED)
    order = rng.permutation(len(x))
    held, rows = order[:len(x) // 4], order[len(x) // 4:]
    net = Network(x[rows].mean(axis=0), x[rows].std(axis=0) + 1e-3, rng.normal(0, (2 / WIDTH) ** 0.5, (WIDTH, HIDDEN)),
                  np.zeros(HIDDEN), rng.normal(0, (2 / HIDDEN) ** 0.5, HIDDEN), 0.0)
    names = ("w1", "b1", "w2", "b2")
    first, second, step = {n: 0.0 for n in names}, {n: 0.0 for n in names}, 0
    for _ in range(EPOCHS):
        rng.shuffle(rows)
        for batch in np.array_split(rows, max(1, len(rows) // 64)):
            inputs = (x[batch] - net.mean) / net.scale
            hidden = np.maximum(inputs @ net.w1 + net.b1, 0)
            error = (_sigmoid(hidden @ net.w2 + net.b2) - y[batch]) / len(batch)
            back = np.outer(error, net.w2) * (hidden > 0)
            slopes = {"w1": inputs.T @ back + 1e-3 * net.w1, "b1": back.sum(axis=0),
                      "w2": hidden.T @ error + 1e-3 * net.w2, "b2": error.sum()}
            step += 1
            for n in names:
                first[n] = 0.9 * first[n] + 0.1 * slopes[n]
                second[n] = 0.999 * second[n] + 0.001 * slopes[n] ** 2
                move = first[n] / (1 - 0.9**step) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
                setattr(net, n, getattr(net, n) - 0.003 * move)
    if len(held):
        logits = net.logits(x[held])

        def loss(temperature: float) -> float:
            p = np.clip(_sigmoid(logits / temperature), 1e-9, 1 - 1e-9)
            return -float((y[held] * np.log(p) + (1 - y[held]) * np.log(1 - p)).mean())

        net.temperature = min(np.geomspace(0.25, 8, 60), key=loss)
    return net


@dataclass
class QualityModel:
    """Word vectors and network; without labels to learn from, every score is ``prior``."""

    vectors: np.ndarray
    network: Network | None
    prior: float = 0.5

    def score(self, text: Column, spark: SparkSession) -> Column:
        """The probability that a text is of good quality; a null text is empty."""
        shared = spark.sparkContext.broadcast((self.vectors, self.network, self.prior))  # UNITS x WIDTH numbers

        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            vectors, network, prior = shared.value
            table, again = _pooler(vectors)
            for texts in batches:
                if network is None or not len(texts):
                    yield pd.Series(np.full(len(texts), prior))
                else:
                    yield pd.Series(network.probabilities(np.array([pool(t or "", table, again) for t in texts])))

        return F.pandas_udf(scores, "double")(text)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", most: int = SAMPLE) -> QualityModel:
    """Learns from up to ``most`` labelled texts of ``docs``; label 1 means good."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, label_col, most, id_col, text_col)
    vectors = word_vectors(sample)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, again = _pooler(shared.value)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"].astype(str), "label": batch["label"], "x": [pool(t, table, again) for t in batch["text"]]})

    rows = sample.mapInPandas(pooled, "id string, label int, x array<float>").toPandas().sort_values("id")
    y = rows["label"].to_numpy(dtype=float)
    if not 0 < y.sum() < len(y):
        return QualityModel(vectors, None, float(y.mean()) if len(y) else 0.5)
    return QualityModel(vectors, train(np.stack(rows["x"]).astype(float), y))


#: Score from which a document counts as good.
GOOD = 0.3


def document_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from labels of documents that aren't ``held_out``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 5).eqNullSafe(0)
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text"), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
