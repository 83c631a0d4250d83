"""Resampling documents towards a target distribution.

Runs of words fall into hashed buckets. A bucket's gain says how much more
often the target texts use it than the documents do, a document's weight is the
mean gain of its runs, and seeded Gumbel noise on the weights turns the highest
scores into a sample drawn by importance.

Inside a task, the runs of many documents are interned in one open-addressed
table, so that each distinct run is hashed into its bucket once and every
occurrence only looks up its slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from urlferry.llm.columns import named
from urlferry.llm.decontaminate import split_words
from urlferry.session import materialize, ship_package
from urlferry.tables import read_table

#: Words of the longest run, and the buckets that runs fall into.
LONGEST, BUCKETS = 1, 10_000
#: Words that a document needs to be drawn, and the percentage of such documents that is drawn.
LEAST_WORDS, PERCENT = 20, 10
SEED = 2024
#: Runs that share a table, about.
HELD = 1 << 18


class RunTable:
    """Distinct runs of words, with open addressing and room for ``most`` of them.

    A slot has a run's XXH64 and bytes, its bucket and its count. A run whose
    slot holds another hash or other bytes goes on to the next slot.
    """

    def __init__(self, most: int, buckets: int) -> None:
        size = 1 << max(4, (2 * most - 1).bit_length())
        self.buckets = buckets
        self.owner = np.full(size, -1, dtype=np.int64)
        self.keys = np.zeros(size, dtype=np.uint64)
        self.runs = np.empty(size, dtype=object)
        self.bucket = np.zeros(size, dtype=np.int64)
        self.count = np.zeros(size, dtype=np.int64)

    def intern(self, runs: list[bytes], keys: np.ndarray | None = None) -> np.ndarray:
        """The slot of every occurrence, each of which is counted."""
        each = np.empty(len(runs), dtype=object)
        each[:] = runs
        if keys is None:
            keys = np.fromiter(map(xxh64_intdigest, runs), dtype=np.uint64, count=len(runs))
        last = len(self.keys) - 1
        slots = (keys & np.uint64(last)).astype(np.int64)
        left = np.arange(len(runs))
        while len(left):
            free = left[self.owner[slots[left]] < 0]
            self.owner[slots[free]] = free
            won = free[self.owner[slots[free]] == free]  # one occurrence for each slot newly taken
            places = slots[won]
            self.keys[places], self.runs[places] = keys[won], each[won]
            self.bucket[places] = [zlib.crc32(run) % self.buckets for run in each[won]]
            same = (self.keys[slots[left]] == keys[left]) & (self.runs[slots[left]] == each[left])
            left = left[~same]
            slots[left] = (slots[left] + 1) & last
        self.count += np.bincount(slots, minlength=len(self.count))
        return slots


def word_runs(texts: Iterable[list[bytes]], longest: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """All runs of 1 to ``longest`` words, in lots of about ``HELD``, and the number of the text that each is from."""
    rows, runs = [], []
    for row, words in enumerate(texts):
        for length in range(1, longest + 1):
            for at in range(0, len(words) - length + 1, HELD):
                part = words[at:at + HELD + length - 1]
                found = part if length == 1 else list(map(b" ".join, zip(*(part[i:] for i in range(length)))))
                runs += found
                rows.append(np.full(len(found), row))
                if len(runs) >= HELD:
                    yield np.concatenate(rows), runs
                    rows, runs = [], []
    if runs:
        yield np.concatenate(rows), runs


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts (the only column) fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, runs in word_runs(map(split_words, batch.iloc[:, 0]), longest):
                table = RunTable(len(runs), buckets)
                table.intern(runs)
                np.add.at(total, table.bucket, table.count)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    counts = np.zeros(buckets, dtype=np.int64)
    found = texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in found.collect():  # one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier a bucket is in the target, smoothed by one run each, rounded down."""
    n, wanted, present = len(target), int(target.sum()), int(corpus.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (present + n) / ((s + 1) * (wanted + n))))
                     for t, s in zip(target.tolist(), corpus.tolist())], dtype=np.int64)


def _weights(text: Column, gains: np.ndarray, longest: int) -> Column:
    """Words, runs and the mean gain of the runs, rounded down, of a text column."""
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sizes: list[int] = []

            def words() -> Iterator[list[bytes]]:
                for text in texts:
                    found = split_words(text)
                    sizes.append(len(found))
                    yield found

            total, number = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
            for rows, runs in word_runs(words(), longest):
                table = RunTable(len(runs), len(gains))
                slots = table.intern(runs)
                total += np.bincount(rows, weights=gains[table.bucket][slots], minlength=len(texts)).astype(np.int64)
                number += np.bincount(rows, minlength=len(texts))
            yield pd.DataFrame({"n_words": sizes, "n_features": number, "weight": total // np.maximum(number, 1)}, dtype="int64")

    return F.pandas_udf(weigh, "n_words long, n_features long, weight long")(text.cast("binary"))


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times Gumbel noise, rounded down, from a digest of seed and id: the same on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(place)))


def _ranked(df: DataFrame, target: DataFrame, kept: list[Column], drawn_only: bool, percent: int, longest: int,
            buckets: int, least_words: int, seed: int, id_col: str, text_col: str, target_text_col: str) -> DataFrame:
    """``kept`` and id, n_features, weight, score and rank; a rank of null is not drawn.

    The documents above a score are counted by score, of which there are few
    however many documents there are: gains grow with the logarithm of the
    counts. So only documents of equal score are sorted together.
    """
    ship_package(df.sparkSession)
    gains = bucket_gains(bucket_counts(target.select(named(target_text_col).cast("binary")), longest, buckets),
                         bucket_counts(df.select(named(text_col).cast("binary")), longest, buckets))
    scored = materialize(
        df.select(*kept, named(id_col).alias("id"), _weights(named(text_col), gains, longest).alias("w"))
        .select("*", "w.*").drop("w")
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))
        .withColumn("eligible", F.col("n_words") >= least_words), "importance-scores")
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        scored.where("eligible").groupBy("score", "eligible").agg(F.count("*").alias("n"))
        .withColumn("above", F.coalesce(F.sum("n").over(higher), F.lit(0)))
        .withColumn("wanted", F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100))
        .where("above < wanted").drop("n")
    )
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy(F.col("id").asc_nulls_last()))
    ranked = scored.join(levels, ["score", "eligible"], "inner" if drawn_only else "left").withColumn("place", place)
    return ranked.withColumn("rank", F.when(F.col("place") <= F.col("wanted"), F.col("place")))


def importance_report(df: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST, buckets: int = BUCKETS,
                      least_words: int = LEAST_WORDS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
                      target_text_col: str = "text") -> DataFrame:
    """Per row of ``df``: its id, n_features, weight, score and rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    by score; ties go to the smaller id, nulls last. The rank is null for the
    others. Null and empty texts have no runs and a weight of zero; a null id
    reads as an empty one in the noise. Repeated rows stay repeated. Empty
    target texts make every gain depend on the documents alone. Other columns
    of ``df`` are left out.
    """
    ranked = _ranked(df, target, [], False, percent, longest, buckets, least_words, seed, id_col, text_col, target_text_col)
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def resample(df: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST, buckets: int = BUCKETS,
             least_words: int = LEAST_WORDS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """The drawn rows of ``df``, with all columns, by the rules of :func:`importance_report`."""
    ranked = _ranked(df, target, [F.struct("*").alias("row")], True, percent, longest, buckets, least_words, seed,
                     id_col, text_col, target_text_col)
    return ranked.where(F.col("rank").isNotNull()).select("row.*")


def document_importance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How near every document is to the benchmark texts, and which documents a sample towards them takes."""
    return importance_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
