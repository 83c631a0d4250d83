"""Finding passages of benchmark items in documents.

Benchmark texts are cut into windows of a few words. A document can only hold
a window if it holds the window's rarest shingle, so documents and windows
meet on that shingle alone: a filter of fixed size passes the few places in
each document that may matter, an equi-join finds their windows, and the words
around each place decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from urlferry.llm.columns import named
from urlferry.session import materialize, ship_package
from urlferry.tables import read_table

#: Words of a window, and of the shingles that find it.
WINDOW, SHINGLE = 10, 3
#: The filter has 2**24 bits (2 MB), however large the benchmark.
FILTER_BITS = 24
#: Letters and digits, A-Z as lower case, and all non-ASCII bytes make words; the rest separates them.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; a null has none."""
    return (text or b"").translate(WORD_BYTES).split()


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """One 64-bit hash for every run of ``length`` words."""
    each = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - length + 1
    if n <= 0:
        return each[:0]
    mixed = np.zeros(n, dtype=np.uint64)
    for j in range(length):
        mixed = (mixed ^ each[j:j + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _windows(items: DataFrame) -> DataFrame:
    """(item, words, length, place, token): every window of every item with each of its shingles."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"]):
                words = split_words(text)
                length = min(WINDOW, len(words))
                if not length:
                    continue
                size = min(SHINGLE, length)
                hashes = shingle_hashes(words, size).view(np.int64)
                for start in range(len(words) - length + 1):
                    window = b" ".join(words[start:start + length]).decode("utf-8", "replace")
                    rows += [(item, window, length, place, size, int(hashes[start + place])) for place in range(length - size + 1)]
            yield pd.DataFrame(rows, columns=["item", "words", "length", "place", "size", "token"])

    return items.mapInPandas(cut, "item string, words string, length int, place int, size int, token long")


def _filter(tokens: DataFrame) -> np.ndarray:
    """A bitmap over the leading bits of the tokens; its size doesn't depend on their number."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = np.zeros(2**FILTER_BITS, dtype=bool)
        for batch in batches:
            marked[batch["token"].to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
        yield pd.DataFrame({"bits": [np.packbits(marked).tobytes()]})

    bits = np.zeros(2**FILTER_BITS // 8, dtype=np.uint8)
    for row in tokens.select("token").coalesce(4).mapInPandas(mark, "bits binary").collect():
        bits |= np.frombuffer(row.bits, dtype=np.uint8)
    return bits


def _passing(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Positions of the hashes that the filter passes."""
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return np.flatnonzero(bits[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7)).astype(np.uint8)) & 1)


def _token_counts(texts: DataFrame, tokens: DataFrame, sizes: list[int]) -> DataFrame:
    """How often each token occurs in all texts (column ``text``)."""
    bits = texts.sparkSession.sparkContext.broadcast(_filter(tokens))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64)]
            for text in batch["text"]:
                words = split_words(text)
                for size in sizes:
                    hashes = shingle_hashes(words, size)
                    found.append(hashes[_passing(hashes, bits.value)])
            token, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"token": token.view(np.int64), "n": n})

    return texts.mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _places(text: Column, bits, sizes: list[int]) -> Column:
    """Number of words, and the places where a token may start, with the words around them.

    A place has the token, its position, how many words before it are given,
    and up to ``WINDOW`` words on either side: all that a window around it can
    cover.
    """
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts, places = [], []
            for text in texts:
                words = split_words(text)
                found = []
                for size in sizes:
                    hashes = shingle_hashes(words, size)
                    for at in _passing(hashes, bits.value).tolist():
                        first = max(0, at - WINDOW)
                        around = b" ".join(words[first:at + WINDOW]).decode("utf-8", "replace")
                        found.append({"token": int(hashes[at].view(np.int64)), "at": at, "before": at - first, "around": around})
                counts.append(len(words))
                places.append(found)
            yield pd.DataFrame({"n_words": counts, "places": pd.Series(places, dtype=object)})

    return F.pandas_udf(find, "n_words long, places array<struct<token:long,at:int,before:int,around:string>>")(text.cast("binary"))


def _scan(df: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str,
          kept: list[Column]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows of ``df`` (``kept``, row_no, n_words), the windows found in them (row_no, start, length, words)
    and the items of each window (words, item)."""
    spark = df.sparkSession
    ship_package(spark)
    items = benchmark.select(F.coalesce(named(item_col).cast("string"), F.lit("")).alias("item"),
                             named(item_text_col).cast("binary").alias("text"))
    windows = materialize(_windows(items), "benchmark-windows")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # 1 to SHINGLE
    tokens = windows.select("token").distinct()
    counts = _token_counts(df.select(named(text_col).cast("binary").alias("text")), tokens, sizes)
    rarest = materialize(
        windows.select("words", "length", "place", "token").distinct()
        .join(counts, "token", "left").withColumn("n", F.coalesce("n", F.lit(0)))
        .groupBy("words", "length").agg(F.min(F.struct("n", "token", "place")).alias("r"))
        .where("r.n > 0")  # a window with a shingle that no text holds occurs nowhere
        .select("words", "length", F.col("r.token").alias("token"), F.col("r.place").alias("place")),
        "benchmark-tokens")
    bits = spark.sparkContext.broadcast(_filter(rarest))
    rows = materialize(
        df.select(*kept, F.monotonically_increasing_id().alias("row_no"), _places(named(text_col), bits, sizes).alias("scan"))
        .select("*", "scan.*").drop("scan"), "benchmark-places")
    start = F.col("before") - F.col("place")
    found = (
        rows.select("row_no", "n_words", F.inline("places"))
        .join(rarest, "token")
        .where((start >= 0) & (F.col("at") - F.col("place") + F.col("length") <= F.col("n_words")))
        .where(F.array_join(F.slice(F.split("around", " "), F.greatest(start, F.lit(0)) + 1, F.col("length")), " ") == F.col("words"))
        .select("row_no", (F.col("at") - F.col("place")).alias("start"), "length", "words")
    )
    owners = windows.select("words", "item").distinct()
    return rows.drop("places"), found, owners


def find_contamination(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row of ``df``: id, n_words, n_hit, items and contaminated.

    A window is 10 consecutive words of a benchmark item, or all words of a
    shorter one. ``n_hit`` counts the document's words inside any occurrence of
    a window, ``items`` lists the ids, as sorted strings, of all items with an
    occurring window. Null and empty texts have no words, and items without
    words no windows; a null item id reads as an empty string. Repeated rows
    stay repeated; other columns of ``df`` are left out.
    """
    rows, found, owners = _scan(df, benchmark, text_col, item_col, item_text_col, [named(id_col).alias("id")])
    found = materialize(found, "benchmark-hits")
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("row_no").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    hit = (
        found.select("row_no", "start", "length").distinct()
        .withColumn("covered", F.coalesce(F.max(end).over(earlier), F.lit(0)))
        .groupBy("row_no").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "covered"))).alias("n_hit"))
    )
    items = (
        found.select("row_no", "words").distinct().join(owners, "words")
        .groupBy("row_no").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return rows.join(hit.join(items, "row_no"), "row_no", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(df: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """The rows of ``df``, all columns, whose text holds no window of a benchmark item."""
    rows, found, _ = _scan(df, benchmark, text_col, item_col, item_text_col, [F.struct("*").alias("row")])
    # Stored first, so that Spark knows their size: where few rows go, the texts needn't be shuffled.
    dropped = materialize(found.select("row_no").distinct(), "contaminated-rows")
    return rows.join(dropped, "row_no", "left_anti").select("row.*")


def document_contamination_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document; ``items_sha256`` is the digest of the comma-joined items."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
