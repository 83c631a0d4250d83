"""Compressing vectors to short codes by product quantisation.

Vectors are cut into equal parts, and every part is replaced by the number of
the nearest entry in the codebook of its position. Codebooks are learned by
Lloyd's rounds in integers, so that results don't depend on how rows are spread.

A task puts the parts of many vectors into one tree and the entries into
another. Distance bounds between a node of each rule out most entries for whole
nodes. A node with one entry left takes it at once, with its cached sum; only
the leaves that stay uncertain compare their parts one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urlferry.llm.columns import named
from urlferry.session import materialize, ship_package
from urlferry.tables import read_table

#: Parts of a vector, entries of a codebook, and rounds of learning.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Steps to one unit of a component, and the largest component in steps: squared distances then fit in 64 bits.
STEPS, LARGEST = 256, 1 << 25
#: Vectors that share a tree, and the parts of a leaf, at most.
BLOCK, LEAF = 4096, 8


def spans(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all spans (``size`` numbers from ``start`` on), and the span that each is from."""
    owner = np.repeat(np.arange(len(start)), size)
    return start[owner] + np.arange(len(owner)) - (np.cumsum(size) - size)[owner], owner


@dataclass
class Level:
    """Nodes of one depth: their spans of rows, the boxes around these, and their children on the next level."""

    start: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    child: np.ndarray
    children: np.ndarray


class Tree:
    """Rows sorted so that each node of a balanced tree is a span of them.

    A node of more than ``leaf`` rows is halved along its widest side; a
    smaller one stands on the next level again.
    """

    def __init__(self, rows: np.ndarray, leaf: int) -> None:
        self.order, self.rows, self.levels = np.arange(len(rows)), rows, []
        start = np.zeros(1, dtype=np.int64)
        while True:
            size = np.diff(np.r_[start, len(rows)])
            low, high = np.minimum.reduceat(self.rows, start), np.maximum.reduceat(self.rows, start)
            halved = size > leaf
            self.levels.append(Level(start, size, low, high, np.arange(len(start)) + np.cumsum(halved) - halved, 1 + halved))
            if not halved.any():
                break
            node = np.repeat(np.arange(len(start)), size)
            side = np.argmax(high - low, axis=1)[node]
            moved = np.lexsort((self.rows[np.arange(len(rows)), side], node))
            self.order, self.rows = self.order[moved], self.rows[moved]
            start = np.sort(np.r_[start, (start + size // 2)[halved]])
        self.sums = np.vstack([np.zeros((1, rows.shape[1]), dtype=np.int64), np.cumsum(self.rows, axis=0)])


def nearest_entries(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every part, and the sum and number of the parts of each entry.

    Distances are squared and Euclidean; ties go to the entry with the lower
    number. Both trees hold integers.
    """
    n, k = len(parts.rows), len(entries.rows)
    codes = np.full(n, k, dtype=np.int64)
    sums, counts = np.zeros((k, parts.rows.shape[1]), dtype=np.int64), np.zeros(k, dtype=np.int64)
    p = e = np.zeros(1, dtype=np.int64)  # pairs of nodes that may hold a part and its nearest entry
    depth = max(len(parts.levels), len(entries.levels))
    for level in range(depth):
        a, b = (tree.levels[min(level, len(tree.levels) - 1)] for tree in (parts, entries))
        apart = np.maximum(np.maximum(a.low[p] - b.high[e], b.low[e] - a.high[p]), 0)
        across = np.maximum(a.high[p] - b.low[e], b.high[e] - a.low[p])
        reach = np.full(len(a.start), np.iinfo(np.int64).max)
        np.minimum.at(reach, p, (across ** 2).sum(axis=1))
        near = (apart ** 2).sum(axis=1) <= reach[p]  # an entry just as near may win the tie
        p, e = p[near], e[near]

        sure = (np.bincount(p, minlength=len(a.start))[p] == 1) & (b.size[e] == 1)
        begin, size, entry = a.start[p[sure]], a.size[p[sure]], entries.order[b.start[e[sure]]]
        np.add.at(sums, entry, parts.sums[begin + size] - parts.sums[begin])
        np.add.at(counts, entry, size)
        rows, owner = spans(begin, size)
        codes[rows] = entry[owner]
        p, e = p[~sure], e[~sure]

        if level + 1 < depth:
            if level + 1 < len(parts.levels):
                p, owner = spans(a.child[p], a.children[p])
                e = e[owner]
            if level + 1 < len(entries.levels):
                e, owner = spans(b.child[e], b.children[e])
                p = p[owner]

    row, owner = spans(a.start[p], a.size[p])
    e = e[owner]
    entry, owner = spans(b.start[e], b.size[e])
    row = row[owner]
    distance = ((parts.rows[row] - entries.rows[entry]) ** 2).sum(axis=1)
    least = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, row, distance)
    nearest = distance == least[row]
    np.minimum.at(codes, row[nearest], entries.order[entry[nearest]])
    row = np.unique(row)
    np.add.at(sums, codes[row], parts.rows[row])
    counts += np.bincount(codes[row], minlength=k)
    found = np.empty_like(codes)
    found[parts.order] = codes
    return found, sums, counts


def _integers(vector: Column) -> Column:
    """The components in whole steps, rounded down."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * STEPS))).cast("int"))


def _finite(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Up to ``BLOCK`` rows at a time, and their vectors as (row, part, position)."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(at, BLOCK)
            yield rows, rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, parts, -1)


def _trees(books: np.ndarray) -> list[Tree]:
    return [Tree(book, 1) for book in books]


def learn_codebooks(rows: DataFrame, first: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, position) after ``rounds`` rounds that start from ``first``.

    A round replaces each entry by the mean, rounded down, of the parts nearest
    to it; an entry without parts stays. Tasks send sums only, as many as the
    codebooks have components.
    """
    books = first
    for _ in range(rounds):
        def add(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            trees, total = _trees(books), np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
            for _, vectors in _blocks(batches, len(books)):
                for part, tree in enumerate(trees):
                    _, sums, counts = nearest_entries(Tree(vectors[:, part].astype(np.int64), LEAF), tree)
                    total[part, :, :-1] += sums
                    total[part, :, -1] += counts
            place = np.flatnonzero(total)
            yield pa.record_batch({"place": pa.array(place, pa.int64()), "total": pa.array(total.ravel()[place], pa.int64())})

        total = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        for row in rows.select("vector").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
            total.flat[row.place] = row.total
        sums, counts = total[..., :-1], total[..., -1:]
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
    return books


def compress_vectors(df: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id",
                     vector_col: str = "embedding", group_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """(id, group, code, error) of every vector, and the codebooks as (part, entry, position).

    ``code`` has two hex digits for each part: the number of its nearest entry,
    of at most 256. ``error`` is the squared distance between the vector, in
    steps of 1/256, and what its code stands for. The codebooks start from the
    vectors with the smallest ids, nulls last; fewer vectors than ``entries``
    give as many entries.

    Left out are vectors that are null or empty, that hold null or non-finite
    components, or whose length differs from the commonest one. That length
    must be a multiple of ``parts``. Components beyond 2**17 count as that.
    Repeated rows stay repeated; other columns of ``df`` are left out.
    """
    spark = df.sparkSession
    ship_package(spark)
    if entries > 256:
        raise ValueError("two hex digits name at most 256 entries")
    rows = materialize(
        df.where(_finite(named(vector_col))).select(named(id_col).alias("id"), named(group_col).alias("group"),
                                                    _integers(named(vector_col)).alias("vector")), "whole-vectors")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    coded = [(f.name, f.dataType) for f in rows.select("id", "group").schema]
    schema = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in coded) + ", code string, error long"
    if common is None:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), dtype=np.int64)
    if common.n % parts:
        raise ValueError(f"vectors of {common.n} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == common.n)
    first = [r.vector for r in rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()]
    books = np.array(first, dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = learn_codebooks(rows, books, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _trees(books)
        for block, vectors in _blocks(batches, parts):
            codes, error = np.zeros((len(vectors), parts), dtype=np.uint8), np.zeros(len(vectors), dtype=np.int64)
            for part, tree in enumerate(trees):
                own = vectors[:, part].astype(np.int64)
                codes[:, part] = found = nearest_entries(Tree(own, LEAF), tree)[0]
                error += ((own - books[part][found]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("group"), pa.array([bytes(c).hex() for c in codes]), pa.array(error)],
                names=["id", "group", "code", "error"])

    return rows.mapInArrow(encode, schema), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components, by part, entry and position, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every embedding, with the error of all embeddings of its label."""
    codes, books = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    codes = materialize(codes, "vector-codes")
    labels = codes.groupBy(F.col("group").alias("label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("group").eqNullSafe(F.col("label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
