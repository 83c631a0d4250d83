"""Nearest neighbours by inner product through an inverted multi-index.

Both halves of a vector are quantised on their own, so that few centroids make
many cells. A query visits pairs of centroids in the order of their summed
distance, taken from a heap, until the cells visited hold enough vectors; only
these are compared with it. How many are enough is measured: a few queries are
first compared with all vectors, to see how far their true neighbours lie.
Queries and vectors meet in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urlferry.llm.columns import named
from urlferry.session import materialize, ship_package
from urlferry.tables import read_table

#: Centroids of each half, and the vectors they are fitted on, at most.
CENTROIDS, SAMPLE = 512, 20_000
#: Runs that the second half's centroids are visited in; the heap holds runs, not single cells.
RUNS = 16
#: Share of the true neighbours that a query should find, and the queries it is measured on.
RECALL, PROBES = 0.95, 64
#: Vectors of a block, at least and at most, and queries of a block, about.
BLOCK, QUERIES = (1024, 16384), 4096
SEED = 5


def fit_centroids(half: np.ndarray, k: int) -> np.ndarray:
    """k-means centroids of the rows; fewer distinct rows than ``k`` give as many centroids."""
    distinct = np.unique(half, axis=0)
    centroids = distinct[np.random.default_rng(SEED).permutation(len(distinct))[:k]]
    for _ in range(12):
        nearest = assign(half, centroids)
        sums, counts = np.zeros_like(centroids), np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, half)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def assign(half: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each row."""
    return np.argmin((centroids ** 2).sum(axis=1) - 2 * half @ centroids.T, axis=1)


def centroids_for(n: int) -> int:
    """Centroids of each half for ``n`` vectors: about one cell a vector."""
    return min(CENTROIDS, 1 << max(2, (max(n, 1).bit_length() + 1) // 2))


def visits(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The cells in the order that a query visits them, given its distance to
    the centroids of each half: (centroid of the first half, end of the run in
    the second half's order, vectors in the cells before).

    The heap holds the frontier of the pairs, sorted by each half's distance:
    after a run come the next one and, from the first run, the next centroid.
    """
    a, b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable")
    x, y = first[a].tolist(), second[b].tolist()
    run = -(-len(y) // RUNS)
    held = np.add.reduceat(counts[:, b], np.arange(0, len(y), run), axis=1).tolist()
    heap, reached = [(x[0] + y[0], 0, 0)], 0
    while heap:
        _, i, j = heapq.heappop(heap)
        yield a[i], min(j + run, len(y)), reached
        reached += held[a[i]][j // run]
        if j + run < len(y):
            heapq.heappush(heap, (x[i] + y[j + run], i, j + run))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))


def visit(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells to visit for ``wanted`` vectors: for each centroid of the first
    half, how many of the second half; and the rank of each of these for the query."""
    depth, rank = np.zeros(len(first), dtype=np.uint16), np.empty(len(second), dtype=np.uint16)
    rank[np.argsort(second, kind="stable")] = np.arange(len(second))
    for i, end, before in visits(first, second, counts):
        if before >= wanted:
            break
        depth[i] = end
    return depth, rank


def best_in_block(queries: pd.DataFrame, entries: pd.DataFrame, k: int, shape: tuple[int, int]) -> pd.DataFrame:
    """The ``k`` nearest entries of each query among the cells it visits: (row, query_id, vec_id, score)."""
    out = []
    entries = entries.sort_values(["cell", "id"], ignore_index=True)
    vectors, ids = np.stack(entries["vector"]).astype(np.float64), entries["id"].to_numpy()
    first, second = np.divmod(entries["cell"].to_numpy(), shape[1])
    starts = np.flatnonzero(np.r_[True, np.diff(first) != 0])
    ends = np.r_[starts[1:], len(entries)]
    for at in range(0, len(queries), 256):
        part = queries.iloc[at:at + 256]
        wanted = np.stack(part["vector"]).astype(np.float64)
        depth, rank = np.split(np.stack([np.frombuffer(v, dtype=np.uint16) for v in part["visited"]]), [shape[0]], axis=1)
        scores = np.full((len(part), len(entries)), -np.inf)
        for start, end in zip(starts, ends):
            rows = np.flatnonzero(depth[:, first[start]])
            inside = rank[rows][:, second[start:end]] < depth[rows, first[start]][:, None]
            scores[rows, start:end] = np.where(inside, wanted[rows] @ vectors[start:end].T, -np.inf)
        scores[part["row"].to_numpy()[:, None] == entries["row"].to_numpy()[None, :]] = -np.inf
        least = np.partition(scores, -min(k, len(entries)), axis=1)[:, -min(k, len(entries))]
        for number, query_id, query, row, bound in zip(part["row"], part["id"], wanted, scores, least):
            near = np.flatnonzero((row >= bound - 1e-12 * max(1.0, abs(bound)) if np.isfinite(bound) else row > -np.inf))
            exact = (vectors[near] * query).sum(axis=1)  # summed alike for equal vectors, so that ties are ties
            chosen = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(chosen), number), np.full(len(chosen), query_id), ids[near][chosen], exact[chosen]))
    return pd.DataFrame(dict(zip(("row", "query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))


def vectors_wanted(entries: DataFrame, halves: list[np.ndarray], counts: np.ndarray, k: int, recall: float) -> int:
    """How many vectors a query must reach to find the share ``recall`` of its
    ``k`` nearest, from up to ``PROBES`` queries that are compared with all entries."""
    probes = entries.where("is_query").orderBy(F.xxhash64("row"), "row").limit(PROBES).select("row", "vector").collect()
    if recall >= 1 or not probes:
        return int(counts.sum())
    own, wanted = np.array([r.row for r in probes]), np.array([r.vector for r in probes], dtype=np.float64)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = wanted @ np.stack(batch["vector"]).astype(np.float64).T
                scores[own[:, None] == batch["row"].to_numpy()[None, :]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                yield pd.DataFrame({"probe": np.repeat(np.arange(len(own)), best.shape[1]), "cell": batch["cell"].to_numpy()[best].ravel(),
                                    "score": np.take_along_axis(scores, best, axis=1).ravel()})

    found = entries.select("row", "cell", "vector").mapInPandas(nearest, "probe int, cell int, score double")
    place = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score"), "cell"))
    true = found.withColumn("place", place).where((F.col("place") <= k) & (F.col("score") > float("-inf")))
    cells: dict[int, list[int]] = {}
    for r in true.select("probe", "cell").collect():  # k rows for each probe
        cells.setdefault(r.probe, []).append(r.cell)
    needed = []
    for probe, of in cells.items():
        distance = [-(h @ part) for h, part in zip(halves, np.split(wanted[probe], [halves[0].shape[1]]))]
        rank, order = np.empty(counts.shape[1], dtype=int), np.argsort(distance[1], kind="stable")
        rank[order] = np.arange(len(order))
        run, before = -(-counts.shape[1] // RUNS), {}
        for i, end, reached in visits(*distance, counts):
            before[i, (end - 1) // run] = reached
        needed += [before[cell // counts.shape[1], rank[cell % counts.shape[1]] // run] + 1 for cell in of]
    return int(np.quantile(needed, recall, method="higher")) if needed else int(counts.sum())


def _valid(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.coalesce((squares > 0) & ~F.isnan(squares) & (squares < F.lit(float("inf"))), F.lit(False))


def nearest_vectors(df: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                    recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows found nearest to each row where ``is_query`` holds.

    Nearness is the inner product in double precision; ties go to the smaller
    id. A row is never its own neighbour. Null ids, and vectors that are null,
    zero, hold null or non-finite components or differ in length from most,
    take no part. Rows equal in id and vector count once; different vectors of
    one id are rows of their own, each with its own neighbours.
    Other columns of ``df`` are left out. About the share ``recall`` of the
    true neighbours is found; 1 compares every query with all vectors.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = df.select(named(id_col).cast("long").alias("id"), named(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & _valid(F.col("vector"))).groupBy("id", "vector").agg(F.max("is_query").alias("is_query"))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = common.n
    rows = rows.where(F.size("vector") == width)

    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("id"), "id", "vector").limit(SAMPLE).select("vector").toLocalIterator()])
    centroids = centroids_for(rows.count())
    halves = [fit_centroids(h, centroids) for h in np.split(sample.astype(np.float64), [width // 2], axis=1)]
    shape = tuple(len(h) for h in halves)

    def cell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            if len(vectors):
                parts = np.split(np.stack(vectors).astype(np.float64), [width // 2], axis=1)
                yield pd.Series(assign(parts[0], halves[0]) * shape[1] + assign(parts[1], halves[1]))
            else:
                yield pd.Series([], dtype="int64")

    entries = materialize(rows.withColumn("cell", F.pandas_udf(cell, "int")("vector")), "vector-cells")
    counts, asked = np.zeros(shape, dtype=np.int64), np.zeros(shape, dtype=np.int64)
    for r in entries.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).collect():  # one row per cell
        counts.flat[r.cell], asked.flat[r.cell] = r.n, r.q
    wanted = max(vectors_wanted(entries, halves, counts, k, recall), k + 1)  # itself and enough others
    total, tasks = int(counts.sum()), spark.sparkContext.defaultParallelism
    most = min(max(total // tasks, BLOCK[0]), BLOCK[1])
    before = np.cumsum(counts.ravel()) - counts.ravel()
    held = np.flatnonzero(counts)
    first, last = before[held] // most, (before[held] + counts.flat[held] - 1) // most

    def plan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            visited, blocks = [], []
            for vector in vectors:
                distance = [-(h @ part) for h, part in zip(halves, np.split(np.asarray(vector, dtype=np.float64), [width // 2]))]
                depth, rank = visit(*distance, counts, wanted)
                cells = (rank[None, :] < depth[:, None]).ravel()[held]
                visited.append(np.concatenate([depth, rank]).tobytes())
                ends = np.bincount(first[cells], minlength=last[-1] + 2) - np.bincount(last[cells] + 1, minlength=last[-1] + 2)
                blocks.append(np.flatnonzero(np.cumsum(ends)))
            yield pd.DataFrame({"visited": visited, "blocks": pd.Series(blocks, dtype=object)})

    def block(sizes: np.ndarray, most: int) -> Column:
        """Cells in order, cut into blocks of about ``most`` rows; a large cell is spread over several."""
        starts, size = np.cumsum(sizes.ravel()) - sizes.ravel(), np.maximum(sizes.ravel(), 1)

        def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            for cells, hashes in batches:
                yield pd.Series((starts[cells] + hashes.to_numpy() % size[cells]) // most, dtype="int64")

        return F.pandas_udf(place, "long")("cell", F.xxhash64("row"))

    queries = materialize(
        entries.where("is_query").repartition(tasks, "row")
        .select("row", "id", "vector", block(asked, QUERIES).alias("part"),
                F.pandas_udf(plan, "visited binary, blocks array<long>")("vector").alias("plan"))
        .select("row", "id", "vector", "part", "plan.visited", F.explode("plan.blocks").alias("block")), "vector-queries")
    pairs = queries.select(F.col("part").alias("asking"), F.col("block").alias("asked")).distinct()
    met = entries.select("row", "id", "vector", "cell", block(counts, most).alias("held")).join(pairs, F.col("held") == F.col("asked"))

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or held.empty:
            return pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []})
        return best_in_block(asking, held, k, shape)

    found = queries.groupBy("part", "block").cogroup(met.groupBy("asking", "held")).applyInPandas(
        search, "row long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


#: Every so manieth vector is searched for, with so many neighbours.
EVERY, NEIGHBOURS = 20, 20


def embedding_neighbours_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % EVERY == 0, NEIGHBOURS)
