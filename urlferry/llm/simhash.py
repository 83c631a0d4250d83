"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked where their 64-bit fingerprints differ in few bits.
Such pairs are found with a generalised pigeonhole rule: the bits are split
into parts, correlated bits together, and every part gets its own threshold so
that a pair within the distance must meet the threshold of some part. Parts
and thresholds are chosen by an estimate of the work they cause; they change
the speed, never the result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from urlferry.llm.columns import named
from urlferry.llm.components import connected_components
from urlferry.session import materialize, ship_package
from urlferry.tables import read_table

BITS = 64
HASH_SEED = 42
#: Fingerprints from which the work of a split is estimated.
SAMPLE = 2000
#: Buckets above this size are searched node by node instead of pair by pair.
SMALL_BUCKET = 32


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a UTF-8 text over its word shingles, as a signed 64-bit number.

    A-Z count as lower case and words end at ASCII white space. A bit is set
    where more than half of the shingles' XXH64 hashes set it. A text of fewer
    words is one shingle; without words the fingerprint is zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashes = [xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])]
    rows = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(rows), 65536):
        counts += np.unpackbits(rows[at:at + 65536], axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(rows), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """:func:`fingerprint` of a text column."""
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(prints, "long")(text.cast("binary"))


def split_bits(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, int]]:
    """Parts of the bits as (mask, threshold), for ``total`` fingerprints.

    With m parts the thresholds sum to ``distance - m + 1``: a pair that exceeds
    them all differs in more than ``distance`` bits. A part below zero is not
    searched. For each m the parts are filled with correlated bits and the
    thresholds allocated by dynamic programming over the estimated rows and
    candidate pairs; the cheapest m wins.
    """
    bits = np.unpackbits(sample.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    related = np.abs(centred.T @ centred) / np.outer(spread, spread)
    same = bits.mean(axis=0) ** 2 + (1 - bits.mean(axis=0)) ** 2
    best: tuple[float, list[tuple[int, int]]] = (math.inf, [])
    for m in range(1, distance + 2):
        parts = _parts(related, m)
        costs = [_costs(bits[:, p], same[p], total, distance - m + 1) for p in parts]
        # table[s]: least cost of the parts so far with thresholds that sum to s - m
        table: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for cost in costs:
            after: dict[int, tuple[float, tuple[int, ...]]] = {}
            for (s, (c, chosen)), (t, more) in itertools.product(table.items(), cost.items()):
                if c + more < after.get(s + t, (math.inf, ()))[0]:
                    after[s + t] = (c + more, (*chosen, t))
            table = after
        cost, chosen = table.get(distance - m + 1, (math.inf, ()))
        if cost < best[0]:
            best = cost, [(sum(1 << int(b) for b in p), t) for p, t in zip(parts, chosen) if t >= 0]
    return best[1]


def _parts(related: np.ndarray, m: int) -> list[list[int]]:
    """The bits in m parts of even size, each bit joining the part it is most correlated with."""
    left, parts = set(range(BITS)), []
    for i in range(m):
        size = len(left) // (m - i)
        part = [min(left)]
        left.remove(part[0])
        while len(part) < size:
            near = max(sorted(left), key=lambda b: related[b, part].mean())
            part.append(near)
            left.remove(near)
        parts.append(part)
    return parts


def _costs(bits: np.ndarray, same: np.ndarray, total: int, most: int) -> dict[int, float]:
    """Estimated rows and candidate pairs of one part, by threshold from -1 to ``most``."""
    n, width = bits.shape
    apart = bits @ (1 - bits).T
    apart = (apart + apart.T)[np.triu_indices(n, 1)]
    chance = np.zeros(width + 1)
    chance[0] = 1.0
    for p in same:  # bits taken as independent, for what the sample is too small to show
        chance = chance * p + np.concatenate(([0.0], chance[:-1])) * (1 - p)
    costs = {-1: 0.0}
    for t in range(most + 1):
        flips = -(-t // 2)
        met = max(float((apart <= 2 * flips).mean()) if len(apart) else 0.0, float(chance[:2 * flips + 1].sum()))
        rows = sum(math.comb(width, k) for k in range(flips + 1))
        costs[t] = 20.0 * total * rows + met * total * total / 2
    return costs


def _plan(prints: DataFrame, distance: int) -> list[tuple[int, int]]:
    """Parts and thresholds for a table of distinct fingerprints, computed in one task from a sample."""
    total = prints.count()

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame({"print": []}, dtype="int64"), *batches])["print"].to_numpy(dtype="int64")
        parts = split_bits(sample, total, distance) if len(sample) else []
        yield pd.DataFrame({"mask": [int(np.uint64(m).astype(np.int64)) for m, _ in parts], "threshold": [t for _, t in parts]}, dtype="int64")

    sample = prints.select("print").orderBy(F.xxhash64("print"), "print").limit(SAMPLE)
    return [tuple(r) for r in sample.coalesce(1).mapInPandas(split, "mask long, threshold long").collect()]


def _keys(parts: list[tuple[int, int]]) -> Column:
    """The buckets of a fingerprint: its bits in each part, and these with up to half the threshold flipped."""
    keys = []
    for i, (mask, threshold) in enumerate(parts):
        bits = [b for b in range(BITS) if mask >> b & 1]
        value = F.col("print").bitwiseAND(F.lit(mask))
        for n in range(-(-threshold // 2) + 1):
            for chosen in itertools.combinations(bits, n):
                flip = int(np.uint64(sum(1 << b for b in chosen)).astype(np.int64))
                keys.append(F.xxhash64(F.lit(i), value.bitwiseXOR(F.lit(flip))))
    return F.array(*keys)


def bucket_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each bucket, what lies within ``distance``.

    ``keys`` is sorted. Small buckets are compared pair by pair, all at once.
    In a large one every fingerprint reached is compared with those not yet
    reached, which leaves one link for each of them.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, dtype=int)
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    at = np.flatnonzero(small)
    for lag in range(1, SMALL_BUCKET):
        at = at[at + lag < len(keys)]
        at = at[keys[at] == keys[at + lag]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= distance]
        left.append(prints[near])
        right.append(prints[near + lag])
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        rest = np.unique(prints[start:start + size])
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                node = reached.pop()
                near = np.bitwise_count(rest ^ node) <= distance
                if near.any():
                    found = rest[near]
                    left.append(np.full(len(found), node))
                    right.append(found)
                    reached.extend(found)
                    rest = rest[~near]
    empty = np.zeros(0, dtype=np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect the distinct fingerprints ``print`` within ``distance`` bits.

    The edges keep every connection, though not every pair, of near
    fingerprints: their number grows with the fingerprints, not with pairs.
    """
    parts = [(m & (2**64 - 1), t) for m, t in _plan(prints, distance)]
    if not parts:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        for batch in itertools.chain(batches, [None]):
            cut = len(keys)
            if batch is not None:
                keys = np.r_[keys, batch.column(0).to_numpy()]
                values = np.r_[values, batch.column(1).to_numpy().view(np.uint64)]
                cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
            a, b = bucket_links(keys[:cut], values[:cut], distance)
            keys, values = keys[cut:], values[cut:]
            if len(a):
                yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], schema=schema)

    signed = [(m - 2**64 if m >= 2**63 else m, t) for m, t in parts]
    rows = prints.select(F.explode(_keys(signed)).alias("key"), "print")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(links, "a long, b long")


def _component_roots(prints: DataFrame, distance: int) -> DataFrame:
    """(print, root) for every distinct fingerprint of ``prints``."""
    linked = connected_components(fingerprint_links(prints, distance)).withColumnRenamed("node", "print")
    return prints.select("print").join(linked, "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicates(df: DataFrame, shingle: int, distance: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id among all documents that links of at
    most ``distance`` differing bits reach, the document's own included. Null
    and empty texts have fingerprint zero and are linked like any other. A null
    id never names a component unless all its ids are null. Repeated rows stay
    repeated; other columns of ``df`` are left out.
    """
    ship_package(df.sparkSession)
    docs = materialize(df.select(named(id_col).alias("id"), fingerprints(named(text_col), shingle).alias("print")), "fingerprints")
    prints = materialize(docs.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = materialize(_component_roots(prints, distance).join(prints, "print"), "fingerprint-roots")
    names = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named_prints = roots.join(names, "root").select("print", "component_id")
    return docs.join(named_prints, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_each(df: DataFrame, shingle: int, distance: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df``, all columns, without near duplicates.

    Of every component the row with the smallest id stays, nulls last; of
    several with that id, any one.
    """
    ship_package(df.sparkSession)
    docs = materialize(df.select(
        F.struct("*").alias("row"), fingerprints(named(text_col), shingle).alias("print"),
        F.monotonically_increasing_id().alias("row_no")), "fingerprinted")
    place = F.struct(F.col(f"row.`{id_col}`").isNull().alias("unnamed"), F.col(f"row.`{id_col}`").alias("id"), "row_no")
    prints = materialize(docs.groupBy("print").agg(F.min(place).alias("first")), "distinct-fingerprints")
    kept = _component_roots(prints, distance).join(prints, "print").groupBy("root").agg(F.min("first").alias("first"))
    # Stored first, so that Spark knows their size: where few rows go, the texts needn't be shuffled.
    dropped = materialize(docs.select("row_no").join(kept.select(F.col("first.row_no").alias("row_no")), "row_no", "left_anti"), "near-duplicates")
    return docs.join(dropped, "row_no", "left_anti").select("row.*")


#: Shingle length and distance at which documents count as copies of each other.
SHINGLE, DISTANCE = 3, 3


def document_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE, DISTANCE)
