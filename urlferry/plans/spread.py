"""Spreading URLs over download tasks.

One URL in each partition would be exact but costly: a Python task per file.
Here the default is a bounded hash spread, and three
exact planners build on one primitive, ``global_index``: a dense 0-based
position of every row in a total order, computed without a single-task
window. The rows are range-partitioned on the order (a sampled, distributed
sort, so a hot key is split across partitions), numbered within each
partition by ``monotonically_increasing_id`` (JVM-side), and shifted by the
row counts of earlier partitions, a table with one row per partition that is
broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urlferry.functions.urls import is_valid_url, url_host
from urlferry.operators.manifests import clean_rows
from urlferry.session import default_tasks, materialize
from urlferry.tables import read_table

_LOW_BITS = (1 << 33) - 1


def global_index(df: DataFrame, order: Sequence[str | Column], n_parts: int | None = None) -> DataFrame:
    """``df`` with ``idx``: the row's 0-based position in ``order``.

    Ties in ``order`` get distinct, arbitrary positions; give a unique order
    for a repeatable result. The ranged rows are stored once: sampling the
    ranges again for the counts could cut the partitions elsewhere.
    """
    spark = df.sparkSession
    n = n_parts or default_tasks(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    local = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))
    )
    local = materialize(local, "ranged")
    counts = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn("idx", F.col("_off") + F.col("_pos")).drop("_pid", "_pos", "_off")


def running_total(df: DataFrame, value: str, order: Sequence[str]) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over all earlier rows in
    ``order``, which should be unique. Sums run within ranges of the order and
    are shifted by the totals of earlier ranges, of which there is one row each."""
    ranged = df.repartitionByRange(default_tasks(df.sparkSession), *order).withColumn("_pid", F.spark_partition_id())
    ranged = materialize(ranged, "ranged")
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_pid").agg(F.sum(value).alias("_sum"))
    offsets = totals.select("_pid", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_before", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(F.broadcast(offsets), "_pid").withColumn("before", F.col("_off") + F.col("_before")).drop("_pid", "_before", "_off")


def spread_exact(df: DataFrame, files_per_task: int, order: Sequence[str] = ("url",)) -> DataFrame:
    """Place rows so every partition holds at most ``files_per_task`` and the
    number of partitions is ceil(n / files_per_task): row ``idx`` goes to
    partition ``idx // files_per_task``, placed by id, not by hash."""
    if files_per_task < 1:
        raise ValueError("files_per_task must be at least 1")
    idx = global_index(df, list(order))
    n = idx.count()
    n_slots = max(1, math.ceil(n / files_per_task))
    slotted = idx.withColumn("_slot", (F.col("idx") / files_per_task).cast("int"))
    return slotted.repartitionById(n_slots, "_slot").drop("_slot", "idx")


def spread_hash(df: DataFrame, key: str, n_tasks: int | None = None) -> DataFrame:
    """The default spread: hash on ``key`` into a bounded number of tasks."""
    n = n_tasks or default_tasks(df.sparkSession)
    return df.repartition(n, key)


def partition_stats(df: DataFrame) -> DataFrame:
    """n_urls, non-empty partitions and the largest partition of ``df``.

    A task counts many partitions, each under its own number: with a task for
    each, the metrics that tasks report to the driver would outweigh the rows.
    """
    placed = df.select(F.spark_partition_id().alias("pid")).coalesce(default_tasks(df.sparkSession))
    per = placed.groupBy("pid").agg(F.count("*").alias("rows"))
    return per.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_urls"),
        F.count("*").cast("bigint").alias("n_partitions"),
        F.coalesce(F.max("rows"), F.lit(0)).cast("bigint").alias("max_rows"),
    )


def spread_from_tables(spark: SparkSession, tables_dir: str, files_per_task: int = 4) -> DataFrame:
    """Distinct valid manifest URLs spread at ``files_per_task`` per task."""
    lines = read_table(spark, tables_dir, "manifest_lines")
    urls = clean_rows(lines.select("line")).where(is_valid_url("url")).select("url").distinct()
    return partition_stats(spread_exact(urls, files_per_task))


def size_balanced_spread(sized: DataFrame, n_tasks: int = 64) -> DataFrame:
    """Assign rows (``url``, ``size``) to ``n_tasks`` tasks with nearly even
    bytes: in descending size order, row ``i`` goes to task ``i mod n``.

    Each round of ``n`` rows gives every task one row, and a task's row in
    round r+1 is no larger than any row of round r, so every task holds at
    most total/n plus the largest size.
    """
    idx = global_index(sized, [F.col("size").desc(), F.col("url")])
    return idx.select("url", F.pmod(F.col("idx"), F.lit(n_tasks)).cast("int").alias("task"), "size")


def size_balanced_spread_from_tables(spark: SparkSession, tables_dir: str, n_tasks: int = 64) -> DataFrame:
    lines = read_table(spark, tables_dir, "manifest_lines")
    origin = read_table(spark, tables_dir, "origin_objects")
    urls = clean_rows(lines.select("line")).where(is_valid_url("url")).select("url").distinct()
    sizes = origin.where(F.col("body").isNotNull()).select("url", F.octet_length("body").cast("bigint").alias("size"))
    return size_balanced_spread(urls.join(sizes, "url"), n_tasks)


def host_polite_spread(urls: DataFrame, per_host: int = 2, per_task: int = 8) -> DataFrame:
    """Assign URLs to tasks with at most ``per_host`` URLs of one host and
    ``per_task`` URLs per task, using the fewest tasks those limits allow.

    T = max(ceil(n / per_task), max over hosts of ceil(n_host / per_host)).
    URLs ordered by (host, url) are dealt round-robin over T tasks: a host's
    URLs are consecutive, so it meets each task at most ceil(n_host / T)
    <= per_host times, and each task gets at most ceil(n / T) <= per_task.
    """
    u = urls.withColumn("host", url_host("url"))
    sizes = u.groupBy("host").agg(F.count("*").alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        F.coalesce(F.max(F.ceil(F.col("n") / per_host)), F.lit(0)).alias("host_tasks"),
    ).first()
    t = max(1, math.ceil(sizes["total"] / per_task), int(sizes["host_tasks"]))
    idx = global_index(u, [F.col("host").asc_nulls_first(), F.col("url")])
    return idx.select("url", F.pmod(F.col("idx"), F.lit(t)).cast("bigint").alias("task"))


def host_polite_spread_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "manifest_lines")
    urls = clean_rows(lines.select("line")).where(is_valid_url("url")).select("url").distinct()
    return host_polite_spread(urls)
