"""Copying large files in byte ranges, by several tasks at once.

A single connection can hold up a whole run. ``copy_in_ranges`` cuts every file
whose origin serves byte ranges, lets different tasks fetch its parts, and joins
them in order. Files show under their names only when they are whole.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from urlferry.plans import transfer as TP
from urlferry.session import default_tasks, materialize, ship_package
from urlferry.sinks import storage
from urlferry.sinks.copy import CHUNK, put_in_place, temporary
from urlferry.sources import transport as T
from urlferry.sources.fetch import append_columns, arrow_schema, deal

#: Bytes of a range.
RANGE = 256 << 20
SERVED_FIELDS = [StructField("serves_ranges", BooleanType())]
PART_FIELDS = [StructField("task", IntegerType()), StructField("part_bytes", LongType()), StructField("part_error", StringType())]
JOIN_FIELDS = [StructField("status", StringType()), StructField("error_kind", StringType()), StructField("final_bytes", LongType())]


def _part(parts_dir: str, name: str, start: int) -> str:
    return storage.child(parts_dir, f"{hashlib.md5(name.encode()).hexdigest()}-{start}")


def with_ranges_served(df: DataFrame, opener, range_bytes: int, *, retries: int, retry_wait_s: float, timeout_s: float,
                       max_redirects: int) -> DataFrame:
    """Adds ``serves_ranges``: whether the origin of a file longer than a range starts its reply where it is asked to."""
    schema = arrow_schema(SERVED_FIELDS)

    def ask(url: str) -> bool:
        r = T.open_following(opener, url, range_bytes, timeout_s, max_redirects)
        r.close()
        return r.start == range_bytes

    def run(batches):
        for batch in batches:
            rows = []
            for url, n in zip(batch.column("url").to_pylist(), batch.column("source_bytes").to_pylist()):
                try:
                    served = n is not None and n > range_bytes and T.with_retries(lambda _: ask(url), retries, retry_wait_s)[0]
                except T.FetchError:
                    served = False
                rows.append({"serves_ranges": served})
            yield append_columns(batch, rows, schema)

    return df.mapInArrow(run, StructType(list(df.schema.fields) + SERVED_FIELDS))


def copy_in_ranges(df: DataFrame, output_dir: str, opener=None, *, url_col: str = "url", range_bytes: int = RANGE,
                   storage_options: dict | None = None, retries: int = 4, retry_wait_s: float = 1.0, timeout_s: float = 60.0,
                   max_redirects: int = T.MAX_REDIRECTS) -> DataFrame:
    """Copies every URL of ``df[url_col]`` into ``output_dir``, in mode 'error',
    and returns one row each: url, file_name, source_bytes, n_ranges, n_tasks,
    status, error_kind and final_bytes.

    Parts are stored in a folder of their own beside ``output_dir`` and removed
    once they are joined. A task that is repeated writes its parts again under
    the same names. Ranges of one file go to different tasks.
    """
    spark = df.sparkSession
    ship_package(spark)
    opener = opener or T.UrlOpener()
    settings = storage.session_options(spark, storage_options)
    opts, requests = storage.WriteOptions(storage_options=settings), dict(
        retries=retries, retry_wait_s=retry_wait_s, timeout_s=timeout_s, max_redirects=max_redirects)
    parts_dir = f"{output_dir.rstrip('/')}.parts-{uuid.uuid4().hex[:12]}"
    rows = df.select(F.col(url_col).alias("url"), F.lit(output_dir).alias("output_dir"), F.lit("error").alias("mode")).where("url is not null")
    plan = with_ranges_served(TP.build_plan(rows, (), opener, storage_options=settings, probe="all", **requests), opener, range_bytes, **requests)
    plan = materialize(plan, "range-plan")

    todo, n_tasks = plan.where("action = 'create'"), max(2, default_tasks(spark))
    last = F.when(F.col("serves_ranges"), F.floor((F.col("source_bytes") - 1) / range_bytes)).otherwise(0)
    parts = todo.select("url", "file_name", "serves_ranges", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("part_no"))
    parts = parts.withColumn("slot", F.pmod(F.xxhash64("url"), F.lit(n_tasks)) + F.col("part_no"))
    parts = parts.repartitionById(n_tasks, F.pmod("slot", F.lit(n_tasks)).cast("int")).drop("slot")
    part_schema, join_schema = arrow_schema(PART_FIELDS), arrow_schema(JOIN_FIELDS)

    def fetch(fs, base: str, url: str, name: str, start: int, most: int | None) -> int:
        resp, tmp = T.open_following(opener, url, start, timeout_s, max_redirects), temporary(base, f"{name}-{start}")
        try:
            T.skip_to(resp, start)
            due = None if resp.length is None else resp.length - start
            due, n = most if due is None else due if most is None else min(most, due), 0
            with fs.open_output_stream(tmp, compression=None) as out:
                while (due is None or n < due) and (data := resp.read(CHUNK if due is None else min(CHUNK, due - n))):
                    out.write(data)
                    n += len(data)
            if due is not None and n < due:
                raise T.FetchError(T.SHORT_READ, f"got {n} of {due} bytes")
            fs.move(tmp, _part(base, name, start))
            return n
        finally:
            resp.close()

    def fetch_all(batches):
        fs, base = storage.resolve(parts_dir, opts)
        fs.create_dir(base, recursive=True)
        for batch in batches:
            results = []
            for row in batch.to_pylist():
                result = {"task": TaskContext.get().partitionId()}
                most = range_bytes if row["serves_ranges"] else None
                try:
                    result["part_bytes"], _ = T.with_retries(
                        lambda _: fetch(fs, base, row["url"], row["file_name"], row["part_no"] * range_bytes, most), retries, retry_wait_s)
                except Exception as e:
                    result["part_error"] = T.as_fetch_error(e).kind
                results.append(result)
            yield append_columns(batch, results, part_schema)

    fetched = materialize(parts.mapInArrow(fetch_all, StructType(list(parts.schema.fields) + PART_FIELDS)), "fetched-ranges")
    files = fetched.groupBy("url", "file_name").agg(
        F.count("*").alias("n_ranges"), F.count_distinct("task").alias("n_tasks"), F.max("part_error").alias("part_error"))

    def join(parts_fs, parts_base: str, fs, base: str, row: dict) -> int:
        tmp, n = temporary(base, row["file_name"]), 0
        held = [_part(parts_base, row["file_name"], i * range_bytes) for i in range(row["n_ranges"])]
        try:
            with fs.open_output_stream(tmp, compression=None) as out:
                for part in held:
                    with parts_fs.open_input_stream(part, compression=None) as data:
                        while chunk := data.read(CHUNK):
                            out.write(chunk)
                            n += len(chunk)
            put_in_place(fs, tmp, storage.child(base, row["file_name"]), replace=False)
        except BaseException:
            if storage.stat(fs, [tmp])[0][0]:
                fs.delete_file(tmp)
            raise
        return n

    def join_all(batches):
        (fs, base), (parts_fs, parts_base) = storage.resolve(output_dir, opts), storage.resolve(parts_dir, opts)
        fs.create_dir(base, recursive=True)
        for batch in batches:
            results = []
            for row in batch.to_pylist():
                result = {"status": "failed", "error_kind": row["part_error"]}
                if row["part_error"] is None:
                    try:
                        result = {"status": "ok", "final_bytes": join(parts_fs, parts_base, fs, base, row)}
                    except Exception as e:
                        result["error_kind"] = T.as_fetch_error(e).kind
                results.append(result)
            yield append_columns(batch, results, join_schema)

    joined = materialize(deal(files).mapInArrow(join_all, StructType(list(files.schema.fields) + JOIN_FIELDS)), "joined-files")
    fs, base = storage.resolve(parts_dir, opts)
    if storage.stat(fs, [base])[0][0]:
        fs.delete_dir(base)  # made by this call, and read by nobody any more
    known = plan.select("url", "file_name", "source_bytes", F.coalesce("reject_kind", F.when(F.col("action") == "conflict", "exists")).alias("refused"))
    return known.join(joined.drop("file_name", "part_error"), "url", "left").select(
        "url", "file_name", "source_bytes", F.coalesce("n_ranges", F.lit(0)).alias("n_ranges"), F.coalesce("n_tasks", F.lit(0)).alias("n_tasks"),
        F.coalesce("status", F.lit("failed")).alias("status"), F.coalesce("refused", "error_kind").alias("error_kind"), "final_bytes")
