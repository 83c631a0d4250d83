"""Copies that are checked against the publishers' checksum lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from urlferry.plans import transfer as TP
from urlferry.session import materialize, ship_package
from urlferry.sinks import storage
from urlferry.sinks.copy import fetch_hashed, put_in_place, temporary
from urlferry.sources import transport as T
from urlferry.sources.fetch import append_columns, arrow_schema, deal

VERIFIED, UNLISTED, DAMAGED, FAILED = "verified", "unlisted", "damaged", "failed"
RESULT_FIELDS = [
    StructField("status", StringType()), StructField("error_kind", StringType()), StructField("attempts", IntegerType()),
    StructField("final_bytes", LongType()), StructField("found_md5", StringType()), StructField("quarantined", StringType()),
]


def read_checksums(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, md5) of checksum lists as ``md5sum`` writes them; other lines are left out."""
    line = r"^([0-9A-Fa-f]{32}) [ *](.+)$"
    lines = spark.read.text(paths).where(F.col("value").rlike(line))
    return lines.select(F.regexp_extract("value", line, 2).alias("file_name"), F.lower(F.regexp_extract("value", line, 1)).alias("md5"))


def copy_verified(df: DataFrame, output_dir: str, checksums: DataFrame, quarantine_dir: str, damaged_path: str, opener=None, *,
                  url_col: str = "url", storage_options: dict | None = None, retries: int = 4, retry_wait_s: float = 1.0,
                  timeout_s: float = 60.0, max_redirects: int = T.MAX_REDIRECTS) -> DataFrame:
    """Copies every URL of ``df[url_col]`` into ``output_dir``, in mode 'error',
    and returns one row each: url, file_name, status, error_kind, attempts,
    final_bytes, listed_md5, found_md5 and quarantined.

    A file that differs from its MD5 in ``checksums`` (file_name, md5) is fetched
    again, up to ``retries`` times, then put into ``quarantine_dir`` under its own
    name; it never shows in ``output_dir``. Files that aren't listed are kept.
    A name that lists give different checksums may match any of them, and
    ``listed_md5`` holds them all, joined by commas. Damaged files are also
    written as a table to ``damaged_path``.
    """
    spark = df.sparkSession
    ship_package(spark)
    opener, settings = opener or T.UrlOpener(), storage.session_options(spark, storage_options)
    opts, schema = storage.WriteOptions(storage_options=settings), arrow_schema(RESULT_FIELDS)
    rows = df.select(F.col(url_col).alias("url"), F.lit(output_dir).alias("output_dir"), F.lit("error").alias("mode")).where("url is not null")
    listed = checksums.groupBy("file_name").agg(F.array_join(F.array_sort(F.collect_set(F.lower("md5"))), ",").alias("listed_md5"))
    plan = TP.build_plan(rows, (), opener, storage_options=settings, retries=retries, retry_wait_s=retry_wait_s, timeout_s=timeout_s)
    refused = F.coalesce("reject_kind", F.when(F.col("action") == "conflict", "exists"))
    plan = materialize(plan.join(listed, "file_name", "left").select("url", "file_name", "listed_md5", refused.alias("refused")), "checked-plan")

    def run(batches):
        (fs, base), (aside_fs, aside) = storage.resolve(output_dir, opts), storage.resolve(quarantine_dir, opts)
        fs.create_dir(base, recursive=True)

        def copy(row: dict, result: dict, attempt: int) -> None:
            name, expected = row["file_name"], row["listed_md5"]
            tmp = temporary(base, name)
            n, result["found_md5"] = fetch_hashed(fs, tmp, row["url"], opener, "md5", timeout_s, max_redirects)
            if expected is None or result["found_md5"] in expected.split(","):
                put_in_place(fs, tmp, storage.child(base, name), replace=False)
                result.update(status=UNLISTED if expected is None else VERIFIED, final_bytes=n)
                return
            if attempt > retries:
                aside_fs.create_dir(aside, recursive=True)
                fs.move(tmp, storage.child(aside, name))
                result.update(status=DAMAGED, quarantined=f"{quarantine_dir.rstrip('/')}/{name}")
            else:
                fs.delete_file(tmp)
            raise T.FetchError(DAMAGED, retryable=True)

        for batch in batches:
            results = []
            for row in batch.to_pylist():
                result = {"status": FAILED, "error_kind": row["refused"], "attempts": 0}
                if row["refused"] is None:
                    try:
                        _, result["attempts"] = T.with_retries(lambda attempt: copy(row, result, attempt), retries, retry_wait_s)
                    except T.FetchError as e:
                        result.update(error_kind=e.kind, attempts=e.attempts)
                results.append(result)
            yield append_columns(batch, results, schema)

    dealt = deal(plan)
    report = materialize(dealt.mapInArrow(run, StructType(list(dealt.schema.fields) + RESULT_FIELDS)).drop("refused"), "checked-copies")
    report.where(F.col("status") == DAMAGED).select("url", "file_name", "quarantined", "listed_md5", "found_md5").write.parquet(damaged_path)
    return report
