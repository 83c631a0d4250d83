"""Streaming jobs over manifests as they land: validation and copying.

Input rows carry ``manifest_path``, ``line_no`` and the raw ``line``. Two
queries share the source, each with its own checkpoint:

* invalid lines go to a quarantine Parquet table (file sink, exactly once);
* per-manifest counts of valid, invalid and blank lines live in the state
  store and are upserted into a stored table as they change.

``copy_arriving`` copies the URLs of arriving manifest text files in resume
mode into one directory, batch by batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urlferry.functions.urls import clean_line, file_name, is_valid_url, unsafe_name_reason, url_scheme
from urlferry.jobs import copy_table
from urlferry.operators.state_table import merge_latest, read_current
from urlferry.session import materialize, ship_package
from urlferry.sinks.moves import move_files


def line_kinds(lines: DataFrame) -> DataFrame:
    """Adds ``url`` (the clean line) and ``kind``: 'blank', 'invalid' or
    'valid'; invalid lines also get ``reason`` ('bad_scheme' when the scheme
    is missing or not allowed, else 'malformed')."""
    url = clean_line("line")
    rows = lines.withColumn("url", url)
    kind = F.when(F.col("url") == "", "blank").when(is_valid_url("url"), "valid").otherwise("invalid")
    allowed = url_scheme("url").isin("http", "https", "ftp", "file", "jar")
    reason = F.when(F.col("kind") == "invalid",
                    F.when(F.coalesce(allowed, F.lit(False)), "malformed").otherwise("bad_scheme"))
    return rows.withColumn("kind", kind).withColumn("reason", reason)


def quarantine_lines(stream: DataFrame, table_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append every invalid line (manifest_path, line_no, url, reason) once."""
    bad = line_kinds(stream).where(F.col("kind") == "invalid").select("manifest_path", "line_no", "url", "reason")
    writer = (
        bad.writeStream.format("parquet").outputMode("append")
        .option("path", table_path).option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def manifest_counts(stream: DataFrame, table_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Per manifest: valid, invalid and blank line counts, upserted into the
    stored table at ``table_path``. Counts only grow, so the largest total
    per manifest is the current one."""
    spark = stream.sparkSession
    k = line_kinds(stream)
    counts = k.groupBy("manifest_path").agg(
        F.count_if(F.col("kind") == "valid").alias("n_valid"),
        F.count_if(F.col("kind") == "invalid").alias("n_invalid"),
        F.count_if(F.col("kind") == "blank").alias("n_blank"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        total = F.col("n_valid") + F.col("n_invalid") + F.col("n_blank")
        merge_latest(spark, table_path, batch, ["manifest_path"], [total])

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def manifest_counts_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, table_path).select("manifest_path", "n_valid", "n_invalid", "n_blank")


# ----------------------------------------------------------------- copying

CLAIM_COLUMNS = ("url", "file_name", "landed_at")


def arriving_urls(text_stream: DataFrame) -> DataFrame:
    """URL lines of a text-file stream: ``manifest_path``, the clean ``url``
    and ``landed_at``, the manifest file's modification time. Blank lines
    are dropped."""
    rows = text_stream.select(
        F.col("_metadata.file_path").alias("manifest_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        clean_line("value").alias("url"),
    )
    return rows.where(F.col("url") != "")


def _claims(rows: DataFrame) -> DataFrame:
    """Distinct valid URLs with a safe name, per manifest, with the
    manifest file's modification time."""
    valid = rows.where(is_valid_url("url")).withColumn("file_name", file_name("url"))
    valid = valid.where(unsafe_name_reason("file_name").isNull())
    return valid.groupBy("url", "file_name", "manifest_path").agg(F.min("landed_at").alias("landed_at"))


def _contested(claims: DataFrame) -> DataFrame:
    """Names claimed by more than one distinct URL."""
    return (
        claims.groupBy("file_name").agg(F.count_distinct("url").alias("n"))
        .where(F.col("n") > 1).select("file_name")
    )


def _contested_since(claims: DataFrame, batch_id: int) -> DataFrame:
    """Names claimed by more than one distinct URL, with ``n_before``, the
    number of those that claimed the name in earlier batches."""
    first = claims.groupBy("file_name", "url").agg(F.min("batch").alias("first"))
    return (
        first.groupBy("file_name").agg(F.count("*").alias("n"), F.count_if(F.col("first") < batch_id).alias("n_before"))
        .where(F.col("n") > 1).select("file_name", "n_before")
    )


def copy_arriving(text_stream: DataFrame, output_dir: str, state_dir: str, checkpoint: str,
                  opener=None, trigger: dict | None = None, **copy_options) -> StreamingQuery:
    """Copy the URLs of manifests as they arrive, in resume mode, into one
    flat ``output_dir``.

    Per micro-batch: the batch's URL claims are stored under
    ``state_dir/claims``; URLs whose name no other URL has claimed so far
    are copied (a URL listed again is skipped once complete); the report is
    stored under ``state_dir/reports``. A name first contested by this batch
    loses the file an earlier batch wrote for it: the file is moved aside to
    ``state_dir/contested`` rather than left under an ambiguous name. Both
    stores are written per batch id, so a batch replayed after a restart
    replaces its own output and counts nothing twice.
    """
    spark = text_stream.sparkSession
    ship_package(spark)
    urls = arriving_urls(text_stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Each attempt at a batch writes under its own name, so a replay
        # never meets a half-written leftover; repeats are harmless because
        # claims are counted by distinct URL and reports by distinct URL.
        attempt = uuid.uuid4().hex
        mine_path = f"{state_dir}/claims/batch={batch_id}/attempt={attempt}"
        _claims(batch).write.mode("errorifexists").parquet(mine_path)
        mine = spark.read.parquet(mine_path)
        everything = spark.read.parquet(f"{state_dir}/claims").where(F.col("batch") <= batch_id)
        contested = materialize(_contested_since(everything.join(mine.select("file_name").distinct(), "file_name"), batch_id), "contested")
        aside = contested.where("n_before = 1").select("file_name", F.lit(output_dir).alias("output_dir"),
                             F.lit(f"{state_dir}/contested/batch={batch_id}/attempt={attempt}").alias("aside"))
        move_files(aside, "aside", storage_options=copy_options.get("storage_options")).agg(F.count_if("moved")).collect()
        todo = mine.join(contested.select("file_name"), "file_name", "left_anti").select(
            "url", F.lit(output_dir).alias("output_dir"), F.lit("resume").alias("mode"))
        copy_table(todo, (), opener, report_path=f"{state_dir}/reports/batch={batch_id}/attempt={attempt}",
                   **copy_options)

    writer = urls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def copied_files(spark: SparkSession, state_dir: str, landings: DataFrame | None = None) -> DataFrame:
    """URLs copied by ``copy_arriving`` whose name no other URL claimed in
    all input so far: url, file_name and first_landed_at.

    ``landings`` (manifest_path, landed_at), when given, supplies exact
    landing times of the manifest files (as named by the stream); otherwise
    the files' modification times are used.
    """
    claims = spark.read.parquet(f"{state_dir}/claims")
    if landings is not None:
        claims = claims.drop("landed_at").join(landings.select("manifest_path", "landed_at"), "manifest_path", "left")
    first = claims.groupBy("url", "file_name").agg(F.min("landed_at").alias("first_landed_at"))
    free = first.join(_contested(claims), "file_name", "left_anti")
    reports = spark.read.parquet(f"{state_dir}/reports")
    ok = reports.where(F.col("status").isin("ok", "skipped")).select("url").distinct()
    return free.join(ok, "url").select("url", "file_name", "first_landed_at")
