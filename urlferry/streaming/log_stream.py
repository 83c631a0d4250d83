"""Streaming jobs over the transfer log (rows shaped like ``fetch_attempts``).

The log is delivered at least once and rows may land hours late. Copies of
a row share its ``attempt_id``, so deduplication is by that key:

* ``ingest_attempts`` keeps every attempt_id it has seen in the state store
  (no watermark: a copy may arrive any time later) and appends new rows to a
  Parquet file sink, whose commit log makes the output exactly once.
* ``host_window_counts`` drops rows that landed over an hour after they
  started; with that bound a watermark on ``started_at`` keeps both the
  dedupe state and the window state bounded.
* ``run_progress`` keeps per (run, URL) aggregates in the state store and
  upserts them into a stored table; per-run totals are read from it.
* ``file_state_stream`` upserts each batch's successful attempts into the
  per-file state table of ``operators.destinations``.

Every sink is keyed and monotonic, so a batch replayed after a failure
changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urlferry.functions.attempts import attempt_kind
from urlferry.functions.urls import url_host
from urlferry.operators import destinations as DS
from urlferry.operators.state_table import merge_latest, read_current

INGEST_COLUMNS = (
    "attempt_id", "run_id", "url", "attempt", "started_at", "landed_at",
    "http_status", "bytes_received", "error",
)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def ingest_attempts(stream: DataFrame, table_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append each attempt once to the Parquet table at ``table_path``,
    however often and however late its copies arrive."""
    rows = stream.dropDuplicates(["attempt_id"]).select(*INGEST_COLUMNS)
    writer = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", table_path).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def _upsert_sink(spark: SparkSession, table_path: str, keys: list[str], order: list) -> Callable:
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, table_path, batch, keys, order)

    return sink


def host_window_counts(stream: DataFrame, table_path: str, checkpoint: str, *,
                       max_lateness: str = "1 hour", width: str = "10 minutes",
                       trigger: dict | None = None) -> StreamingQuery:
    """Attempts and failures per origin host and ``width`` window of
    ``started_at``, counting each attempt_id once and dropping rows that
    landed more than ``max_lateness`` after they started. Windows are
    upserted into the stored table at ``table_path`` as they change."""
    spark = stream.sparkSession
    late = F.col("landed_at") > F.col("started_at") + F.expr(f"INTERVAL {max_lateness}")
    rows = (
        stream.where(~late)
        .withColumn("host", url_host("url")).where(F.col("host").isNotNull())
        .withColumn("kind", attempt_kind()).drop("error")
        .withWatermark("started_at", max_lateness)
        .dropDuplicatesWithinWatermark(["attempt_id"])
    )
    counts = rows.groupBy("host", F.window("started_at", width)).agg(
        F.count("*").alias("n_attempts"),
        F.count_if(F.col("kind") != "ok").alias("n_failed"),
    ).select("host", F.col("window.start").alias("window_start"), "n_attempts", "n_failed")
    sink = _upsert_sink(spark, table_path, ["host", "window_start"], [F.col("n_attempts"), F.col("n_failed")])
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _trigger(writer, trigger).start()


def host_window_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current per-host window counts."""
    return read_current(spark, table_path)


URL_PROGRESS_COLUMNS = ("run_id", "url", "n_attempts", "last", "bytes_received", "last_landed_at")


def run_progress(stream: DataFrame, table_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Per (run, URL) progress: attempts, the last attempt's kind, bytes and
    the latest landing time, upserted into the stored table at
    ``table_path``; late rows are always included."""
    spark = stream.sparkSession
    rows = stream.withColumn("kind", attempt_kind()).drop("error").dropDuplicates(["attempt_id"])
    per_url = rows.groupBy("run_id", "url").agg(
        F.count("*").alias("n_attempts"),
        F.max(F.struct("attempt", "attempt_id", "kind")).alias("last"),
        F.sum("bytes_received").alias("bytes_received"),
        F.max("landed_at").alias("last_landed_at"),
    )
    sink = _upsert_sink(spark, table_path, ["run_id", "url"], [F.col("n_attempts")])
    writer = per_url.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _trigger(writer, trigger).start()


def run_progress_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Per-run totals from the stored per-URL progress."""
    per_url = read_current(spark, table_path)
    return per_url.groupBy("run_id").agg(
        F.sum("n_attempts").cast("bigint").alias("n_attempts"),
        F.count(F.when(F.col("last.kind") == "ok", 1)).alias("n_succeeded"),
        F.sum("bytes_received").cast("bigint").alias("bytes_received"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def file_state_stream(stream: DataFrame, state_path: str, checkpoint: str, run_dirs: DataFrame,
                      listing: DataFrame | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep the per-file state table at ``state_path`` current while
    attempts stream in. ``run_dirs`` maps run_id to target_dir for accepted
    runs; ``listing``, when given and the table is new, seeds it. An older
    candidate never replaces a newer row, so late and repeated rows are
    harmless."""
    spark = stream.sparkSession
    keys = ["target_dir", "file_name"]
    if listing is not None and read_current(spark, state_path) is None:
        merge_latest(spark, state_path, DS.listing_candidates(listing), keys, DS.state_order())

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, state_path, DS.attempt_candidates(batch, run_dirs), keys, DS.state_order())

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _trigger(writer, trigger).start()


def file_state_table(spark: SparkSession, state_path: str) -> DataFrame:
    return read_current(spark, state_path).select(*DS.STATE_COLUMNS)
