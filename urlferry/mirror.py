"""Keeping output directories equal to the URLs that they should hold.

``mirror_directories`` compares what a directory holds with what is wanted,
fetches new and changed files, and moves files that nobody wants any more to a
trash directory beside the mirror.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlferry.functions.urls import DEFAULT_SCHEMES, file_name, is_valid_url, unsafe_name_reason
from urlferry.plans.spread import spread_hash
from urlferry.session import default_tasks, materialize
from urlferry.sinks import copy as CP
from urlferry.sinks import storage
from urlferry.sinks.moves import move_files
from urlferry.sources import fetch as FX
from urlferry.sources import transport as T

CONFLICT, REMOVE, UNSERVED, CREATE, REPLACE, KEEP = "conflict", "remove", "unserved", "create", "replace", "keep"


def plan_mirror(directories: DataFrame, wanted: DataFrame, opener=None, *, allowed_schemes=DEFAULT_SCHEMES,
                storage_options: dict | None = None, **requests) -> DataFrame:
    """One row for each name that a directory holds or that a URL claims in it.

    ``directories`` has a column output_dir, ``wanted`` output_dir and url.
    Invalid URLs and unsafe names claim nothing. ``action``, first that
    applies: 'conflict' (a directory has the name, or several URLs claim it),
    'remove' (no URL claims it), 'unserved' (``probe_error_kind`` says why),
    'create', 'replace' (the source has another length, or changed after the
    file was written), 'keep'. Nothing is changed.
    """
    held = FX.list_directories(directories.select("output_dir").distinct(), storage_options=storage_options)
    claims = (
        wanted.where(is_valid_url("url", allowed_schemes)).withColumn("file_name", file_name("url"))
        .where(unsafe_name_reason("file_name").isNull())
        .groupBy("output_dir", "file_name").agg(F.min("url").alias("url"), (F.min("url") != F.max("url")).alias("contested"))
    )
    both = held.join(claims, ["output_dir", "file_name"], "full")
    settled = (
        F.when(F.coalesce("is_dir", F.lit(False)) | F.coalesce("contested", F.lit(False)), CONFLICT)
        .when(F.col("url").isNull(), REMOVE)
    )
    both = both.withColumn("settled", settled).withColumn("asks", F.col("settled").isNull())
    asked = FX.source_headers(both, opener, only_col="asks", **requests)
    changed = (F.col("size_bytes") != F.col("source_bytes")) | F.coalesce(F.col("source_modified") > F.col("modified_at"), F.lit(False))
    action = (
        F.when(F.col("settled").isNotNull(), F.col("settled"))
        .when(F.col("probe_error_kind").isNotNull(), UNSERVED)
        .when(F.col("size_bytes").isNull(), CREATE)
        .when(F.coalesce(changed, F.lit(True)), REPLACE)  # a source without a length is fetched again
        .otherwise(KEEP)
    )
    return asked.withColumn("action", action).drop("settled", "asks", "contested")


def mirror_directories(directories: DataFrame, wanted: DataFrame, opener=None, *, trash_suffix: str = ".trash",
                       storage_options: dict | None = None, retries: int = 4, retry_wait_s: float = 1.0, timeout_s: float = 60.0,
                       max_redirects: int = T.MAX_REDIRECTS, **plan_options) -> DataFrame:
    """Carries out :func:`plan_mirror` and returns its rows, stored once, with
    ``status`` ('ok', 'failed' or null where nothing was to do) and ``error_kind``.

    A file is replaced only by a finished one; a failed fetch leaves the old
    file. Removed files move to a new folder in ``<directory><trash_suffix>``
    and are never destroyed.
    """
    spark = directories.sparkSession
    requests = dict(retries=retries, retry_wait_s=retry_wait_s, timeout_s=timeout_s, max_redirects=max_redirects)
    plan = materialize(plan_mirror(directories, wanted, opener, storage_options=storage_options, **requests, **plan_options), "mirror-plan")
    fetched = spread_hash(plan.where(F.col("action").isin(CREATE, REPLACE)).withColumn("planned", F.col("action")), "file_name", default_tasks(spark))
    copied = CP.copy_planned(
        fetched.withColumn("action", F.lit("overwrite")).withColumn("start_offset", F.lit(0)), opener,
        defaults=storage.WriteOptions(storage_options=storage.session_options(spark, storage_options)), **requests)
    copied = copied.withColumn("action", F.col("planned")).select(*plan.columns, "status", "error_kind")
    trash = F.concat(F.regexp_replace("output_dir", "/+$", ""), F.lit(f"{trash_suffix}/{uuid.uuid4().hex[:12]}"))
    moved = move_files(plan.where(F.col("action") == REMOVE).withColumn("trash", trash), "trash", storage_options=storage_options)
    moved = moved.select(*plan.columns, F.when(F.col("moved"), "ok").otherwise("failed").alias("status"),
                         F.when(~F.col("moved"), "io").alias("error_kind"))
    rest = plan.where(~F.col("action").isin(CREATE, REPLACE, REMOVE)).select(
        "*", F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("error_kind"))
    return materialize(copied.unionByName(moved).unionByName(rest), "mirror-report")
