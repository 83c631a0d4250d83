"""End-to-end copy jobs.

``copy_table`` is the core: a DataFrame of (keys, url, output_dir, mode)
rows goes in; files land in storage; a per-file report comes out, written
once as a Parquet table and read back, so later actions never copy again.
``bulk_copy`` runs it for one output directory and one mode;
``copy_manifest`` reads manifest text files (paths, globs, comma lists,
compressed) first. Many runs can share one call by carrying a run key:
their transfers then go through one distributed job.

Steps: drop repeats, validate and name URLs, reject unsafe and contested
names, look up the destination, probe the source where a resume needs it,
decide each action, materialise the plan, spread the transfers over tasks,
copy, then materialise the report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from urlferry.functions.urls import DEFAULT_SCHEMES, clean_line
from urlferry.plans import spread as SP
from urlferry.plans import transfer as TP
from urlferry.session import default_tasks, materialize
from urlferry.sinks import copy as CP
from urlferry.sinks import storage
from urlferry.sources import transport as T

REPORT_COLUMNS = (
    "url", "file_name", "dest_path", "source_bytes", "dest_bytes", "action", "status",
    "bytes_written", "attempts", "error_kind", "error", "final_bytes", "bytes_received",
)


class CopyFailed(RuntimeError):
    """Raised by ``on_error='raise'`` when any file failed; ``report`` holds
    the materialised report."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def _check_mode(mode: str) -> None:
    if mode not in TP.MODES:
        raise ValueError(f"mode must be one of {TP.MODES}, not {mode!r}")


def _check_speculation(spark: SparkSession) -> None:
    on = spark.sparkContext.getConf().get("spark.speculation", "false")
    if str(on).strip().lower() == "true":
        raise ValueError("resume mode is refused under spark.speculation: two appenders corrupt a file")


def copy_table(df: DataFrame, keys: Sequence[str] = (), opener=None, *, retries: int = 4,
               retry_wait_s: float = 1.0, timeout_s: float = 60.0, files_per_task: int | None = None,
               n_tasks: int | None = None, buffer_size: int = 16384, block_size: int = 67108864,
               replication: int = 2, allowed_schemes=DEFAULT_SCHEMES, storage_options: dict | None = None,
               max_redirects: int = T.MAX_REDIRECTS, report_path: str | None = None,
               on_error: str = "report") -> DataFrame:
    """Copy every row of ``df`` (columns ``keys``, ``url``, ``output_dir``,
    ``mode``, optionally ``buffer_size``, ``block_size``, ``replication``)
    and return the materialised report: ``keys`` plus ``REPORT_COLUMNS``.

    A repeated URL within one key is copied once. ``files_per_task`` places
    at most that many transfers in one task (exact, for lists of large
    files); otherwise rows are hashed over ``n_tasks`` tasks (default: four
    per core).
    """
    if on_error not in ("raise", "report"):
        raise ValueError("on_error must be 'raise' or 'report'")
    spark = df.sparkSession
    keys = list(keys)
    modes = {r[0] for r in df.select("mode").distinct().collect()}
    for m in modes:
        _check_mode(m)
    if "resume" in modes:
        _check_speculation(spark)
    storage_options = storage.session_options(spark, storage_options)
    kw = dict(retries=retries, retry_wait_s=retry_wait_s, timeout_s=timeout_s, max_redirects=max_redirects)
    plan = materialize(
        TP.build_plan(df, keys, opener, allowed_schemes=allowed_schemes,
                      storage_options=storage_options, **kw),
        "plan",
    )
    todo = plan.where(F.col("action").isin(*TP.TRANSFER_ACTIONS))
    if files_per_task:
        todo = SP.spread_exact(todo, files_per_task, order=keys + ["url"]).drop("idx")
    else:
        todo = SP.spread_hash(todo, "dest_path", n_tasks or default_tasks(spark))
    todo = todo.sortWithinPartitions("url")  # members of one archive follow each other, so that its directory is read once
    defaults = storage.WriteOptions(buffer_size, block_size, replication, storage_options)
    copied = CP.copy_planned(todo, opener, defaults=defaults, **kw).drop("dest_exists", "dest_is_dir")
    not_copied = plan.where(~F.col("action").isin(*TP.TRANSFER_ACTIONS) | F.col("action").isNull())
    conflict = F.col("action") == "conflict"
    settled = not_copied.select(
        *[c for c in plan.columns if c not in ("dest_exists", "dest_is_dir")],
        F.when(F.col("action") == "skip", "skipped").otherwise("failed").alias("status"),
        F.coalesce(F.col("reject_kind"), F.when(conflict, F.lit("exists"))).alias("error_kind"),
        F.when(conflict, F.lit("target exists")).otherwise(F.col("reject_kind")).alias("error"),
        F.lit(0).cast("bigint").alias("bytes_written"),
        F.lit(0).cast("int").alias("attempts"),
        F.when(~F.col("dest_is_dir"), F.col("dest_bytes")).alias("final_bytes"),
        F.lit(0).cast("bigint").alias("bytes_received"),
    )
    extra = [c for c in df.columns if c not in keys and c not in REPORT_COLUMNS and c in plan.columns]
    cols = keys + list(REPORT_COLUMNS) + extra
    report = copied.unionByName(settled, allowMissingColumns=True).select(*cols)
    report = materialize(report, "report", report_path)
    if on_error == "raise":
        failed = report.where(F.col("status") == "failed")
        n_failed = failed.count()
        if n_failed:
            sample = [r["url"] for r in failed.select("url").limit(5).collect()]
            raise CopyFailed(f"{n_failed} file(s) failed, e.g. {sample}", report)
    return report


def bulk_copy(df: DataFrame, output_dir: str, *, url_col: str = "url", mode: str = "error",
              on_error: str = "raise", **options) -> DataFrame:
    """Copy every URL of ``df[url_col]`` into ``output_dir`` (a path or a
    URI) and return the per-file report, one row per distinct URL.

    ``mode``: 'error' fails files whose target exists, 'overwrite' replaces
    them, 'resume' appends the missing tail of shorter files and skips
    complete ones. ``on_error='raise'`` fails the call when any file
    failed; 'report' returns the failed rows. Other options are those of
    ``copy_table``.
    """
    _check_mode(mode)
    rows = df.select(
        F.col(url_col).cast("string").alias("url"),
        F.lit(output_dir).alias("output_dir"),
        F.lit(mode).alias("mode"),
    ).where(F.col("url").isNotNull())
    return copy_table(rows, (), on_error=on_error, **options).drop("output_dir", "mode")


def manifest_files(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """The files a PATHS argument names: each item is a path, a directory or
    a glob; a comma-separated string is split first. Items that match
    nothing are left out; only the file listing runs on the driver.

    All items are listed at once. Where that fails, as it does if one matches
    nothing, each half is listed on its own."""
    items = [p for p in paths.split(",") if p] if isinstance(paths, str) else list(paths)
    if not items:
        return []
    try:
        return sorted(set(spark.read.text(items).inputFiles()))
    except Exception as e:
        if len(items) > 1:
            half = len(items) // 2
            return sorted({*manifest_files(spark, items[:half]), *manifest_files(spark, items[half:])})
        if isinstance(e, AnalysisException):
            return []
        raise


def manifest_scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read manifest text files, one URL per line: ``manifest_path`` and the
    cleaned ``url`` (one leading byte-order mark dropped, spaces, tabs, CR
    and LF trimmed); blank lines dropped, repeats kept.

    ``paths`` is a path, a glob, a comma-separated list or a list of them;
    ``.gz`` files are decompressed by the text reader. Returns no rows when
    nothing matches.
    """
    files = manifest_files(spark, paths)
    if not files:
        return spark.createDataFrame([], "manifest_path string, url string")
    raw = spark.read.option("lineSep", "\n").text(files)
    return raw.select(
        F.input_file_name().alias("manifest_path"), clean_line("value").alias("url")
    ).where(F.col("url") != "")


def copy_manifest(spark: SparkSession, paths: str | Sequence[str], output_dir: str, *,
                  mode: str = "error", on_error: str = "raise", **options) -> DataFrame:
    """Command-line job: read the manifests, then ``bulk_copy`` their URLs.
    Paths that match no file at all are refused before anything is written."""
    _check_mode(mode)
    if not manifest_files(spark, paths):
        raise FileNotFoundError(f"no manifest matches {paths!r}")
    urls = manifest_scan(spark, paths)
    return bulk_copy(urls, output_dir, mode=mode, on_error=on_error, **options)


def total_bytes(report: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Bytes written, summed per key (or overall) as a 64-bit count; 0,
    never null, when nothing was written."""
    agg = F.coalesce(F.sum("bytes_written"), F.lit(0)).cast("bigint").alias("total_bytes")
    return report.groupBy(*keys).agg(agg)
