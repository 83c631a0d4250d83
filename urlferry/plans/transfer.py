"""Transfer planning: which files to write, how, and from which offset.

The plan is built from native Column expressions and one aggregate; only
the two look-ups (destination status, and the source length where a resume
needs it) run Python, as ``mapInArrow`` steps in one pass over all rows;
rows that need no look-up pass through with nulls and cost no request.

Input rows carry grouping ``keys`` (for example a run id), ``url``,
``output_dir`` and ``mode``. Rejections, first that applies:
'invalid_url', 'unsafe_name', 'name_collision' (two or more distinct valid
URLs of one group claim one name: all fail, nothing is written),
'name_too_long' (the destination can't hold the name).

Decision table, with N the source length and k the target length:

=========  ==============  ===========  ============
mode       target          action       start_offset
=========  ==============  ===========  ============
any        absent          create       0
any        directory       conflict     null
error      file            conflict     null
overwrite  file            overwrite    0
resume     file, N null    overwrite    0
resume     file, k < N     resume       k
resume     file, k >= N    skip         null
=========  ==============  ===========  ============
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlferry.functions.urls import DEFAULT_SCHEMES, file_name, is_valid_url, join_path, unsafe_name_reason
from urlferry.sources import fetch as FX
from urlferry.sources import transport as T

MODES = ("error", "overwrite", "resume")
# Actions that move bytes; 'skip' and 'conflict' do not.
TRANSFER_ACTIONS = ("create", "overwrite", "resume")


def name_and_check(df: DataFrame, keys: Sequence[str] = (),
                   allowed_schemes=DEFAULT_SCHEMES) -> DataFrame:
    """One row per (keys, url), with ``file_name`` and ``dest_path`` (null
    for invalid URLs) and ``reject_kind``.

    Claimants of a name are counted with a grouped count joined back on
    (keys, output_dir, file_name): partial aggregation keeps a hot name
    cheap, and adaptive execution splits a skewed join partition.
    """
    keys = list(keys)
    rows = df.dropDuplicates(keys + ["url"])
    valid = is_valid_url("url", allowed_schemes)
    rows = rows.withColumn("file_name", F.when(valid, file_name("url"))).withColumn(
        "_unsafe", F.when(valid, unsafe_name_reason("file_name"))
    ).withColumn("_valid", valid)
    group = keys + ["output_dir", "file_name"]
    claims = (
        rows.where(F.col("_valid") & F.col("_unsafe").isNull())
        .groupBy(*group).agg(F.count("*").alias("_claimants"))
    )
    rows = rows.join(claims, group, "left")
    reject = (
        F.when(~F.col("_valid"), "invalid_url")
        .when(F.col("_unsafe").isNotNull(), "unsafe_name")
        .when(F.col("_claimants") > 1, "name_collision")
    )
    return rows.withColumn("reject_kind", reject).withColumn(
        "dest_path", F.when(F.col("_valid"), join_path("output_dir", "file_name"))
    ).drop("_valid", "_unsafe", "_claimants")


def plan_action(mode: Column, exists: Column, is_dir: Column, k: Column, n: Column) -> Column:
    """The decision table as one struct column (action, start_offset)."""
    none = F.lit(None).cast("bigint")
    absent = ~F.coalesce(exists, F.lit(False))
    action = (
        F.when(absent, "create")
        .when(is_dir, "conflict")
        .when(mode == "error", "conflict")
        .when(mode == "overwrite", "overwrite")
        .when(n.isNull(), "overwrite")
        .when(k < n, "resume")
        .otherwise("skip")
    )
    offset = (
        F.when(absent, F.lit(0).cast("bigint"))
        .when(is_dir | (mode == "error"), none)
        .when((mode == "overwrite") | n.isNull(), F.lit(0).cast("bigint"))
        .when(k < n, k)
        .otherwise(none)
    )
    return F.struct(action.alias("action"), offset.alias("start_offset"))


def with_destination(df: DataFrame, storage_options: dict | None = None) -> DataFrame:
    """Destination status of the accepted rows; rejected rows get nulls.

    One pass over all rows: a rejected row's name is masked, so the look-up
    leaves it null. Splitting the rows and taking a union would run the
    whole upstream plan once per branch.
    """
    masked = df.withColumn("_look_name", F.when(F.col("reject_kind").isNull(), F.col("file_name")))
    found = FX.destination_status(masked, name_col="_look_name", storage_options=storage_options)
    too_long = F.col("_look_name").isNotNull() & F.col("dest_exists").isNull()
    return found.withColumn("reject_kind", F.when(too_long, "name_too_long").otherwise(F.col("reject_kind"))).drop("_look_name")


def with_source_size(df: DataFrame, opener=None, *, probe: str = "needed", retries: int = 4,
                     retry_wait_s: float = 1.0, timeout_s: float = 60.0,
                     max_redirects: int = T.MAX_REDIRECTS) -> DataFrame:
    """``source_bytes`` for the rows that need it. With ``probe='needed'``
    that is resume mode onto an existing file, and every other row keeps a
    null, so no request is made; ``probe='all'`` sizes every accepted row
    (for dry runs that report bytes still to fetch)."""
    if probe not in ("needed", "all"):
        raise ValueError("probe must be 'needed' or 'all'")
    needs = (F.col("mode") == "resume") & F.coalesce(F.col("dest_exists") & ~F.col("dest_is_dir"), F.lit(False))
    if probe == "all":
        needs = F.col("reject_kind").isNull()
    flagged = df.withColumn("_needs_size", F.coalesce(needs, F.lit(False)))
    return FX.source_size(flagged, opener, only_col="_needs_size", retries=retries, retry_wait_s=retry_wait_s,
                          timeout_s=timeout_s, max_redirects=max_redirects, spread=False).drop("probe_error_kind", "_needs_size")


def decide(df: DataFrame) -> DataFrame:
    """Add ``action`` and ``start_offset`` from mode and the two lengths;
    rejected rows get null for both."""
    p = plan_action(F.col("mode"), F.col("dest_exists"), F.col("dest_is_dir"),
                    F.col("dest_bytes"), F.col("source_bytes"))
    accepted = F.col("reject_kind").isNull()
    return df.withColumn("_p", p).withColumn(
        "action", F.when(accepted, F.col("_p.action"))
    ).withColumn("start_offset", F.when(accepted, F.col("_p.start_offset"))).drop("_p")


def remaining_bytes() -> Column:
    """Bytes still to fetch for a planned row: N - k for resume, N for
    create and overwrite; null when N is unknown."""
    n, k = F.col("source_bytes"), F.col("dest_bytes")
    return F.when(F.col("action") == "resume", n - k).when(F.col("action").isin("create", "overwrite"), n)


def build_plan(df: DataFrame, keys: Sequence[str] = (), opener=None, *,
               allowed_schemes=DEFAULT_SCHEMES, storage_options: dict | None = None,
               probe: str = "needed", retries: int = 4, retry_wait_s: float = 1.0, timeout_s: float = 60.0,
               max_redirects: int = T.MAX_REDIRECTS) -> DataFrame:
    """The full dry-run plan of (keys, url, output_dir, mode) rows: names,
    rejections, destination status, source length where needed, action and
    start offset. Nothing is written."""
    named = name_and_check(df, keys, allowed_schemes)
    looked = with_destination(named, storage_options)
    sized = with_source_size(looked, opener, probe=probe, retries=retries, retry_wait_s=retry_wait_s,
                             timeout_s=timeout_s, max_redirects=max_redirects)
    return decide(sized)
