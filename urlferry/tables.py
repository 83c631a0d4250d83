"""Loading the ingestion tables from a folder of Parquet files.

The jobs read six tables: ``manifest_lines``, ``origin_objects``,
``dest_listing``, ``copy_runs``, ``fetch_attempts`` and ``storage_settings``,
each stored as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "manifest_lines", "origin_objects", "dest_listing", "copy_runs",
    "fetch_attempts", "storage_settings",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
