"""Manifest quality: validation, naming, per-file profiles and URL history.

Inputs are rows of manifest text (``manifest_lines``: line_id, manifest_path,
line_no, line, landed_at). All logic is built-in Column expressions and
aggregates; repeated and hot keys are handled by partial aggregation.
Each query has a DuckDB statement of the same result (``*_SQL``) that the
tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urlferry.functions.request_urls import request_url
from urlferry.functions.urls import (
    canonical_url,
    clean_line,
    file_name,
    is_valid_url,
    unsafe_name_reason,
    url_host,
    url_port,
    url_scheme,
)
from urlferry.session import scratch_path, ship_package
from urlferry.tables import read_table

# DuckDB forms of the shared expressions, used by the reference statements.
CLEAN_SQL = r"regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"
SCHEME_SQL = r"nullif(lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)), '')"
VALID_SQL = rf"""coalesce(
  {SCHEME_SQL} IN ('http','https','ftp','file','jar')
  AND NOT regexp_matches(url, '[\s\p{{Z}}\p{{Cc}}]')
  AND CASE {SCHEME_SQL}
        WHEN 'file' THEN regexp_matches(url, '^[^:]*:/')
        WHEN 'jar' THEN contains(substr(url, strpos(url, ':') + 1), '!/')
        ELSE regexp_matches(url, '^[^:]*://[^/?#]+') END, false)"""
NAME_SQL = r"regexp_extract(regexp_replace(url, '/+$', ''), '([^/]*)$', 1)"
HOST_SQL = rf"""CASE WHEN {SCHEME_SQL} IN ('http','https','ftp') THEN
  regexp_replace(regexp_extract(url, '^[^:]*://([^/?#]*)', 1), ':.*$', '') END"""
CLEAN_ROWS_SQL = f"""clean AS (
  SELECT *, {CLEAN_SQL} AS url FROM manifest_lines
), valid AS (
  SELECT * FROM clean WHERE url <> '' AND {VALID_SQL}
)"""


def clean_rows(lines: DataFrame) -> DataFrame:
    """Manifest rows with ``url`` = the cleaned line; blank lines dropped."""
    return lines.withColumn("url", clean_line("line")).where(F.col("url") != "")


def valid_urls(lines: DataFrame) -> DataFrame:
    """Distinct valid clean URLs of all manifests."""
    return clean_rows(lines.select("line")).where(is_valid_url("url")).select("url").distinct()


def validate_urls(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Mark every non-blank manifest line valid or not, with its scheme.

    When ``quarantine_path`` is given, invalid lines are written there as a
    Parquet table (manifest_path, line_no, line_id, url, scheme) for review.
    """
    rows = clean_rows(lines).select(
        "line_id", "manifest_path", "line_no", "url",
        url_scheme("url").alias("scheme"), is_valid_url("url").alias("is_valid"),
    )
    if quarantine_path is not None:
        rows.where(~F.col("is_valid")).select(
            "manifest_path", "line_no", "line_id", "url", "scheme"
        ).write.mode("errorifexists").parquet(quarantine_path)
    return rows.select("line_id", "url", "scheme", "is_valid")


URL_VALIDATE_SQL = f"""WITH {CLEAN_ROWS_SQL}
SELECT line_id, url, {SCHEME_SQL} AS scheme, {VALID_SQL} AS is_valid FROM clean WHERE url <> ''"""


def url_validate_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "manifest_lines")
    return validate_urls(lines, quarantine_path=scratch_path(spark, "quarantine"))


def file_names(lines: DataFrame) -> DataFrame:
    """Destination name of every non-blank line, valid or not."""
    return clean_rows(lines).select("line_id", file_name("url").alias("file_name"))


FILE_NAME_SQL = f"""WITH {CLEAN_ROWS_SQL}
SELECT line_id, {NAME_SQL} AS file_name FROM clean WHERE url <> ''"""


def file_name_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_names(read_table(spark, tables_dir, "manifest_lines"))


def unsafe_names(lines: DataFrame) -> DataFrame:
    """Valid URLs whose derived name cannot be a safe flat file name."""
    u = valid_urls(lines).select("url", file_name("url").alias("file_name"))
    return u.withColumn("reason", unsafe_name_reason("file_name")).where(F.col("reason").isNotNull())


UNSAFE_NAMES_SQL = f"""WITH {CLEAN_ROWS_SQL},
n AS (SELECT DISTINCT url, {NAME_SQL} AS file_name FROM valid)
SELECT url, file_name, CASE WHEN file_name = '' THEN 'empty' WHEN file_name IN ('.', '..') THEN 'dot'
  WHEN contains(file_name, ':') THEN 'colon' WHEN contains(file_name, '\\') THEN 'backslash'
  WHEN contains(file_name, chr(0)) THEN 'nul' END AS reason
FROM n WHERE file_name = '' OR file_name IN ('.', '..') OR contains(file_name, ':')
  OR contains(file_name, '\\') OR contains(file_name, chr(0))"""


def unsafe_names_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unsafe_names(read_table(spark, tables_dir, "manifest_lines"))


def url_parts(lines: DataFrame) -> DataFrame:
    """Scheme, host, port and name of each distinct valid URL, for routing."""
    return valid_urls(lines).select(
        "url", url_scheme("url").alias("scheme"), url_host("url").alias("host"),
        url_port("url").alias("port"), file_name("url").alias("file_name"),
    )


URL_PARTS_SQL = f"""WITH {CLEAN_ROWS_SQL}, d AS (SELECT DISTINCT url FROM valid)
SELECT url, {SCHEME_SQL} AS scheme, lower({HOST_SQL}) AS host,
  TRY_CAST(nullif(regexp_extract(regexp_extract(url, '^[^:]*://([^/?#]*)', 1), ':([0-9]+)$', 1), '') AS INTEGER) AS port,
  {NAME_SQL} AS file_name
FROM d"""


def url_parts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_parts(read_table(spark, tables_dir, "manifest_lines"))


def url_count(lines: DataFrame) -> DataFrame:
    """The job's sizing step: non-blank manifest rows, repeats included."""
    return clean_rows(lines.select("line")).agg(F.count("*").cast("bigint").alias("n_urls"))


URL_COUNT_SQL = f"""WITH {CLEAN_ROWS_SQL} SELECT count(*)::BIGINT AS n_urls FROM clean WHERE url <> ''"""


def url_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_count(read_table(spark, tables_dir, "manifest_lines"))


def manifest_profile(lines: DataFrame) -> DataFrame:
    """Per manifest file: lines by kind, repeats, BOM and CRLF use."""
    rows = lines.select(
        "manifest_path", "line", "line_no", "landed_at", clean_line("line").alias("url")
    ).withColumn("is_valid", is_valid_url("url"))
    blank = F.col("url") == ""
    valid = ~blank & F.col("is_valid")
    return rows.groupBy("manifest_path").agg(
        F.count("*").alias("n_lines"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(~blank & ~F.col("is_valid")).alias("n_invalid"),
        F.count_if(valid).alias("n_valid"),
        F.count_distinct(F.when(valid, F.col("url"))).alias("n_distinct"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line").startswith("\ufeff"))), F.lit(False)).alias("has_bom"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
        F.min("landed_at").alias("landed_at"),
    ).withColumn("n_repeats", F.col("n_valid") - F.col("n_distinct")).select(
        "manifest_path", "n_lines", "n_blank", "n_invalid", "n_valid", "n_distinct",
        "n_repeats", "has_bom", "crlf_lines", "landed_at",
    )


MANIFEST_PROFILE_SQL = f"""WITH c AS (SELECT *, {CLEAN_SQL} AS url FROM manifest_lines),
v AS (SELECT *, url <> '' AND {VALID_SQL} AS ok FROM c)
SELECT manifest_path, count(*) AS n_lines, count(*) FILTER (WHERE url = '') AS n_blank,
  count(*) FILTER (WHERE url <> '' AND NOT ok) AS n_invalid, count(*) FILTER (WHERE ok) AS n_valid,
  count(DISTINCT url) FILTER (WHERE ok) AS n_distinct,
  count(*) FILTER (WHERE ok) - count(DISTINCT url) FILTER (WHERE ok) AS n_repeats,
  coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom,
  count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_lines, min(landed_at) AS landed_at
FROM v GROUP BY manifest_path"""


def manifest_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_profile(read_table(spark, tables_dir, "manifest_lines"))


def url_first_seen(lines: DataFrame) -> DataFrame:
    """First and last arrival of each valid URL, and how often it is relisted."""
    rows = clean_rows(lines.select("manifest_path", "line", "landed_at")).where(is_valid_url("url"))
    return rows.groupBy("url").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("manifest_path").alias("n_manifests"),
        F.count("*").alias("n_lines"),
    )


URL_FIRST_SEEN_SQL = f"""WITH {CLEAN_ROWS_SQL}
SELECT url, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
  count(DISTINCT manifest_path) AS n_manifests, count(*) AS n_lines FROM valid GROUP BY url"""


def url_first_seen_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_first_seen(read_table(spark, tables_dir, "manifest_lines"))


def manifest_new_urls(lines: DataFrame) -> DataFrame:
    """Per valid URL, the earliest manifest listing it (by landed_at, then
    path) and its first line there. Each URL once; independent of storage
    order, since the choice is a min over a total order."""
    rows = clean_rows(lines.select("manifest_path", "line", "line_no", "landed_at")).where(is_valid_url("url"))
    first = F.min(F.struct("landed_at", "manifest_path", "line_no")).alias("first")
    return rows.groupBy("url").agg(first).select(
        "url", "first.manifest_path", "first.line_no", "first.landed_at"
    )


MANIFEST_NEW_URLS_SQL = f"""WITH {CLEAN_ROWS_SQL},
r AS (SELECT url, manifest_path, line_no, landed_at,
  row_number() OVER (PARTITION BY url ORDER BY landed_at, manifest_path, line_no) AS rn FROM valid)
SELECT url, manifest_path, line_no, landed_at FROM r WHERE rn = 1"""


def manifest_new_urls_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_new_urls(read_table(spark, tables_dir, "manifest_lines"))


def url_canonical_dedupe(lines: DataFrame) -> DataFrame:
    """Groups of distinct URLs that name one resource once compared in
    canonical form (case of scheme and host, default port, fragment)."""
    u = valid_urls(lines).withColumn("canonical", canonical_url("url"))
    g = u.groupBy("canonical").agg(
        F.count("*").alias("n_variants"), F.array_sort(F.collect_list("url")).alias("variants")
    )
    return g.where(F.col("n_variants") >= 2)


def url_canonical_dedupe_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_canonical_dedupe(read_table(spark, tables_dir, "manifest_lines"))


def manifest_sample_by_host(lines: DataFrame, k: int = 3, seed: int = 17) -> DataFrame:
    """Up to ``k`` URLs per origin host, drawn without replacement.

    Each URL gets a seeded hash as its random key and the ``k`` smallest keys
    per host win, which is a uniform draw. Spark plans ``row_number() <= k``
    as a group limit applied before the shuffle, so a hot host sends only
    ``k`` rows per partition across the network.
    """
    u = valid_urls(lines).withColumn("host", url_host("url"))
    key = F.xxhash64(F.col("url"), F.lit(seed))
    w = Window.partitionBy("host").orderBy(key, F.col("url"))
    return u.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k).select("host", "url")


def manifest_sample_by_host_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_sample_by_host(read_table(spark, tables_dir, "manifest_lines"))


def approx_distinct_urls_per_host(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct URLs per host; one small sketch per
    host and partition travels to the final merge."""
    rows = clean_rows(lines.select("line")).where(is_valid_url("url")).withColumn("host", url_host("url"))
    return rows.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.approx_count_distinct("url", rsd).cast("double").alias("n_urls_est")
    )


def approx_distinct_urls_per_host_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_urls_per_host(read_table(spark, tables_dir, "manifest_lines"))


def request_urls(lines: DataFrame) -> DataFrame:
    """Every distinct valid http or https URL of the manifests with the ASCII
    form that a web server accepts; null where its host has none."""
    ship_package(lines.sparkSession)
    valid = clean_rows(lines).where(is_valid_url("url", ("http", "https"))).select("url").distinct()
    return valid.select("url", request_url("url").alias("request_url"))


def request_url_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_urls(read_table(spark, tables_dir, "manifest_lines"))
