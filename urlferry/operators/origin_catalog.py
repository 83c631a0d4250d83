"""Origin-side analytics over ``origin_objects`` (url, body, headers, redirects).

Payloads are reduced to their length and digests at the scan, so bodies
never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urlferry.functions.urls import url_host
from urlferry.session import materialize
from urlferry.tables import read_table

MAX_REDIRECTS = 20


def largest_objects(origin: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` largest objects with a body (a top-k report)."""
    o = origin.where(F.col("body").isNotNull()).select("object_id", "url", F.octet_length("body").cast("bigint").alias("n_bytes"))
    top = o.orderBy(F.col("n_bytes").desc(), F.col("object_id")).limit(n)
    w = Window.orderBy(F.col("n_bytes").desc(), F.col("object_id"))
    return top.select(F.row_number().over(w).alias("rank"), "object_id", "url", "n_bytes")


LARGEST_OBJECTS_SQL = """SELECT (row_number() OVER (ORDER BY octet_length(body) DESC, object_id))::INTEGER AS rank,
  object_id, url, octet_length(body)::BIGINT AS n_bytes FROM origin_objects WHERE body IS NOT NULL
ORDER BY n_bytes DESC, object_id LIMIT 50"""


def largest_objects_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_objects(read_table(spark, tables_dir, "origin_objects"))


def duplicate_payloads(origin: DataFrame) -> DataFrame:
    """Groups of objects with byte-identical bodies.

    Bodies are grouped by (length, MD5, SHA-256), computed at the scan; two
    different bodies agreeing on all three is not a practical concern.
    """
    o = origin.where(F.col("body").isNotNull()).select(
        "url", F.octet_length("body").cast("bigint").alias("n_bytes"),
        F.md5("body").alias("digest"), F.sha2("body", 256).alias("sha256"),
    )
    g = o.groupBy("n_bytes", "digest", "sha256").agg(
        F.count("*").alias("n_objects"), F.array_sort(F.collect_list("url")).alias("urls")
    ).where(F.col("n_objects") >= 2)
    return g.select(
        "digest", "n_objects", "n_bytes", (F.col("n_bytes") * (F.col("n_objects") - 1)).alias("wasted_bytes"), "urls"
    )


def duplicate_payloads_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_payloads(read_table(spark, tables_dir, "origin_objects"))


def content_type_mix(origin: DataFrame) -> DataFrame:
    """Objects and bytes per host and media type at the origin."""
    media = F.coalesce(F.lower(F.trim(F.substring_index(F.col("content_type"), ";", 1))), F.lit("unknown"))
    o = origin.select(
        url_host("url").alias("host"), media.alias("media_type"),
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("n"),
        F.col("redirect_to").isNotNull().alias("is_redirect"),
    )
    return o.groupBy("host", "media_type").agg(
        F.count("*").alias("n_objects"), F.sum("n").alias("n_bytes"), F.count_if("is_redirect").alias("n_redirects")
    )


CONTENT_TYPE_MIX_SQL = r"""SELECT CASE WHEN lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) IN ('http','https','ftp')
  THEN lower(regexp_replace(regexp_extract(url, '^[^:]*://([^/?#]*)', 1), ':.*$', '')) END AS host,
  coalesce(lower(trim(split_part(content_type, ';', 1), ' ')), 'unknown') AS media_type,
  count(*) AS n_objects, sum(coalesce(octet_length(body), 0))::BIGINT AS n_bytes,
  count(*) FILTER (WHERE redirect_to IS NOT NULL) AS n_redirects FROM origin_objects GROUP BY ALL"""


def content_type_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content_type_mix(read_table(spark, tables_dir, "origin_objects"))


def approx_size_quantiles(origin: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate body-size quantiles from one mergeable sketch per task."""
    sizes = origin.where(F.col("body").isNotNull()).select(F.octet_length("body").cast("bigint").alias("n"))
    p = sizes.agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    return p.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), F.col("value").cast("bigint")
    )


def approx_size_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_size_quantiles(read_table(spark, tables_dir, "origin_objects"))


def redirect_resolve(origin: DataFrame, max_hops: int = MAX_REDIRECTS) -> DataFrame:
    """Follow redirect chains to their final target.

    Every redirect starts with a path of one hop. Each round appends to a path
    the path of the URL where it ends, which doubles its length, so that a few
    joins among the redirects alone reach past ``max_hops``. A path in which a
    URL comes back within ``max_hops`` is a cycle.
    """
    paths = origin.where(F.col("redirect_to").isNotNull()).select("url", F.array("url", "redirect_to").alias("path"))
    for _ in range(max_hops.bit_length()):
        paths = materialize(paths, "redirect-paths")
        onward = paths.select(F.col("url").alias("end"), F.slice("path", F.lit(2), F.size("path")).alias("onward"))
        paths = paths.join(onward, F.element_at("path", -1) == F.col("end"), "left").select(
            "url", F.concat("path", F.coalesce("onward", F.array().cast("array<string>"))).alias("path"))
    hops, distinct = F.size("path") - 1, F.size(F.array_distinct("path"))
    looped = F.when((distinct <= hops) & (distinct <= max_hops), "cycle").when(hops > max_hops, "too_many")
    ends = paths.select("url", F.element_at("path", -1).alias("end"), hops.alias("n"), looped.alias("looped"))
    known = origin.select(F.col("url").alias("end"), F.lit(True).alias("is_row"))
    stops = F.col("looped").isNull()
    return ends.join(known, "end", "left").select(
        "url", F.when(stops, F.col("end")).alias("final_url"), F.when(stops, F.col("n")).cast("int").alias("hops"),
        F.coalesce("looped", F.when(F.col("is_row"), "ok").otherwise("missing")).alias("outcome"))


def redirect_resolve_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redirect_resolve(read_table(spark, tables_dir, "origin_objects"))


REDIRECT_RESOLVE_SQL = """WITH RECURSIVE walk(url, cur, hops, visited, outcome) AS (
  SELECT url, redirect_to, 1, [url], NULL::VARCHAR FROM origin_objects WHERE redirect_to IS NOT NULL
  UNION ALL
  SELECT w.url, o.redirect_to, w.hops + 1, list_append(w.visited, w.cur), NULL
  FROM walk w JOIN origin_objects o ON o.url = w.cur
  WHERE o.redirect_to IS NOT NULL AND NOT list_contains(w.visited, w.cur) AND w.hops < 20
), last AS (
  SELECT url, arg_max(cur, hops) AS cur, max(hops) AS hops, arg_max(visited, hops) AS visited FROM walk GROUP BY url
)
SELECT l.url,
  CASE WHEN list_contains(l.visited, l.cur) THEN NULL WHEN o.url IS NULL OR o.redirect_to IS NULL THEN l.cur END AS final_url,
  (CASE WHEN list_contains(l.visited, l.cur) THEN NULL WHEN o.url IS NULL OR o.redirect_to IS NULL THEN l.hops END)::INTEGER AS hops,
  CASE WHEN list_contains(l.visited, l.cur) THEN 'cycle' WHEN o.url IS NULL THEN 'missing'
       WHEN o.redirect_to IS NULL THEN 'ok' ELSE 'too_many' END AS outcome
FROM last l LEFT JOIN origin_objects o ON o.url = l.cur"""
