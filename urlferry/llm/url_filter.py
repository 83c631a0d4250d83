"""Block and allow lists for URLs, matched through hashed expressions.

A rule is a host and a path prefix. Every URL is expanded into the host
suffixes and directory prefixes that a rule could name. URLs and rules meet in
an equi-join on the first bytes of the expressions' digests; the full digest,
the rest of the rule's path and the precedence of rules decide afterwards.
Matching costs a few rows per distinct URL, however many rules there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urlferry.llm.columns import ascii_lower, named, other_columns
from urlferry.tables import read_table

#: One rule a line: what to do, then host and path prefix.
PAGE_RULES = """
block net/
allow example.net/en/
block example.com/de/
allow org/fr/
"""


def parse_rules(spark: SparkSession, text: str) -> DataFrame:
    """Rules (action, host, path) from lines such as ``block example.com/ads/``."""
    rows = []
    for line in filter(None, map(str.strip, text.splitlines())):
        action, target = line.split(maxsplit=1)
        host, slash, path = target.partition("/")
        rows.append((action, host.lower(), slash + path))
    return spark.createDataFrame(rows, "action string, host string, path string")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (
        ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def _directory(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(?:.*/)?", 0)


def _expressions(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Host suffixes of up to ``labels`` labels times directories up to ``depth`` deep."""
    parts, steps = F.split(host, r"\."), F.split(path, "/")
    n, k = F.size(parts), F.size(steps)
    suffixes = F.transform(
        F.sequence(F.greatest(F.lit(1), n - labels + 1), n),
        lambda i: F.array_join(F.slice(parts, i, n), "."),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(k - 1, F.lit(depth))),
        lambda j: F.when(j == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, F.lit(1), F.greatest(j, F.lit(1))), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(df: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``df`` with the columns host, path, rule and verdict.

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's. The longest fitting rule gives the verdict; of two actions for
    one rule, ``block`` wins. Without a fitting rule ``rule`` is null and the
    verdict is ``default``. Null URLs and URLs without ``://`` have an empty
    host and path, which no rule fits. Rules without a host are left out.
    Columns of ``df`` named like a result column are replaced; rows repeated
    in ``df`` stay repeated.
    """
    host, path = host_and_path(named(url_col))
    rows = df.select(*other_columns(df, "host", "path", "rule", "verdict"), host.alias("host"), path.alias("path"))

    rules = rules.where("action is not null and host != ''").select(
        "action", F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"))
    longest = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)).first()
    digest = F.sha2(F.concat("rule_host", _directory(F.col("rule_path"))), 256)
    rules = rules.withColumn("rule_digest", digest).withColumn("short", F.substring("rule_digest", 1, 8))

    found = (
        rows.select("host", "path").distinct()
        .withColumn("digest", F.explode(_expressions(F.col("host"), F.col("path"), longest[0] or 1, longest[1] or 0)))
        .withColumn("digest", F.sha2("digest", 256))
        .withColumn("short", F.substring("digest", 1, 8))
        .join(rules, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .where(F.startswith("path", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(
            F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), "action",
            F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))
        .select("host", "path", "best.rule", F.col("best.action").alias("verdict"))
    )
    return rows.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def page_verdicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, parse_rules(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")
