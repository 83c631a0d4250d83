"""Column functions on hand-made rows, including odd ones, and the
transfer decision table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from urlferry.functions import urls as U
from urlferry.plans import transfer as TP

# Made-up manifest lines: clean, dirty and broken.
LINES = [
    ("﻿http://Host.Example/a/b.txt\r", "http://Host.Example/a/b.txt", True, "b.txt", "host.example", None),
    ("  HTTPS://h.example:8443/x/y.csv?sig=1#frag\t", "HTTPS://h.example:8443/x/y.csv?sig=1#frag", True,
     "y.csv?sig=1#frag", "h.example", 8443),
    ("ftp://ftp.example/pub/dir/", "ftp://ftp.example/pub/dir/", True, "dir", "ftp.example", None),
    ("file:/data/in/f.bin", "file:/data/in/f.bin", True, "f.bin", None, None),
    ("jar:file:/lib/x.jar!/META-INF/m.txt", "jar:file:/lib/x.jar!/META-INF/m.txt", True, "m.txt", None, None),
    ("http://h.example/a/..", "http://h.example/a/..", True, "..", "h.example", None),
    ("nope", "nope", False, "nope", None, None),
    ("bogus://x/y", "bogus://x/y", False, "y", None, None),
    ("s3://bucket/key", "s3://bucket/key", False, "key", None, None),
    ("http://h.example/with space.txt", "http://h.example/with space.txt", False, "with space.txt", "h.example", None),
    ("mailto:someone@example.com", "mailto:someone@example.com", False, "mailto:someone@example.com", None, None),
    ("# a comment", "# a comment", False, "# a comment", None, None),
    ("   ", "", False, "", None, None),
    # No authority after an authority scheme: the host is empty, not absent.
    ("http:/missing-slash/x", "http:/missing-slash/x", False, "x", "", None),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(r[0],) for r in LINES], "line string")


def test_clean_validate_name_host_port(spark, lines):
    got = lines.select(
        "line",
        U.clean_line("line").alias("url"),
    ).select(
        "line", "url", U.is_valid_url("url").alias("ok"), U.file_name("url").alias("name"),
        U.url_host("url").alias("host"), U.url_port("url").alias("port"),
    ).collect()
    by_line = {r["line"]: (r["url"], r["ok"], r["name"], r["host"], r["port"]) for r in got}
    for line, url, ok, name, host, port in LINES:
        assert by_line[line] == (url, ok, name, host, port), line


def test_validity_respects_allowed_schemes(spark):
    df = spark.createDataFrame([("file:/etc/x",), ("https://h.example/a",)], "url string")
    got = {r["url"]: r["ok"] for r in df.select("url", U.is_valid_url("url", ("http", "https")).alias("ok")).collect()}
    assert got == {"file:/etc/x": False, "https://h.example/a": True}


def test_unsafe_name_reasons(spark):
    names = ["", ".", "..", "a:b", "a\\b", "a\u0000b", "ok.txt", "名前.txt", "q?x=1"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: r["why"] for r in df.select("n", U.unsafe_name_reason("n").alias("why")).collect()}
    assert got == {"": "empty", ".": "dot", "..": "dot", "a:b": "colon", "a\\b": "backslash",
                   "a\u0000b": "nul", "ok.txt": None, "名前.txt": None, "q?x=1": None}


def test_canonical_form(spark):
    pairs = [
        ("HTTP://Host.Example:80/a/B.txt#top", "http://host.example/a/B.txt"),
        ("https://h.example:443/x?q=1", "https://h.example/x?q=1"),
        ("https://h.example:8443/x", "https://h.example:8443/x"),
        ("File:/p/Q", "file:/p/Q"),
    ]
    df = spark.createDataFrame(pairs, "url string, want string")
    for r in df.select("want", U.canonical_url("url").alias("got")).collect():
        assert r["got"] == r["want"]


def test_join_path_keeps_names_as_text(spark):
    df = spark.createDataFrame([("hdfs://nn/out//", "a?b#c%20.txt")], "d string, n string")
    assert df.select(U.join_path("d", "n")).first()[0] == "hdfs://nn/out/a?b#c%20.txt"


# mode, exists, is_dir, k, n -> action, start_offset
DECISIONS = [
    ("error", False, None, None, 10, "create", 0),
    ("error", True, False, 4, 10, "conflict", None),
    ("overwrite", False, None, None, 10, "create", 0),
    ("overwrite", True, False, 4, 10, "overwrite", 0),
    ("resume", False, None, None, 10, "create", 0),
    ("resume", True, False, 4, 10, "resume", 4),
    ("resume", True, False, 10, 10, "skip", None),
    ("resume", True, False, 12, 10, "skip", None),
    ("resume", True, False, 4, None, "overwrite", 0),
    ("resume", True, False, 0, 10, "resume", 0),
    ("overwrite", True, True, 0, 10, "conflict", None),
    ("resume", True, True, 0, 10, "conflict", None),
]


def test_decision_table(spark):
    df = spark.createDataFrame(
        [d[:5] for d in DECISIONS], "mode string, exists boolean, is_dir boolean, k bigint, n bigint")
    got = df.select(TP.plan_action(F.col("mode"), F.col("exists"), F.col("is_dir"), F.col("k"), F.col("n")).alias("p")).collect()
    for d, r in zip(DECISIONS, got):
        assert (r["p"]["action"], r["p"]["start_offset"]) == (d[5], d[6]), d


def test_naming_and_planning_stay_in_the_jvm(spark):
    df = spark.createDataFrame(
        [("http://h.example/a/x.bin", "/out", "resume"), ("http://g.example/x.bin", "/out", "resume")],
        "url string, output_dir string, mode string")
    plan = TP.name_and_check(df)
    text = plan._jdf.queryExecution().executedPlan().toString()
    for node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas"):
        assert node not in text
    kinds = {r["url"]: r["reject_kind"] for r in plan.collect()}
    assert set(kinds.values()) == {"name_collision"}
