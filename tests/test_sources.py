"""Fetching bodies and lengths, what a plan has left to do, and stored state.
All URLs and bodies are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.openers import FlakyOpener, UnreliableOpener
from urlferry.plans import transfer as TP
from urlferry.sources import fetch as FX

BODIES = {"http://a.test/x": b"\x00\xffbytes\r\n", "http://a.test/e": b"", "http://a.test/slow": b"late", "http://a.test/never": b"never"}


def urls(spark, *more):
    return spark.createDataFrame([(u,) for u in [*BODIES, *more]], "url string")


def test_bodies_arrive_unchanged_and_failures_are_rows(spark):
    opener = FlakyOpener(BODIES, {"http://a.test/slow": 2, "http://a.test/never": 9})
    got = {r.url: r[1:] for r in FX.url_fetch(urls(spark, "http://a.test/none"), opener, retries=2, retry_wait_s=0).collect()}
    assert got == {
        "http://a.test/x": (BODIES["http://a.test/x"], 9, "ok", None, 1), "http://a.test/e": (b"", 0, "ok", None, 1),
        "http://a.test/slow": (b"late", 4, "ok", None, 3), "http://a.test/never": (None, None, "failed", "connect", 3),
        "http://a.test/none": (None, None, "failed", "not_found", 1)}


@pytest.mark.parametrize("head", [True, False])
def test_lengths_come_with_and_without_head(spark, head):
    got = FX.source_size(urls(spark, "http://a.test/none"), UnreliableOpener(BODIES, head=head), retries=0).collect()
    assert {r.url: (r.source_bytes, r.probe_error_kind) for r in got} == {u: (len(b), None) for u, b in BODIES.items()} | {
        "http://a.test/none": (None, "not_found")}


def test_a_resume_has_only_the_missing_bytes_left(spark, tmp_path):
    (tmp_path / "x").write_bytes(b"\x00\xffb")
    (tmp_path / "e").write_bytes(b"")
    rows = urls(spark).select("url", F.lit(str(tmp_path)).alias("output_dir"), F.lit("resume").alias("mode"))
    plan = TP.build_plan(rows, (), UnreliableOpener(BODIES), probe="all", retries=0)
    assert {r.url[14:]: (r.action, r.rest) for r in plan.select("url", "action", TP.remaining_bytes().alias("rest")).collect()} == {
        "x": ("resume", 6), "e": ("skip", None), "slow": ("create", 4), "never": ("create", 5)}
