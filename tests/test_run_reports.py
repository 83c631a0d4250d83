"""Reports on runs, destinations and redirects, on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from urlferry.operators import origin_catalog as OC

NOON = dt.datetime(2026, 9, 1, 12)
X, Y, DIR = "http://h/x/data.csv", "http://h/y/data.csv", "http://h/dir"


@pytest.fixture(scope="module")
def runs(spark):
    argv = [["/m/a.txt", "/out/"], ["/m/*.txt", "/out", "-append", "-buffer_size", "64"], ["/m/a.txt", "/out", "-append", "-overwrite"],
            ["/m/none.txt", "/out"], ["/m/a.txt", "/out", "-buffer_size", "12k"], ["/m/a.txt", "/out", "-retries", "3"]]
    rows = [(i, NOON + dt.timedelta(minutes=i), a) for i, a in enumerate(argv, 1)]
    return spark.createDataFrame(rows, "run_id long, submitted_at timestamp, argv array<string>")


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("/m/a.txt", u) for u in (X, f" {Y}\r", DIR, DIR, "nope", "")], "manifest_path string, line string")


@pytest.fixture(scope="module")
def listing(spark):
    names = [("data.csv", 5, False), ("dir", 0, True), ("notes.txt", 1, False), ("_SUCCESS", 0, False), (".data.csv.tmp-1", 2, False), ("old", 0, True)]
    return spark.createDataFrame(
        [(f"/out/{n}", "/out", n, size, is_dir, NOON) for n, size, is_dir in names],
        "path string, target_dir string, file_name string, size_bytes long, is_dir boolean, modified_at timestamp")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_redirects_end_loop_or_run_on(spark):
    chain = [(f"r{i}", f"r{i + 1}") for i in range(24)] + [("r24", None)]
    others = [("a", "b"), ("b", "a"), ("to-loop", "a"), ("self", "self"), ("lost", "nowhere")]
    got = {r.url: (r.final_url, r.hops, r.outcome) for r in OC.redirect_resolve(
        spark.createDataFrame(chain + others, "url string, redirect_to string")).collect()}
    want = {f"r{i}": ("r24", 24 - i, "ok") if i >= 4 else (None, None, "too_many") for i in range(24)}
    want |= {u: (None, None, "cycle") for u in ("a", "b", "to-loop", "self")} | {"lost": ("nowhere", 1, "missing")}
    assert got == want
