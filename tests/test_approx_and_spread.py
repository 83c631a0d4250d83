"""Queries whose result is not fixed exactly, checked against brute force
over the same tables: sketches, spreads, payload duplicates and models."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck_rows
from urlferry.operators import attempt_log as AL
from urlferry.operators import manifests as MF
from urlferry.operators import models as ML
from urlferry.operators import origin_catalog as OC
from urlferry.plans import spread as SP

HOSTED_URLS_SQL = f"""WITH {MF.CLEAN_ROWS_SQL}
SELECT DISTINCT url, {MF.HOST_SQL} AS host FROM valid"""

OK_ATTEMPTS_SQL = f"""WITH {AL.DEDUPED_SQL}
SELECT {AL.HOST_SQL} AS host, elapsed_ms, kind FROM k"""


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _rank_ok(values, v, q):
    """``v`` occurs in ``values`` at a rank within 0.01 n of ceil(q n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_size_quantiles(spark, tables):
    _, rows = duck_rows(tables, "SELECT octet_length(body) FROM origin_objects WHERE body IS NOT NULL")
    sizes = [r[0] for r in rows]
    got = OC.approx_size_quantiles_from_tables(spark, tables).collect()
    assert sorted(r["q"] for r in got) == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        assert _rank_ok(sizes, r["value"], r["q"])


def test_distinct_urls_per_host(spark, tables):
    _, rows = duck_rows(tables, HOSTED_URLS_SQL)
    exact = Counter(h for _, h in rows if h is not None)
    got = {r["host"]: r["n_urls_est"] for r in MF.approx_distinct_urls_per_host_from_tables(spark, tables).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n


def test_top_hosts(spark, tables):
    _, rows = duck_rows(tables, OK_ATTEMPTS_SQL)
    hosts = Counter(h for h, _, _ in rows if h is not None)
    total = sum(hosts.values())
    got = {r["host"]: r["share_est"] for r in AL.approx_top_hosts_from_tables(spark, tables).collect()}
    for h, n in hosts.items():
        share = n / total
        if share >= 0.05:
            assert h in got
        if share < 0.04:
            assert h not in got
        if h in got:
            assert abs(got[h] - share) <= 0.005


def test_elapsed_percentiles(spark, tables):
    _, rows = duck_rows(tables, OK_ATTEMPTS_SQL)
    per = defaultdict(list)
    for h, ms, kind in rows:
        if h is not None and kind == "ok":
            per[h].append(ms)
    got = {r["host"]: r for r in AL.approx_elapsed_percentiles_from_tables(spark, tables).collect()}
    assert set(got) == set(per)
    for h, vals in per.items():
        assert got[h]["n"] == len(vals)
        assert _rank_ok(vals, got[h]["p50_ms"], 0.5)
        assert _rank_ok(vals, got[h]["p95_ms"], 0.95)


def test_duplicate_payloads(spark, tables):
    _, rows = duck_rows(tables, "SELECT url, body FROM origin_objects WHERE body IS NOT NULL")
    groups = defaultdict(list)
    for url, body in rows:
        groups[bytes(body)].append(url)
    want = {
        hashlib.md5(b).hexdigest(): (len(us), len(b), len(b) * (len(us) - 1), sorted(us))
        for b, us in groups.items() if len(us) > 1
    }
    got = {
        r["digest"]: (r["n_objects"], r["n_bytes"], r["wasted_bytes"], list(r["urls"]))
        for r in OC.duplicate_payloads_from_tables(spark, tables).collect()
    }
    assert got == want


def test_spread_law(spark, tables):
    r = SP.spread_from_tables(spark, tables).collect()[0]
    _, rows = duck_rows(tables, HOSTED_URLS_SQL)
    n = len(rows)
    assert r["n_urls"] == n
    assert r["n_partitions"] == math.ceil(n / 4)
    assert r["max_rows"] <= 4


def test_size_balanced_spread(spark, tables):
    got = SP.size_balanced_spread_from_tables(spark, tables).collect()
    assert got, "no sized URLs"
    per_task = Counter()
    for r in got:
        assert 0 <= r["task"] < 64
        per_task[r["task"]] += r["size"]
    total = sum(r["size"] for r in got)
    largest = max(r["size"] for r in got)
    assert max(per_task.values()) <= total / 64 + largest
    assert len({r["url"] for r in got}) == len(got)


def test_host_polite_spread(spark, tables):
    got = SP.host_polite_spread_from_tables(spark, tables).collect()
    _, rows = duck_rows(tables, HOSTED_URLS_SQL)
    host_of = dict(rows)
    assert sorted(r["url"] for r in got) == sorted(host_of)
    per_task = Counter(r["task"] for r in got)
    per_task_host = Counter((r["task"], host_of[r["url"]]) for r in got)
    assert max(per_task.values()) <= 8
    assert max(per_task_host.values()) <= 2
    per_host = Counter(host_of.values())
    need = max([math.ceil(len(got) / 8)] + [math.ceil(c / 2) for c in per_host.values()])
    assert len(per_task) == need


def test_failure_model_beats_constant_rate(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    log = spark.read.parquet(f"{tables}/fetch_attempts.parquet")
    c = AL.classified(log).select("attempt_id", "started_at", (F.col("kind") != "ok").cast("double").alias("y"))
    cut = F.lit(ML.TRAIN_BEFORE).cast("timestamp")
    base = c.where(F.col("started_at") < cut).agg(F.avg("y")).first()[0]
    scored = ML.attempt_failure_model(log).join(c, "attempt_id")
    eps = 1e-12

    def logloss(p):
        return -(F.col("y") * F.log(F.greatest(p, F.lit(eps))) + (1 - F.col("y")) * F.log(F.greatest(1 - p, F.lit(eps))))

    m, b, n = scored.agg(F.avg(logloss(F.col("p_fail"))), F.avg(logloss(F.lit(base))), F.count("*")).first()
    assert n == c.where(F.col("started_at") >= cut).count()
    assert scored.where((F.col("p_fail") < 0) | (F.col("p_fail") > 1)).count() == 0
    assert m < b


def test_time_model_halves_the_error_of_the_median(spark, medium):
    times = spark.read.parquet(f"{medium}/transfer_times.parquet").where("elapsed_ms > 0")
    cut = F.lit(ML.TRAIN_BEFORE).cast("timestamp")
    med = times.where(F.col("started_at") < cut).agg(F.median("elapsed_ms")).first()[0]
    pred = ML.transfer_time_model(times).join(times.select("transfer_id", "elapsed_ms"), "transfer_id")
    err = F.abs(F.log("pred_ms") - F.log("elapsed_ms"))
    base = F.abs(F.lit(math.log(med)) - F.log("elapsed_ms"))
    m, b, n, least = pred.agg(F.avg(err), F.avg(base), F.count("*"), F.min("pred_ms")).first()
    assert n == times.where(F.col("started_at") >= cut).count() and least > 0
    assert m < b / 2


def test_positions_are_dense_with_columns_outside_the_order(spark):
    df = spark.range(400_000).select(F.sha1(F.col("id").cast("string")).alias("url"), F.rand().alias("other"))
    got = SP.global_index(df, ["url"]).agg(F.count("*"), F.count_distinct("idx"), F.min("idx"), F.max("idx")).first()
    assert tuple(got) == (400_000, 400_000, 0, 399_999)
    assert SP.partition_stats(SP.spread_exact(df, 1000)).first().max_rows == 1000


def test_partitions_are_counted_by_few_tasks(spark):
    spread = SP.spread_exact(spark.range(800).select(F.col("id").cast("string").alias("url")), 2)
    spark.sparkContext.setJobGroup("partition-counts", "count")
    try:
        found = SP.partition_stats(spread).first()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (found.n_urls, found.n_partitions, found.max_rows) == (800, 400, 2)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("partition-counts") for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(info.numTasks < 400 for s in stages if (info := tracker.getStageInfo(s)))
