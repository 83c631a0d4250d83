"""Mixing, near duplicates, decontamination and vector search against brute force.

The texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from urlferry.llm import components, decontaminate, mixing, simhash, vector_search

DOCS = "doc_id long, text string, source string, lot string, row string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta omega Sigma tau phi chi psi".split()) for _ in range(n))


def test_targets_fill_up_to_the_limit(spark):
    sizes = {"a": 10, "b": 300, "c": 500, "d": 0, None: 100}
    rows = [(s, n, w) for (s, n), w in zip(sizes.items(), (5.0, 2.0, 1.0, 5.0, 2.0))]
    got = {r.source: r.target for r in mixing.fill_targets(spark.createDataFrame(rows, "source string, source_size long, weight double"), 3.0).collect()}
    limits, weights = {s: 3.0 * n for s, n, _ in rows}, {s: w for s, _, w in rows}
    want, capped = {}, set()
    while True:  # shares by weight, again and again, until none is above its limit
        left = sum(sizes.values()) - sum(limits[s] for s in capped)
        free = sum(weights[s] for s in weights if s not in capped)
        want = {s: limits[s] if s in capped else left * weights[s] / free for s in weights}
        if not (over := {s for s in want if want[s] > limits[s] + 1e-9}):
            break
        capped |= over
    assert got == pytest.approx(want)


def test_mixture_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, rng.randrange(30)), rng.choice(["a", "a", "a", "b", "c", None]), "x", "y") for i in range(900)]
    rows += [(None, None, "a", None, None), rows[0], rows[0], (901, "w " * 50_000, "b", None, None)]
    df = spark.createDataFrame(rows, DOCS)
    report = mixing.mixture_report(df, (5.0, 2.0, 1.0)).collect()
    assert len(report) == len(rows) and all(r.taken <= 3 * r.size for r in report)
    for target in {r.target for r in report}:
        own = [r for r in report if r.target == target]
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
    assert sorted(map(str, report)) == sorted(map(str, mixing.mixture_report(df.repartition(7), (5.0, 2.0, 1.0)).collect()))
    mixed = mixing.mix_sources(df, (5.0, 2.0, 1.0))
    assert mixed.columns == df.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in report)
    assert mixing.mixture_report(df.limit(0), (1.0,)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame(chain + star + star[:3] + [(5, 5)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert roots == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}
    assert components.connected_components(edges.limit(0)).count() == 0


def slow_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "One", "one", "É É", "word " * 30_000]
    for _ in range(40):
        base = sentence(rng, 300).split()
        texts += [" ".join(base[:i] + ["new"] + base[i:]) for i in rng.sample(range(300), 4)] + [" ".join(base)] * 2
    rows = [(i, t, None, "x", "y") for i, t in enumerate(texts)]
    prints = [slow_print(t) for t in texts]
    groups = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and groups[i] != groups[j]:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    df = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in simhash.near_duplicates(df, 3, 3).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == groups
    kept = simhash.keep_one_each(df.unionByName(df), 3, 3)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))
    assert simhash.near_duplicates(df.limit(0), 3, 3).count() == 0


@pytest.mark.parametrize("total", [10**3, 10**7, 10**11])
def test_every_close_pair_shares_a_bucket(total):
    rng = np.random.default_rng(3)
    sample = rng.integers(-(2**63), 2**63 - 1, 500)
    parts = simhash.split_bits(sample, total, 3)
    for _ in range(2000):
        apart = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
        assert any((apart & mask).bit_count() <= threshold for mask, threshold in parts)


def test_large_buckets_keep_every_connection():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 5).astype(np.uint64)
    prints = np.unique(np.concatenate([base ^ np.uint64(1 << int(b)) for b in rng.choice(64, 30, replace=False)]))
    a, b = simhash.bucket_links(np.zeros(len(prints), dtype=np.int64), prints, 3)
    assert len(a) == len(prints) - 5 and (np.bitwise_count(a ^ b) <= 3).all()


def test_contamination_matches_a_scan_of_all_windows(spark):
    rng = random.Random(5)
    items = [(f"i{i}", sentence(rng, n), "x") for i, n in enumerate([14, 25, 11, 10, 9, 3, 2, 1, 0])]
    items += [("copy", items[0][1], None), ("null", None, None), ("accents", "É été, n'est-ce pas?", None)]
    texts = [None, "", "é ÉTÉ n est ce pas", items[0][1].upper().replace(" ", "--"), "zeta " * 20_000 + items[1][1]]
    texts += ["zeta " + " ".join(items[i % 4][1].split()[i % 3:]) + " zeta " + items[4 + i % 3][1] for i in range(30)]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows: dict[tuple, set] = {}
    for item, text, _ in items:
        w = words(text)
        for s in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[s:s + min(10, len(w))]), set()).add(item)
    df = spark.createDataFrame([(i, t, None, "x", "y") for i, t in enumerate(texts)] * 2, DOCS)
    benchmark = spark.createDataFrame(items, "item_id string, text string, words string")
    got = decontaminate.find_contamination(df, benchmark).collect()
    assert len(got) == 2 * len(texts)
    clean = []
    for r in got:
        w, hit, found = words(texts[r.doc_id]), set(), set()
        for length in {len(k) for k in windows}:
            for s in range(len(w) - length + 1):
                if owners := windows.get(tuple(w[s:s + length])):
                    hit.update(range(s, s + length))
                    found |= owners
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(w), len(hit), sorted(found), bool(hit))
        clean += [] if hit else [r.doc_id]
    kept = decontaminate.drop_contaminated(df, benchmark)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == sorted(clean)
    assert decontaminate.find_contamination(df.limit(0), benchmark).count() == 0
    assert not any(r.contaminated for r in decontaminate.find_contamination(df, benchmark.limit(0)).collect())


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(600, 16)).round(3)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [None] + [1.0] * 15), (1060, [float("nan")] * 16), (1080, [float("inf")] * 16),
           (1100, [1.0]), (None, [1.0] * 16), rows[3]]
    df = spark.createDataFrame([(*r, 0, "x") for r in rows + odd], "vec_id long, embedding array<double>, cell int, vector string")
    query = F.col("vec_id") % 20 == 0
    exact = vectors @ vectors.T
    for recall, least in ((1.0, 1.0), (vector_search.RECALL, 0.9)):
        found: dict[int, list] = {}
        for r in vector_search.nearest_vectors(df, query, 10, recall=recall).orderBy("query_id", "rank").collect():
            assert r.score == pytest.approx(exact[r.query_id, r.vec_id])
            found.setdefault(r.query_id, []).append(r.vec_id)
        assert set(found) == set(range(0, 600, 20))
        best = {q: [i for i in np.lexsort((np.arange(600), -exact[q].round(9))) if i != q][:10] for q in found}
        assert np.mean([len(set(found[q]) & set(best[q])) / 10 for q in found]) >= least
        if recall == 1:
            assert found == best
    assert vector_search.nearest_vectors(df.limit(0), query, 10).count() == 0
    assert vector_search.nearest_vectors(df.where("vec_id < 3"), query, 10).count() == 2


def test_vectors_that_share_an_id_are_all_candidates(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.1, 0.9]), (2, [5.0, 0.0]), (2, [5.0, 0.0]), (1, [3.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, F.col("embedding")[0] == 1, 5).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(1, 1, 2, 5.0), (1, 2, 1, 3.0), (1, 3, 2, 0.1)]
