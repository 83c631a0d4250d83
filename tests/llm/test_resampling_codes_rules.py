"""Importance resampling, vector codes and quality rules against plain versions.

The texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from urlferry.llm import resampling, text_rules, vector_codes

WORDS = "alpha beta gamma Delta omega été naïve x1 q".split()


def sentence(rng: random.Random, n: int, words: list[str] = WORDS) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_importance_matches_a_plain_version(spark, longest, buckets):
    rng = random.Random(11)
    docs = [(i, sentence(rng, rng.randrange(60)), "x") for i in range(300)]
    docs += [(1000, None, None), (1001, "", None), (1002, "--", "y"), (1003, "beta " * 40_000, None), (None, sentence(rng, 30), None), docs[7], docs[7]]
    target = [(sentence(rng, 40, WORDS[:3]),), (None,), ("",), ("zeta",)]

    def runs(text):
        w = words_of(text)
        return [" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    def counts(texts):
        return Counter(zlib.crc32(r.encode()) % buckets for text in texts for r in runs(text))

    s, t = counts(d[1] for d in docs), counts(x[0] for x in target)
    size, wanted = sum(s.values()), sum(t.values())
    want = []
    for doc_id, text, _ in docs:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (size + buckets) / ((s[b] + 1) * (wanted + buckets))))
                 for b in (zlib.crc32(r.encode()) % buckets for r in runs(text))]
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        want.append([doc_id, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((w for w, d in zip(want, docs) if len(words_of(d[1])) >= 20), key=lambda w: (-w[3], w[0] is None, w[0] or 0))
    for rank, row in enumerate(able[:len(able) * 10 // 100], 1):
        row[4] = rank

    df = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(5)
    benchmark = spark.createDataFrame(target, "text string")
    got = resampling.importance_report(df, benchmark, longest=longest, buckets=buckets)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(str, (list(r) for r in got.collect()))) == sorted(map(str, want))
    drawn = resampling.resample(df, benchmark, longest=longest, buckets=buckets)
    assert drawn.columns == df.columns
    assert sorted(str(r.doc_id) for r in drawn.collect()) == sorted(str(w[0]) for w in want if w[4])
    assert resampling.importance_report(df.limit(0), benchmark).count() == 0
    assert resampling.importance_report(df, benchmark.limit(0)).count() == len(docs)


def test_runs_with_one_hash_keep_slots_of_their_own():
    runs = [b"a", b"b", b"a", b"c", b"b", b"a"]
    table = resampling.RunTable(len(runs), 1000)
    slots = table.intern(runs, np.full(len(runs), 15, dtype=np.uint64))
    assert len(set(slots.tolist())) == 3 and [table.runs[s] for s in slots] == runs
    assert [int(table.count[s]) for s in slots] == [3, 2, 3, 1, 2, 3]


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Every part compared with every entry; ``vectors`` are integers, sorted by id."""
    split = vectors.reshape(len(vectors), parts, -1)
    books = split[:entries].transpose(1, 0, 2).copy()

    def assign():
        return ((split[:, :, None] - books[None]) ** 2).sum(axis=3)

    for _ in range(rounds):
        nearest = assign().argmin(axis=2)
        for p in range(parts):
            for e in range(books.shape[1]):
                if (own := split[nearest[:, p] == e, p]).size:
                    books[p, e] = own.sum(axis=0) // len(own)
    distances = assign()
    return distances.argmin(axis=2), distances.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("n, entries", [(700, 64), (700, 5), (40, 64), (1, 64)])
def test_codes_match_a_comparison_with_every_entry(spark, n, entries):
    rng = np.random.default_rng(12)
    vectors = (rng.normal(size=(n, 32)) + 4 * rng.integers(0, 3, size=(n, 1))).round(2)
    vectors[n // 3:n // 2] = vectors[0]  # many copies
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(2000, None, 1, None), (2001, [], 1, None), (2002, [None] + [1.0] * 31, 1, None), (2003, [float("nan")] * 32, 1, None),
           (2004, [float("-inf")] * 32, 1, None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    got, books = vector_codes.compress_vectors(df, 8, entries, 2)
    found = {r.id: r for r in got.collect()}
    codes, error, want = plain_codes(np.floor(vectors * 256).astype(np.int64), 8, entries, 2)
    assert (books == want).all()
    assert len(found) == n
    assert [found[i].code for i in range(n)] == ["".join(f"{c:02x}" for c in row) for row in codes]
    assert [found[i].error for i in range(n)] == error.tolist()


def test_codes_of_repeated_null_and_missing_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [0.0, 3e38], None), (2, [0.0] * 3, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got, books = vector_codes.compress_vectors(df, 2)
    assert sorted((str(r.id), r.code, r.error) for r in got.collect()) == [("1", "0000", 0), ("1", "0000", 0), ("None", "0202", 0)]
    assert books.max() == vector_codes.LARGEST
    none, books = vector_codes.compress_vectors(df.limit(0), 2)
    assert none.columns == ["id", "group", "code", "error"] and none.count() == 0 == books.size
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(df, 7)


def plain_rules(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    inside = {i + j for i, r in enumerate(runs) if often[r] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            len(words) < 50 or 100 * len(inside) > 50 * len(words))


PROSE = "the house by a river was old and of use to all who in that year had come with their dogs, it is said".split()


def test_rules_match_a_plain_version_and_keep_prose(spark):
    rng = random.Random(13)
    texts = [sentence(rng, rng.randrange(60, 400), PROSE + [f"{a}{b}" for a in WORDS for b in WORDS]) for _ in range(150)]
    clean = len(texts)
    texts += [" | ".join(re.findall(r"\w+", t)[::-1]).replace("the", "") for t in texts[:8]] + [t.upper().replace(" ", "!! ") for t in texts[:8]]
    junk = len(texts)
    texts += [None, "", " \n\t\n", "one", "a b c a b c", "word " * 30_000, "x\n \nx\nx\r\ny\n", "naïve\u00a0#tag <b>\x0b|", texts[3]]
    df = spark.createDataFrame([(i, t, "en" if i % 5 else None, "z") for i, t in enumerate(texts)], "doc_id long, text string, lang string, words string")
    got = {r.doc_id: r for r in text_rules.judge_texts(df).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_rules(text), repr(text)[:80]
    assert all(got[i].kept for i in range(clean) if not got[i].base_failed)
    assert not any(got[i].kept for i in range(clean, junk) if got[i].n_words >= 100)
    kept = text_rules.keep_prose(df)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [i for i in sorted(got) if got[i].kept]
    assert text_rules.judge_texts(df.limit(0)).count() == 0


def test_distance_of_shares(spark):
    rng = np.random.default_rng(14)
    rows = [(rng.dirichlet(np.ones(5)).tolist(), rng.dirichlet(np.ones(5)).tolist()) for _ in range(20)] + [([1.0, 0.0], [0.0, 1.0]), ([0.3, 0.7], [0.3, 0.7])]

    def entropy(p):
        return -sum(x * math.log2(x) for x in p if x)

    df = spark.createDataFrame(rows, "p array<double>, q array<double>")
    got = [r[0] for r in df.select(text_rules.divergence(df.p, df.q)).collect()]
    want = [math.sqrt(max(0.0, entropy([(x + y) / 2 for x, y in zip(p, q)]) - (entropy(p) + entropy(q)) / 2)) for p, q in rows]
    assert got == pytest.approx(want, abs=1e-7) and got[-2:] == pytest.approx([1.0, 0.0], abs=1e-7)
