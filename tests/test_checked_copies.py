"""Stores of contents and copies checked by checksum. All URLs and bodies are
made up for the tests; some bodies are damaged on purpose."""

from __future__ import annotations

import hashlib
import os

from tests.openers import MemoryOpener
from urlferry.sinks import content_store as CS
from urlferry.sinks import verified as VF

BODIES = {"http://a.test/x": b"same", "http://b.test/x": b"same", "http://a.test/..": b"other", "http://a.test/e": b"", "http://b.test/e?": b""}


def held(folder) -> dict[str, tuple[int, int]]:
    """Every file below a folder, with its inode and time of change."""
    files = [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names]
    return {f: (os.stat(f).st_ino, os.stat(f).st_mtime_ns) for f in files}


def test_equal_contents_are_stored_once(spark, tmp_path):
    urls = spark.createDataFrame([(u,) for u in [*BODIES, *BODIES, None, "nope", "http://a.test/none"]], "url string")
    store, index_path = str(tmp_path / "store"), str(tmp_path / "index")
    report = CS.add_to_store(urls, store, index_path, MemoryOpener(BODIES), retries=0)
    assert {r.url: r.error_kind for r in report.collect()} == dict.fromkeys(BODIES) | {"nope": "invalid_url", "http://a.test/none": "not_found"}
    index = sorted(CS.read_index(spark, index_path).collect())
    assert [r.url for r in index] == sorted(BODIES) and len(held(store)) == 3
    for r in index:
        with open(r.stored_path, "rb") as f:
            assert f.read() == BODIES[r.url] and r.n_bytes == len(BODIES[r.url])
    files = CS.stored_files(CS.read_index(spark, index_path)).collect()
    assert {(r.n_urls, r.n_bytes, r.digest) for r in files} == {
        (n, len(b), hashlib.sha256(b).hexdigest()) for n, b in ((2, b"same"), (1, b"other"), (2, b""))}

    before = held(store)
    again = CS.add_to_store(urls, store, index_path, MemoryOpener(BODIES), retries=0)
    assert {r.url for r in again.collect()} == {"nope", "http://a.test/none"}
    assert held(store) == before and sorted(CS.read_index(spark, index_path).collect()) == index
    assert sorted(os.listdir(tmp_path)) == ["index", "store"]


def test_a_store_without_its_index_is_indexed_again(spark, tmp_path):
    urls = spark.createDataFrame([(u,) for u in BODIES], "url string")
    CS.add_to_store(urls, str(tmp_path / "store"), str(tmp_path / "lost"), MemoryOpener(BODIES), retries=0)
    before = held(tmp_path / "store")
    CS.add_to_store(urls, str(tmp_path / "store"), str(tmp_path / "index"), MemoryOpener(BODIES), retries=0)
    assert held(tmp_path / "store") == before and CS.read_index(spark, str(tmp_path / "index")).count() == len(BODIES)


def test_damaged_files_are_fetched_again_or_set_aside(spark, tmp_path):
    bodies = {f"http://a.test/{name}": name.encode() * 100 for name in ("good", "bad", "free", "there")}
    lines = [hashlib.md5(b"good" * 100).hexdigest().upper() + "  good", hashlib.md5(b"else").hexdigest() + " *bad", "no checksum", ""]
    (tmp_path / "list.txt").write_text("\n".join(lines))
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "there").write_bytes(b"mine")
    out, aside, damaged = (str(tmp_path / n) for n in ("out", "aside", "damaged"))
    urls = spark.createDataFrame([(u,) for u in [*bodies, None, "nope"]], "url string")
    report = VF.copy_verified(urls, out, VF.read_checksums(spark, str(tmp_path / "list.txt")), aside, damaged, MemoryOpener(bodies), retries=2, retry_wait_s=0)
    assert {r.url: (r.status, r.error_kind, r.attempts, r.final_bytes) for r in report.collect()} == {
        "http://a.test/good": ("verified", None, 1, 400), "http://a.test/bad": ("damaged", "damaged", 3, None),
        "http://a.test/free": ("unlisted", None, 1, 400), "http://a.test/there": ("failed", "exists", 0, None), "nope": ("failed", "invalid_url", 0, None)}
    assert sorted(os.listdir(out)) == ["free", "good", "there"] and (tmp_path / "out" / "there").read_bytes() == b"mine"
    assert (tmp_path / "aside" / "bad").read_bytes() == b"bad" * 100
    row, = spark.read.parquet(damaged).collect()
    assert (row.listed_md5, row.found_md5) == (hashlib.md5(b"else").hexdigest(), hashlib.md5(b"bad" * 100).hexdigest())
