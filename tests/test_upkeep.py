"""Copies from difficult origins, and looking after copied files: repair,
mirroring, packing. All bodies and URLs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest

from tests.openers import MemoryOpener, UnreliableOpener
from urlferry import mirror as MR
from urlferry.functions.request_urls import ascii_url, request_url
from urlferry.sinks import copy as CP
from urlferry.sinks import packing as PK
from urlferry.sinks import ranges as RG
from urlferry.sinks import repair as RP
from urlferry.sinks import storage
from urlferry.sources import transport as T

BODY = bytes(i * 7 % 251 for i in range(200_000))
URL = "http://a.test/f.bin"


def transfer(out, opener, retries=4):
    row = {"url": URL, "output_dir": str(out), "file_name": "f.bin", "action": "create", "mode": "resume", "start_offset": 0}
    result, = CP.transfer_rows([row], opener, retries=retries, retry_wait_s=0, timeout_s=1, max_redirects=3, defaults=storage.WriteOptions())
    held = (out / "f.bin").read_bytes() if (out / "f.bin").exists() else None
    return result, held


@pytest.mark.parametrize("ranges", [True, False])
def test_cut_replies_keep_their_bytes_over_attempts_and_runs(tmp_path, ranges):
    opener = UnreliableOpener({URL: BODY}, throttled=2, cut=4, cut_after=70_000, ranges=ranges)
    first, held = transfer(tmp_path, opener)
    assert (first["status"], first["error_kind"], first["attempts"]) == ("ok", None, 5) if ranges else ("failed", "short_read", 5)
    assert BODY.startswith(held) and len(held) == first["final_bytes"] == (len(BODY) if ranges else 70_000)
    assert first["bytes_received"] == (len(BODY) if ranges else 3 * 70_000)
    second, held = transfer(tmp_path, opener)
    assert held == BODY and second["status"] == "ok"
    assert second["bytes_received"] == (0 if ranges else 70_000 + len(BODY))


def test_throttled_files_are_left_to_the_next_run(tmp_path):
    opener = UnreliableOpener({URL: BODY}, throttled=7)
    first, held = transfer(tmp_path, opener)
    assert (first["error_kind"], first["attempts"], first["bytes_received"], held) == ("throttled", 5, 0, None)
    assert transfer(tmp_path, opener)[1] == BODY


def test_waits_as_long_as_the_server_asks(monkeypatch):
    waits = []
    monkeypatch.setattr(T.time, "sleep", waits.append)

    def ask(attempt):
        if attempt < 3:
            raise T.FetchError(T.THROTTLED, wait=7.0 * attempt)
        return "done"

    assert T.with_retries(ask, 4, 10.0) == ("done", 3) and waits == [10.0, 14.0]
    with pytest.raises(T.FetchError):
        T.with_retries(lambda _: (_ for _ in ()).throw(T.FetchError(T.THROTTLED, wait=T.LONGEST_WAIT + 1)), 4, 0)
    assert T._seconds_asked("12") == 12 and T._seconds_asked("soon") == T._seconds_asked(None) == 0
    assert T._seconds_asked("Wed, 21 Oct 2015 07:28:00 GMT") == 0


def test_lengths_come_without_bodies_where_head_is_refused():
    opener = UnreliableOpener({URL: BODY}, throttled=1, head=False)
    assert T.probe_length(opener, URL, retries=0) == (len(BODY), 1) and opener.bodies_asked == 0


def test_files_that_appear_after_the_plan_are_not_replaced(tmp_path):
    (tmp_path / "f.bin").write_bytes(b"other")
    row = {"url": URL, "output_dir": str(tmp_path), "file_name": "f.bin", "action": "create", "mode": "error"}
    options = dict(retries=0, retry_wait_s=0, timeout_s=1, max_redirects=3, defaults=storage.WriteOptions())
    result, = CP.transfer_rows([row], MemoryOpener({URL: BODY}), **options)
    assert result["error_kind"] == "exists" and os.listdir(tmp_path) == ["f.bin"] and (tmp_path / "f.bin").read_bytes() == b"other"
    (tmp_path / "f.bin").write_bytes(BODY)  # as an earlier run of the task leaves it
    result, = CP.transfer_rows([row], MemoryOpener({URL: BODY}), **options)
    assert result["status"] == "ok" and os.listdir(tmp_path) == ["f.bin"]


def test_repair_tells_damage_from_other_contents(spark, tmp_path):
    cases = {"whole": (BODY, "complete"), "part": (BODY[:70_000], "partial"), "none": (b"", "partial"), "twice": (BODY * 2, "foreign"),
             "bad": (BODY[:70_001] + BODY, "damaged"), "worst": (BODY[:-1] + BODY, "damaged"), "one": (BODY[:1] + BODY, "damaged"),
             "longer": (BODY + b"x", "foreign"), "late": (BODY[:9] + BODY[:-1] + b"x", "foreign"), "other": (b"x" * 10, "foreign")}
    for name, (data, _) in cases.items():
        (tmp_path / name).write_bytes(data)
    (tmp_path / "empty-source").write_bytes(b"x")
    rows = [(f"http://a.test/{n}", n, str(tmp_path)) for n in [*cases, "empty-source", "absent", "unserved"]]
    (tmp_path / "unserved").write_bytes(b"x")
    df = spark.createDataFrame(rows, "url string, file_name string, output_dir string")
    opener = MemoryOpener({f"http://a.test/{n}": BODY for n in [*cases, "absent"]} | {"http://a.test/empty-source": b""})
    looked = {r.file_name: r for r in RP.repair_files(df, opener, dry_run=True, retries=0).collect()}
    assert {n: looked[n].state for n in cases} == {n: s for n, (_, s) in cases.items()}
    assert (looked["empty-source"].state, looked["absent"].state, looked["absent"].bytes_before) == ("foreign", None, None)
    assert (looked["unserved"].state, looked["unserved"].error_kind) == (None, "not_found")
    RP.repair_files(df, opener, retries=0)
    assert {n: (tmp_path / n).read_bytes() for n in cases} == {n: BODY if s == "damaged" else d for n, (d, s) in cases.items()}
    assert "damaged" not in {r.state for r in RP.repair_files(df, opener, retries=0).collect()}
    assert len(os.listdir(tmp_path)) == len(cases) + 2


def test_unknown_lengths_are_found_by_reading(tmp_path):
    opener = MemoryOpener({URL: BODY}, advertise={URL: None})
    (tmp_path / "f").write_bytes(BODY[:500] + BODY)
    fs, path = storage.resolve(str(tmp_path / "f"), storage.WriteOptions())
    assert RP.compare_with_source(fs, path, len(BODY) + 500, opener, URL) == ("damaged", 500)


def test_mirror_follows_what_is_wanted(spark, tmp_path):
    old, new = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    held = tmp_path / "m"
    (held / "folder").mkdir(parents=True)
    for name in ("same", "longer", "stale", "gone", "stray", "clash", "fails"):
        (held / name).write_bytes(b"12345")
    bodies = {"same": b"12345", "longer": b"123456", "stale": b"abcde", "fresh": b"new", "folder": b"x", "fails": b"123456"}
    bodies = {f"http://a.test/{n}": b for n, b in bodies.items()} | {"http://a.test/1/clash": b"1", "http://a.test/2/clash": b"2"}
    opener = UnreliableOpener(bodies, modified={"http://a.test/same": old, "http://a.test/stale": new}, fails="http://a.test/fails")
    wanted = spark.createDataFrame([(str(held), u) for u in [*bodies, "http://a.test/gone", "nonsense", "http://a.test/fresh"]], "output_dir string, url string")
    dirs = spark.createDataFrame([(str(held),), (str(tmp_path / "absent"),)], "output_dir string")
    report = {r.file_name: (r.action, r.status) for r in MR.mirror_directories(dirs, wanted, opener, retries=0).collect()}
    assert report == {"same": ("keep", None), "longer": ("replace", "ok"), "stale": ("replace", "ok"), "fresh": ("create", "ok"),
                      "folder": ("conflict", None), "clash": ("conflict", None), "gone": ("unserved", None), "stray": ("remove", "ok"),
                      "fails": ("replace", "failed")}
    files = {p.name: p.read_bytes() for p in held.iterdir() if p.is_file()}
    assert files == {"same": b"12345", "longer": b"123456", "stale": b"abcde", "fresh": b"new", "clash": b"12345", "gone": b"12345", "fails": b"12345"}
    assert [p.read_bytes() for p in tmp_path.glob("m.trash/*/stray")] == [b"12345"]


def test_packs_have_no_gaps_and_stay_within_their_size(spark, tmp_path):
    sizes = [0, 0, 0, 1, 5, 40, 50, 51, 99, 100, 250] + [i % 30 for i in range(150)]
    (tmp_path / "in").mkdir()
    rows = []
    for i, n in enumerate(sizes):
        (tmp_path / "in" / f"f{i}").write_bytes(BODY[i:i + n])
        rows.append((str(tmp_path / "in"), f"f{i}", n, "kept"))
    df = spark.createDataFrame(rows, "output_dir string, file_name string, size_bytes long, other string")
    index = PK.pack_files(df, str(tmp_path / "out"), capacity=100)
    found = PK.packed_digests(index, str(tmp_path / "out")).collect()
    assert len(found) == len(sizes) and {r.other for r in found} == {"kept"}
    ends: dict[str, int] = {}
    for r in sorted(found, key=lambda r: (r.container, r.offset_bytes, r.n_bytes)):
        i = int(r.file_name[1:])
        assert r.digest == hashlib.md5(BODY[i:i + sizes[i]]).hexdigest() and r.n_bytes == sizes[i]
        assert r.offset_bytes == ends.get(r.container, 0)
        ends[r.container] = r.offset_bytes + r.n_bytes
    packed = {p.name: p.stat().st_size for p in (tmp_path / "out").iterdir() if not p.name.endswith(".crc")}
    assert packed == ends and sorted(packed.values())[-2] <= 100 and len(packed) <= 1 + 2 * sum(sizes) / 100
    empty = PK.pack_files(df.where("size_bytes = 0"), str(tmp_path / "none"), capacity=100)
    assert {r.digest for r in PK.packed_digests(empty, str(tmp_path / "none")).collect()} == {hashlib.md5(b"").hexdigest()}
    assert PK.pack_files(df.limit(0), str(tmp_path / "nothing")).count() == 0


def test_request_urls(spark):
    cases = {
        "HTTP://Bücher.Test:80/ä?q=ü#f": "http://xn--bcher-kva.Test:80/%C3%A4?q=%C3%BC",
        "http://BÜCHER.test": "http://xn--bcher-kva.test/", "http://例え。jp/": "http://xn--r8jz45g.jp/",
        "https://a.test?x=%zz": "https://a.test/?x=%zz", "http://u@a.test/%C3%A4/a b": "http://u@a.test/%C3%A4/a b",
        "http://ü@a.test/": None, "http://" + "ü" * 70 + ".test/": None, "http://a.test/é": "http://a.test/e%CC%81", "http://a／b.test/": None,
        "nonsense": None, None: None,
    }
    got = {r.u: r.r for r in spark.createDataFrame([(u,) for u in cases], "u string").select("u", request_url("u").alias("r")).collect()}
    assert got == cases
    for found in filter(None, got.values()):
        assert found.isascii() and ascii_url(found) == found


def test_settings_name_the_stores(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.lake.link./data", f"file://{tmp_path}/here")
    session.conf.set("fs.viewfs.mounttable.lake.linkFallback", f"file://{tmp_path}/rest")
    session.conf.set("fs.defaultFS", "viewfs://lake")
    settings = storage.session_options(session, {"own": "value"})
    assert settings["own"] == "value" and len(settings) > 500  # also what the configuration files say
    options = storage.WriteOptions(storage_options=settings)
    for given, want in {"/data/raw": "here/raw", "/data": "here", "/database": "rest/database", "viewfs://lake/x/y/": "rest/x/y"}.items():
        assert storage.resolve(given, options)[1] == f"{tmp_path}/{want}"
    assert storage.s3_arguments({"fs.s3a.access.key": "made-up", "fs.s3a.endpoint": "http://store:9000", "fs.s3a.session.token": ""}) == {
        "access_key": "made-up", "scheme": "http", "endpoint_override": "store:9000"}


@pytest.mark.parametrize("ranges", [True, False])
def test_ranges_join_to_whole_files(spark, tmp_path, ranges):
    sizes = {"none": 0, "one": 1, "full": 1000, "two": 1001, "many": 12_345}
    opener = UnreliableOpener({f"http://a.test/{n}": BODY[:size] for n, size in sizes.items()}, ranges=ranges)
    out = tmp_path / "out"
    out.mkdir()
    (out / "taken").write_bytes(b"x")
    urls = spark.createDataFrame([(u,) for u in [*opener.bodies, "http://a.test/missing", "http://a.test/taken", "nonsense", None]], "url string")
    got = {r.url.rpartition("/")[2]: r for r in RG.copy_in_ranges(urls, str(out), opener, range_bytes=1000, retries=0).collect()}
    for name, size in sizes.items():
        n = max(1, -(-size // 1000)) if ranges else 1
        assert (got[name].status, got[name].n_ranges, got[name].final_bytes) == ("ok", n, size) and got[name].n_tasks >= min(2, n)
        assert (out / name).read_bytes() == BODY[:size]
    assert {n: got[n].error_kind for n in ("missing", "taken", "nonsense")} == {"missing": "not_found", "taken": "exists", "nonsense": "invalid_url"}
    assert sorted(os.listdir(out)) == sorted([*sizes, "taken"]) and os.listdir(tmp_path) == ["out"]
