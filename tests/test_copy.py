"""Copy jobs end to end on local files: every write mode, rejections,
retries, byte ranges and totals. Files are read back from the destination."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import zipfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.openers import CutOpener, FlakyOpener, HttpStatusOpener, MemoryOpener
from urlferry import jobs as J
from urlferry.sources import transport as T


def _body(n: int, seed: int = 7) -> bytes:
    # Made-up payload bytes for the test.
    return bytes((i * 31 + seed) % 251 for i in range(n))


@pytest.fixture
def origin(workdir):
    src = os.path.join(workdir, "origin")
    os.makedirs(src)
    bodies = {"a.bin": _body(1000), "empty.txt": b"", "big.dat": _body(200_000, 3), "x.csv.gz": _body(5000, 9)}
    for name, data in bodies.items():
        with open(os.path.join(src, name), "wb") as f:
            f.write(data)
    return {f"file://{src}/{n}": d for n, d in bodies.items()}


def _urls(spark, urls):
    return spark.createDataFrame([(u,) for u in urls], "url string")


def _files(out):
    return {n: open(os.path.join(out, n), "rb").read() for n in os.listdir(out)}


def _by_url(report):
    return {r["url"]: r for r in report.collect()}


def test_create_copies_bytes_unchanged(spark, origin, workdir):
    out = os.path.join(workdir, "out")
    rep = J.bulk_copy(_urls(spark, origin), out, retry_wait_s=0)
    rows = _by_url(rep)
    assert {r["status"] for r in rows.values()} == {"ok"}
    assert {r["action"] for r in rows.values()} == {"create"}
    files = _files(out)
    for url, data in origin.items():
        name = url.rsplit("/", 1)[1]
        assert hashlib.md5(files[name]).digest() == hashlib.md5(data).digest()
        assert rows[url]["bytes_written"] == len(data) == rows[url]["final_bytes"]
    total = J.total_bytes(rep).collect()[0]["total_bytes"]
    assert total == sum(len(d) for d in origin.values())
    # No temporary leftovers.
    assert sorted(files) == sorted(u.rsplit("/", 1)[1] for u in origin)


def test_error_mode_refuses_existing_targets(spark, origin, workdir):
    out = os.path.join(workdir, "out")
    J.bulk_copy(_urls(spark, origin), out, retry_wait_s=0)
    with pytest.raises(J.CopyFailed):
        J.bulk_copy(_urls(spark, origin), out, retry_wait_s=0)
    rep = J.bulk_copy(_urls(spark, origin), out, on_error="report", retry_wait_s=0)
    rows = rep.collect()
    assert {(r["action"], r["status"], r["error_kind"], r["bytes_written"]) for r in rows} == {
        ("conflict", "failed", "exists", 0)
    }


def test_overwrite_replaces_existing_files(spark, origin, workdir):
    out = os.path.join(workdir, "out")
    os.makedirs(out)
    for url in origin:
        with open(os.path.join(out, url.rsplit("/", 1)[1]), "wb") as f:
            f.write(b"stale bytes that must go")
    rep = J.bulk_copy(_urls(spark, origin), out, mode="overwrite", retry_wait_s=0)
    assert {r["action"] for r in rep.collect()} == {"overwrite"}
    files = _files(out)
    for url, data in origin.items():
        assert files[url.rsplit("/", 1)[1]] == data


def test_resume_appends_only_the_missing_tail(spark, origin, workdir):
    out = os.path.join(workdir, "out")
    os.makedirs(out)
    urls = sorted(origin)
    prefixes = {}
    for i, url in enumerate(urls):
        data = origin[url]
        name = url.rsplit("/", 1)[1]
        if name == "a.bin":
            prefixes[url] = data[:400]
        elif name == "big.dat":
            prefixes[url] = data  # complete already
        elif name == "x.csv.gz":
            prefixes[url] = data + b"longer than the source"
        else:
            continue  # absent: downloaded whole
        with open(os.path.join(out, name), "wb") as f:
            f.write(prefixes[url])
    rows = _by_url(J.bulk_copy(_urls(spark, origin), out, mode="resume", retry_wait_s=0))
    a = next(u for u in urls if u.endswith("a.bin"))
    big = next(u for u in urls if u.endswith("big.dat"))
    gz = next(u for u in urls if u.endswith("x.csv.gz"))
    empty = next(u for u in urls if u.endswith("empty.txt"))
    assert (rows[a]["action"], rows[a]["bytes_written"]) == ("resume", 600)
    assert (rows[big]["action"], rows[big]["status"], rows[big]["bytes_written"]) == ("skip", "skipped", 0)
    assert (rows[gz]["action"], rows[gz]["bytes_written"]) == ("skip", 0)
    assert rows[empty]["action"] == "create"
    files = _files(out)
    assert files["a.bin"] == origin[a]
    assert files["big.dat"] == origin[big]
    # A .gz name is stored as raw bytes, never recompressed.
    assert files["x.csv.gz"] == prefixes[gz]
    again = J.bulk_copy(_urls(spark, origin), out, mode="resume", retry_wait_s=0)
    assert J.total_bytes(again).collect()[0]["total_bytes"] == 0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cut=st.integers(min_value=0, max_value=3000))
def test_resume_from_any_prefix_reproduces_the_source(spark, tmp_path_factory, cut):
    work = str(tmp_path_factory.mktemp("prefix"))
    data = _body(3000, 11)
    src = os.path.join(work, "src.bin")
    with open(src, "wb") as f:
        f.write(data)
    out = os.path.join(work, "out")
    os.makedirs(out)
    with open(os.path.join(out, "src.bin"), "wb") as f:
        f.write(data[:cut])
    rep = J.bulk_copy(_urls(spark, [f"file://{src}"]), out, mode="resume", retry_wait_s=0).collect()[0]
    assert open(os.path.join(out, "src.bin"), "rb").read() == data
    assert rep["bytes_written"] == len(data) - cut


def test_resume_against_a_server_that_ignores_ranges(spark, workdir):
    data = _body(70_000, 5)
    url = "http://files.test/d/blob.bin"
    out = os.path.join(workdir, "out")
    os.makedirs(out)
    with open(os.path.join(out, "blob.bin"), "wb") as f:
        f.write(data[:12345])
    opener = MemoryOpener({url: data}, ignore_range=True)
    rep = J.bulk_copy(_urls(spark, [url]), out, mode="resume", opener=opener, retry_wait_s=0).collect()[0]
    assert rep["action"] == "resume" and rep["bytes_written"] == len(data) - 12345
    assert open(os.path.join(out, "blob.bin"), "rb").read() == data


def test_resume_with_unknown_length_downloads_again(spark, workdir):
    data = _body(5000)
    url = "http://files.test/u/nolen.bin"
    out = os.path.join(workdir, "out")
    os.makedirs(out)
    with open(os.path.join(out, "nolen.bin"), "wb") as f:
        f.write(b"partial")
    opener = MemoryOpener({url: data}, advertise={url: None})
    rep = J.bulk_copy(_urls(spark, [url]), out, mode="resume", opener=opener, retry_wait_s=0).collect()[0]
    assert rep["action"] == "overwrite" and rep["bytes_written"] == len(data)
    assert open(os.path.join(out, "nolen.bin"), "rb").read() == data


def test_rejections_before_any_write(spark, origin, workdir):
    out = os.path.join(workdir, "out")
    a = next(u for u in origin if u.endswith("a.bin"))
    other_dir = os.path.join(workdir, "other")
    os.makedirs(other_dir)
    with open(os.path.join(other_dir, "a.bin"), "wb") as f:
        f.write(b"same name, other file")
    # Made-up manifest lines, some deliberately broken.
    urls = [a, a, f"file://{other_dir}/a.bin", "nope", "bogus://x/y", "http://h.test/..",
            "http://h.test/p/a:b", "http://h.test/with space"]
    rows = _by_url(J.bulk_copy(_urls(spark, urls), out, on_error="report", retry_wait_s=0))
    assert len(rows) == len(set(urls))
    kinds = {u: r["error_kind"] for u, r in rows.items()}
    assert kinds[a] == kinds[f"file://{other_dir}/a.bin"] == "name_collision"
    assert kinds["nope"] == kinds["bogus://x/y"] == kinds["http://h.test/with space"] == "invalid_url"
    assert kinds["http://h.test/.."] == kinds["http://h.test/p/a:b"] == "unsafe_name"
    assert all(r["bytes_written"] == 0 and r["status"] == "failed" for r in rows.values())
    assert not os.path.exists(out) or os.listdir(out) == []


def test_empty_input_gives_empty_report_and_zero_total(spark, workdir):
    rep = J.bulk_copy(_urls(spark, []), os.path.join(workdir, "out"))
    assert rep.count() == 0
    assert J.total_bytes(rep).collect()[0]["total_bytes"] == 0


def test_transient_failures_are_retried(spark, workdir):
    data = _body(2000)
    ok = "http://flaky.test/f/ok.bin"
    gone = "http://flaky.test/f/never.bin"
    opener = FlakyOpener({ok: data, gone: data}, failures={ok: 2, gone: 99})
    rows = _by_url(J.bulk_copy(_urls(spark, [ok, gone]), os.path.join(workdir, "out"),
                               opener=opener, retries=4, retry_wait_s=0, on_error="report", n_tasks=1))
    assert (rows[ok]["status"], rows[ok]["attempts"]) == ("ok", 3)
    assert (rows[gone]["status"], rows[gone]["error_kind"], rows[gone]["attempts"]) == ("failed", "connect", 5)
    assert not os.path.exists(os.path.join(workdir, "out", "never.bin"))


def test_client_errors_are_not_retried(spark, workdir):
    missing = "http://h.test/x/missing.bin"
    denied = "http://h.test/x/denied.bin"
    busy = "http://h.test/x/busy.bin"
    opener = HttpStatusOpener({}, statuses={denied: 403, busy: 503})
    rows = _by_url(J.bulk_copy(_urls(spark, [missing, denied, busy]), os.path.join(workdir, "out"),
                               opener=opener, retries=2, retry_wait_s=0, on_error="report"))
    assert (rows[missing]["error_kind"], rows[missing]["attempts"]) == ("not_found", 1)
    assert rows[denied]["attempts"] == 1
    assert rows[busy]["attempts"] == 3


def test_short_read_fails_and_leaves_no_file(spark, workdir):
    url = "http://h.test/s/short.bin"
    opener = MemoryOpener({url: _body(100)}, advertise={url: 250})
    out = os.path.join(workdir, "out")
    row = J.bulk_copy(_urls(spark, [url]), out, opener=opener, retries=1, retry_wait_s=0,
                      on_error="report").collect()[0]
    assert (row["status"], row["error_kind"], row["attempts"], row["bytes_written"]) == ("failed", "short_read", 2, 0)
    assert os.listdir(out) == []


def test_redirects_are_followed_and_cycles_fail(spark, workdir):
    data = _body(300)
    a, b, c = "http://r.test/1/a.bin", "http://r.test/2/b.bin", "http://r.test/3/c.bin"
    loop1, loop2 = "http://r.test/l/one", "http://r.test/l/two"
    opener = MemoryOpener({c: data}, redirects={a: b, b: c, loop1: loop2, loop2: loop1})
    rows = _by_url(J.bulk_copy(_urls(spark, [a, loop1]), os.path.join(workdir, "out"),
                               opener=opener, retry_wait_s=0, on_error="report"))
    assert rows[a]["status"] == "ok" and rows[a]["bytes_written"] == 300
    assert rows[loop1]["status"] == "failed" and rows[loop1]["attempts"] == 1
    assert open(os.path.join(workdir, "out", "a.bin"), "rb").read() == data


def test_copy_manifest_reads_paths_globs_and_gzip(spark, origin, workdir):
    mdir = os.path.join(workdir, "manifests")
    os.makedirs(mdir)
    urls = sorted(origin)
    with open(os.path.join(mdir, "one.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("﻿" + urls[0] + "\r\n\r\n   \n\t" + urls[1] + "  \r\n")
    with gzip.open(os.path.join(mdir, "two.txt.gz"), "wt", encoding="utf-8") as f:
        f.write(urls[2] + "\n" + urls[3] + "\n" + urls[3] + "\n")
    scanned = J.manifest_scan(spark, os.path.join(mdir, "*.txt*"))
    assert sorted(r["url"] for r in scanned.collect()) == sorted(urls + [urls[3]])
    comma = ",".join([os.path.join(mdir, "one.txt"), os.path.join(mdir, "two.txt.gz"), "/no/such/file"])
    out = os.path.join(workdir, "out")
    rep = J.copy_manifest(spark, comma, out, retry_wait_s=0)
    assert rep.count() == 4
    assert _files(out) == {u.rsplit("/", 1)[1]: d for u, d in origin.items()}
    assert J.manifest_scan(spark, os.path.join(mdir, "none-*.txt")).count() == 0


def test_report_is_materialised_once(spark, origin, workdir):
    out = os.path.join(workdir, "out")
    rep = J.bulk_copy(_urls(spark, origin), out, retry_wait_s=0)
    # Further actions read the stored report; they never copy again.
    assert rep.count() == rep.count() == len(origin)
    assert {r["status"] for r in rep.collect()} == {"ok"}
    assert "MapInArrow" not in rep._jdf.queryExecution().executedPlan().toString()


def test_resume_is_refused_under_speculation():
    class Conf:
        def get(self, key, default=None):
            return "true" if key == "spark.speculation" else default

    class Context:
        def getConf(self):
            return Conf()

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError):
        J._check_speculation(Session())


def test_name_longer_than_the_file_system_allows(spark, workdir):
    # A made-up signed query string that makes the name 300+ bytes long.
    url = "http://h.test/get?id=1&sig=" + "ab" * 150
    ok = "http://h.test/fine.bin"
    opener = MemoryOpener({url: b"data", ok: b"fine"})
    out = os.path.join(workdir, "out")
    rows = _by_url(J.bulk_copy(_urls(spark, [url, ok]), out, mode="resume", opener=opener,
                               retry_wait_s=0, on_error="report"))
    assert (rows[url]["action"], rows[url]["status"], rows[url]["error_kind"]) == ("create", "failed", "io")
    assert rows[ok]["status"] == "ok"
    assert os.listdir(out) == ["fine.bin"]


def test_failures_of_one_file_leave_the_others(spark, workdir):
    fine = "http://h.test/fine.bin"
    opener = CutOpener({fine: b"fine", "http://h.test/cut.bin": _body(1000)}, cut=400, times=9)
    bad = ["http://h.test:port/a.bin", "http://h.test/cut.bin"]
    rows = _by_url(J.bulk_copy(_urls(spark, [fine, *bad]), os.path.join(workdir, "out"), opener=opener,
                               retries=1, retry_wait_s=0, on_error="report"))
    assert rows[fine]["status"] == "ok"
    assert [(rows[u]["status"], rows[u]["error_kind"]) for u in bad] == [("failed", "io"), ("failed", "short_read")]


def test_resume_keeps_what_a_cut_download_wrote(spark, workdir):
    url, empty = "http://h.test/cut.bin", "http://h.test/empty.bin"
    data, out = _body(100_000), os.path.join(workdir, "out")
    for cut, action, wrote in ((50_000, "create", 50_000), (100_000, "resume", 50_000)):
        opener = CutOpener({url: data, empty: b""}, cut=cut, times=1)
        rows = _by_url(J.bulk_copy(_urls(spark, [url, empty]), out, mode="resume", opener=opener, retries=0, on_error="report"))
        assert (rows[url]["action"], rows[url]["bytes_written"]) == (action, wrote)
    assert rows[url]["status"] == "ok" and rows[empty]["status"] == "skipped"
    assert _files(out) == {"cut.bin": data, "empty.bin": b""}


def test_requests_carry_any_url():
    from urlferry.sources import transport as T

    assert T.request_url("http://bücher.test:80/ä b/%20?q=ü#f") == "http://xn--bcher-kva.test:80/%C3%A4%20b/%20?q=%C3%BC"
    with pytest.raises(T.FetchError) as e:
        T.read_all(T.UrlOpener(), "http://h.test:port/a", retries=3, retry_wait_s=0)
    assert (e.value.kind, e.value.attempts) == ("io", 1)


def test_plain_paths_lie_on_the_default_file_system(tmp_path):
    from urlferry.sinks import storage

    fs, path = storage.resolve("/data?/x#1/", storage.WriteOptions(storage_options={"fs.defaultFS": "mock:///"}))
    assert (fs.type_name, path) == ("mock", "/data?/x#1")
    fs, path = storage.resolve("file:///data%20x", storage.WriteOptions(storage_options={"fs.defaultFS": "mock:///"}))
    assert (fs.type_name, path) == ("local", "/data x")


def test_a_missing_manifest_is_refused(spark, workdir):
    with pytest.raises(FileNotFoundError):
        J.copy_manifest(spark, os.path.join(workdir, "none-*.txt"), os.path.join(workdir, "out"))
    assert not os.path.exists(os.path.join(workdir, "out"))


def test_dots_are_no_entries(spark, workdir):
    from urlferry.sources.fetch import destination_status

    os.makedirs(os.path.join(workdir, "sub"))
    df = spark.createDataFrame([(workdir, n) for n in (".", "..", "sub", None)], "output_dir string, file_name string")
    assert {r.file_name: r.dest_exists for r in destination_status(df).collect()} == {".": False, "..": False, "sub": True, None: None}


class CountedOrigin(MemoryOpener):
    """Counts the bytes read from the bodies it serves."""

    read = 0

    def open(self, url, start=0, timeout=60.0, hop=0):
        reply, origin = super().open(url, start, timeout, hop), self

        class Counted(io.BytesIO):
            def read(self, n=-1):
                data = super().read(n)
                origin.read += len(data)
                return data

        reply.stream = Counted(reply.stream.read())
        return reply


def zipped(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return out.getvalue()


def test_members_are_read_without_the_rest_of_their_archive():
    costs = []
    for size in (10, 300_000):
        members = {"a": b"first" * 100, "big": os.urandom(size), "deep/b.csv": b"x,y\n" * 50_000, "empty": b""}
        origin = CountedOrigin({"http://h.test/z.zip": zipped(members)})
        opener = T.ArchiveMembers(origin)
        for name in ("a", "deep/b.csv", "empty"):
            assert T.read_all(opener, f"jar:http://h.test/z.zip!/{name}", retries=0) == (members[name], 1)
            assert T.probe_length(opener, f"jar:http://h.test/z.zip!/{name}", retries=0)[0] == len(members[name])
        costs.append(origin.read)
    assert costs[0] == costs[1]


def test_members_come_from_servers_without_ranges_too():
    data = zipped({"a": b"first", "b": b"second" * 1000})
    opener = T.ArchiveMembers(MemoryOpener({"http://h.test/z.zip": data, "http://h.test/bad.zip": b"no archive", "http://h.test/f": b"plain"}, ignore_range=True))
    assert T.read_all(opener, "jar:http://h.test/z.zip!/b", retries=0)[0] == b"second" * 1000
    assert T.read_all(opener, "http://h.test/f", retries=0)[0] == b"plain"
    for url, kind in (("jar:http://h.test/z.zip!/c", "not_found"), ("jar:http://h.test/none.zip!/a", "not_found"), ("jar:http://h.test/bad.zip!/a", "io")):
        with pytest.raises(T.FetchError) as failed:
            T.read_all(opener, url, retries=0)
        assert failed.value.kind == kind


def test_members_of_archives_on_disk(tmp_path):
    (tmp_path / "z.zip").write_bytes(zipped({"dir/a.txt": b"first"}))
    assert T.read_all(T.UrlOpener(), f"jar:file:{tmp_path}/z.zip!/dir/a.txt", retries=0)[0] == b"first"


def test_manifest_folders_are_listed_together(spark, workdir):
    folders = [os.path.join(workdir, f"batch_{i:02}") for i in range(40)]
    for folder in folders:
        os.makedirs(folder)
        with open(f"{folder}/list.txt", "w") as f:
            f.write("http://h/a\n")

    class Listings:
        n = 0

        @property
        def read(self):
            self.n += 1
            return spark.read

    whole, partly = Listings(), Listings()
    assert len(J.manifest_files(whole, [f"{f}/*" for f in folders])) == 40 and whole.n == 1
    folders[7] = "/no/such/folder"
    assert len(J.manifest_files(partly, [f"{f}/*" for f in folders])) == 39 and partly.n < 20
