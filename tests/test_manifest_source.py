"""Manifests as a batch and a streaming source. All URLs are made up."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from urlferry.functions.urls import can_be_fetched, is_valid_url
from urlferry.sources import manifest_source as MS


def test_batch_and_stream_read_the_same_lines(spark, tmp_path, monkeypatch):
    (tmp_path / "served").mkdir()
    urls = []
    for n in (0, 5, 70):
        (tmp_path / "served" / f"f{n}").write_bytes(b"x" * n)
        urls.append(f"file://{tmp_path}/served/f{n}")
    texts = {"b.txt": f"\ufeff{urls[1]}\r\n\r\n  {urls[0]}\t\n{urls[1]}", "a.txt.gz": f"{urls[2]}\nnonsense\n", "c.txt": "", "d.txt": f"file://{tmp_path}/absent\n" * 2000}
    incoming, options = tmp_path / "in", {"positions": str(tmp_path / "positions"), "retries": "0"}
    incoming.mkdir()
    MS.register(spark)
    assert spark.read.format("url_manifest").options(**options).load(str(incoming)).count() == 0

    def arrive(name):
        data = texts[name].encode()
        (tmp_path / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
        (tmp_path / name).rename(incoming / name)

    def follow(names):
        stream = spark.readStream.format("url_manifest").options(**options).load(str(incoming))
        query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "place")).start(str(tmp_path / "out"))
        try:
            for name in names:
                arrive(name)
                query.processAllAvailable()
        finally:
            query.stop()

    follow(["b.txt", "c.txt"])
    follow(["a.txt.gz"])
    follow(["d.txt"])
    batch = spark.read.format("url_manifest").options(**options).load(str(incoming))
    want = [("b.txt", urls[1], 5), ("b.txt", urls[0], 0), ("b.txt", urls[1], 5), ("a.txt.gz", urls[2], 70), ("a.txt.gz", "nonsense", None)]
    want += [("d.txt", f"file://{tmp_path}/absent", None)] * 2000
    for df in (batch, spark.read.parquet(str(tmp_path / "out"))):
        assert sorted(map(str, (((r.manifest_path.rpartition("/")[2], r.url, r.source_bytes)) for r in df.collect()))) == sorted(map(str, want))


def test_large_manifests_are_shared_by_tasks():
    shares = MS.ManifestReader({"path": "/x"}).shares({"/x/a": 3 * MS.TASK_BYTES, "/x/b": 1})
    assert [(s.path, s.first, s.of) for s in shares] == [("/x/a", i, 4) for i in range(4)] + [("/x/b", 0, 1)]


def test_urls_are_judged_alike_in_tasks(spark):
    urls = ["http://a.test", "HTTP://a", "http:///x", "http:/a", "ftp://h/x y", "file:/x", "file:x", "jar:file:/a!/b", "jar:x", "mailto:a", "x", "",
            "http://a b", "http://a\u0085", "ht tp://a", ":x", "https://?x"]
    got = spark.createDataFrame([(u,) for u in urls], "u string").select("u", is_valid_url(F.col("u")).alias("v")).collect()
    assert [r.v for r in got] == [can_be_fetched(r.u) for r in got]
