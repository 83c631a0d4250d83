"""A store that keeps equal contents once, whatever their URLs are called.

Files are named by the SHA-256 of their bytes, so names that clash, or that no
directory can hold, are no obstacle. An index table leads from URLs to files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from urlferry.functions.urls import is_valid_url
from urlferry.session import materialize, ship_package
from urlferry.sinks import storage
from urlferry.sinks.copy import fetch_hashed, file_digest
from urlferry.sources import transport as T
from urlferry.sources.fetch import append_columns, arrow_schema, deal

INDEX_SCHEMA = "url string, stored_path string, n_bytes long"
STORED_FIELDS = [StructField("stored_path", StringType()), StructField("n_bytes", LongType()), StructField("error_kind", StringType())]
READ_FIELDS = [StructField("n_bytes", LongType()), StructField("digest", StringType())]


def read_index(spark: SparkSession, index_path: str, storage_options: dict | None = None) -> DataFrame:
    """The index (url, stored_path, n_bytes); empty before the first run."""
    fs, path = storage.resolve(index_path, storage.WriteOptions(storage_options=storage.session_options(spark, storage_options)))
    if not storage.stat(fs, [path])[0][0]:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(index_path)


def add_to_store(df: DataFrame, store_dir: str, index_path: str, opener=None, *, url_col: str = "url", storage_options: dict | None = None,
                 retries: int = 4, retry_wait_s: float = 1.0, timeout_s: float = 60.0, max_redirects: int = T.MAX_REDIRECTS) -> DataFrame:
    """Copies what the URLs of ``df[url_col]`` serve into ``store_dir`` and adds
    them to the index. Returns the URLs that are new to the index, once each:
    url, stored_path and n_bytes, or the ``error_kind`` of those that failed.

    URLs in the index aren't fetched again; null URLs are left out. Bytes arrive
    in a folder of this call beside the store and enter the store when they are
    whole. After a run that broke off, the next one finds its files and indexes them.
    """
    spark = df.sparkSession
    ship_package(spark)
    opener, settings = opener or T.UrlOpener(), storage.session_options(spark, storage_options)
    opts, schema = storage.WriteOptions(storage_options=settings), arrow_schema(STORED_FIELDS)
    store_dir = store_dir.rstrip("/")
    arriving = f"{store_dir}.arriving-{uuid.uuid4().hex[:12]}"
    new = df.select(F.col(url_col).alias("url")).where("url is not null").distinct()
    new = new.join(read_index(spark, index_path, settings).select("url"), "url", "left_anti")

    def run(batches):
        (fs, base), (_, incoming) = storage.resolve(store_dir, opts), storage.resolve(arriving, opts)
        fs.create_dir(incoming, recursive=True)

        def store(url: str) -> dict:
            tmp = storage.child(incoming, uuid.uuid4().hex)
            n, digest = fetch_hashed(fs, tmp, url, opener, "sha256", timeout_s, max_redirects)
            name = f"{digest[:2]}/{digest}"
            final = storage.child(base, name)
            if storage.stat(fs, [final])[0][:2] == (True, n):
                fs.delete_file(tmp)
            else:
                fs.create_dir(storage.child(base, digest[:2]), recursive=True)
                try:
                    fs.move(tmp, final)
                except OSError:  # stores that never replace a file refuse when another task has been faster
                    if storage.stat(fs, [final])[0][:2] != (True, n):
                        raise
                    fs.delete_file(tmp)
            return {"stored_path": f"{store_dir}/{name}", "n_bytes": n}

        for batch in batches:
            rows = []
            for url, valid in zip(batch.column("url").to_pylist(), batch.column("valid").to_pylist()):
                if not valid:
                    rows.append({"error_kind": "invalid_url"})
                    continue
                try:
                    rows.append(T.with_retries(lambda _: store(url), retries, retry_wait_s)[0])
                except T.FetchError as e:
                    rows.append({"error_kind": e.kind})
            yield append_columns(batch, rows, schema)

    checked = deal(new.withColumn("valid", is_valid_url("url")))
    stored = materialize(checked.mapInArrow(run, StructType(list(checked.schema.fields) + STORED_FIELDS)).drop("valid"), "stored-urls")
    stored.where("error_kind is null").select("url", "stored_path", "n_bytes").write.mode("append").parquet(index_path)
    fs, incoming = storage.resolve(arriving, opts)
    if storage.stat(fs, [incoming])[0][0]:
        fs.delete_dir(incoming)  # made by this call; lost tasks may have left parts in it
    return stored


def stored_files(index: DataFrame, storage_options: dict | None = None) -> DataFrame:
    """Each file that the index names, read once: stored_path, n_urls, and its
    ``n_bytes`` and ``digest`` (lower-case hex SHA-256), null where it is absent."""
    spark = index.sparkSession
    ship_package(spark)
    opts, schema = storage.WriteOptions(storage_options=storage.session_options(spark, storage_options)), arrow_schema(READ_FIELDS)

    def run(batches):
        for batch in batches:
            rows = []
            for location in batch.column("stored_path").to_pylist():
                folder, _, name = location.rpartition("/")
                fs, base = storage.resolve(folder, opts)
                path = storage.child(base, name)
                exists, n, _ = storage.stat(fs, [path])[0]
                rows.append({"n_bytes": n, "digest": file_digest(fs, path, "sha256")} if exists else {})
            yield append_columns(batch, rows, schema)

    files = deal(index.groupBy("stored_path").agg(F.count("*").alias("n_urls")))
    return files.mapInArrow(run, StructType(list(files.schema.fields) + READ_FIELDS))
