"""Sources that touch the outside world: fetch bodies, probe lengths, and
look up destination files.

Each is a ``mapInArrow`` over a DataFrame of URLs (or of target paths):
Spark partitions the rows, and each task opens one transport or one
file-system handle and works through its rows in Arrow batches. Select and
filter before calling them: Catalyst does not push predicates through a
Python node.
"""

from __future__ import annotations

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from urlferry.session import default_tasks, ship_package
from urlferry.sinks import storage
from urlferry.sources import transport as T

# Bytes of bodies that a task holds before it passes them on.
HELD_BYTES = 1 << 26
# Entries of a directory that a task passes on at once.
LISTED = 10_000
# Names that lead to a directory itself or its parent, never to an entry of it.
NO_ENTRIES = ("", ".", "..")

FETCH_FIELDS = [
    StructField("content", BinaryType()),
    StructField("n_bytes", LongType()),
    StructField("status", StringType()),
    StructField("error_kind", StringType()),
    StructField("attempts", IntegerType()),
]
PROBE_FIELDS = [
    StructField("source_bytes", LongType()),
    StructField("source_modified", TimestampType()),
    StructField("probe_error_kind", StringType()),
]
LISTING_FIELDS = [
    StructField("output_dir", StringType()),
    StructField("file_name", StringType()),
    StructField("size_bytes", LongType()),
    StructField("is_dir", BooleanType()),
    StructField("modified_at", TimestampType()),
]
STATUS_FIELDS = [
    StructField("dest_exists", BooleanType()),
    StructField("dest_bytes", LongType()),
    StructField("dest_is_dir", BooleanType()),
]


def arrow_schema(fields) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType(fields))


def append_columns(batch: pa.RecordBatch, rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    extra = pa.RecordBatch.from_pylist(rows, schema=schema)
    return pa.RecordBatch.from_arrays(
        list(batch.columns) + list(extra.columns),
        names=list(batch.schema.names) + list(schema.names),
    )


def deal(df: DataFrame) -> DataFrame:
    """``df`` over an explicit number of tasks. A request costs its round
    trip, not its bytes, by which adaptive execution would merge partitions."""
    return df.repartition(default_tasks(df.sparkSession))


def url_fetch(df: DataFrame, opener=None, *, url_col: str = "url", retries: int = 4,
              retry_wait_s: float = 1.0, timeout_s: float = 60.0,
              max_redirects: int = T.MAX_REDIRECTS) -> DataFrame:
    """Add each URL's bytes as ``content`` (unchanged, never decoded), with
    ``n_bytes``, ``status`` ('ok'/'failed'), ``error_kind`` and ``attempts``.

    Bodies land in a column, so keep this for rows whose size is known to
    be bounded; the copy sink streams to storage instead.
    """
    ship_package(df.sparkSession)
    opener = opener or T.UrlOpener()
    schema = arrow_schema(FETCH_FIELDS)

    def run(batches):
        for batch in batches:
            urls = batch.column(url_col).to_pylist()
            out, start, held = [], 0, 0
            for i, url in enumerate(urls, 1):
                try:
                    data, attempts = T.read_all(opener, url, retries=retries, retry_wait_s=retry_wait_s,
                                                timeout=timeout_s, max_redirects=max_redirects)
                    held += len(data)
                    out.append({"content": data, "n_bytes": len(data), "status": "ok",
                                "error_kind": None, "attempts": attempts})
                except T.FetchError as e:
                    out.append({"content": None, "n_bytes": None, "status": "failed",
                                "error_kind": e.kind, "attempts": e.attempts})
                if held >= HELD_BYTES or i == len(urls):
                    yield append_columns(batch.slice(start, i - start), out, schema)
                    out, start, held = [], i, 0

    df = deal(df)
    return df.mapInArrow(run, StructType(list(df.schema.fields) + FETCH_FIELDS))


def source_size(df: DataFrame, opener=None, **options) -> DataFrame:
    """Add ``source_bytes`` and ``probe_error_kind`` as :func:`source_headers` does."""
    return source_headers(df, opener, **options).drop("source_modified")


def source_headers(df: DataFrame, opener=None, *, url_col: str = "url", only_col: str | None = None,
                   retries: int = 4, retry_wait_s: float = 1.0, timeout_s: float = 60.0,
                   max_redirects: int = T.MAX_REDIRECTS, spread: bool = True) -> DataFrame:
    """Add ``source_bytes``, the advertised length, ``source_modified``, when
    the source last changed (both null when unknown or not served), and
    ``probe_error_kind``; no payload is read.

    With ``only_col``, a boolean column, rows where it is not true keep
    nulls and make no request, so one pass serves a mix of rows. Rows already
    spread over enough tasks stay there with ``spread=False``.
    """
    ship_package(df.sparkSession)
    opener = opener or T.UrlOpener()
    schema = arrow_schema(PROBE_FIELDS)

    def run(batches):
        for batch in batches:
            out = []
            urls = batch.column(url_col).to_pylist()
            wanted = batch.column(only_col).to_pylist() if only_col else [True] * len(urls)
            for url, want in zip(urls, wanted):
                if not want:
                    out.append({})
                    continue
                try:
                    r, _ = T.probe(opener, url, retries=retries, retry_wait_s=retry_wait_s,
                                   timeout=timeout_s, max_redirects=max_redirects)
                    out.append({"source_bytes": r.length, "source_modified": r.modified})
                except T.FetchError as e:
                    out.append({"probe_error_kind": e.kind})
            yield append_columns(batch, out, schema)

    return (deal(df) if spread else df).mapInArrow(run, StructType(list(df.schema.fields) + PROBE_FIELDS))


def list_directories(df: DataFrame, *, dir_col: str = "output_dir", storage_options: dict | None = None) -> DataFrame:
    """The entries of every directory in ``dir_col``: output_dir, file_name,
    size_bytes (null for directories), is_dir and modified_at. A directory that
    doesn't exist has none. One task lists a directory, in portions."""
    ship_package(df.sparkSession)
    opts = storage.WriteOptions(storage_options=storage.session_options(df.sparkSession, storage_options))
    schema = arrow_schema(LISTING_FIELDS)

    def run(batches):
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                fs, base = storage.resolve(folder, opts)
                found = fs.get_file_info(FileSelector(base, allow_not_found=True))
                for at in range(0, len(found), LISTED):
                    yield pa.RecordBatch.from_pylist([{
                        "output_dir": folder, "file_name": f.path.rpartition("/")[2], "is_dir": f.type == FileType.Directory,
                        "size_bytes": f.size if f.is_file else None, "modified_at": f.mtime} for f in found[at:at + LISTED]], schema=schema)

    return deal(df.select(dir_col)).mapInArrow(run, StructType(LISTING_FIELDS))


def destination_status(df: DataFrame, *, dir_col: str = "output_dir", name_col: str = "file_name",
                       storage_options: dict | None = None) -> DataFrame:
    """Add ``dest_exists``, ``dest_bytes`` (null when absent) and
    ``dest_is_dir`` (null when absent) for the entry ``dir_col/name_col``.

    Lookups are batched: one ``get_file_info`` call per directory per Arrow
    batch. Listing with ``binaryFile`` would miss empty, hidden and
    temporary files, so it is not used.
    """
    ship_package(df.sparkSession)
    opts = storage.WriteOptions(storage_options=storage.session_options(df.sparkSession, storage_options))
    schema = arrow_schema(STATUS_FIELDS)

    def run(batches):
        handles: dict = {}
        for batch in batches:
            dirs = batch.column(dir_col).to_pylist()
            names = batch.column(name_col).to_pylist()
            out = [{"dest_exists": None, "dest_bytes": None, "dest_is_dir": None} for _ in dirs]
            by_dir: dict = {}
            for i, (d, n) in enumerate(zip(dirs, names)):
                if d is not None and n is not None:
                    out[i]["dest_exists"] = False
                    by_dir.setdefault(d, []).append(i)
            for d, idx in by_dir.items():
                if d not in handles:
                    handles[d] = storage.resolve(d, opts)
                fs, base = handles[d]
                idx = [i for i in idx if names[i] not in NO_ENTRIES]
                found = storage.stat(fs, [storage.child(base, names[i]) for i in idx])
                for i, (exists, size, is_dir) in zip(idx, found):
                    out[i] = {"dest_exists": exists, "dest_bytes": size if exists else None,
                              "dest_is_dir": is_dir if exists else None}
            yield append_columns(batch, out, schema)

    return deal(df).mapInArrow(run, StructType(list(df.schema.fields) + STATUS_FIELDS))
