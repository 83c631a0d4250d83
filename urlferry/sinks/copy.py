"""The copy sink: stream planned files from their sources into storage.

``copy_planned`` takes a materialised transfer plan (one row per file, see
``urlferry.plans.transfer``) and runs the transfers inside ``mapInArrow``:
payload bytes go from the source to storage within a task, never through a
shuffle or the driver; only the small per-file report comes back.

Write protocol per action:

- ``create`` and ``overwrite``: stream to a hidden temporary name in the
  same directory (``.<digest of the name>.tmp-<token>``, so that its length
  never depends on the name), check the length, then move it into place. A
  failure removes the temporary file and leaves any earlier file unchanged.
  A task that Spark runs again simply replaces its own earlier result.
- ``resume``, and ``create`` in resume mode: read the target's length again
  just before appending, ask the source for the tail from there (discarding
  a prefix if the source ignores the byte range) and append. Partial files
  stay at the final path, so progress survives a stop. Storage without append
  rewrites the file.

``read_back`` lists sizes and MD5 digests of written files, so a report
can be checked against storage rather than against the source table.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from urlferry.session import ship_package
from urlferry.sinks import storage
from urlferry.sources import transport as T

# Columns the sink adds to each planned row.
SINK_FIELDS = [
    StructField("status", StringType()),
    StructField("error_kind", StringType()),
    StructField("error", StringType()),
    StructField("bytes_written", LongType()),
    StructField("attempts", IntegerType()),
    StructField("final_bytes", LongType()),
    StructField("bytes_received", LongType()),
]
# Columns of the plan the sink reads.
PLAN_COLUMNS = ("url", "output_dir", "file_name", "action", "start_offset")
# Per-row option columns the plan may carry; otherwise the call's defaults.
OPTION_COLUMNS = ("buffer_size", "block_size", "replication")
# Read size when pumping bytes; writes are buffered by ``buffer_size``.
CHUNK = 1 << 16


def _pump(resp: T.Response, out, limit: int | None = None) -> int:
    n = 0
    while True:
        want = CHUNK if limit is None else min(CHUNK, limit - n)
        if want <= 0:
            break
        b = resp.read(want)
        if not b:
            break
        out.write(b)
        n += len(b)
    return n


def temporary(base: str, name: str) -> str:
    digest = hashlib.md5(name.encode("utf-8")).hexdigest()
    return storage.child(base, f".{digest}.tmp-{uuid.uuid4().hex[:12]}")


def _remove_quietly(fs, path: str) -> None:
    try:
        fs.delete_file(path)
    except Exception:
        pass


def replace_file(fs, base: str, name: str, source, opts: storage.WriteOptions, length: int) -> None:
    """Replaces a file by the ``length`` bytes of ``source``, once all are written."""
    tmp = temporary(base, name)
    try:
        with fs.open_output_stream(tmp, compression=None, buffer_size=opts.buffer_size) as out:
            n = _pump(source, out, length)
        if n < length:
            raise T.FetchError(T.SHORT_READ, f"got {n} of {length} bytes")
        fs.move(tmp, storage.child(base, name))
    except BaseException:
        _remove_quietly(fs, tmp)
        raise


def fetch_hashed(fs, path: str, url: str, opener, algorithm: str, timeout: float, max_redirects: int) -> tuple[int, str]:
    """Writes what a URL serves to ``path``: (length, hex digest). A failure leaves no file there."""
    resp, digest, n = T.open_following(opener, url, 0, timeout, max_redirects), hashlib.new(algorithm), 0
    try:
        with fs.open_output_stream(path, compression=None) as out:
            while data := resp.read(CHUNK):
                out.write(data)
                digest.update(data)
                n += len(data)
        if resp.length is not None and n < resp.length:
            raise T.FetchError(T.SHORT_READ, f"got {n} of {resp.length} bytes")
        return n, digest.hexdigest()
    except BaseException:
        _remove_quietly(fs, path)
        raise
    finally:
        resp.close()


def file_digest(fs, path: str, algorithm: str) -> str:
    """The hex digest of a stored file."""
    digest = hashlib.new(algorithm)
    with fs.open_input_stream(path, compression=None) as f:
        while data := f.read(CHUNK):
            digest.update(data)
    return digest.hexdigest()


def _same(fs, a: str, b: str) -> bool:
    """Whether two files hold the same bytes."""
    with fs.open_input_stream(a, compression=None) as x, fs.open_input_stream(b, compression=None) as y:
        while (data := x.read(CHUNK)) == y.read(CHUNK):
            if not data:
                return True
    return False


def put_in_place(fs, tmp: str, final: str, replace: bool) -> None:
    """Gives a finished temporary file its name. Unless it may ``replace``
    files, one that is there already stays, and must hold the same bytes."""
    (exists, _, is_dir), = storage.stat(fs, [final])
    if replace or not exists:
        fs.move(tmp, final)
    elif is_dir or not _same(fs, tmp, final):
        raise T.FetchError(T.EXISTS, "target has appeared since the plan")
    else:
        fs.delete_file(tmp)


def _write_whole(fs, base, name, url, opener, opts, timeout, max_redirects, replace=True):
    """One attempt of a whole-file write through a temporary name. Unless it
    may ``replace`` files, one that has appeared under the name since the plan
    stays, and is an error unless an earlier run of this task wrote it."""
    final = storage.child(base, name)
    tmp = temporary(base, name)
    resp = T.open_following(opener, url, 0, timeout, max_redirects)
    try:
        with fs.open_output_stream(tmp, compression=None, buffer_size=opts.buffer_size) as out:
            n = _pump(resp, out)
        if resp.length is not None and n < resp.length:
            raise T.FetchError(T.SHORT_READ, f"got {n} of {resp.length} bytes")
        put_in_place(fs, tmp, final, replace)
        return n
    except BaseException:
        _remove_quietly(fs, tmp)
        raise
    finally:
        resp.close()


def _append_tail(fs, base, name, url, opener, opts, timeout, max_redirects):
    """One attempt of a resume: append from the target's current length."""
    final = storage.child(base, name)
    (exists, k, is_dir), = storage.stat(fs, [final])
    k = k if exists and not is_dir else 0
    resp = T.open_following(opener, url, k, timeout, max_redirects)
    try:
        total = resp.length
        if exists and total is not None and k >= total:
            return 0
        T.skip_to(resp, k)
        if storage.supports_append(fs):
            write = fs.open_append_stream if exists else fs.open_output_stream
            with write(final, compression=None, buffer_size=opts.buffer_size) as out:
                n = _pump(resp, out)
        else:
            n = _rewrite_with_tail(fs, base, name, final, k, resp, opts)
        if total is not None and k + n < total:
            raise T.FetchError(T.SHORT_READ, f"got {k + n} of {total} bytes")
        return n
    finally:
        resp.close()


def _rewrite_with_tail(fs, base, name, final, k, resp, opts):
    """Resume on storage without append: existing prefix plus the new tail
    into a temporary object, then moved over the target."""
    tmp = temporary(base, name)
    try:
        with fs.open_output_stream(tmp, compression=None, buffer_size=opts.buffer_size) as out:
            if k:
                with fs.open_input_stream(final, compression=None) as prefix:
                    while True:
                        b = prefix.read(CHUNK)
                        if not b:
                            break
                        out.write(b)
            n = _pump(resp, out)
        fs.move(tmp, final)
        return n
    except BaseException:
        _remove_quietly(fs, tmp)
        raise


def transfer_rows(rows: list[dict], opener, *, retries: int, retry_wait_s: float,
                  timeout_s: float, max_redirects: int, defaults: storage.WriteOptions) -> list[dict]:
    """Carry out planned transfers; one result dict per input row."""
    handles: dict = {}
    results = []
    for row in rows:
        opts = storage.WriteOptions(
            buffer_size=int(row.get("buffer_size") or defaults.buffer_size),
            block_size=int(row.get("block_size") or defaults.block_size),
            replication=int(row.get("replication") or defaults.replication),
            storage_options=defaults.storage_options,
        )
        key = (row["output_dir"], opts.buffer_size, opts.block_size, opts.replication)
        name, url = row["file_name"], row["url"]
        res = {"status": "ok", "error_kind": None, "error": None, "bytes_written": 0,
               "attempts": 1, "final_bytes": None}
        appends = row["action"] == "resume" or (row["action"] == "create" and row.get("mode") == "resume")
        step = _append_tail if appends else partial(_write_whole, replace=row.get("mode") != "error")
        source = T.Metered(opener)
        try:
            if key not in handles:
                fs, base = storage.resolve(row["output_dir"], opts)
                fs.create_dir(base, recursive=True)
                handles[key] = (fs, base)
            fs, base = handles[key]
            try:
                res["bytes_written"], res["attempts"] = T.with_retries(
                    lambda _a: step(fs, base, name, url, source, opts, timeout_s, max_redirects),
                    retries, retry_wait_s,
                )
            finally:
                (exists, size, is_dir), = storage.stat(fs, [storage.child(base, name)])
                res["final_bytes"] = size if exists and not is_dir else None
        except Exception as e:
            error = T.as_fetch_error(e)
            res.update(status="failed", error_kind=error.kind, error=str(error), attempts=error.attempts or 1)
        if appends:
            res["bytes_written"] = max(0, (res["final_bytes"] or 0) - int(row.get("start_offset") or 0))
        res["bytes_received"] = source.received
        results.append(res)
    return results


def copy_planned(plan: DataFrame, opener=None, *, retries: int = 4, retry_wait_s: float = 1.0,
                 timeout_s: float = 60.0, max_redirects: int = T.MAX_REDIRECTS,
                 defaults: storage.WriteOptions | None = None) -> DataFrame:
    """Run the transfers of a plan; returns the plan's columns plus the
    report columns ``SINK_FIELDS``. Lazy: materialise the result once
    (``urlferry.session.materialize``), or every action copies again."""
    ship_package(plan.sparkSession)
    opener = opener or T.UrlOpener()
    defaults = defaults or storage.WriteOptions()
    out_schema = StructType(list(plan.schema.fields) + SINK_FIELDS)
    arrow_out = pa.schema([
        pa.field("status", pa.string()), pa.field("error_kind", pa.string()),
        pa.field("error", pa.string()), pa.field("bytes_written", pa.int64()),
        pa.field("attempts", pa.int32()), pa.field("final_bytes", pa.int64()),
        pa.field("bytes_received", pa.int64()),
    ])

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = batch.to_pylist()
            res = transfer_rows(rows, opener, retries=retries, retry_wait_s=retry_wait_s,
                                timeout_s=timeout_s, max_redirects=max_redirects, defaults=defaults)
            extra = pa.RecordBatch.from_pylist(res, schema=arrow_out)
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + list(extra.columns),
                names=list(batch.schema.names) + list(arrow_out.names),
            )

    return plan.mapInArrow(run, out_schema)


def read_back(df: DataFrame, dir_col: str = "output_dir", name_col: str = "file_name",
              storage_options: dict | None = None) -> DataFrame:
    """Add ``final_bytes`` and ``digest`` (lower-case hex MD5) of the file at
    ``dir_col/name_col``, read from storage; both null when no file is there."""
    ship_package(df.sparkSession)
    opts = storage.WriteOptions(storage_options=storage.session_options(df.sparkSession, storage_options))
    fields = [f for f in df.schema.fields if f.name not in ("final_bytes", "digest")]
    out_schema = StructType(fields + [StructField("final_bytes", LongType()),
                                      StructField("digest", StringType())])
    keep = [f.name for f in fields]

    def run(batches):
        handles: dict = {}
        for batch in batches:
            rows = batch.select(keep).to_pylist() if keep else [{}] * batch.num_rows
            sizes, digests = [], []
            dirs = batch.column(dir_col).to_pylist()
            names = batch.column(name_col).to_pylist()
            for d, n in zip(dirs, names):
                if d is None or n is None:
                    sizes.append(None)
                    digests.append(None)
                    continue
                if d not in handles:
                    handles[d] = storage.resolve(d, opts)
                fs, base = handles[d]
                path = storage.child(base, n)
                (exists, size, is_dir), = storage.stat(fs, [path])
                if not exists or is_dir:
                    sizes.append(None)
                    digests.append(None)
                    continue
                h = hashlib.md5()
                with fs.open_input_stream(path, compression=None) as f:
                    while True:
                        b = f.read(CHUNK)
                        if not b:
                            break
                        h.update(b)
                sizes.append(size)
                digests.append(h.hexdigest())
            for r, s, g in zip(rows, sizes, digests):
                r["final_bytes"] = s
                r["digest"] = g
            yield pa.RecordBatch.from_pylist(rows, schema=_arrow_schema(out_schema))

    return df.mapInArrow(run, out_schema)


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
