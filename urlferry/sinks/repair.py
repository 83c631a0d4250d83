"""Finding and repairing files that a faulty resume has damaged.

Some tools resume a download by adding the whole source after the part already
held. The result is longer than its source, so a resume by length takes it for
complete. ``repair_files`` compares each file with its source in one pass and
constant memory, and rewrites the damaged ones from the bytes they already hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from urlferry.session import materialize, ship_package
from urlferry.sinks import storage
from urlferry.sinks.copy import CHUNK, replace_file
from urlferry.sources import transport as T
from urlferry.sources.fetch import append_columns, arrow_schema, deal

COMPLETE, PARTIAL, DAMAGED, FOREIGN = "complete", "partial", "damaged", "foreign"
REPAIR_FIELDS = [
    StructField("state", StringType()),
    StructField("bytes_before", LongType()),
    StructField("error_kind", StringType()),
]


def _exactly(stream, n: int) -> bytes:
    """The next ``n`` bytes of a stream, fewer only at its end."""
    parts = []
    while n > 0 and (data := stream.read(n)):
        parts.append(data)
        n -= len(data)
    return b"".join(parts)


def _length(opener, url: str, timeout: float, max_redirects: int) -> int:
    """The length of a source that doesn't tell it, found by reading it."""
    resp, n = T.open_following(opener, url, 0, timeout, max_redirects), 0
    while data := resp.read(CHUNK):
        n += len(data)
    resp.close()
    return n


def compare_with_source(fs, path: str, size: int, opener, url: str, timeout: float = 60.0,
                        max_redirects: int = T.MAX_REDIRECTS) -> tuple[str, int]:
    """What a file of ``size`` bytes holds of its source: 'complete', 'partial'
    (a shorter prefix, also none of it), 'damaged' (a shorter prefix, then the
    whole source) or 'foreign'; and how many bytes it is longer.

    The lengths leave one way to be damaged, so the source is read once, beside
    one place in the file or two.
    """
    resp = T.open_following(opener, url, 0, timeout, max_redirects)
    total = resp.length if resp.length is not None else _length(opener, url, timeout, max_redirects)
    before = size - total  # bytes that a damaged file holds before the whole source
    try:
        if before > 0 and before >= total:
            return FOREIGN, before
        with fs.open_input_stream(path, compression=None) as front, fs.open_input_file(path) as back:
            if before > 0:
                back.seek(before)
            at, shared = 0, before if before > 0 else min(size, total)
            while at < (total if before > 0 else shared):
                data = _exactly(resp, min(CHUNK, total - at))
                if not data:
                    raise T.FetchError(T.SHORT_READ, f"got {at} of {total} bytes")
                part = data[:max(0, shared - at)]
                if _exactly(front, len(part)) != part or before > 0 and _exactly(back, len(data)) != data:
                    return FOREIGN, before
                at += len(data)
        return DAMAGED if before > 0 else COMPLETE if before == 0 else PARTIAL, before
    finally:
        resp.close()


def repair_files(df: DataFrame, opener=None, *, dir_col: str = "output_dir", name_col: str = "file_name", url_col: str = "url",
                 storage_options: dict | None = None, dry_run: bool = False, retries: int = 4, retry_wait_s: float = 1.0,
                 timeout_s: float = 60.0, max_redirects: int = T.MAX_REDIRECTS) -> DataFrame:
    """Compares the file ``dir_col/name_col`` of every row with what its URL
    serves, repairs the damaged ones, and returns the rows with ``state`` and
    ``bytes_before``, stored once.

    A damaged file is replaced by a finished one, made from its own last bytes
    without a download; all others stay as they are. Both columns are null
    where there is no file. Where the source can't be read, ``state`` is null
    and ``error_kind`` says why. With ``dry_run`` nothing is changed.
    """
    spark = df.sparkSession
    ship_package(spark)
    opener = opener or T.UrlOpener()
    opts = storage.WriteOptions(storage_options=storage.session_options(spark, storage_options))
    schema = arrow_schema(REPAIR_FIELDS)

    def look(handles: dict, folder: str | None, name: str | None, url: str) -> dict:
        row = {"state": None, "bytes_before": None, "error_kind": None}
        if folder is None or name is None:
            return row
        if folder not in handles:
            handles[folder] = storage.resolve(folder, opts)
        fs, base = handles[folder]
        path = storage.child(base, name)
        (exists, size, is_dir), = storage.stat(fs, [path])
        if not exists or is_dir:
            return row
        row["bytes_before"] = size
        try:
            (row["state"], before), _ = T.with_retries(
                lambda _: compare_with_source(fs, path, size, opener, url, timeout_s, max_redirects), retries, retry_wait_s)
            if row["state"] == DAMAGED and not dry_run:
                with fs.open_input_file(path) as held:
                    held.seek(before)
                    replace_file(fs, base, name, held, opts, size - before)
        except Exception as e:
            row["error_kind"] = T.as_fetch_error(e).kind
        return row

    def run(batches):
        handles: dict = {}
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in (dir_col, name_col, url_col)))
            yield append_columns(batch, [look(handles, *place) for place in places], schema)

    return materialize(deal(df).mapInArrow(run, StructType(list(df.schema.fields) + REPAIR_FIELDS)), "repairs")
