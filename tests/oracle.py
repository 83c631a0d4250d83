"""Compare a Spark result with a DuckDB statement over the same Parquet
tables, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, tables_dir: str, sql: str) -> int:
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    ocols, orows = duck_rows(tables_dir, sql)
    assert cols == ocols
    want = sorted((tuple(_norm(x) for x in r) for r in orows), key=repr)
    if got != want:
        sg, sw = set(got), set(want)
        raise AssertionError(
            f"{len(got)} vs {len(want)} rows; only in Spark: {sorted(sg - sw, key=repr)[:3]}; "
            f"only in DuckDB: {sorted(sw - sg, key=repr)[:3]}"
        )
    return len(got)
