"""Packing many small files into few large ones, with an index of byte ranges."""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from urlferry.plans.spread import running_total
from urlferry.session import default_tasks, materialize, ship_package
from urlferry.sinks import storage
from urlferry.sinks.copy import CHUNK
from urlferry.sources.fetch import append_columns, arrow_schema, deal

#: Bytes of a container file, at most, unless a single file is longer.
CAPACITY = 64 << 20
DIGEST_FIELDS = [StructField("digest", StringType())]


def assign_containers(files: DataFrame, capacity: int, size_col: str = "size_bytes", order: tuple[str, ...] = ("output_dir", "file_name")) -> DataFrame:
    """``files`` with the name of each one's ``container`` and its place in it.

    Files of more than half the capacity get a container of their own. The
    others are lined up, and those that start in the same half capacity of the
    line share one: it never overflows, and the containers number at most 1
    plus twice the bytes over the capacity. Empty files, however many, lie at
    the start of the first container.
    """
    half, size = capacity // 2, F.col(size_col)
    lined = running_total(files.withColumn("small", F.when(size <= half, size).otherwise(0)), "small", order)
    name = F.when(size > half, F.concat(F.lit("large-"), F.sha2(F.concat_ws("/", *order), 256))).otherwise(
        F.concat(F.lit("pack-"), F.when(size == 0, 0).otherwise(F.floor(F.col("before") / half)).cast("string")))
    return lined.withColumn("container", name).withColumn("place", F.when(size == 0, -1).otherwise(F.col("before"))).drop("small", "before")


def pack_files(files: DataFrame, output_dir: str, *, capacity: int = CAPACITY, storage_options: dict | None = None,
               index_path: str | None = None) -> DataFrame:
    """Packs the files (output_dir, file_name, size_bytes, and other columns)
    into containers in ``output_dir`` and returns the index, stored at
    ``index_path``: the same rows with ``container``, ``offset_bytes`` and ``n_bytes``.

    Each file goes unchanged into one container; the originals stay. A task
    writes a container under a temporary name and moves it into place when it
    is whole, so a repeated task replaces its own work. A file that is absent
    or has another length than given fails the job.
    """
    spark = files.sparkSession
    ship_package(spark)
    opts = storage.WriteOptions(storage_options=storage.session_options(spark, storage_options))
    placed = materialize(assign_containers(files, capacity), "packing-plan")
    # One empty file is enough to make sure that the first container exists.
    empty = placed.where("size_bytes = 0")
    first = empty.groupBy("container").agg(F.min(F.struct("output_dir", "file_name")).alias("f"))
    filled = placed.where("size_bytes > 0").select("container", "place", "output_dir", "file_name", "size_bytes").union(
        first.select("container", F.lit(-1), "f.output_dir", "f.file_name", F.lit(0)))
    fields = [("container", pa.string()), ("output_dir", pa.string()), ("file_name", pa.string()), ("offset_bytes", pa.int64())]

    def run(batches):
        target, base = storage.resolve(output_dir, opts)
        target.create_dir(base, recursive=True)
        name = out = tmp = None
        offset = 0

        def finish():
            if out is not None:
                out.close()
                target.move(tmp, storage.child(base, name))

        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["container"] != name:
                    finish()
                    name, offset = row["container"], 0
                    tmp = storage.child(base, f".{name}.tmp-{uuid.uuid4().hex[:12]}")
                    out = target.open_output_stream(tmp, compression=None)
                rows.append({"container": name, "output_dir": row["output_dir"], "file_name": row["file_name"], "offset_bytes": offset})
                fs, folder = storage.resolve(row["output_dir"], opts)
                with fs.open_input_stream(storage.child(folder, row["file_name"]), compression=None) as held:
                    n = 0
                    while data := held.read(CHUNK):
                        out.write(data)
                        n += len(data)
                if n != row["size_bytes"]:
                    raise OSError(f"{row['file_name']} has {n} bytes, not {row['size_bytes']}")
                offset += n
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))
        finish()

    written = (
        filled.repartition(default_tasks(spark), "container").sortWithinPartitions("container", "place")
        .mapInArrow(run, "container string, output_dir string, file_name string, offset_bytes long")
    )
    written = materialize(written, "packed")
    index = placed.drop("place").join(written.drop("container"), ["output_dir", "file_name"], "left")
    index = index.withColumn("offset_bytes", F.coalesce("offset_bytes", F.lit(0))).withColumnRenamed("size_bytes", "n_bytes")
    return materialize(index, "packing-index", index_path)


def packed_digests(index: DataFrame, container_dir: str, storage_options: dict | None = None) -> DataFrame:
    """The index with ``digest``, the lower-case hex MD5 of each file's byte range, read from the containers."""
    ship_package(index.sparkSession)
    opts = storage.WriteOptions(storage_options=storage.session_options(index.sparkSession, storage_options))
    schema = arrow_schema(DIGEST_FIELDS)

    def run(batches):
        fs, base = storage.resolve(container_dir, opts)
        for batch in batches:
            rows = []
            for name, offset, left in zip(*(batch.column(c).to_pylist() for c in ("container", "offset_bytes", "n_bytes"))):
                digest = hashlib.md5()
                with fs.open_input_file(storage.child(base, name)) as f:
                    f.seek(offset)
                    while left > 0 and (data := f.read(min(CHUNK, left))):
                        digest.update(data)
                        left -= len(data)
                rows.append({"digest": digest.hexdigest()})
            yield append_columns(batch, rows, schema)

    return deal(index).mapInArrow(run, StructType(list(index.schema.fields) + DIGEST_FIELDS))
