"""Manifests as a table source for ``spark.read`` and ``spark.readStream``.

After ``register(spark)``, ``spark.read.format("url_manifest").load(folder)``
gives one row for each URL line of the manifests in a folder, with the length
that the URL's server advertises. As a stream, the same source follows the
folder: each file is read once, in whatever order files arrive.
"""

from __future__ import annotations

import importlib
import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from urlferry.functions.urls import can_be_fetched
from urlferry.session import ship_package
from urlferry.sinks import storage
from urlferry.sources import transport as T

SCHEMA = "manifest_path string, url string, source_bytes bigint"
ROWS = pa.schema([("manifest_path", pa.string()), ("url", pa.string()), ("source_bytes", pa.int64())])
#: Stored bytes of a manifest for each task that asks for the lengths of its URLs, and rows passed on at once.
TASK_BYTES, HELD_ROWS = 1 << 20, 1000


@dataclass
class Share(InputPartition):
    """Every ``of``-th line of a manifest, from line ``first`` on."""

    path: str
    first: int
    of: int


def clean(line: bytes) -> str:
    """A manifest line as a URL: without one leading byte-order mark and outer white space."""
    return line.decode("utf-8", "replace").removeprefix("\ufeff").strip(" \t\r\n")


class ManifestReader(DataSourceReader):
    """Reads the manifests that lie in the folder now."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.options = options  # their names count without regard to case

    def store(self) -> tuple[FileSystem, str]:
        return storage.resolve(self.options["path"], storage.WriteOptions(storage_options=self.options))

    def files(self) -> dict[str, int]:
        """Sizes of the manifests, by path; names that start with a dot or underscore are hidden."""
        fs, base = self.store()
        found = fs.get_file_info(FileSelector(base, recursive=True))
        return {f.path: f.size for f in found if f.is_file and f.path.rpartition("/")[2][0] not in "._"}

    def shares(self, files: dict[str, int]) -> list[Share]:
        of = {path: 1 + size // TASK_BYTES for path, size in sorted(files.items())}
        return [Share(path, i, n) for path, n in of.items() for i in range(n)]

    def partitions(self) -> list[Share]:
        return self.shares(self.files())

    def opener(self):
        """The transport that the option ``opener`` names as ``package.module:function``, else the standard one."""
        module, _, function = self.options.get("opener", "").partition(":")
        return getattr(importlib.import_module(module), function)(self.options) if module else T.UrlOpener()

    def length(self, opener, url: str) -> int | None:
        if not can_be_fetched(url):
            return None
        try:
            return T.probe_length(opener, url, retries=int(self.options.get("retries", 4)),
                                  retry_wait_s=float(self.options.get("retry_wait_s", 1)))[0]
        except T.FetchError:
            return None

    def read(self, partition: Share | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an empty folder
            return
        (fs, _), opener = self.store(), self.opener()
        rows = []
        with fs.open_input_stream(partition.path, compression="detect") as stream:
            for i, line in enumerate(split_lines(stream)):
                if i % partition.of == partition.first and (url := clean(line)):
                    rows.append({"manifest_path": partition.path, "url": url, "source_bytes": self.length(opener, url)})
                    if len(rows) == HELD_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema=ROWS)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=ROWS)


def split_lines(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The lines of a stream, which end at a line feed."""
    rest = b""
    while data := stream.read(chunk):
        *whole, rest = (rest + data).split(b"\n")
        yield from whole
    yield rest


class ManifestStream(ManifestReader, DataSourceStreamReader):
    """Follows the folder. A position is the number of files read so far.

    Which files these are is kept in the folder that the option ``positions``
    names, one small file for each portion of new manifests, so that the stream
    goes on where it stopped and a batch that is repeated reads the same files.
    """

    def log(self) -> tuple[FileSystem, str]:
        return storage.resolve(self.options["positions"], storage.WriteOptions(storage_options=self.options))

    def known(self) -> list[tuple[str, int]]:
        """The files found so far, in the order of their numbers."""
        fs, base = self.log()
        found: list[tuple[str, int]] = []
        for info in sorted(fs.get_file_info(FileSelector(base, allow_not_found=True)), key=lambda f: f.path):
            if info.path.endswith(".json"):
                with fs.open_input_stream(info.path, compression=None) as f:
                    found += map(tuple, json.loads(f.read()))
        return found

    def initialOffset(self) -> dict:
        return {"files": 0}

    def latestOffset(self) -> dict:
        known, files = self.known(), self.files()
        new = sorted(files.items() - {(path, files.get(path)) for path, _ in known})
        if new:
            fs, base = self.log()
            fs.create_dir(base, recursive=True)
            tmp = f"{base}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(tmp, compression=None) as f:
                f.write(json.dumps(new).encode())
            fs.move(tmp, f"{base}/{len(known):012d}.json")
        return {"files": len(known) + len(new)}

    def partitions(self, start: dict, end: dict) -> list[Share]:
        return self.shares(dict(self.known()[start["files"]:end["files"]]))


class ManifestSource(DataSource):
    """The source ``url_manifest``: manifest_path, url (the clean line, valid
    or not) and source_bytes (null for invalid URLs and those not served).

    Options: ``path``, the folder; ``positions``, for streams; ``opener``,
    ``retries`` and ``retry_wait_s`` for requests; all others are storage
    settings. Manifests must appear whole, as files that are moved in do.
    """

    @classmethod
    def name(cls) -> str:
        return "url_manifest"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ManifestReader:
        return ManifestReader(self.options)

    def streamReader(self, schema) -> ManifestStream:
        if "positions" not in self.options:
            raise ValueError("a stream of manifests needs the option 'positions', a folder to keep its place in")
        return ManifestStream(self.options)


def register(spark: SparkSession) -> None:
    """Makes the source known to a session by its name.

    Spark hands files that were shipped with a session to the tasks of batch
    reads only, so streams need this package installed on every machine.
    """
    ship_package(spark)
    spark.dataSource.register(ManifestSource)
