"""Destination storage as seen from a task: one file-system handle per
partition, resolved from the output directory and the write options.

Names are appended to the resolved directory as plain text, never parsed as
URIs, because file names may hold '?', '#', '%' or ':'.
"""

from __future__ import annotations

import errno
import importlib
import re
import urllib.parse
from dataclasses import dataclass, field
from xml.etree import ElementTree

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

#: Scheme, authority and path of a URI.
URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(.*)", re.DOTALL)


@dataclass(frozen=True)
class WriteOptions:
    """How files are written. ``buffer_size`` applies to every stream;
    ``block_size`` and ``replication`` to files created on HDFS.
    ``storage_options`` are the settings of the file system (``extra_conf``
    on HDFS, where a null setting is left out), or a PyArrow file system to
    use for every directory."""

    buffer_size: int = 16384
    block_size: int = 67108864
    replication: int = 2
    storage_options: dict | pafs.FileSystem = field(default_factory=dict)


def session_options(spark: SparkSession, given: dict | pafs.FileSystem | None) -> dict | pafs.FileSystem:
    """All storage settings of the session, as its own readers and writers see
    them, below the given ones. Values go to the tasks unchanged."""
    if isinstance(given, pafs.FileSystem):
        return given
    out = spark._jvm.java.io.StringWriter()
    spark._jsparkSession.sessionState().newHadoopConf().writeXml(out)
    entries = ElementTree.fromstring(out.toString()).iter("property")
    return {e.findtext("name"): e.findtext("value") for e in entries} | (given or {})


def split_uri(location: str, default: str) -> tuple[str, str, str]:
    """(scheme, authority, path) of a URI, or of a plain path in the ``default`` store."""
    m = URI.match(location)
    if m is None:
        scheme, authority, _ = split_uri(default, "file:///")
        return scheme, authority, location
    scheme = m[1].lower()
    return scheme, m[2] or "", urllib.parse.unquote(m[3]) if scheme == "file" else m[3]


def mounted(settings: dict, table: str, path: str) -> str | None:
    """Where a path of a mount table (``viewfs:``) lies: below the target of the longest link that fits, or of the fallback."""
    prefix = f"fs.viewfs.mounttable.{table or 'default'}.link"
    links = {k.removeprefix(prefix + "."): v for k, v in settings.items() if k.startswith(prefix + ".")}
    fits = [link for link in links if f"{path}/".startswith(link.rstrip("/") + "/")]
    if fits:
        link = max(fits, key=len)
        return links[link].rstrip("/") + path[len(link.rstrip("/")):]
    fallback = settings.get(prefix + "Fallback")
    return fallback and fallback.rstrip("/") + path


def s3_arguments(settings: dict) -> dict:
    """PyArrow's arguments for the ``fs.s3a.`` settings that have a value."""
    found = {name: settings.get("fs.s3a." + key) for name, key in (
        ("access_key", "access.key"), ("secret_key", "secret.key"), ("session_token", "session.token"),
        ("region", "endpoint.region"), ("endpoint_override", "endpoint"))}
    found = {k: v for k, v in found.items() if v}
    if "://" in found.get("endpoint_override", ""):
        found["scheme"], _, found["endpoint_override"] = found["endpoint_override"].partition("://")
    return found


def resolve(output_dir: str, options: WriteOptions) -> tuple[pafs.FileSystem, str]:
    """(file system, base path) of an output directory: a URI, or a plain path
    in the default store that the settings name, else on the local disk.

    Mount tables are followed to the store behind them. The setting
    ``fs.<scheme>.store`` names what serves a scheme: a PyArrow file system, or
    ``package.module:function`` for a function that takes all settings and
    returns one.
    """
    settings = options.storage_options
    if isinstance(settings, pafs.FileSystem):
        return settings, output_dir.rstrip("/") or "/"
    scheme, authority, path = split_uri(output_dir, settings.get("fs.defaultFS") or "file:///")
    path = path.rstrip("/") or "/"
    if store := settings.get(f"fs.{scheme}.store"):
        if isinstance(store, str):
            module, _, function = store.partition(":")
            store = getattr(importlib.import_module(module), function)(settings)
        return store, path
    if scheme == "viewfs" and (target := mounted(settings, authority, path)):
        return resolve(target, options)
    if scheme == "file":
        return pafs.LocalFileSystem(), path
    if scheme in ("hdfs", "viewfs"):
        host, _, port = authority.partition(":")
        fs = pafs.HadoopFileSystem(
            f"{scheme}://{host}" if host else "default", int(port or 0),
            replication=options.replication, buffer_size=options.buffer_size, default_block_size=options.block_size,
            extra_conf={k: v for k, v in settings.items() if isinstance(v, str)} or None,
        )
        return fs, path
    if scheme in ("s3", "s3a", "s3n"):
        return pafs.S3FileSystem(**s3_arguments(settings)), authority + path.rstrip("/")
    fs, root = pafs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return fs, (root.rstrip("/") + path).rstrip("/") or "/"


def child(base: str, name: str) -> str:
    """Path of an entry of a directory: the name appended as plain text."""
    return f"{base}/{name}"


def _one(info) -> tuple[bool, int | None, bool | None]:
    if info.type == pafs.FileType.NotFound:
        return (False, None, None)
    if info.type == pafs.FileType.Directory:
        return (True, 0, True)
    return (True, int(info.size or 0), False)


def stat(fs: pafs.FileSystem, paths: list[str]) -> list[tuple[bool | None, int | None, bool | None]]:
    """(exists, size, is_dir) of many paths in one batched call. When the
    batch fails, paths are looked up one by one; all three are null for a name
    that is too long for the file system."""
    try:
        return [_one(info) for info in fs.get_file_info(paths)]
    except OSError:
        pass
    out = []
    for p in paths:
        try:
            out.append(_one(fs.get_file_info(p)))
        except OSError as e:
            if errno.ENAMETOOLONG in (getattr(e, "errno", None),) or "name too long" in str(e).lower():
                out.append((None, None, None))
            else:
                raise
    return out


def supports_append(fs: pafs.FileSystem) -> bool:
    """Local and HDFS storage can append and rename atomically; object
    stores cannot, so a resume there rewrites the whole file."""
    return fs.type_name.removeprefix("py::") in ("local", "hdfs")
