"""Session-level helpers: shared scratch storage, materialisation, workers.

Copy jobs have side effects inside ``mapInArrow``: every Spark action over an
unmaterialised plan would run the downloads again. ``materialize`` writes a
DataFrame once to Parquet under the cluster's shared checkpoint folder and
reads it back, which also cuts lineage. It never uses ``localCheckpoint``
(lost with its executor) or ``cache`` (may recompute).
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()
_LOCK = threading.Lock()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; copy jobs need a shared folder "
                "to materialise their plans and reports"
            )
        # A single-machine session: its own disk is the shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="urlferry-ckpt-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the scratch root for one materialised table."""
    return f"{scratch_root(spark)}/urlferry/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Run ``df`` exactly once into Parquet and return the stored table."""
    spark = df.sparkSession
    target = path or scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def ship_package(spark: SparkSession) -> None:
    """Make ``urlferry`` importable on Python workers, once per session.

    Workers do not see the driver's ``sys.path``; ``addPyFile`` ships a zip
    of the package with the job. The zip is built on the driver and Spark's
    file server distributes it.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="urlferry-pkg-")
        zpath = os.path.join(out_dir, "urlferry.zip")
        with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
            for root, dirs, files in os.walk(pkg_dir):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(root, f)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        z.write(full, rel)
        sc.addPyFile(zpath)
        _SHIPPED.add(key)


def default_tasks(spark: SparkSession, factor: int = 4) -> int:
    """A bounded default task count: a few tasks per core of the cluster."""
    return max(1, factor * spark.sparkContext.defaultParallelism)
