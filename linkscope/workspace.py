"""Where jobs keep intermediate tables, models and stream checkpoints.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
so that a lost executor never loses a materialized stage. Only a local-mode
session (tests, a laptop) without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"
_COMPLETE = "_COMPLETE"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="linkscope-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's output."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _file_system(spark, path)
    return fs.exists(p)


def new_version(path: str) -> str:
    """Where to write the next version of what is stored at ``path``; later versions sort last."""
    return os.path.join(path, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def mark_complete(spark: SparkSession, version: str) -> None:
    """Makes a fully written version the one in use; until then readers see the one before."""
    mark, fs = _file_system(spark, os.path.join(version, _COMPLETE))
    fs.create(mark).close()


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Path of the latest complete version stored at ``path``; None without one."""
    p, fs = _file_system(spark, path)
    names = sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True) if fs.exists(p) else []
    found = (os.path.join(path, n) for n in names)
    return next((v for v in found if path_exists(spark, os.path.join(v, _COMPLETE))), None)


def latest_versions(spark: SparkSession, folder: str) -> list[str]:
    """Path of the latest complete version of everything stored under ``folder``."""
    p, fs = _file_system(spark, folder)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
    found = (latest_version(spark, os.path.join(folder, n)) for n in names)
    return [v for v in found if v is not None]
