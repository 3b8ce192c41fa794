"""Where jobs keep their durable files.

Batch jobs write report folders and staging tables, streaming queries keep
checkpoints, and iterative operators cut lineage with ``checkpoint()``.  All of
that must live on storage every executor can reach.  The cluster names that
place in ``spark.checkpoint.dir``; this module reads it from the session.  Only
a local-mode session without the setting (tests, a laptop) keeps
them in a folder of its own under the warehouse.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the session has it (and registers it
    as the checkpoint directory), else a checkpoint directory already set on
    the context.  A local-mode session without either uses a folder
    under its warehouse.  On a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    app = sc.applicationId
    if app in _LOCAL_FOLDERS:
        return _LOCAL_FOLDERS[app]
    current = sc.getCheckpointDir()
    if current:
        folder = current.removeprefix("file:")
    elif _is_local(spark):
        folder = os.path.join(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"), "_shared", app)
        sc.setCheckpointDir(folder)
    else:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
    _LOCAL_FOLDERS[app] = folder
    return folder


def job_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Stable folder for a named job (and input location) under the shared folder.

    Reruns of the same job over the same input resolve to the same folder,
    which is what lets a rerun overwrite its outputs and a restarted stream
    find its checkpoint.
    """
    if source is not None:
        name = f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"
    return os.path.join(shared_dir(spark), "jobs", name)


def run_dir(spark: SparkSession, name: str) -> str:
    """Name of a fresh folder for one run of a job, never used again."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; storage errors are raised, not taken for a missing path."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
