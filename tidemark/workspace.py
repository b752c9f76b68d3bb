"""Where jobs keep their checkpoints, staged inputs and output tables.

Streaming checkpoints and intermediate tables must live in storage that every
executor and the driver can reach, and that survives the loss of any one of
them. A cluster names that folder in ``spark.checkpoint.dir``; every job here
reads it from the session and makes its own fresh sub-folder in it, so that
two runs never share state by accident.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, as set on the session.

    In local mode, where driver and executors share one machine, a session
    without the setting gets a fresh local folder; on a cluster the setting
    is required.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share "
            "(for example an HDFS or object-store path) before running jobs "
            "that keep checkpoints or write intermediate tables."
        )
    return str(path).rstrip("/")


def unique_name(label: str) -> str:
    """``label`` with a random suffix, for a folder no earlier run has used."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """Return a new, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tidemark/{unique_name(label)}"


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run.

    Only for scratch folders named by :func:`unique_name`; never for a path
    that came from an argument, a setting or the data.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Operators that run Python on executors (pandas functions, the replay
    source, the print sink) pickle references to functions of this package.
    The package is zipped once per application and added with
    ``addPyFile``, as ``--py-files`` would do at submit time.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tidemark-pkg-"), "tidemark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
