"""Where jobs keep shared intermediate data.

Jobs that must cut lineage or stage files use the shared folder the cluster names in
``spark.checkpoint.dir``. On a local master with no such setting (tests, a laptop) a
fresh folder under the system temp directory is registered instead; on a cluster the
setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering one on a local master if unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/cardwatch/{name}-{uuid.uuid4().hex[:12]}"


def new_version(path: str) -> str:
    """A new folder under ``path`` for one complete result; the newest has the last name.

    Earlier versions stay for jobs that still read them, and none of their files can be
    taken for part of the new result.
    """
    return f"{path}/version-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) through the Hadoop file system of the path, so a
    streaming source can watch it before the first file arrives."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
