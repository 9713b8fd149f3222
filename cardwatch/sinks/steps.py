"""Results stored once, so that a job that was stopped goes on where it ended.

Every attempt writes a folder of its own. Spark marks a finished write with a ``_SUCCESS``
file; an attempt without one is passed over by readers and never touched again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import new_version


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder, files = _file_system(spark, path)
    return files.exists(folder)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, ascending; none if it does not exist."""
    folder, files = _file_system(spark, path)
    if not files.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory())


def finished_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished attempt under ``path``, if there is one."""
    for name in reversed(folder_names(spark, path)):
        mark, files = _file_system(spark, f"{path}/{name}/_SUCCESS")
        if files.exists(mark):
            return f"{path}/{name}"
    return None


def newest_finished(spark: SparkSession, path: str) -> DataFrame | None:
    """The result that the newest finished attempt stored under ``path``, if there is one."""
    found = finished_path(spark, path)
    return found and spark.read.parquet(found)


def stored_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The result stored under ``path``; made and stored first if no attempt finished it."""
    found = finished_path(spark, path)
    if found is None:
        made = make()
        found = new_version(path)
        made.write.parquet(found)
    return spark.read.parquet(found)
