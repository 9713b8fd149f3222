"""Reading the stored tables of a deployment: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
