"""Relational state through JDBC: pending ledger rows and the stored detections table.

Filters and column selections are expressed on the DataFrame, so Spark sends them to
the database (``PushedFilters``) instead of reading whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.schemas import STORED_DETECTION_COLUMNS

# Column types used when Spark creates the detections table.
DETECTION_COLUMN_TYPES = (
    "detection_id VARCHAR(50), pattern_id VARCHAR(20), action_type VARCHAR(50), "
    "customer_name VARCHAR(1000), merchant_id VARCHAR(50)"
)


def read_table_jdbc(spark: SparkSession, url: str, table: str,
                    properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def read_pending_chunks_jdbc(spark: SparkSession, url: str, table: str = "transaction_chunks",
                             properties: dict | None = None) -> DataFrame:
    """Ledger rows whose processed flag is false, filtered by the database."""
    ledger = read_table_jdbc(spark, url, table, properties)
    return ledger.filter(F.col("processed") == F.lit(False)).select("chunk_id", "s3_path", "created_at")


def append_detections_jdbc(spark: SparkSession, detections: DataFrame, url: str,
                           table: str = "pattern_detections",
                           properties: dict | None = None, batch_size: int = 1000) -> DataFrame:
    """Append detections whose id is not stored yet; returns the appended rows.

    Only the id column of the stored table is read for the anti join.
    """
    stored_ids = read_table_jdbc(spark, url, table, properties).select("detection_id")
    fresh = detections.join(stored_ids, "detection_id", "left_anti").select(*STORED_DETECTION_COLUMNS)
    (fresh.write.mode("append")
     .option("batchsize", batch_size)
     .option("createTableColumnTypes", DETECTION_COLUMN_TYPES)
     .jdbc(url, table, properties=properties or {}))
    return fresh
