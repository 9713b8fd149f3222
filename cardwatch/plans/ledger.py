"""Jobs over the chunk ledger, the published chunk objects and stored detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timestamps import zoned_text
from cardwatch.operators import audit, ledger
from cardwatch.sources.tables import read_table


def pending_chunk_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the unprocessed chunk backlog."""
    return ledger.pending_chunk_count(read_table(spark, tables_dir, "chunk_ledger"))


def pending_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unprocessed chunks, oldest first."""
    return ledger.pending_chunks(read_table(spark, tables_dir, "chunk_ledger"))


def new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published objects not yet recorded as processed."""
    return ledger.new_files(read_table(spark, tables_dir, "chunk_objects").select(
        "key", "size_bytes", "last_modified"), read_table(spark, tables_dir, "chunk_ledger"))


def ledger_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and ledger rows classified as matched, unregistered, missing or pathless."""
    return ledger.ledger_reconcile(
        read_table(spark, tables_dir, "chunk_objects").select("key", "size_bytes"),
        read_table(spark, tables_dir, "chunk_ledger"),
    )


def zoned_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored detection instants rendered as India Standard Time text."""
    stored = read_table(spark, tables_dir, "pattern_detections")
    return stored.select(
        "detection_id",
        zoned_text(F.col("y_start_time")).alias("y_start_text"),
        zoned_text(F.col("detection_time")).alias("detection_text"),
    )


def duplicate_stored_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections stored more than once under different ids."""
    return audit.duplicate_stored_detections(read_table(spark, tables_dir, "pattern_detections"))
