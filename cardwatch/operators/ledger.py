"""The chunk ledger (work queue) and the listing of published chunk objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.chunking import number_rows


def pending_chunks(ledger: DataFrame) -> DataFrame:
    """Unprocessed ledger rows, numbered oldest first (null times last, ties by chunk_id).

    The backlog is cut into ranges of that order, each of which is numbered on its own.
    """
    pending = ledger.filter(F.col("processed") == F.lit(False)).select("chunk_id", "s3_path", "created_at")
    order = [F.col("created_at").asc_nulls_last(), F.col("chunk_id").asc()]
    return number_rows(pending, order, pending.count()).select(
        "chunk_id", "s3_path", "created_at", (F.col("position") + 1).alias("position"))


def pending_chunk_count(ledger: DataFrame) -> DataFrame:
    """One row: the number of ledger rows whose processed flag is false."""
    return ledger.agg(F.count_if(F.col("processed") == F.lit(False)).alias("pending"))


def new_files(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Objects whose key is the path of no processed ledger row."""
    done = ledger.filter(F.col("processed") == F.lit(True)).select(F.col("s3_path").alias("key"))
    return objects.join(done, "key", "left_anti").select("key", "size_bytes", "last_modified")


def ledger_reconcile(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Match objects and ledger rows on key = s3_path and classify each side."""
    o = objects.select("key", "size_bytes", F.lit(True).alias("_object"))
    lg = ledger.select("chunk_id", "s3_path", "processed", F.lit(True).alias("_ledger"))
    joined = o.join(lg, o["key"] == lg["s3_path"], "full_outer")
    status = (
        F.when(F.col("_object") & F.col("_ledger"), "matched")
        .when(F.col("_object"), "unregistered")
        .when(F.col("s3_path").isNull(), "no_path")
        .otherwise("missing_object")
    )
    return joined.select(
        F.coalesce(F.col("key"), F.col("s3_path")).alias("key"),
        "chunk_id",
        status.alias("status"),
        "processed",
        "size_bytes",
    )


def chunk_name(key: F.Column, prefix: str = "input-chunks/") -> F.Column:
    """Chunk id of an object key: the key without its folder prefix and '.csv' suffix."""
    stripped = F.when(
        key.startswith(prefix), F.substring(key, len(prefix) + 1, 1 << 30)
    ).otherwise(key)
    return F.regexp_replace(stripped, "[.]csv$", "")


def ledger_after_consumption(ledger: DataFrame, listing: DataFrame, handled: DataFrame,
                             now: F.Column, prefix: str = "input-chunks/") -> DataFrame:
    """The ledger once the consumer has handled files.

    listing: (key) of the published objects; handled: (key) of files the consumer logged
    as done, usable or not.
    Objects get a ledger row if they have none (chunk_id from the key, created_at
    ``now``); rows of handled objects are marked processed; ledger rows naming no
    object keep their values.
    """
    done = handled.select("key").distinct().withColumn("_done", F.lit(True))
    objects = listing.select("key").join(done, "key", "left")
    joined = ledger.join(objects, ledger["s3_path"] == objects["key"], "full_outer")
    return joined.select(
        F.coalesce(F.col("chunk_id"), chunk_name(F.col("key"), prefix)).alias("chunk_id"),
        F.coalesce(F.col("key"), F.col("s3_path")).alias("s3_path"),
        F.when(F.col("key").isNotNull() & F.col("_done"), F.lit(True))
        .when(F.col("chunk_id").isNull(), F.lit(False))
        .otherwise(F.col("processed")).alias("processed"),
        F.coalesce(F.col("created_at"), now).alias("created_at"),
    )
