"""Audits of the feed and of stored detections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.shares import shared_out
from cardwatch.schemas import FEED_COLUMNS


def chunk_quality_report(chunked: DataFrame) -> DataFrame:
    """Per chunk: rows, unusable or incomplete rows, distinct merchants and customers, seq range."""
    missing_amount = F.col("amount").isNull() | F.isnan("amount")
    return chunked.groupBy("chunk_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("merchant").isNull()).alias("rejected_rows"),
        F.count_if(F.col("customer").isNull()).alias("null_customer_rows"),
        F.count_if(missing_amount).alias("missing_amount_rows"),
        F.count_distinct("merchant").alias("merchants"),
        F.count_distinct("customer").alias("customers"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Groups of feed rows equal in all ten feed columns (null = null, NaN = NaN).

    Grouping keeps partial aggregates map-side, so a group of many copies is combined
    before the shuffle rather than sent whole to one task. They hold a task's distinct rows in
    memory, so the feed is first dealt out in shares of bounded length.
    """
    return (
        shared_out(feed).groupBy(*FEED_COLUMNS)
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("copies"),
        )
        .filter(F.col("copies") >= 2)
        .select("first_seq", "last_seq", "copies")
    )


DETECTION_CONTENT = [
    "y_start_time", "detection_time", "pattern_id", "action_type", "customer_name", "merchant_id",
]


def duplicate_stored_detections(stored: DataFrame) -> DataFrame:
    """Stored detections equal in their six content columns but stored under several ids."""
    return (
        stored.groupBy(*DETECTION_CONTENT)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("detection_id")).alias("detection_ids"),
        )
        .filter(F.col("copies") >= 2)
    )
