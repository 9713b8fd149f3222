"""Feed order and chunks.

A chunk is a run of ``chunk_size`` consecutive feed rows in ``seq`` order. Positions are
computed without a global sort on one task: rows are cut into ``seq`` ranges of bounded
size, each range is numbered on its own, and the ranges' running sizes are added on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import new_work_dir

# Largest number of ranges whose offsets are broadcast to the feed rows; above it
# the offsets table is joined with a shuffle instead.
MAX_BROADCAST_RANGES = 1_000_000


def feed_positions(feed: DataFrame, order_col: str = "seq", rows_per_range: int = 1 << 20,
                   position_col: str = "position") -> DataFrame:
    """Add the 0-based rank of each row by ``order_col`` (unique, never null).

    One small aggregate (min, max, count of ``order_col``) comes first. When the keys
    fill lo..hi without gaps, the rank is the key minus lo and nothing is shuffled.

    Otherwise the rows are range-partitioned by key, so every range holds about
    ``count / ranges`` rows however the keys are spread, and stored once in the shared
    folder, which fixes the ranges. Each is numbered in its own window and the running
    sizes of the ranges before it are added.
    There are about ``count / rows_per_range`` ranges, at least two per core; that
    number bounds the offsets table, which is broadcast.
    """
    bounds = feed.agg(
        F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if bounds is None or not bounds["n"]:
        return feed.withColumn(position_col, F.lit(None).cast("bigint"))
    lo, hi, n = int(bounds["lo"]), int(bounds["hi"]), int(bounds["n"])
    if hi - lo + 1 == n:
        return feed.withColumn(position_col, (F.col(order_col) - F.lit(lo)).cast("bigint"))
    return number_rows(feed, [F.col(order_col)], n, rows_per_range, position_col)


def number_rows(rows: DataFrame, order: list[Column], count: int, rows_per_range: int = 1 << 20,
                position_col: str = "position") -> DataFrame:
    """Add the 0-based rank of each of ``count`` rows in ``order`` (no ties), by the ranges
    that ``feed_positions`` describes."""
    spark = rows.sparkSession
    ranges = max(1, min(count, max(-(-count // rows_per_range), 2 * spark.sparkContext.defaultParallelism)))
    folder = new_work_dir(spark, "feed-ranges")
    rows.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()) \
        .write.parquet(folder)
    keyed = spark.read.parquet(folder)
    sizes = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per non-empty range: at most ``ranges`` rows.
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    if ranges <= MAX_BROADCAST_RANGES:
        offsets = F.broadcast(offsets)
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (
        keyed.join(offsets, "_range")
        .withColumn(position_col, (F.col("_offset") + within).cast("bigint"))
        .drop("_range", "_offset")
    )


def assign_chunks(feed: DataFrame, chunk_size: int, order_col: str = "seq") -> DataFrame:
    """Add ``chunk_id`` = floor(position / chunk_size), counting every row of the feed."""
    if chunk_size < 1:
        raise ValueError("chunk_size must be positive")
    return (
        feed_positions(feed, order_col, position_col="_position")
        .withColumn("chunk_id", F.floor(F.col("_position") / F.lit(chunk_size)).cast("bigint"))
        .drop("_position")
    )


def single_chunk(feed: DataFrame) -> DataFrame:
    """Treat the whole feed as chunk 0, for whole-history answers."""
    return feed.withColumn("chunk_id", F.lit(0).cast("bigint"))


def usable_rows(chunked: DataFrame) -> DataFrame:
    """Rows the rules read: those with a merchant key. Chunk ids were set before this."""
    return chunked.filter(F.col("merchant").isNotNull())


def rejected_rows(chunked: DataFrame) -> DataFrame:
    """Rows the rules cannot use, because their merchant key is null."""
    return chunked.filter(F.col("merchant").isNull())
