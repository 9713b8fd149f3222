"""Running sums per key along an ordered index, split so no key lands on one task whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import new_work_dir


def running_sum(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                out_col: str, block: int = 4096) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows of the same keys with
    ``order_col`` at or before this row's (``order_col`` unique within a key).

    The index is cut into blocks of ``block`` values. Sums are taken inside each
    (key, block) and, on the much smaller table of block totals, across blocks; so a
    key present at every index value is spread over many window partitions.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
    inside = Window.partitionBy(*keys, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = blocked.groupBy(*keys, "_block").agg(F.sum(value_col).alias("_block_total"))
    before = totals.select(
        *keys,
        "_block",
        F.sum("_block_total").over(
            Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_before"),
    )
    return (
        blocked.withColumn("_inside", F.sum(value_col).over(inside))
        .join(before, [*keys, "_block"], "left")
        .withColumn(out_col, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_inside")).cast("bigint"))
        .drop("_block", "_inside", "_before")
    )


def sum_before(rows: DataFrame, keys: list[str], order: list[Column], size: Column,
               out_col: str, any_size: bool = False) -> DataFrame:
    """Add ``out_col`` = sum of ``size`` over the rows of equal keys that stand earlier in
    ``order`` (no ties within a key).

    By default each key is sorted in a window of its own. With ``any_size`` a key may hold
    more rows than one task can sort: the rows are sorted into ranges of near equal length,
    which cut large keys, and stored once, which fixes the ranges. Sums are taken inside
    each range; a small table of one row per key and range gives what lies before it.
    """
    unbounded = Window.unboundedPreceding
    if not any_size:
        earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(unbounded, -1)
        return rows.withColumn(out_col, F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    spark = rows.sparkSession
    folder = new_work_dir(spark, "sorted-ranges")
    ranged = rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(folder)
    stored = spark.read.schema(ranged.schema).parquet(folder)
    cut = ["_range", *keys]
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(unbounded, -1)
    offsets = stored.groupBy(*cut).agg(F.sum(size).alias("_size")).select(
        *[F.col(c).alias(f"_of_{c}") for c in cut],
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*cut).orderBy(*order).rowsBetween(unbounded, -1)
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in cut]
    return (
        stored.withColumn(out_col, F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(offsets, same)
        .withColumn(out_col, F.col(out_col) + F.col("_offset"))
        .drop("_range", "_offset", *[f"_of_{c}" for c in cut])
    )
