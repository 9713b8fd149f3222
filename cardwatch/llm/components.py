"""Connected components of a large edge list, with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every vertex of ``edges`` (columns a, b) to the least vertex it can reach.

    Returns (vertex, component) for all vertices except those that are a component's
    least. Every pass links the neighbours of a vertex to the least of them, first the
    larger ones, then the smaller ones, so long chains halve; each pass is written to the
    shared folder. Edges with a null end and loops are ignored.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    links = edges.where("a <> b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    links.write.parquet(f"{folder}/0")
    state, step = None, 0
    while True:
        links = spark.read.parquet(f"{folder}/{step}")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
        state, step = seen, step + 1
        _shrink(links).write.parquet(f"{folder}/{step}")


def _shrink(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min("lo").alias("least"))
    larger = both.where("lo > hi").join(least, "hi").select(
        F.col("lo").alias("hi"), F.least("hi", "least").alias("lo")).distinct()
    least = larger.groupBy("hi").agg(F.min("lo").alias("least"))
    smaller = larger.join(least, "hi").where("lo <> least").select(
        F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return smaller.unionByName(least.withColumnRenamed("least", "lo")).distinct()
