"""Cumulative state tables: merchant totals, pair statistics and their maintenance.

Merchant totals are kept as counts per (chunk, merchant). Rewriting a chunk's counts
replaces them, so a replayed chunk is never added twice; totals are sums over the
stored counts, optionally on top of a compacted base table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.money import cents_to_decimal, rounded_mean_cents, to_cents
from cardwatch.operators.stats import merchant_counts


def chunk_merchant_counts(rows: DataFrame) -> DataFrame:
    """(chunk_id, merchant_id, chunk_count): the per-chunk state rows."""
    return merchant_counts(rows).select(
        "chunk_id", F.col("merchant").alias("merchant_id"), F.col("count").alias("chunk_count")
    )


def merchant_stats_upsert(stored: DataFrame, counts: DataFrame, now: F.Column) -> DataFrame:
    """Merge per-chunk counts (chunk_id, merchant_id, chunk_count) into stored totals.

    One row per merchant stored or counted: stored total (null as 0) plus its counts;
    gender counters keep their stored values (0 for a new merchant); last_updated is
    ``now`` for merchants with counts, else the stored value. Counts are deduplicated
    by (chunk_id, merchant_id) first, so applying the same chunks again changes nothing.
    """
    delta = (
        counts.dropDuplicates(["chunk_id", "merchant_id"])
        .groupBy("merchant_id")
        .agg(F.sum("chunk_count").alias("_delta"))
    )
    merged = stored.join(delta, "merchant_id", "full_outer")
    return merged.select(
        "merchant_id",
        (F.coalesce("total_transactions", F.lit(0)) + F.coalesce("_delta", F.lit(0)))
        .cast("bigint").alias("total_transactions"),
        F.coalesce("male_customers", F.lit(0)).cast("int").alias("male_customers"),
        F.coalesce("female_customers", F.lit(0)).cast("int").alias("female_customers"),
        F.when(F.col("_delta").isNotNull(), now).otherwise(F.col("last_updated"))
        .alias("last_updated"),
    )


def compact_merchant_counts(counts: DataFrame, through_chunk: int) -> DataFrame:
    """Fold counts of chunks 0 .. through_chunk into (merchant_id, through_chunk, total)."""
    return (
        counts.filter(F.col("chunk_id") <= F.lit(through_chunk))
        .groupBy("merchant_id")
        .agg(F.sum("chunk_count").cast("bigint").alias("total_transactions"))
        .select("merchant_id", F.lit(through_chunk).cast("bigint").alias("through_chunk"),
                "total_transactions")
    )


def totals_after_compaction(base: DataFrame, counts: DataFrame) -> DataFrame:
    """Running totals for chunks after a compacted base: (chunk_id, merchant_id, total)."""
    from cardwatch.operators.prefix import running_sum

    through = base.agg(F.max("through_chunk")).first()[0]
    later = counts if through is None else counts.filter(F.col("chunk_id") > F.lit(through))
    running = running_sum(later, ["merchant_id"], "chunk_id", "chunk_count", "_later")
    return (
        running.join(base.select("merchant_id", F.col("total_transactions").alias("_base")),
                     "merchant_id", "left")
        .select(
            "chunk_id", "merchant_id", "chunk_count",
            (F.coalesce("_base", F.lit(0)) + F.col("_later")).cast("bigint").alias("total_transactions"),
        )
    )


def pair_partials(rows: DataFrame) -> DataFrame:
    """(customer_name, merchant_id, rows, cents, priced) partial sums of pair statistics.

    Partials add up, so streaming and batch runs fold them the same way.
    """
    cents = to_cents(F.col("amount"))
    return (
        rows.filter(F.col("customer").isNotNull() & F.col("merchant").isNotNull())
        .groupBy(F.col("customer").alias("customer_name"), F.col("merchant").alias("merchant_id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(cents), F.lit(0)).cast("bigint").alias("cents"),
            F.count(cents).alias("priced"),
        )
    )


def finish_pair_stats(partials: DataFrame, now: F.Column) -> DataFrame:
    """Turn summed partials into customer_merchant_stats rows."""
    return partials.select(
        "customer_name", "merchant_id",
        F.col("rows").cast("int").alias("transaction_count"),
        cents_to_decimal(F.col("cents")).alias("total_amount"),
        cents_to_decimal(rounded_mean_cents(F.col("cents"), F.col("priced"))).alias("avg_amount"),
        now.alias("last_updated"),
    )


def customer_merchant_stats(rows: DataFrame, now: F.Column) -> DataFrame:
    """Cumulative count, total and rounded average amount per customer and merchant."""
    return finish_pair_stats(pair_partials(rows), now)
