"""Per-chunk and cumulative statistics of the payment feed.

Every function takes feed rows that carry ``chunk_id`` and have a non-null merchant
(see ``chunking.usable_rows``). Per-chunk groups hold at most one chunk of rows, so
their size is bounded by the chunk size whatever the skew of merchants or customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.cutoffs import fraction_cutoff
from cardwatch.operators.prefix import running_sum


def customer_summary(rows: DataFrame, *dealt_by: str) -> DataFrame:
    """One row per (chunk_id, merchant, customer) with everything the three rules need:
    count (rows), amount_sum and amount_n (amounts present; NaN counts as missing), and
    is_m / is_f (the customer showed gender exactly 'M' / 'F').

    All three rules read this one aggregate, so the feed is scanned and shuffled once. Columns
    ``dealt_by``, equal throughout a chunk, are kept: rows dealt by them are not shuffled again.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return rows.groupBy(*dealt_by, "chunk_id", "merchant", "customer").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(amount).alias("amount_sum"),
        F.count(amount).alias("amount_n"),
        F.max(F.col("gender") == "M").alias("is_m"),
        F.max(F.col("gender") == "F").alias("is_f"),
    )


def merchant_counts_of(summary: DataFrame) -> DataFrame:
    """(chunk_id, merchant, count) from a customer summary."""
    return summary.groupBy("chunk_id", "merchant").agg(F.sum("count").alias("count"))


def pair_stats_of(summary: DataFrame) -> DataFrame:
    """Pair statistics from a customer summary; avg_amount is null without amounts."""
    return summary.select(
        "chunk_id", "customer", "merchant", F.col("count").alias("transaction_count"),
        F.when(F.col("amount_n") > 0, F.col("amount_sum") / F.col("amount_n")).alias("avg_amount"),
    )


def gender_counts_of(summary: DataFrame) -> DataFrame:
    """(chunk_id, merchant, male_count, female_count) from a customer summary."""
    flags = summary.select("chunk_id", "merchant", "customer",
                           F.col("is_m").alias("_is_m"), F.col("is_f").alias("_is_f"))
    return count_genders(flags, ["chunk_id", "merchant"], "male_count", "female_count")


def merchant_counts(rows: DataFrame) -> DataFrame:
    """(chunk_id, merchant, count): rows per merchant in each chunk, repeats counted."""
    return rows.groupBy("chunk_id", "merchant").agg(F.count(F.lit(1)).alias("count"))


def customer_counts(rows: DataFrame) -> DataFrame:
    """(chunk_id, merchant, customer, count); a null customer is one group of its own."""
    return rows.groupBy("chunk_id", "merchant", "customer").agg(F.count(F.lit(1)).alias("count"))


def pair_stats(rows: DataFrame) -> DataFrame:
    """Rows and mean amount per (chunk, customer, merchant).

    transaction_count counts every row, also those with a missing amount; avg_amount
    averages the amounts present (NaN counts as missing) and is null if there are none.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return rows.groupBy("chunk_id", "customer", "merchant").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg(amount).alias("avg_amount"),
    )


def customer_genders(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, customer) with flags for having shown gender exactly 'M' or 'F'.

    Distinct counting is done by this grouping, so the following count needs no Expand
    and each group is one customer of one merchant.
    """
    return rows.groupBy(*keys, "customer").agg(
        F.max(F.col("gender") == "M").alias("_is_m"),
        F.max(F.col("gender") == "F").alias("_is_f"),
    )


def count_genders(flags: DataFrame, keys: list[str], male: str, female: str) -> DataFrame:
    named = F.col("customer").isNotNull()
    return flags.groupBy(*keys).agg(
        F.count_if(named & F.coalesce(F.col("_is_m"), F.lit(False))).alias(male),
        F.count_if(named & F.coalesce(F.col("_is_f"), F.lit(False))).alias(female),
    )


def gender_counts(rows: DataFrame) -> DataFrame:
    """(chunk_id, merchant, male_count, female_count): exact distinct customers per gender.

    Gender must equal 'M' or 'F' exactly; a customer seen with both counts for both;
    the empty customer counts, a null customer does not.
    """
    keys = ["chunk_id", "merchant"]
    return count_genders(customer_genders(rows, keys), keys, "male_count", "female_count")


def merchant_gender_stats(rows: DataFrame) -> DataFrame:
    """(merchant_id, male_customers, female_customers) over all rows, distinct per merchant."""
    keys = ["merchant"]
    return (
        count_genders(customer_genders(rows, keys), keys, "male_customers", "female_customers")
        .withColumnRenamed("merchant", "merchant_id")
    )


def customer_groups(rows: DataFrame) -> DataFrame:
    """(chunk_id, merchant_id, customer_groups): distinct customer values, null as one."""
    return (
        customer_counts(rows)
        .groupBy("chunk_id", "merchant")
        .agg(F.count(F.lit(1)).alias("customer_groups"))
        .withColumnRenamed("merchant", "merchant_id")
    )


def fraction_cutoffs(rows: DataFrame, fraction: float = 0.01) -> DataFrame:
    """(chunk_id, merchant_id, customer_groups, top_k) with top_k = max(1, floor(n * fraction))."""
    return customer_groups(rows).withColumn(
        "top_k", fraction_cutoff(F.col("customer_groups"), fraction)
    )


def merchant_running_totals(rows: DataFrame, starting_totals: DataFrame | None = None) -> DataFrame:
    """(chunk_id, merchant_id, chunk_count, total_transactions) for chunks with rows.

    total_transactions sums the merchant's chunk counts over chunks 0 to chunk_id, plus
    its starting total when ``starting_totals`` (merchant_id, total_transactions) is given.
    """
    return running_totals_of(merchant_counts(rows), starting_totals)


def running_totals_of(merchant_chunk_counts: DataFrame,
                      starting_totals: DataFrame | None = None) -> DataFrame:
    """Running totals from (chunk_id, merchant, count) rows; see merchant_running_totals."""
    counts = merchant_chunk_counts.select(
        "chunk_id", F.col("merchant").alias("merchant_id"), F.col("count").alias("chunk_count")
    )
    totals = running_sum(counts, ["merchant_id"], "chunk_id", "chunk_count", "total_transactions")
    if starting_totals is not None:
        start = starting_totals.groupBy("merchant_id").agg(
            F.sum(F.coalesce(F.col("total_transactions"), F.lit(0))).alias("_start")
        )
        totals = (
            totals.join(start, "merchant_id", "left")
            .withColumn(
                "total_transactions",
                (F.col("total_transactions") + F.coalesce(F.col("_start"), F.lit(0))).cast("bigint"),
            )
            .drop("_start")
        )
    return totals.select("chunk_id", "merchant_id", "chunk_count", "total_transactions")


def eligible_merchants(rows: DataFrame, gate: int,
                       starting_totals: DataFrame | None = None) -> DataFrame:
    """(chunk_id, merchant_id, total_transactions) where the running total is above ``gate``
    and the merchant has rows in the chunk."""
    return eligible_of(merchant_running_totals(rows, starting_totals), gate)


def eligible_of(totals: DataFrame, gate: int) -> DataFrame:
    return totals.filter(F.col("total_transactions") > F.lit(gate)).select(
        "chunk_id", "merchant_id", "total_transactions")


def eligible_transactions(rows: DataFrame, eligible: DataFrame) -> DataFrame:
    """Feed rows whose (chunk, merchant) is eligible in that same chunk."""
    keys = eligible.select("chunk_id", F.col("merchant_id").alias("merchant"))
    return rows.join(keys, ["chunk_id", "merchant"], "left_semi")


def merchant_eligibility_chunks(totals: DataFrame, gate: int) -> DataFrame:
    """Per merchant that ever passes ``gate``: first chunk, its total, and eligible chunks."""
    past = totals.filter(F.col("total_transactions") > F.lit(gate))
    return past.groupBy("merchant_id").agg(
        F.min("chunk_id").alias("first_chunk"),
        F.min_by("total_transactions", "chunk_id").alias("total_at_first"),
        F.count(F.lit(1)).alias("eligible_chunks"),
    )
