"""Ranking steps of the upgrade rule.

For each eligible (chunk, merchant) the rule ranks the merchant's customers of that
chunk, keeps the top fraction, pools every importance row of those customers and keeps
the lowest-weight fraction of the pool.

The pool can be very large: one busy customer may own a fifth of all importance rows,
and the same customer can be a top customer in many chunks. Rows equal in (Source,
Weight) are interchangeable in the result, so the importance table is first reduced to
one row per (Source, Weight) with a multiplicity, and a pool only takes those rows that
can be among its lowest. The kept rows are expanded back with ``sequence``, so only the
output itself is ever materialised per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.cutoffs import fraction_cutoff
from cardwatch.operators.prefix import sum_before

GROUP = ["chunk_id", "merchant_id"]
GROUP_OF_ROWS = ["chunk_id", "merchant"]


def ranked_customers(counts: DataFrame, *dealt_by: str) -> DataFrame:
    """``counts`` with each customer's ``customer_rank`` at its merchant in its chunk, by count
    descending, then customer ascending with a null customer last, and with ``customer_groups``,
    the number of customers ranked there.

    No threshold takes part in the ranks, so a stored summary can hold them and every use of
    it only filters. A window holds one merchant's customers of one chunk, which the chunk size
    bounds; rows already dealt by chunk and merchant are not exchanged again, nor rows dealt by
    merchant and columns ``dealt_by`` that are equal throughout a chunk.
    """
    group = Window.partitionBy(*dealt_by, *GROUP_OF_ROWS)
    order = group.orderBy(F.col("count").desc(), F.col("customer").asc_nulls_last())
    return counts.withColumn("customer_rank", F.row_number().over(order)).withColumn(
        "customer_groups", F.count(F.lit(1)).over(group))


def top_fraction_customers(counts: DataFrame, eligible: DataFrame, fraction: float,
                           any_size: bool = False) -> DataFrame:
    """(chunk_id, merchant_id, customer, count, customer_rank) for eligible merchants.

    ``counts`` holds (chunk_id, merchant, customer, count) per customer group, as
    ``stats.customer_counts`` or ``stats.customer_summary`` give. Customers are ranked
    within the chunk by count descending, then customer ascending with a null customer
    last; ranks 1 to max(1, floor(groups * fraction)) are kept.

    ``counts`` may hold the ranks already, see ``ranked_customers``.

    With ``any_size`` a merchant may have more customers than one task can sort. Ranking then
    goes through the histogram of counts: a small table of (group, count) levels tells how many
    customers rank above each level, so only the levels that reach into the top are numbered,
    each by several tasks.
    """
    keys = eligible.select("chunk_id", F.col("merchant_id").alias("merchant"))
    if not any_size:
        ranked = counts if "customer_rank" in counts.columns else ranked_customers(counts)
        return (
            ranked.filter(F.col("customer_rank") <= fraction_cutoff(F.col("customer_groups"), fraction))
            .join(keys, GROUP_OF_ROWS, "left_semi")
            .select("chunk_id", F.col("merchant").alias("merchant_id"), "customer", "count", "customer_rank")
        )
    counts = counts.select("chunk_id", "merchant", "customer", "count").join(keys, GROUP_OF_ROWS, "left_semi")
    group = GROUP_OF_ROWS
    by_count = Window.partitionBy(*group).orderBy(F.col("count").desc())
    levels = (
        counts.groupBy(*group, "count").agg(F.count(F.lit(1)).alias("_level"))
        .withColumn("_above", F.coalesce(
            F.sum("_level").over(by_count.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_k", fraction_cutoff(F.sum("_level").over(Window.partitionBy(*group)), fraction))
        .filter(F.col("_above") < F.col("_k"))
        .select(*group, "count", "_above", "_k")
    )
    tied = sum_before(counts.join(levels, [*group, "count"]), [*group, "count"],
                      [F.col("customer").asc_nulls_last()], F.lit(1), "_tied_before", any_size)
    return (
        tied.withColumn("customer_rank", F.col("_above") + F.col("_tied_before") + 1)
        .filter(F.col("customer_rank") <= F.col("_k"))
        .select(
            "chunk_id", F.col("merchant").alias("merchant_id"), "customer", "count",
            F.col("customer_rank").cast("int").alias("customer_rank"),
        )
    )


def top_customer_weights(top: DataFrame, importance: DataFrame) -> DataFrame:
    """Every importance row whose Source equals a top customer, whatever its Target."""
    return top.join(
        importance, top["customer"] == importance["Source"], "inner"
    ).select("chunk_id", "merchant_id", "Source", "Target", "Weight")


def edge_counts(importance: DataFrame) -> DataFrame:
    """(Source, edges): number of importance rows of each customer."""
    return importance.filter(F.col("Source").isNotNull()).groupBy("Source").agg(F.count(F.lit(1)).alias("edges"))


def weight_multiset(importance: DataFrame) -> DataFrame:
    """(Source, Weight, copies, lighter): importance rows reduced to one row per Source and
    Weight, with the number of the Source's rows of lower weight (null is lowest)."""
    lower = Window.partitionBy("Source").orderBy(F.col("Weight").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    return (
        importance.filter(F.col("Source").isNotNull())
        .groupBy("Source", "Weight")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("lighter", F.coalesce(F.sum("copies").over(lower), F.lit(0)))
    )


def lowest_weights(top: DataFrame, importance: DataFrame, fraction: float) -> DataFrame:
    """(chunk_id, merchant_id, Source, Weight, copies, _k) for the rows of each pool that can be
    among its ``_k`` lowest, the number to keep.

    A row with ``_k`` or more lighter rows of the same customer cannot, so a pool is never
    spelled out: its size comes from the customers' row counts, and most customers add a
    few weights to it. The importance table is first cut to the top customers (a semi join
    on the distinct top customers), so only their rows are reduced and shuffled.
    """
    named_top = top.select(*GROUP, F.col("customer").alias("Source")).filter(F.col("Source").isNotNull())
    pool_size = F.sum("edges").over(Window.partitionBy(*GROUP))
    sized = named_top.join(edge_counts(importance), "Source").withColumn("_k", fraction_cutoff(pool_size, fraction))
    multiset = weight_multiset(importance.join(named_top.select("Source").distinct(), "Source", "left_semi"))
    return sized.join(multiset, "Source").filter(F.col("lighter") < F.col("_k")).select(
        *GROUP, "Source", "Weight", "copies", "_k")


def bottom_weight_runs(top: DataFrame, importance: DataFrame, fraction: float,
                       any_size: bool = False) -> DataFrame:
    """Lowest-weight rows of each pool as runs: (chunk_id, merchant_id, Source, Weight,
    first_rank, kept), meaning ranks first_rank .. first_rank + kept - 1.

    The pool of m rows is ordered by Weight ascending (null first), then Source; the
    first max(1, floor(m * fraction)) rows are kept. A small per-weight table gives how
    many pooled rows lie below each weight, so the Source order is only taken within
    one weight of one pool, and only for weights that reach into the kept rows; with
    ``any_size`` by several tasks, however many customers share the weight.
    """
    lowest = lowest_weights(top, importance, fraction)
    by_weight = Window.partitionBy(*GROUP).orderBy(F.col("Weight").asc_nulls_first())
    weights = (
        lowest.groupBy(*GROUP, "Weight").agg(F.sum("copies").alias("_at"), F.max("_k").alias("_k"))
        .withColumn("_below", F.coalesce(
            F.sum("_at").over(by_weight.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .filter(F.col("_below") < F.col("_k"))
        .select(*[F.col(c).alias(f"_w_{c}") for c in GROUP], F.col("Weight").alias("_w_weight"),
                "_below", "_k")
    )
    matched = lowest.drop("_k")
    on = [matched[c] == weights[f"_w_{c}"] for c in GROUP] + [
        matched["Weight"].eqNullSafe(weights["_w_weight"])]
    tied = sum_before(matched.join(weights, on), [*GROUP, "Weight"], [F.col("Source").asc()],
                      F.col("copies"), "_tied_before", any_size)
    return (
        tied.withColumn("_before", F.col("_below") + F.col("_tied_before"))
        .withColumn("kept", F.least(F.col("copies"), F.col("_k") - F.col("_before")))
        .filter(F.col("kept") > 0)
        .select(*GROUP, "Source", "Weight", (F.col("_before") + 1).alias("first_rank"), "kept")
    )


def bottom_fraction_weights(top: DataFrame, importance: DataFrame, fraction: float,
                            any_size: bool = False) -> DataFrame:
    """(chunk_id, merchant_id, Source, Weight, weight_rank), one row per kept importance row."""
    runs = bottom_weight_runs(top, importance, fraction, any_size)
    ranks = F.sequence(F.col("first_rank").cast("int"),
                       (F.col("first_rank") + F.col("kept") - 1).cast("int"))
    return runs.select(*GROUP, "Source", "Weight", F.explode(ranks).alias("weight_rank"))


def named(rows: DataFrame, column: str = "Source") -> DataFrame:
    """Rows whose ``column`` is neither null nor empty; a name of spaces is kept."""
    return rows.filter(F.col(column).isNotNull() & (F.col(column) != ""))


def ranking_group_sizes(eligible: DataFrame, counts: DataFrame, top: DataFrame,
                        importance: DataFrame) -> DataFrame:
    """(chunk_id, merchant_id, customer_groups, matched_rows) per eligible merchant and chunk."""
    keys = eligible.select("chunk_id", F.col("merchant_id").alias("merchant"))
    groups = (
        counts.join(keys, ["chunk_id", "merchant"], "left_semi")
        .groupBy("chunk_id", F.col("merchant").alias("merchant_id"))
        .agg(F.count(F.lit(1)).alias("customer_groups"))
    )
    matched = top.join(edge_counts(importance), F.col("customer") == F.col("Source")).groupBy(*GROUP).agg(
        F.sum("edges").alias("matched_rows")
    )
    return (
        eligible.select(*GROUP)
        .join(groups, GROUP, "left")
        .join(matched, GROUP, "left")
        .select(
            *GROUP,
            F.coalesce("customer_groups", F.lit(0)).cast("bigint").alias("customer_groups"),
            F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
        )
    )
