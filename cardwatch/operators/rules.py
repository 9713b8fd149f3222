"""The three detection rules and their union.

Each rule returns detections with columns chunk_id, pattern_id, action_type,
customer_name, merchant_id and occurrence. Nothing suppresses repeats: a hit is
reported again in every chunk where it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators import ranking, stats
from cardwatch.operators.shares import task_count
from cardwatch.schemas import DETECTION_COLUMNS
from cardwatch.session import new_work_dir
from cardwatch.settings import CHILD_RULE, GENDER_GAP_RULE, UPGRADE_RULE, RuleSettings


def shape(df: DataFrame, rule: tuple[str, str], customer: Column, merchant: Column,
          occurrence: Column | None = None) -> DataFrame:
    """Shape rule hits into detection records."""
    pattern_id, action = rule
    return df.select(
        F.col("chunk_id").cast("bigint").alias("chunk_id"),
        F.lit(pattern_id).alias("pattern_id"),
        F.lit(action).alias("action_type"),
        customer.cast("string").alias("customer_name"),
        merchant.alias("merchant_id"),
        (occurrence if occurrence is not None else F.lit(1)).cast("int").alias("occurrence"),
    )


def low_value_frequent_pairs(pairs: DataFrame, settings: RuleSettings) -> DataFrame:
    """Pair statistics with at least ``pair_min_count`` rows averaging below ``pair_max_avg``."""
    return pairs.filter(
        (F.col("transaction_count") >= F.lit(settings.pair_min_count))
        & (F.col("avg_amount") < F.lit(float(settings.pair_max_avg)))
    )


def gender_gap_merchants(genders: DataFrame, settings: RuleSettings) -> DataFrame:
    """Gender counts with more than ``female_floor`` female and fewer female than male."""
    return genders.filter(
        (F.col("female_count") > F.lit(settings.female_floor))
        & (F.col("female_count") < F.col("male_count"))
    )


def child_hits(summary: DataFrame, settings: RuleSettings) -> DataFrame:
    """PatId2 detections from a customer summary."""
    hits = low_value_frequent_pairs(stats.pair_stats_of(summary), settings)
    return shape(hits, CHILD_RULE, F.col("customer"), F.col("merchant"))


def gender_gap_hits(summary: DataFrame, settings: RuleSettings) -> DataFrame:
    """PatId3 detections from a customer summary."""
    hits = gender_gap_merchants(stats.gender_counts_of(summary), settings)
    return shape(hits, GENDER_GAP_RULE, F.lit(""), F.col("merchant"))


def upgrade_runs(summary: DataFrame, importance: DataFrame, settings: RuleSettings,
                 starting_totals: DataFrame | None = None) -> DataFrame:
    """Runs of lowest-weight importance rows of eligible merchants' top customers."""
    totals = stats.running_totals_of(stats.merchant_counts_of(summary), starting_totals)
    eligible = stats.eligible_of(totals, settings.merchant_gate)
    whole = settings.chunk_size is None
    top = ranking.top_fraction_customers(summary, eligible, settings.top_fraction, any_size=whole)
    return ranking.bottom_weight_runs(top, importance, settings.bottom_fraction, any_size=whole)


def upgrade_hits(summary: DataFrame, importance: DataFrame, settings: RuleSettings,
                 starting_totals: DataFrame | None = None) -> DataFrame:
    """PatId1 detections from a customer summary, numbered per customer by occurrence."""
    runs = ranking.named(upgrade_runs(summary, importance, settings, starting_totals))
    per_customer = runs.groupBy("chunk_id", "merchant_id", "Source").agg(F.sum("kept").alias("_n"))
    hits = per_customer.withColumn(
        "_occurrence", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    return shape(hits, UPGRADE_RULE, F.col("Source"), F.col("merchant_id"), F.col("_occurrence"))


def pattern_child(rows: DataFrame, settings: RuleSettings) -> DataFrame:
    """PatId2 / CHILD: pairs with many small payments within one chunk."""
    return child_hits(stats.customer_summary(rows), settings)


def pattern_gender_gap(rows: DataFrame, settings: RuleSettings) -> DataFrame:
    """PatId3 / DEI-NEEDED: merchants whose female customers are many but fewer than male."""
    return gender_gap_hits(stats.customer_summary(rows), settings)


def pattern_upgrade(rows: DataFrame, importance: DataFrame, settings: RuleSettings,
                    starting_totals: DataFrame | None = None,
                    materialize: bool = False) -> DataFrame:
    """PatId1 / UPGRADE: one detection per kept importance row with a customer name.

    Rows of one customer at one merchant and chunk are numbered by ``occurrence``. The
    rule reads the customer summary twice (merchant totals and ranking); with
    ``materialize`` it is written once instead of computed twice.
    """
    return upgrade_hits(summarize(rows, settings, materialize), importance, settings, starting_totals)


def ranked_summary(rows: DataFrame) -> DataFrame:
    """The customer summary of chunked ``rows`` with the customers' ranks at their merchants.

    The rows are dealt by chunk and merchant, so one exchange serves both."""
    dealt = rows.repartition(task_count(rows), "chunk_id", "merchant")
    return ranking.ranked_customers(stats.customer_summary(dealt))


def summarize(rows: DataFrame, settings: RuleSettings, materialize: bool = False) -> DataFrame:
    """The customer summary of ``rows``, with ranks unless the whole feed is one chunk; with
    ``materialize`` it is written once as a Parquet table in the shared folder and read back,
    which cuts the lineage, computes the summary a single time, and gives later steps column
    pruning and real sizes."""
    summary = stats.customer_summary(rows) if settings.chunk_size is None else ranked_summary(rows)
    if not materialize:
        return summary
    spark = rows.sparkSession
    path = new_work_dir(spark, "customer-summary")
    summary.write.parquet(path)
    return spark.read.parquet(path)


def all_detections(rows: DataFrame, importance: DataFrame, settings: RuleSettings,
                   starting_totals: DataFrame | None = None,
                   materialize: bool = False) -> DataFrame:
    """The three rules' detections concatenated, repeats kept.

    The rules share one customer summary of the rows. With ``materialize`` the summary
    is written once to the shared folder, so the three rules read it instead of each
    re-reading and re-chunking the feed.
    """
    return detections_of(summarize(rows, settings, materialize), importance, settings, starting_totals)


def detections_of(summary: DataFrame, importance: DataFrame, settings: RuleSettings,
                  starting_totals: DataFrame | None = None) -> DataFrame:
    """The three rules' detections from a customer summary, concatenated."""
    return (
        upgrade_hits(summary, importance, settings, starting_totals)
        .unionByName(child_hits(summary, settings))
        .unionByName(gender_gap_hits(summary, settings))
        .select(*DETECTION_COLUMNS)
    )


def detection_counts(detections: DataFrame) -> DataFrame:
    """(chunk_id, pattern_id, detections) for chunks and rules with at least one row."""
    return detections.groupBy("chunk_id", "pattern_id").agg(F.count(F.lit(1)).alias("detections"))


def detection_history(detections: DataFrame) -> DataFrame:
    """Per rule, customer and merchant: how often and over which chunks a detection fired."""
    return detections.groupBy("pattern_id", "customer_name", "merchant_id").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct("chunk_id").alias("chunks"),
        F.min("chunk_id").alias("first_chunk"),
        F.max("chunk_id").alias("last_chunk"),
    )


def merchant_detection_summary(detections: DataFrame) -> DataFrame:
    """Per merchant: detections of each rule, chunks with any detection, and the first
    chunk in which each rule fired (null if it never did)."""
    def rule(pattern: str) -> Column:
        return F.col("pattern_id") == pattern

    return detections.groupBy("merchant_id").agg(
        F.count_if(rule(UPGRADE_RULE[0])).alias("upgrade_detections"),
        F.count_if(rule(CHILD_RULE[0])).alias("child_detections"),
        F.count_if(rule(GENDER_GAP_RULE[0])).alias("gender_gap_detections"),
        F.count_distinct("chunk_id").alias("chunks"),
        F.min(F.when(rule(UPGRADE_RULE[0]), F.col("chunk_id"))).alias("first_upgrade_chunk"),
        F.min(F.when(rule(CHILD_RULE[0]), F.col("chunk_id"))).alias("first_child_chunk"),
        F.min(F.when(rule(GENDER_GAP_RULE[0]), F.col("chunk_id"))).alias("first_gender_gap_chunk"),
    )
