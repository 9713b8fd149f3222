"""Jobs of the detection rules and their intermediate steps, over a folder of tables.

Each function reads ``payments`` (and ``customer_importance`` where the upgrade rule
needs it) from ``tables_dir`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.ids import detection_id
from cardwatch.operators import ranking, rules, stats
from cardwatch.plans.common import importance, rule_rows, run_start, whole_feed_rows
from cardwatch.settings import DEFAULT_SETTINGS, RuleSettings

S = DEFAULT_SETTINGS


def merchant_counts(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """Rows per merchant in each chunk."""
    return stats.merchant_counts(rule_rows(spark, tables_dir, settings))


def customer_counts(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """Rows per customer at each merchant in each chunk."""
    return stats.customer_counts(rule_rows(spark, tables_dir, settings))


def pair_stats(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """Row count and mean amount per customer and merchant within each chunk."""
    return stats.pair_stats(rule_rows(spark, tables_dir, settings))


def gender_counts(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """Distinct male and female customers per merchant within each chunk."""
    return stats.gender_counts(rule_rows(spark, tables_dir, settings))


def fraction_cutoff(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """Customer groups and the top-fraction cut-off per merchant and chunk."""
    return stats.fraction_cutoffs(rule_rows(spark, tables_dir, settings), settings.top_fraction)


def merchant_running_totals(spark: SparkSession, tables_dir: str,
                            settings: RuleSettings = S) -> DataFrame:
    """Each merchant's row total as of each chunk, including that chunk."""
    return stats.merchant_running_totals(rule_rows(spark, tables_dir, settings))


def eligible_merchants(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """Merchants present in a chunk whose running total there is above the gate."""
    return stats.eligible_merchants(rule_rows(spark, tables_dir, settings), settings.merchant_gate)


def merchant_eligibility_chunks(spark: SparkSession, tables_dir: str,
                                settings: RuleSettings = S) -> DataFrame:
    """Per merchant, the first chunk where its running total passes the gate."""
    totals = stats.merchant_running_totals(rule_rows(spark, tables_dir, settings))
    return stats.merchant_eligibility_chunks(totals, settings.merchant_gate)


def eligible_transactions(spark: SparkSession, tables_dir: str,
                          settings: RuleSettings = S) -> DataFrame:
    """Feed rows of merchants eligible in the row's own chunk."""
    rows = rule_rows(spark, tables_dir, settings)
    eligible = stats.eligible_merchants(rows, settings.merchant_gate)
    return stats.eligible_transactions(rows, eligible).select(
        "seq", "chunk_id", "merchant", "customer",
        F.when(~F.isnan("amount"), F.col("amount")).alias("amount"),
    )


def _top(rows: DataFrame, settings: RuleSettings) -> tuple[DataFrame, DataFrame]:
    eligible = stats.eligible_merchants(rows, settings.merchant_gate)
    counts = stats.customer_counts(rows)
    return eligible, ranking.top_fraction_customers(counts, eligible, settings.top_fraction)


def top_fraction_customers(spark: SparkSession, tables_dir: str,
                           settings: RuleSettings = S) -> DataFrame:
    """The most frequent customers of each eligible merchant and chunk."""
    return _top(rule_rows(spark, tables_dir, settings), settings)[1]


def top_customer_weights(spark: SparkSession, tables_dir: str,
                         settings: RuleSettings = S) -> DataFrame:
    """All importance rows of the top customers, matched on the customer alone."""
    _, top = _top(rule_rows(spark, tables_dir, settings), settings)
    return ranking.top_customer_weights(top, importance(spark, tables_dir))


def bottom_fraction_weights(spark: SparkSession, tables_dir: str,
                            settings: RuleSettings = S) -> DataFrame:
    """The lowest-weight fraction of the top customers' pooled importance rows."""
    _, top = _top(rule_rows(spark, tables_dir, settings), settings)
    return ranking.bottom_fraction_weights(top, importance(spark, tables_dir), settings.bottom_fraction)


def drop_unnamed_customers(spark: SparkSession, tables_dir: str,
                           settings: RuleSettings = S) -> DataFrame:
    """Lowest-weight rows with a customer name; dropped rows are not replaced."""
    return ranking.named(bottom_fraction_weights(spark, tables_dir, settings))


def ranking_group_sizes(spark: SparkSession, tables_dir: str,
                        settings: RuleSettings = S) -> DataFrame:
    """Customer groups ranked and importance rows matched per eligible merchant and chunk."""
    rows = rule_rows(spark, tables_dir, settings)
    eligible, top = _top(rows, settings)
    return ranking.ranking_group_sizes(eligible, stats.customer_counts(rows), top,
                                       importance(spark, tables_dir))


def low_value_frequent_pairs(spark: SparkSession, tables_dir: str,
                             settings: RuleSettings = S) -> DataFrame:
    """Pairs with many payments of low average amount within one chunk."""
    return rules.low_value_frequent_pairs(pair_stats(spark, tables_dir, settings), settings)


def gender_gap_merchants(spark: SparkSession, tables_dir: str,
                         settings: RuleSettings = S) -> DataFrame:
    """Merchants with many, but fewer female than male, distinct customers in a chunk."""
    return rules.gender_gap_merchants(gender_counts(spark, tables_dir, settings), settings)


def pattern_upgrade(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """Rule PatId1 (UPGRADE)."""
    return rules.pattern_upgrade(rule_rows(spark, tables_dir, settings),
                                 importance(spark, tables_dir), settings, materialize=True)


def pattern_child(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """Rule PatId2 (CHILD)."""
    return rules.pattern_child(rule_rows(spark, tables_dir, settings), settings)


def pattern_gender_gap(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """Rule PatId3 (DEI-NEEDED)."""
    return rules.pattern_gender_gap(rule_rows(spark, tables_dir, settings), settings)


def all_detections(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """The three rules over the chunked feed, concatenated with repeats kept."""
    return rules.all_detections(rule_rows(spark, tables_dir, settings),
                                importance(spark, tables_dir), settings, materialize=True)


def whole_history_detections(spark: SparkSession, tables_dir: str,
                             settings: RuleSettings = S) -> DataFrame:
    """The three rules once over the whole feed as a single chunk 0, whatever ``chunk_size``."""
    return rules.all_detections(whole_feed_rows(spark, tables_dir), importance(spark, tables_dir),
                                settings.with_(chunk_size=None), materialize=True)


def detection_records(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """Detections with the run's start time and their detection time."""
    start = run_start()
    return all_detections(spark, tables_dir, settings).select(
        "chunk_id", "pattern_id", "action_type", "customer_name", "merchant_id", "occurrence",
        start.alias("y_start_time"),
        F.greatest(F.current_timestamp(), start).alias("detection_time"),
    )


def record_ids(spark: SparkSession, tables_dir: str, run: str = "default",
               settings: RuleSettings = S) -> DataFrame:
    """Detections with their stable 32-hex-digit ids."""
    return all_detections(spark, tables_dir, settings).select(
        "chunk_id", "pattern_id", "merchant_id", "customer_name", "occurrence",
        detection_id(run).alias("detection_id"),
    )


def detection_counts(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """Detections per rule in each chunk."""
    return rules.detection_counts(all_detections(spark, tables_dir, settings))


def detection_history(spark: SparkSession, tables_dir: str, settings: RuleSettings = S) -> DataFrame:
    """Per rule, customer and merchant: detections, chunks and chunk range."""
    return rules.detection_history(all_detections(spark, tables_dir, settings))


def merchant_detection_summary(spark: SparkSession, tables_dir: str,
                               settings: RuleSettings = S) -> DataFrame:
    """Per merchant: detections per rule, chunks with detections, first chunk of each rule."""
    return rules.merchant_detection_summary(all_detections(spark, tables_dir, settings))
