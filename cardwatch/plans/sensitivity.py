"""What each rule would gain or lose if one of its thresholds were halved or doubled."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import ranking, rules, stats
from cardwatch.operators.shares import task_count
from cardwatch.plans.common import importance, rule_rows
from cardwatch.session import new_work_dir
from cardwatch.settings import CHILD_RULE, DEFAULT_SETTINGS, GENDER_GAP_RULE, UPGRADE_RULE, RuleSettings

CHANGES = {"half": 0.5, "double": 2}
# Short names of the settings that each rule depends on.
PARAMETERS = {
    UPGRADE_RULE[0]: {"S": "chunk_size", "G": "merchant_gate", "f1": "top_fraction", "f2": "bottom_fraction"},
    CHILD_RULE[0]: {"S": "chunk_size", "N": "pair_min_count", "A": "pair_max_avg"},
    GENDER_GAP_RULE[0]: {"S": "chunk_size", "F": "female_floor"},
}


def _changed(settings: RuleSettings, name: str, factor: float) -> RuleSettings:
    value = getattr(settings, name)
    return settings.with_(**{name: type(value)(value * factor)})


def _summaries(spark: SparkSession, tables_dir: str, settings: RuleSettings, sizes: set[int]) -> dict[int, DataFrame]:
    """The feed's customer summary, with ranks, for each chunk size.

    Rows are dealt once, by merchant and by the shortest run of rows that all sizes cut evenly,
    so every chunk of every size lies in one task. All summaries are stored together.
    """
    step, run = math.gcd(*sizes), math.lcm(*sizes)
    rows = rule_rows(spark, tables_dir, settings.with_(chunk_size=step)).select(
        F.col("chunk_id").alias("step"), F.floor(F.col("chunk_id") / (run // step)).alias("run"),
        "customer", "gender", "merchant", "amount")
    rows = rows.repartition(task_count(rows), "run", "merchant")
    path = new_work_dir(spark, "customer-summaries")
    found = [ranking.ranked_customers(stats.customer_summary(
        rows.withColumn("chunk_id", F.floor(F.col("step") / (size // step))), "run"), "run")
        .drop("run").withColumn("chunk_size", F.lit(size)) for size in sorted(sizes)]
    reduce(DataFrame.unionByName, found).write.parquet(path)
    return {size: spark.read.parquet(path).filter(F.col("chunk_size") == size).drop("chunk_size") for size in sizes}


def threshold_sensitivity(spark: SparkSession, tables_dir: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per rule, parameter and change: the distinct pairs of customer and merchant detected in
    any chunk, and those gained and lost against unchanged settings.

    The feed is summarised for each chunk size; all variants of the rules read the summaries.
    """
    folder, edges = new_work_dir(spark, "sensitivity"), importance(spark, tables_dir)
    sizes = {settings.chunk_size, *(_changed(settings, "chunk_size", x).chunk_size for x in CHANGES.values())}
    summaries = _summaries(spark, tables_dir, settings, sizes)
    hits = {UPGRADE_RULE[0]: lambda summary, own: rules.upgrade_hits(summary, edges, own),
            CHILD_RULE[0]: rules.child_hits, GENDER_GAP_RULE[0]: rules.gender_gap_hits}
    variants = []
    for rule, parameters in PARAMETERS.items():
        changed = {(short, change): _changed(settings, name, factor)
                   for short, name in parameters.items() for change, factor in CHANGES.items()}
        found = [hits[rule](summaries[own.chunk_size], own).select(
            "pattern_id", F.lit(short).alias("parameter"), F.lit(change).alias("change"), "customer_name", "merchant_id").distinct()
            for (short, change), own in {("", ""): settings, **changed}.items()]
        reduce(DataFrame.unionByName, found).write.parquet(f"{folder}/{rule}")
        variants += [(rule, *key) for key in changed]
    pairs = spark.read.parquet(*[f"{folder}/{rule}" for rule in PARAMETERS])
    # One row per pair tells which variants detect it and whether the unchanged settings do.
    seen = pairs.groupBy("pattern_id", "customer_name", "merchant_id").agg(
        F.bool_or(F.col("parameter") == "").alias("usual"), F.collect_list(F.struct("parameter", "change")).alias("variants"))
    usual = seen.groupBy("pattern_id").agg(F.count_if("usual").alias("all_usual"))
    counts = seen.select("pattern_id", "usual", F.inline("variants")).groupBy("pattern_id", "parameter", "change").agg(
        F.count("*").alias("pairs"), F.count_if(~F.col("usual")).alias("gained"))
    return spark.createDataFrame(variants, "pattern_id string, parameter string, change string") \
        .join(counts, ["pattern_id", "parameter", "change"], "left").join(usual, "pattern_id", "left").fillna(0).select(
            "pattern_id", "parameter", "change", "pairs", "gained", (F.col("all_usual") - F.col("pairs") + F.col("gained")).alias("lost"))
