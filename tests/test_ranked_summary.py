"""The customer summary is dealt out once and holds the ranks that the upgrade rule filters by."""

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import ranking, rules, stats
from cardwatch.plans import sensitivity
from cardwatch.schemas import FEED_COLUMNS, FEED_TYPES
from cardwatch.settings import RuleSettings

SCHEMA = "seq bigint, " + ", ".join(f"{c} {FEED_TYPES[c].simpleString()}" for c in FEED_COLUMNS)


@pytest.fixture()
def tables(spark, scratch):
    """A folder with payments made up for the test."""
    rows = [(k, k, f"C{k * k % 11}", "3", "MF"[k % 2], "z", f"M{k % 3}" if k % 17 else None, "z", "food", 5.0 + k % 4, 0)
            for k in range(200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/payments.parquet")
    return scratch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summaries_of_all_chunk_sizes_equal_their_own(spark, tables):
    settings = RuleSettings(chunk_size=15)
    found = sensitivity._summaries(spark, tables, settings, {7, 15, 30})
    for size, summary in found.items():
        rows = sensitivity.rule_rows(spark, tables, settings.with_(chunk_size=size))
        own = ranking.ranked_customers(stats.customer_summary(rows))
        assert sorted(map(repr, summary.select(*own.columns).collect())) == sorted(map(repr, own.collect()))


def test_top_customers_are_filtered_by_stored_ranks(spark):
    counts = spark.createDataFrame([(0, "m", c, n) for c, n in (("a", 1), (None, 3), ("b", 3), ("c", 2))],
                                   "chunk_id bigint, merchant string, customer string, count bigint")
    eligible = spark.createDataFrame([(0, "m")], "chunk_id bigint, merchant_id string")
    stored = spark.createDataFrame(ranking.ranked_customers(counts).collect())
    top = ranking.top_fraction_customers(stored, eligible, 0.5)
    assert "Window" not in _plan(top)
    assert sorted((r.customer_rank, r.customer) for r in top.collect()) == [(1, "b"), (2, None)]


def test_summary_and_ranks_share_one_exchange(spark, tables):
    rows = sensitivity.rule_rows(spark, tables, RuleSettings(chunk_size=15))
    assert _plan(rules.summarize(rows, RuleSettings(chunk_size=15))).count("Exchange hashpartitioning") == 1
