"""State maintenance is replay-safe, and the rule plans stay on the JVM without cross joins."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from cardwatch.operators import ledger, state, stats
from cardwatch.operators.chunking import assign_chunks
from cardwatch.plans import rules as rule_jobs

NOW = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_upsert_is_replay_safe(spark):
    stored = spark.createDataFrame(
        [("m1", 5, 0, 0, NOW), ("gone", None, 1, 2, NOW)],
        "merchant_id string, total_transactions long, male_customers int, female_customers int, "
        "last_updated timestamp")
    counts = spark.createDataFrame([(0, "m1", 3), (1, "m1", 2), (1, "new", 4)],
                                   "chunk_id long, merchant_id string, chunk_count long")
    once = state.merchant_stats_upsert(stored, counts, F.lit(NOW))
    twice = state.merchant_stats_upsert(stored, counts.unionByName(counts), F.lit(NOW))
    got = sorted((r.merchant_id, r.total_transactions, r.male_customers) for r in once.collect())
    assert got == [("gone", 0, 1), ("m1", 10, 0), ("new", 4, 0)]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_compaction_keeps_running_totals(spark, sf001):
    rows = rule_jobs.rule_rows(spark, sf001)
    counts = state.chunk_merchant_counts(rows)
    base = state.compact_merchant_counts(counts, 0)
    after = state.totals_after_compaction(base, counts)
    expected = stats.merchant_running_totals(rows).filter(F.col("chunk_id") > 0)
    assert sorted(tuple(r) for r in after.collect()) == sorted(tuple(r) for r in expected.collect())


def test_ledger_after_consumption(spark):
    led = spark.createDataFrame(
        [("c1", "input-chunks/c1.csv", False, NOW), ("c9", "input-chunks/c9.csv", False, NOW),
         ("cx", None, True, NOW)],
        "chunk_id string, s3_path string, processed boolean, created_at timestamp")
    listing = spark.createDataFrame([("input-chunks/c1.csv", 10), ("input-chunks/c2.csv", 0),
                                     ("input-chunks/c3.csv", 5), ("input-chunks/c4.csv", 0)], "key string, size_bytes long")
    handled = spark.createDataFrame([(f"input-chunks/c{k}.csv",) for k in (1, 2, 3)], "key string")
    got = sorted((r.chunk_id, r.s3_path, r.processed)
                 for r in ledger.ledger_after_consumption(led, listing, handled, F.lit(NOW)).collect())
    assert got == [("c1", "input-chunks/c1.csv", True), ("c2", "input-chunks/c2.csv", True),
                   ("c3", "input-chunks/c3.csv", True), ("c4", "input-chunks/c4.csv", False), ("c9", "input-chunks/c9.csv", False),
                   ("cx", None, True)]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_plans_have_no_python_or_cross_joins(spark, sf001):
    for job in (rule_jobs.all_detections, rule_jobs.whole_history_detections):
        text = plan_text(job(spark, sf001))
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                       "BroadcastNestedLoopJoin"):
            assert banned not in text, (job.__name__, banned)


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(rule_jobs.pattern_child(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,customer:string,merchant:string,amount:double>" in text \
        or "struct<seq:bigint,customer:string,merchant:string,amount:double>" in text


def test_chunks_do_not_depend_on_partitioning(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/payments.parquet")
    a = assign_chunks(feed.select("seq"), 7_000)
    b = assign_chunks(feed.select("seq").repartition(13), 7_000)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    sizes = [r["count"] for r in a.groupBy("chunk_id").count().orderBy("chunk_id").collect()]
    assert all(s == 7_000 for s in sizes[:-1]) and 0 < sizes[-1] <= 7_000


def test_positions_with_gaps_equal_dense_ranks(spark):
    from cardwatch.operators.chunking import feed_positions

    keys = [0, 5, 6, 7, 100, 101, 10_000, 10_001, 10_003, 1 << 40]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "seq long")
    got = sorted((r.seq, r.position) for r in feed_positions(df, rows_per_range=2).collect())
    assert got == [(k, i) for i, k in enumerate(keys)]
    dense = spark.createDataFrame([(k,) for k in range(10, 40)], "seq long").repartition(4)
    assert sorted((r.seq, r.position) for r in feed_positions(dense).collect()) == \
        [(k, k - 10) for k in range(10, 40)]


def test_positions_of_a_large_feed_with_gaps(spark):
    from cardwatch.operators.chunking import feed_positions

    # Keys lie densely at first and ever further apart later.
    feed = spark.range(120_000).select("id", (F.col("id") * F.col("id") + 5).alias("seq"))
    placed = feed_positions(feed, rows_per_range=10_000)
    assert placed.count() == 120_000 and placed.filter("position <> id").isEmpty()
