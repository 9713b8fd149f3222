"""Steps that keep a task's rows in memory give each task a bounded number of them."""

import os
import re

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import audit, cleaning, model, shares
from cardwatch.schemas import FEED_COLUMNS, FEED_TYPES
from cardwatch.sinks.files import publish_chunks
from cardwatch.sources.chunk_files import file_headers

SCHEMA = "seq bigint, " + ", ".join(f"{c} {FEED_TYPES[c].simpleString()}" for c in FEED_COLUMNS)


@pytest.fixture()
def payments(spark, monkeypatch):
    """Made-up payments for the test, each delivered twice; large ones are frauds."""
    monkeypatch.setattr(shares, "ROWS_PER_TASK", 10)
    rows = [(k, n, f"C{n % 37}", "3", "M", "z", f"M{n % 5}", "z", "food", 900.1 + n % 7 if n % 20 == 0 else 10.3 + n % 13, int(n % 20 == 0))
            for k in range(1000) for n in [k % 500]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("copies_of", [cleaning.clean_payments, audit.duplicate_deliveries])
def test_copies_are_grouped_in_bounded_shares(payments, copies_of):
    found = copies_of(payments)
    assert "hashpartitioning(seq" in found._jdf.queryExecution().executedPlan().toString()
    shared = shares.shared_out(payments)
    assert shared.rdd.getNumPartitions() == 100
    assert max(r[0] for r in shared.groupBy(F.spark_partition_id()).count().select("count").collect()) < 40
    first = "seq" if "seq" in found.columns else "first_seq"
    assert sorted(r[first] for r in found.collect()) == list(range(500))


def test_the_number_of_tasks_that_group_copies_by_content_follows_the_rows(payments):
    assert cleaning.clean_payments(payments).rdd.getNumPartitions() == 100


def test_chunks_are_published_by_as_many_tasks_as_their_rows_need(payments, scratch):
    publish_chunks(payments.withColumn("chunk_id", F.floor(F.col("seq") / 20)), scratch)
    files = [name for _, _, names in os.walk(scratch) for name in names if name.endswith(".csv")]
    assert len(files) == 50
    assert len({re.match("part-([0-9]+)", name)[1] for name in files}) > 20


def test_fraud_scores_do_not_depend_on_how_the_table_is_cut(payments, monkeypatch):
    monkeypatch.setattr(shares, "ROWS_PER_TASK", 500)

    def scores(training):
        return {r.seq: r.fraud_score for r in model.score_payments(model.train_fraud_model(training), payments).collect()}

    assert scores(payments.coalesce(1)) == scores(payments.repartition(7, "customer"))


def test_conditions_on_headers_are_not_checked_on_every_record(spark):
    records = spark.range(100).select(
        F.lit("a.csv").alias("file_path"), F.col("id").alias("_id"), F.array(F.lit("step"), F.lit(None)).alias("fields"))
    plan = file_headers(records).filter(F.array_contains("columns", "step"))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("array_contains") < plan.find("Join")
