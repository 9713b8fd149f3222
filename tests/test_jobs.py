"""Batch jobs: producer and consumer reruns, backfill, approximate counts, fraud scores."""

import os

import pytest

from cardwatch.plans import  producer, rules, sensitivity
from cardwatch.session import local_path
from cardwatch.settings import RuleSettings


def test_producer_rerun_publishes_same_files_and_registers_nothing_twice(spark, sf001, scratch):
    first = sorted(tuple(r)[:4] for r in producer.ingest_chunk_feed(spark, sf001, out_dir=scratch).collect())
    second = sorted(tuple(r)[:4] for r in producer.ingest_chunk_feed(spark, sf001, out_dir=scratch).collect())
    assert first == second
    n = spark.read.parquet(f"{sf001}/payments.parquet").count()
    assert sum(r[1] for r in first) == n
    assert [r[0] for r in first] == list(range((n - 1) // 20_000 + 1))
    ledger = spark.read.parquet(f"{scratch}/chunk_ledger")
    assert ledger.count() == len(first) and ledger.filter("processed").count() == 0
    for chunk in range(len(first)):
        names = [x for x in os.listdir(f"{scratch}/input-chunks/chunk_id={chunk}") if x.endswith(".csv")]
        assert len(names) == 1
    assert all(os.path.isdir(local_path(r.s3_path)) for r in ledger.collect())


def test_producer_fails_before_writing_when_columns_are_missing(spark, scratch):
    tables = f"{scratch}/tables"
    spark.createDataFrame([(0, 1, "c")], "seq long, step long, customer string") \
        .write.parquet(f"{tables}/payments.parquet")
    with pytest.raises(ValueError) as err:
        producer.ingest_chunk_feed(spark, tables, out_dir=f"{scratch}/out")
    assert "merchant" in str(err.value) and "amount" in str(err.value)
    assert not os.path.exists(f"{scratch}/out")


def _chunks_with_files(folder):
    newest = f"{folder}/{max(os.listdir(folder))}"
    return {int(d.split("=")[1]) for d in os.listdir(newest) if "=" in d}


def test_whole_history_is_one_chunk(spark, sf001):
    got = rules.whole_history_detections(spark, sf001)
    assert {r.chunk_id for r in got.select("chunk_id").distinct().collect()} <= {0}


def test_threshold_changes_match_runs_of_their_own(spark, sf001):
    settings = RuleSettings(chunk_size=20_000, merchant_gate=3_000, pair_min_count=20, female_floor=40)
    rows = {(r.pattern_id, r.parameter, r.change): tuple(r)[3:]
            for r in sensitivity.threshold_sensitivity(spark, sf001, settings).collect()}
    assert len(rows) == 18

    def pairs(job, **changes):
        return {(r.customer_name, r.merchant_id) for r in job(spark, sf001, settings.with_(**changes)).collect()}

    for rule, name, change, job, changes in (
            ("PatId1", "G", "half", rules.pattern_upgrade, {"merchant_gate": 1_500}),
            ("PatId2", "A", "double", rules.pattern_child, {"pair_max_avg": 60.0}),
            ("PatId3", "S", "half", rules.pattern_gender_gap, {"chunk_size": 10_000})):
        usual, new = pairs(job), pairs(job, **changes)
        assert usual != new and rows[rule, name, change] == (len(new), len(new - usual), len(usual - new))
