"""Chunk files bound by their own headers, CSV round trips and chunk publication."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from cardwatch.operators.chunking import assign_chunks
from cardwatch.schemas import FEED_COLUMNS, STORED_DETECTION_SCHEMA
from cardwatch.sinks import files as sinks
from cardwatch.sources.columns import MissingColumnsError
from cardwatch.sources.csv_feed import read_feed_csv

HEADER = ",".join(FEED_COLUMNS)


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_feed_positions_do_not_depend_on_how_files_are_dealt_to_tasks(spark, scratch):
    # Made-up feed files for the test, of unequal length.
    d = f"{scratch}/parts"
    for k in range(12):
        lines = "".join(f"{k},C_{k}_{n},30,M,'1',M_X,'2',es_food,1,0\n" for n in range(40 * (k % 3) + 1))
        write(d, f"part_{k:02}.csv", f"{HEADER}\n{lines}")
    expected = [f"C_{k}_{n}" for k in range(12) for n in range(40 * (k % 3) + 1)]
    feed = read_feed_csv(spark, d)
    for tasks in ("1", "5", "12"):
        spark.conf.set("spark.sql.files.minPartitionNum", tasks)
        try:
            for rows in (feed, read_feed_csv(spark, d)):
                assert [r.customer for r in rows.orderBy("seq").collect()] == expected
                assert rows.agg(F.max("seq")).first()[0] == len(expected) - 1
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")


def test_feed_csv_fails_naming_missing_columns(spark, scratch):
    d = f"{scratch}/feed"
    write(d, "part_0.csv", "step,customer\n1,a\n")
    try:
        read_feed_csv(spark, d)
    except MissingColumnsError as err:
        assert "amount" in err.missing and "merchant" in err.missing
    else:
        raise AssertionError("expected a missing-columns error")


def test_detections_csv_round_trip(spark, scratch):
    now = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [("a" * 32, now, now, "PatId3", "DEI-NEEDED", "", "M_1", False, now),
            ("b" * 32, now, now, "PatId2", "CHILD", None, "M_,2", True, now),
            ("c" * 32, now, now, "PatId1", "UPGRADE", ' C "x"\nz ', "M_3", False, now)]
    df = spark.createDataFrame(rows, STORED_DETECTION_SCHEMA)
    sinks.write_csv(df, f"{scratch}/out")
    back = sorted(tuple(r) for r in sinks.read_csv(spark, f"{scratch}/out", STORED_DETECTION_SCHEMA).collect())
    expected = sorted(tuple(None if v == "" else v for v in r) for r in df.collect())
    assert back == expected


def test_publish_chunks_one_file_per_chunk_and_rewrite(spark, scratch):
    feed = spark.createDataFrame(
        [(i, i, f"c{i}", "30", "M", "'1'", None if i == 3 else "m", "'2'", "es_x",
          float("nan") if i == 2 else 1.0, 0) for i in range(7)],
        "seq long, step long, customer string, age string, gender string, zipcodeOri string, "
        "merchant string, zipMerchant string, category string, amount double, fraud long")
    out = f"{scratch}/chunks"
    chunked = assign_chunks(feed, 3)
    sinks.publish_chunks(chunked, out)
    sinks.publish_chunks(chunked.filter(F.col("chunk_id") == 1), out)
    for chunk in range(3):
        names = [n for n in os.listdir(f"{out}/chunk_id={chunk}") if n.endswith(".csv")]
        assert len(names) == 1
    back = sorted((r.chunk_id, r.line, r.step, r.merchant, r.amount)
                  for r in sinks.read_published_chunks(spark, out).collect())
    assert back == [(0, 1, 0, "m", 1.0), (0, 2, 1, "m", 1.0), (0, 3, 2, "m", None),
                    (1, 1, 3, None, 1.0), (1, 2, 4, "m", 1.0), (1, 3, 5, "m", 1.0),
                    (2, 1, 6, "m", 1.0)]


def test_chunk_partitions_are_one_file_each(spark, scratch):
    rows = spark.range(60).selectExpr("id % 3 AS chunk_id", "id AS value").repartition(8)
    sinks.write_chunk_partitions(rows, f"{scratch}/partitions")
    files = [f for _, _, names in os.walk(f"{scratch}/partitions/") for f in names if f.endswith(".parquet")]
    assert len(files) == 3 and spark.read.parquet(f"{scratch}/partitions").count() == 60
