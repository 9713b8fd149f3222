"""The ledger's consumer rules pending chunks once, wherever it is stopped."""

import os
import threading
from datetime import datetime, timezone

import pytest
from cardwatch.plans.service import run_detection_service
from cardwatch.schemas import FEED_COLUMNS
from cardwatch.settings import DEFAULT_SETTINGS
from cardwatch.sources.chunk_files import list_files

SETTINGS = DEFAULT_SETTINGS.with_(merchant_gate=150)
KEY = ["chunk_id", "pattern_id", "customer_name", "merchant_id", "occurrence", "detection_id"]


def _day(day):
    return datetime(2026, 1, day, tzinfo=timezone.utc)


def _make_inbox(spark, tmp_path):
    """Made-up chunk files of 100 rows, and a ledger that also names absent and handled ones."""
    folder = tmp_path / "files" / "in"
    folder.mkdir(parents=True)
    lines = "".join(f"{k},c{k % 2},1,M,z,m1,z,food,5.0,0\n" for k in range(100))
    for name in ("a", "b", "c", "old", "unknown"):
        (folder / f"{name}.csv").write_text(",".join(FEED_COLUMNS) + "\n" + lines + "1,c0,1,M,z,,z,food,5.0,0\n")
    (folder / "empty.csv").write_text("")
    (folder / "_temporary").mkdir()
    (folder / "_temporary" / "late.csv").write_text("")
    ledger = [("a", "in/a.csv", False, _day(3)), ("b", "in/b.csv", False, _day(2)), ("c", "in/c.csv", False, None),
              ("old", "in/old.csv", True, _day(1)), ("empty", "in/empty.csv", False, _day(1)),
              ("late", "in/_temporary/late.csv", False, _day(1)), ("gone", "in/gone.csv", False, _day(1)),
              ("x", None, False, _day(1)), ("y", "in/old.csv", None, _day(1))]
    spark.createDataFrame(ledger, "chunk_id string, s3_path string, processed boolean, created_at timestamp") \
        .write.parquet(str(tmp_path / "ledger"))
    return tmp_path


@pytest.fixture()
def inbox(spark, tmp_path):
    return _make_inbox(spark, tmp_path)


def _outcome(spark, queue):
    table = spark.read.parquet(f"{queue.out_dir}/pattern_detections")
    assert table.count() == table.select("detection_id").distinct().count()
    return ({r.detection_id for r in table.collect()},
            {r.chunk_id: r.processed for r in queue.ledger().collect()},
            [tuple(r)[:2] for r in queue.merchant_stats().collect()])


def test_unfinished_files_are_not_listed(spark, inbox):
    names = [path.rsplit("/", 1)[1] for path, _, _ in list_files(spark, str(inbox / "files"))]
    assert sorted(names) == ["a.csv", "b.csv", "c.csv", "empty.csv", "old.csv", "unknown.csv"]


def test_listing_bears_writers_that_remove_unfinished_folders(spark, tmp_path):
    """A writer's hidden folders come and go while the folder is listed."""
    (tmp_path / "done.csv").write_text("a")
    stopped = threading.Event()

    def write() -> None:
        while not stopped.is_set():
            for act in (os.makedirs, os.removedirs):
                for n in range(20):
                    act(tmp_path / f".staging-{n}" / "task" / "part")

    writer = threading.Thread(target=write)
    writer.start()
    try:
        assert all(len(list_files(spark, str(tmp_path))) == 1 for _ in range(50))
    finally:
        stopped.set()
        writer.join()
