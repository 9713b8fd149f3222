"""Checking, rebuilding and handing over delivered detections."""

from datetime import datetime, timedelta, timezone

import pytest

from cardwatch.plans import delivery
from cardwatch.schemas import STORED_DETECTION_SCHEMA

HEADER = "y_start_time,detection_time,pattern_id,action_type,customer_name,merchant_id\n"


def _at(minute):
    return datetime(2026, 2, 9, 1, minute, 0, 5, tzinfo=timezone.utc)


def _text(minute):
    return f"2026-02-09 {6 + (minute + 30) // 60:02d}:{(minute + 30) % 60:02d}:00.000005+05:30"


def _write(spark, tables, rows):
    spark.createDataFrame(rows, STORED_DETECTION_SCHEMA).write.mode("append").parquet(f"{tables}/pattern_detections.parquet")


@pytest.fixture()
def store(spark, tmp_path):
    """Made-up detections: in both places, in one, stored or delivered twice, with odd text."""
    day = timedelta(days=1)
    _write(spark, tmp_path, [
        ("1", _at(0), _at(1), "PatId3", "DEI-NEEDED", "", "m1", False, _at(2)),
        ("2", _at(0), _at(1), "PatId2", "CHILD", None, "m1", False, _at(2) + day),
        ("3", _at(0), _at(1), "PatId2", "CHILD", None, "m1", True, _at(2)),
        ("4", _at(0), _at(1), "PatId2", "CHILD", "c, 1", "m1", None, None),
        ("5", _at(0), _at(1), "PatId2", "CHILD", "c, 1", "m1", False, _at(3)),
        ("6", _at(0), _at(2), "PatId2", "CHILD", "c, 1", "m1", False, _at(3))])
    files = tmp_path / "files"
    (files / "more").mkdir(parents=True)
    line = f"{_text(0)},{_text(1)}"
    (files / "a.csv").write_text(HEADER + f"{line},PatId3,DEI-NEEDED,,m1\n{line},PatId2,CHILD,,m1\n")
    swapped = ",".join(reversed(HEADER.strip().split(",")))
    (files / "more" / "b.csv").write_text(swapped + "\n" + 2 * f'm1,"c, 1",CHILD,PatId2,{_text(3)},{_text(0)}\n')
    (files / "bad.csv").write_text("y_start_time,detection_time\n" + line + "\n")
    (files / "empty.csv").write_text("")
    return tmp_path


def test_detections_in_one_place_only_are_listed(spark, store):
    rows = delivery.detection_delivery_check(spark, str(store), str(store / "files"))
    found = {(r.detection_time.astimezone(timezone.utc).minute, r.customer_name, r.found_in, r.copies) for r in rows.collect()}
    assert found == {(1, "c, 1", "table", 2), (2, "c, 1", "table", 1), (3, "c, 1", "files", 2)}


def test_rebuilt_store_holds_every_detection_once(spark, store):
    rebuilt = delivery.rebuild_detection_store(spark, str(store), str(store / "files"), str(store / "new"))
    rows = {r.detection_id: r for r in rebuilt.collect()}
    assert len(rows) == 5 and {"1", "3", "5", "6"} < set(rows)
    assert rows["3"].processed and not rows["5"].processed and rows["1"].customer_name == "" and rows["3"].customer_name is None
    rebuilt.write.parquet(str(store / "again" / "pattern_detections.parquet"))
    assert not delivery.detection_delivery_check(spark, str(store / "again"), str(store / "new" / "detections")).count()
    again = delivery.rebuild_detection_store(spark, str(store / "again"), str(store / "new" / "detections"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows.values()), key=str)


@pytest.mark.parametrize("stop", [1, 2])
def test_detections_are_handed_over_once(spark, store, monkeypatch, stop):
    writes, write = {"left": stop}, delivery.stored_once

    def breaking(*args):
        if not writes["left"]:
            raise RuntimeError("stopped for the test")
        writes["left"] -= 1
        return write(*args)

    out = str(store / "dispatch")
    with monkeypatch.context() as patch:
        patch.setattr(delivery, "stored_once", breaking)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            delivery.dispatch_detections(spark, str(store), out)
    _write(spark, store, [("7", _at(0), _at(9), "PatId2", "CHILD", "c2", "m1", False, _at(9))])
    delivery.dispatch_detections(spark, str(store), out)
    handed = spark.read.parquet(f"{out}/*/handed_over/*")
    assert sorted(r.detection_ids for r in handed.collect()) == [["1"], ["4", "5"], ["6"], ["7"]]
    table = delivery.newest_finished(spark, f"{out}/00000001/table")
    assert {r.detection_id for r in table.filter("processed").collect()} == set("1234567")
    assert delivery.dispatch_detections(spark, str(store), out).count() == 0
