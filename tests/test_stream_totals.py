"""Totals of streamed payments: late and repeated rows, several micro-batches, a restart."""

from decimal import Decimal

from pyspark.sql import types as T

from cardwatch.schemas import FEED_COLUMNS, FEED_TYPES
from cardwatch.streaming.totals import merchant_days, merchant_genders

SCHEMA = T.StructType([T.StructField(c, FEED_TYPES[c]) for c in FEED_COLUMNS])


def _payment(step, merchant, amount, fraud=0, customer="c1", gender="M"):
    return (step, customer, "3", gender, "z", merchant, "z", "food", amount, fraud)


def _deliver(spark, folder, *rows):
    spark.createDataFrame(list(rows), SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_and_repeated_payments_are_booked_once_on_their_day(spark, tmp_path):
    inbox, nan = str(tmp_path / "in"), float("nan")

    def days():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
        return {(r.merchant_id, r.day): tuple(r)[2:] for r in merchant_days(spark, stream, str(tmp_path / "out")).collect()}

    _deliver(spark, inbox, _payment(1, "m1", 1.25), _payment(30, "m1", 2.0, 1), _payment(None, "m1", 9.0))
    _deliver(spark, inbox, _payment(1, "m1", 1.25), _payment(2, "m1", nan), _payment(2, "m1", nan), _payment(3, None, 1.0))
    first = days()
    assert first == {("m1", 0): (2, Decimal("1.25"), 0, Decimal("0.00")), ("m1", 1): (1, Decimal("2.00"), 1, Decimal("2.00"))}
    assert days() == first
    _deliver(spark, inbox, _payment(30, "m1", 2.0, 1), _payment(0, "m1", -3.0, 1), _payment(0, "m1", float("inf"), None))
    assert days() == first | {("m1", 0): (4, Decimal("-1.75"), 1, Decimal("-3.00"))}


def test_customers_count_once_per_merchant_and_gender(spark, tmp_path):
    inbox = str(tmp_path / "in")
    _deliver(spark, inbox, _payment(1, "m1", 1.0), _payment(2, "m1", 1.0), _payment(1, "m2", 1.0, gender=" M"))
    _deliver(spark, inbox, _payment(3, "m1", 1.0), _payment(3, "m1", 1.0, gender="F"), _payment(3, "m1", 1.0, customer="c2"),
             _payment(3, "m1", 1.0, customer=None))
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
    rows = merchant_genders(spark, stream, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, rows)) == [("m1", 2, 1), ("m2", 0, 0)]


def test_remembered_rows_are_kept_on_disk(spark, tmp_path):
    inbox, store = str(tmp_path / "in"), "spark.sql.streaming.stateStore.providerClass"
    _deliver(spark, inbox, _payment(1, "m1", 1.0))
    before = spark.conf.get(store, None)
    merchant_days(spark, spark.readStream.schema(SCHEMA).parquet(inbox), str(tmp_path / "out"))
    assert spark.conf.get(store, None) == before
    state = tmp_path / "out" / "checkpoint" / "state"
    assert list(state.rglob("*.zip")) and not list(state.rglob("*.delta"))
