from pyspark.sql import types as T

from cardwatch.schemas import FEED_COLUMNS, FEED_TYPES
from cardwatch.streaming.alerts import FraudAlerts

SCHEMA = T.StructType([T.StructField("seq", T.LongType())] + [T.StructField(c, FEED_TYPES[c]) for c in FEED_COLUMNS])


def _payment(seq, amount, merchant="m1", fraud=0, gender="M"):
    return (seq, 5, "c1", "3", gender, "z", merchant, "z", "food", amount, fraud)


def _history(spark):
    """Large payments are the frauds."""
    return spark.createDataFrame(
        [_payment(k, 900.0 + k % 7 if k % 50 == 0 else 10.0 + k % 13, fraud=int(k % 50 == 0)) for k in range(1000)], SCHEMA)


def _deliver(spark, folder, *rows):
    spark.createDataFrame(list(rows), SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _drain(spark, alerts, inbox):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
    return {r.seq: (r.fraud_score, r.alert) for r in alerts.drain(stream).collect()}


def test_alerts_go_on_after_a_restart_with_the_stored_score(spark, tmp_path):
    inbox, out = str(tmp_path / "in"), str(tmp_path / "out")
    odd = [_payment(2, None, None, None, None), _payment(3, float("nan"), "new"), _payment(4, float("inf")),
           (5, *[None] * len(FEED_COLUMNS))]
    _deliver(spark, inbox, _payment(0, 950.0), _payment(1, 12.0), *odd)
    first = _drain(spark, FraudAlerts(spark, out, _history(spark), alert_share=0.02), inbox)
    assert first[0][1] and not first[1][1] and sorted(first) == [0, 1, 2, 3, 4, 5]
    assert all(0 <= score <= 1 for score, _ in first.values())
    _deliver(spark, inbox, _payment(9, 950.0))
    unread = spark.createDataFrame([], SCHEMA)
    again = FraudAlerts(spark, out, unread)
    stream = spark.readStream.schema(SCHEMA).parquet(inbox)
    rows = again.drain(stream).collect()
    assert len(rows) == 7 and {r.seq: (r.fraud_score, r.alert) for r in rows} == first | {9: first[0]}


def test_a_history_without_fraud_alerts_nothing(spark, tmp_path):
    inbox = str(tmp_path / "in")
    _deliver(spark, inbox, _payment(0, 950.0))
    alerts = FraudAlerts(spark, str(tmp_path / "out"), spark.createDataFrame([], SCHEMA))
    assert _drain(spark, alerts, inbox) == {0: (0.0, False)}
