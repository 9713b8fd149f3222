"""Jobs over the cleaned payment history and over what became of detected customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import cleaning, ranking
from cardwatch.operators.chunking import feed_positions
from cardwatch.plans.rules import all_detections
from cardwatch.session import new_work_dir
from cardwatch.settings import CHILD_RULE, DEFAULT_SETTINGS, UPGRADE_RULE, RuleSettings
from cardwatch.sinks.steps import stored_once
from cardwatch.sources.feed import load_importance, load_payments
from cardwatch.sources.tables import table_path
from cardwatch.streaming.alerts import FraudAlerts
from cardwatch.streaming.totals import merchant_days


def clean_payment_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feed as a clean history, stored in ``out_dir/payments``; rows without a merchant
    go to ``out_dir/rejects`` as delivered."""
    out_dir = out_dir or new_work_dir(spark, "history")
    feed = load_payments(spark, tables_dir)
    stored_once(spark, f"{out_dir}/rejects", lambda: cleaning.unusable_payments(feed))
    return stored_once(spark, f"{out_dir}/payments", lambda: cleaning.clean_payments(feed))


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per customer: gender, age and zip code as most payments show them."""
    return cleaning.customer_records(cleaning.clean_payments(load_payments(spark, tables_dir)))


def common_purchase_points(spark: SparkSession, tables_dir: str, hours: int = 168) -> DataFrame:
    """Merchants where customers paid shortly before they were first defrauded."""
    return cleaning.purchase_points(load_payments(spark, tables_dir), hours)


def detected_customer_risk(spark: SparkSession, tables_dir: str,
                           settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The fraud record of every customer picked for an upgrade or child action.

    Payments and importance edges are each cut to the detected customers and counted per
    customer before they meet, so that neither multiplies the other's rows.
    """
    detected = ranking.named(all_detections(spark, tables_dir, settings), "customer_name").filter(
        F.col("action_type").isin(UPGRADE_RULE[1], CHILD_RULE[1])).groupBy("action_type", "customer_name").agg(
            F.count_distinct("merchant_id").alias("merchants"))
    folder = new_work_dir(spark, "detected-customers")
    picked = stored_once(spark, folder, lambda: detected)
    names = picked.select("customer_name").distinct()

    def record(rows: DataFrame, customer: str, count: str) -> DataFrame:
        return rows.select(F.col(customer).alias("customer_name"), "fraud").join(names, "customer_name", "left_semi") \
            .groupBy("customer_name").agg(F.count("*").alias(count), F.count_if(F.col("fraud") == 1).alias(f"fraud_{count}"))

    return picked.join(record(load_payments(spark, tables_dir), "customer", "payments"), "customer_name", "left") \
        .join(record(load_importance(spark, tables_dir), "Source", "edges"), "customer_name", "left") \
        .fillna(0).select("action_type", "customer_name", "merchants", "payments", "fraud_payments", "edges", "fraud_edges")


def stream_merchant_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily takings and fraud losses of each merchant, from the payments table's files as a
    stream. With the same ``out_dir`` a later call adds only files that came since."""
    return merchant_days(spark, _payment_stream(spark, tables_dir), out_dir or new_work_dir(spark, "merchant-days"))


def stream_fraud_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fraud scores and alerts for the last third of the payments, streamed from the table's
    files, by a score learned from the payments delivered before them.

    With the same ``out_dir`` a later call keeps the score and the point from which payments
    are scored, and adds only files that came since.
    """
    out_dir = out_dir or new_work_dir(spark, "fraud-alerts")
    feed = load_payments(spark, tables_dir)

    def first_streamed() -> DataFrame:
        places = feed_positions(feed.select("seq"))
        return places.filter(F.col("position") == F.lit(2 * feed.count() // 3)).select("seq")

    start = stored_once(spark, f"{out_dir}/start", first_streamed).first()
    start = start["seq"] if start else 0
    alerts = FraudAlerts(spark, out_dir, feed.filter(F.col("seq") < start))
    return alerts.drain(_payment_stream(spark, tables_dir).filter(F.col("seq") >= start))


def _payment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(tables_dir, "payments")
    # A plain path of a stream must be a folder; a pattern may also match a single file.
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
