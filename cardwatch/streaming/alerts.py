"""Fraud alerts on payments as they arrive, by a score learned beforehand.

The score and its cutoff are learned once from delivered payments and stored; a restart takes
the stored ones, so a payment's score never depends on when or with what others it arrives.
Spark's file sink lists the files of each finished micro-batch in its log, so an alert is
neither lost nor written twice when the stream is stopped and started again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.model import score_payments, train_fraud_model
from cardwatch.session import new_version
from cardwatch.sinks.steps import stored_once

ALERTS = "seq bigint, fraud_score double, alert boolean"


class FraudAlerts:
    """Scores a stream of payments and marks the likeliest frauds; all state is in ``out_dir``.

    history: payments with their ``fraud`` label, read only if no score is stored yet.
    alert_share: share of the history that would have been alerted, which sets the cutoff.
    Without a labelled fraud in the history every score is 0 and nothing is alerted.
    """

    def __init__(self, spark: SparkSession, out_dir: str, history: DataFrame, alert_share: float = 0.01):
        self.spark, self.alerts_dir, self.checkpoint = spark, f"{out_dir}/alerts", f"{out_dir}/checkpoint"
        self.score = stored_once(
            spark, f"{out_dir}/score", lambda: self._learn(history, f"{out_dir}/model", alert_share)).first()

    def _learn(self, history: DataFrame, models_dir: str, alert_share: float) -> DataFrame:
        """One row: where the model is stored, and the least score that raises an alert."""
        path = cutoff = None
        if history.filter("fraud = 1").limit(1).count():
            model, path = train_fraud_model(history), new_version(models_dir)
            model.save(path)
            cutoff = score_payments(model, history).approxQuantile("fraud_score", [1 - alert_share], alert_share / 20)[0]
        return self.spark.createDataFrame([(path, cutoff)], "model string, cutoff double")

    def scored(self, payments: DataFrame) -> DataFrame:
        """(seq, fraud_score, alert) for payments of a table or a stream."""
        if self.score["model"] is None:
            return payments.select("seq", F.lit(0.0).alias("fraud_score"), F.lit(False).alias("alert"))
        rows = score_payments(PipelineModel.load(self.score["model"]), payments)
        return rows.withColumn("alert", F.col("fraud_score") >= self.score["cutoff"])

    def start(self, payments: DataFrame, available_now: bool = False, poll: str = "2 seconds"):
        """Begin, or go on after a stop, to score a stream of payments."""
        writer = self.scored(payments).writeStream.format("parquet").option("path", self.alerts_dir) \
            .option("checkpointLocation", self.checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=poll)).start()

    def drain(self, payments: DataFrame) -> DataFrame:
        """Score all payments that the stream has now, then return every row scored so far."""
        self.start(payments, available_now=True).awaitTermination()
        return self.spark.read.schema(ALERTS).parquet(self.alerts_dir)
