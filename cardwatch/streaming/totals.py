"""Totals that stay current while rows stream in, repeated rows counting once.

Spark's state store remembers which rows were seen, so a repeated one is dropped however late
it comes. What is new in a micro-batch is added to the totals that the batch before left.
Totals are stored once per micro-batch id: a batch that Spark replays after a stop adds
nothing twice, and readers open only the newest. The remembered rows grow with the distinct
rows of the stream, so they are kept on the executors' disks, with a bounded part in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.money import cents_to_decimal, to_cents
from cardwatch.schemas import FEED_COLUMNS
from cardwatch.sinks.steps import folder_names, newest_finished, stored_once

DAY_STEPS = 24

_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's settings are put back.

    A stream takes its settings when it starts; started again, it keeps the store it began with.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class RunningTotals:
    """Sums of the distinct rows of a stream, kept in ``out_dir``.

    keys: columns that name a total; sums: columns added up, each over the rows of a key.
    """

    def __init__(self, spark: SparkSession, out_dir: str, keys: list[str], sums: dict[str, Column]):
        self.spark, self.keys, self.sums = spark, keys, sums
        self.totals, self.checkpoint = f"{out_dir}/totals", f"{out_dir}/checkpoint"

    def start(self, distinct_rows: DataFrame, available_now: bool = False, poll: str = "2 seconds"):
        """Begin, or go on after a stop, to add the rows of a stream."""
        writer = distinct_rows.dropDuplicates().writeStream.outputMode("append").foreachBatch(self._add) \
            .option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=poll)
        with state_on_disk(self.spark):
            return writer.start()

    def drain(self, distinct_rows: DataFrame) -> DataFrame:
        """Add all rows that the stream has now, then return the totals."""
        self.start(distinct_rows, available_now=True).awaitTermination()
        current = self.current()
        if current is not None:
            return current
        kinds = distinct_rows.select(*self.keys).schema
        for name in self.sums:
            kinds = kinds.add(name, "bigint")
        return self.spark.createDataFrame([], kinds)

    def _before(self, batch_id: int) -> DataFrame | None:
        earlier = [name for name in folder_names(self.spark, self.totals) if int(name) < batch_id]
        return newest_finished(self.spark, f"{self.totals}/{earlier[-1]}") if earlier else None

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        def merged() -> DataFrame:
            new = batch.groupBy(*self.keys).agg(*[F.sum(x).cast("bigint").alias(c) for c, x in self.sums.items()])
            before = self._before(batch_id)
            return new if before is None else before.unionByName(new).groupBy(*self.keys).agg(
                *[F.sum(c).alias(c) for c in self.sums])

        stored_once(self.spark, f"{self.totals}/{batch_id:012d}", merged)

    def current(self) -> DataFrame | None:
        """Totals after the newest micro-batch; None before the first."""
        return self._before(1 << 62)


def merchant_genders(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Distinct male and female customers per merchant over all streamed feed rows so far."""
    known = rows.filter("merchant is not null").select(
        F.col("merchant").alias("merchant_id"), *[F.when(F.col("gender") == g, F.col("customer")).alias(g) for g in "MF"])
    totals = RunningTotals(spark, out_dir, ["merchant_id"], {
        "male_customers": F.col("M").isNotNull().cast("int"), "female_customers": F.col("F").isNotNull().cast("int")})
    return totals.drain(known)


def merchant_days(spark: SparkSession, payments: DataFrame, out_dir: str) -> DataFrame:
    """Each merchant's payments and takings per day, and what of them was fraud.

    A payment counts on the day of its own hour, however late it arrives, and once, however
    often it is delivered. Amounts are rounded to cents; those that are no finite number
    count as nothing. Payments without a merchant or an hour are left out.
    """
    amount = F.when(F.isnan("amount"), F.lit(float("nan"))).otherwise(F.col("amount") + 0.0)  # one NaN, one zero
    rows = payments.filter("merchant is not null and step is not null").select(
        F.col("merchant").alias("merchant_id"), F.floor(F.col("step") / DAY_STEPS).alias("day"),
        *[amount.alias(c) if c == "amount" else F.col(c) for c in FEED_COLUMNS])
    cents = F.coalesce(to_cents(F.when(F.abs("amount") < float("inf"), F.col("amount"))), F.lit(0))
    fraud = F.coalesce(F.col("fraud") == 1, F.lit(False))
    totals = RunningTotals(spark, out_dir, ["merchant_id", "day"], {
        "payments": F.lit(1), "amount": cents, "fraud_payments": fraud.cast("int"), "fraud_amount": F.when(fraud, cents).otherwise(0)})
    return totals.drain(rows).select(
        "merchant_id", "day", "payments", cents_to_decimal(F.col("amount")).alias("amount"),
        "fraud_payments", cents_to_decimal(F.col("fraud_amount")).alias("fraud_amount"))
