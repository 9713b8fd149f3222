"""A clean payment history from a feed of quoted, padded and repeated values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.shares import task_count
from cardwatch.schemas import FEED_COLUMNS

TEXT_COLUMNS = ["customer", "age", "gender", "zipcodeOri", "merchant", "zipMerchant", "category"]
CODES = ["customer", "gender", "merchant"]
PADDING = " '"
# Shares are dealt to tasks by hash; with many a task, all tasks get about the same.
SHARES_PER_TASK = 50


def _clean(name: str) -> Column:
    if name == "amount":
        return F.when(~F.isnan(name), F.col(name))
    if name not in TEXT_COLUMNS:
        return F.col(name)
    text = F.btrim(F.col(name), F.lit(PADDING))
    text = F.when(text != "", text)
    return F.upper(text) if name in CODES else text


def clean_payments(feed: DataFrame) -> DataFrame:
    """Payments with spaces and single quotes taken off both ends of their text, codes in
    upper case and NaN amounts as missing; of equal payments only the first delivery stays.

    Copies are combined within shares of the feed before payments are exchanged by content, so
    that any number of copies is a few rows from then on. A task holds its distinct payments in
    memory meanwhile, so the number of tasks of both steps follows the length of the feed. Rows
    without a merchant are left out; ``unusable_payments`` has them.
    """
    tasks = task_count(feed)
    cleaned = feed.select("seq", *[_clean(c).alias(c) for c in FEED_COLUMNS]).filter(F.col("merchant").isNotNull())
    shares = cleaned.withColumn("seq_share", F.pmod("seq", F.lit(tasks * SHARES_PER_TASK))).repartition(tasks, "seq_share")
    first = F.min("seq").alias("seq")
    combined = shares.groupBy("seq_share", *FEED_COLUMNS).agg(first).repartition(tasks, *FEED_COLUMNS)
    return combined.groupBy(*FEED_COLUMNS).agg(first).select("seq", *FEED_COLUMNS)


def unusable_payments(feed: DataFrame) -> DataFrame:
    """Rows whose merchant is null or nothing but spaces and quotes, as delivered."""
    return feed.filter(_clean("merchant").isNull())


def customer_records(payments: DataFrame) -> DataFrame:
    """One record per customer from clean payments that may contradict each other.

    Gender, age and zip code are each the value in most of the customer's payments, the one
    seen last if several tie; null and ``U`` (unknown; for a zip code only null) don't count.
    Payments are first counted by customer and the three values together, so that a busy
    customer is a handful of rows from then on.
    """
    kinds = {"gender": F.when(F.col("gender") != "U", F.col("gender")),
             "age": F.when(F.col("age") != "U", F.col("age")), "zipcode": F.col("zipcodeOri")}
    combined = payments.filter(F.col("customer").isNotNull()).groupBy("customer", "gender", "age", "zipcodeOri").agg(
        F.count("*").alias("payments"), F.max("seq").alias("last_seq"),
        F.min("step").alias("first_step"), F.max("step").alias("last_step")).withColumn("values", F.array(*[
            F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in kinds.items()]))
    per_value = combined.select("customer", F.inline("values"), "payments", "last_seq", "first_step", "last_step") \
        .groupBy("customer", "kind", "value").agg(
            F.sum("payments").alias("payments"), F.max("last_seq").alias("last_seq"),
            F.min("first_step").alias("first_step"), F.max("last_step").alias("last_step"))
    rank = F.struct("payments", "last_seq")
    return per_value.groupBy("customer").agg(
        *[F.max_by("value", F.when((F.col("kind") == kind) & F.col("value").isNotNull(), rank)).alias(kind) for kind in kinds],
        F.sum(F.when(F.col("kind") == "age", F.col("payments"))).alias("payments"),
        F.min("first_step").alias("first_step"), F.max("last_step").alias("last_step"))


def purchase_points(payments: DataFrame, hours: int = 168) -> DataFrame:
    """Per merchant, the customers who paid there before any fraud against them, and how many
    of those were defrauded within ``hours`` of such a payment.

    Payments without an hour or a customer are not used. Only the last clean hour of each
    customer at each merchant matters, so repeated payments and deliveries fold into it.
    """
    named = payments.filter(F.col("step").isNotNull() & F.col("customer").isNotNull() & (F.col("customer") != ""))
    first_fraud = named.filter("fraud = 1").groupBy("customer").agg(F.min("step").alias("first_fraud"))
    hourly = named.filter(F.col("merchant").isNotNull()).select("merchant", "customer", "step").distinct()
    clean = hourly.join(first_fraud, "customer", "left").filter(
        F.col("first_fraud").isNull() | (F.col("step") < F.col("first_fraud")))
    return clean.groupBy(F.col("merchant").alias("merchant_id"), "customer").agg(
        F.max("step").alias("last"), F.max("first_fraud").alias("first_fraud")).groupBy("merchant_id").agg(
            F.count("*").alias("customers"), F.count_if(F.col("first_fraud") - F.col("last") <= hours).alias("defrauded"))
