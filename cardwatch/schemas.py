"""Column names and Spark types of the inputs, state tables and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Required payment feed columns, in the order the producer writes them.
FEED_COLUMNS = [
    "step", "customer", "age", "gender", "zipcodeOri",
    "merchant", "zipMerchant", "category", "amount", "fraud",
]

# Required customer importance columns.
IMPORTANCE_COLUMNS = ["Source", "Target", "Weight", "typeTrans", "fraud"]

FEED_TYPES = {
    "step": T.LongType(),
    "customer": T.StringType(),
    "age": T.StringType(),
    "gender": T.StringType(),
    "zipcodeOri": T.StringType(),
    "merchant": T.StringType(),
    "zipMerchant": T.StringType(),
    "category": T.StringType(),
    "amount": T.DoubleType(),
    "fraud": T.LongType(),
}

IMPORTANCE_TYPES = {
    "Source": T.StringType(),
    "Target": T.StringType(),
    "Weight": T.DoubleType(),
    "typeTrans": T.StringType(),
    "fraud": T.LongType(),
}

# Columns of a detection as the rules emit it.
DETECTION_COLUMNS = [
    "chunk_id", "pattern_id", "action_type", "customer_name", "merchant_id", "occurrence",
]

# Columns of a detection file.
DETECTION_FILE_COLUMNS = [
    "y_start_time", "detection_time", "pattern_id", "action_type", "customer_name", "merchant_id",
]

# Columns of the stored detections table.
STORED_DETECTION_COLUMNS = [
    "detection_id", "y_start_time", "detection_time", "pattern_id", "action_type",
    "customer_name", "merchant_id", "processed", "created_at",
]

STORED_DETECTION_SCHEMA = T.StructType([
    T.StructField("detection_id", T.StringType()),
    T.StructField("y_start_time", T.TimestampType()),
    T.StructField("detection_time", T.TimestampType()),
    T.StructField("pattern_id", T.StringType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("processed", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("chunk_id", T.StringType()),
    T.StructField("s3_path", T.StringType()),
    T.StructField("processed", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

MERCHANT_STATS_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("male_customers", T.IntegerType()),
    T.StructField("female_customers", T.IntegerType()),
    T.StructField("last_updated", T.TimestampType()),
])
