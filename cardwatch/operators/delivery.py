"""Detections in two places, the delivered files and the detections table, and what is due.

Two detections are the same if their six content values agree, null with null. Files can't
tell empty text from null, so comparisons between the places treat empty text as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.ids import stable_id
from cardwatch.operators.audit import DETECTION_CONTENT
from cardwatch.settings import GENDER_GAP_RULE

TEXTS = DETECTION_CONTENT[2:]


def _content(detections: DataFrame, *more) -> DataFrame:
    return detections.select(
        *DETECTION_CONTENT[:2], *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in TEXTS], *more)


def one_sided(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Detections found in the files or in the table only, and how often (``copies``).

    Each side adds a one to its own count, so a single aggregation compares both and copies
    are added up before the exchange.
    """
    both = _content(delivered, F.lit(1).alias("files"), F.lit(0).alias("table")).unionByName(
        _content(stored, F.lit(0).alias("files"), F.lit(1).alias("table")))
    return both.groupBy(*DETECTION_CONTENT).agg(F.sum("files").alias("files"), F.sum("table").alias("table")) \
        .filter((F.col("files") == 0) | (F.col("table") == 0)).select(
            *DETECTION_CONTENT, F.when(F.col("table") == 0, "files").otherwise("table").alias("found_in"),
            (F.col("files") + F.col("table")).alias("copies"))


def merged_detections(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """The detections table as it should be: every detection of either place once.

    A stored detection keeps the id and time of its oldest copy and counts as acknowledged if
    any copy is. One known from files only gets an id made from its content, the same on every
    run, and the current time.
    """
    copy = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "detection_id")
    rows = _content(stored, copy.alias("copy"), "processed").unionByName(
        _content(delivered, F.lit(None).alias("copy"), F.lit(False).alias("processed")))
    name = F.when(F.col("pattern_id") == GENDER_GAP_RULE[0], F.coalesce("customer_name", F.lit(""))).otherwise(
        F.col("customer_name"))
    seconds = [F.unix_micros(c) for c in DETECTION_CONTENT[:2]]
    return rows.groupBy(*DETECTION_CONTENT).agg(
        F.min("copy").alias("copy"), F.coalesce(F.bool_or("processed"), F.lit(False)).alias("processed")).select(
            *[name.alias(c) if c == "customer_name" else F.col(c) for c in DETECTION_CONTENT],
            F.coalesce("copy.detection_id", stable_id("files", *seconds, *[F.col(c) for c in TEXTS])).alias("detection_id"),
            "processed",
            F.when(F.col("copy").isNull(), F.current_timestamp()).otherwise(F.col("copy.created_at")).alias("created_at"))


def unacknowledged(stored: DataFrame) -> DataFrame:
    """Detections of which no stored copy is acknowledged, with the ids of all their copies.
    Text compares exactly here: both copies come from the table."""
    return stored.groupBy(*DETECTION_CONTENT).agg(
        F.coalesce(F.bool_or("processed"), F.lit(False)).alias("_acknowledged"),
        F.array_sort(F.collect_list("detection_id")).alias("detection_ids"),
    ).filter(~F.col("_acknowledged")).drop("_acknowledged")
