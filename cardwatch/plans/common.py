"""Shared loading steps of the jobs: the chunked feed and the rule inputs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.chunking import assign_chunks, single_chunk, usable_rows
from cardwatch.settings import DEFAULT_SETTINGS, RuleSettings
from cardwatch.sources.feed import load_importance, load_payments


def chunked_feed(spark: SparkSession, tables_dir: str,
                 settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every payments row with ``seq``, ``chunk_id`` and the ten typed feed columns."""
    return assign_chunks(load_payments(spark, tables_dir), settings.chunk_size)


def rule_rows(spark: SparkSession, tables_dir: str,
              settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Chunked feed rows the rules read (merchant not null), with the columns they need."""
    return usable_rows(chunked_feed(spark, tables_dir, settings)).select(
        "seq", "chunk_id", "customer", "gender", "merchant", "amount"
    )


def whole_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed as chunk 0, merchant not null, columns the rules need."""
    return usable_rows(single_chunk(load_payments(spark, tables_dir))).select(
        "seq", "chunk_id", "customer", "gender", "merchant", "amount"
    )


def importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_importance(spark, tables_dir)


def run_start() -> F.Column:
    """The run's start instant, fixed when the job is planned."""
    return F.lit(datetime.now(timezone.utc)).cast("timestamp")
