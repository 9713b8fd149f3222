"""Producer job: validate the feed, cut it into chunks, publish and register each chunk."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.chunking import assign_chunks
from cardwatch.schemas import FEED_COLUMNS, FEED_TYPES, LEDGER_SCHEMA
from cardwatch.session import new_work_dir
from cardwatch.settings import DEFAULT_SETTINGS, RuleSettings
from cardwatch.sinks.files import publish_chunks
from cardwatch.sinks.tables import append_new
from cardwatch.sources.columns import bind_by_name
from cardwatch.sources.tables import read_table


def chunk_ids_as_text(chunk_id: F.Column) -> F.Column:
    """Ledger key of a published chunk: its chunk number as text."""
    return chunk_id.cast("string")


def publish_and_register(spark: SparkSession, feed: DataFrame, out_dir: str,
                         settings: RuleSettings = DEFAULT_SETTINGS, chunks_per_step: int | None = None,
                         stopped: Callable[[], bool] = lambda: False) -> DataFrame:
    """Publish ``feed`` (seq plus the ten feed columns) as chunk files under
    ``out_dir/input-chunks`` and register them in the ledger at ``out_dir/chunk_ledger``.

    Files are written first; ledger rows (processed false) are appended afterwards and
    only for chunks not yet registered, so a rerun registers nothing twice. With
    ``chunks_per_step`` so many chunks at a time are published and registered, in feed order,
    so that consumers can begin with the first; each step reads only its own part of the feed.
    No further step begins once ``stopped`` says so.
    Returns (chunk_id, rows, first_seq, last_seq, path) per chunk, as stored in
    ``out_dir/published``. ``path`` is the folder that holds the chunk's one file, which is
    the same after a rerun, while Spark names the file itself anew.
    """
    chunks_dir = f"{out_dir}/input-chunks"
    chunked = assign_chunks(feed, settings.chunk_size)
    summary_path = f"{out_dir}/published"
    chunked.groupBy("chunk_id").agg(
        F.count("*").alias("rows"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
    ).withColumn("path", F.concat(F.lit(f"{chunks_dir}/chunk_id="), F.col("chunk_id"))) \
        .write.mode("overwrite").parquet(summary_path)
    summary = spark.read.parquet(summary_path)
    step = F.floor(F.col("chunk_id") / chunks_per_step) if chunks_per_step else F.lit(0)
    for part in summary.groupBy(step.alias("step")).agg(
            F.min("first_seq").alias("first"), F.max("last_seq").alias("last")).orderBy("step").collect():
        if stopped():
            break
        publish_chunks(chunked.filter(F.col("seq").between(part["first"], part["last"])), chunks_dir)
        registered = summary.filter(F.col("first_seq").between(part["first"], part["last"])).select(
            chunk_ids_as_text(F.col("chunk_id")).alias("chunk_id"),
            F.col("path").alias("s3_path"),
            F.lit(False).alias("processed"),
            F.current_timestamp().alias("created_at"),
        )
        append_new(spark, registered, f"{out_dir}/chunk_ledger", "chunk_id", LEDGER_SCHEMA)
    return summary


def ingest_chunk_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Producer over the stored ``payments`` table: fails before writing if a required
    column is missing, then publishes every row in seq order and registers each chunk."""
    raw = read_table(spark, tables_dir, "payments")
    feed = bind_by_name(raw, FEED_TYPES, "payments", keep=["seq"], nan_as_null=False)
    out_dir = out_dir or new_work_dir(spark, "producer")
    return publish_and_register(spark, feed.select("seq", *FEED_COLUMNS), out_dir, settings)
