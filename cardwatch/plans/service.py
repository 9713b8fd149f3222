"""The detection service: producer and consumer of the chunk ledger running together.

The producer publishes the payment feed's chunks as files, some at a time, and registers
them. The consumer rules registered chunks as they come, in the order of their numbers. The
service ends once the feed is published and no chunk is pending; started again on the same
folder after a stop, it finishes what was begun.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.plans.producer import publish_and_register
from cardwatch.plans.queue import ChunkQueue
from cardwatch.schemas import FEED_COLUMNS, FEED_TYPES, LEDGER_SCHEMA
from cardwatch.session import new_work_dir
from cardwatch.settings import DEFAULT_SETTINGS, RuleSettings
from cardwatch.sources.columns import bind_by_name
from cardwatch.sources.feed import load_importance
from cardwatch.sources.tables import read_table


def run_detection_service(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          run: str = "default", settings: RuleSettings = DEFAULT_SETTINGS,
                          poll_seconds: float = 2.0, chunks_per_step: int = 100) -> DataFrame:
    """Chunk, register, detect and deliver; returns the detections added.

    ``chunks_per_step`` chunks are published at a time. Files, the detections table, merchant
    totals and the ledger with every chunk marked are kept as ``plans.queue.ChunkQueue`` says,
    in ``out_dir/consumer``. If either half fails, the other ends after its current step and
    the error is raised.
    """
    out_dir = out_dir or new_work_dir(spark, "service")
    feed = bind_by_name(read_table(spark, tables_dir, "payments"), FEED_TYPES, "payments",
                        keep=["seq"], nan_as_null=False).select("seq", *FEED_COLUMNS)
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(f"{out_dir}/chunk_ledger")
    queue = ChunkQueue(
        spark, f"{out_dir}/input-chunks", f"{out_dir}/chunk_ledger", f"{out_dir}/consumer",
        load_importance(spark, tables_dir), read_table(spark, tables_dir, "merchant_stats"), settings, run,
        order=[F.col("chunk_id").cast("bigint").asc()], empty_text=True, in_folders=True)
    first, ended, errors = queue.next_run(), threading.Event(), []

    def produce() -> None:
        try:
            publish_and_register(spark, feed, out_dir, settings, chunks_per_step, ended.is_set)
        except Exception as error:  # raised again by the calling thread
            errors.append(error)

    producer = threading.Thread(target=produce, name="chunk-producer")
    producer.start()
    try:
        publishing = True
        while publishing:
            producer.join(poll_seconds)
            publishing = producer.is_alive()
            queue.consume()
    finally:
        ended.set()
        producer.join()
    if errors:
        raise errors[0]
    return queue.detections(first).withColumn("chunk_id", F.col("chunk_id").cast("bigint"))
