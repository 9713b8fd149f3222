"""Jobs that check, rebuild and hand over what the detection runs delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.timestamps import zoned_text
from cardwatch.operators import delivery
from cardwatch.operators.audit import DETECTION_CONTENT
from cardwatch.session import new_version, new_work_dir
from cardwatch.sinks.files import write_csv
from cardwatch.sinks.steps import folder_names, newest_finished, stored_once
from cardwatch.sources.chunk_files import read_headered_files
from cardwatch.sources.tables import read_table


def read_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Detections in the CSV files under ``folder``, each bound by its own header. A file that
    is empty or lacks a column holds none; times may have any offset."""
    rows = read_headered_files(spark, folder, dict.fromkeys(DETECTION_CONTENT, T.StringType()), recursive=True)
    return rows.select(*[F.col(c).try_cast("timestamp").alias(c) for c in DETECTION_CONTENT[:2]], *DETECTION_CONTENT[2:])


def detection_delivery_check(spark: SparkSession, tables_dir: str, files_dir: str) -> DataFrame:
    """Detections that only the files under ``files_dir`` or only the table hold."""
    return delivery.one_sided(read_delivered(spark, files_dir), read_table(spark, tables_dir, "pattern_detections"))


def rebuild_detection_store(spark: SparkSession, tables_dir: str, files_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every detection of the files and the table exactly once, in both forms.

    The new table (``out_dir/pattern_detections``) and files (``out_dir/detections``) are new
    versions; the old ones are only read and stay as they are.
    """
    out_dir = out_dir or new_work_dir(spark, "rebuilt")
    stored = read_table(spark, tables_dir, "pattern_detections")
    folder = new_version(f"{out_dir}/pattern_detections")
    delivery.merged_detections(read_delivered(spark, files_dir), stored).write.parquet(folder)
    rebuilt = spark.read.parquet(folder)
    texts = [zoned_text(F.col(c)).alias(c) for c in DETECTION_CONTENT[:2]]
    write_csv(rebuilt.select(*texts, *DETECTION_CONTENT[2:]), new_version(f"{out_dir}/detections"), "errorifexists")
    return rebuilt


def dispatch_detections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hand over the detections that nobody has acknowledged, and mark them processed.

    Each batch under ``out_dir`` has three parts, stored once and in this order: the ``rows`` of
    the detections table at that time, the detections ``handed_over``, and the ``table`` with
    all those rows marked. A batch that was stopped is finished first: what it handed over is
    not handed over again, and rows stored since wait for the next batch. Returns what this
    call handed over.
    """
    out_dir = out_dir or new_work_dir(spark, "dispatch")
    batches = [int(name) for name in folder_names(spark, out_dir)]
    number, handed = max(batches, default=0), []
    while True:
        if newest_finished(spark, f"{out_dir}/{number:08d}/table") is not None:
            number += 1
        part = f"{out_dir}/{number:08d}"
        rows = newest_finished(spark, f"{part}/rows")
        if rows is None:
            current = _current(spark, tables_dir, out_dir, number)
            if current.filter(~F.coalesce("processed", F.lit(False))).isEmpty():
                break
            rows = stored_once(spark, f"{part}/rows", lambda: current)
        known = newest_finished(spark, f"{part}/handed_over") is not None
        batch = stored_once(spark, f"{part}/handed_over", lambda: delivery.unacknowledged(rows))
        handed += [] if known else [batch]
        stored_once(spark, f"{part}/table", lambda: rows.withColumn("processed", F.lit(True)))
    result = delivery.unacknowledged(read_table(spark, tables_dir, "pattern_detections").limit(0))
    for batch in handed:
        result = result.unionByName(batch)
    return result


def _current(spark: SparkSession, tables_dir: str, out_dir: str, number: int) -> DataFrame:
    """The table as the batch before left it, and the detections stored since."""
    stored = read_table(spark, tables_dir, "pattern_detections")
    before = newest_finished(spark, f"{out_dir}/{number - 1:08d}/table") if number else None
    if before is None:
        return stored
    return before.unionByName(stored.join(before.select("detection_id"), "detection_id", "left_anti"))
