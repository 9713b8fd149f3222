"""File sinks: headered CSV, chunk publication, per-chunk partitions and detection files.

All writers are safe to rerun: partitioned outputs use dynamic partition overwrite, so
rewriting a chunk replaces that chunk's files and leaves the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.timestamps import zoned_text
from cardwatch.operators.shares import task_count
from cardwatch.schemas import DETECTION_FILE_COLUMNS, FEED_COLUMNS, FEED_TYPES
from cardwatch.sources.chunk_files import read_headered_files

# Instants in CSV files: microseconds and the zone offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headered CSV files; fields with a comma, quote or line break are
    quoted with inner quotes doubled; null and empty text are empty fields."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV files written by ``write_csv`` with ``schema``, binding by header."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def by_chunk(df: DataFrame) -> DataFrame:
    """``df`` with each chunk in one task, so that it is written as one file. The number of tasks
    is given, as Spark would merge small rows into few tasks, whose work then isn't shared."""
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, "chunk_id")


def write_chunk_partitions(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by chunk_id, replacing only the chunks present in ``df``."""
    _dynamic(by_chunk(df).write.partitionBy("chunk_id")).format(fmt).save(path)


def write_chunk_ranges(df: DataFrame, path: str) -> None:
    """Write ``df`` in files that each hold a range of chunks, in order: readers of some chunks
    open only their files, and the number of files grows with the rows, not the chunks."""
    df.repartitionByRange("chunk_id").sortWithinPartitions("chunk_id").write.parquet(path)


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for c in FEED_COLUMNS:
        col = F.col(c)
        if isinstance(FEED_TYPES[c], T.DoubleType):
            col = F.when(~F.isnan(col), col)
        cols.append(col.alias(c))
    return df.select("chunk_id", "seq", *cols)


def publish_chunks(chunked: DataFrame, path: str) -> None:
    """Publish every chunk as exactly one headered CSV file under ``path/chunk_id=<n>/``.

    Rows of a chunk are sent to one task and sorted by seq, so the task writes one file
    per chunk; re-publishing a chunk replaces its file (dynamic partition overwrite). The
    number of tasks follows the number of rows, so that a task can sort its rows in memory.
    """
    rows = (
        _as_text(chunked)
        .repartition(task_count(chunked), "chunk_id")
        .sortWithinPartitions("chunk_id", "seq")
        .drop("seq")
    )
    # Empty text is written quoted ("") and null as an empty field, so a reader that
    # tells them apart (ChunkConsumer with empty_text=True) gets the feed back exactly.
    options = {**CSV_WRITE_OPTIONS, "emptyValue": '""'}
    _dynamic(rows.write.partitionBy("chunk_id")).options(**options).csv(path)


def read_published_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read published chunk files back: chunk_id, line (1-based in its file), ten columns."""
    rows = read_headered_files(spark, path, FEED_TYPES, recursive=True)
    return rows.select(
        F.regexp_extract("file_path", "chunk_id=([0-9]+)", 1).cast("bigint").alias("chunk_id"),
        "line", *FEED_COLUMNS,
    )


def write_detection_files(detections: DataFrame, path: str,
                          max_records_per_file: int | None = None) -> None:
    """Write detections as six-column CSV files under ``path/chunk_id=<n>/``.

    Times are shown in India Standard Time. A chunk without detections gets no file;
    rewriting a chunk replaces its files and leaves other chunks alone. Times become text
    only after the exchange, which shares that work among all tasks.
    """
    rows = by_chunk(detections).select(
        "chunk_id",
        zoned_text(F.col("y_start_time")).alias("y_start_time"),
        zoned_text(F.col("detection_time")).alias("detection_time"),
        *DETECTION_FILE_COLUMNS[2:],
    )
    writer = _dynamic(rows.write.partitionBy("chunk_id")).options(**CSV_WRITE_OPTIONS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.csv(path)


def read_detection_files(spark: SparkSession, path: str) -> DataFrame:
    """Read detection files back as text, with chunk_id from the folder name."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in DETECTION_FILE_COLUMNS]
        + [T.StructField("chunk_id", T.LongType())]
    )
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
