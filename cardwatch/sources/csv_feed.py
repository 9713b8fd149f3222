"""Loading the payment feed and the importance edges from headered CSV files.

Each file is bound by its own header, so files may order their columns differently.
The feed keeps its order: files are taken in name order and lines in file order, and
``seq`` is the 0-based position of a line in the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.schemas import FEED_TYPES, IMPORTANCE_TYPES
from cardwatch.sources.chunk_files import bind_records, file_headers, read_raw_records, stored_records
from cardwatch.sources.columns import MissingColumnsError


def _check_headers(headers: DataFrame, required: list[str], label: str) -> None:
    """Fail naming the required columns missing from any file (a small per-file check)."""
    req = F.array(*[F.lit(c) for c in sorted(required)])
    bad = (
        headers.select("file_path", F.array_except(req, F.col("columns")).alias("missing"))
        .filter(F.size("missing") > 0)
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("missing")))).alias("m"))
        .first()
    )
    if bad is not None and bad["m"]:
        raise MissingColumnsError(label, list(bad["m"]))


def read_feed_csv(spark: SparkSession, paths: str | list[str], recursive: bool = True) -> DataFrame:
    """The payment feed from headered CSV files: seq plus the ten typed columns.

    Fails naming the missing required columns if any file lacks one. A value that does
    not parse is null; text is kept exactly as written.
    """
    records, small = stored_records(read_raw_records(spark, paths, recursive))
    headers = file_headers(records)
    _check_headers(headers, list(FEED_TYPES), "payments CSV")
    # Feed offset of each file: data records of the files before it in name order.
    # The table has one row per file, so this window is over file metadata only.
    offsets = headers.select(
        "file_path",
        F.coalesce(
            F.sum("records").over(Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    bound = bind_records(records, headers, FEED_TYPES, small)
    return bound.join(F.broadcast(offsets) if small else offsets, "file_path").select(
        (F.col("_offset") + F.col("line") - 1).cast("bigint").alias("seq"), *FEED_TYPES.keys()
    )


def read_importance_csv(spark: SparkSession, paths: str | list[str], recursive: bool = True) -> DataFrame:
    """Customer importance edges from headered CSV files, each bound by its own header."""
    records, small = stored_records(read_raw_records(spark, paths, recursive))
    headers = file_headers(records)
    _check_headers(headers, list(IMPORTANCE_TYPES), "customer importance CSV")
    return bind_records(records, headers, IMPORTANCE_TYPES, small).select(
        *IMPORTANCE_TYPES.keys())
