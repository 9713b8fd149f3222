"""Headered CSV files whose columns are bound by each file's own header.

Chunk files may order their columns differently, add columns or lack some. Spark's CSV
reader applies one header to all files, so files are read here without a header, as
wide rows of text, and each file's first record is taken as its header:

* each file is read whole by one task (``multiLine``: quoted fields may span lines), so
  the ids from ``monotonically_increasing_id`` are consecutive within a file; ids depend on
  how files are dealt to tasks, so batch reads store the records with their ids once and
  take headers and rows from there;
* the smallest id of a file marks its header row; one row per file (header, first id,
  record count) is joined back, and each data row picks its values by header position.

The same header logic works on the text of a file held in a column (``body_headers``),
for audits that see object bodies rather than files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.session import new_work_dir
from cardwatch.sources.columns import typed

# Columns read per record by the streaming consumer, whose schema is fixed before any
# file is seen; it reads wider files again at their full width. Batch reads size the width
# from the files' header lines. Parsing cost grows with the width.
STREAM_COLUMNS = 24

# Most files whose per-file table (path, first id, column positions) is broadcast to the
# records; the file count comes from the file listing, so no data is read to check it.
MAX_BROADCAST_FILES = 100_000

RAW_READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def raw_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])


def _clean_name(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def header_width(spark: SparkSession, paths: list[str], recursive: bool = False) -> int:
    """Most fields on any file's first line (separators plus one; a quoted comma can
    only make this larger than the true width, which is harmless)."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    # Widths, not lines, are compared: Spark sorts all rows to aggregate text by ``min_by``.
    fields = F.length("value") - F.length(F.replace(F.col("value"), F.lit(","), F.lit(""))) + 1
    lines = reader.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_id"),
        fields.alias("fields"),
    ).filter(F.col("block") == 0)
    widest = lines.groupBy("path").agg(F.min_by("fields", "_id").alias("width")).agg(F.max("width")).first()[0]
    return max(1, int(widest or 1))


def read_raw_records(spark: SparkSession, paths: str | list[str], recursive: bool = False,
                     width: int | None = None, empty_text: bool = False) -> DataFrame:
    """Every CSV record of the files as (file_path, _id, fields array<string>).

    ``fields`` holds ``width`` fields plus one more that is set only for rows wider than
    that; by default ``width`` is the widest header line of the files. With ``empty_text``
    quoted empty fields stay apart from nulls.
    """
    paths = paths if isinstance(paths, list) else [paths]
    if width is None:
        width = header_width(spark, paths, recursive)
    reader = spark.read.schema(raw_schema(width + 1)).options(**RAW_READ_OPTIONS)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if not empty_text:
        return raw_records(reader.csv(paths), width)
    records = raw_records(reader.option("emptyValue", EMPTY_TEXT_MARK).csv(paths), width)
    return records.withColumn("fields", restore_empty_text(F.col("fields")))


def stored_records(records: DataFrame) -> tuple[DataFrame, bool]:
    """The records written once to the shared folder, and whether they come from few files.

    The files are parsed once, and every later use sees the same ids, whichever executors
    come or go in between.
    """
    folder = new_work_dir(records.sparkSession, "records")
    records.write.parquet(folder)
    return records.sparkSession.read.schema(records.schema).parquet(folder), few_files(records)


def few_files(df: DataFrame) -> bool:
    """True when ``df`` is known to read at most MAX_BROADCAST_FILES files, by its file
    listing; a streaming micro-batch lists none, which says nothing."""
    try:
        return 0 < len(df.inputFiles()) <= MAX_BROADCAST_FILES
    except Exception:
        return False


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """(path, bytes, modification time in ms) of every file under ``folder``, empty ones
    included. What has a hidden name is left out and hidden folders are not entered: writers
    keep unfinished files there, and may remove them at any time."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders, found = [root] if files.exists(root) else [], []
    while folders:
        for entry in files.listStatus(folders.pop()):
            path = entry.getPath()
            if path.getName().startswith(("_", ".")):
                continue
            if entry.isDirectory():
                folders.append(path)
            else:
                found.append((path.toUri().toString(), entry.getLen(), entry.getModificationTime()))
    return found


def empty_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, modification time in ms) of the files without a byte under ``folder``."""
    return [(path, modified) for path, size, modified in list_files(spark, folder) if not size]


# Read in place of a quoted empty field when empty text must stay apart from null.
EMPTY_TEXT_MARK = "\u0000"


def restore_empty_text(fields: Column) -> Column:
    """Turn the quoted-empty marker back into empty text."""
    return F.transform(fields, lambda x: F.when(x == F.lit(EMPTY_TEXT_MARK), F.lit("")).otherwise(x))


def raw_records(raw: DataFrame, width: int) -> DataFrame:
    """Shape a wide headerless CSV read (also a streaming micro-batch) into records."""
    fields = F.array(*[F.col(f"_c{i}") for i in range(width + 1)])
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.monotonically_increasing_id().alias("_id"),
        fields.alias("fields"),
    )


def file_headers(records: DataFrame, *extra: Column) -> DataFrame:
    """One row per non-empty file: file_path, columns (header names), too_wide, _first,
    records, and any ``extra`` per-file aggregates.

    columns keeps the header's names in place, an unnamed column being the empty name, with
    trailing empty cells dropped;
    records is the number of data records after the header.

    First ids are found before the header records are picked, as aggregating the records
    themselves would sort them all. The ids are broadcast: the file listing, which the
    driver holds anyway, has more for each file. The picked records, one of each file, are then
    grouped: else Spark would check conditions on the header on every record before the join.
    """
    firsts = records.groupBy("file_path").agg(
        F.min("_id").alias("_first"),
        (F.count(F.lit(1)) - 1).alias("records"),
        *extra,
    )
    picked = records.select("file_path", F.col("_id").alias("_first"), F.col("fields").alias("_header")).join(
        F.broadcast(firsts), ["file_path", "_first"])
    per_file = picked.groupBy("file_path").agg(*[F.first(c).alias(c) for c in picked.columns if c != "file_path"])
    # The last field is the overflow field: set only when the header is wider than read.
    cells = F.slice(F.col("_header"), 1, F.size("_header") - 1)
    empty_end = F.array_position(F.transform(F.reverse(cells), lambda x: x.isNotNull()), True) - 1
    named = F.when(empty_end < 0, 0).otherwise(F.size(cells) - empty_end).cast("int")
    header = F.transform(F.slice(cells, F.lit(1), named), lambda x: F.coalesce(x, F.lit("")))
    return per_file.select(
        "file_path",
        F.transform(header, _clean_name).alias("columns"),
        F.element_at(F.col("_header"), -1).isNotNull().alias("too_wide"),
        "_first",
        "records",
        *[c for c in per_file.columns if c not in ("file_path", "_header", "_first", "records")],
    )


def bind_records(records: DataFrame, headers: DataFrame, types: Mapping[str, T.DataType],
                 broadcast_files: bool = False) -> DataFrame:
    """Data records of usable files bound by name: file_path, line, typed columns.

    A file is usable when its header names every column of ``types``; other files,
    and header rows, give no rows. ``line`` is 1-based among a file's data records.
    With ``broadcast_files`` the per-file table is broadcast, so records are not
    shuffled for the join; pass it only when the number of files is known to be small.
    """
    required = list(types.keys())
    has_all = F.lit(True)
    for name in required:
        has_all = has_all & F.array_contains(F.col("columns"), name)
    usable = headers.filter(has_all & ~F.col("too_wide")).select(
        "file_path", "_first",
        *[F.array_position(F.col("columns"), name).cast("int").alias(f"_pos_{i}")
          for i, name in enumerate(required)],
    )
    if broadcast_files:
        usable = F.broadcast(usable)
    joined = records.join(usable, "file_path").filter(F.col("_id") > F.col("_first"))
    values = []
    for i, (name, dtype) in enumerate(types.items()):
        raw = F.element_at(F.col("fields"), F.col(f"_pos_{i}"))
        values.append(typed(raw, dtype).alias(name))
    return joined.select(
        "file_path", (F.col("_id") - F.col("_first")).cast("bigint").alias("line"), *values
    )


def read_headered_files(spark: SparkSession, paths: str | list[str], types: Mapping[str, T.DataType],
                        recursive: bool = False, empty_text: bool = False) -> DataFrame:
    """Read headered CSV files, each bound by its own header, into typed rows."""
    records, small = stored_records(read_raw_records(spark, paths, recursive, empty_text=empty_text))
    return bind_records(records, file_headers(records), types, small)


def header_cells(first_line: Column) -> Column:
    """Column names of a header line: split on commas, unquoted, a trailing CR dropped."""
    cells = F.split(F.regexp_replace(first_line, "\r$", ""), ",")

    def unquote(c: Column) -> Column:
        quoted = c.rlike('^".*"$') & (F.length(c) >= 2)
        inner = F.regexp_extract(c, '^"(.*)"$', 1)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)

    return F.transform(cells, unquote)


def record_count(body: Column) -> Column:
    """Number of CSV records in a text.

    A line break ends a record unless it falls inside a quoted field, which is known
    from the parity of the quotes seen so far; a final line break adds no record.
    """
    def odd_quotes(line: Column) -> Column:
        return (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1

    def step(acc: Column, line: Column) -> Column:
        still_open = acc["open"] != odd_quotes(line)
        return F.struct(
            (acc["n"] + F.when(still_open, 0).otherwise(1)).alias("n"),
            still_open.alias("open"),
        )

    start = F.struct(F.lit(0).alias("n"), F.lit(False).alias("open"))
    counted = F.aggregate(F.split(body, "\n"), start, step)["n"]
    trailing = F.when(body.endswith("\n"), 1).otherwise(0)
    return F.when(F.length(body) == 0, F.lit(0)).otherwise(counted - trailing)


def body_headers(objects: DataFrame, body_col: str = "body") -> DataFrame:
    """Header names and data record count of CSV texts held in a column.

    Adds columns (header names; null for an empty text) and records (data records after
    the header, 0 for an empty text).
    """
    body = F.col(body_col)
    first = F.substring_index(body, "\n", 1)
    return objects.withColumn(
        "columns", F.when(F.length(body) > 0, header_cells(first))
    ).withColumn(
        "records", F.greatest(record_count(body) - 1, F.lit(0)).cast("bigint")
    )
