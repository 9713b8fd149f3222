"""The payment feed and the customer importance edges as the rules read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.schemas import FEED_COLUMNS, FEED_TYPES, IMPORTANCE_COLUMNS, IMPORTANCE_TYPES
from cardwatch.sources.columns import bind_by_name, missing_columns
from cardwatch.sources.tables import read_table


def load_payments(spark: SparkSession, tables_dir: str, table: str = "payments") -> DataFrame:
    """The stored payment feed: ``seq`` plus the ten feed columns, typed and bound by name.

    Fails naming missing columns. Values are kept exactly as stored, NaN amounts
    included; the rules treat a NaN amount as missing.
    """
    raw = read_table(spark, tables_dir, table)
    return bind_by_name(raw, FEED_TYPES, table, keep=["seq"], nan_as_null=False)


def conform_importance(raw: DataFrame, source: str = "customer_importance") -> DataFrame:
    """Bind importance edges by name to their declared types; no row is filtered."""
    return bind_by_name(raw, IMPORTANCE_TYPES, source)


def load_importance(spark: SparkSession, tables_dir: str,
                    table: str = "customer_importance") -> DataFrame:
    """Customer importance edges with their declared schema, repeats and empty names kept."""
    return conform_importance(read_table(spark, tables_dir, table), table)


def column_report(spark: SparkSession, sources: list[tuple[str, list[str], list[str]]]) -> DataFrame:
    """One row per (source, present columns, required columns): missing, extra and ok.

    The inputs are column-name lists only, so this stays on the driver by design.
    """
    rows = []
    for source, present, required in sources:
        missing = missing_columns(present, required)
        extra = sorted(set(c for c in present if c not in set(required)))
        rows.append((source, missing, extra, not missing))
    return spark.createDataFrame(
        rows, "source string, missing array<string>, extra array<string>, ok boolean"
    )


def header_check(headers: DataFrame, required: list[str]) -> DataFrame:
    """Per-file header check on a DataFrame of (source, columns array<string>).

    missing: required names not in the header, ascending; extra: header names not
    required, ascending and distinct; ok: nothing missing.
    """
    req = F.array(*[F.lit(c) for c in sorted(required)])
    cols = F.coalesce(F.col("columns"), F.array().cast("array<string>"))
    return headers.select(
        "source",
        F.array_except(req, cols).alias("missing"),
        F.array_sort(F.array_except(cols, req)).alias("extra"),
    ).withColumn("ok", F.size("missing") == 0)


__all__ = [
    "FEED_COLUMNS", "IMPORTANCE_COLUMNS", "load_payments", "load_importance",
    "conform_importance", "column_report", "header_check",
]
