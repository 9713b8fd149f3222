"""Checking required columns and binding raw columns to declared types by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; ``missing`` names them."""

    def __init__(self, source: str, missing: list[str]):
        self.source = source
        self.missing = missing
        super().__init__(f"{source} is missing required columns: {', '.join(missing)}")


def missing_columns(present: Iterable[str], required: Iterable[str]) -> list[str]:
    """Required names not present, ascending; names compare exactly, case included."""
    have = set(present)
    return sorted(c for c in required if c not in have)


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Return ``df`` unchanged, or fail naming every missing required column."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(source, missing)
    return df


def typed(column: Column, data_type: T.DataType, nan_as_null: bool = True) -> Column:
    """Convert to ``data_type``; a value that does not convert becomes null, and so does
    NaN unless ``nan_as_null`` is false."""
    if isinstance(data_type, T.StringType):
        return column.cast(T.StringType())
    converted = column.try_cast(data_type)
    if nan_as_null and isinstance(data_type, (T.DoubleType, T.FloatType)):
        converted = F.when(~F.isnan(converted), converted)
    return converted


def bind_by_name(df: DataFrame, types: Mapping[str, T.DataType], source: str,
                 keep: Iterable[str] = (), nan_as_null: bool = True) -> DataFrame:
    """Select the declared columns by name, typed, after checking they are all present.

    Columns in ``keep`` are carried through unchanged in front; other extra columns are dropped.
    """
    require_columns(df, types.keys(), source)
    return df.select(
        *[F.col(c) for c in keep],
        *[typed(F.col(name), dtype, nan_as_null).alias(name) for name, dtype in types.items()],
    )
