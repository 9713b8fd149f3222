"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from datetime import datetime


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None) - (v.utcoffset() or (v - v))
    return v


def _key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def same_rows(got, expected):
    """True when the two row lists are equal as multisets, floats within tolerance."""
    g, e = normalise(got), normalise(expected)
    return len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e))


def duck(tables_dir: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
