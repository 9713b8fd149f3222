"""Result SQL, one file per job, stating in plain SQL what the job returns.

The files read the stored tables as views named after them and use the default rule
settings. Tests run them with DuckDB and compare the rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def result_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
