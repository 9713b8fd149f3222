"""Tables dealt to as many tasks as their length asks for.

Spark cuts a table by the bytes of its files, and well-packed files hold many rows a byte. A
step that keeps the rows of a task in memory needs shares of a known number of rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def task_count(rows: DataFrame) -> int:
    """Tasks that share ``rows`` by ``ROWS_PER_TASK`` or less, and at least one for each core."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def shared_out(payments: DataFrame) -> DataFrame:
    """``payments`` dealt by ``seq`` to tasks of about ``ROWS_PER_TASK`` rows."""
    return payments.repartition(task_count(payments), "seq")
