"""Fractional cut-offs used by the upgrade rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fraction_cutoff(n: Column, fraction: float) -> Column:
    """max(1, floor(n * fraction)), the product taken in double precision.

    So with a fraction of 0.01, n of 1, 99 and 199 give 1 and 200 gives 2.
    """
    product = n.cast("double") * F.lit(float(fraction)).cast("double")
    return F.greatest(F.lit(1).cast("bigint"), F.floor(product).cast("bigint"))
