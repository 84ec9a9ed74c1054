"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def no_nan(c: Column | str) -> Column:
    """Turn a floating NaN into NULL, so that missing stays missing.

    Spark orders NaN above every number, so a NaN left in place would pass
    ``> 0`` tests and clip to the top of a range.
    """
    c = as_col(c)
    return F.when(~F.isnan(c), c)
