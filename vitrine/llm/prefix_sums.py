"""Global offsets from per-partition totals.

A table written by one job holds, for each row, the number of the task that
wrote it (``part``) and what that task had counted before the row. Adding the
totals of all earlier parts gives global offsets without moving any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_part_base(rows: DataFrame, totals: DataFrame, part: str, total: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the sum of ``total`` over all parts before their own.

    ``totals`` has one row per part, that is per task of the writing job, so
    its running sum and its broadcast are small whatever the rows hold.
    """
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(part, F.coalesce(F.sum(total).over(earlier), F.lit(0)).cast("long").alias(out))
    return rows.join(F.broadcast(base), part)
