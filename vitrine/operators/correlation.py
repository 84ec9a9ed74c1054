"""Rank correlation per group and over all rows, from counts of equal values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.numbering import running_totals


def rank_correlation(rows: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """``group``, ``listings`` and ``correlation`` of the ranks of ``x`` and ``y``.

    Equal values share the mean of their positions. ``y`` has few distinct
    values, ``x`` any number: its positions come from a distributed running
    total over its distinct values. The row with a NULL group stands for all
    rows, and is there even without any. The correlation is NULL if all values
    of ``x`` or ``y`` are equal. ``rows`` have no NULLs in these columns.
    """
    counts = rows.groupBy(group, x, y).agg(F.count("*").alias("n"))
    everything = counts.groupBy(x, y).agg(F.sum("n").alias("n")).select(F.lit("all").alias("key"), x, y, "n")
    cells = counts.select(F.concat(F.lit("="), group).alias("key"), x, y, "n").unionByName(everything)

    values = running_totals(cells.groupBy("key", x).agg(F.sum("n").alias("same")), ["key", x], "same", "before")
    totals = values.groupBy("key").agg(F.min("before").alias("start"), F.sum("same").alias("listings"))
    levels = cells.groupBy("key", y).agg(F.sum("n").alias("same_y"))
    below = F.coalesce(F.sum("same_y").over(Window.partitionBy("key").orderBy(y).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = levels.select("key", y, (below + (F.col("same_y") + 1) / 2).alias("y_rank"))

    ranked = cells.join(values, ["key", x]).join(levels, ["key", y]).join(totals, "key")
    mean = (F.col("listings") + 1) / 2
    dx, dy = F.col("before") - F.col("start") + (F.col("same") + 1) / 2 - mean, F.col("y_rank") - mean
    sums = ranked.groupBy("key").agg(F.sum(F.col("n") * dx * dy).alias("xy"), F.sum(F.col("n") * dx * dx).alias("xx"), F.sum(F.col("n") * dy * dy).alias("yy"))
    found = sums.select("key", F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.sqrt("xx") / F.sqrt("yy")).alias("correlation"))

    sizes = rows.groupBy(group).agg(F.count("*").alias("listings")).select(F.concat(F.lit("="), group).alias("key"), group, "listings")
    sizes = sizes.unionByName(rows.agg(F.count("*").alias("listings")).select(F.lit("all").alias("key"), F.lit(None).cast("string").alias(group), "listings"))
    return sizes.join(found, "key", "left").select(group, "listings", "correlation")
