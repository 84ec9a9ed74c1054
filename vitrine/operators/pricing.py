"""Suggested prices, learned from comparable listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import work_dir

#: What makes listings comparable, the most telling first.
TRAITS = ("brand", "demand_level", "rating")


def suggest_prices(frame: DataFrame, support: int = 30) -> DataFrame:
    """A price for every listing of the analysis frame.

    It is the median price of listings with the same brand, demand level and
    rating. With fewer than ``support`` of them the rating is left out, then
    the demand level; a brand without prices takes the median of all. Listings
    form two halves by the length of their name, and each half is priced by the
    other, so no price is suggested from itself. Only positive, finite prices
    count; a half without any leaves the other without suggestions.
    """
    work_dir(frame.sparkSession)
    frame = frame.withColumn("half", F.char_length(F.coalesce("name", F.lit(""))) % 2)
    price = F.when((F.col("price") > 0) & (F.col("price") < float("inf")), F.col("price"))
    groups = frame.rollup("half", *TRAITS).agg(
        F.grouping_id().alias("level"), F.percentile_approx(price, 0.5, 10_000).alias("median"), F.count(price).alias("n")
    ).checkpoint()

    cells = groups.where("level = 0").select("half", *TRAITS)
    choices = []
    for left_out in range(len(TRAITS) + 1):
        traits = TRAITS[: len(TRAITS) - left_out]
        least = support if len(traits) > 1 else 1
        known = groups.where((F.col("level") == (1 << left_out) - 1) & (F.col("n") >= least)).select(
            (1 - F.col("half")).alias("_half"), *(F.col(t).alias(f"_{t}") for t in traits), F.col("median").alias(f"median_{left_out}")
        )
        same = F.col("half") == F.col("_half")
        for t in traits:
            same &= F.col(t).eqNullSafe(F.col(f"_{t}"))
        cells = cells.join(known, same, "left").drop("_half", *(f"_{t}" for t in traits))
        choices.append(f"median_{left_out}")
    cells = cells.select(F.col("half").alias("_half"), *(F.col(t).alias(f"_{t}") for t in TRAITS), F.coalesce(*choices).alias("suggested_price"))
    same = F.col("half") == F.col("_half")
    for t in TRAITS:
        same &= F.col(t).eqNullSafe(F.col(f"_{t}"))
    return frame.join(cells, same, "left").select("name", "brand", "rating", "demand_level", "price", "suggested_price")
