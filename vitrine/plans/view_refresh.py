"""The summary views kept current from changed rows only.

Each view is a sum over its listings, so rows that come and go change it by what
they add and take away. The sums are stored; a refresh reads them and the
changes, never the listings table. Amounts are decimals, so that adding and
taking away leaves no rounding error behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.market import price_band
from vitrine.sources import fs

AMOUNTS = ("new_money", "old_money", "reviews_rating_number", "discount")
SUMS = "view string, key string, listings long, " + ", ".join(f"{a}_sum decimal(38,12), {a}_n long" for a in AMOUNTS)


def offer_changes(listings: DataFrame, offer=("brand", "name", "seller")) -> DataFrame:
    """Each load's changes to the current offers: ``change`` is 1 for rows that come, -1 for rows that go.

    ``load`` is the time of the load. A row is current until a later load
    holds the same offer.
    """
    loads = listings.select(*offer, F.col("_datetime").alias("load")).distinct()
    following = F.lead("load").over(Window.partitionBy(*offer).orderBy("load"))
    ends = loads.withColumn("until", following).select(*(F.col(c).alias(f"_{c}") for c in offer), F.col("load").alias("_load"), "until")
    same = F.col("_datetime") == F.col("_load")
    for c in offer:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    rows = listings.join(ends, same).drop("_load", *(f"_{c}" for c in offer))
    moments = F.filter(F.array(F.struct(F.col("_datetime").alias("load"), F.lit(1).alias("change")), F.struct(F.col("until").alias("load"), F.lit(-1).alias("change"))), lambda m: m["load"].isNotNull())
    return rows.withColumn("_moment", F.explode(moments)).select("*", "_moment.*").drop("_moment", "until")


def change_sums(changes: DataFrame) -> DataFrame:
    """What changed rows add to each view (listings with their ``change``, 1 or -1)."""
    old, new = F.col("old_money"), F.col("new_money")
    discount = F.when(old != 0, F.try_divide((old - new) * 100.0, old))
    views = F.array(
        F.struct(F.lit("vw_brand_summary").alias("view"), F.col("brand").alias("key")),
        F.struct(F.lit("vw_price_buckets").alias("view"), F.when(new.isNotNull(), price_band("new_money")).alias("key")),
        F.struct(F.lit("vw_top_sellers").alias("view"), F.col("seller").alias("key")),
    )
    rows = changes.withColumn("discount", discount).select("change", *AMOUNTS, F.explode(views).alias("v")).where("v.key is not null")
    sums = [F.sum("change").alias("listings")]
    for amount in AMOUNTS:
        value = F.col(amount).cast("decimal(24,12)")
        sums += [F.sum(value * F.col("change")).alias(f"{amount}_sum"), F.sum(F.when(value.isNotNull(), F.col("change"))).alias(f"{amount}_n")]
    return rows.groupBy("v.view", "v.key").agg(*sums)


class SummaryViews:
    """The sums of all views in one folder, as numbered versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self) -> list[str]:
        return fs.list_files(self.spark, f"{self.root}/versions")

    def sums(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], SUMS)
        return self.spark.read.schema(SUMS).parquet(f"{self.root}/{fs.read_small(self.spark, f'{self.root}/versions/{versions[-1]}').strip()}")

    def refresh(self, changes: DataFrame) -> None:
        """Add the changes of one load. Of two refreshes at once, one fails and changes nothing."""
        number = len(self._versions())
        both = self.sums().unionByName(change_sums(changes))
        columns = [c for c in both.columns if c not in ("view", "key")]
        types = {f.name: f.dataType for f in self.sums().schema}
        merged = both.groupBy("view", "key").agg(*(F.sum(c).cast(types[c]).alias(c) for c in columns)).where("listings <> 0")
        folder = f"data-{uuid.uuid4().hex}"
        merged.write.parquet(f"{self.root}/{folder}")
        if not fs.create_new(self.spark, f"{self.root}/versions/v{number:08d}", folder):
            raise RuntimeError("another refresh finished first")

    def summary(self) -> DataFrame:
        """All three views in one frame; means that a view does not show are there too."""
        means = {"new_money": "avg_price", "old_money": "avg_old_price", "reviews_rating_number": "avg_rating", "discount": "avg_discount_pct"}
        shown = [F.round(F.try_divide(F.col(f"{a}_sum").cast("double"), F.col(f"{a}_n").cast("double")), 2).alias(name) for a, name in means.items()]
        return self.sums().select("view", "key", F.col("listings").alias("total_listings"), *shown)
