"""Recheck of the stored listings table against today's cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import OFFER_KEY, CleaningConfig
from vitrine.functions.rules import BrandRules, NoiseTerms, noise_from
from vitrine.operators.cleaning import fill_current_price, heal_old_price, resolve_brand
from vitrine.operators.views import register_views
from vitrine.schema import CURATED_COLUMNS
from vitrine.sources.store import ListingStore


def recheck_listings(
    store: ListingStore,
    rules: BrandRules | DataFrame | None = None,
    noise: NoiseTerms | DataFrame | None = None,
    config: CleaningConfig | None = None,
) -> DataFrame:
    """Heal the stored listings and take out those that today's rules refuse.

    Returns every row, healed, with its ``problem``: ``repeated`` (the same
    load has a later row of the offer), ``accessory``, ``price`` or ``brand``;
    NULL for a sound row. Sound rows become the new table and its JSON copy. The others go to the
    store's ``quarantine`` folder, by the table version they were taken from.
    If a load finishes meanwhile, its table is rechecked instead.
    """
    config, noise = config or CleaningConfig(), noise_from(noise)
    problem = (
        F.when(F.col("last").isNull(), "repeated")
        .when(F.col("name").isNull() | noise.matches("name"), "accessory")
        .when(~F.coalesce(F.col("new_money").between(config.price_min, config.price_max), F.lit(False)), "price")
        .when(F.col("brand").isNull(), "brand")
    )
    while True:
        version = store.version()
        healed = heal_old_price(fill_current_price(resolve_brand(store.read_version(version).select(*CURATED_COLUMNS), rules)))
        # Stored once, so that the row numbers stay the same.
        rows = store.spark.read.parquet(store.stage_frame(healed.withColumn("row", F.monotonically_increasing_id())))
        latest = F.max(F.struct("source_file", "reviews_rating_number", "_source", "row"))
        last = rows.groupBy("_datetime", *OFFER_KEY).agg(latest.alias("latest")).select(F.col("latest.row").alias("row"), F.lit(True).alias("last"))
        checked = rows.join(last, "row", "left").select(*CURATED_COLUMNS, problem.alias("problem"))
        checked = store.spark.read.parquet(store.stage_frame(checked))
        checked.where("problem is not null").write.mode("overwrite").parquet(f"{store.root}/quarantine/version={version}")
        if store.publish(store.stage(checked.where("problem is null")), after=version):
            table = store.read_table()
            register_views(table)
            store.write_jsonl(table)
            return checked
