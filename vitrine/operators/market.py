"""The analysis frame and the market filters.

:func:`prepare_market` adds the derived columns to the listings table in one
projection (no shuffle); the filters are a single ``filter``; the per-listing
chart tables are projections of the filtered frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import DEMAND_LEVELS, MarketFilter
from vitrine.functions import market as M
from vitrine.functions.util import no_nan
from vitrine.schema import ANALYSIS_COLUMNS, CURATED_COLUMNS


def standardize_columns(listings: DataFrame) -> DataFrame:
    """Add numeric ``price`` and ``old_price``; a NULL brand becomes ``Unknown``."""
    return listings.withColumns({
        "brand": F.coalesce("brand", F.lit("Unknown")),
        "price": no_nan(F.col("new_money").try_cast("double")),
        "old_price": no_nan(F.col("old_money").try_cast("double")),
    })


def prepare_market(listings: DataFrame) -> DataFrame:
    """The analysis frame: listings plus rating, segment, demand and discount.

    ``rating`` is the stored rating clipped to [0, 5]; ``price_bucket`` the
    price segment; ``sales_estimate`` and ``demand_level`` come from the sales
    text; ``discount_amount`` and ``discount_pct`` from the two prices.
    """
    out = standardize_columns(listings)
    rating = M.clip_rating(no_nan(F.col("reviews_rating_number").try_cast("double")))
    out = out.withColumns({
        "rating": rating,
        "price_bucket": M.price_segment("price"),
        "sales_estimate": M.sales_estimate("sales_bucket"),
    })
    out = out.withColumns({
        "demand_level": M.demand_level("sales_estimate"),
        "discount_amount": M.discount_amount("old_price", "price"),
        "discount_pct": M.discount_pct("old_price", "price"),
    })
    extra = [c for c in out.columns if c not in ANALYSIS_COLUMNS]
    return out.select(*[c for c in CURATED_COLUMNS if c in out.columns], *ANALYSIS_COLUMNS[len(CURATED_COLUMNS):], *extra)


def filter_market(frame: DataFrame, choice: MarketFilter | None = None) -> DataFrame:
    """Rows matching the market filters.

    Brand in the chosen set, price within the inclusive range, demand level in
    the chosen set and rating at least the minimum. ``None`` choices do not
    restrict; an empty set matches nothing; a missing price or rating never
    passes.
    """
    choice = choice or MarketFilter()
    cond = F.col("price").isNotNull() & F.col("rating").isNotNull() & (F.col("rating") >= F.lit(choice.min_rating))
    if choice.brands is not None:
        cond &= F.col("brand").isin(list(choice.brands)) if choice.brands else F.lit(False)
    if choice.price_min is not None:
        cond &= F.col("price") >= F.lit(choice.price_min)
    if choice.price_max is not None:
        cond &= F.col("price") <= F.lit(choice.price_max)
    if choice.demand_levels is not None:
        cond &= F.col("demand_level").isin(list(choice.demand_levels)) if choice.demand_levels else F.lit(False)
    return frame.filter(cond)


def default_filtered(frame: DataFrame) -> DataFrame:
    """The frame under the default filters: rows with a price and a rating.

    With every brand, the whole price range, all levels and minimum rating 0
    selected, exactly these rows pass.
    """
    return frame.filter(F.col("price").isNotNull() & F.col("rating").isNotNull())


def filter_domains(frame: DataFrame) -> DataFrame:
    """Choices offered by the filters: sorted distinct brands, price range and
    all six demand levels. One aggregation; partial sets are merged map-side."""
    return frame.agg(
        F.sort_array(F.collect_set("brand")).alias("brands"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
    ).withColumn("demand_levels", F.array(*[F.lit(lv[0]) for lv in DEMAND_LEVELS]))


def listing_explorer(filtered: DataFrame) -> DataFrame:
    """Filtered rows for browsing, without the raw money and rating columns."""
    return filtered.drop("new_money", "old_money", "reviews_rating_number")


def price_demand_points(filtered: DataFrame) -> DataFrame:
    """One ``(price, demand_level, brand)`` point per listing."""
    return filtered.select("price", "demand_level", "brand")


def market_landscape(filtered: DataFrame) -> DataFrame:
    """One bubble per listing: brand, price, rating, demand level and weight."""
    return filtered.select(
        "brand", "price", "rating", "demand_level", M.demand_size("demand_level").alias("demand_size")
    )
