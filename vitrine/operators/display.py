"""Display texts of the headline figures and of the brand table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.functions.formatting import format_count, format_decimal, format_money, format_percent


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Headline figures as texts: ``1,234``, ``R$ 4,550``, ``4.75``, ``19.8%``."""
    return kpis.select(
        format_count("total_listings").alias("total_listings_text"),
        format_money("avg_price", 0).alias("avg_price_text"),
        format_decimal("avg_rating", 2).alias("avg_rating_text"),
        format_percent("pct_discounted", 1).alias("pct_discounted_text"),
        format_count("high_traction_count").alias("high_traction_text"),
    )


def format_brand_summary(summary: DataFrame) -> DataFrame:
    """Brand table for display; formats whichever measure columns are present."""
    formats = {
        "avg_price": lambda c: format_money(c, 2),
        "avg_rating": lambda c: format_decimal(c, 2),
        "avg_discount": lambda c: format_percent(c, 1),
        "high_traction_share": lambda c: format_percent(c, 1),
    }
    return summary.withColumns({c: f(c) for c, f in formats.items() if c in summary.columns})
