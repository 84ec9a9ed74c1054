"""Column functions: parsing, rules, market measures and formatting."""

from vitrine.functions.formatting import format_count, format_decimal, format_money, format_percent
from vitrine.functions.market import (
    clip_rating,
    demand_level,
    demand_size,
    discount_amount,
    discount_pct,
    is_high_traction,
    level_order,
    price_band,
    price_segment,
    sales_estimate,
)
from vitrine.functions.parsing import parse_brl_price, parse_rating, to_number
from vitrine.functions.rules import BrandRules, NoiseTerms
from vitrine.functions.util import no_nan

__all__ = [
    "BrandRules", "NoiseTerms", "clip_rating", "demand_level", "demand_size",
    "discount_amount", "discount_pct", "format_count", "format_decimal",
    "format_money", "format_percent", "is_high_traction", "level_order", "no_nan",
    "parse_brl_price", "parse_rating", "price_band", "price_segment",
    "sales_estimate", "to_number",
]
