"""Column functions of the market analysis: segments, demand and discounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.config import DEMAND_LEVELS, HIGH_TRACTION_MIN_SALES, PRICE_BANDS, PRICE_SEGMENTS
from vitrine.functions.util import as_col


def _bins(value: Column, bins: Sequence[tuple[str, float | None]]) -> Column:
    """Label of the first bin whose exclusive upper bound exceeds the value.

    The last bin has no bound and also takes NULL.
    """
    expr = None
    for label, upper in bins[:-1]:
        cond = value < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(bins[-1][0])
    return last if expr is None else expr.otherwise(last)


def clip_rating(c: Column | str) -> Column:
    """Rating bounded to [0, 5]; NULL stays NULL (unlike ``greatest``/``least``)."""
    c = as_col(c)
    return F.when(c < 0, F.lit(0.0)).when(c > 5, F.lit(5.0)).otherwise(c.cast("double"))


def price_segment(price: Column | str, segments=PRICE_SEGMENTS) -> Column:
    """Budget (< 2000), Mid-range (< 5000) or Premium; a NULL price is Premium."""
    return _bins(as_col(price), segments)


def price_band(price: Column | str, bands=PRICE_BANDS) -> Column:
    """One of five 2000-real bands; a NULL price falls in the top band."""
    return _bins(as_col(price), bands)


def sales_estimate(sales_text: Column | str) -> Column:
    """Units sold estimated from a sales label.

    The first run of digits of the lower-cased text, 0 without one (and for the
    bare word ``em``), times 1000 when the text says ``mil`` or ``k``:
    ``+1.2 mil vendidos`` -> 1000, ``+5mil vendidos`` -> 5000, ``4.8`` -> 4.
    """
    t = F.lower(F.coalesce(as_col(sales_text), F.lit("")))
    digits = F.regexp_extract(t, "([0-9]+)", 1).try_cast("double")
    scale = F.when(t.contains("mil") | t.contains("k"), F.lit(1000.0)).otherwise(F.lit(1.0))
    return F.when(t == "em", F.lit(0.0)).otherwise(F.coalesce(digits, F.lit(0.0)) * scale)


def _level_expr(estimate: Column, pick) -> Column:
    expr = None
    for (label, _, size), (_, upper, _) in zip(DEMAND_LEVELS[:-1], DEMAND_LEVELS[1:]):
        order = [lv[0] for lv in DEMAND_LEVELS].index(label) + 1
        cond = estimate < F.lit(upper)
        value = F.lit(pick(label, order, size))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    label, _, size = DEMAND_LEVELS[-1]
    return expr.otherwise(F.lit(pick(label, len(DEMAND_LEVELS), size)))


def demand_level(estimate: Column | str) -> Column:
    """Demand level of a sales estimate, bins closed on the left."""
    return _level_expr(as_col(estimate), lambda label, order, size: label)


def level_order(estimate: Column | str) -> Column:
    """1-based position of the demand level, for sorting."""
    return _level_expr(as_col(estimate), lambda label, order, size: order)


def demand_size(level: Column | str) -> Column:
    """Marker weight of a demand level: 10, 20, 40, 70, 110 or 160."""
    level = as_col(level)
    expr = None
    for label, _, size in DEMAND_LEVELS:
        cond = level == F.lit(label)
        expr = F.when(cond, F.lit(size)) if expr is None else expr.when(cond, F.lit(size))
    return expr


def is_high_traction(estimate: Column | str) -> Column:
    """At least 500 estimated sales, the top four demand levels."""
    return F.coalesce(as_col(estimate) >= F.lit(HIGH_TRACTION_MIN_SALES), F.lit(False))


def discount_amount(old_price: Column | str, price: Column | str) -> Column:
    """Crossed-out minus current price, floored at 0; NULL if either is NULL."""
    d = as_col(old_price) - as_col(price)
    return F.when(d < 0, F.lit(0.0)).otherwise(d)


def discount_pct(old_price: Column | str, price: Column | str) -> Column:
    """Discount as a percentage of the crossed-out price, within [0, 100].

    0 when the crossed-out price is 0 or either price is missing; never NULL.
    """
    old = as_col(old_price)
    pct = F.coalesce(F.try_divide(discount_amount(old, price), old) * 100.0, F.lit(0.0))
    return F.when(pct < 0, F.lit(0.0)).when(pct > 100, F.lit(100.0)).otherwise(pct)
