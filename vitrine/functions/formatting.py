"""Display formatting of figures.

``format_number`` rounds the exact binary value half to even, the same as
Python's ``format``; ``format_string("%.2f")`` does not, so it is not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.util import as_col


def format_count(c: Column | str) -> Column:
    """Integer with thousands commas: ``1,234``."""
    return F.format_number(as_col(c), 0)


def format_money(c: Column | str, decimals: int = 2) -> Column:
    """Reais with thousands commas: ``R$ 1,234.56``."""
    return F.concat(F.lit("R$ "), F.format_number(as_col(c), decimals))


def format_decimal(c: Column | str, decimals: int = 2) -> Column:
    """Fixed decimals: ``4.75``."""
    return F.format_number(as_col(c), decimals)


def format_percent(c: Column | str, decimals: int = 1) -> Column:
    """Percentage: ``12.3%``."""
    return F.concat(F.format_number(as_col(c), decimals), F.lit("%"))
