"""Parsing of scraped texts into numbers.

All parsers are plain Column expressions, so they run inside whole-stage
code generation and never leave the JVM. A text either matches a strict
number shape or becomes NULL: nothing is guessed and nothing raises, even with
ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.util import as_col

# Optional sign, ASCII digits, optionally a dot and more digits.
_NUMBER_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Leading or trailing white space (Unicode white space, not only ASCII).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_spaces(c: Column) -> Column:
    """Remove white space at both ends of a text (not only the ASCII blank)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def to_number(text: Column) -> Column:
    """The text as a double when it has a plain number shape, else NULL.

    The regex guard keeps out what a bare cast would accept (``12d``, ``nan``,
    ``inf``, ``1e5``) so that only decimal numbers survive.
    """
    return F.when(text.rlike(_NUMBER_SHAPE), text.try_cast("double"))


def parse_brl_price(c: Column | str) -> Column:
    """Brazilian money text to a number: ``1.234,56`` -> 1234.56.

    Every ``.`` is a thousands mark and is deleted, ``,`` is the decimal mark,
    surrounding white space is trimmed; anything else (``R$ 3.499``, ``—``,
    empty) is NULL.
    """
    c = as_col(c)
    return to_number(strip_spaces(F.translate(c, ",.", ".")))


def parse_rating(c: Column | str) -> Column:
    """Rating label to a number: ``4,8`` -> 4.8, ``4,8 ou`` -> 4.8.

    Commas become dots, every ``ou`` is deleted and the ends are trimmed; any
    other text (``4,8 ou 5``, ``+100 vendidos``) is NULL.
    """
    c = as_col(c)
    return to_number(strip_spaces(F.regexp_replace(F.translate(c, ",", "."), "ou", "")))
