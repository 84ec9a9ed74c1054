"""Keyword rules: brand inference and accessory detection.

Rules are small, fixed tables (a few dozen rows), not data: they are read once
on the driver and compiled into a single JVM expression, a CASE chain for
brands and one regular expression for noise words. No join against the rule
table is needed, so the big side is never shuffled or multiplied for it.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.config import BRAND_KEYWORDS, NOISE_TERMS
from vitrine.functions.util import as_col

# Word characters of the whole-word rule: Unicode letters, digits, underscore.
_WORD = r"[\p{L}\p{N}_]"


def _collect_rules(df: DataFrame, order: str, cols: Sequence[str]) -> list[tuple]:
    rows = df.select(order, *cols).collect()
    return [tuple(r[1:]) for r in sorted(rows, key=lambda r: r[0])]


@dataclass(frozen=True)
class BrandRules:
    """Ordered (keyword, brand) pairs; the earliest matching keyword wins."""

    keywords: tuple[tuple[str, str], ...] = BRAND_KEYWORDS

    @classmethod
    def from_table(cls, df: DataFrame) -> BrandRules:
        """Read a ``(priority, keyword, brand)`` table, lowest priority first."""
        return cls(tuple(_collect_rules(df, "priority", ("keyword", "brand"))))

    @property
    def brands(self) -> tuple[str, ...]:
        """The canonical brands, in first-seen order, without repeats."""
        return tuple(dict.fromkeys(b for _, b in self.keywords))

    def infer(self, text: Column | str) -> Column:
        """Brand of the first keyword (in rule order) that occurs in the text.

        The text is lower-cased and searched by substring, not by word, so
        rule order matters more than position: ``Dell Programador`` holds
        ``rog`` and is Asus. NULL, empty or unmatched text gives NULL.
        """
        lowered = F.lower(as_col(text))
        expr = None
        for keyword, brand in self.keywords:
            cond = lowered.contains(F.lit(keyword))
            expr = F.when(cond, F.lit(brand)) if expr is None else expr.when(cond, F.lit(brand))
        return expr if expr is not None else F.lit(None).cast("string")


def _is_word_char(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] in ("L", "N")


def whole_word_pattern(term: str) -> str:
    """Java regex for one term standing as a whole word.

    A boundary lies between a word character and a non-word character or the
    text's edge. A term that ends in a non-word character (``"compatible "``)
    therefore needs a word character right after it.
    """
    before = f"(?<!{_WORD})" if _is_word_char(term[0]) else f"(?<={_WORD})"
    after = f"(?!{_WORD})" if _is_word_char(term[-1]) else f"(?={_WORD})"
    return before + re.escape(term) + after


@dataclass(frozen=True)
class NoiseTerms:
    """Words that mark accessories and spare parts."""

    terms: tuple[str, ...] = NOISE_TERMS

    @classmethod
    def from_table(cls, df: DataFrame) -> NoiseTerms:
        """Read a ``(term_no, term)`` table."""
        return cls(tuple(t for (t,) in _collect_rules(df, "term_no", ("term",))))

    @property
    def pattern(self) -> str:
        """One case-insensitive Unicode regex matching any term as a word.

        Terms sharing the same kind of first and last character share one
        pair of boundary checks around an alternation, so the engine tests
        the boundary once per position instead of once per term; this is
        several times faster than one lookaround pair per term.
        """
        groups: dict[tuple[bool, bool], list[str]] = {}
        for t in dict.fromkeys(self.terms):
            if t:
                groups.setdefault((_is_word_char(t[0]), _is_word_char(t[-1])), []).append(t)
        parts = []
        for (word_first, word_last), terms in groups.items():
            before = f"(?<!{_WORD})" if word_first else f"(?<={_WORD})"
            after = f"(?!{_WORD})" if word_last else f"(?={_WORD})"
            parts.append(before + "(?:" + "|".join(re.escape(t) for t in terms) + ")" + after)
        if not parts:
            return "(?!)"
        return "(?iu)(?:" + "|".join(parts) + ")"

    def matches(self, text: Column | str) -> Column:
        """True when the text holds any noise term as a whole word."""
        return as_col(text).rlike(self.pattern)


def rules_from(brand_rules: DataFrame | BrandRules | None) -> BrandRules:
    if brand_rules is None:
        return BrandRules()
    return brand_rules if isinstance(brand_rules, BrandRules) else BrandRules.from_table(brand_rules)


def noise_from(noise_terms: DataFrame | NoiseTerms | Iterable[str] | None) -> NoiseTerms:
    if noise_terms is None:
        return NoiseTerms()
    if isinstance(noise_terms, NoiseTerms):
        return noise_terms
    if isinstance(noise_terms, DataFrame):
        return NoiseTerms.from_table(noise_terms)
    return NoiseTerms(tuple(noise_terms))
