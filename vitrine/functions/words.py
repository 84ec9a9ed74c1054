"""Words of titles, whatever their case and accents."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold(text: str) -> str:
    if text.isascii():
        return text.lower()
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M").lower()


def title_words(title: str) -> Column:
    """Runs of letters and decimal digits, without combining marks and in lower case."""
    folded = F.arrow_udf(lambda texts: pa.array([t and _fold(t) for t in texts.to_pylist()], pa.string()), "string")(F.col(title))
    return F.regexp_extract_all(folded, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
