"""Default rules and settings of the listing pipeline.

Every constant here is a default only: the operators take the rules as
parameters (or read them from rule tables), so the same code serves other
product categories and marketplaces.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Brand keywords searched in this priority order (keyword, canonical brand).
# The first keyword found anywhere in the lower-cased text decides the brand.
BRAND_KEYWORDS: tuple[tuple[str, str], ...] = (
    ("galaxy book", "Samsung"),
    ("macbook", "Apple"),
    ("legion", "Lenovo"),
    ("rog", "Asus"),
    ("dell", "Dell"),
    ("hp", "HP"),
    ("lenovo", "Lenovo"),
    ("acer", "Acer"),
    ("apple", "Apple"),
    ("asus", "Asus"),
    ("samsung", "Samsung"),
    ("positivo", "Positivo"),
    ("vaio", "Vaio"),
    ("multilaser", "Multilaser"),
    ("lg", "LG"),
    ("atfly", "Atfly"),
    ("msi", "MSI"),
    ("gigabyte", "Gigabyte"),
    ("toshiba", "Toshiba"),
    ("realme", "Realme"),
    ("xiaomi", "Xiaomi"),
    ("redmi", "Redmi"),
    ("huawei", "Huawei"),
    ("chuwi", "Chuwi"),
    ("teclast", "Teclast"),
    ("concórdia", "Concórdia"),
    ("concórdia", "Concórdia"),
    ("philco", "Philco"),
)

# Words that mark accessories and spare parts; matched as whole words,
# ignoring case. "compatible " keeps its trailing space on purpose.
NOISE_TERMS: tuple[str, ...] = (
    "capa", "skin", "pelicula", "bolsa", "maleta", "estojo", "case", "fonte",
    "carregador", "bateria", "teclado", "mouse", "tela", "display", "ssd",
    "memoria", "cabo", "dobradica", "carcaca", "suporte", "cooler",
    "ventilador", "base", "adesivo", "hub", "adaptador", "placa", "peças",
    "gabinete", "para o", "para", "peça", "dobradiças", "moldura", "tela",
    "compatible ", "compatível",
)

# Demand levels: (label, lower bound of the sales estimate, marker weight).
# Bins are closed on the left; the last one is open-ended.
DEMAND_LEVELS: tuple[tuple[str, float, int], ...] = (
    ("0-100", 0.0, 10),
    ("100-500", 100.0, 20),
    ("500-1k", 500.0, 40),
    ("1k-5k", 1000.0, 70),
    ("5k-10k", 5000.0, 110),
    ("10k+", 10000.0, 160),
)

# Estimated sales from which a listing counts as high traction (levels 3-6).
HIGH_TRACTION_MIN_SALES = 500.0

# Price segments: (label, exclusive upper bound); the last has no bound.
PRICE_SEGMENTS: tuple[tuple[str, float | None], ...] = (
    ("Budget", 2000.0),
    ("Mid-range", 5000.0),
    ("Premium", None),
)

# Price bands of the summary view: (label, exclusive upper bound).
PRICE_BANDS: tuple[tuple[str, float | None], ...] = (
    ("Até R$2k", 2000.0),
    ("R$2k–4k", 4000.0),
    ("R$4k–6k", 6000.0),
    ("R$6k–8k", 8000.0),
    ("Acima R$8k", None),
)

# Crossed-out prices below this are treated as implausible and healed.
MIN_PLAUSIBLE_OLD_PRICE = 500.0

# Columns the market analysis needs in the listings table.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "brand", "new_money", "old_money", "reviews_rating_number", "sales_bucket",
)

# Listing fields of one product card, as scraped.
RAW_FIELDS: tuple[str, ...] = (
    "name", "brand", "seller", "reviews_rating_number", "sales_bucket",
    "old_money", "new_money", "url",
)

# The offer key of keep-last deduplication.
OFFER_KEY: tuple[str, ...] = (
    "brand", "name", "old_money", "new_money", "seller", "sales_bucket",
)

# Search results per page; the next page starts at 50 * page + 1.
PAGE_SIZE = 50

# Rating from which a listing counts as highly rated in the insights.
HIGH_RATING = 4.5


@dataclass(frozen=True)
class CleaningConfig:
    """Settings of one cleaning run."""

    price_min: float = 1000.0
    price_max: float = 10000.0
    run_ts: _dt.datetime = field(default_factory=lambda: _dt.datetime.now().replace(microsecond=0))


@dataclass(frozen=True)
class MarketFilter:
    """Choices of the market filters; None means "no restriction"."""

    brands: tuple[str, ...] | None = None
    price_min: float | None = None
    price_max: float | None = None
    demand_levels: tuple[str, ...] | None = None
    min_rating: float = 0.0
