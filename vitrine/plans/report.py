"""The market report: everything the dashboard shows, from one listings table.

The listings table is validated, the analysis frame is derived once and
cached (every figure reuses it instead of rescanning), the filters are
applied, and each KPI, insight, chart table and summary is produced from the
filtered frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import MarketFilter
from vitrine.operators import analytics as A
from vitrine.operators import display as D
from vitrine.operators import market as K
from vitrine.sources.store import require_columns

# Tables with one row per listing; the report gives their row counts only.
PER_LISTING = ("listing_explorer", "price_demand_points", "market_landscape")


def market_report(listings: DataFrame, choice: MarketFilter | None = None) -> dict[str, DataFrame]:
    """All dashboard tables for the chosen filters, by name."""
    frame = K.prepare_market(require_columns(listings)).cache()
    filtered = K.filter_market(frame, choice) if choice else K.default_filtered(frame)
    kpis = A.market_kpis(filtered)
    summary = A.brand_summary(filtered)
    return {
        "filter_domains": K.filter_domains(frame),
        "market_kpis": kpis,
        "format_kpis": D.format_kpis(kpis),
        "market_insights": A.market_insights(filtered),
        "high_rating_cluster": A.high_rating_cluster(filtered),
        "demand_distribution": A.demand_distribution(filtered),
        "price_histogram": A.price_histogram(filtered),
        "avg_price_by_brand": A.avg_price_by_brand(filtered),
        "brand_demand_mix": A.brand_demand_mix(filtered),
        "rating_by_demand": A.rating_by_demand(filtered),
        "discount_by_demand": A.discount_by_demand(filtered),
        "price_segment_counts": A.price_segment_counts(filtered),
        "brand_market_share": A.brand_market_share(filtered),
        "brand_summary": summary,
        "format_brand_summary": D.format_brand_summary(summary),
        "listing_explorer": K.listing_explorer(filtered),
        "price_demand_points": K.price_demand_points(filtered),
        "market_landscape": K.market_landscape(filtered),
    }


def report_sections(report: dict[str, DataFrame]) -> DataFrame:
    """The report as one table: ``(section, rows, content)``.

    Aggregate sections are small by construction (a few rows per brand,
    level or bin) and carry their rows as a JSON array; per-listing
    sections grow with the data and carry their row count only.
    """
    parts = []
    for name, table in report.items():
        if name in PER_LISTING:
            part = table.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("section"), "rows", F.lit(None).cast("string").alias("content"))
        else:
            part = table.agg(
                F.count(F.lit(1)).alias("rows"),
                F.to_json(F.collect_list(F.struct(*table.columns))).alias("content"),
            ).select(F.lit(name).alias("section"), "rows", "content")
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
