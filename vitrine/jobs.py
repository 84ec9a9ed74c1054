"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame. The tables are:

- ``crawl_files``: the files of the raw landing folder;
- ``raw_listings``: one row per line of a raw file, every field as text;
- ``processed_manifest``: names of raw files already loaded;
- ``search_pages``: stored search-result pages;
- ``curated_listings``: the listings table left by earlier loads;
- ``brand_rules`` and ``noise_terms``: the keyword rules.

Cleaning jobs stamp rows with a fixed run time, so reruns are reproducible.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.config import OFFER_KEY, CleaningConfig, MarketFilter
from vitrine.functions import market as M
from vitrine.functions.parsing import parse_brl_price, parse_rating
from vitrine.functions.rules import BrandRules, NoiseTerms
from vitrine.operators import analytics as A
from vitrine.operators import cleaning as C
from vitrine.operators import display as D
from vitrine.operators import market as K
from vitrine.operators import prices as P
from vitrine.operators import sales as S
from vitrine.operators import views as V
from vitrine.operators.numbering import positions_by_sort
from vitrine.schema import CURATED_COLUMNS
from vitrine.sources import raw as R
from vitrine.sources.tables import TableFolder

# Run time stamped by the reproducible cleaning jobs.
FIXED_RUN_TS = _dt.datetime(2026, 1, 1, 0, 0, 0)
FIXED_CONFIG = CleaningConfig(price_min=1000.0, price_max=10000.0, run_ts=FIXED_RUN_TS)

# Example choices of the market filters.
EXAMPLE_FILTER = MarketFilter(
    brands=("Lenovo", "Dell", "Acer", "Unknown"),
    price_min=2000.0,
    price_max=6000.0,
    demand_levels=("100-500", "500-1k"),
    min_rating=4.5,
)


def _tables(spark: SparkSession, data_dir: str) -> TableFolder:
    return TableFolder(spark, data_dir)


def _rules(t: TableFolder) -> BrandRules:
    return BrandRules.from_table(t.brand_rules)


def _noise(t: TableFolder) -> NoiseTerms:
    return NoiseTerms.from_table(t.noise_terms)


def _batch(t: TableFolder) -> DataFrame:
    """All lines of all raw files (fails when there is no raw file)."""
    return R.read_raw_listings(t.crawl_files, t.raw_listings)


def _keyed(t: TableFolder, *cols) -> DataFrame:
    return t.raw_listings.select("source_file", "line_no", *cols)


# --- raw files ---------------------------------------------------------------

def read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch(_tables(spark, data_dir))


def tag_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _batch(_tables(spark, data_dir)).select("source_file", "line_no")
    return R.tag_lineage(lines)


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return R.files_as_snapshots(t.raw_listings, t.crawl_files)


def select_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return R.select_new_files(t.crawl_files, t.processed_manifest).select("source_file")


def parse_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    files = R.raw_files(t.crawl_files)
    return C.parse_quality_by_file(files, R.raw_lines(t.raw_listings, files))


# --- cleaning steps, one row per raw line -----------------------------------

def parse_brl_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return t.raw_listings.select(
        "source_file", "line_no",
        parse_brl_price("old_money").alias("old_money"), parse_brl_price("new_money").alias("new_money"),
    )


def parse_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return t.raw_listings.select("source_file", "line_no", parse_rating("reviews_rating_number").alias("rating"))


def infer_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return t.raw_listings.select("source_file", "line_no", _rules(t).infer("name").alias("inferred_brand"))


def resolve_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.resolve_brand(_keyed(t, "name", "brand"), _rules(t)).select("source_file", "line_no", "brand")


def fill_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    out = C.fill_current_price(C.parse_prices(_keyed(t, "old_money", "new_money")))
    return out.select("source_file", "line_no", "old_money", "new_money")


def heal_old_price(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    out = C.heal_old_price(C.fill_current_price(C.parse_prices(_keyed(t, "old_money", "new_money"))))
    return out.select("source_file", "line_no", "old_money", "new_money")


def fill_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.fill_rating(C.parse_ratings(_keyed(t, "reviews_rating_number")))


def dedup_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    out = C.dedup_offers(C.standardize_lines(_batch(t), _rules(t)))
    return out.select(
        "source_file", "line_no", "brand", "name", "old_money", "new_money", "seller",
        "sales_bucket", "reviews_rating_number", "url",
    )


def drop_accessories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.drop_accessories(_keyed(t, "name"), _noise(t))


def filter_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    out = C.fill_current_price(C.parse_prices(_keyed(t, "old_money", "new_money")))
    return C.filter_price_range(out, FIXED_CONFIG.price_min, FIXED_CONFIG.price_max).select(
        "source_file", "line_no", "new_money"
    )


def keep_known_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    out = C.resolve_brand(_keyed(t, "name", "brand"), _rules(t))
    return C.keep_known_brands(out).select("source_file", "line_no", "brand")


def add_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.add_metadata(t.raw_listings, FIXED_RUN_TS)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.clean_listings(_batch(t), _rules(t), _noise(t), FIXED_CONFIG)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    files = R.require_raw_files(R.raw_files(t.crawl_files))
    return C.cleaning_funnel(files, R.raw_lines(t.raw_listings, files), _rules(t), _noise(t), FIXED_CONFIG)


# --- the listings table ------------------------------------------------------

def _listings(t: TableFolder) -> DataFrame:
    return t.curated_listings


def sort_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = _listings(_tables(spark, data_dir))
    order = [F.col(c).asc_nulls_first() for c in CURATED_COLUMNS]
    return positions_by_sort(listings, order).select("pos", *CURATED_COLUMNS)


def vw_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vw_brand_summary(_listings(_tables(spark, data_dir)))


def vw_price_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vw_price_buckets(_listings(_tables(spark, data_dir)))


def vw_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vw_top_sellers(_listings(_tables(spark, data_dir)))


def brand_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.brand_summary_by_file(_listings(_tables(spark, data_dir)))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.view_row_counts(_listings(_tables(spark, data_dir)))


def approx_price_quantiles_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_price_quantiles_by_brand(_listings(_tables(spark, data_dir)))


# --- the analysis frame --------------------------------------------------------

def _market(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.prepare_market(_listings(_tables(spark, data_dir)))


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.default_filtered(_market(spark, data_dir))


def prepare_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return _market(spark, data_dir)


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.standardize_columns(_listings(_tables(spark, data_dir)))


def _per_listing(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    return _listings(_tables(spark, data_dir)).select(*cols)


def clip_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_listing(spark, data_dir, "reviews_rating_number",
                        M.clip_rating("reviews_rating_number").alias("rating"))


def price_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_listing(spark, data_dir, "new_money", M.price_segment("new_money").alias("price_bucket"))


def price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_listing(spark, data_dir, "new_money", M.price_band("new_money").alias("price_band"))


def sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_listing(spark, data_dir, "sales_bucket", M.sales_estimate("sales_bucket").alias("sales_estimate"))


def demand_level(spark: SparkSession, data_dir: str) -> DataFrame:
    est = M.sales_estimate("sales_bucket")
    return _per_listing(spark, data_dir, "sales_bucket", M.demand_level(est).alias("demand_level"),
                        M.level_order(est).alias("level_order"))


def discount_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_listing(spark, data_dir, "old_money", "new_money",
                        M.discount_amount("old_money", "new_money").alias("discount_amount"))


def discount_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_listing(spark, data_dir, "old_money", "new_money",
                        M.discount_pct("old_money", "new_money").alias("discount_pct"))


def is_high_traction(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_listing(spark, data_dir, "sales_bucket",
                        M.is_high_traction(M.sales_estimate("sales_bucket")).alias("is_high_traction"))


def demand_size(spark: SparkSession, data_dir: str) -> DataFrame:
    level = M.demand_level(M.sales_estimate("sales_bucket"))
    return _per_listing(spark, data_dir, "sales_bucket", level.alias("demand_level"),
                        M.demand_size(level).alias("demand_size"))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.filter_domains(_market(spark, data_dir))


def filter_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.filter_market(_market(spark, data_dir), EXAMPLE_FILTER)


def listing_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.listing_explorer(_filtered(spark, data_dir))


def price_demand_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.price_demand_points(_filtered(spark, data_dir))


def market_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.market_landscape(_filtered(spark, data_dir))


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.market_kpis(_filtered(spark, data_dir))


def format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.format_kpis(A.market_kpis(_filtered(spark, data_dir)))


def kpis_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.kpis_by_load(_market(spark, data_dir))


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.brand_summary(_filtered(spark, data_dir))


def format_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.format_brand_summary(A.brand_summary(_filtered(spark, data_dir)))


def demand_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.demand_distribution(_filtered(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_histogram(_filtered(spark, data_dir))


def avg_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.avg_price_by_brand(_filtered(spark, data_dir))


def brand_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.brand_market_share(_filtered(spark, data_dir))


def top_brand_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_brand_listings(_filtered(spark, data_dir))


def brand_demand_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.brand_demand_mix(_filtered(spark, data_dir))


def rating_by_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rating_by_demand(_filtered(spark, data_dir))


def discount_by_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.discount_by_demand(_filtered(spark, data_dir))


def price_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_segment_counts(_filtered(spark, data_dir))


def market_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.market_insights(_filtered(spark, data_dir))


def high_rating_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.high_rating_cluster(_filtered(spark, data_dir))


# --- loads and sinks ---------------------------------------------------------

def _seeded_store(spark: SparkSession, t: TableFolder, label: str, table=True, manifest=True):
    from vitrine.session import run_dir
    from vitrine.sources.store import ListingStore

    store = ListingStore(spark, run_dir(spark, label))
    return store.bootstrap(
        table=t.curated_listings.select(*CURATED_COLUMNS) if table else None,
        manifest=t.processed_manifest if manifest else None,
    )


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new raw files into a store seeded with the stored table and
    manifest (replace mode) and return the table after the run."""
    from vitrine.plans.etl import REPLACE
    from vitrine.plans.etl import run_etl as load

    t = _tables(spark, data_dir)
    store = _seeded_store(spark, t, "run_etl")
    load(t.crawl_files, t.raw_listings, store, _rules(t), _noise(t), FIXED_CONFIG, REPLACE)
    return store.read_table()


def run_etl_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`run_etl`, merging the new listings into the stored table."""
    from vitrine.plans.etl import ACCUMULATE
    from vitrine.plans.etl import run_etl as load

    t = _tables(spark, data_dir)
    store = _seeded_store(spark, t, "run_etl_accumulate")
    load(t.crawl_files, t.raw_listings, store, _rules(t), _noise(t), FIXED_CONFIG, ACCUMULATE)
    return store.read_table()


def register_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest after a load: the table and JSON copy are written first,
    then the new raw files are registered."""
    from vitrine.plans.etl import run_etl as load

    t = _tables(spark, data_dir)
    store = _seeded_store(spark, t, "register_processed_files")
    load(t.crawl_files, t.raw_listings, store, _rules(t), _noise(t), FIXED_CONFIG)
    return store.read_manifest()


def write_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a store's table with the stored listings and read it back."""
    t = _tables(spark, data_dir)
    store = _seeded_store(spark, t, "write_listings_table", table=False, manifest=False)
    store.write_table(t.curated_listings)
    return store.read_table()


def write_processed_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON-lines copy of the stored listings and read it back."""
    t = _tables(spark, data_dir)
    store = _seeded_store(spark, t, "write_processed_jsonl", table=False, manifest=False)
    store.write_jsonl(t.curated_listings)
    return store.read_jsonl()


def read_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from vitrine.sources.store import read_listings_table as read

    return read(spark, f"{data_dir.rstrip('/')}/curated_listings.parquet").select(*CURATED_COLUMNS)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    from vitrine.sources.store import require_columns as check

    return check(_listings(_tables(spark, data_dir)))


# --- stored search pages -----------------------------------------------------

def extract_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    from vitrine.sources.pages import extract_listing_cards as extract

    return extract(_tables(spark, data_dir).search_pages)


def next_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    from vitrine.sources.pages import next_page_urls as next_pages

    return next_pages(_tables(spark, data_dir).search_pages)


def crawl_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from vitrine.sources.pages import crawl_page_stats as stats

    t = _tables(spark, data_dir)
    return stats(t.search_pages, t.crawl_files)


def _snapshot(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    from vitrine.session import run_dir
    from vitrine.sources import snapshots

    t = _tables(spark, data_dir)
    root = f"{run_dir(spark, label)}/raw"
    snapshots.write_raw_snapshot(snapshots.crawl_cards(t.search_pages, t.crawl_files), root)
    return snapshots.read_raw_snapshot(spark, root)


def write_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every crawl's cards as raw snapshots and read them back."""
    return _snapshot(spark, data_dir, "write_raw_snapshot")


def crawl_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages -> raw snapshots -> one raw batch -> curated listings."""
    t = _tables(spark, data_dir)
    lines = _snapshot(spark, data_dir, "crawl_to_curated")
    return C.clean_listings(lines, _rules(t), _noise(t), FIXED_CONFIG)


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard table over the stored listings, default filters."""
    from vitrine.plans.report import market_report as report
    from vitrine.plans.report import report_sections

    return report_sections(report(_listings(_tables(spark, data_dir))))


def offer_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer and load of the listings table: prices and change since the
    offer's previous load."""
    return A.offer_price_history(_listings(_tables(spark, data_dir)))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand of the listings table: how its listings spread over sellers."""
    return A.seller_concentration(_listings(_tables(spark, data_dir)))


def offer_churn_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of consecutive loads: offers that appear, disappear or stay."""
    return A.offer_churn_between_loads(_listings(_tables(spark, data_dir)))


def compare_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each seller asks for each product in the cleaned raw lines."""
    from vitrine.operators.sellers import compare_sellers as compare

    return compare(clean_listings(spark, data_dir))


def _cleaned_by_file(t: TableFolder) -> tuple[DataFrame, DataFrame]:
    """The listings of every raw file cleaned by itself, and the files."""
    files = R.raw_files(t.crawl_files)
    lines = R.raw_lines(t.raw_listings, files)
    return C.clean_listings(lines, _rules(t), _noise(t), FIXED_CONFIG, key=("source_file", *OFFER_KEY)), files


def sales_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per file and brand, every raw file cleaned by itself."""
    return S.sales_between_crawls(*_cleaned_by_file(_tables(spark, data_dir)))


def price_cut_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per brand after price cuts, next to sales at kept and raised prices."""
    return S.price_cut_effect(*_cleaned_by_file(_tables(spark, data_dir)))


def suggest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested price for every stored listing."""
    from vitrine.operators.pricing import suggest_prices as suggest

    return suggest(_market(spark, data_dir))


def recheck_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck a store seeded with the stored listings; every row with its problem."""
    from vitrine.plans.recheck import recheck_listings

    t = _tables(spark, data_dir)
    store = _seeded_store(spark, t, "recheck_listings_table", manifest=False)
    return recheck_listings(store, _rules(t), _noise(t), FIXED_CONFIG)


def _file_prices(t: TableFolder) -> DataFrame:
    files = R.raw_files(t.crawl_files)
    return P.file_prices(R.raw_lines(t.raw_listings, files), files)


def price_at_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card of the stored pages with the price known when it was fetched."""
    t = _tables(spark, data_dir)
    return P.price_at_fetch(extract_listing_cards(spark, data_dir), t.search_pages, _file_prices(t))


def verify_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crossed-out price checked against the listing's earlier prices."""
    return P.verify_discounts(_file_prices(_tables(spark, data_dir)))


def price_by_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each brand asks for the same memory and storage size."""
    from vitrine.operators.configurations import price_by_configuration as compare

    return compare(_listings(_tables(spark, data_dir)))


def audit_noise_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each accessory term drops from the raw lines."""
    t = _tables(spark, data_dir)
    return C.audit_noise_terms(_batch(t), _rules(t), _noise(t), FIXED_CONFIG)


def discount_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether deeper discounts go with higher demand, per brand and overall."""
    from vitrine.operators.correlation import rank_correlation

    frame = _filtered(spark, data_dir).withColumn("level", M.level_order("sales_estimate"))
    return rank_correlation(frame, "brand", "discount_pct", "level")


def refresh_views_by_change(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """The summary views of the current offers, refreshed in ten steps from the changes of some loads each."""
    from vitrine.plans.view_refresh import SummaryViews, offer_changes
    from vitrine.session import run_dir

    root = run_dir(spark, "refresh_views_by_change")
    changes = offer_changes(_listings(_tables(spark, data_dir)))
    order = changes.select("load").distinct().withColumn("step", F.ntile(steps).over(Window.orderBy("load")))
    changes.join(order, "load").write.partitionBy("step").parquet(f"{root}/changes")
    views = SummaryViews(spark, f"{root}/views")
    for step in range(1, steps + 1):
        views.refresh(spark.read.parquet(f"{root}/changes").where(F.col("step") == step))
    return views.summary()


EXAMPLE_SEARCHES = ("notebook gamer 16gb", "macbook air m2", "concordia c5", "lenovo ideapad linux")


def search_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored listings' titles and search them for some texts."""
    from vitrine.operators.title_search import build_title_index, search_titles
    from vitrine.session import run_dir

    path = run_dir(spark, "title-index")
    build_title_index(_listings(_tables(spark, data_dir)), path)
    return search_titles(spark, path, EXAMPLE_SEARCHES)


def separate_accessories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every titled raw line judged by the accessory terms and by a learned model."""
    from vitrine.operators.title_classes import separate_accessories as separate

    t = _tables(spark, data_dir)
    return separate(R.raw_files(t.raw_listings), _noise(t))


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans of constant price of every listing in the raw files."""
    from vitrine.operators.price_periods import price_periods as periods

    return periods(_file_prices(_tables(spark, data_dir)))


def distinct_offers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct offers per month and so far, from one stored sketch per load."""
    from vitrine.operators.price_periods import distinct_offers, offer_sketches
    from vitrine.session import run_dir

    path = run_dir(spark, "offer-sketches")
    offer_sketches(_listings(_tables(spark, data_dir))).write.parquet(path)
    return distinct_offers(spark.read.parquet(path), "month")
