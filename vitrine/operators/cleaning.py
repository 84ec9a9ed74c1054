"""Cleaning of raw crawl lines into curated listings.

Each step is a ``DataFrame -> DataFrame`` function over raw lines
``(source_file, line_no, <eight text fields>)`` and can be used alone;
:func:`clean_listings` chains them. The only shuffle of the chain is the
keep-last deduplication; the accessory, price and brand filters read only
offer-key columns, so Catalyst applies them below the deduplication, before
the shuffle, without changing the result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.config import MIN_PLAUSIBLE_OLD_PRICE, OFFER_KEY, CleaningConfig
from vitrine.functions.parsing import parse_brl_price, parse_rating
from vitrine.functions.rules import BrandRules, NoiseTerms, noise_from, rules_from
from vitrine.schema import CURATED_COLUMNS

# Batch order of raw lines; keep-last deduplication keeps the latest.
BATCH_ORDER = ("source_file", "line_no")


def ntz_literal(ts: _dt.datetime) -> Column:
    """A local date-time as a TIMESTAMP_NTZ literal, free of any time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_prices(lines: DataFrame) -> DataFrame:
    """Both prices as doubles (NULL when unparseable); numeric columns are only cast."""
    texts = {name for name, kind in lines.dtypes if kind == "string"}
    return lines.withColumns({c: parse_brl_price(c) if c in texts else F.col(c).cast("double") for c in ("old_money", "new_money")})


def parse_ratings(lines: DataFrame, out_col: str = "reviews_rating_number") -> DataFrame:
    """Parse the rating label into a double (NULL when unparseable)."""
    return lines.withColumn(out_col, parse_rating("reviews_rating_number"))


def resolve_brand(lines: DataFrame, rules: BrandRules | DataFrame | None = None) -> DataFrame:
    """Brand from the page's brand tag when there is one, else from the title.

    A tag that matches no keyword gives NULL and does not fall back to the
    title. A frame without a ``brand`` column uses the title alone.
    """
    rules = rules_from(rules)
    text = F.coalesce("brand", "name") if "brand" in lines.columns else F.col("name")
    return lines.withColumn("brand", rules.infer(text))


def fill_current_price(lines: DataFrame) -> DataFrame:
    """A missing current price takes the crossed-out price (parsed prices)."""
    return lines.withColumn("new_money", F.coalesce("new_money", "old_money"))


def heal_old_price(lines: DataFrame, min_old_price: float = MIN_PLAUSIBLE_OLD_PRICE) -> DataFrame:
    """Crossed-out price becomes the current one when missing, below
    ``min_old_price`` or below the current price (parsed, filled prices)."""
    old, new = F.col("old_money"), F.col("new_money")
    bad = old.isNull() | (old < F.lit(min_old_price)) | (old < new)
    return lines.withColumn("old_money", F.when(bad, new).otherwise(old))


def fill_rating(lines: DataFrame) -> DataFrame:
    """A missing (parsed) rating becomes 0, meaning unrated."""
    return lines.withColumn(
        "reviews_rating_number", F.coalesce("reviews_rating_number", F.lit(0.0))
    )


def name_titles(lines: DataFrame) -> DataFrame:
    """Scrapers that call the title ``title`` feed the ``name`` column."""
    if "name" not in lines.columns and "title" in lines.columns:
        return lines.withColumnRenamed("title", "name")
    return lines


def standardize_lines(lines: DataFrame, rules: BrandRules | DataFrame | None = None) -> DataFrame:
    """Brand, prices and rating of raw lines, cleaned but not yet filtered."""
    out = resolve_brand(name_titles(lines), rules)
    out = fill_current_price(parse_prices(out))
    return fill_rating(parse_ratings(heal_old_price(out)))


def dedup_offers(lines: DataFrame, key=OFFER_KEY, order=BATCH_ORDER) -> DataFrame:
    """Keep the last line of each offer, in batch order.

    Offers are equal when all key columns are equal, NULLs included and text
    compared exactly. ``row_number() == 1`` lets Spark keep only the best row
    per key in every input partition before the shuffle, so a hot offer never
    piles up in one task.
    """
    key = [k for k in key if k in lines.columns]
    latest = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return (
        lines.withColumn("_latest", F.row_number().over(latest))
        .filter(F.col("_latest") == 1)
        .drop("_latest")
    )


def drop_accessories(lines: DataFrame, noise: NoiseTerms | DataFrame | None = None) -> DataFrame:
    """Drop lines without a title or whose title holds a noise word."""
    noise = noise_from(noise)
    return lines.filter(F.col("name").isNotNull() & ~noise.matches("name"))


def filter_price_range(lines: DataFrame, price_min: float = 1000.0, price_max: float = 10000.0) -> DataFrame:
    """Keep current prices within ``[price_min, price_max]``; NULL is dropped."""
    return lines.filter(F.col("new_money").between(F.lit(price_min), F.lit(price_max)))


def keep_known_brands(lines: DataFrame) -> DataFrame:
    """Keep lines whose resolved brand is canonical, which excludes NULL."""
    return lines.filter(F.col("brand").isNotNull())


def add_metadata(lines: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Rename ``url`` to ``_source`` and stamp every row with the run time."""
    out = lines.withColumnRenamed("url", "_source") if "url" in lines.columns else lines
    return out.withColumn("_datetime", ntz_literal(run_ts))


def clean_listings(
    lines: DataFrame,
    rules: BrandRules | DataFrame | None = None,
    noise: NoiseTerms | DataFrame | None = None,
    config: CleaningConfig | None = None,
    key=OFFER_KEY,
) -> DataFrame:
    """One batch of raw lines to curated listings.

    Brand, prices and rating are cleaned, the last line of every offer is
    kept, accessories, out-of-range prices and unknown brands are dropped, and
    the rows are stamped with the run time. Empty in, empty out. With
    ``source_file`` in the ``key`` of an offer, every file is a batch of its own.
    """
    config = config or CleaningConfig()
    out = dedup_offers(standardize_lines(lines, rules), key)
    out = drop_accessories(out, noise)
    out = filter_price_range(out, config.price_min, config.price_max)
    out = add_metadata(keep_known_brands(out), config.run_ts)
    return out.select(*CURATED_COLUMNS)


def cleaning_funnel(
    files: DataFrame,
    lines: DataFrame,
    rules: BrandRules | DataFrame | None = None,
    noise: NoiseTerms | DataFrame | None = None,
    config: CleaningConfig | None = None,
) -> DataFrame:
    """Row counts through the cleaning stages.

    One ``read`` row per raw file (0 for an empty file), then one row each
    for ``dedup``, ``noise``, ``price`` and ``brand``, counted in one pass
    over the deduplicated lines.
    """
    config = config or CleaningConfig()
    noise = noise_from(noise)
    per_file = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    read = (
        files.select("source_file")
        .join(per_file, "source_file", "left")
        .select(F.lit("read").alias("stage"), "source_file",
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    )
    kept = dedup_offers(standardize_lines(lines, rules))
    no_noise = F.col("name").isNotNull() & ~noise.matches("name")
    in_range = F.col("new_money").between(F.lit(config.price_min), F.lit(config.price_max))
    known = F.col("brand").isNotNull()
    counts = kept.agg(
        F.count(F.lit(1)).alias("dedup"),
        F.count_if(no_noise).alias("noise"),
        F.count_if(no_noise & in_range).alias("price"),
        F.count_if(no_noise & in_range & known).alias("brand"),
    )
    stages = counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in ("dedup", "noise", "price", "brand")
    ])).alias("s")).select(
        "s.stage", F.lit(None).cast("string").alias("source_file"), F.col("s.rows").cast("long").alias("rows")
    )
    return read.unionByName(stages)


def parse_quality_by_file(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per raw file, lines without a title and fields that fail to parse.

    Meant to watch for scraper breakage: a jump in unparseable prices or
    ratings shows a changed page layout.
    """
    new_p, old_p = parse_brl_price("new_money"), parse_brl_price("old_money")
    counts = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("name").isNull() | (F.col("name") == "")).alias("null_name"),
        F.count_if(F.col("new_money").isNotNull() & new_p.isNull()).alias("bad_new_money"),
        F.count_if(F.col("old_money").isNotNull() & old_p.isNull()).alias("bad_old_money"),
        F.count_if(F.col("reviews_rating_number").isNotNull()
                   & parse_rating("reviews_rating_number").isNull()).alias("bad_rating"),
        F.count_if(new_p.isNull() & old_p.isNull()).alias("no_price"),
    )
    measures = ["lines", "null_name", "bad_new_money", "bad_old_money", "bad_rating", "no_price"]
    return files.select("source_file").join(counts, "source_file", "left").select(
        "source_file", *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in measures]
    )


def audit_noise_terms(
    lines: DataFrame,
    rules: BrandRules | DataFrame | None = None,
    noise: NoiseTerms | DataFrame | None = None,
    config: CleaningConfig | None = None,
) -> DataFrame:
    """What each accessory term costs: the listings that it drops, alone or with others.

    Candidates are the listings that cleaning would keep without any term.
    ``dropped_alone`` counts those that would come back if only this term were
    removed. Terms that drop nothing are reported too.
    """
    noise = noise_from(noise)
    terms = [t for t in dict.fromkeys(noise.terms) if t]
    candidates = clean_listings(lines, rules, NoiseTerms(()), config).select("name", "new_money")
    held = F.array_compact(F.array(*(F.when(NoiseTerms((t,)).matches("name"), F.lit(t)) for t in terms), F.lit(None).cast("string")))
    # Most names hold no term at all, which one expression tells for all terms.
    found = candidates.select("new_money", F.when(noise.matches("name"), held).otherwise(F.array().cast("array<string>")).alias("held"))
    # Every candidate also counts once under no term, which gives their number.
    each = found.select("new_money", (F.size("held") == 1).alias("alone"), F.explode(F.array_append("held", F.lit(None).cast("string"))).alias("term"))
    sums = each.groupBy("term").agg(F.count("*").alias("dropped"), F.count_if("alone").alias("dropped_alone"), F.median("new_money").alias("median_price"))
    listed = lines.sparkSession.createDataFrame([(t,) for t in [*dict.fromkeys(noise.terms), None]], "term string").withColumnRenamed("term", "_term")
    counted = listed.join(sums, F.col("_term").eqNullSafe(F.col("term")), "left")
    everyone = F.max(F.when(F.col("_term").isNull(), F.col("dropped"))).over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.coalesce(F.try_divide(100.0 * F.col("dropped"), everyone), F.lit(0.0))
    return counted.withColumn("dropped_pct", share).where("_term is not null").select(
        F.col("_term").alias("term"), F.coalesce("dropped", F.lit(0)).alias("dropped"), F.coalesce("dropped_alone", F.lit(0)).alias("dropped_alone"), "dropped_pct", "median_price"
    )
