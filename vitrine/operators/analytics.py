"""Market aggregates over the analysis frame.

Every function takes the (filtered) analysis frame and returns a small
DataFrame. Aggregations are partial-then-final, so per-key work is combined
before the shuffle and a hot brand or level costs no more than any other;
fixed category lists (levels, segments, bins) are produced from one
aggregation row, without joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.config import DEMAND_LEVELS, HIGH_RATING, HIGH_TRACTION_MIN_SALES, PRICE_SEGMENTS

HISTOGRAM_BINS = 30
LEVEL_LABELS = tuple(lv[0] for lv in DEMAND_LEVELS)
SEGMENT_LABELS = tuple(s[0] for s in PRICE_SEGMENTS)
QUARTILES = (0.25, 0.5, 0.75)
HIGH_RATING_MESSAGE = (
    "There is a notable cluster of **highly-rated products (4.5+)** in the **High demand** segment."
)


def _high_traction() -> Column:
    return F.col("sales_estimate") >= F.lit(HIGH_TRACTION_MIN_SALES)


def _level_order_of(label: Column) -> Column:
    expr = None
    for i, lv in enumerate(LEVEL_LABELS, start=1):
        cond = label == F.lit(lv)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _kpi_columns() -> list[Column]:
    total = F.count(F.lit(1))
    return [
        total.alias("total_listings"),
        F.coalesce(F.avg(F.when(F.col("price") > 0, F.col("price"))), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.avg(F.when(F.col("rating") > 0, F.col("rating"))), F.lit(0.0)).alias("avg_rating"),
        F.coalesce(
            F.try_divide(F.count_if(F.col("discount_pct") > 0) * F.lit(100.0), total), F.lit(0.0)
        ).alias("pct_discounted"),
        F.count_if(_high_traction()).alias("high_traction_count"),
    ]


def market_kpis(filtered: DataFrame) -> DataFrame:
    """Headline figures in one row: listings, mean price (prices > 0), mean
    rating of rated listings, percent discounted, high-traction count."""
    return filtered.agg(*_kpi_columns())


def kpis_by_load(frame: DataFrame) -> DataFrame:
    """The headline figures per load (``_datetime``), with the files it read."""
    return frame.groupBy("_datetime").agg(
        F.count_distinct("source_file").alias("n_files"), *_kpi_columns()
    )


def brand_summary(filtered: DataFrame) -> DataFrame:
    """Per brand: listings, mean price, rating (zeros included), discount and
    the percentage of high-traction listings. Largest brands first."""
    return filtered.groupBy("brand").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.avg("price").alias("avg_price"),
        F.avg("rating").alias("avg_rating"),
        F.avg("discount_pct").alias("avg_discount"),
        (F.avg(_high_traction().cast("double")) * 100.0).alias("high_traction_share"),
    ).orderBy(F.desc("total_listings"), F.desc("avg_price"), "brand")


def _categories(frame: DataFrame, column: str, labels: tuple[str, ...], name: str) -> DataFrame:
    """Counts of every label, zero counts included, from one aggregation row."""
    counts = frame.agg(*[F.count_if(F.col(column) == F.lit(lb)).alias(f"c{i}") for i, lb in enumerate(labels)])
    entries = [
        F.struct(F.lit(lb).alias(name), F.lit(i + 1).alias("ord"), F.col(f"c{i}").alias("count"))
        for i, lb in enumerate(labels)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def demand_distribution(filtered: DataFrame) -> DataFrame:
    """Listings per demand level, all six levels in order, empty ones as 0."""
    return (
        _categories(filtered, "demand_level", LEVEL_LABELS, "demand_level")
        .select("demand_level", F.col("ord").alias("level_order"), "count")
        .orderBy("level_order")
    )


def price_segment_counts(filtered: DataFrame) -> DataFrame:
    """Listings per price segment, all three segments, largest first."""
    return (
        _categories(filtered, "price_bucket", SEGMENT_LABELS, "price_bucket")
        .orderBy(F.desc("count"), "ord")
        .select("price_bucket", "count")
    )


def price_histogram(filtered: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of ``bins`` equal-width price bins between the lowest and the
    highest price; each bin is closed on the left, the last on both sides.

    The range comes from scalar subqueries, computed once; the counts of all
    bins come from one aggregation row, empty bins included.
    """
    prices = filtered.select("price").filter(F.col("price").isNotNull())
    lo0 = prices.select(F.min("price")).scalar()
    hi0 = prices.select(F.max("price")).scalar()
    width = (hi0 - lo0) / F.lit(float(bins))
    raw_bin = F.floor(F.try_divide(F.col("price") - lo0, width)).cast("int") + 1
    bin_of = F.when(width > 0, F.least(raw_bin, F.lit(bins))).otherwise(F.lit(1))
    binned = prices.select(bin_of.alias("bin"))
    counts = binned.agg(*[F.count_if(F.col("bin") == F.lit(b)).alias(f"c{b}") for b in range(1, bins + 1)])
    entries = [F.struct(F.lit(b).alias("bin"), F.col(f"c{b}").alias("count")) for b in range(1, bins + 1)]
    out = counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    lo = lo0 + (F.col("bin") - 1) * width
    hi = F.when(F.col("bin") == bins, hi0).otherwise(lo0 + F.col("bin") * width)
    return out.select("bin", lo.alias("lo"), hi.alias("hi"), "count").orderBy("bin")


def _top_brands(frame: DataFrame, top_n: int, metric: Column, name: str) -> DataFrame:
    """The ``top_n`` brands by a per-brand metric, ties by brand, ranked."""
    per_brand = frame.groupBy("brand").agg(metric.alias(name))
    rank = F.row_number().over(Window.orderBy(F.desc(name), F.asc("brand")))
    return (
        per_brand.withColumn("brand_rank", rank)
        .filter(F.col("brand_rank") <= top_n)
        .select(F.col("brand_rank").cast("int"), "brand", name)
    )


def avg_price_by_brand(filtered: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` brands with the highest mean price."""
    return _top_brands(filtered, top_n, F.avg("price"), "price")


def brand_market_share(filtered: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` brands with the most listings, with their counts."""
    return _top_brands(filtered, top_n, F.count(F.lit(1)), "count")


def top_brand_listings(filtered: DataFrame, top_n: int = 10) -> DataFrame:
    """Listings of the ``top_n`` largest brands.

    The brand list has at most ``top_n`` rows by construction, so it is
    broadcast and the listings are filtered in place, without a shuffle.
    """
    top = _top_brands(filtered, top_n, F.count(F.lit(1)), "count").select("brand")
    return filtered.join(F.broadcast(top), "brand", "left_semi").select(*filtered.columns)


def brand_demand_mix(filtered: DataFrame, top_n: int = 10) -> DataFrame:
    """Listings per (brand, demand level) among the ``top_n`` largest brands;
    pairs that do not occur have no row."""
    return top_brand_listings(filtered, top_n).groupBy("brand", "demand_level").agg(
        F.count(F.lit(1)).alias("count")
    )


def discount_by_demand(filtered: DataFrame) -> DataFrame:
    """Mean discount percentage per demand level that occurs."""
    return (
        filtered.groupBy("demand_level")
        .agg(F.avg("discount_pct").alias("avg_discount_pct"))
        .select("demand_level", _level_order_of(F.col("demand_level")).alias("level_order"), "avg_discount_pct")
        .orderBy("level_order")
    )


def rating_by_demand(filtered: DataFrame) -> DataFrame:
    """Box-plot statistics of ratings per demand level.

    Quartiles use linear interpolation between order statistics. Ratings have
    few distinct values, so the listings are counted per level and rating in
    one scan, and everything else comes from these counts.
    """
    counts = (
        filtered.filter(F.col("rating").isNotNull())
        .groupBy("demand_level", "rating").agg(F.count(F.lit(1)).alias("listings"))
    )
    levels = counts.groupBy("demand_level").agg(
        F.sum("listings").alias("n"),
        F.percentile("rating", F.array(*[F.lit(q) for q in QUARTILES]), F.col("listings")).alias("_q"),
        F.collect_list(F.struct("rating", "listings")).alias("_counts"),
    ).select(
        "demand_level", "n", "_counts",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - reach, F.col("q3") + reach
    above = F.filter("_counts", lambda c: c["rating"] >= low)
    below = F.filter("_counts", lambda c: c["rating"] <= high)
    outside = F.filter("_counts", lambda c: (c["rating"] < low) | (c["rating"] > high))
    return levels.select(
        "demand_level", _level_order_of(F.col("demand_level")).alias("level_order"),
        "n", "q1", "median", "q3",
        F.array_min(above["rating"]).alias("lower_whisker"),
        F.array_max(below["rating"]).alias("upper_whisker"),
        F.aggregate(outside, F.lit(0).cast("long"), lambda total, c: total + c["listings"]).alias("n_outliers"),
    ).filter(F.col("demand_level").isNotNull()).orderBy("level_order")


def market_insights(filtered: DataFrame) -> DataFrame:
    """Three sentences: the largest brand, price segment and demand level.

    One scan with grouping sets counts all three at once; ties go to the
    smaller brand name, the cheaper segment and the lower level. Empty input
    gives a single "no data" row.
    """
    segment_order = F.when(F.col("price_bucket") == SEGMENT_LABELS[0], 1).when(
        F.col("price_bucket") == SEGMENT_LABELS[1], 2).otherwise(3)
    counts = filtered.groupingSets(
        [["brand"], ["price_bucket"], ["demand_level"]], "brand", "price_bucket", "demand_level"
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    # grouping_id sets one bit per column left out, brand being the highest.
    kind = (
        F.when(F.col("_gid") == 3, F.lit("brand"))
        .when(F.col("_gid") == 5, F.lit("segment"))
        .otherwise(F.lit("demand"))
    )
    tagged = counts.withColumn("kind", kind).withColumn(
        "value", F.coalesce("brand", "price_bucket", "demand_level")
    ).withColumn(
        "_tie",
        F.when(F.col("kind") == "brand", F.lit(0))
        .when(F.col("kind") == "segment", segment_order)
        .otherwise(_level_order_of(F.col("demand_level"))),
    )
    best = F.row_number().over(
        Window.partitionBy("kind").orderBy(F.desc("n"), "_tie", "value")
    )
    top = tagged.withColumn("_best", best).filter(F.col("_best") == 1)
    value, n = F.col("value"), F.col("n").cast("string")
    message = (
        F.when(F.col("kind") == "brand",
               F.concat(F.lit("**"), value, F.lit("** dominates the current selection with "), n, F.lit(" listings.")))
        .when(F.col("kind") == "segment",
              F.concat(F.lit("The **"), value,
                       F.lit("** segment is the most populated, suggesting it's the market's sweet spot.")))
        .otherwise(F.concat(F.lit("**"), value, F.lit("** is the most frequent demand level observed.")))
    )
    found = top.select("kind", "value", F.col("n").cast("long").alias("n"), message.alias("message"))
    # At most three rows are gathered here, and one row comes out for none.
    gathered = found.agg(F.collect_list(F.struct("kind", "value", "n", "message")).alias("rows"))
    no_data = F.array(F.struct(
        F.lit("none").alias("kind"), F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("long").alias("n"), F.lit("No data available for insights.").alias("message"),
    ))
    rows = gathered.select(F.inline(F.when(F.size("rows") > 0, F.col("rows")).otherwise(no_data)))
    kind_order = F.when(F.col("kind") == "brand", 1).when(F.col("kind") == "segment", 2).when(
        F.col("kind") == "demand", 3).otherwise(0)
    return rows.orderBy(kind_order)


def high_rating_cluster(filtered: DataFrame, min_rating: float = HIGH_RATING) -> DataFrame:
    """Whether highly rated listings occur among high-demand listings, with
    the fourth insight sentence when they do."""
    count = F.count_if((F.col("rating") >= F.lit(min_rating)) & _high_traction())
    return filtered.agg(count.alias("cluster_count")).withColumn(
        "message", F.when(F.col("cluster_count") > 0, F.lit(HIGH_RATING_MESSAGE))
    )


def approx_price_quantiles_by_brand(
    listings: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate price deciles and quartiles per brand.

    ``percentile_approx`` keeps a bounded quantile sketch per brand (rank
    error at most ``n / accuracy``), merged map-side, so no brand's prices
    are ever gathered in one place.
    """
    qs = F.array(*[F.lit(q) for q in (0.1, 0.25, 0.5, 0.75, 0.9)])
    priced = listings.filter(F.col("brand").isNotNull() & F.col("new_money").isNotNull())
    out = priced.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("new_money", qs, accuracy).alias("_q"),
    )
    return out.select(
        "brand", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p10", "p25", "p50", "p75", "p90"))]
    )


def offer_price_history(listings: DataFrame) -> DataFrame:
    """Each offer's price at every load, with the change since its previous load.

    An offer is ``(brand, name, seller)``, NULLs equal. Rows are first
    reduced to one per offer and load (partial aggregation before the
    shuffle), so the window over an offer's loads holds at most one row per
    load, however often the offer repeats within a load.
    """
    offer = ["brand", "name", "seller"]
    per_load = listings.groupBy(*offer, "_datetime").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("new_money").alias("min_price"),
        F.max("new_money").alias("max_price"),
    )
    history = Window.partitionBy(*offer).orderBy("_datetime")
    return per_load.select(
        *offer, "_datetime", "listings", "min_price", "max_price",
        F.lag("_datetime").over(history).alias("prev_datetime"),
        F.lag("min_price").over(history).alias("prev_min_price"),
    ).withColumn("price_change", F.col("min_price") - F.col("prev_min_price"))


def seller_concentration(listings: DataFrame, top_n: int = 5) -> DataFrame:
    """How concentrated each brand's listings are among its sellers.

    Per brand (NULL brands and sellers left out): listings, sellers, the
    largest seller and its share of the listings (%), the share of the
    ``top_n`` largest sellers, and the Herfindahl-Hirschman index (sum of
    squared percentage shares, 10000 for a single seller). Counts per
    (brand, seller) are combined map-side; the index needs only sums of
    squared counts, and the top sellers come from a per-brand window limited
    to ``top_n`` rows before its shuffle.
    """
    per_seller = (
        listings.filter(F.col("brand").isNotNull() & F.col("seller").isNotNull())
        .groupBy("brand", "seller")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_seller.groupBy("brand").agg(
        F.sum("n").alias("listings"),
        F.count(F.lit(1)).alias("sellers"),
        F.sum(F.col("n") * F.col("n")).alias("_sq"),
    )
    rank = F.row_number().over(Window.partitionBy("brand").orderBy(F.desc("n"), "seller"))
    top = (
        per_seller.withColumn("_rank", rank)
        .filter(F.col("_rank") <= top_n)
        .groupBy("brand")
        .agg(
            F.min_by("seller", "_rank").alias("top_seller"),
            F.max("n").alias("_top1"),
            F.sum("n").alias("_topn"),
        )
    )
    share = 100.0 / F.col("listings")
    return totals.join(top, "brand").select(
        "brand",
        F.col("listings").cast("long").alias("listings"),
        F.col("sellers").cast("long").alias("sellers"),
        "top_seller",
        (F.col("_top1") * share).alias("top_seller_share"),
        (F.col("_topn") * share).alias(f"top{top_n}_share"),
        (F.col("_sq") * 10000.0 / (F.col("listings") * F.col("listings"))).alias("hhi"),
    )


def offer_churn_between_loads(listings: DataFrame) -> DataFrame:
    """Offers that appear, disappear or stay between consecutive loads.

    An offer is ``(brand, name, seller)``, NULLs equal; a load is one
    ``_datetime``. Each offer is reduced to the loads it appears in (partial
    aggregation first), the loads are numbered in time order (one row per
    load), and a window over each offer's own
    loads finds its previous and next load. Pairs of consecutive loads are
    then counted: ``stayed`` (in both), ``appeared`` (only in the later),
    ``disappeared`` (only in the earlier).
    """

    offer = ["brand", "name", "seller"]
    seen = listings.select(*offer, "_datetime").distinct()
    loads = listings.select("_datetime").distinct()
    numbered = loads.withColumn("_k", F.row_number().over(Window.orderBy("_datetime")))
    per_offer = seen.join(numbered, "_datetime")
    own = Window.partitionBy(*offer).orderBy("_k")
    marked = per_offer.select(
        "_k", F.lag("_k").over(own).alias("_prev"), F.lead("_k").over(own).alias("_next"),
    )
    k = F.col("_k")
    pairs = numbered.select(
        F.col("_datetime").alias("from_load"),
        F.lead("_datetime").over(Window.orderBy("_k")).alias("to_load"),
        k,
    ).filter(F.col("to_load").isNotNull())
    counts = marked.groupBy("_k").agg(
        F.count_if(F.col("_next") == k + 1).alias("stayed"),
        F.count_if(F.col("_next").isNull() | (F.col("_next") != k + 1)).alias("_gone"),
        F.count_if(F.col("_prev").isNull() | (F.col("_prev") != k - 1)).alias("_new"),
    )
    arrivals = counts.select((F.col("_k") - 1).alias("_k"), F.col("_new").alias("appeared"))
    return (
        pairs.join(counts.select("_k", "stayed", F.col("_gone").alias("disappeared")), "_k", "left")
        .join(arrivals, "_k", "left")
        .select(
            "from_load", "to_load",
            F.coalesce("appeared", F.lit(0)).cast("long").alias("appeared"),
            F.coalesce("disappeared", F.lit(0)).cast("long").alias("disappeared"),
            F.coalesce("stayed", F.lit(0)).cast("long").alias("stayed"),
        )
    )
