"""A stored search index over listing titles.

The index has the distinct titles with what their listings cost, and for each
word the titles that hold it. Word lists are stored by a hash of the word and
sorted, so a search opens only the parts that hold its words. Titles are ranked
by BM25.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.words import title_words

PARTS = 64
#: How soon more occurrences of a word stop to count, and how much long titles are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def build_title_index(listings: DataFrame, path: str) -> None:
    """Index the names of all listings in a new folder. NULL names are left out."""
    spark = listings.sparkSession
    titles = listings.where("name is not null").groupBy("name").agg(F.count("*").alias("listings"), F.min("new_money").alias("lowest_price"))
    titles.withColumn("title_id", F.monotonically_increasing_id()).withColumn("words", title_words("name")).write.parquet(f"{path}/titles")
    titles = spark.read.parquet(f"{path}/titles")
    words = titles.select("title_id", F.size("words").alias("length"), "words", F.explode(F.array_distinct("words")).alias("word"))
    lists = words.select(F.expr(f"pmod(hash(word), {PARTS})").alias("part"), "word", "title_id", "length", F.expr("size(filter(words, w -> w = word))").alias("times"))
    # Ranges split the list of a word that most titles hold over several files.
    lists.repartitionByRange("part", "word", "title_id").sortWithinPartitions("part", "word", "title_id").write.partitionBy("part").parquet(f"{path}/words")
    titles.agg(F.count("*").alias("titles"), F.avg(F.size("words")).alias("mean_length")).write.parquet(f"{path}/totals")


def search_titles(spark: SparkSession, path: str, texts: Iterable[str], most: int = 10) -> DataFrame:
    """The ``most`` best titles for each search text, best first.

    Only the stored index is read. Equal scores are ordered by name; a text
    without any known word gives no rows.
    """
    asked = spark.createDataFrame([(t,) for t in dict.fromkeys(texts)], "search_text string")
    asked = asked.select("search_text", F.explode(F.array_distinct(title_words("search_text"))).alias("word")).withColumn("part", F.expr(f"pmod(hash(word), {PARTS})"))
    wanted = asked.select("word", "part").distinct().collect()  # as many as the texts have words
    totals = spark.read.parquet(f"{path}/totals").first()
    lists = spark.read.parquet(f"{path}/words").where(F.col("part").isin([w.part for w in wanted]) & F.col("word").isin([w.word for w in wanted]))

    held = lists.groupBy("word").agg(F.count("*").alias("n"))
    weight = F.log(1 + (F.lit(totals.titles) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(totals.mean_length)
    gain = F.col("weight") * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    weighted = asked.join(held.select("word", weight.alias("weight")), "word").select("search_text", "word", "weight")
    scores = lists.join(F.broadcast(weighted), "word").groupBy("search_text", "title_id").agg(F.round(F.sum(gain), 6).alias("score")).where("score > 0")

    per_text = Window.partitionBy("search_text")
    best = scores.withColumn("place", F.rank().over(per_text.orderBy(F.desc("score")))).where(F.col("place") <= most)
    named = best.join(spark.read.parquet(f"{path}/titles"), "title_id")
    ranked = named.withColumn("rank", F.row_number().over(per_text.orderBy(F.desc("score"), "name"))).where(F.col("rank") <= most)
    return ranked.select("search_text", "rank", "name", "score", "listings", "lowest_price")
