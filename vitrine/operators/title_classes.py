"""Laptop or accessory: learned from titles and their prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_brl_price
from vitrine.functions.rules import NoiseTerms
from vitrine.functions.words import title_words


def _half(name: Column | str) -> Column:
    return F.char_length(name) % 2


def separate_accessories(lines: DataFrame, noise: NoiseTerms, laptop_from: float = 1000.0, laptop_to: float = 10000.0, accessory_below: float = 500.0) -> DataFrame:
    """Per titled line: whether the accessory terms keep it, and whether its words say it is a laptop.

    Laptops are learned from plausible laptop prices, accessories from low
    ones. Every word weighs by how much more often it occurs in titles of
    one kind than of the other. Titles form two halves by their length, and each
    half is judged by the words of the other, so no title is judged by itself.
    """
    price = parse_brl_price("new_money")
    titled = lines.where("name <> ''").select("source_file", "line_no", "name", price.alias("price"))
    kind = F.when(F.col("price").between(laptop_from, laptop_to), "laptop").when(F.col("price") < accessory_below, "accessory")
    # A title counts once, however many lines repeat it.
    names = titled.groupBy("name").agg(F.count_if(kind == "laptop").alias("laptops"), F.count_if(kind == "accessory").alias("accessories"))
    words = names.select("name", _half("name").alias("half"), "laptops", "accessories", F.explode_outer(F.array_distinct(title_words("name"))).alias("word"))

    laptops, accessories = F.sum(F.log1p("laptops")), F.sum(F.log1p("accessories"))
    counts = words.where("word is not null").groupBy("half", "word").agg(laptops.alias("l"), accessories.alias("a"))
    sizes = names.groupBy(_half("name").alias("half")).agg(laptops.alias("all_l"), accessories.alias("all_a"))
    odds = F.log((F.col("l") + 0.5) / (F.col("all_l") + 1)) - F.log((F.col("a") + 0.5) / (F.col("all_a") + 1))
    weights = counts.join(F.broadcast(sizes), "half").select((1 - F.col("half")).alias("half"), "word", odds.alias("weight"))

    judged = words.join(weights, ["half", "word"], "left").groupBy("name").agg((F.coalesce(F.sum("weight"), F.lit(0.0)) >= 0).alias("is_laptop"))
    return titled.join(judged, "name").select("source_file", "line_no", "name", (~noise.matches("name")).alias("kept_by_terms"), "is_laptop")
