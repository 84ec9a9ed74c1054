"""A small hand-checked batch of raw lines (all values made up for tests).

Rows 1-10 come from one crawl file and rows 11-14 from the next; the
comments give each row's expected fate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from vitrine.schema import RAW_LINE

FILE_1 = "notebooks_20240101_0900.jsonl"
FILE_2 = "notebooks_20240102_0900.jsonl"
RUN_TS = dt.datetime(2026, 1, 1)

ROWS = [
    # name, brand, seller, rating, sales, old, new
    ("Notebook Dell Inspiron 15", None, "Loja A", "4.5", "+100 vendidos", "3.999", "3.499"),  # dup of 11
    ("MacBook Air 13", "APPLE", "Loja B", "4.9", "+5mil vendidos", None, "8.999"),  # Apple, old 8999
    ("Notebook Lenovo Ideapad 3", None, "Loja A", None, None, "2.499", None),  # new 2499, rating 0
    ("Notebook Acer Aspire 5", None, None, "4,6", "+500 vendidos", "349", "1.999"),  # old healed
    ("Capa Notebook Dell 15", None, "Loja C", "4.2", "+50 vendidos", None, "1.199"),  # noise
    ("Notebook HP 256 G9 8GB SSD", None, "Loja C", "4.4", "+50 vendidos", None, "2.799"),  # noise
    ("Notebook Ideapad Slim 3", None, "Loja C", None, None, None, "2.899"),  # no brand
    ("Notebook Dell Latitude", "Genérica", "Loja C", None, None, None, "4.199"),  # tag matches nothing
    ("Notebook Positivo Motion", None, "Loja C", None, None, None, "999"),  # too cheap
    ("Notebook MSI Titan", None, "Loja C", None, None, None, "10.001"),  # too dear
    ("Notebook Dell Inspiron 15", None, "Loja A", "4.7", "+100 vendidos", "3.999", "3.499"),  # kept
    ("Notebook Dell Inspiron 15", None, "Loja B", "+1.2 mil vendidos", "+1.2 mil vendidos", "2.999", "3.499"),
    ("Notebook Dell Programador", None, "Loja C", "4.8", "4.8", None, "10.000"),  # Asus through "rog"
    ("Notebook Samsung Paraíba", None, "Loja A", "5.0", "+10mil vendidos", "2.000", "1.000"),  # 50% off
]


def golden_lines(spark: SparkSession, rows=ROWS):
    data = []
    for i, (name, brand, seller, rating, sales, old, new) in enumerate(rows, start=1):
        source, line = (FILE_1, i) if i <= 10 else (FILE_2, i - 10)
        data.append((source, line, name, brand, seller, rating, sales, old, new, f"u{i}"))
    return spark.createDataFrame(data, RAW_LINE)


def golden_files(spark: SparkSession, names=(FILE_1, FILE_2)):
    return spark.createDataFrame([(n,) for n in names], "source_file string")
