"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run``
applies the stages in order, each to what the one before has kept.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, language_id, ngram_join, packing, toxicity
from vitrine.llm.features import free_name
from vitrine.llm.tokens import default_tokenizer
from vitrine.session import run_dir
from vitrine.sources.tables import TableFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.train_toxicity(docs, TableFolder(spark, data_dir).labels)
    score = free_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without a language (null texts, texts without letters) and name that of the others."""
    model = language_id.train_languages(docs)
    found = language_id.identify_languages(docs, model, "lang").where(F.col("lang") != language_id.UNKNOWN)
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, TableFolder(spark, data_dir).benchmark)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 token ids; one row per piece of a document in them."""
    sequences = packing.pack_documents(docs, Path(default_tokenizer()).read_text(encoding="utf-8"))
    return packing.read_pieces(sequences)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a table folder.

    What a stage returns is written to the shared work folder and read again,
    so a lost executor never sets the pipeline back by more than a stage.
    """
    docs = TableFolder(spark, data_dir).documents
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
