"""The operators applied to a folder of tables, one job per operator.

Each job takes ``(spark, data_dir)``, reads its whole table and returns one
row per document, piece, vector or match.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, language_id, lexical_search, packing, quality, token_files, toxicity
from vitrine.llm.embedding_dedup import embedding_components
from vitrine.llm.features import fold
from vitrine.llm.lm_scoring import score_texts
from vitrine.llm.mixing import mix_sources
from vitrine.llm.ngram_join import jaccard_components
from vitrine.llm.tokens import default_tokenizer
from vitrine.session import run_dir
from vitrine.sources.tables import TableFolder


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 2048 ids, with a checksum per piece."""
    vocabulary = Path(default_tokenizer()).read_text(encoding="utf-8")
    sequences = packing.pack_documents(TableFolder(spark, data_dir).documents, vocabulary)
    return packing.read_pieces(sequences).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as token files and read back, with a checksum each."""
    vocabulary = Path(default_tokenizer()).read_text(encoding="utf-8")
    path = run_dir(spark, "token-files")
    token_files.write_token_files(TableFolder(spark, data_dir).documents, path, vocabulary)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    tables = TableFolder(spark, data_dir)
    docs, labels = tables.documents.select("doc_id", "text"), tables.labels
    model = toxicity.train_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    scored = toxicity.score_toxicity(docs, model, "score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, learned from three quarters of the labels."""
    tables = TableFolder(spark, data_dir)
    docs, labels = tables.documents.select("doc_id", "text"), tables.labels
    model = quality.train_quality(docs, labels.where(fold("doc_id", 4) != 2))
    scored = quality.score_quality(docs, model, "score")
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = TableFolder(spark, data_dir).documents
    model = language_id.train_languages(docs.where(fold("doc_id", 5) != 0))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred",
        F.col("lang_pred_score").alias("score"), F.col("lang_pred_ambiguous").alias("ambiguous"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of it found."""
    tables = TableFolder(spark, data_dir)
    return decontamination.find_items(tables.documents, tables.benchmark)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by the similarity of their four-word shingles (85 % or more)."""
    return jaccard_components(TableFolder(spark, data_dir).documents, size=4, percent=85)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of equal label grouped by cosine (0.93 or more)."""
    return embedding_components(TableFolder(spark, data_dir).embeddings)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents under a model of nine tenths of them."""
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 10 = 0"
    scores = score_texts(TableFolder(spark, data_dir).documents, learns=f"not ({held_out})", group="lang")
    return scores.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with fixed source weights takes."""
    return mix_sources(TableFolder(spark, data_dir).documents)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    tables = TableFolder(spark, data_dir)
    return lexical_search.search(lexical_search.build_index(tables.documents), tables.benchmark)
