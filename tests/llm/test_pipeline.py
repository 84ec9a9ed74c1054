"""The corpus pipeline on a small table folder."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_near_duplicates import shingles


def test_stages_keep_clean_documents_and_their_columns(spark, sf0001):
    docs = source = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "s", 0), (-3, "12 34 !", "en", "s", 7)], docs.schema)
    docs = docs.unionByName(odd).cache()
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == source.columns
        rows = after.toArrow().to_pylist()
        kept[name] = {r["doc_id"]: r["text"] for r in rows}
        docs = spark.createDataFrame([tuple(r.values()) for r in rows], source.schema).cache()
    toxic = {r.doc_id for r in spark.read.parquet(f"{sf0001}/labels.parquet").where("toxic = 1").collect()}
    assert not toxic & kept["toxicity"].keys() and len(kept["toxicity"]) > 0.8 * source.count()
    assert kept["toxicity"].keys() - kept["language_id"].keys() == {-1, -2, -3}
    sets = [shingles(t, 5) for t in kept["ngram_jaccard_join"].values()]
    for k, a in enumerate(sets):
        assert not any(len(a & b) >= 0.8 * len(a | b) for b in sets[:k])
    items = [shingles(r.text, 5) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    for text in kept["benchmark_decontamination"].values():
        own = shingles(text, 5)
        assert not any(len(item & own) >= 0.8 * len(item) for item in items)


def test_run_packs_what_is_left(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    total = pieces.agg(F.sum("length"), F.max(F.col("sequence_id") * 2048 + F.col("offset") + F.col("length"))).first()
    assert total[0] == total[1] > 0
