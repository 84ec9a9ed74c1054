"""Operations of a language-model training-data pipeline on Spark.

Packing, chat formatting, token files, language-model scoring, toxicity,
quality and language classifiers, embedding and n-gram near-duplicate search,
and benchmark decontamination. Every operator is a function of DataFrames;
``vitrine.llm.jobs`` applies them to a folder of tables.
"""
