"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is stored and becomes the next stage's
documents. ``run`` applies all of them to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.llm import best_fit, chunk_dedup, jaccard_join, language_id, queries, source_mix, storage
from vigilog.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the byte network recognises; it learns from those that name theirs."""
    network = language_id.train_network(docs, docs.select("doc_id", F.col("lang").alias("label")))
    return language_id.keep_identified(docs, network)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return jaccard_join.one_of_each(docs, size=5, percent=80)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that another one already has."""
    return chunk_dedup.without_repeats(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    mixed = queries.mix_documents(docs.withColumn("doc_id", source_mix.row_key()))
    return source_mix.repeat_taken(docs, mixed)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return best_fit.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mixture", source_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = storage.save(stage(spark, docs, folder), name)
    return docs
