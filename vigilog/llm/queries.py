"""The operators of this package applied to whole tables of a folder, as functions of ``(spark, folder)``."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.llm import (
    best_fit,
    bloom_scoring,
    chunk_dedup,
    embedding_dedup,
    importance_resampling,
    jaccard_join,
    language_id,
    merkle_manifest,
    nearest_search,
    sequence_files,
    source_mix,
    storage,
    toxicity,
)
from vigilog.sources.tables import read_table

# Words are runs of characters other than a space and the ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
# Sources in code point order have these weights, over and over.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE, MIX_REPEATS = 1.5, 2


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(parts: int):
    """The remainder of a CRC of doc_id's text: a stable way to hold rows out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"), size=4, percent=85)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"), cosine=0.93)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out of training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(id_remainder(4) != 2)
    network = toxicity.train_network(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score_texts(docs, network).select(
        "doc_id", F.coalesce(id_remainder(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the known ones is held out of training."""
    docs = read_table(spark, folder, "documents")
    network = language_id.train_network(docs, docs.where(id_remainder(3) != 1).select("doc_id", F.col("lang").alias("label")))
    return language_id.identify(docs, network).select(
        "doc_id", F.coalesce(id_remainder(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that more than one place in the documents holds."""
    return chunk_dedup.repeated_passages(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 2048 tokens."""
    return best_fit.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as sequence files and report each document as read back from them."""
    files = sequence_files.write_sequences(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                           storage.shared_folder(spark, "sequences"))
    return sequence_files.read_documents(files)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mix_documents(read_table(spark, folder, "documents"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix ``(doc_id, text, source)`` to half as many words again, weighted by source.

    Returns ``doc_id, size`` (words), ``source_size``, ``target`` (of its source, in words) and ``taken``.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = storage.save(docs.select("doc_id", "source", words.alias("size")), "sizes")
    sizes = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    ordered = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(ordered)}
    targets = source_mix.capped_targets(sizes, weights, MIX_SHARE * sum(sizes.values()), MIX_REPEATS)
    mixed = source_mix.mix_sources(sized.withColumn("sources", F.array("source")), targets, MIX_REPEATS)
    goal = sized.sparkSession.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes],
                                              "s STRING, source_size BIGINT, target DOUBLE")
    return mixed.join(goal, mixed["source"].eqNullSafe(goal["s"])).select("doc_id", "size", "source_size", "target", "taken")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against one root, and show that texts changed in passing no longer verify.

    For a third of the documents, ``folded_root`` follows from a text in lower case instead of the original one.
    """
    def leaf(text):
        return merkle_manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    received = F.when(id_remainder(3) == 0, leaf(changed)).otherwise(F.col("leaf"))
    docs = read_table(spark, folder, "documents").withColumn("leaf", leaf(F.col("text")))
    proven = merkle_manifest.build_manifest(docs.select("doc_id", F.col("lang").alias("part"), "leaf", received.alias("received")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.path_digest(F.col("path")).alias("proof_sha256"),
        merkle_manifest.fold(F.col("received"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble the benchmark texts first."""
    return importance_resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                                          share=0.1, seed=2024)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is by a language model; a seventh of the documents is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(7) == 2, F.lit(False))
    scores = bloom_scoring.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
