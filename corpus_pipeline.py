"""From raw documents to token ids, in five stages.

Every stage takes the documents that its predecessor kept and returns a
DataFrame; :func:`run` writes each one as Parquet in the cluster's shared
folder and reads it again, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import bpe, decontamination, language_id, simhash_dedup, substring_dedup
from cadenza.llm.queries import vocabulary_file
from cadenza.session import save_shared


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with one language in at least half of their words."""
    model = language_id.train(docs)
    found = language_id.identify(docs, model)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score") >= 0.5)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those of which
    nothing is left go."""
    kept = substring_dedup.remove_repeated_passages(docs, reflow=False)
    kept = kept.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    return bpe.encode_texts(docs, vocabulary_file()).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark items", no_benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of one folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_shared(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
