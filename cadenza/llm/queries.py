"""Each operator applied to the tables of one folder, with its full result."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    exact_dedup,
    language_id,
    page_text,
    periodic_runs as runs,
    prefix_trie,
    sharding,
    simhash_dedup,
    substring_dedup,
    suffix_dedup,
    toxicity,
)

SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def vocabulary_file(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, or in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Words each document loses to passages of 20 words that started earlier."""
    docs = _table(spark, path, "documents").select("doc_id", "text")
    kept = substring_dedup.remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of each document, learned without the held-out fifth."""
    docs = _table(spark, path, "documents")
    model = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_spans")


def shards(spark: SparkSession, path: str) -> DataFrame:
    """The shard of each document among 256, by its id."""
    docs = _table(spark, path, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, SHARDS, "doc_id", "text").select("doc_id", "slot", "shard")


def article_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_text(_table(spark, path, "pages"))


def similar_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Links and groups among the vectors of each label."""
    return embedding_dedup.near_duplicates(_table(spark, path, "embeddings"))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """A toxicity score for each document, learned without the held-out fifth."""
    docs, labels = _table(spark, path, "documents"), _table(spark, path, "labels")
    learned = ~language_id.held_out()
    model = toxicity.train(docs.where(learned), labels.where(learned))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", language_id.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    found = simhash_dedup.near_duplicates(_table(spark, path, "documents"))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", text.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark items found in documents, with the passage and its edits."""
    return decontamination.find_leaks(_table(spark, path, "documents"), _table(spark, path, "benchmark"))


def repeated_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Bytes each document loses to strings of 400 bytes that occur twice."""
    kept = suffix_dedup.remove_repeated_bytes(_table(spark, path, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the
    text they decode to."""
    docs = _table(spark, path, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, vocabulary_file(), decoded_col="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs of repeated words: how many, the one that repeats
    most often, and digests of all runs and of the text without repetitions."""
    found = runs.collapse_runs(docs)
    # More repetitions first, compared as whole numbers; then by place.
    more = lambda a, b: b.length * a.period - a.length * b.period
    place = lambda a, b: F.when(a.start != b.start, F.signum(a.start - b.start)).otherwise(F.signum(a.period - b.period))
    order = lambda a, b: F.when(more(a, b) != 0, F.signum(more(a, b))).otherwise(place(a, b)).cast("int")
    top = F.try_element_at(F.array_sort("runs", order), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def _digests(batches):
    """A digest of each node's conversation ids, joined by commas.  The lists
    come in order, one after the other, and are never held together."""
    node, digest = None, None
    for batch in batches:
        out = []
        for conv, depth, members in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "members")), strict=True):
            text = ",".join(map(str, members)).encode()
            if node == (conv, depth):
                digest.update(b"," + text)
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = (conv, depth), hashlib.sha256(text)
        yield _digest_rows(out)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)


def opening_trie(conversations: DataFrame) -> DataFrame:
    """The openings that conversations share, with the text each would save and
    a digest of the conversations that end there."""
    trie = prefix_trie.prefix_trie(conversations)
    key = ["conv_id", "depth"]
    ends = trie.ends.repartition(*key).sortWithinPartitions(*key, "piece").mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
    return trie.nodes.join(ends, key, "left").select(
        *key, "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def equal_texts(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents with equal texts, white space aside."""
    digest = F.sha2(exact_dedup.without_spaces("text"), 256).alias("text_sha256")
    return exact_dedup.find_copies(_table(spark, path, "documents"), digest)
