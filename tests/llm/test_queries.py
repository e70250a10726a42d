"""The queries over whole folders: their columns and digests against brute
force or the tokenizers library, and the pipeline from end to end."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_repeated_passages(spark, folder, texts):
    seen, want = set(), set()
    for doc, text in sorted(texts.items()):
        words = WORD.findall(text)
        gone = bytearray(len(words))
        for i in range(len(words) - 19):
            window = xxhash.xxh128_digest(" ".join(words[i : i + 20]).encode())
            if window in seen:
                gone[i : i + 20] = b"\1" * 20
            seen.add(window)
        want.add((doc, len(words), sum(gone), sha(" ".join(w for w, g in zip(words, gone, strict=True) if not g))))
    made = queries.repeated_passages(spark, folder)
    assert made.columns[:4] == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert {tuple(r)[:4] for r in made.collect()} == want


def test_repeated_bytes(spark, folder, texts):
    windows = {d: [xxhash.xxh128_digest(t[i : i + 400]) for i in range(len(t) - 399)] for d, t in ((d, t.encode()) for d, t in texts.items())}
    count = Counter(w for found in windows.values() for w in found)
    want = set()
    for doc, text in texts.items():
        data = text.encode()
        gone = bytearray(len(data))
        for i, window in enumerate(windows[doc]):
            if count[window] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want.add((doc, len(data), sum(gone), len(re.findall(b"\1+", gone)), sha(kept)))
    made = queries.repeated_bytes(spark, folder)
    assert made.columns[:5] == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert {tuple(r)[:5] for r in made.collect()} == want


def test_token_digests(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(queries.vocabulary_file())
    made = queries.token_ids(spark, folder)
    assert made.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    for r in made.collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert tuple(r)[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_predictions_of_every_document(spark, folder, texts):
    held = {doc: zlib.crc32(str(doc).encode()) % 5 == 0 for doc in texts}
    languages = queries.languages(spark, folder)
    assert languages.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    rows = languages.collect()
    assert {r.doc_id: r.held_out for r in rows} == held and len(rows) == len(held)
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, texts[r.doc_id]))) and 0 <= r.score <= 1 for r in rows)
    toxic = queries.toxicity_scores(spark, folder)
    assert toxic.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = toxic.collect()
    assert {r.doc_id: r.held_out for r in rows} == held and len(rows) == len(held)
    assert all(r.predicted == int(r.score >= 0.5) and 0 <= r.score <= 1 for r in rows)


def test_shapes_of_the_other_results(spark, folder, texts):
    near = queries.similar_fingerprints(spark, folder)
    assert near.columns == ["doc_id", "fingerprint", "component_id"]
    assert {r.doc_id for r in near.collect() if re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= r.doc_id} == set(texts)
    pages = queries.article_texts(spark, folder)
    assert pages.columns == ["page_id", "url", "text", "n_chars"]
    assert pages.where("text is null or n_chars <> length(text)").isEmpty() and not pages.where("n_chars > 0").isEmpty()
    vectors = queries.similar_vectors(spark, folder)
    assert vectors.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert vectors.where("kept <> (vec_id = component_id) or component_id > vec_id").isEmpty()
    assert queries.shards(spark, folder).where("shard is null").isEmpty()


def test_the_pipeline_keeps_clean_documents_whole(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, before = docs, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, kept, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert made.columns == docs.columns
            kept = spark.createDataFrame(made.collect(), docs.schema)
            assert 0 < kept.count() <= before
            before = kept.count()
    assert made.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
    assert {r.doc_id for r in made.collect()} == {r.doc_id for r in kept.collect()}
    # Documents without a repeated passage keep their text as it was.
    same = kept.select("doc_id", "text").join(docs.select("doc_id", F.col("text").alias("before")), "doc_id").where("text = before").count()
    assert same > 0.5 * before
    assert corpus_pipeline.run(spark, folder).count() == before


def test_the_pipeline_on_empty_tables(spark, data_dir, scratch):
    for table in ("documents", "benchmark"):
        spark.read.parquet(str(data_dir / "sf0.001" / f"{table}.parquet")).limit(0).write.parquet(str(scratch / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(scratch)).count() == 0
