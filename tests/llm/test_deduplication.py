"""Deduplication against brute force on small corpora made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cadenza.llm import embedding_dedup, repeats, simhash_dedup
from cadenza.llm.embedding_dedup import near_duplicates as similar_vectors
from cadenza.llm.simhash_dedup import keep_one_of_each, near_duplicates
from cadenza.llm.substring_dedup import remove_repeated_passages
from cadenza.llm.suffix_dedup import remove_repeated_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _corpus() -> list[tuple[int, str | None]]:
    """Random words with shared passages, copies, near copies and odd texts."""
    rng = random.Random(3)
    text = lambda n: [f"w{rng.randrange(300)}é" if rng.random() < 0.1 else f"w{rng.randrange(300)}" for _ in range(n)]
    shared, long_ = text(30), text(120)
    rows: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "same " * 90), (6, "a b c " * 40)]
    for i in range(10, 30):
        rows.append((i, " ".join(text(rng.randrange(40)) + shared[: rng.randrange(15, 31)] + text(rng.randrange(40)))))
    for i in range(30, 40):
        copy = list(long_)
        if i % 2:
            copy[rng.randrange(120)] = "changed"
        rows.append((i, "\n".join(copy)))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = _corpus()
    random.Random(1).shuffle(rows)
    # A column named like those the operators add or use inside.
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n_words": F.lit("x"), "anchor": F.lit(1)}).repartition(5)


def test_passages_go_where_they_started_earlier(docs):
    seen, want = set(), {}
    for doc, text in sorted(_corpus()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        want[doc] = (" ".join(w for w, g in zip(words, gone, strict=True) if not g), len(words), sum(gone))
    made = remove_repeated_passages(docs)
    assert made.columns == ["doc_id", "text", "anchor", "n_words", "n_removed"]
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in made.collect()} == want
    assert sum(x[2] for x in want.values()) > 500


def test_texts_that_lose_nothing_can_stay_as_they_are(docs):
    before = {r.doc_id: r.text for r in docs.collect()}
    for r in remove_repeated_passages(docs, reflow=False).collect():
        assert r.n_removed or r.text == before[r.doc_id]


def test_bytes_go_wherever_they_occur_twice(docs):
    size, texts = 40, {d: (t or "").encode() for d, t in _corpus()}
    count = Counter(t[i : i + size] for t in texts.values() for i in range(len(t) - size + 1))
    want = {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if count[text[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        want[doc] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(text, gone, strict=True) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs, length=size).collect()}
    assert got == want
    assert sum(x[2] for x in want.values()) > 20


@pytest.fixture(scope="module")
def licensed(spark):
    """Short texts made up for the test, all with one passage in the middle."""
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    passage = text(22)
    return spark.createDataFrame([(i, f"{text(15)} {passage} {text(15)}") for i in range(3000)], "doc_id long, text string").repartition(4)


@pytest.mark.parametrize("by_word", [True, False])
def test_a_passage_in_every_text_is_not_compared_in_one_task(licensed, by_word):
    w = repeats.Windows(size=20 if by_word else 100, anchor=8 if by_word else 50, longest=64, by_word=by_word)
    keyed = repeats.keyed(licensed, "doc_id", "text")
    opened = repeats.open_fragments(keyed, "text", repeats.repeated_fragments(keyed, "text", w), w)
    assert max((r["count"] for r in opened.groupBy("anchor").count().collect()), default=0) < 1000


def test_the_first_two_copies_are_compared_by_text(spark):
    text = " ".join(f"w{i}" for i in range(60))
    copies = spark.createDataFrame([(i, text) for i in range(9)], "doc_id long, text string").repartition(3)
    w = repeats.Windows(size=20, anchor=8, longest=64, by_word=True)
    keyed = repeats.keyed(copies, "doc_id", "text")
    opened = repeats.open_fragments(keyed, "text", repeats.repeated_fragments(keyed, "text", w), w)
    windows = Counter((r["_doc"], r.start + i) for r in opened.collect() for i in range(r.n))
    assert windows == Counter((doc, i) for doc in (0, 1) for i in range(41))


def test_a_passage_in_every_text_goes_but_for_the_first(licensed):
    texts = {r.doc_id: r.text.encode() for r in licensed.collect()}
    seen, want = set(), {}
    for doc, text in sorted(texts.items()):
        words, gone = text.split(), set()
        for i in range(len(words) - 19):
            if (window := tuple(words[i : i + 20])) in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        want[doc] = len(gone)
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(licensed).collect()} == want
    count = Counter(t[i : i + 100] for t in texts.values() for i in range(len(t) - 99))
    for r in remove_repeated_bytes(licensed, length=100).collect():
        text, gone = texts[r.doc_id], set()
        for i in range(len(text) - 99):
            if count[text[i : i + 100]] > 1:
                gone.update(range(i, i + 100))
        assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in gone)


def _groups(items: dict, linked) -> dict:
    root = {k: k for k in items}
    while True:
        new = {a: min(root[b] for b in items if a == b or linked(items[a], items[b])) for a in items}
        if new == root:
            return root
        root = new


@pytest.mark.parametrize("shard_rows", [simhash_dedup.SHARD_ROWS, 2])
def test_fingerprints_and_their_groups(docs, monkeypatch, shard_rows):
    monkeypatch.setattr(simhash_dedup, "SHARD_ROWS", shard_rows)
    prints = {}
    for doc, text in _corpus():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = _groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {d: (prints[d], root[d]) for d in prints}
    kept = keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_shards_stay_small_beyond_the_sample():
    prints = np.random.default_rng(4).integers(0, 1 << 63, 50_000, dtype=np.uint64) * np.uint64(2)
    tree = simhash_dedup._grow(prints[:500], 300)
    routed = simhash_dedup._route(tree, 300, prints, 2)
    homes = np.zeros(300, np.int64)
    for leaf, _, home in routed:
        homes[leaf] = home.sum()
    assert homes.sum() == len(prints) and homes.max() < 5 * homes.mean()


@pytest.mark.parametrize("tile_rows", [embedding_dedup.TILE_ROWS, 8])
def test_vectors_link_above_the_threshold_only(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile_rows)
    rng = random.Random(5)
    rows: list[tuple] = [(1, None, 0), (2, [0.0, 0.0, 0.0], 0), (3, [1.0, math.nan, 0.0], 0), (4, [1.0, None, 0.0], 0), (5, [1.0, 0.0, 0.0], None), (6, [], 0)]
    for i in range(10, 150):
        angle = rng.choice([0.0, 1.0, 2.0]) + rng.gauss(0, 0.15)
        rows.append((i, [math.cos(angle) * 3, math.sin(angle) * 3, rng.gauss(0, 0.2)], i % 2))
    rows += [(200 + i, rows[20][1], rows[20][2]) for i in range(5)]  # equal vectors
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    read = {r.vec_id: (r.embedding, r.label) for r in df.collect()}

    def linked(a, b):
        (x, k), (y, m) = a, b
        if k is None or k != m or not all(v and any(v) and all(c is not None and math.isfinite(c) for c in v) for v in (x, y)):
            return False
        return sum(p * q for p, q in zip(x, y, strict=True)) / math.hypot(*x) / math.hypot(*y) >= 0.98

    root = _groups(read, linked)
    want = {k: (sum(k != j and linked(v, w) for j, w in read.items()), root[k], root[k] == k) for k, v in read.items()}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(df).collect()} == want


@pytest.mark.parametrize("run", [remove_repeated_passages, remove_repeated_bytes, near_duplicates, keep_one_of_each])
def test_empty_tables_and_rows_without_ids(spark, run):
    schema = "doc_id long, text string"
    assert run(spark.createDataFrame([], schema)).count() == 0
    assert run(spark.createDataFrame([(None, "a b"), (None, None), (1, "c d e f")], schema)).count() == 3
