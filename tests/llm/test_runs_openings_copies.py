"""Periodic runs, shared openings and equal texts against brute force, on small
inputs made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import periodic_runs
from cadenza.llm.exact_dedup import find_copies
from cadenza.llm.prefix_trie import gather_turns, prefix_trie


def runs_of(words: list[str], times: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """All maximal stretches with their smallest period, found one by one."""
    found, n = {}, len(words)
    for period in range(1, n // times + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, times * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def _repetitive(rng: random.Random) -> list[str]:
    words = [rng.choice("abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(60))]
    if words and rng.random() < 0.5:
        at = rng.randrange(len(words))
        period = 1 + (len(words) - at) // rng.randrange(2, 9)
        words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("piece", [1, 3, 20, 1000])
def test_runs_do_not_depend_on_how_words_are_appended(monkeypatch, piece):
    monkeypatch.setattr(periodic_runs, "PIECE_WORDS", piece)
    rng = random.Random(piece)
    for _ in range(200):
        texts = [_repetitive(rng) for _ in range(rng.randrange(1, 5))]
        joined = [" ".join(t).encode() for t in texts]
        text, runs = periodic_runs.text_runs(np.frombuffer(b"".join(joined), np.uint8), np.cumsum([0, *map(len, joined)]))
        got = defaultdict(list)
        for k, run in zip(text.tolist(), runs.tolist(), strict=True):
            got[k].append(tuple(run))
        assert [got[k] for k in range(len(texts))] == [runs_of(t) for t in texts]


def test_texts_lose_all_but_the_first_period(spark):
    rows = [(1, None), (2, ""), (3, "x\ta b  a b a b a b c"), (4, "é " * 5), (5, "é " * 6), (5, "é " * 6), (None, "v w " * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit(0), "kept": F.lit("x")})
    made = periodic_runs.collapse_runs(docs)
    assert made.columns == ["doc_id", "runs", "text"]
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.text) for r in made.collect()))
    assert got == [
        (0, [(0, 80_000, 2)], "v w"), (1, [], ""), (2, [], ""), (3, [(1, 8, 2)], "x a b c"),
        (4, [], "é é é é é"), (5, [(0, 6, 1)], "é"), (5, [(0, 6, 1)], "é"),
    ]
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0


def _nodes(talks: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for opening in sorted(members, key=len, reverse=True):
        below = children[opening]
        leaves[opening] = sum(leaves[c] for c in below) or 1
        own = (len(members[opening]) - 1) * len(opening[-1][1].encode()) if opening else 0
        saved[opening] = own + sum(saved[c] for c in below)
    return {
        (min(m), len(o), min(members[o[:-1]]) if o else None, len(m), len(children[o]), leaves[o], saved[o])
        for o, m in members.items()
    }


@pytest.mark.parametrize("seed", range(3))
def test_openings_across_partitions(spark, seed):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "bot"]), rng.choice(["", "é", "hello", "b"]))
    talks = {i: tuple(turn() for _ in range(rng.randrange(5))) for i in range(120)}
    talks |= {i: (("user", "hi"), ("bot", "hello")) for i in range(200, 320)}  # over several partitions
    talks |= {400 + i: (("user", "hi"), ("bot", "hello"), ("user", str(i))) for i in range(60)}
    df = spark.createDataFrame(list(talks.items()), "conv_id long, turns array<struct<role: string, text: string>>")
    trie = prefix_trie(df.withColumn("depth", F.lit("x")))
    assert {tuple(r) for r in trie.nodes.collect()} == _nodes(talks)
    ends = defaultdict(list)
    for r in trie.ends.orderBy("piece").collect():
        ends[r.conv_id, r.depth] += r.members
    same = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        same[turns].append(conv)
    owner = {t: min(c for c, other in talks.items() if other[: len(t)] == t) for t in same}
    assert ends == {(owner[t], len(t)): convs for t, convs in same.items()}


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "bot", "b"), (1, None, None, None), (1, 1, "user", "a"), (1, 2, "bot", "b"), (1, 2, "bot", "a"), (None, 0, "user", "x"), (2, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(turns).collect()}
    assert got == {1: [("", ""), ("user", "a"), ("bot", "a"), ("bot", "b"), ("bot", "b")], 2: [("user", "")]}
    assert prefix_trie(gather_turns(turns.where("false"))).nodes.count() == 0


@pytest.mark.parametrize("content_hash", [None, lambda text: F.length(text) % 3])
def test_equal_texts_even_if_their_hashes_clash(spark, content_hash):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a b", "ab", "a\tb ", "ba", "é", "", " \n", None, "abc", "a" * 50_000])) for i in range(200)]
    rows += [(7, rows[7][1]), (None, "ab"), (None, "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"keep_id": F.lit("x"), "hash": F.lit(1)}).repartition(5)
    options = {"content_hash": content_hash} if content_hash else {}
    made = find_copies(docs, F.col("hash"), **options)
    assert made.columns == ["doc_id", "keep_id", "group_size", "kept", "hash"]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc is None, doc or 0, doc))
    want = [(doc, min(g)[3], len(g), (n, doc) == (min(g)[0], min(g)[3]), 1) for g in groups.values() for n, _, _, doc in g]
    order = lambda rows: sorted(map(str, map(tuple, rows)))
    assert order(made.collect()) == order(want)
    assert find_copies(docs.where("false"), **options).count() == 0
