"""Frequent genre sets and rules against a brute-force enumeration."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest


def brute_force(baskets: list[frozenset], min_support: float):
    n = len(baskets)
    counts: Counter = Counter()
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for subset in itertools.combinations(sorted(basket), size):
                counts[subset] += 1
    return {s: c for s, c in counts.items() if c >= min_support * n}, n


def _baskets_of(rows) -> list[frozenset]:
    genre_of = {t[0]: t[3] for t in rows["track"]}
    genres = {g[0] for g in rows["genre"]}
    per_invoice: dict = {}
    for invoice_id, track_id, _, _ in rows["invoice_line"]:
        g = genre_of.get(track_id)
        if g in genres:
            per_invoice.setdefault(invoice_id, set()).add(g)
    return [frozenset(b) for b in per_invoice.values()]


def test_frequent_sets_on_real_data_are_consistent(spark, data_dir):
    from cadenza import jobs

    sets = {tuple(r[0]): r[1] for r in jobs.frequent_genre_sets(spark, str(data_dir / "sf0.001")).collect()}
    for items, count in sets.items():
        for size in range(1, len(items)):
            for sub in itertools.combinations(items, size):
                assert sets[sub] >= count


def test_sets_and_rules_on_odd_data_match_enumeration(spark, data_dir):
    from cadenza import jobs
    from tests.oracle import run_duckdb

    folder = data_dir / "odd"
    rows, _ = run_duckdb(
        "select li.invoice_id, list(distinct g.genre_id) from invoice_line li "
        "join track t on t.track_id = li.track_id join genre g on g.genre_id = t.genre_id "
        "group by li.invoice_id",
        folder,
    )
    expected, n = brute_force([frozenset(genres) for _, genres in rows], 0.01)
    got = {tuple(r[0]): (r[1], r[2]) for r in jobs.frequent_genre_sets(spark, str(folder)).collect()}
    assert set(got) == set(expected)
    for items, count in expected.items():
        assert got[items] == (count, pytest.approx(count / n))

    rules = {}
    for items, count in expected.items():
        for c in items if len(items) > 1 else ():
            ante = tuple(x for x in items if x != c)
            confidence = count / expected[ante]
            if confidence >= 0.3:
                rules[(ante, c)] = (confidence, confidence / (expected[(c,)] / n))
    got_rules = {
        (tuple(r[0]), r[1]): (r[2], r[3]) for r in jobs.genre_association_rules(spark, str(folder)).collect()
    }
    assert set(got_rules) == set(rules)
    for key, (conf, lift) in rules.items():
        assert got_rules[key] == (pytest.approx(conf), pytest.approx(lift))
