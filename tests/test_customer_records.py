"""Customers under several ids, their buying sessions, and sketches of buyers."""

from __future__ import annotations

import datetime as dt
import random
import shutil
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cadenza.operators import linked
from cadenza.operators.linked import linked_groups
from cadenza.plans import identity
from cadenza.plans.identity import duplicate_shoppers
from cadenza.session import save_shared
from cadenza.sources.schemas import schema_of
from cadenza.sources.store import load_store


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _people(rows: list[tuple]) -> dict[int, int]:
    """The lowest id of each person, all pairs compared."""
    tidy = lambda v: (v or "").strip(" ").lower()
    known = {}
    for i, first, last, email, city, country in rows:
        name = f"{tidy(first)} {tidy(last)}" if tidy(first) and tidy(last) else ""
        known[i] = (tidy(email), (tidy(country), tidy(city)), name)
    root = {i: i for i in known}
    pairs = [
        (a, b) for (a, x), (b, y) in combinations(known.items(), 2)
        if (x[0] and x[0] == y[0]) or (all(x[1]) and x[1] == y[1] and x[2] and y[2] and _edits(x[2], y[2]) <= 1)
    ]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_people_equal_a_comparison_of_all_pairs(spark):
    # Names and emails are made up for the test.
    rng = random.Random(6)
    names = ["ana", "anna", "ann", "ena", "Ana ", "josé", "jose", "", None, "li"]
    rows = [
        (i, rng.choice(names), rng.choice(["silva", "silv", "sylva", "Silva", "ng", "", None]), rng.choice([None, "", " ", f"x{rng.randrange(60)}@example.org", f"X{rng.randrange(60)}@example.org"]),
         rng.choice(["Rio", "rio ", "Lyon", None, ""]), rng.choice(["Brazil", "France", None]))
        for i in range(150)
    ]
    shoppers = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, email string, city string, country string")
    want = _people(rows)
    got = {r.customer_id: (r.person_id, r.records) for r in duplicate_shoppers(shoppers.repartition(4)).collect()}
    assert got == {i: (p, sum(q == p for q in want.values())) for i, p in want.items()}
    assert duplicate_shoppers(shoppers.where("false")).count() == 0


def test_names_are_never_broadcast(spark, data_dir, monkeypatch):
    plans = []
    keep = lambda df, purpose: plans.append(df._jdf.queryExecution().executedPlan().toString()) or save_shared(df, purpose)
    monkeypatch.setattr(identity, "save_shared", keep)
    monkeypatch.setattr(linked, "save_shared", keep)
    found = identity.duplicate_shoppers(load_store(spark, str(data_dir / "sf0.001")).shopper)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) >= 2
    assert not any("Broadcast" in plan for plan in plans)


def test_planted_copies_are_found_and_others_left_alone(spark, data_dir):
    shoppers = load_store(spark, str(data_dir / "sf0.01")).shopper.where("email is not null").dropDuplicates(["email"])
    alone = duplicate_shoppers(shoppers)
    apart = alone.where("records = 1").select("customer_id")
    chosen = shoppers.join(apart, "customer_id").where("city is not null and country is not null and length(trim(last_name)) > 1 and length(trim(first_name)) > 0")
    # Each copy has one letter less and no email.
    copies = chosen.withColumns({"customer_id": F.col("customer_id") + 10**9, "last_name": F.expr("left(trim(last_name), length(trim(last_name)) - 1)"), "email": F.lit(None).cast("string")})
    found = duplicate_shoppers(shoppers.unionByName(copies)).join(copies.select("customer_id"), "customer_id").collect()
    right = sum(r.person_id == r.customer_id - 10**9 for r in found)
    assert right / len(found) > 0.98
    assert alone.where("records > 1").count() < 0.05 * alone.count()


def test_long_chains_form_one_group(spark):
    nodes = list(range(200))
    random.Random(2).shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes, nodes[1:], strict=False), (500, 501), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in linked_groups(links).collect()} == {*((n, 0) for n in nodes), (500, 500), (501, 500)}


def _invoices(spark, rows):
    full = [(i, c, d and dt.datetime.fromisoformat(d), None, None, None, t) for i, (c, d, t) in enumerate(rows)]
    return spark.createDataFrame(full, schema_of("invoice"))
