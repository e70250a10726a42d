"""Bucketed tables: joins without an exchange, and saves that replace each other."""

from __future__ import annotations

import uuid

import pytest

from cadenza.plans.settlement import bucketed_store, open_balances
from cadenza.sources.buckets import bucket_count, save_buckets
from cadenza.sources.store import load_store
from tests.test_plans import plan_of


@pytest.fixture()
def database(spark):
    name = f"buckets_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_large_tables_meet_without_a_shuffle(spark, data_dir, database):
    store, limit = load_store(spark, str(data_dir / "sf0.001")), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "-1")
        saved = bucketed_store(store, database, buckets=4)
        plain = open_balances(store.invoice, store.invoice_line, store.table("payment"))
        assert sorted(map(str, saved.collect())) == sorted(map(str, plain.collect()))
        assert "Exchange" in plan_of(plain)
        assert "Exchange" not in plan_of(saved) and "Join" in plan_of(saved)
    finally:
        spark.conf.set(limit, before)


def test_a_new_save_replaces_the_table_but_not_what_is_being_read(spark, database):
    first = save_buckets(spark.range(10), database, "numbers", "id", 3)
    second = save_buckets(spark.range(5, 8), database, "numbers", "id", 3)
    assert first.count() == 10
    assert sorted(r.id for r in second.collect()) == [5, 6, 7]
    assert spark.table(f"{database}.numbers").count() == 3
    assert bucket_count(spark, f"{database}.numbers") == 3
    assert [t.name for t in spark.catalog.listTables(database) if not t.isTemporary] == ["numbers"]
    with pytest.raises(ValueError, match="3 buckets, not 4"):
        save_buckets(spark.range(10), database, "numbers", "id", 4)


def test_balances_of_odd_invoices(spark):
    # Invoices, lines and payments are made up for the test.
    money = "decimal(10,2)"
    invoices = spark.sql(f"select * from values (1L, 7L, cast(5 as {money})), (2L, 7L, 3), (3L, null, null), (4L, 8L, 0) t(invoice_id, customer_id, total)")
    lines = spark.sql(f"select * from values (1L, 1L, cast(2.5 as {money}), 2), (1L, 1L, 2.5, 2), (2L, 1L, null, 1) t(invoice_id, track_id, unit_price, quantity)")
    payments = spark.sql(f"select * from values (1L, cast(2 as {money})), (1L, 2), (2L, 3), (null, 9) t(invoice_id, amount)")
    got = {r.invoice_id: (r.line_total, r.paid, r.open_amount) for r in open_balances(invoices, lines, payments).collect()}
    assert got == {1: (5, 4, 1), 3: (0, 0, None)}
