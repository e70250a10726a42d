"""Reports see only what had happened by their date, and compare true neighbours in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.plans import retention, trends
from cadenza.sources.store import Store, load_store


def _with_invoices(spark, data_dir, invoices, lines):
    """The smallest store with invoices and lines made up for the test."""
    store = load_store(spark, str(data_dir / "sf0.001"))
    genre, track = store.genre.first()["genre_id"], store.track.where("genre_id is not null").first()
    frames = {t: store.table(t) for t in ("artist", "album", "employee", "shopper", "genre")}
    frames["track"] = store.track.where(F.col("track_id") == track["track_id"]).withColumn("genre_id", F.lit(genre).cast("bigint"))
    frames["invoice"] = spark.createDataFrame(invoices, store.invoice.schema)
    frames["invoice_line"] = spark.createDataFrame([(i, track["track_id"], p, q) for i, p, q in lines], store.invoice_line.schema)
    return Store.from_frames(spark, **frames)


def test_growth_compares_with_the_year_before_only(spark, data_dir):
    from decimal import Decimal as D

    years = {1: 1970, 2: 2016, 3: 2017, 4: 2019}
    invoices = [(i, 1, dt.datetime(y, 5, 1), None, None, None, D("1.00")) for i, y in years.items()]
    store = _with_invoices(spark, data_dir, invoices, [(1, D("1.00"), 1), (2, D("2.00"), 1), (3, D("3.00"), 1), (4, D("5.00"), 1)])
    got = {r["year"]: r["growth_percent"] for r in trends.genre_growth_by_year(store).collect()}
    assert got == {1970: None, 2016: None, 2017: 50.0, 2019: None}


def test_rep_retention_ignores_later_invoices(spark, data_dir):
    from decimal import Decimal as D

    shoppers = load_store(spark, str(data_dir / "sf0.001")).shopper.where("support_rep_id is not null").limit(1).collect()
    customer = shoppers[0]["customer_id"]
    invoices = [(i, customer, dt.datetime(y, 5, 1), None, None, None, D("1.00")) for i, y in enumerate((2016, 2021), 1)]
    store = _with_invoices(spark, data_dir, invoices, [(1, D("1.00"), 1)])
    row = retention.rep_retention(store, as_of="2019-01-01").first()
    assert (row["buyers"], row["active_buyers"]) == (1, 0)
    assert retention.rep_retention(store, as_of="2022-01-01").first()["active_buyers"] == 1


def test_reports_are_as_of_today_unless_set(spark, monkeypatch):
    monkeypatch.delenv("CADENZA_AS_OF", raising=False)
    assert jobs.report_as_of(spark) == dt.date(2022, 1, 1)
    spark.conf.unset("cadenza.as_of")
    try:
        assert jobs.report_as_of(spark) is None
    finally:
        spark.conf.set("cadenza.as_of", "2022-01-01")
