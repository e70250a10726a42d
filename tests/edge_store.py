"""A tiny store with the awkward cases: ties, NULL and literal 'Unknown'
states, a track without an album, a customer without invoices, a time of day
just past a window's end, and a single-day buyer.  Names are invented."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from cadenza.sources.schemas import schema_of
from cadenza.sources.store import Store


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ROWS = {
    "genre": [(1, "Rock"), (2, "Jazz"), (3, "Folk")],
    "artist": [(1, "Alpha"), (2, "Beta")],
    "album": [(1, "A1", 1), (2, "B1", 2), (3, "B2", 2)],
    "track": [
        (1, "t1", 1, 1, None, 1000, D("1.00")),
        (2, "t2", 1, 1, None, 1000, D("1.00")),
        (3, "t3", 2, 2, None, 1000, D("2.50")),
        (4, "t4", 3, 3, None, 1000, D("1.00")),
        (5, "t5", None, 3, None, 1000, D("1.00")),
    ],
    "employee": [
        (1, "E", "One", "Sales Support Agent", None, "Canada", dt.date(1980, 12, 31), dt.date(2010, 1, 1)),
        (2, "E", "Two", "Sales Support Agent", 1, "Canada", dt.date(1990, 1, 1), dt.date(2012, 1, 1)),
    ],
    "shopper": [
        (1, "C", "One", None, "Fresno", "CA", "USA", 1),
        (2, "C", "Two", None, "Fresno", "CA", "USA", 1),
        (3, "C", "Three", None, "Lyon", None, "France", 1),
        (4, "C", "Four", None, "Lyon", "Unknown", "France", 1),
        (5, "C", "Five", None, None, None, "France", None),
    ],
    "invoice": [
        (1, 1, _ts("2017-01-15 00:00:00"), "Fresno", "CA", "USA", D("4.00")),
        (2, 1, _ts("2020-02-01 00:00:00"), "Fresno", "CA", "USA", D("3.00")),
        (3, 1, _ts("2020-12-01 00:00:00"), "Fresno", "CA", "USA", D("1.00")),
        (4, 2, _ts("2020-11-15 00:00:00"), "Fresno", "CA", "USA", D("5.00")),
        (5, 3, _ts("2017-02-01 00:00:00"), "Lyon", None, "France", D("4.00")),
        (6, 3, _ts("2020-11-02 00:00:00"), "Lyon", None, "France", D("2.00")),
        (7, 4, _ts("2020-03-31 10:00:00"), "Lyon", "Unknown", "France", D("1.00")),
        (8, 4, _ts("2020-07-04 00:00:00"), "Reno", "NV", "USA", D("2.00")),
    ],
    "invoice_line": [
        (1, 1, D("1.00"), 1),
        (1, 2, D("1.00"), 1),
        (1, 3, D("2.00"), 1),
        (2, 3, D("2.00"), 1),
        (2, 4, D("1.00"), 1),
        (3, 1, D("1.00"), 1),
        (4, 1, D("1.00"), 5),
        (5, 1, D("1.00"), 1),
        (5, 3, D("2.00"), 1),
        (5, 4, D("1.00"), 1),
        (6, 1, D("1.00"), 1),
        (6, 5, D("1.00"), 1),
        (8, 3, D("2.00"), 1),
    ],
}

AS_OF = dt.date(2020, 12, 31)


def edge_store(spark: SparkSession, rows: dict | None = None) -> Store:
    rows = ROWS if rows is None else rows
    frames = {name: spark.createDataFrame(data, schema_of(name)) for name, data in rows.items()}
    return Store.from_frames(spark, **frames)


def empty_store(spark: SparkSession) -> Store:
    return edge_store(spark, {name: [] for name in ROWS})
