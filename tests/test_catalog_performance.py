"""Whole-album purchases and sales by track length on the edge-case store,
with expected answers worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

from cadenza.plans import trends
from tests.edge_store import ROWS, edge_store


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_album_purchases_on_awkward_invoices(spark):
    # Made-up extra invoices: one buys both tracks of album 1 (track 1 twice),
    # one names a track with no track row, one has a line without a track.
    data = {name: list(values) for name, values in ROWS.items()}
    data["invoice"] += [
        (9, 2, None, "Fresno", "CA", "USA", D("3.00")),
        (10, 2, None, "Fresno", "CA", "USA", D("1.00")),
        (11, 2, None, "Fresno", "CA", "USA", D("1.00")),
    ]
    data["invoice_line"] += [
        (9, 1, D("1.00"), 1),
        (9, 2, D("1.00"), 1),
        (9, 1, D("1.00"), 1),
        (10, 99, D("1.00"), 1),
        (11, None, D("1.00"), 1),
    ]
    got = rows(trends.album_purchases(edge_store(spark, data)))
    # Invoice 9 holds all of album 1; invoice 8 holds album 2, whose only
    # track is track 3.  Invoices 1-6 mix albums, miss tracks or include the
    # album-less track 5; invoices 7, 10 and 11 have no line with a track row.
    assert got == [("individual tracks", 6, 6 / 8), ("whole album", 2, 2 / 8)]


def test_track_length_sales_counts_catalog_and_sales(spark):
    data = {name: list(values) for name, values in ROWS.items()}
    data["track"] += [(6, "t6", 1, 1, None, 125_000, D("1.00")), (7, "t7", 1, 1, None, None, D("1.00"))]
    got = rows(trends.track_length_sales(edge_store(spark, data)))
    # Tracks 1-5 last one second and all sell: 17 units, 21.00 of revenue.
    # Track 6 (two minutes) and track 7 (unknown length) never sell.
    assert got == [
        (None, 1, 0, 0, D("0.00")),
        (0, 5, 5, 17, D("21.00")),
        (2, 1, 0, 0, D("0.00")),
    ]
