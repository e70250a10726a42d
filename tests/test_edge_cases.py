"""Expected answers on the edge-case store, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cadenza.plans import customers, retention, sales
from tests.edge_store import AS_OF, edge_store, empty_store


@pytest.fixture(scope="module")
def store(spark):
    return edge_store(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_tracks_order_and_ties(store):
    got = rows(sales.top_tracks(store, country="USA", n=5))
    assert got == [
        ("t1", "Alpha", "Rock", D("7.00")),
        ("t3", "Beta", "Jazz", D("6.00")),
        ("t2", "Alpha", "Rock", D("1.00")),
        ("t4", "Beta", "Folk", D("1.00")),
    ]


def test_support_rep_activity_keeps_idle_staff(store):
    got = sorted(rows(customers.support_rep_activity(store, as_of=AS_OF)))
    assert got == [(1, "E", "One", "Canada", 40, 8), (2, "E", "Two", "Canada", 30, 0)]


def test_churn_rate_window_end_is_midnight(store):
    assert rows(retention.churn_rate(store)) == [(1, 1, 0, 0.0)]


def test_churn_rate_of_empty_store_is_null(spark):
    assert rows(retention.churn_rate(empty_store(spark))) == [(0, 0, 0, None)]


def test_genre_share_and_its_corrected_variant(store):
    plain = {r[0]: r for r in rows(sales.genre_share(store, country="USA"))}
    assert {g: r[1] for g, r in plain.items()} == {"Rock": 8, "Jazz": 2, "Folk": 1}
    assert {r[3] for r in plain.values()} == {"Alpha"}
    assert sum(r[2] for r in plain.values()) == pytest.approx(100.0)
    fixed = {r[0]: r[3] for r in rows(sales.genre_share_top_artist(store, country="USA"))}
    assert fixed == {"Rock": "Alpha", "Jazz": "Beta", "Folk": "Beta"}


def test_multi_genre_as_written_and_corrected(store):
    assert [r[0] for r in rows(customers.multi_genre_customers(store))] == [5]
    assert sorted(r[0] for r in rows(customers.multi_genre_buyers(store))) == [1, 3]


def test_no_recent_purchase_and_lapsed(store):
    assert sorted(r[0] for r in rows(retention.no_recent_purchase(store, as_of=AS_OF))) == [1, 3, 4, 5]
    assert sorted(r[0] for r in rows(retention.lapsed_customers(store, as_of=AS_OF))) == [4, 5]


def test_top_genre_by_country_keeps_ties(store):
    got = rows(sales.top_genre_by_country(store, exclude="USA"))
    assert sorted(got) == [
        ("France", "Folk", D("2.00")),
        ("France", "Jazz", D("2.00")),
        ("France", "Rock", D("2.00")),
    ]


def test_product_affinity_counts_line_pairs(store):
    got = sorted(rows(sales.product_affinity(store, more_than=0)), key=lambda r: (r[3], -r[2]))
    assert got == [
        ("Rock", "Jazz", 3, 1),
        ("Jazz", "Folk", 2, 1),
        ("Rock", "Folk", 1, 1),
        ("Alpha", "Beta", 4, 2),
        ("A1", "B1", 3, 3),
        ("B1", "B2", 2, 3),
        ("A1", "B2", 1, 3),
    ]


def test_churn_by_region_independent_counts(store):
    assert sorted(rows(retention.churn_by_country(store))) == [("France", 0.0), ("USA", -100.0)]
    by_state = dict(rows(retention.churn_by_state(store)))
    assert by_state == {"CA": -100.0, None: 100.0}
    cohort = dict(rows(retention.cohort_churn_by_region(store, level="billing_state")))
    assert cohort == {"CA": 0.0, None: 0.0}


def test_risk_profile_bounds_and_text_order(store):
    got = [(r[0], r[6], r[7]) for r in rows(retention.risk_profile(store, as_of=AS_OF))]
    assert got == [
        (4, 180, "Medium Risk"),
        (3, 59, "Low Risk"),
        (2, 46, "Low Risk"),
        (1, 30, "Low Risk"),
    ]


def test_lifetime_value_single_day_buyer_sorts_last(store):
    got = rows(customers.customer_lifetime_value(store, as_of=AS_OF))
    assert got[-1][0] == 2 and got[-1][6] is None and got[-1][8] is None


def test_inactive_bound_is_strict(store):
    assert rows(retention.inactive_customers(store, as_of=AS_OF)) == []
    later = rows(retention.inactive_customers(store, as_of=dt.date(2021, 1, 1)))
    assert [r[0] for r in later] == [4]


def test_cohort_retention_rate_is_a_fraction(store):
    got = {r[0]: r[4] for r in rows(retention.cohort_retention(store))}
    assert got == {"2017-01": 0.0, "2017-02": 0.0, "2020-03": 0.0, "2020-11": 1.0}


@pytest.mark.parametrize(
    "build",
    [
        lambda s: sales.top_tracks(s),
        lambda s: sales.product_affinity(s),
        lambda s: customers.top_customers_by_country(s),
        lambda s: retention.cohort_retention(s),
        lambda s: retention.risk_profile(s, as_of=AS_OF),
    ],
)
def test_empty_store_gives_no_rows(spark, build):
    assert build(empty_store(spark)).count() == 0


def test_reporting_chain_survives_a_cycle(spark):
    import datetime as dt

    from cadenza.plans.customers import manager_rollup, reporting_chain
    from tests.edge_store import ROWS

    # Made-up staff: 1 <- 2 <- 3 and a two-person cycle 4 <-> 5.
    day = dt.date(2000, 1, 1)
    staff = [
        (1, "A", "One", "General Manager", None, "Canada", day, day),
        (2, "B", "Two", "Sales Manager", 1, "Canada", day, day),
        (3, "C", "Three", "Sales Support Agent", 2, "Canada", day, day),
        (4, "D", "Four", "IT Staff", 5, "Canada", day, day),
        (5, "E", "Five", "IT Manager", 4, "Canada", day, day),
    ]
    store = edge_store(spark, {**ROWS, "employee": staff})
    pairs = {tuple(r) for r in reporting_chain(store).collect()}
    assert pairs == {
        (1, 1), (2, 2), (3, 3), (4, 4), (5, 5),
        (2, 3), (1, 2), (1, 3), (5, 4), (4, 5),
    }
    rollup = {r[0]: (r[4], r[5], r[7]) for r in manager_rollup(store).collect()}
    # Employee 1 supports customers 1-4 (8 invoices) and heads everyone below.
    assert rollup[1] == (3, 8, 8)
    assert rollup[3] == (1, 0, 0)


def test_first_purchase_genres_follow_each_first_invoice(store):
    got = rows(customers.first_purchase_genres(store))
    # First invoices: 1 (Rock, Jazz; customer 1 returns), 4 (Rock; customer 2
    # never returns), 5 (Rock, Jazz, Folk; customer 3 returns) and 7, which
    # has no lines, so customer 4 adds no genre.
    assert got == [
        (1, "Rock", 3, 2, pytest.approx(200 / 3)),
        (2, "Jazz", 2, 2, pytest.approx(100.0)),
        (3, "Folk", 1, 1, pytest.approx(100.0)),
    ]


def test_new_vs_returning_revenue_splits_each_month(store):
    got = rows(retention.new_vs_returning_revenue(store))
    # Customers first buy in 2017-01 (1), 2017-02 (3), 2020-03 (4) and
    # 2020-11 (2); in 2020-11 customer 3 returns alongside customer 2.
    assert got == [
        ("2017-01", 1, D("4.00"), 0, None, 0.0),
        ("2017-02", 1, D("4.00"), 0, None, 0.0),
        ("2020-02", 0, None, 1, D("3.00"), 100.0),
        ("2020-03", 1, D("1.00"), 0, None, 0.0),
        ("2020-07", 0, None, 1, D("2.00"), 100.0),
        ("2020-11", 1, D("5.00"), 1, D("2.00"), pytest.approx(200 / 7)),
        ("2020-12", 0, None, 1, D("1.00"), 100.0),
    ]


def test_rep_retention_counts_buyers_active_since_the_cutoff(store):
    got = rows(retention.rep_retention(store, as_of=AS_OF, months=5))
    # Cutoff 2020-07-31: customer 4 last bought on 2020-07-04; customer 5
    # never bought and has no rep; employee 2 supports nobody.
    assert got == [(1, "E", "One", 4, 3, 75.0)]
