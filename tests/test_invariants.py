"""Relations that must hold between analyses on real data."""

from __future__ import annotations

import pytest

from cadenza import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request, data_dir):
    return str(data_dir / request.param)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_genre_shares_sum_to_100(spark, path):
    total = sum(r[2] for r in rows(jobs.genre_share(spark, path)) if r[2] is not None)
    assert total == pytest.approx(100.0)


def test_top_genres_are_genre_sales_rows(spark, path):
    top = rows(jobs.top_genre_by_country(spark, path))
    all_rows = set(rows(jobs.genre_sales_by_country(spark, path)))
    assert all(r in all_rows for r in top)


def test_inactive_customers_are_exactly_high_risk(spark, path):
    high = {r[0] for r in rows(jobs.risk_profile(spark, path)) if r[7] == "High Risk"}
    inactive = {r[0] for r in rows(jobs.inactive_customers(spark, path))}
    assert high == inactive


def test_cohorts_partition_their_customers(spark, path):
    for r in rows(jobs.cohort_retention(spark, path)):
        assert r[2] + r[3] == r[1]


def test_profile_agrees_with_patterns(spark, path):
    profile = {r[0]: (r[4], r[6]) for r in rows(jobs.customer_profile(spark, path))}
    patterns = {r[0]: (r[2], r[3]) for r in rows(jobs.purchase_patterns(spark, path))}
    assert profile == patterns


def test_streaming_totals_equal_batch_track_sales(spark, path):
    batch = {r[0]: (r[2], r[3]) for r in rows(jobs.track_sales(spark, path))}
    stream = {r[0]: (r[1], r[2]) for r in rows(jobs.streaming_track_sales(spark, path))}
    assert batch == stream
