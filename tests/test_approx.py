"""Approximate analyses stay within their stated bounds of the exact answer."""

from __future__ import annotations

import pytest

from cadenza import jobs
from tests.oracle import run_duckdb


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buyers_within_five_percent(spark, data_dir, folder):
    path = data_dir / folder
    got = dict(jobs.approx_buyers_by_country(spark, str(path)).collect())
    exact = dict(run_duckdb("select billing_country, count(distinct customer_id) from invoice group by 1", path)[0])
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n, country


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_rank(spark, data_dir, folder):
    path = data_dir / folder
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_total_quantiles(spark, str(path)).collect()}
    totals = run_duckdb(
        "select billing_country, list(total order by total) filter (where total is not null) from invoice group by 1",
        path,
    )[0]
    assert set(got) == {r[0] for r in totals}
    for country, values in totals:
        values = values or []
        if not values:
            assert got[country] == (None, None)
            continue
        n = len(values)
        for q, value in zip((0.5, 0.9), got[country]):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (country, value)
            assert any((q - 0.01) * n <= r <= (q + 0.01) * n + 1 for r in ranks), (country, q, value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hot_tracks_complete_and_accurate(spark, data_dir, folder):
    path = data_dir / folder
    got = dict(jobs.approx_hot_tracks(spark, str(path)).collect())
    share = dict(
        run_duckdb(
            "select track_id, count(*)::double / (select count(*) from invoice_line) from invoice_line "
            "where track_id is not null group by 1",
            path,
        )[0]
    )
    for track, s in share.items():
        if s >= 0.01:
            assert track in got
    for track, est in got.items():
        assert share[track] >= 0.009
        assert abs(est - share[track]) <= 0.001
