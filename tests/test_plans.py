"""Physical plans: filters reach the scan, no Python in the hot path, no
Cartesian products, top-k without a full sort, rank limits before shuffles."""

from __future__ import annotations

import pytest

from cadenza import jobs
from cadenza.plans import common
from tests.oracle import sql_names

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sql_names())
def test_no_python_or_cartesian_products(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for node in BANNED:
        assert node not in plan, f"{name} plans {node}"


def test_country_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(jobs.top_tracks(spark, str(data_dir / "sf0.001")))
    assert "EqualTo(billing_country,USA)" in plan
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(jobs.invoice_stats_by_country(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<billing_country:string,total:decimal(10,2)>" in plan


def test_weekday_sales_read_only_date_and_total(spark, data_dir):
    plan = plan_of(jobs.sales_by_weekday(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<invoice_date:timestamp_ntz,total:decimal(10,2)>" in plan


def test_date_window_reaches_the_scan(spark, data_dir):
    plan = plan_of(jobs.churn_rate(spark, str(data_dir / "sf0.001")))
    assert "GreaterThanOrEqual(invoice_date" in plan


def test_rank_filter_limits_rows_before_the_shuffle(spark, data_dir):
    plan = plan_of(jobs.top_customers_by_country(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_first_invoice_rank_limits_rows_before_the_shuffle(spark, data_dir):
    plan = plan_of(jobs.first_purchase_genres(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_affinity_shuffles_basket_items_once_for_both_sides(spark, data_dir):
    df = jobs.product_affinity(spark, str(data_dir / "sf0.001"))
    df.collect()
    assert "ReusedExchange" in plan_of(df)


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    path = str(data_dir / "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(tuple, jobs.top_customers_by_country(spark, path).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(map(tuple, jobs.top_customers_by_country(spark, path).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


@pytest.mark.parametrize("name", ["genre_revenue_by_month", "genre_growth_by_year"])
def test_genre_sales_are_never_summed_by_track(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert not [line for line in plan.splitlines() if "HashAggregate(keys=" in line and "track_id" in line.split("functions=")[0]]


@pytest.mark.parametrize("name", ["revenue_anomalies", "genre_sales_forecast"])
def test_steps_on_genre_totals_do_not_read_the_lines_again(spark, data_dir, name):
    assert "invoice_line.parquet" not in plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))


@pytest.mark.parametrize("name", [
    "genre_revenue_by_month", "genre_growth_by_year", "revenue_anomalies", "album_purchases",
    "multi_genre_customers", "top_tracks", "new_label_albums", "top_track_per_customer",
    "album_recommendations", "sales_cube", "sales_fact",
])
def test_more_lines_get_more_tasks(spark, data_dir, name, monkeypatch):
    path, made = str(data_dir / "sf0.001"), []
    usual = sorted(map(str, getattr(jobs, name)(spark, path).collect()))
    monkeypatch.setattr(common, "LINES_PER_TASK", 400)
    frame = type(spark.range(1))
    deal = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, n, *keys: made.append(n) or deal(df, n, *keys))
    assert sorted(map(str, getattr(jobs, name)(spark, path).collect())) == usual
    assert made and min(made) > int(spark.conf.get("spark.sql.shuffle.partitions"))
