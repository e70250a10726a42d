"""Scheduled entry points: one ``(spark, path)`` function per analysis.

Each loads the store from ``path`` (a folder of ``<table>.parquet`` data sets)
and runs one analysis with its documented default parameters, returning the
lazy result.  Reports that depend on "today" use the current date unless a
reporting date is set (:func:`report_as_of`), so a rerun can reproduce them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans import (
    anomalies,
    approx,
    buyer_sketches,
    catalog,
    charts,
    customers,
    dashboards,
    discovery,
    geography,
    identity,
    marketing,
    mining,
    models,
    quality,
    relational,
    retention,
    sales,
    settlement,
    trends,
)
from cadenza.plans.batch import analysis_batch as run_batch
from cadenza.session import fresh_dir
from cadenza.streaming import running_totals, sessions
from cadenza.sources.store import Store, load_store

Job = Callable[[SparkSession, str], DataFrame]


def report_as_of(spark: SparkSession) -> dt.date | None:
    """The reporting date: the session setting ``cadenza.as_of``, else the
    environment variable CADENZA_AS_OF, else None for today."""
    configured = spark.conf.get("cadenza.as_of", None) or os.environ.get("CADENZA_AS_OF")
    return dt.date.fromisoformat(configured) if configured else None


def work_dir(spark: SparkSession, name: str) -> str:
    """Where a job keeps its progress: below the session setting
    ``cadenza.work_dir``, so that a rerun resumes, else in a new folder."""
    configured = spark.conf.get("cadenza.work_dir", None)
    return f"{configured.rstrip('/')}/{name}" if configured else fresh_dir(spark, name)


def _named_after(analysis: Callable[..., DataFrame], job: Job) -> Job:
    job.__name__, job.__doc__ = analysis.__name__, analysis.__doc__
    return job


def _job(analysis: Callable[[Store], DataFrame]) -> Job:
    def run(spark: SparkSession, path: str) -> DataFrame:
        return analysis(load_store(spark, path))

    return _named_after(analysis, run)


def _dated_job(analysis: Callable[..., DataFrame]) -> Job:
    def run(spark: SparkSession, path: str) -> DataFrame:
        return analysis(load_store(spark, path), as_of=report_as_of(spark))

    return _named_after(analysis, run)


# Product and genre sales.
top_tracks = _job(sales.top_tracks)
genre_share = _job(sales.genre_share)
genre_share_top_artist = _job(sales.genre_share_top_artist)
genre_rank = _job(sales.genre_rank)
recommend_albums = _job(sales.recommend_albums)
genre_sales_by_country = _job(sales.genre_sales_by_country)
top_genre_by_country = _job(sales.top_genre_by_country)
product_affinity = _job(sales.product_affinity)

# Geography.
revenue_by_location = _job(geography.revenue_by_location)
revenue_by_known_state = _job(geography.revenue_by_known_state)
invoice_stats_by_country = _job(geography.invoice_stats_by_country)
customer_value_by_country = _job(geography.customer_value_by_country)
billed_abroad = _job(geography.billed_abroad)
country_revenue_share = _job(geography.country_revenue_share)
customer_demographics = _job(geography.customer_demographics)

# Customer behaviour and value.
customer_profile = _job(customers.customer_profile)
purchase_patterns = _job(customers.purchase_patterns)
top_customers_by_country = _job(customers.top_customers_by_country)
top_track_per_customer = _job(customers.top_track_per_customer)
favorite_genre_per_customer = _job(customers.favorite_genre_per_customer)
multi_genre_customers = _job(customers.multi_genre_customers)
multi_genre_buyers = _job(customers.multi_genre_buyers)
spending_by_date = _job(customers.spending_by_date)
rep_sales = _job(customers.rep_sales)
purchase_intervals = _job(customers.purchase_intervals)
first_purchase_genres = _job(customers.first_purchase_genres)
new_vs_returning_revenue = _job(retention.new_vs_returning_revenue)
rep_retention = _dated_job(retention.rep_retention)
manager_rollup = _job(customers.manager_rollup)
support_rep_activity = _dated_job(customers.support_rep_activity)
tenure_segments = _dated_job(customers.tenure_segments)
customer_lifetime_value = _dated_job(customers.customer_lifetime_value)

# Churn, retention and risk.
churn_rate = _job(retention.churn_rate)
churn_by_country = _job(retention.churn_by_country)
churn_by_city = _job(retention.churn_by_city)
churn_by_state = _job(retention.churn_by_state)
cohort_churn_by_region = _job(retention.cohort_churn_by_region)
cohort_retention = _job(retention.cohort_retention)
new_customers_by_month = _job(retention.new_customers_by_month)
no_recent_purchase = _dated_job(retention.no_recent_purchase)
lapsed_customers = _dated_job(retention.lapsed_customers)
risk_profile = _dated_job(retention.risk_profile)
inactive_customers = _dated_job(retention.inactive_customers)
time_to_next_purchase = _dated_job(retention.time_to_next_purchase)
win_back_offers = _dated_job(retention.win_back_offers)


def duplicate_shoppers(spark: SparkSession, path: str) -> DataFrame:
    return identity.duplicate_shoppers(load_store(spark, path).shopper)


def buyers_any_period(spark: SparkSession, path: str) -> DataFrame:
    """Buyers in the twelve months up to each of the last 24; the summaries of
    the invoices are saved by the first run, see work_dir."""
    folder = work_dir(spark, "buyers")
    buyer_sketches.add_invoices(load_store(spark, path).invoice, folder, "initial")
    periods = buyer_sketches.years_to_each_month(report_as_of(spark) or dt.date.today())
    return buyer_sketches.buyers_in_periods(spark, folder, periods)


# Sales trends and catalog.
monthly_revenue = _job(trends.monthly_revenue)
genre_revenue_by_month = _job(trends.genre_revenue_by_month)
genre_growth_by_year = _job(trends.genre_growth_by_year)
sales_by_weekday = _job(trends.sales_by_weekday)
track_length_sales = _job(trends.track_length_sales)
album_purchases = _job(trends.album_purchases)
artist_reach = _job(trends.artist_reach)
track_sales = _job(trends.track_sales)
top_artists = _job(trends.top_artists)
top_albums = _job(trends.top_albums)
genre_totals = _job(trends.genre_totals)
catalog_by_genre = _job(trends.catalog_by_genre)
unsold_tracks = _job(trends.unsold_tracks)
price_point_sales = _job(trends.price_point_sales)
basket_sizes = _job(trends.basket_sizes)
refund_lines = _job(trends.refund_lines)

# Data quality.
invoice_total_check = _job(quality.invoice_total_check)
orphan_references = _job(quality.orphan_references)
duplicate_lines = _job(quality.duplicate_lines)
column_profile = _job(quality.column_profile)

# Store loading and schema change.
store_load = _job(catalog.store_load)
add_release_year = _job(catalog.add_release_year)
catalog_store = _job(catalog.catalog_store)
bucketed_store = _job(settlement.bucketed_store)

# Marketing.
promotion_impact = _job(marketing.promotion_impact)
new_label_albums = _dated_job(marketing.new_label_albums)
payment_preferences = _job(marketing.payment_preferences)
customer_age_gender = _dated_job(marketing.customer_age_gender)
last_promotion_before_purchase = _job(marketing.last_promotion_before_purchase)

# Tables behind dashboards.
sales_fact = _job(dashboards.sales_fact)
sales_cube = _job(dashboards.sales_cube)
inventory_abc = _job(dashboards.inventory_abc)
sales_charts = _job(charts.sales_charts)
revenue_anomalies = _job(anomalies.revenue_anomalies)

# Paths through the catalog.
album_influence = _job(discovery.album_influence)
genre_paths = _job(discovery.genre_paths)


def genre_sales_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Twelve months from this one on, or from the month that the setting
    ``cadenza.forecast_from`` or the variable CADENZA_FORECAST_FROM names."""
    start = spark.conf.get("cadenza.forecast_from", None) or os.environ.get("CADENZA_FORECAST_FROM")
    return dashboards.genre_sales_forecast(load_store(spark, path), as_of=start)


# Approximate answers and basket mining.
approx_buyers_by_country = _job(approx.approx_buyers_by_country)
approx_total_quantiles = _job(approx.approx_total_quantiles)
approx_hot_tracks = _job(approx.approx_hot_tracks)
frequent_genre_sets = _job(mining.frequent_genre_sets)
genre_association_rules = _job(mining.genre_association_rules)

# Learned models.
customer_segments = _dated_job(models.customer_segments)
churn_prediction = _dated_job(models.churn_prediction)
lifetime_value_forecast = _dated_job(models.lifetime_value_forecast)
album_recommendations = _job(models.album_recommendations)
# Streaming running totals: each call streams what is new in the table and
# returns the totals; see work_dir.


def streaming_revenue_by_country(spark: SparkSession, path: str) -> DataFrame:
    total = running_totals.REVENUE_BY_COUNTRY
    return running_totals.run_to_completion(spark, total, path, work_dir(spark, "revenue_by_country"))


def streaming_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    total = running_totals.DAILY_SALES
    return running_totals.run_to_completion(spark, total, path, work_dir(spark, "daily_sales"))


def streaming_track_sales(spark: SparkSession, path: str) -> DataFrame:
    total = running_totals.TRACK_SALES
    return running_totals.run_to_completion(spark, total, path, work_dir(spark, "track_sales"))


def purchase_sessions(spark: SparkSession, path: str) -> DataFrame:
    return sessions.follow_sessions(spark, path, work_dir(spark, "purchase_sessions"))


# The whole batch: every analysis saved as a table; see work_dir.


def analysis_batch(spark: SparkSession, path: str) -> DataFrame:
    output = work_dir(spark, "analysis_batch")
    return run_batch(spark, path, output, as_of=report_as_of(spark))



# Relational building blocks, one small whole-table query each.
table_scan = _job(relational.table_scan)
project_alias = _job(relational.project_alias)
filter_equal = _job(relational.filter_equal)
filter_not_equal = _job(relational.filter_not_equal)
filter_compare = _job(relational.filter_compare)
filter_between = _job(relational.filter_between)
filter_null = _job(relational.filter_null)
filter_boolean = _job(relational.filter_boolean)
join_inner = _job(relational.join_inner)
join_left = _job(relational.join_left)
join_left_range = _job(relational.join_left_range)
agg_sum = _job(relational.agg_sum)
agg_count = _job(relational.agg_count)
agg_count_distinct = _job(relational.agg_count_distinct)
agg_min_max = _job(relational.agg_min_max)
agg_conditional = _job(relational.agg_conditional)
agg_having = _job(relational.agg_having)
group_by_dedup = _job(relational.group_by_dedup)
