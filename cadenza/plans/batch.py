"""Run every store analysis and save each result as its own Parquet table.

The store is loaded once.  Each result is written to a hidden staging folder,
renamed into place and then marked as complete.  A rerun after a stop skips
complete tables and redoes the rest; a table left without its mark, as by a
stop while an object store copies it, is set aside under ``_partial``.  Only one
run at a time may write to an output folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import DateLike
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
    mining,
    models,
    quality,
    refresh,
    retention,
    sales,
    trends,
)
from cadenza.session import fresh_dir
from cadenza.sources import files
from cadenza.sources.store import Store, load_store
from cadenza.streaming import running_totals, sessions

Analysis = Callable[[Store, DateLike], DataFrame]


def _plain(fn: Callable[[Store], DataFrame]) -> Analysis:
    return lambda store, as_of: fn(store)


def _dated(fn: Callable[..., DataFrame]) -> Analysis:
    return lambda store, as_of: fn(store, as_of=as_of)


def _running(total: running_totals.RunningTotal) -> Analysis:
    return lambda store, as_of: total.build(store.table(total.table))


def _buyers(store: Store, as_of: DateLike) -> DataFrame:
    folder = fresh_dir(store.spark, "buyers")
    buyer_sketches.add_invoices(store.invoice, folder, "initial")
    until = dt.date.fromisoformat(str(as_of)) if as_of else dt.date.today()
    return buyer_sketches.buyers_in_periods(store.spark, folder, buyer_sketches.years_to_each_month(until))


def _monthly_totals(store: Store, as_of: DateLike) -> DataFrame:
    folder = fresh_dir(store.spark, "monthly-totals")
    refresh.add_delivery(store.invoice, 1, folder)
    return refresh.monthly_totals(store.spark, folder)


# Every analysis the batch saves, by result table name.
ANALYSES: dict[str, Analysis] = {
    "top_tracks": _plain(sales.top_tracks),
    "genre_share": _plain(sales.genre_share),
    "genre_share_top_artist": _plain(sales.genre_share_top_artist),
    "genre_rank": _plain(sales.genre_rank),
    "recommend_albums": _plain(sales.recommend_albums),
    "genre_sales_by_country": _plain(sales.genre_sales_by_country),
    "top_genre_by_country": _plain(sales.top_genre_by_country),
    "product_affinity": _plain(sales.product_affinity),
    "revenue_by_location": _plain(geography.revenue_by_location),
    "revenue_by_known_state": _plain(geography.revenue_by_known_state),
    "invoice_stats_by_country": _plain(geography.invoice_stats_by_country),
    "customer_value_by_country": _plain(geography.customer_value_by_country),
    "billed_abroad": _plain(geography.billed_abroad),
    "country_revenue_share": _plain(geography.country_revenue_share),
    "customer_demographics": _plain(geography.customer_demographics),
    "customer_profile": _plain(customers.customer_profile),
    "purchase_patterns": _plain(customers.purchase_patterns),
    "support_rep_activity": _dated(customers.support_rep_activity),
    "top_customers_by_country": _plain(customers.top_customers_by_country),
    "top_track_per_customer": _plain(customers.top_track_per_customer),
    "favorite_genre_per_customer": _plain(customers.favorite_genre_per_customer),
    "multi_genre_customers": _plain(customers.multi_genre_customers),
    "multi_genre_buyers": _plain(customers.multi_genre_buyers),
    "tenure_segments": _dated(customers.tenure_segments),
    "spending_by_date": _plain(customers.spending_by_date),
    "customer_lifetime_value": _dated(customers.customer_lifetime_value),
    "rep_sales": _plain(customers.rep_sales),
    "churn_rate": _plain(retention.churn_rate),
    "churn_by_country": _plain(retention.churn_by_country),
    "churn_by_city": _plain(retention.churn_by_city),
    "churn_by_state": _plain(retention.churn_by_state),
    "cohort_churn_by_region": _plain(retention.cohort_churn_by_region),
    "no_recent_purchase": _dated(retention.no_recent_purchase),
    "lapsed_customers": _dated(retention.lapsed_customers),
    "risk_profile": _dated(retention.risk_profile),
    "inactive_customers": _dated(retention.inactive_customers),
    "cohort_retention": _plain(retention.cohort_retention),
    "new_customers_by_month": _plain(retention.new_customers_by_month),
    "monthly_revenue": _plain(trends.monthly_revenue),
    "genre_revenue_by_month": _plain(trends.genre_revenue_by_month),
    "track_sales": _plain(trends.track_sales),
    "top_artists": _plain(trends.top_artists),
    "top_albums": _plain(trends.top_albums),
    "genre_totals": _plain(trends.genre_totals),
    "catalog_by_genre": _plain(trends.catalog_by_genre),
    "unsold_tracks": _plain(trends.unsold_tracks),
    "price_point_sales": _plain(trends.price_point_sales),
    "basket_sizes": _plain(trends.basket_sizes),
    "refund_lines": _plain(trends.refund_lines),
    "invoice_total_check": _plain(quality.invoice_total_check),
    "orphan_references": _plain(quality.orphan_references),
    "duplicate_lines": _plain(quality.duplicate_lines),
    "approx_buyers_by_country": _plain(approx.approx_buyers_by_country),
    "approx_total_quantiles": _plain(approx.approx_total_quantiles),
    "approx_hot_tracks": _plain(approx.approx_hot_tracks),
    "frequent_genre_sets": _plain(mining.frequent_genre_sets),
    "genre_association_rules": _plain(mining.genre_association_rules),
    "customer_segments": _dated(models.customer_segments),
    "churn_prediction": _dated(models.churn_prediction),
    "album_recommendations": _plain(models.album_recommendations),
    "lifetime_value_forecast": _dated(models.lifetime_value_forecast),
    "streaming_revenue_by_country": _running(running_totals.REVENUE_BY_COUNTRY),
    "streaming_daily_sales": _running(running_totals.DAILY_SALES),
    "streaming_track_sales": _running(running_totals.TRACK_SALES),
    "catalog_store": _plain(catalog.catalog_store),
    "sales_fact": _plain(dashboards.sales_fact),
    "sales_cube": _plain(dashboards.sales_cube),
    "inventory_abc": _plain(dashboards.inventory_abc),
    "genre_sales_forecast": _dated(dashboards.genre_sales_forecast),
    "sales_charts": _plain(charts.sales_charts),
    "revenue_anomalies": _plain(anomalies.revenue_anomalies),
    "time_to_next_purchase": _dated(retention.time_to_next_purchase),
    "win_back_offers": _dated(retention.win_back_offers),
    "purchase_sessions": lambda store, as_of: sessions.purchase_sessions(store.invoice),
    "buyers_any_period": _buyers,
    "monthly_revenue_refresh": _monthly_totals,
    "album_influence": _plain(discovery.album_influence),
    "genre_paths": _plain(discovery.genre_paths),
}


# Written last into a published table; readers of Parquet skip the name.
COMPLETE = "_COMPLETE"


def is_complete(spark: SparkSession, output: str, name: str) -> bool:
    return files.exists(spark, f"{output}/{name}/{COMPLETE}")


def publish(spark: SparkSession, df: DataFrame, output: str, name: str) -> bool:
    """Write ``df`` as ``output/name`` unless it is there and complete.

    Returns True when this call wrote it.
    """
    final = f"{output}/{name}"
    if is_complete(spark, output, name):
        return False
    if files.exists(spark, final):
        files.mkdirs(spark, f"{output}/_partial")
        if not files.rename(spark, final, f"{output}/_partial/{name}-{uuid.uuid4().hex}"):
            raise RuntimeError(f"could not set the incomplete {final} aside")
    staging = f"{output}/_staging/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    if not files.rename(spark, staging, final):
        raise RuntimeError(f"could not publish {name} from {staging}")
    files.touch(spark, f"{final}/{COMPLETE}")
    return True


def analysis_batch(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    as_of: DateLike = None,
    only: list[str] | None = None,
    parallel: int = 4,
    reuse: bool = True,
) -> DataFrame:
    """Compute every analysis (or those in ``only``) over the store at
    ``input_path`` and save each under ``output_path``; resume-safe.

    Up to ``parallel`` analyses run at once as concurrent Spark jobs, so small
    analyses do not leave the cluster idle while a large one finishes.  With
    ``reuse``, intermediates several analyses need (per-customer invoice
    totals, per-invoice and per-track line totals) are computed once.
    Returns one row per analysis with the row count of its saved table.
    Columns: analysis_name, row_count.
    """
    # Intermediates several analyses need are computed once and shared.
    store = load_store(spark, input_path, reuse=reuse).load_all()
    files.mkdirs(spark, output_path)
    names = list(ANALYSES) if only is None else list(only)
    todo = [name for name in names if not is_complete(spark, output_path, name)]

    def run(name: str) -> None:
        publish(spark, ANALYSES[name](store, as_of), output_path, name)

    with ThreadPoolExecutor(max_workers=max(1, int(parallel))) as pool:
        for future in [pool.submit(run, name) for name in todo]:
            future.result()
    counts = [(name, spark.read.parquet(f"{output_path}/{name}").count()) for name in names]
    return spark.createDataFrame(counts, "analysis_name string, row_count bigint").select(
        "analysis_name", F.col("row_count").cast("bigint")
    )
