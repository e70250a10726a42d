"""Churn, retention and risk.

Three meanings of churn are kept apart, as the questions they answer differ:

* :func:`churn_rate` follows the same customers from a start window to an
  end window.
* :func:`churn_by_country` (city, state) compares two independent head counts
  per billing region, so the rate can be negative; a NULL region never
  matches its recent counterpart.  :func:`cohort_churn_by_region` follows the
  initial buyers of each region instead and treats NULL as a region.
* :func:`cohort_retention` calls a customer churned when it never bought
  again after its first invoice.

Date windows are closed intervals with bounds at 00:00.  Each analysis is one
or two aggregations over invoices with per-customer flags: no list of
customers is joined to another list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import DateLike, as_of_date, days_since, in_window, month_label, months_before
from cadenza.functions.money import MONEY, percent, ratio
from cadenza.plans.common import customer_invoice_summary
from cadenza.plans.customers import profile
from cadenza.sources.store import Store

Window2 = tuple[DateLike, DateLike]

START_WINDOW: Window2 = ("2020-01-01", "2020-03-31")
END_WINDOW: Window2 = ("2020-10-01", "2020-12-31")
INITIAL_WINDOW: Window2 = ("2017-01-01", "2017-03-31")
RECENT_WINDOW: Window2 = ("2020-11-01", "2020-12-31")
REGION_LEVELS = ("billing_country", "billing_state", "billing_city")


def churn_rate(store: Store, start: Window2 = START_WINDOW, end: Window2 = END_WINDOW) -> DataFrame:
    """Customers buying in ``start``, how many of them also bought in ``end``,
    the difference and its percentage of the start buyers (NULL if none).

    Always one row.  Columns: total_start_of_year_customers,
    total_end_of_year_customers, lost_customers, customer_churn_rate.
    """
    in_start = in_window("invoice_date", start)
    in_end = in_window("invoice_date", end)
    flags = (
        store.invoice.where(F.col("customer_id").isNotNull() & (in_start | in_end))
        .groupBy("customer_id")
        .agg(F.max(in_start).alias("s"), F.max(in_end).alias("e"))
    )
    counts = flags.agg(
        F.count_if(F.col("s")).alias("total_start_of_year_customers"),
        F.count_if(F.col("s") & F.col("e")).alias("total_end_of_year_customers"),
    )
    lost = F.col("total_start_of_year_customers") - F.col("total_end_of_year_customers")
    return counts.select(
        "total_start_of_year_customers",
        "total_end_of_year_customers",
        lost.alias("lost_customers"),
        percent(lost, F.col("total_start_of_year_customers")).alias("customer_churn_rate"),
    )


def _region_flags(store: Store, level: str, initial: Window2, recent: Window2) -> DataFrame:
    """(region, customer_id, ini, rec): did the customer buy in the region in each window."""
    if level not in REGION_LEVELS:
        raise ValueError(f"level must be one of {REGION_LEVELS}, not {level!r}")
    ini = in_window("invoice_date", initial)
    rec = in_window("invoice_date", recent)
    return (
        store.invoice.where(ini | rec)
        .groupBy(F.col(level).alias("region"), "customer_id")
        .agg(F.max(ini).alias("ini"), F.max(rec).alias("rec"))
    )


def churn_by_region(
    store: Store, level: str, initial: Window2 = INITIAL_WINDOW, recent: Window2 = RECENT_WINDOW
) -> DataFrame:
    """Per region seen in the initial window: (I - R) / I * 100, with I and R the
    distinct buyers of each window in that region, computed independently.

    R is 0 for a region with no recent invoice and for the NULL region, which
    never matches; the rate is NULL when I is 0.  Columns: ``level``, churn_rate.
    """
    known = F.col("customer_id").isNotNull()
    per_region = (
        _region_flags(store, level, initial, recent)
        .groupBy("region")
        .agg(
            F.count_if(known & F.col("ini")).alias("i"),
            F.count_if(known & F.col("rec")).alias("r"),
            F.max("ini").alias("seen"),
        )
        .where(F.col("seen"))
    )
    recent_buyers = F.when(F.col("region").isNull(), F.lit(0)).otherwise(F.col("r"))
    return per_region.select(
        F.col("region").alias(level),
        percent(F.col("i") - recent_buyers, F.col("i")).alias("churn_rate"),
    )


def churn_by_country(store: Store, initial: Window2 = INITIAL_WINDOW, recent: Window2 = RECENT_WINDOW) -> DataFrame:
    """:func:`churn_by_region` by billing country.  Columns: billing_country, churn_rate."""
    return churn_by_region(store, "billing_country", initial, recent)


def churn_by_city(store: Store, initial: Window2 = INITIAL_WINDOW, recent: Window2 = RECENT_WINDOW) -> DataFrame:
    """:func:`churn_by_region` by billing city name alone (same-named cities of
    different countries merge).  Columns: billing_city, churn_rate."""
    return churn_by_region(store, "billing_city", initial, recent)


def churn_by_state(store: Store, initial: Window2 = INITIAL_WINDOW, recent: Window2 = RECENT_WINDOW) -> DataFrame:
    """:func:`churn_by_region` by billing state alone.  Columns: billing_state, churn_rate."""
    return churn_by_region(store, "billing_state", initial, recent)


def cohort_churn_by_region(
    store: Store,
    level: str = "billing_state",
    initial: Window2 = INITIAL_WINDOW,
    recent: Window2 = RECENT_WINDOW,
) -> DataFrame:
    """Per region: the percentage of the initial window's buyers there who did
    not buy again in that region in the recent window (0 to 100).  NULL is an
    ordinary region.  Columns: region, churn_rate."""
    per_region = (
        _region_flags(store, level, initial, recent)
        .where(F.col("customer_id").isNotNull() & F.col("ini"))
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("i"), F.count_if(~F.col("rec")).alias("lost"))
    )
    return per_region.select("region", percent(F.col("lost"), F.col("i")).alias("churn_rate"))


def no_recent_purchase(store: Store, as_of: DateLike = None, months: int = 3) -> DataFrame:
    """Customers with no invoice at all, or with any invoice dated before the
    cutoff ``months`` before ``as_of`` - even if they also bought after it.

    This is the established report definition, which tests each invoice rather
    than the latest; :func:`lapsed_customers` answers "who has not bought
    since the cutoff".  Columns: customer_id, first_name, last_name.
    """
    cutoff = months_before(as_of, months)
    per = (
        store.invoice.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_if(F.col("invoice_date") < cutoff).alias("old"), F.lit(True).alias("_has"))
    )
    return (
        store.shopper.select("customer_id", "first_name", "last_name")
        .join(per, "customer_id", "left")
        .where(F.col("_has").isNull() | (F.col("old") > 0))
        .select("customer_id", "first_name", "last_name")
    )


def lapsed_customers(store: Store, as_of: DateLike = None, months: int = 3) -> DataFrame:
    """Customers with no invoice on or after the cutoff ``months`` before
    ``as_of``; customers who never bought are included.
    Columns: customer_id, first_name, last_name."""
    cutoff = months_before(as_of, months)
    recent = (
        store.invoice.where(F.col("invoice_date") >= cutoff)
        .select("customer_id")
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )
    return store.shopper.join(recent, "customer_id", "left_anti").select(
        "customer_id", "first_name", "last_name"
    )


def _risk_label(days: Column, medium_days: int, high_days: int) -> Column:
    return (
        F.when(days > F.lit(int(high_days)), F.lit("High Risk"))
        .when(days.between(int(medium_days), int(high_days)), F.lit("Medium Risk"))
        .otherwise(F.lit("Low Risk"))
    )


def risk_profile(
    store: Store, as_of: DateLike = None, medium_days: int = 90, high_days: int = 180
) -> DataFrame:
    """Label each buying customer by days since its last invoice: above
    ``high_days`` 'High Risk', ``medium_days`` to ``high_days`` 'Medium Risk',
    otherwise (undated and future included) 'Low Risk'.

    Sorted by label text descending, then days descending.  Columns:
    customer_id, first_name, last_name, country, total_purchases, total_spent,
    days_since_last_purchase, risk_level.
    """
    days = days_since("last_purchase", as_of)
    return (
        profile(store)
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "country",
            "total_purchases",
            "total_spent",
            days.alias("days_since_last_purchase"),
        )
        .withColumn("risk_level", _risk_label(F.col("days_since_last_purchase"), medium_days, high_days))
        .orderBy(F.desc("risk_level"), F.desc_nulls_last("days_since_last_purchase"), F.asc("customer_id"))
    )


def inactive_customers(store: Store, as_of: DateLike = None, days: int = 180) -> DataFrame:
    """Buying customers whose last invoice is more than ``days`` days before ``as_of``.

    Columns: customer_id, first_name, last_name, total_purchases, total_spent,
    days_since_last_purchase.
    """
    since = days_since("last_purchase", as_of)
    return (
        profile(store)
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "total_purchases",
            "total_spent",
            since.alias("days_since_last_purchase"),
        )
        .where(F.col("days_since_last_purchase") > F.lit(int(days)))
        .orderBy(F.desc("days_since_last_purchase"), F.asc("customer_id"))
    )


def _buyers(store: Store) -> DataFrame:
    """Invoice summary of customers that exist in the shopper table."""
    return customer_invoice_summary(store).join(
        store.shopper.select("customer_id"), "customer_id", "left_semi"
    )


def cohort_retention(store: Store) -> DataFrame:
    """Buyers by month of their first invoice, split into those who bought again
    at a strictly later time (active) and those who never did (churned);
    churn_rate is the churned fraction.  Columns: acquisition_month,
    acquired_customers, active_customers, churned_customers, churn_rate.
    """
    again = F.coalesce(F.col("last_purchase") > F.col("first_purchase"), F.lit(False))
    cohorts = (
        _buyers(store)
        .groupBy(month_label("first_purchase").alias("acquisition_month"))
        .agg(
            F.count(F.lit(1)).alias("acquired_customers"),
            F.count_if(again).alias("active_customers"),
            F.count_if(~again).alias("churned_customers"),
        )
    )
    return cohorts.withColumn(
        "churn_rate", ratio(F.col("churned_customers"), F.col("acquired_customers"))
    ).orderBy(F.asc("acquisition_month"))


def new_customers_by_month(store: Store) -> DataFrame:
    """Customers whose first invoice falls in each month, and the spend of the
    invoices at exactly their first instant.  Columns: month, new_customers,
    first_spend."""
    per_instant = (
        store.invoice.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice_date")
        .agg(F.sum("total").alias("spend"))
    )
    per_customer = (
        per_instant.groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.min_by("spend", "invoice_date").alias("first_spend"),
        )
        .join(store.shopper.select("customer_id"), "customer_id", "left_semi")
    )
    return (
        per_customer.groupBy(month_label("first_purchase").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"), F.sum("first_spend").cast(MONEY).alias("first_spend"))
        .orderBy(F.asc("month"))
    )


def new_vs_returning_revenue(store: Store) -> DataFrame:
    """Per invoice month: customers in their first buying month and their
    spend, against returning customers (first bought in an earlier month)
    and theirs, with the returning customers' percentage of the month's
    spend (NULL when the month's spend is 0 or unknown).

    Over dated invoices with a customer id.  Invoices are summed per
    (customer, month) first, with a partial step per task; each customer's
    first month then comes from a window over its own months, which holds at
    most one row per calendar month however many invoices the customer has.
    Columns: month, new_customers, new_spend, returning_customers,
    returning_spend, returning_percent.
    """
    per_month = (
        store.invoice.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("customer_id", month_label("invoice_date").alias("month"))
        .agg(F.sum("total").alias("spend"))
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    is_new = F.col("month") == F.col("first_month")
    returning_spend = F.sum(F.when(~is_new, F.col("spend")))
    return (
        per_month.withColumn("first_month", first_month)
        .groupBy("month")
        .agg(
            F.count_if(is_new).alias("new_customers"),
            F.sum(F.when(is_new, F.col("spend"))).cast(MONEY).alias("new_spend"),
            F.count_if(~is_new).alias("returning_customers"),
            returning_spend.cast(MONEY).alias("returning_spend"),
            percent(F.coalesce(returning_spend, F.lit(0)), F.sum("spend")).alias("returning_percent"),
        )
        .orderBy(F.asc("month"))
    )


def rep_retention(store: Store, as_of: DateLike = None, months: int = 12) -> DataFrame:
    """Per support rep: the buying customers it supports, how many of them
    have an invoice on or after the cutoff ``months`` before ``as_of``
    (active buyers), and that share in percent.

    Invoices after ``as_of`` are not known yet and don't count.  Buyers are
    shoppers with at least one invoice, attributed to their
    support_rep_id; a rep needs an employee row.  The per-customer invoice
    summary (one row per customer) meets the shopper rows, so the work after
    the first aggregation is customer-sized however many invoices there are.
    Columns: employee_id, first_name, last_name, buyers, active_buyers,
    retention_percent.
    """
    cutoff = months_before(as_of, months)
    known = F.col("invoice_date").isNull() | (F.to_date("invoice_date") <= as_of_date(as_of))
    summary = (
        store.invoice.where(F.col("customer_id").isNotNull() & known)
        .groupBy("customer_id").agg(F.max("invoice_date").alias("last_purchase"))
    )
    supported = store.shopper.where(F.col("support_rep_id").isNotNull()).select(
        "customer_id", F.col("support_rep_id").alias("employee_id")
    )
    per_rep = (
        supported.join(summary, "customer_id")
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("last_purchase") >= cutoff).alias("active_buyers"),
        )
    )
    staff = store.employee.select("employee_id", "first_name", "last_name")
    return (
        per_rep.join(staff, "employee_id")
        .select(
            "employee_id",
            "first_name",
            "last_name",
            "buyers",
            "active_buyers",
            percent(F.col("active_buyers"), F.col("buyers")).alias("retention_percent"),
        )
        .orderBy("employee_id")
    )


def time_to_next_purchase(store: Store, as_of: DateLike = None) -> DataFrame:
    """How long new customers take to buy again, per country.

    Each shopper is watched from the day of the first invoice to the next day
    with one or, without one, to ``as_of``.  ``waiting_share`` is the estimated
    share of customers still not back after that many days (Kaplan-Meier):
    those who haven't returned count for as long as they were watched.
    Invoices from ``as_of`` on and those with the placeholder 1970-01-01 00:00
    are left out.  One row per country and number of days after which someone
    returned.  Columns: country, days, at_risk, returned, waiting_share.
    """
    until = as_of_date(as_of)
    placeholder = F.lit("1970-01-01").cast("timestamp_ntz")
    days = (
        store.invoice.where((F.col("invoice_date") < until.cast("timestamp_ntz")) & (F.col("invoice_date") != placeholder))
        .select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    )
    first_two = days.withColumn("nth", F.row_number().over(Window.partitionBy("customer_id").orderBy("day"))).where("nth <= 2")
    back = F.max("nth") == 2
    watched = first_two.groupBy("customer_id").agg(
        F.datediff(F.when(back, F.max("day")).otherwise(until), F.min("day")).alias("days"), back.alias("back")
    )
    # From here on there is one row per country and number of days at most.
    counted = (
        store.shopper.select("customer_id", "country").join(watched, "customer_id")
        .groupBy("country", "days").agg(F.count(F.lit(1)).alias("ended"), F.count_if("back").alias("returned"))
    )
    by_country = Window.partitionBy("country").orderBy("days")
    at_risk = F.sum("ended").over(by_country.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay = 1 - ratio(F.col("returned"), F.col("at_risk"))
    return (
        counted.withColumn("at_risk", at_risk).where("returned > 0")
        .withColumn("waiting_share", F.product(stay).over(by_country.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select("country", "days", "at_risk", "returned", "waiting_share")
    )


def win_back_offers(store: Store, as_of: DateLike = None, days: int = 180) -> DataFrame:
    """An album to offer each shopper whose last invoice is more than ``days``
    days old: the best seller of their favourite genre that they don't own.

    The favourite genre has most units on the shopper's own invoices; albums
    are ranked by the units of that genre over all invoices.  An album counts as
    owned if any line of the shopper holds a track of it.  Ties go to the lower
    id, unknown units come last.  Shoppers are never paired with all albums:
    the first rank missing from those they own is the one to offer.  Columns:
    customer_id, days_since_last_purchase, genre_id, album_id, album_title.
    """
    away = (
        customer_invoice_summary(store).join(store.shopper.select("customer_id"), "customer_id", "left_semi")
        .select("customer_id", days_since("last_purchase", as_of).alias("days_since_last_purchase"))
        .where(F.col("days_since_last_purchase") > days)
    )
    tracks = store.track.select("track_id", "album_id", "genre_id")
    known = tracks.join(store.genre.select("genre_id"), "genre_id")
    invoices = store.invoice.select("invoice_id", "customer_id").join(away.select("customer_id"), "customer_id", "left_semi")
    bought = store.invoice_line.join(invoices, "invoice_id").groupBy("customer_id", "track_id").agg(F.sum("quantity").alias("units"))
    most_units = [F.desc_nulls_last("units")]

    genres = bought.join(known, "track_id").groupBy("customer_id", "genre_id").agg(F.sum("units").alias("units"))
    favourite = (
        genres.withColumn("nth", F.row_number().over(Window.partitionBy("customer_id").orderBy(*most_units, "genre_id")))
        .where("nth = 1").select("customer_id", "genre_id")
    )
    sold = store.invoice_line.groupBy("track_id").agg(F.sum("quantity").alias("units")).join(known, "track_id")
    ranked = (
        sold.groupBy("genre_id", "album_id").agg(F.sum("units").alias("units"))
        .join(store.album.select("album_id", F.col("title").alias("album_title")), "album_id")
        .withColumn("place", F.row_number().over(Window.partitionBy("genre_id").orderBy(*most_units, "album_id")))
        .select("genre_id", "place", "album_id", "album_title")
    )
    owned = (
        bought.join(tracks, "track_id").select("customer_id", "album_id").distinct().join(favourite, "customer_id")
        .join(ranked.select("genre_id", "album_id", "place"), ["genre_id", "album_id"])
        .withColumn("nth", F.row_number().over(Window.partitionBy("customer_id").orderBy("place")))
        .groupBy("customer_id").agg(F.count_if(F.col("place") == F.col("nth")).alias("owned"))
    )
    offered = favourite.join(owned, "customer_id", "left").withColumn("place", F.coalesce("owned", F.lit(0)) + 1).join(ranked, ["genre_id", "place"], "left")
    return away.join(offered, "customer_id", "left").select("customer_id", "days_since_last_purchase", "genre_id", "album_id", "album_title")
