"""Small store queries, one per relational building block the analyses rest
on: projections, filters, joins, aggregates and de-duplication.  Each reads
whole tables and states one operation plainly, so it doubles as a worked
example and as a regression check of that operation on real, dirty data.
Building blocks that a full analysis already shows (windows, top-k, unions,
date functions, subqueries) are documented there instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.dates import in_window, midnight, month_label
from cadenza.functions.money import line_revenue, money_sum
from cadenza.plans.customers import profile
from cadenza.sources.store import Store

Q1_2020 = ("2020-01-01", "2020-03-31")


def table_scan(store: Store) -> DataFrame:
    """Every stored invoice line, as stored (repeated lines included)."""
    return store.invoice_line


def project_alias(store: Store) -> DataFrame:
    """Each invoice line with its amount (quantity * unit_price) and a
    constant source tag.  Columns: invoice_id, track_id, amount, source."""
    return store.invoice_line.select(
        "invoice_id", "track_id", line_revenue().alias("amount"), F.lit("line").alias("source")
    )


def filter_equal(store: Store, country: str = "USA") -> DataFrame:
    """Invoices billed to ``country`` exactly (bytes; NULL never matches)."""
    return store.invoice.where(F.col("billing_country") == F.lit(country))


def filter_not_equal(store: Store, country: str = "USA") -> DataFrame:
    """Invoices billed to another country than ``country``; NULL countries drop out."""
    return store.invoice.where(F.col("billing_country") != F.lit(country))


def filter_compare(store: Store, at_least: str = "10.00") -> DataFrame:
    """Invoices whose total is at least ``at_least``; NULL totals drop out."""
    return store.invoice.where(F.col("total") >= F.lit(at_least).cast("decimal(10,2)"))


def filter_between(store: Store, window: tuple[str, str] = Q1_2020) -> DataFrame:
    """Invoices dated within the window, both bounds at 00:00 and inclusive."""
    return store.invoice.where(in_window("invoice_date", window))


def filter_null(store: Store) -> DataFrame:
    """Customers without a state in their home address."""
    return store.shopper.where(F.col("state").isNull())


def filter_boolean(store: Store, before: str = "2017-01-01") -> DataFrame:
    """Invoices that are undated or dated before ``before`` (00:00)."""
    return store.invoice.where(F.col("invoice_date").isNull() | (F.col("invoice_date") < midnight(before)))


def join_inner(store: Store) -> DataFrame:
    """Invoices with the home country of their customer; invoices without a
    known customer drop out.  Columns: invoice_id, customer_id,
    billing_country, country."""
    return store.invoice.select("invoice_id", "customer_id", "billing_country").join(
        store.shopper.select("customer_id", "country"), "customer_id", "inner"
    ).select("invoice_id", "customer_id", "billing_country", "country")


def join_left(store: Store) -> DataFrame:
    """Every customer with each of its invoice ids; NULL for customers who
    never bought.  Columns: customer_id, invoice_id."""
    shoppers, invoices = store.shopper.select("customer_id"), store.invoice.select("customer_id", "invoice_id")
    # Two joins instead of one: Spark can split a frequent buyer's invoices in
    # an inner join, but not on the right of a left join.
    without = shoppers.join(invoices, "customer_id", "left_anti").withColumn("invoice_id", F.lit(None).cast("bigint"))
    return shoppers.join(invoices, "customer_id").unionByName(without)


def join_left_range(store: Store) -> DataFrame:
    """Per buying customer: month of the first invoice, and the invoices and
    spend strictly after that first instant (0 and NULL when none).

    Later invoices are found by an inner join, where Spark can split a frequent
    buyer, and summed up before the left join that keeps the customers without
    any.  Columns: customer_id,
    acquisition_month, purchases_after_acquisition,
    total_spending_after_acquisition.
    """
    firsts = profile(store).select("customer_id", "first_purchase")
    later = store.invoice.select(
        F.col("customer_id").alias("_cid"), F.col("invoice_id").alias("_iid"), "invoice_date", "total"
    )
    after = (
        firsts.join(later, (F.col("customer_id") == F.col("_cid")) & (F.col("invoice_date") > F.col("first_purchase")))
        .groupBy("_cid")
        .agg(
            F.count("_iid").alias("purchases"),
            money_sum("total").alias("total_spending_after_acquisition"),
        )
    )
    return firsts.join(after, F.col("customer_id") == F.col("_cid"), "left").select(
        "customer_id",
        month_label("first_purchase").alias("acquisition_month"),
        F.coalesce("purchases", F.lit(0)).alias("purchases_after_acquisition"),
        "total_spending_after_acquisition",
    )


def agg_sum(store: Store) -> DataFrame:
    """Spend per billing country.  Columns: billing_country, total_spend."""
    return store.invoice.groupBy("billing_country").agg(money_sum("total").alias("total_spend"))


def agg_count(store: Store) -> DataFrame:
    """Per billing country: all invoices (COUNT(*)) and those with a customer
    (COUNT(customer_id) skips NULL).  Columns: billing_country, invoices,
    with_customer."""
    return store.invoice.groupBy("billing_country").agg(
        F.count(F.lit(1)).alias("invoices"), F.count("customer_id").alias("with_customer")
    )


def agg_count_distinct(store: Store) -> DataFrame:
    """Per billing country: distinct buyers and distinct billing cities.
    Columns: billing_country, buyers, cities."""
    return store.invoice.groupBy("billing_country").agg(
        F.count_distinct("customer_id").alias("buyers"), F.count_distinct("billing_city").alias("cities")
    )


def agg_min_max(store: Store) -> DataFrame:
    """First and last invoice time per billing country.
    Columns: billing_country, first_invoice, last_invoice."""
    return store.invoice.groupBy("billing_country").agg(
        F.min("invoice_date").alias("first_invoice"), F.max("invoice_date").alias("last_invoice")
    )


def agg_conditional(store: Store, large: str = "10.00") -> DataFrame:
    """Per billing country: invoices with a total of at least ``large`` and
    below it (NULL totals in neither).  Columns: billing_country,
    large_invoices, small_invoices."""
    cut = F.lit(large).cast("decimal(10,2)")
    return store.invoice.groupBy("billing_country").agg(
        F.count_if(F.col("total") >= cut).alias("large_invoices"),
        F.count_if(F.col("total") < cut).alias("small_invoices"),
    )


def agg_having(store: Store, more_than: int = 20) -> DataFrame:
    """Customer ids with more than ``more_than`` invoices.
    Columns: customer_id, invoices."""
    return (
        store.invoice.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .where(F.col("invoices") > F.lit(int(more_than)))
    )


def group_by_dedup(store: Store) -> DataFrame:
    """Each distinct (customer_id, billing_country) pair of invoices, NULLs
    included.  Columns: customer_id, billing_country."""
    return store.invoice.select("customer_id", "billing_country").distinct()


__all__ = [
    "agg_conditional",
    "agg_count",
    "agg_count_distinct",
    "agg_having",
    "agg_min_max",
    "agg_sum",
    "filter_between",
    "filter_boolean",
    "filter_compare",
    "filter_equal",
    "filter_not_equal",
    "filter_null",
    "group_by_dedup",
    "join_inner",
    "join_left",
    "join_left_range",
    "project_alias",
    "table_scan",
]
