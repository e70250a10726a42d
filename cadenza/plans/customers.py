"""Customer behaviour and value: the shared purchase profile and the
analyses built on it, per-customer favourites and rankings, and support
staff activity.

The profile is one aggregate over invoices per customer (count, exact spend,
first and last invoice time), joined to the customer afterwards.  Invoices
with a NULL or unknown customer_id drop out wherever a customer is required.
Day counts ignore the time of day; ``as_of`` is the reporting date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import DateLike, as_of_date, days_since
from cadenza.functions.money import MONEY, line_revenue, money_sum, percent
from cadenza.operators.ranking import lookup, top_per_group
from cadenza.plans.common import (
    customer_invoice_summary,
    deal,
    genre_names,
    invoice_line_summary,
    track_genres,
)
from cadenza.session import shared_dir
from cadenza.sources.store import Store


def profile(store: Store) -> DataFrame:
    """Per customer with an invoice: names, country, invoice count, spend,
    mean order and first/last invoice time (with time of day)."""
    shoppers = store.shopper.select("customer_id", "first_name", "last_name", "country")
    summary = customer_invoice_summary(store)
    return summary.join(shoppers, "customer_id").select(
        "customer_id",
        "first_name",
        "last_name",
        "country",
        "total_purchases",
        F.col("_spend").cast(MONEY).alias("total_spent"),
        F.try_divide(F.col("_spend").cast("double"), F.col("_spend_n").cast("double")).alias(
            "avg_order_value"
        ),
        "first_purchase",
        "last_purchase",
    )


def customer_profile(store: Store) -> DataFrame:
    """The shared per-customer purchase history.

    Columns: customer_id, first_name, last_name, country, total_purchases,
    total_spent, avg_order_value, first_purchase, last_purchase.
    """
    return profile(store)


def purchase_patterns(store: Store) -> DataFrame:
    """Invoice count and mean invoice total per buying customer.

    Columns: customer_id, country, total_purchases, average_order_value.
    """
    return profile(store).select(
        "customer_id",
        "country",
        "total_purchases",
        F.col("avg_order_value").alias("average_order_value"),
    )


def tenure_segments(store: Store, as_of: DateLike = None, long_term_days: int = 365) -> DataFrame:
    """Label each buying customer 'Long-Term' (first invoice at least
    ``long_term_days`` before ``as_of``) or 'New' (otherwise, undated included).

    Columns: customer_id, first_name, last_name, total_purchases,
    average_order_value, days_since_first_purchase, customer_type.
    """
    days = days_since("first_purchase", as_of)
    return profile(store).select(
        "customer_id",
        "first_name",
        "last_name",
        "total_purchases",
        F.col("avg_order_value").alias("average_order_value"),
        days.alias("days_since_first_purchase"),
        F.when(days >= F.lit(int(long_term_days)), F.lit("Long-Term"))
        .otherwise(F.lit("New"))
        .alias("customer_type"),
    )


def customer_lifetime_value(store: Store, as_of: DateLike = None) -> DataFrame:
    """Per buying customer: spend, order rate and a lifetime value.

    purchase_frequency = invoices per day between first and last invoice
    (NULL for a single-day history); customer_tenure = days from the first
    invoice to ``as_of``; predicted_lifetime_value = mean order *
    frequency * tenure.  Ratios keep full double precision.
    """
    p = profile(store)
    active_days = F.datediff(F.to_date("last_purchase"), F.to_date("first_purchase"))
    frequency = F.try_divide(F.col("total_purchases").cast("double"), active_days.cast("double"))
    tenure = days_since("first_purchase", as_of)
    return (
        p.select(
            "customer_id",
            "first_name",
            "last_name",
            "total_purchases",
            "total_spent",
            "avg_order_value",
            frequency.alias("purchase_frequency"),
            tenure.alias("customer_tenure"),
        )
        .withColumn(
            "predicted_lifetime_value",
            F.col("avg_order_value") * F.col("purchase_frequency") * F.col("customer_tenure"),
        )
        .orderBy(F.desc_nulls_last("predicted_lifetime_value"), F.asc("customer_id"))
    )


def support_rep_activity(store: Store, as_of: DateLike = None) -> DataFrame:
    """Per employee: age in years at ``as_of`` and the number of invoices of
    the customers they support (0 for nobody).

    Columns: employee_id, first_name, last_name, country, age, total_purchases.
    """
    per_customer = (
        store.invoice.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_rep = (
        per_customer.join(store.shopper.select("customer_id", "support_rep_id"), "customer_id")
        .groupBy("support_rep_id")
        .agg(F.sum("n").alias("n"))
    )
    staff = store.employee.select("employee_id", "first_name", "last_name", "country", "birthdate")
    joined = staff.join(per_rep, staff["employee_id"] == per_rep["support_rep_id"], "left")
    return joined.select(
        "employee_id",
        "first_name",
        "last_name",
        "country",
        (F.year(as_of_date(as_of)) - F.year("birthdate")).cast("int").alias("age"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_purchases"),
    )


def _customer_line_revenue(store: Store) -> DataFrame:
    """Line revenue per customer_id over invoices that carry lines."""
    per_invoice = invoice_line_summary(store).select("invoice_id", "revenue")
    return (
        per_invoice.join(store.invoice.select("invoice_id", "customer_id"), "invoice_id")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("total_revenue"))
    )


def top_customers_by_country(store: Store, n: int = 5) -> DataFrame:
    """The ``n`` customers with most line revenue in each home country, ties kept.

    Columns: customer_id, first_name, last_name, country, total_revenue.
    """
    shoppers = store.shopper.select("customer_id", "first_name", "last_name", "country")
    ranked = top_per_group(
        _customer_line_revenue(store).join(shoppers, "customer_id"),
        ["country"],
        [F.desc_nulls_last("total_revenue")],
        n=n,
        keep_ties=True,
        rank_col="revenue_rank",
    )
    return ranked.orderBy(F.asc("country"), F.asc("revenue_rank"), F.asc("customer_id")).select(
        "customer_id",
        "first_name",
        "last_name",
        "country",
        F.col("total_revenue").cast(MONEY),
    )


def _customer_lines(store: Store, lines: DataFrame) -> DataFrame:
    return lines.join(
        lookup(store.invoice.select("invoice_id", "customer_id").where(F.col("customer_id").isNotNull())),
        "invoice_id",
    )


def top_track_per_customer(store: Store) -> DataFrame:
    """Each customer's highest-revenue track (NULL revenue lowest, ties to the
    lower track_id), over lines whose track row exists.

    Columns: customer_id, first_name, last_name, track_id, track_name, track_revenue.
    """
    # Ranked on ids alone; only the winners get their names.
    tracks = store.track.select("track_id", F.col("name").alias("track_name"))
    lines = _customer_lines(store, store.invoice_line.join(lookup(tracks.select("track_id")), "track_id", "left_semi"))
    per_track = deal(store, lines, "customer_id", "track_id").groupBy("customer_id", "track_id").agg(
        F.sum(line_revenue()).alias("track_revenue")
    )
    shoppers = store.shopper.select("customer_id", "first_name", "last_name")
    best = top_per_group(
        per_track,
        ["customer_id"],
        [F.desc_nulls_last("track_revenue"), F.asc("track_id")],
        n=1,
    )
    return (
        best.join(shoppers, "customer_id")
        .join(tracks, "track_id")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "track_id",
            "track_name",
            F.col("track_revenue").cast(MONEY),
        )
        .orderBy("customer_id")
    )


def favorite_genre_per_customer(store: Store) -> DataFrame:
    """Each buying customer's genre with most units (NULL units lowest, ties to
    the lower genre_id), over lines whose track and genre rows exist.

    Columns: customer_id, genre_id, genre_name, units.
    """
    per_genre = (
        _customer_lines(store, store.invoice_line).join(lookup(track_genres(store).select("track_id", "genre_id")), "track_id")
        .groupBy("customer_id", "genre_id")
        .agg(F.sum("quantity").alias("units"))
        .join(store.shopper.select("customer_id"), "customer_id", "left_semi")
    )
    best = top_per_group(
        per_genre, ["customer_id"], [F.desc_nulls_last("units"), F.asc("genre_id")], n=1
    )
    return best.join(genre_names(store), "genre_id").select(
        "customer_id", "genre_id", "genre_name", F.col("units").cast("bigint")
    )


def _genres_of_invoices(store: Store) -> DataFrame:
    """Distinct (invoice_id, genre_id) over lines whose track and genre rows exist."""
    lines = store.invoice_line.select("invoice_id", "track_id").join(lookup(track_genres(store).select("track_id", "genre_id")), "track_id")
    return deal(store, lines.select("invoice_id", "genre_id"), "invoice_id").distinct()


def multi_genre_customers(store: Store, min_genres: int = 3) -> DataFrame:
    """Customers whose customer_id equals the id of an invoice whose lines span
    at least ``min_genres`` genres.

    This is the established report definition: it matches a line's
    invoice_id to the customer id, which is not the buyer, so a listed
    customer may have bought nothing.  :func:`multi_genre_buyers` attributes lines to their real buyer.
    Columns: customer_id, first_name, last_name.
    """
    wide = (
        _genres_of_invoices(store)
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("genres"))
        .where(F.col("genres") >= F.lit(int(min_genres)))
        .select(F.col("invoice_id").alias("customer_id"))
    )
    return store.shopper.join(wide, "customer_id", "left_semi").select(
        "customer_id", "first_name", "last_name"
    )


def multi_genre_buyers(store: Store, min_genres: int = 3) -> DataFrame:
    """Customers who bought tracks of at least ``min_genres`` distinct genres
    across all their invoices.  Columns: customer_id, first_name, last_name."""
    per_customer = (
        _genres_of_invoices(store)
        .join(store.invoice.select("invoice_id", "customer_id"), "invoice_id")
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "genre_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("genres"))
        .where(F.col("genres") >= F.lit(int(min_genres)))
    )
    return store.shopper.join(per_customer, "customer_id", "left_semi").select(
        "customer_id", "first_name", "last_name"
    )


def spending_by_date(store: Store) -> DataFrame:
    """Spend and order count per (customer_id, full name, billing country,
    exact invoice time), guests and unknown customers included with a NULL name.

    Columns: customer_id, name, billing_country, invoice_date, total_spending,
    num_of_orders.
    """
    per = store.invoice.groupBy("customer_id", "billing_country", "invoice_date").agg(
        money_sum("total").alias("total_spending"), F.count(F.lit(1)).alias("num_of_orders")
    )
    names = store.shopper.select(
        "customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("name")
    )
    return (
        per.join(names, "customer_id", "left")
        .select("customer_id", "name", "billing_country", "invoice_date", "total_spending", "num_of_orders")
        .orderBy("name", "customer_id", "invoice_date", "billing_country")
    )


def rep_sales(store: Store) -> DataFrame:
    """Per support employee and invoice year: invoices of the customers they
    support, those customers, and their spend.

    Columns: employee_id, first_name, last_name, year, invoices, customers, total_spend.
    """
    per_customer_year = (
        store.invoice.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.year("invoice_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("spend"))
    )
    reps = store.shopper.where(F.col("support_rep_id").isNotNull()).select(
        "customer_id", F.col("support_rep_id").alias("employee_id")
    )
    per_rep = (
        per_customer_year.join(reps, "customer_id")
        .groupBy("employee_id", "year")
        .agg(
            F.sum("invoices").alias("invoices"),
            F.count(F.lit(1)).alias("customers"),
            money_sum("spend").alias("total_spend"),
        )
    )
    staff = store.employee.select("employee_id", "first_name", "last_name")
    return per_rep.join(staff, "employee_id", "left").select(
        "employee_id",
        "first_name",
        "last_name",
        F.col("year").cast("int"),
        F.col("invoices").cast("bigint"),
        "customers",
        "total_spend",
    )


def reporting_chain(store: Store) -> DataFrame:
    """(manager_id, employee_id) for every employee and each of its managers up
    the reports_to chain, the employee itself included.

    Built one reporting level per pass: the pairs are at most the square of
    the staff count, and the loop ends after at most one pass per employee,
    even if the data holds a cycle.  Each pass's
    new pairs and the pairs so far are checkpointed to the shared folder, so
    a pass starts from stored rows: the plan stays the same size however deep
    the hierarchy, and a lost executor does not replay earlier passes.
    """
    shared_dir(store.spark)
    staff = store.employee.select("employee_id", "reports_to")
    edges = staff.where(F.col("reports_to").isNotNull()).select(
        F.col("employee_id").alias("_child"), F.col("reports_to").alias("_parent")
    )
    pairs = staff.select(F.col("employee_id").alias("manager_id"), "employee_id")
    frontier = pairs
    for _ in range(store.employee.count()):
        step = frontier.join(edges, frontier["manager_id"] == edges["_child"]).select(
            F.col("_parent").alias("manager_id"), "employee_id"
        )
        fresh = step.join(pairs, ["manager_id", "employee_id"], "left_anti").distinct().checkpoint(eager=True)
        if fresh.isEmpty():
            break
        pairs = pairs.unionByName(fresh).checkpoint(eager=True)
        frontier = fresh
    return pairs


def manager_rollup(store: Store) -> DataFrame:
    """Per employee: invoices and spend of the customers it supports itself,
    and of those supported by anyone in its reporting line below it (itself
    included), with the size of that team.  Columns: employee_id,
    first_name, last_name, title, team_size, direct_invoices, direct_spend,
    team_invoices, team_spend.
    """
    per_customer = (
        store.invoice.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("spend"))
    )
    per_rep = (
        per_customer.join(
            store.shopper.where(F.col("support_rep_id").isNotNull()).select(
                "customer_id", F.col("support_rep_id").alias("employee_id")
            ),
            "customer_id",
        )
        .groupBy("employee_id")
        .agg(F.sum("invoices").alias("direct_invoices"), F.sum("spend").alias("direct_spend"))
    )
    chain = reporting_chain(store)
    team = (
        chain.join(per_rep, "employee_id", "left")
        .groupBy("manager_id")
        .agg(
            F.count(F.lit(1)).alias("team_size"),
            F.coalesce(F.sum("direct_invoices"), F.lit(0)).alias("team_invoices"),
            money_sum("direct_spend").alias("team_spend"),
        )
        .withColumnRenamed("manager_id", "employee_id")
    )
    staff = store.employee.select("employee_id", "first_name", "last_name", "title")
    return (
        staff.join(team, "employee_id", "left")
        .join(per_rep, "employee_id", "left")
        .select(
            "employee_id",
            "first_name",
            "last_name",
            "title",
            F.col("team_size").cast("bigint"),
            F.coalesce(F.col("direct_invoices"), F.lit(0)).cast("bigint").alias("direct_invoices"),
            F.col("direct_spend").cast(MONEY).alias("direct_spend"),
            F.col("team_invoices").cast("bigint"),
            "team_spend",
        )
    )


def purchase_intervals(store: Store) -> DataFrame:
    """Per buying customer: days between consecutive dated invoices - their
    mean, median and longest - over its invoices in date order (two on the
    same day are 0 days apart).  NULL statistics for customers with fewer than
    two dated invoices.

    Invoices are first counted per (customer, day); the ordered window then
    runs over a customer's distinct invoice days, which the calendar bounds,
    so a customer with a huge share of all invoices still yields a small
    window.  The median is exact: the average of the two middle gaps when
    their number is even.  Columns: customer_id, dated_invoices,
    mean_gap_days, median_gap_days, longest_gap_days.
    """
    per_day = (
        store.invoice.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("customer_id", F.to_date("invoice_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(store.shopper.select("customer_id"), "customer_id", "left_semi")
    )
    previous = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    days = per_day.withColumn("day_gap", F.datediff(F.col("day"), previous))
    # The gaps as (value, how many): n - 1 same-day gaps of 0 per day, and one
    # gap from the previous invoice day for every day but the first.
    gaps = (
        days.where(F.col("n") > 1)
        .select("customer_id", F.lit(0).alias("gap"), (F.col("n") - 1).alias("weight"))
        .unionByName(
            days.where(F.col("day_gap").isNotNull()).select("customer_id", F.col("day_gap").alias("gap"), F.lit(1).cast("bigint").alias("weight"))
        )
        .groupBy("customer_id", "gap")
        .agg(F.sum("weight").alias("weight"))
    )
    running = Window.partitionBy("customer_id").orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("customer_id")
    placed = (
        gaps.withColumn("upto", F.sum("weight").over(running))
        .withColumn("count", F.sum("weight").over(total))
        .withColumn("low", F.floor((F.col("count") + 1) / 2))
        .withColumn("high", F.floor(F.col("count") / 2) + 1)
    )

    def at(position: str):
        covers = (F.col("upto") - F.col("weight") < F.col(position)) & (F.col(position) <= F.col("upto"))
        return F.max(F.when(covers, F.col("gap")))

    stats = placed.groupBy("customer_id").agg(
        ((at("low") + at("high")) / F.lit(2.0)).alias("median_gap_days"),
        F.max("gap").cast("int").alias("longest_gap_days"),
    )
    spans = per_day.groupBy("customer_id").agg(
        F.sum("n").alias("dated_invoices"),
        F.datediff(F.max("day"), F.min("day")).alias("span"),
    )
    buyers = store.invoice.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().join(
        store.shopper.select("customer_id"), "customer_id", "left_semi"
    )
    return (
        buyers.join(spans, "customer_id", "left")
        .join(stats, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.col("dated_invoices"), F.lit(0)).cast("bigint").alias("dated_invoices"),
            F.when(F.col("dated_invoices") >= 2, F.col("span") / (F.col("dated_invoices") - 1)).alias("mean_gap_days"),
            "median_gap_days",
            "longest_gap_days",
        )
    )


def first_purchase_genres(store: Store) -> DataFrame:
    """Which genres bring customers who come back: per genre on customers'
    first dated invoice, the customers acquired, how many of them returned
    (more than one distinct dated invoice) and that share in percent.

    A customer's first invoice is the earliest dated invoice with a customer
    and invoice id, ties to the lower invoice id; its genres are those of its
    lines whose track and genre rows exist.  The first invoice is picked with
    a per-customer rank that Spark cuts to one row per task before the
    shuffle, and returning customers come from a two-step distinct count, so
    a customer with a huge share of all invoices stays cheap.  Columns:
    genre_id, genre_name, new_customers, returning_customers,
    returning_percent.
    """
    dated = store.invoice.where(
        F.col("customer_id").isNotNull() & F.col("invoice_id").isNotNull() & F.col("invoice_date").isNotNull()
    ).select("invoice_id", "customer_id", "invoice_date")
    first = top_per_group(dated, ["customer_id"], [F.asc("invoice_date"), F.asc("invoice_id")], n=1)
    returning = dated.groupBy("customer_id").agg(
        (F.count_distinct("invoice_id") > F.lit(1)).alias("came_back")
    )
    genres = (
        store.invoice_line.select("invoice_id", "track_id")
        .join(first.select("invoice_id", "customer_id"), "invoice_id")
        .join(lookup(track_genres(store).select("track_id", "genre_id", "genre_name")), "track_id")
        .select("customer_id", "genre_id", "genre_name")
        .distinct()
    )
    per_genre = (
        genres.join(returning, "customer_id")
        .groupBy("genre_id", "genre_name")
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            F.count_if(F.col("came_back")).alias("returning_customers"),
        )
    )
    return per_genre.withColumn(
        "returning_percent", percent(F.col("returning_customers"), F.col("new_customers"))
    ).orderBy(F.desc("new_customers"), F.asc("genre_id"))
