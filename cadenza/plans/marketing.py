"""Promotions, record labels, payment methods and the make-up of the customer base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import DateLike, as_of_date
from cadenza.functions.money import MONEY, line_revenue, percent, ratio
from cadenza.operators.ranking import top_k, top_per_group
from cadenza.plans.common import customer_invoice_summary, invoices_billed_to, lines_of
from cadenza.sources.store import Store


def _tidy(name: str) -> Column:
    return F.lower(F.trim(name))


def _per_day_and_scope(rows: DataFrame, *sums: Column) -> DataFrame:
    """``sums`` per day, for each billing country and for all countries together."""
    scopes = F.array(
        F.struct(F.lit(True).alias("everywhere"), F.lit("").alias("country")),
        F.struct(F.lit(False).alias("everywhere"), F.col("billing_country").alias("country")),
    )
    return rows.withColumn("scope", F.explode(scopes)).groupBy("day", "scope.everywhere", "scope.country").agg(*sums)


def promotion_impact(store: Store) -> DataFrame:
    """Spend, new customers and how many of them came back, during each
    promotion and in the equally long period before it.

    A new customer's very first invoice lies in the period and in the
    promotion's country; without a country the promotion ran everywhere.  A
    promotion without usable days keeps its row with empty periods.

    Invoices are summed per day and country first, so promotions only meet a
    calendar-sized table.  Columns: promotion_id, name, spend_before,
    spend_during, spend_change_pct, new_before, new_during, retained_before,
    retained_during.
    """
    dated = store.invoice.where("invoice_date is not null").withColumn("day", F.to_date("invoice_date"))
    spend = _per_day_and_scope(dated.groupBy("day", "billing_country").agg(F.sum("total").alias("total")), F.sum("total").alias("spend"))

    span = customer_invoice_summary(store).join(store.shopper.select("customer_id"), "customer_id", "left_semi")
    first = (
        dated.join(span.select("customer_id", "first_purchase", "last_purchase"), "customer_id")
        .where(F.col("invoice_date") == F.col("first_purchase"))
        .groupBy("customer_id", "day")
        .agg(F.collect_set("billing_country").alias("countries"), F.bool_or(F.col("last_purchase") > F.col("first_purchase")).alias("back"))
    )
    people = [F.count(F.lit(1)).alias("new"), F.count_if("back").alias("retained")]
    # A customer counts once everywhere, and once in each country of the first invoices.
    everywhere = first.groupBy("day").agg(*people).select("day", F.lit(True).alias("everywhere"), F.lit("").alias("country"), "new", "retained")
    by_country = (
        first.select("day", "back", F.explode("countries").alias("country")).groupBy("day", "country").agg(*people)
        .select("day", F.lit(False).alias("everywhere"), "country", "new", "retained")
    )

    days = F.datediff("ends_on", "starts_on") + 1
    periods = (
        store.table("promotion").where("starts_on <= ends_on")
        .select(
            "promotion_id", "starts_on", F.col("country").isNull().alias("everywhere"), F.coalesce("country", F.lit("")).alias("country"),
            F.explode(F.sequence(F.date_sub("starts_on", days), F.col("ends_on"))).alias("day"),
        )
        .withColumn("during", F.col("day") >= F.col("starts_on"))
    )
    key = ["day", "everywhere", "country"]
    found = periods.join(spend, key, "left").join(everywhere.union(by_country), key, "left")
    measures = [
        F.sum(F.when(F.col("during") == during, F.col(measure))).alias(f"{measure}_{period}")
        for measure in ("spend", "new", "retained")
        for period, during in (("before", False), ("during", True))
    ]
    totals = store.table("promotion").select("promotion_id", "name").join(found.groupBy("promotion_id").agg(*measures), "promotion_id", "left")
    none = F.lit(0)
    before, during = (F.coalesce(f"spend_{period}", none).cast(MONEY) for period in ("before", "during"))
    return totals.select(
        "promotion_id", "name", before.alias("spend_before"), during.alias("spend_during"),
        percent(during - before, before).alias("spend_change_pct"),
        *[F.coalesce(c, none).cast("bigint").alias(c) for c in ("new_before", "new_during", "retained_before", "retained_during")],
    )


def new_label_albums(store: Store, as_of: DateLike = None, country: str = "USA", genres: int = 3, n: int = 3) -> DataFrame:
    """The ``n`` albums of each new record label to advertise in ``country``:
    those that sell best there within its ``genres`` best-selling genres.

    A label is new in the twelve months up to ``as_of``.  Albums without a sale
    in these genres are left out.  Columns: label_id, pick, label_name,
    album_id, album_title, artist_name, album_sales.
    """
    sold = (
        lines_of(store, invoices_billed_to(store, country)).groupBy("track_id")
        .agg(F.sum(F.coalesce(line_revenue(), F.lit(0))).alias("sales"))
        .join(store.track.select("track_id", "album_id", "genre_id"), "track_id")
    )
    per_genre = sold.groupBy("genre_id").agg(F.sum("sales").alias("sales")).join(store.genre.select("genre_id"), "genre_id", "left_semi")
    best = top_k(per_genre, genres, [F.desc("sales"), F.asc("genre_id")]).select("genre_id")
    joined, today = F.col("joined_on"), as_of_date(as_of)
    labels = (
        store.table("record_label").where((joined > F.add_months(today, -12)) & (joined <= today))
        .select("label_id", F.col("name").alias("label_name"))
    )
    albums = (
        sold.join(best, "genre_id", "left_semi").groupBy("album_id").agg(F.sum("sales").cast(MONEY).alias("album_sales"))
        .join(store.table("album_label"), "album_id").join(labels, "label_id")
        .join(store.album.select("album_id", F.col("title").alias("album_title"), "artist_id"), "album_id")
        .join(store.artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
    )
    picked = top_per_group(albums, ["label_id"], [F.desc("album_sales"), F.asc("album_id")], n, rank_col="pick")
    return picked.select("label_id", "pick", "label_name", "album_id", "album_title", "artist_name", "album_sales")


def payment_preferences(store: Store) -> DataFrame:
    """Use of each payment method per home country, and how many customers
    prefer it: pay most often with it, or pay more with it on a tie.

    Methods are compared without case and outer spaces; payments count when
    their invoice belongs to a known customer.  Columns: country, method,
    payments, paid, customers, preferred_by, payment_share.
    """
    used = (
        store.table("payment").select("invoice_id", _tidy("method").alias("method"), "amount")
        .join(store.invoice.select("invoice_id", "customer_id"), "invoice_id")
        .groupBy("customer_id", "method")
        .agg(F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount"), F.lit(0)).alias("paid"))
        .join(store.shopper.select("customer_id", "country"), "customer_id")
    )
    favourite = Window.partitionBy("customer_id").orderBy(F.desc("payments"), F.desc("paid"), F.asc_nulls_last("method"))
    counted = (
        used.withColumn("place", F.row_number().over(favourite)).groupBy("country", "method")
        .agg(
            F.sum("payments").alias("payments"), F.sum("paid").cast(MONEY).alias("paid"),
            F.count(F.lit(1)).alias("customers"), F.count_if(F.col("place") == 1).alias("preferred_by"),
        )
    )
    return counted.withColumn("payment_share", percent(F.col("payments"), F.sum("payments").over(Window.partitionBy("country"))))


def customer_age_gender(store: Store, as_of: DateLike = None) -> DataFrame:
    """Customers, buyers and their purchases per home country, gender and
    ten-year age band; unknown values form groups of their own.
    Columns: country, gender, age_band, customers, buyers, invoices,
    total_spend, average_order_value."""
    age = F.year(as_of_date(as_of)) - F.year("birthdate")
    details = store.table("shopper_detail").select(
        "customer_id", _tidy("gender").alias("gender"), (F.floor(age / 10) * 10).cast("int").alias("age_band")
    )
    return (
        store.shopper.select("customer_id", "country").join(details, "customer_id", "left")
        .join(customer_invoice_summary(store), "customer_id", "left")
        .groupBy("country", "gender", "age_band")
        .agg(
            F.count(F.lit(1)).alias("customers"), F.count("total_purchases").alias("buyers"),
            F.coalesce(F.sum("total_purchases"), F.lit(0)).alias("invoices"), F.sum("_spend").cast(MONEY).alias("total_spend"),
            ratio(F.sum("_spend"), F.sum("_spend_n")).alias("average_order_value"),
        )
    )


def last_promotion_before_purchase(store: Store) -> DataFrame:
    """Each invoice with the promotion that began last on or before its day.

    A promotion counts in its own country or, without one, everywhere; of two
    that began on the same day the lower id wins.  Ended promotions count too.
    ``still_running`` is NULL without an end; invoices without a date or a
    promotion keep their row with NULLs.

    The search runs over the distinct days of each country, sorted once
    together with the promotions; invoices then look up their day.  Columns:
    invoice_id, promotion_id, days_since_start, still_running.
    """
    invoices = store.invoice.select("invoice_id", F.to_date("invoice_date").alias("day"), F.col("billing_country").alias("country"))
    # -promotion_id: the latest start, then the lowest id, is the greatest struct.
    start = F.struct("starts_on", (-F.col("promotion_id")).alias("minus_id"), "ends_on")
    begun = store.table("promotion").where("starts_on is not null").select(
        F.col("country").isNull().alias("everywhere"), F.coalesce("country", F.lit("")).alias("scope"), F.col("starts_on").alias("day"),
        F.lit(None).cast("string").alias("country"), start.alias("start"),
    )
    days = invoices.where("day is not null").select("day", "country").distinct()
    asked = [
        days.where(condition).select(F.lit(everywhere).alias("everywhere"), scope.alias("scope"), "day", "country", F.lit(None).cast(begun.schema["start"].dataType).alias("start"))
        for everywhere, scope, condition in ((True, F.lit(""), "true"), (False, F.col("country"), "country is not null"))
    ]
    upto = Window.partitionBy("everywhere", "scope").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = (
        begun.withColumn("asked", F.lit(False)).union(asked[0].union(asked[1]).withColumn("asked", F.lit(True)))
        .withColumn("start", F.max("start").over(upto)).where("asked")
        .groupBy("day", "country").agg(F.max("start").alias("start"))
    )
    found = invoices.alias("i").join(latest.alias("l"), (F.col("i.day") == F.col("l.day")) & F.col("i.country").eqNullSafe(F.col("l.country")), "left")
    return found.select(
        "invoice_id", (-F.col("start.minus_id")).alias("promotion_id"), F.datediff("i.day", "start.starts_on").alias("days_since_start"),
        (F.col("i.day") <= F.col("start.ends_on")).alias("still_running"),
    )
