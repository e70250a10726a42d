"""Sales trends, best sellers over all invoices, and catalog performance.

Lines are aggregated on track_id, or on genre and day, before they meet names, so
the hot track costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import month_label
from cadenza.functions.money import MONEY, exact_mean, line_revenue, money_sum, percent
from cadenza.operators.ranking import lookup, top_k
from cadenza.operators.shares import with_share
from cadenza.plans.common import daily_genre_sales, deal, genre_names, invoice_line_summary, track_genres, track_line_summary
from cadenza.sources.store import Store


def monthly_revenue(store: Store) -> DataFrame:
    """Invoices, distinct buyers and spend per calendar month of invoice date
    (undated invoices form the NULL month).  Columns: month, invoices, buyers,
    total_spend."""
    return (
        store.invoice.groupBy(month_label("invoice_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count_distinct("customer_id").alias("buyers"),
            money_sum("total").alias("total_spend"),
        )
        .orderBy(F.asc("month"))
    )


def genre_revenue_by_month(store: Store) -> DataFrame:
    """Units and revenue per invoice month and genre id, over lines whose track
    and genre rows exist.  Columns: month, genre_id, genre_name, units, revenue."""
    return (
        daily_genre_sales(store)
        .join(genre_names(store), "genre_id")
        .groupBy(month_label("day").alias("month"), "genre_id", "genre_name")
        .agg(F.sum("units").cast("bigint").alias("units"), money_sum("revenue").alias("revenue"))
        .orderBy(F.asc("month"), F.asc("genre_id"))
    )


def track_sales(store: Store) -> DataFrame:
    """Units, revenue and distinct invoices per track id sold, with the track's
    name (NULL when the catalog lacks the track).  Columns: track_id,
    track_name, units, revenue, invoices."""
    per = (
        store.invoice_line.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.sum("quantity").alias("units"),
            money_sum(line_revenue()).alias("revenue"),
            F.count_distinct("invoice_id").alias("invoices"),
        )
    )
    names = store.track.select("track_id", F.col("name").alias("track_name"))
    return per.join(names, "track_id", "left").select(
        "track_id", "track_name", F.col("units").cast("bigint"), "revenue", "invoices"
    )


def top_artists(store: Store, n: int = 10) -> DataFrame:
    """The ``n`` artists with most revenue over all invoices (ties to the lower
    id), over lines whose track, album and artist rows exist.
    Columns: artist_id, artist_name, units, revenue."""
    tracks = store.track.select("track_id", "album_id")
    albums = store.album.select("album_id", "artist_id")
    artists = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    per_artist = (
        track_line_summary(store)
        .join(tracks, "track_id")
        .join(albums, "album_id")
        .groupBy("artist_id")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        .join(artists, "artist_id")
    )
    best = top_k(per_artist, n, [F.desc_nulls_last("revenue"), F.asc("artist_id")])
    return best.select(
        "artist_id", "artist_name", F.col("units").cast("bigint"), F.col("revenue").cast(MONEY)
    )


def top_albums(store: Store, n: int = 10) -> DataFrame:
    """The ``n`` albums with most revenue over all invoices (ties to the lower
    id), over lines whose track and album rows exist; the artist name is NULL
    when the album's artist is unknown.  Columns: album_id, album_title,
    artist_name, units, revenue."""
    tracks = store.track.select("track_id", "album_id")
    per_album = (
        track_line_summary(store)
        .join(tracks, "track_id")
        .groupBy("album_id")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        .join(store.album.select("album_id", F.col("title").alias("album_title"), "artist_id"), "album_id")
    )
    best = top_k(per_album, n, [F.desc_nulls_last("revenue"), F.asc("album_id")])
    artists = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    return (
        best.join(artists, "artist_id", "left")
        .select(
            "album_id",
            "album_title",
            "artist_name",
            F.col("units").cast("bigint"),
            F.col("revenue").cast(MONEY),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc("album_id"))
    )


def genre_totals(store: Store) -> DataFrame:
    """Units, revenue and percentage of all revenue per genre id, over lines
    whose track and genre rows exist.  Columns: genre_id, genre_name, units,
    revenue, revenue_share."""
    per_genre = (
        track_line_summary(store)
        .join(track_genres(store).select("track_id", "genre_id", "genre_name"), "track_id")
        .groupBy("genre_id", "genre_name")
        .agg(F.sum("units").cast("bigint").alias("units"), money_sum("revenue").alias("revenue"))
    )
    return with_share(per_genre, "revenue", "revenue_share").orderBy(F.desc_nulls_last("revenue"))


def catalog_by_genre(store: Store) -> DataFrame:
    """Inventory per genre id of the catalog (NULL and unknown ids included):
    tracks, distinct albums, tracks sold at least once, mean list price.
    Columns: genre_id, genre_name, tracks, albums, sold_tracks, avg_list_price."""
    sold = (
        store.invoice_line.where(F.col("track_id").isNotNull())
        .select("track_id")
        .distinct()
        .withColumn("_sold", F.lit(1))
    )
    per_genre = (
        store.track.select("track_id", "album_id", "genre_id", "unit_price")
        .join(sold, "track_id", "left")
        .groupBy("genre_id")
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.count_distinct("album_id").alias("albums"),
            F.count("_sold").alias("sold_tracks"),
            exact_mean("unit_price").alias("avg_list_price"),
        )
    )
    return per_genre.join(genre_names(store), "genre_id", "left").select(
        "genre_id", "genre_name", "tracks", "albums", "sold_tracks", "avg_list_price"
    )


def unsold_tracks(store: Store) -> DataFrame:
    """Catalog tracks that appear on no invoice line.
    Columns: track_id, name, album_id, genre_id."""
    sold = store.invoice_line.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    return store.track.join(sold, "track_id", "left_anti").select(
        "track_id", "name", "album_id", "genre_id"
    )


def price_point_sales(store: Store) -> DataFrame:
    """Lines, units and revenue per charged unit price (NULL a group), showing
    full-price and discounted sales.  Columns: unit_price, lines, units, revenue."""
    return (
        store.invoice_line.groupBy("unit_price")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            money_sum(line_revenue()).alias("revenue"),
        )
        .orderBy(F.desc_nulls_last("unit_price"))
    )


def basket_sizes(store: Store) -> DataFrame:
    """Invoices per number of stored lines (0 for an invoice without lines) and
    their share of all invoices.  Columns: lines_per_invoice, invoices, share."""
    lines = invoice_line_summary(store).select("invoice_id", F.col("lines").alias("n"))
    sizes = (
        store.invoice.select("invoice_id")
        .join(lines, "invoice_id", "left")
        .groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("lines_per_invoice"))
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    return with_share(sizes, "invoices", "share", scale=1).orderBy("lines_per_invoice")


def refund_lines(store: Store) -> DataFrame:
    """Per invoice month with such lines: lines of zero quantity, refund lines
    (negative quantity) and the money refunded (a negative amount).
    Columns: month, zero_lines, refund_lines, refunded."""
    flagged = store.invoice_line.where(F.col("quantity") <= 0)
    dated = flagged.join(
        store.invoice.select("invoice_id", month_label("invoice_date").alias("month")), "invoice_id"
    )
    refund = F.col("quantity") < 0
    return (
        dated.groupBy("month")
        .agg(
            F.count_if(F.col("quantity") == 0).alias("zero_lines"),
            F.count_if(refund).alias("refund_lines"),
            money_sum(F.when(refund, line_revenue())).alias("refunded"),
        )
        .orderBy(F.asc("month"))
    )


def genre_growth_by_year(store: Store) -> DataFrame:
    """Revenue per genre id and invoice year, the previous year's revenue and
    the change in percent (NULL where the genre sold nothing in the year before
    or its revenue was zero).

    Lines whose track and genre rows exist, on dated invoices.  The window
    over years holds one row per year of a genre, so it stays small however
    large the store grows.  Columns: genre_id, genre_name, year, revenue,
    previous_revenue, growth_percent.
    """
    per_year = (
        daily_genre_sales(store)
        .where(F.col("day").isNotNull())
        .join(genre_names(store), "genre_id")
        .groupBy("genre_id", "genre_name", F.year("day").alias("year"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    by_year = Window.partitionBy("genre_id").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("revenue").over(by_year))
    return (
        per_year.withColumn("previous_revenue", before)
        .withColumn("growth_percent", percent(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue")))
        .select(
            "genre_id",
            "genre_name",
            F.col("year").cast("int"),
            "revenue",
            "previous_revenue",
            "growth_percent",
        )
        .orderBy("genre_id", "year")
    )


def sales_by_weekday(store: Store) -> DataFrame:
    """Invoices, spend and mean invoice total per ISO day of week of the
    invoice date (1 = Monday ... 7 = Sunday; undated invoices form the NULL
    day): the weekly rhythm of purchases.

    One aggregation with a partial step per task, so the shuffle carries at
    most eight rows per task.  Columns: weekday, day_name, invoices,
    total_spend, mean_total.
    """
    return (
        store.invoice.groupBy(
            (F.weekday("invoice_date") + F.lit(1)).cast("int").alias("weekday"),
            F.date_format("invoice_date", "EEEE").alias("day_name"),
        )
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            money_sum("total").alias("total_spend"),
            exact_mean("total").alias("mean_total"),
        )
        .orderBy(F.asc("weekday"))
    )


def track_length_sales(store: Store) -> DataFrame:
    """Catalog performance by track length: per whole minute of a track's
    length (NULL length a band of its own), the catalog track rows, those
    that appear on at least one invoice line, and their units and line
    revenue (0 for a band without sales).

    Lines are aggregated per track before they meet the catalog, so the join
    and the band aggregation work on catalog-sized data.  Columns: minutes,
    tracks, tracks_sold, units, revenue.
    """
    sold = (
        store.invoice_line.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).alias("revenue"),
        )
    )
    catalog = store.track.select(
        "track_id", F.floor(F.col("milliseconds") / F.lit(60000)).cast("int").alias("minutes")
    )
    return (
        catalog.join(sold, "track_id", "left")
        .groupBy("minutes")
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.count("lines").alias("tracks_sold"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(money_sum("revenue"), F.lit(0).cast(MONEY)).alias("revenue"),
        )
        .orderBy(F.asc("minutes"))
    )


def album_purchases(store: Store) -> DataFrame:
    """Whole albums or single tracks: invoices whose bought tracks are exactly
    all tracks of one album ('whole album') against all other invoices with
    lines ('individual tracks'), with each type's share of those invoices.

    An invoice counts when at least one of its lines has a track row; its
    tracks are the distinct track ids of such lines.  It is a whole-album
    purchase when every one of those track rows names the same album and the
    invoice holds as many distinct tracks as that album has in the catalog.

    The join to tracks stands alone between two shuffles, so Spark can split a
    hot track.  Invoices are then
    counted per (album, track count) before they meet the album sizes, so
    the join is catalog-sized and a best-selling album costs one partial row
    per task.  Columns: purchase_type, invoices, share.
    """
    lines = store.invoice_line.where(F.col("track_id").isNotNull()).select("invoice_id", "track_id")
    bought = lines.join(lookup(store.track.select("track_id", "album_id").distinct()), "track_id")
    per_invoice = deal(store, bought, "invoice_id").distinct().groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.min("album_id").alias("first_album"),
        F.max("album_id").alias("last_album"),
        F.count_if(F.col("album_id").isNull()).alias("no_album"),
    )
    single = (F.col("first_album") == F.col("last_album")) & (F.col("no_album") == 0)
    candidates = per_invoice.groupBy(
        F.when(single, F.col("first_album")).alias("album_id"), "tracks"
    ).agg(F.count(F.lit(1)).alias("invoices"))
    sizes = (
        store.track.where(F.col("album_id").isNotNull() & F.col("track_id").isNotNull())
        .groupBy("album_id")
        .agg(F.count_distinct("track_id").alias("album_tracks"))
    )
    whole = F.col("album_id").isNotNull() & (F.col("tracks") == F.col("album_tracks"))
    typed = (
        candidates.join(sizes, "album_id", "left")
        .groupBy(F.when(whole, F.lit("whole album")).otherwise(F.lit("individual tracks")).alias("purchase_type"))
        .agg(F.sum("invoices").cast("bigint").alias("invoices"))
    )
    return with_share(typed, "invoices", "share", scale=1).orderBy("purchase_type")


def artist_reach(store: Store) -> DataFrame:
    """How widely each artist sells: per artist with sold lines, the distinct
    buyers and billing countries reached, units and line revenue.

    Over lines whose invoice, track, album and artist rows exist; NULL
    customer ids and countries are not counted as buyers or countries.  The
    figures are taken per artist id, and each artist row gets its id's
    figures.  Each line finds its artist by joining the track dimension,
    which Spark broadcasts when it measures small and otherwise sort-merge
    joins, splitting a hot track's partition under adaptive execution; and
    lines are reduced to one row per (artist, customer, billing country) with
    a partial step per task before the two distinct counts run, so those
    counts see far fewer rows than the line fact.  Columns: artist_id,
    artist_name, buyers, countries, units, revenue.
    """
    lines = store.invoice_line.join(
        store.invoice.select("invoice_id", "customer_id", "billing_country"), "invoice_id"
    )
    track_artist = (
        store.track.select("track_id", "album_id")
        .join(store.album.select("album_id", "artist_id"), "album_id")
        .select("track_id", "artist_id")
    )
    reduced = (
        lines.join(track_artist, "track_id")
        .groupBy("artist_id", "customer_id", "billing_country")
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    )
    per_artist = reduced.groupBy("artist_id").agg(
        F.count_distinct("customer_id").alias("buyers"),
        F.count_distinct("billing_country").alias("countries"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum("revenue").alias("revenue"),
    )
    artists = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    return (
        per_artist.join(artists, "artist_id")
        .select("artist_id", "artist_name", "buyers", "countries", "units", "revenue")
        .orderBy(F.desc_nulls_last("revenue"), F.asc("artist_id"))
    )
