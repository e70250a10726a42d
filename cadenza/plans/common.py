"""Building blocks shared by the analyses.

The store's facts are skewed: one track sits on about a tenth of all invoice
lines and a few customers buy very often.  The analyses therefore aggregate
facts on ids first (Spark combines partial sums inside each task before the
shuffle, so a hot id costs one row per task) and attach names and other
attributes afterwards, at the much smaller aggregated grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import line_revenue
from cadenza.operators.ranking import lookup
from cadenza.sources.store import Store

LINES_PER_TASK = 500_000


def genre_names(store: Store) -> DataFrame:
    """(genre_id, genre_name).  No broadcast hint: Spark broadcasts the genre
    table only when its measured size is under the broadcast threshold and
    joins it by shuffle otherwise."""
    return store.genre.select(F.col("genre_id"), F.col("name").alias("genre_name"))


def track_genres(store: Store) -> DataFrame:
    """(track_id, album_id, genre_id, genre_name) for tracks whose genre row exists."""
    tracks = store.track.select("track_id", "album_id", "genre_id")
    return tracks.join(genre_names(store), "genre_id", "inner")


def track_artists(store: Store) -> DataFrame:
    """(track_id, album_id, genre_id, artist_id, album_title, artist_name) for
    tracks whose album row and the album's artist row exist."""
    tracks = store.track.select("track_id", "album_id", "genre_id")
    albums = store.album.select("album_id", F.col("title").alias("album_title"), "artist_id")
    artists = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    return tracks.join(albums, "album_id", "inner").join(artists, "artist_id", "inner")


def invoices_billed_to(store: Store, country: str) -> DataFrame:
    """Ids of invoices whose billing country equals ``country`` byte for byte."""
    return store.invoice.where(F.col("billing_country") == F.lit(country)).select("invoice_id")


def invoices_of_residents(store: Store, country: str) -> DataFrame:
    """Ids of invoices whose customer lives in ``country`` (home address)."""
    residents = store.shopper.where(F.col("country") == F.lit(country)).select("customer_id")
    return store.invoice.join(residents, "customer_id", "left_semi").select("invoice_id")


def deal(store: Store, lines: DataFrame, *keys: str) -> DataFrame:
    """Rows of invoice lines, about to be joined or grouped by ``keys``.

    Spark's number of shuffle partitions is fixed, so the rows of one task grow
    with the store.  Where it has more than :data:`LINES_PER_TASK` lines for each
    of them, the rows are dealt out to as many tasks as it takes.
    """
    tasks = -(-store.invoice_line.count() // LINES_PER_TASK)  # counted in the file footers
    few = tasks <= int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    return lines if few else lines.repartition(tasks, *keys)


def lines_of(store: Store, invoices: DataFrame) -> DataFrame:
    """Invoice lines whose invoice is in ``invoices`` (a frame with invoice_id)."""
    return deal(store, store.invoice_line.join(lookup(invoices), "invoice_id", "left_semi"), "invoice_id")


def customer_invoice_summary(store: Store) -> DataFrame:
    """Per customer_id of invoice (NULL ids excluded): invoice count, exact
    spend, the count of non-NULL totals, and first and last invoice time."""
    return store.shared(
        "customer_invoice_summary",
        lambda: store.invoice.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_purchases"),
            F.sum("total").alias("_spend"),
            F.count("total").alias("_spend_n"),
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
        ),
    )


def invoice_line_summary(store: Store) -> DataFrame:
    """Per invoice_id of invoice_line: stored lines, lines with a track id, and
    line revenue (quantity * unit_price, NULL products adding nothing)."""
    return store.shared(
        "invoice_line_summary",
        lambda: store.invoice_line.groupBy("invoice_id").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("track_id").alias("tracks"),
            F.sum(line_revenue()).alias("revenue"),
        ),
    )


def track_line_summary(store: Store) -> DataFrame:
    """Per track_id of invoice_line (NULL included): units and line revenue."""
    return store.shared(
        "track_line_summary",
        lambda: store.invoice_line.groupBy("track_id").agg(
            F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue")
        ),
    )


def daily_genre_sales(store: Store) -> DataFrame:
    """Per genre_id of track and ``day`` of the invoice: units and line revenue
    of lines whose track and invoice rows exist.  ``placeholder`` tells sales
    dated 1970-01-01 00:00 sharp, which stands for an unknown date.

    Lines find their genre and day before they are summed, so each task has a
    row per genre and day at most to pass on, however many tracks are sold."""
    placeholder = F.lit("1970-01-01").cast("timestamp_ntz")
    days = store.invoice.select(
        "invoice_id", F.to_date("invoice_date").alias("day"), (F.col("invoice_date") == placeholder).alias("placeholder")
    )
    tracks = store.track.select("track_id", "genre_id").where("genre_id is not null")
    return store.shared(
        "daily_genre_sales",
        lambda: deal(store, store.invoice_line.join(lookup(tracks), "track_id"), "invoice_id").join(lookup(days), "invoice_id")
        .groupBy("genre_id", "day", "placeholder")
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue")),
    )
