"""Product and genre sales: best sellers, genre shares and ranks, album
recommendations, genre sales abroad and basket affinity.

Revenue is line quantity times the charged line unit_price; a line with a
NULL factor adds nothing.  Units are summed quantities.  Repeated stored lines
count each time.  Names are compared as stored bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import MONEY, line_revenue, money_sum
from cadenza.operators.pairs import item_pair_counts
from cadenza.operators.ranking import bounded, lookup, rank_all, top_k, top_per_group
from cadenza.operators.shares import with_share
from cadenza.plans.common import (
    genre_names,
    invoices_billed_to,
    invoices_of_residents,
    lines_of,
    track_artists,
    track_genres,
)
from cadenza.sources.store import Store


def _revenue_by_track(lines: DataFrame) -> DataFrame:
    return lines.groupBy("track_id").agg(F.sum(line_revenue()).alias("revenue"))


def _units_by_track(lines: DataFrame) -> DataFrame:
    return lines.groupBy("track_id").agg(F.sum("quantity").alias("units"))


def top_tracks(store: Store, country: str = "USA", n: int = 5) -> DataFrame:
    """Top ``n`` tracks by revenue on invoices billed to ``country``.

    Lines need their track, the track's album, the album's artist and the
    track's genre.  Ties go to the lower track_id; a NULL revenue sorts last.
    Columns: track_name, artist_name, genre_name, total_sales.
    """
    per_track = _revenue_by_track(lines_of(store, invoices_billed_to(store, country)))
    tracks = store.track.select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id")
    albums = store.album.select("album_id", "artist_id")
    artists = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    named = (
        per_track.join(tracks, "track_id")
        .join(albums, "album_id")
        .join(artists, "artist_id")
        .join(genre_names(store), "genre_id")
    )
    best = top_k(named, n, [F.desc_nulls_last("revenue"), F.asc("track_id")])
    return best.select(
        "track_name", "artist_name", "genre_name", F.col("revenue").cast(MONEY).alias("total_sales")
    )


def _resident_genre_units(store: Store, country: str) -> DataFrame:
    """(track_id, album_id, genre_id, genre_name, units) over lines of invoices
    whose customer lives in ``country`` and whose track and genre rows exist."""
    per_track = _units_by_track(lines_of(store, invoices_of_residents(store, country)))
    return per_track.join(track_genres(store), "track_id")


def _genre_units(by_track: DataFrame) -> DataFrame:
    per_genre = by_track.groupBy(F.col("genre_name").alias("genre")).agg(
        F.sum("units").alias("total_sales")
    )
    return with_share(per_genre, "total_sales", "percentage_of_total_sales")


def _artist_units(store: Store, by_track: DataFrame, *keys: str) -> DataFrame:
    """Units per (keys..., artist_name) over tracks whose album and artist rows exist."""
    artists = track_artists(store).select("track_id", "artist_name")
    return (
        by_track.join(artists, "track_id")
        .groupBy(*keys, "artist_name")
        .agg(F.sum("units").alias("artist_units"))
    )


def _artist_order() -> list:
    """Most units first, ties to the lowest artist name."""
    return [F.desc_nulls_last("artist_units"), F.asc_nulls_first("artist_name")]


def genre_share(store: Store, country: str = "USA") -> DataFrame:
    """Units per genre name sold to customers living in ``country``, each
    genre's percentage of those units, and one overall top artist.

    The top artist is the artist name with most units over the same lines
    (tracks with album and artist rows), ties to the lowest name.  It is the
    same on every row, and NULL on the row of the NULL genre name: this is
    the established report definition, whose per-genre lookup never looks at
    the genre.  :func:`genre_share_top_artist` gives each genre its own artist.
    Columns: genre, total_sales, percentage_of_total_sales, top_artist.
    """
    by_track = _resident_genre_units(store, country)
    shares = _genre_units(by_track)
    # One value for the whole result: a scalar subquery, evaluated once.
    best = top_k(_artist_units(store, by_track), 1, _artist_order()).select("artist_name").scalar()
    return shares.select(
        "genre",
        "total_sales",
        "percentage_of_total_sales",
        F.when(F.col("genre").isNotNull(), best).alias("top_artist"),
    ).orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("genre"))


def genre_share_top_artist(store: Store, country: str = "USA") -> DataFrame:
    """As :func:`genre_share`, but each genre name gets its own top artist by
    units (ties to the lowest name; NULL when none of its tracks has album and
    artist rows).  The NULL genre name is an ordinary group.
    """
    by_track = _resident_genre_units(store, country)
    shares = _genre_units(by_track)
    per_artist = _artist_units(store, by_track, "genre_name")
    best = top_per_group(per_artist, ["genre_name"], _artist_order(), n=1).select(
        F.col("genre_name"), F.col("artist_name").alias("top_artist")
    )
    joined = shares.join(best, shares["genre"].eqNullSafe(best["genre_name"]), "left")
    return joined.select("genre", "total_sales", "percentage_of_total_sales", "top_artist").orderBy(
        F.desc_nulls_last("total_sales"), F.asc_nulls_first("genre")
    )


def genre_rank(store: Store, country: str = "USA") -> DataFrame:
    """Genre names ranked by units sold to customers living in ``country``.

    Ties share a rank and leave gaps; a NULL total ranks last.
    Columns: genre, total_sales, genre_rank.
    """
    per_genre = _resident_genre_units(store, country).groupBy(
        F.col("genre_name").alias("genre")
    ).agg(F.sum("units").alias("total_sales"))
    return rank_all(per_genre, [F.desc_nulls_last("total_sales")], "genre_rank").select(
        "genre", "total_sales", F.col("genre_rank").cast("int")
    )


def recommend_albums(store: Store, country: str = "USA", genres: int = 3, n: int = 3) -> DataFrame:
    """Best-selling albums inside the best-selling genres of invoices billed to ``country``.

    First the ``genres`` genre ids with the highest revenue there (ties to the
    lower id), then the ``n`` best (album, genre name) groups within them, ties
    to the lower album_id and then genre name.  Lines need track, album, artist
    and genre rows.  Columns: album_title, artist_name, name, total_album_sales.
    """
    per_track = _revenue_by_track(lines_of(store, invoices_billed_to(store, country)))
    by_genre_track = per_track.join(track_genres(store), "track_id")
    leaders = top_k(
        by_genre_track.groupBy("genre_id").agg(F.sum("revenue").alias("genre_revenue")),
        genres,
        [F.desc_nulls_last("genre_revenue"), F.asc("genre_id")],
    ).select("genre_id")
    in_leaders = by_genre_track.join(bounded(leaders), "genre_id", "left_semi")
    albums = track_artists(store).select("track_id", "album_title", "artist_name")
    grouped = (
        in_leaders.join(albums, "track_id")
        .groupBy("album_id", "genre_name", "album_title", "artist_name")
        .agg(F.sum("revenue").alias("total_album_sales"))
    )
    best = top_k(
        grouped,
        n,
        [F.desc_nulls_last("total_album_sales"), F.asc("album_id"), F.asc_nulls_first("genre_name")],
    )
    return best.select(
        "album_title",
        "artist_name",
        F.col("genre_name").alias("name"),
        F.col("total_album_sales").cast(MONEY),
    )


def _country_genre_sales(store: Store, exclude: str) -> DataFrame:
    """(billing_country, genre_id, genre_name, total_sales) outside ``exclude``."""
    invoices = store.invoice.where(
        F.col("billing_country").isNotNull() & (F.col("billing_country") != F.lit(exclude))
    ).select("invoice_id", "billing_country")
    per_track = (
        store.invoice_line.join(invoices, "invoice_id")
        .groupBy("billing_country", "track_id")
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    return (
        per_track.join(track_genres(store).select("track_id", "genre_id", "genre_name"), "track_id")
        .groupBy("billing_country", "genre_id", "genre_name")
        .agg(money_sum("revenue").alias("total_sales"))
    )


def genre_sales_by_country(store: Store, exclude: str = "USA") -> DataFrame:
    """Revenue per billing country and genre id outside the ``exclude`` country.

    Invoices without a billing country drop out; case or spacing variants of
    the excluded name are other countries.  Two genre ids sharing a name stay
    two rows.  Columns: billing_country, genre_name, total_sales.
    """
    return (
        _country_genre_sales(store, exclude)
        .orderBy(F.asc("billing_country"), F.desc_nulls_last("total_sales"), F.asc("genre_id"))
        .select("billing_country", "genre_name", "total_sales")
    )


def top_genre_by_country(store: Store, exclude: str = "USA") -> DataFrame:
    """Each billing country's best-selling genre(s) outside ``exclude``; ties all stay.

    Columns: billing_country, genre_name, total_sales.
    """
    rows = _country_genre_sales(store, exclude)
    best = top_per_group(
        rows, ["billing_country"], [F.desc_nulls_last("total_sales")], n=1, keep_ties=True
    )
    return best.orderBy(F.asc("billing_country"), F.asc("genre_id")).select(
        "billing_country", "genre_name", "total_sales"
    )


def _known_kind(kind: Column) -> Column:
    # The same predicate the optimizer infers from the name lookup below; stating
    # it on both sides keeps the two halves of the self-join one identical plan,
    # which Spark then computes and shuffles once.
    return kind.eqNullSafe(1) | kind.eqNullSafe(2) | kind.eqNullSafe(3)


def _same_named(items: DataFrame, item: str, name: str, group: str) -> DataFrame:
    """Each item with the lowest id among those of its name, which may be null."""
    lowest = items.groupBy(F.col(name).alias("_name")).agg(F.min(item).alias(group))
    return items.join(lowest, F.col(name).eqNullSafe(F.col("_name"))).select(item, group)


def product_affinity(store: Store, more_than: int = 5) -> DataFrame:
    """Co-purchase counts of differing genres (type 1), artists (2) and albums (3).

    A co-purchase is an ordered pair of lines on one invoice whose tracks
    differ and whose item at that level is lower on the first line; both
    tracks need album and artist rows (and genre rows for type 1).  Repeated
    lines add pairs.  Pairs are counted per pair of item names, so same-named
    items merge, and groups with more than ``more_than`` pairs are kept.  All
    types share the columns genre1_name, genre2_name, co_purchases, result_type.
    """
    genres = _same_named(store.genre, "genre_id", "name", "genre_group")
    artists = _same_named(store.artist, "artist_id", "name", "artist_group")
    albums = _same_named(store.album, "album_id", "title", "album_group")
    dims = (
        track_artists(store)
        .join(genres, "genre_id", "left")
        .join(artists, "artist_id")
        .join(albums, "album_id")
        .select("track_id", "genre_id", "genre_group", "artist_id", "artist_group", "album_id", "album_group")
    )
    lines = store.invoice_line.where(F.col("track_id").isNotNull()).select("invoice_id", "track_id")
    levels = F.array(*[
        # A genre id without a genre row has no group and makes no pairs.
        F.struct(F.lit(kind).alias("kind"), F.when(F.col(f"{level}_group").isNotNull(), F.col(f"{level}_id")).alias("item"),
                 F.col(f"{level}_group").alias("group"))
        for kind, level in enumerate(("genre", "artist", "album"), start=1)
    ])
    # One shuffle places every (invoice, level) together; counting items per
    # invoice and pairing them then run inside those partitions.
    items = (
        lines.join(lookup(dims), "track_id")
        .select("invoice_id", F.inline(levels))
        .where(F.col("item").isNotNull() & F.col("group").isNotNull() & _known_kind(F.col("kind")))
        .repartition("invoice_id", "kind")
        .groupBy("invoice_id", "kind", "item", "group")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Groups stand for names until the threshold has dropped most pairs.
    pairs = item_pair_counts(items, "invoice_id", "kind", "item", "group").where(F.col("pairs") > F.lit(int(more_than)))
    names = (
        store.genre.select(F.lit(1).alias("kind"), F.col("genre_id").alias("group"), "name")
        .unionByName(store.artist.select(F.lit(2).alias("kind"), F.col("artist_id").alias("group"), "name"))
        .unionByName(store.album.select(F.lit(3).alias("kind"), F.col("album_id").alias("group"), F.col("title").alias("name")))
    )
    names_a = names.select("kind", F.col("group").alias("group_a"), F.col("name").alias("genre1_name"))
    names_b = names.select("kind", F.col("group").alias("group_b"), F.col("name").alias("genre2_name"))
    counted = pairs.join(names_a, ["kind", "group_a"]).join(names_b, ["kind", "group_b"])
    return counted.select(
        "genre1_name",
        "genre2_name",
        F.col("pairs").cast("bigint").alias("co_purchases"),
        F.col("kind").cast("int").alias("result_type"),
    ).orderBy(F.asc("result_type"), F.desc("co_purchases"), F.asc_nulls_first("genre1_name"), F.asc_nulls_first("genre2_name"))
