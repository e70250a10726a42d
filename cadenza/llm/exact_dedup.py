"""Exact deduplication: texts that are equal but for their white space.

Documents are grouped by a 128-bit hash of their text without white space.  In
each group the texts themselves are compared: every task keeps only the lowest
and the highest text of a group, and if these two are equal, so are all between
them.  A group of copies, however large, thus sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import save_shared


def without_spaces(text: str | Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _groups(rows: DataFrame, by: list[str]) -> DataFrame:
    """Size, lowest and highest text of each group, and the row that stays."""
    first = F.min(F.struct(-F.col("chars"), F.col("id").isNull(), "id"))
    return rows.groupBy(*by).agg(
        F.count("*").alias("group_size"), first.alias("first"), F.min("body").alias("low"), F.max("body").alias("high")
    ).select(*by, "group_size", F.col("first.id").alias("keep_id"), (-F.col("first.col1")).alias("keep_chars"),
             (F.col("low") == F.col("high")).alias("equal"))


def find_copies(
    docs: DataFrame, *carried: Column, id_col: str = "doc_id", text_col: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """One row per document: its id, ``keep_id`` (the document of its group that
    stays), ``group_size``, ``kept`` and the ``carried`` expressions over ``docs``.

    Of equal texts the longest original stays, counted in characters with
    white space, then the one with the smallest id; rows without an id come
    last.  Null texts equal empty ones and each other.  Rows that repeat an id
    and a text of equal length are one document stored twice: all of them count
    in ``group_size`` and all are ``kept`` or none.  Other columns of ``docs``
    are not read.
    """
    names = [f"carried_{i}" for i in range(len(carried))]
    texts = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.length(texts).alias("chars"), without_spaces(text_col).alias("body"),
        *[c.alias(n) for c, n in zip(carried, names, strict=True)],
    ).withColumn("hash", content_hash(F.col("body")))
    groups = save_shared(_groups(rows, ["hash"]), "equal-texts")
    clashes = groups.where("not equal").select("hash")
    if clashes.isEmpty():
        found = rows.drop("body").join(groups, "hash")
    else:  # different texts with one hash: these are grouped by text as well
        mixed = rows.join(clashes, "hash", "left_semi")
        found = rows.drop("body").join(groups.where("equal"), "hash").unionByName(
            mixed.join(_groups(mixed, ["hash", "body"]), ["hash", "body"]).drop("body")
        )
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    shown = docs.select(*carried).columns
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"),
        *[F.col(n).alias(c) for n, c in zip(names, shown, strict=True)],
    )
