"""Top-k and top-per-group operators.

``top_k`` is ``orderBy().limit()``, which Spark plans as a single
TakeOrderedAndProject: each task keeps its best n rows and only those are
merged, so no full sort or shuffle of the input happens.

``top_per_group`` ranks rows inside each group with a window and filters on
the rank.  Spark pushes the rank filter below the shuffle as a partial
WindowGroupLimit, so a hot group (one country or customer holding a large
share of rows) is cut down to n candidates per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bounded(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast.  Use only where its size has a fixed bound
    (a top-k result, a one-row total, a fixed-size reference table)."""
    return F.broadcast(df)


def lookup(dimension: DataFrame) -> DataFrame:
    """Mark a dimension (one row per key) as the hash-build side of a
    shuffled join with a much larger fact table.

    Both sides are shuffled on the key, each task hashes its slice of the
    dimension and streams the fact rows past it: the fact side is never
    sorted, and the dimension is never broadcast, so its size does not
    matter.  Adaptive execution still splits a hot key's partition.
    """
    return dimension.hint("shuffle_hash")


def by_merge(df: DataFrame) -> DataFrame:
    """Mark ``df`` for a sort-merge join, which can spill both sides to disk.

    Spark judges by compressed size whether a side is small enough to broadcast.
    Use this where rows compress so well, as repeated names do, that they would
    fill the driver's memory.
    """
    return df.hint("merge")


def top_k(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``; order must be total for a stable answer."""
    return df.orderBy(*order).limit(int(n))


def top_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    n: int = 1,
    keep_ties: bool = False,
    rank_col: str | None = None,
) -> DataFrame:
    """Rows ranked ``<= n`` within each group.

    With ``keep_ties`` rows tied on ``order`` share a rank (SQL RANK), so a group
    can return more than ``n`` rows; otherwise ROW_NUMBER picks exactly ``n``
    and ``order`` should end with a unique tie-break.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranker = F.rank() if keep_ties else F.row_number()
    name = rank_col or "_rank"
    ranked = df.withColumn(name, ranker.over(window)).where(F.col(name) <= int(n))
    return ranked if rank_col else ranked.drop(name)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """SQL RANK over the whole of ``df``.

    Only for small aggregated results (one row per genre, country, ...): a
    window without groups runs in a single task.
    """
    return df.withColumn(rank_col, F.rank().over(Window.orderBy(*order)))
