"""Groups of rows that are linked with one another, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.ranking import by_merge
from cadenza.session import save_shared


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for every node of
    ``links`` (two bigint columns ``a`` and ``b``).

    In each round every node takes the smallest root among its own and its
    neighbours', and then that root's root, so roots reach about twice as far
    from round to round.  Each round is saved in the shared folder: a lost
    executor costs one round, and no link reaches Spark's driver.
    """
    once = links.where("a <> b").select("a", "b")
    both = save_shared(once.union(once.select("b", "a")).distinct(), "links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root"))
    while True:
        roots = save_shared(roots, "roots")
        near = both.join(by_merge(roots.select(F.col("node").alias("b"), F.col("root").alias("near"))), "b")
        low = near.groupBy(F.col("a").alias("node")).agg(F.min("near").alias("low"), F.max("near").alias("high"))
        beside = roots.join(by_merge(low), "node")
        if beside.where("low <> root or high <> root").isEmpty():
            return roots
        nearer = beside.select("node", F.least("root", "low").alias("root"))
        further = nearer.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = nearer.join(by_merge(further), "root").select("node", F.col("next").alias("root"))
