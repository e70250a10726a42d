"""Connected components of links, within one task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import save_shared


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each linked pair; ``label`` holds every item's
    smallest known member and is changed in place."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            next_label = label[label]
            if np.array_equal(next_label, label):
                break
            label[:] = next_label


def _are_stars(links: DataFrame) -> bool:
    """Whether each node with a smaller neighbour has only that one, and that
    one has none smaller itself."""
    ends = links.select("a", "b", F.lit(False).alias("root")).union(links.select("b", F.lit(None).cast("long"), F.lit(True)))
    nodes = ends.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"), F.bool_or("root").alias("root"))
    return nodes.where("low < high or (low is not null and root)").count() == 0


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of
    ``links`` (two long columns ``a`` and ``b``, each link once or more).

    Each round hangs all neighbours of a node below its smallest one, first
    the larger neighbours, then the smaller (the two star steps), and saves
    the links in the shared folder.  It ends when every group is one star
    around its smallest node, after about the logarithm of the longest chain;
    no link reaches Spark's driver.
    """
    links = save_shared(links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = save_shared(small.union(least).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
