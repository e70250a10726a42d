"""One person, several customer records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.linked import linked_groups
from cadenza.operators.ranking import by_merge
from cadenza.session import save_shared


def _compared(name: str) -> Column:
    """A value in lower case without outer spaces; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def _to_lowest(rows: DataFrame, *key: str) -> DataFrame:
    """Links from each row to the lowest customer with the same ``key``, so a
    value that many rows share costs one link per row."""
    lowest = rows.groupBy(*key).agg(F.min("id").alias("b"))
    return rows.join(by_merge(lowest), [*key]).select(F.col("id").alias("a"), "b").where("a <> b")


def duplicate_shoppers(shoppers: DataFrame) -> DataFrame:
    """The person behind each customer record, known by its lowest customer_id.

    Two records are the same person if their emails are equal, or if they live
    in the same city and their full names differ by one character at most;
    matches chain.  Case and outer spaces are ignored, and missing or empty
    values match nothing.

    Names are never compared in pairs.  A replaced character leaves two names
    equal without the letter at its place, and a missing one leaves the longer
    name equal to the shorter without one of its letters; both are joins on
    equal keys.  Columns: customer_id, person_id, records.
    """
    rows = save_shared(
        shoppers.select(
            F.col("customer_id").alias("id"), _compared("email").alias("email"), _compared("country").alias("country"),
            _compared("city").alias("city"), F.concat(_compared("first_name"), F.lit(" "), _compared("last_name")).alias("name"),
        ),
        "shoppers",
    )
    place = ["country", "city", "name"]
    named = rows.where("country is not null and city is not null and name is not null")
    names = named.groupBy(*place).agg(F.min("id").alias("id"))
    shorter = names.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("name")))).select(
        "country", "city", "id", "at", F.expr("concat(left(name, at - 1), substring(name, at + 1))").alias("rest")
    )
    missing = shorter.select("country", "city", F.col("rest").alias("name"), F.col("id").alias("a")).join(by_merge(names), place)
    links = (
        _to_lowest(rows.where("email is not null"), "email")
        .union(_to_lowest(named, *place))
        .union(_to_lowest(shorter, "country", "city", "at", "rest"))
        .union(missing.select("a", F.col("id").alias("b")))
    )
    groups = linked_groups(links).select(F.col("node").alias("id"), "root")
    people = rows.select("id").join(by_merge(groups), "id", "left").select(F.col("id").alias("customer_id"), F.coalesce("root", "id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("records"))
    return people.join(by_merge(sizes), "person_id").select("customer_id", "person_id", "records")
