"""Tables kept in buckets of equal keys, so that joins on the key need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def bucket_count(spark: SparkSession, table: str) -> int:
    """The number of buckets of a catalog table, 0 for none."""
    facts = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
    return int(facts["data_type"]) if facts else 0


def save_buckets(df: DataFrame, database: str, name: str, key: str, buckets: int) -> DataFrame:
    """Keep ``df`` as table ``name`` of ``database``, in ``buckets`` buckets sorted
    by ``key``, and return the saved table.

    Tables saved with the same number of buckets join and group by ``key``
    without an exchange.  Rows are written to a new folder of the database and
    the name points there only once all are: a stopped save leaves the earlier
    table in place, and its readers finish undisturbed.  Earlier files are left
    for the owner to remove.  An existing table with another number of buckets
    is refused.
    """
    spark, table = df.sparkSession, f"`{database}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    known = spark.catalog.tableExists(table)
    if known and bucket_count(spark, table) != buckets:
        raise ValueError(f"table {table} has {bucket_count(spark, table)} buckets, not {buckets}")
    version = f"{name}_{uuid.uuid4().hex}"
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{version}"
    # Dealt out as the buckets are, each of them becomes one file.
    dealt = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    dealt.option("path", folder).saveAsTable(f"`{database}`.`{version}`")
    if known:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.sql(f"DROP TABLE `{database}`.`{version}`")  # the name alone; the files stay
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"ALTER TABLE `{database}`.`{version}` RENAME TO {table}")
    return spark.table(table)
