"""A store where one track sits on a third of all lines and one customer owns
a third of all invoices: answers stay exact, and joins on the hot track are
split into several tasks at run time instead of landing in one."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.sources.schemas import MARKETING_DDL, TABLES

SKEW_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture(scope="module")
def skewed(spark, data_dir, tmp_path_factory):
    source = data_dir / "sf0.01"
    folder = tmp_path_factory.mktemp("skewed")
    for table in {*TABLES, *MARKETING_DDL} - {"invoice", "invoice_line"}:
        shutil.copy(source / f"{table}.parquet", folder / f"{table}.parquet")
    lines = spark.read.parquet(str(source / "invoice_line.parquet"))
    hot_track = F.when(F.xxhash64("invoice_id", "unit_price") % 3 == 0, F.lit(1)).otherwise(F.col("track_id"))
    lines.withColumn("track_id", hot_track).repartition(16).write.parquet(str(folder / "invoice_line.parquet"))
    invoices = spark.read.parquet(str(source / "invoice.parquet"))
    hot_customer = F.when(F.col("invoice_id") % 3 == 0, F.lit(5)).otherwise(F.col("customer_id"))
    invoices.withColumn("customer_id", hot_customer).repartition(16).write.parquet(str(folder / "invoice.parquet"))
    before = {key: spark.conf.get(key, None) for key in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    yield folder
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize("name", ["multi_genre_buyers", "product_affinity"])
def test_hot_track_joins_are_split(spark, skewed, name):
    df = getattr(jobs, name)(spark, str(skewed))
    df.collect()
    assert "(skew=true)" in df._jdf.queryExecution().executedPlan().toString()
