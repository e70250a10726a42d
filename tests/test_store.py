"""Loading the store: schema checks, counts and views; the album schema change."""

from __future__ import annotations

import shutil
import uuid

import pytest
from pyspark.sql import functions as F
from cadenza.sources.evolve import ColumnExistsError, add_column, add_column_to_table, save_as_table
from cadenza.sources.schemas import TABLES
from cadenza.sources.store import StoreSchemaError, load_database, load_store, save_database


def _copy_store(data_dir, scratch):
    folder = scratch / "store"
    folder.mkdir()
    for table in TABLES:
        shutil.copyfile(data_dir / "sf0.001" / f"{table}.parquet", folder / f"{table}.parquet")
    return folder


def test_wrong_type_is_named(spark, data_dir, scratch):
    folder = _copy_store(data_dir, scratch)
    artist = spark.read.parquet(str(data_dir / "sf0.001" / "artist.parquet"))
    (folder / "artist.parquet").unlink()
    artist.withColumn("artist_id", F.col("artist_id").cast("string")).write.parquet(str(folder / "artist.parquet"))
    with pytest.raises(StoreSchemaError, match="artist.*artist_id"):
        load_store(spark, str(folder)).artist


def test_extra_columns_are_ignored(spark, data_dir, scratch):
    folder = _copy_store(data_dir, scratch)
    genre = spark.read.parquet(str(data_dir / "sf0.001" / "genre.parquet"))
    (folder / "genre.parquet").unlink()
    genre.withColumn("extra", F.lit(1)).write.parquet(str(folder / "genre.parquet"))
    assert load_store(spark, str(folder)).genre.columns == ["genre_id", "name"]


def test_database_faults_are_named(spark, data_dir):
    name = f"store_{uuid.uuid4().hex}"
    with pytest.raises(StoreSchemaError, match=name):
        load_database(spark, name)
    save_database(load_store(spark, str(data_dir / "sf0.001")), name)
    spark.sql(f"ALTER TABLE {name}.genre RENAME TO {name}.genre_before")
    with pytest.raises(StoreSchemaError, match="genre"):
        load_database(spark, name)
    spark.sql(f"CREATE TABLE {name}.genre USING parquet AS SELECT string(genre_id) genre_id, name FROM {name}.genre_before")
    with pytest.raises(StoreSchemaError, match="genre.*genre_id"):
        load_database(spark, name)


def test_existing_name_is_refused_without_regard_to_case(spark, data_dir):
    album = load_store(spark, str(data_dir / "sf0.001")).album
    with pytest.raises(ColumnExistsError):
        add_column(album, "TITLE", "int")


def test_saved_table_gains_the_column(spark, data_dir, scratch):
    album = load_store(spark, str(data_dir / "sf0.001")).album
    save_as_table(album, "album_saved_for_test", str(scratch / "album"))
    try:
        add_column_to_table(spark, "album_saved_for_test", "release_year", "int")
        saved = spark.table("album_saved_for_test")
        assert saved.columns[-1] == "release_year"
        assert saved.where(F.col("release_year").isNotNull()).count() == 0
        assert saved.count() == album.count()
        with pytest.raises(ColumnExistsError):
            add_column_to_table(spark, "album_saved_for_test", "Release_Year", "int")
    finally:
        spark.sql("DROP TABLE IF EXISTS album_saved_for_test")


def test_cluster_conf_sizes_the_shuffle():
    from cadenza.session import PARTITION_BYTES, cluster_conf

    small = cluster_conf(50 * 2**20, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    huge = cluster_conf(100 * 2**40, total_cores=8000)
    # A quarter of the input is shuffled, in partitions of the intended size.
    assert int(huge["spark.sql.shuffle.partitions"]) * PARTITION_BYTES == 25 * 2**40
