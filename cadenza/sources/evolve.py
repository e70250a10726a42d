"""Additive schema changes.

A new column is nullable and never filled: existing rows read NULL.  A name
that already exists, compared without regard to case, is refused and nothing
changes.  For a DataFrame the column is appended; for a table saved in the
catalog the change is ``ALTER TABLE ... ADD COLUMNS``, so the stored files are
not rewritten and readers of the table see NULL for every old row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ColumnExistsError(ValueError):
    """The column to add already exists (names compared without case)."""


def _check_new(existing: list[str], name: str, where: str) -> None:
    if name.lower() in {c.lower() for c in existing}:
        raise ColumnExistsError(f"{where} already has a column named {name!r}")


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """``df`` with a new NULL column ``name`` of ``data_type`` appended."""
    _check_new(df.columns, name, "the table")
    return df.withColumn(name, F.lit(None).cast(data_type))


def add_column_to_table(spark: SparkSession, table: str, name: str, data_type: str) -> None:
    """Add a nullable column to a catalog table without rewriting its files."""
    _check_new(spark.table(table).columns, name, f"table {table}")
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({name} {data_type})")


def save_as_table(df: DataFrame, table: str, path: str) -> None:
    """Save ``df`` as Parquet under ``path`` and register it in the catalog as ``table``."""
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(table)
