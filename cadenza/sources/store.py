"""The store: eight tables read from Parquet with their declared schemas.

A :class:`Store` holds one lazy DataFrame per table.  Tables are read on first
use, so an analysis that needs three tables only lists and checks three.
Reading checks each table's stored schema against its declaration: a missing
table, a missing declared column or a column of another type stops the job
with an error that names the table.  Extra stored columns are ignored, and no
row is removed or cleaned: analyses see the rows exactly as stored.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources import files
from cadenza.sources.schemas import MARKETING_DDL, TABLES, schema_of


class StoreSchemaError(ValueError):
    """A store table is missing or does not match its declared schema."""


def _table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def check_schema(table: str, df: DataFrame) -> DataFrame:
    """Return ``df`` narrowed to the declared columns of ``table``.

    Raises :class:`StoreSchemaError` naming the table when a declared column
    is absent or stored with another type.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema_of(table).fields:
        if field.name not in stored:
            problems.append(f"column {field.name} is missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise StoreSchemaError(f"table {table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema_of(table).fields])


# Tables whose stored schema passed the check, by (table, location, file
# signature).  Reading an unchanged table again uses its declared schema and
# skips Parquet schema inference, which runs a Spark job per table.
_CHECKED: set[tuple[str, str, tuple[int, int, int]]] = set()


def _read_checked(spark: SparkSession, table: str, location: str) -> DataFrame:
    stamp = files.signature(spark, location)
    if stamp is None:
        raise StoreSchemaError(f"table {table}: no data at {location}")
    key = (table, location, stamp)
    if key in _CHECKED:
        return spark.read.schema(schema_of(table)).parquet(location)
    checked = check_schema(table, spark.read.parquet(location))
    _CHECKED.add(key)
    return checked


class Store:
    """Lazy access to the eight store tables and the marketing tables.

    Build one with :func:`load_store` (Parquet folder), :func:`load_database`
    (tables saved in the session's catalog) or
    :meth:`Store.from_frames` (DataFrames already in hand, e.g. in tests).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        reuse: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.reuse = reuse
        self._frames: dict[str, DataFrame] = {}
        self._shared: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()
        for name, df in (frames or {}).items():
            self._frames[name] = check_schema(name, df)

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """An intermediate several analyses use, such as per-customer invoice
        totals.

        Normally ``build()`` is returned as is and Spark plans it inside each
        analysis.  With ``reuse`` (a run of many analyses over one store) it
        is computed once, checkpointed to the shared folder and read back by
        every later analysis, which saves repeating its scans and shuffles;
        the checkpoint also survives the loss of an executor.
        """
        if not self.reuse:
            return build()
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._shared:
                from cadenza.session import shared_dir

                shared_dir(self.spark)
                self._shared[name] = build().checkpoint(eager=True)
            return self._shared[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Store":
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        """The table ``name`` as a lazy DataFrame with its declared columns."""
        if name not in TABLES and name not in MARKETING_DDL:
            raise KeyError(f"unknown store table {name}")
        if name not in self._frames:
            if self.path is None:
                raise StoreSchemaError(f"table {name}: not provided")
            self._frames[name] = _read_checked(self.spark, name, _table_path(self.path, name))
        return self._frames[name]

    # Named accessors keep analysis code short and readable.
    @property
    def genre(self) -> DataFrame:
        return self.table("genre")

    @property
    def artist(self) -> DataFrame:
        return self.table("artist")

    @property
    def album(self) -> DataFrame:
        return self.table("album")

    @property
    def track(self) -> DataFrame:
        return self.table("track")

    @property
    def employee(self) -> DataFrame:
        return self.table("employee")

    @property
    def shopper(self) -> DataFrame:
        return self.table("shopper")

    @property
    def invoice(self) -> DataFrame:
        return self.table("invoice")

    @property
    def invoice_line(self) -> DataFrame:
        return self.table("invoice_line")

    def load_all(self) -> "Store":
        """Read and check every table now, so a bad folder fails early."""
        for name in TABLES:
            self.table(name)
        return self

    def register_views(self) -> "Store":
        """Make every table available to ``spark.sql`` under its own name."""
        for name in TABLES:
            self.table(name).createOrReplaceTempView(name)
        return self


def load_store(spark: SparkSession, path: str, reuse: bool = False) -> Store:
    """A lazily read store over ``path``, which holds ``<table>.parquet`` data
    sets; ``reuse`` shares intermediates between analyses (see Store.shared)."""
    return Store(spark, path, reuse=reuse)


def load_database(spark: SparkSession, database: str) -> Store:
    """The store kept as tables of the catalog database ``database``.

    Further tables and columns there are ignored.  Raises
    :class:`StoreSchemaError`, naming the culprit, when the database, one of
    the eight tables or a declared column is missing, or a column has another
    type.
    """
    if not spark.catalog.databaseExists(database):
        raise StoreSchemaError(f"database {database} does not exist")
    names = {name: f"`{database}`.`{name}`" for name in TABLES}
    for name, table in names.items():
        if not spark.catalog.tableExists(table):
            raise StoreSchemaError(f"table {name}: not in database {database}")
    return Store(spark, frames={name: spark.table(table) for name, table in names.items()})


def save_database(store: Store, database: str) -> None:
    """Keep the eight tables of ``store`` in the catalog database ``database``.

    Each table is written whole to a new folder of the database; only then does
    the catalog name point there.  So a stopped save leaves the earlier table in
    place, a repeated one doubles no row, and running readers of the earlier
    files finish undisturbed.  Those files are left for the owner to remove.
    """
    spark = store.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    for name in TABLES:
        table, folder = f"`{database}`.`{name}`", f"{root}/{name}-{uuid.uuid4().hex}"
        store.table(name).write.parquet(folder)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(f"{database}.{name}", path=folder, source="parquet", schema=schema_of(name))
