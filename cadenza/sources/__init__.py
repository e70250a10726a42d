"""Reading the store tables and publishing results."""

from cadenza.sources.schemas import TABLE_DDL, TABLES, schema_of
from cadenza.sources.store import Store, StoreSchemaError, check_schema, load_store

__all__ = [
    "TABLE_DDL",
    "TABLES",
    "Store",
    "StoreSchemaError",
    "check_schema",
    "load_store",
    "schema_of",
]
