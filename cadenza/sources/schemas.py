"""Declared schemas of the eight store tables and the marketing tables.

Ids are 64-bit integers unique within their own table; money is
decimal(10,2); ``invoice_date`` is a timestamp without time zone.
``invoice_line`` has no key: the same line may be stored more than once.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column lists of the store tables, in stored order (Spark DDL).
TABLE_DDL: dict[str, str] = {
    "genre": "genre_id bigint, name string",
    "artist": "artist_id bigint, name string",
    "album": "album_id bigint, title string, artist_id bigint",
    "track": (
        "track_id bigint, name string, album_id bigint, genre_id bigint, "
        "composer string, milliseconds int, unit_price decimal(10,2)"
    ),
    "employee": (
        "employee_id bigint, first_name string, last_name string, title string, "
        "reports_to bigint, country string, birthdate date, hire_date date"
    ),
    "shopper": (
        "customer_id bigint, first_name string, last_name string, email string, "
        "city string, state string, country string, support_rep_id bigint"
    ),
    "invoice": (
        "invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, "
        "billing_city string, billing_state string, billing_country string, "
        "total decimal(10,2)"
    ),
    "invoice_line": (
        "invoice_id bigint, track_id bigint, unit_price decimal(10,2), quantity int"
    ),
}

TABLES: tuple[str, ...] = tuple(TABLE_DDL)

# Tables that marketing analyses read beside the store's own eight.
MARKETING_DDL: dict[str, str] = {
    "record_label": "label_id bigint, name string, joined_on date",
    "album_label": "album_id bigint, label_id bigint",
    "shopper_detail": "customer_id bigint, birthdate date, gender string",
    "promotion": "promotion_id bigint, name string, country string, starts_on date, ends_on date",
    "payment": "payment_id bigint, invoice_id bigint, method string, amount decimal(10,2)",
}


_SIMPLE_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _type_of(name: str) -> DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal(") : -1].split(",")
        return DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def schema_of(table: str) -> StructType:
    """The declared StructType of a table (all fields nullable)."""
    fields = []
    for column in (TABLE_DDL | MARKETING_DDL)[table].split(", "):
        name, type_name = column.split(" ")
        fields.append(StructField(name, _type_of(type_name), True))
    return StructType(fields)
