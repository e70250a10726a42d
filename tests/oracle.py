"""Run DuckDB SQL over a store folder and compare results with Spark's."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb

from cadenza.sources.schemas import MARKETING_DDL, TABLES

SQL_DIR = Path(__file__).resolve().parents[1] / "cadenza" / "plans" / "sql"


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_duckdb(sql: str, folder: Path) -> tuple[list[tuple], list[str]]:
    con = duckdb.connect()
    for table in (*TABLES, *MARKETING_DDL):
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        con.execute(f"create view {table} as select * from read_parquet('{files}')")
    rows = con.execute(sql).fetchall()
    return rows, [d[0] for d in con.description]


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def differences(spark_rows, duck_rows) -> str | None:
    """None when the two row bags are equal (floats to 1e-9), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        return f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return f"first difference: {ra} vs {rb}"
    return None
