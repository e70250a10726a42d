"""Every analysis with SQL equals its DuckDB statement on real and odd data."""

from __future__ import annotations

import pytest

from cadenza import jobs
from tests.oracle import SQL_DIR, differences, run_duckdb, sql_names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_matches_sql(spark, data_dir, name, folder):
    path = data_dir / folder
    df = getattr(jobs, name)(spark, str(path))
    duck_rows, duck_cols = run_duckdb((SQL_DIR / f"{name}.sql").read_text(), path)
    assert df.columns == duck_cols
    problem = differences([tuple(r) for r in df.collect()], duck_rows)
    assert problem is None, problem
