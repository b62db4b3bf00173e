"""Jobs compared with plain SQL that states their result, run by DuckDB on the raw feeds."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from vaultwright.plans import catalog

SQL = Path(catalog.__file__).resolve().parent / "sql"
TABLES = ["mdm_user", "stg_billing", "stg_payment", "stg_traffic", "stg_issue"]
NAMES = sorted(p.stem for p in SQL.glob("*.sql"))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    actual = getattr(catalog, name)(spark, folder)
    expected = duck(folder).execute((SQL / f"{name}.sql").read_text()).fetchall()
    assert_same_rows(actual, expected, actual.columns)
