"""Every query with a plain SQL statement returns the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import duckdb
import pytest

from hirelens import runs, sqlcheck
from tests.conftest import rows_of

TABLES = ["job_postings", "posting_withdrawals", "market_requests", "similarity_probes", "member_removals",
          "salary_terms", "exchange_rates", "saved_searches"]
NAMES = [n for n in sqlcheck.available() if hasattr(runs, n)]


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    df = getattr(runs, name)(spark, path)
    con = _duck(path)
    expected = con.execute(sqlcheck.statement(name))
    columns = [d[0] for d in expected.description]
    assert df.columns == columns
    assert rows_of(df.collect()) == rows_of(expected.fetchall())
