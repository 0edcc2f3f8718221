"""Every job with an SQL statement of its result, against DuckDB over the same raw files.

The statements in ``plans.duckdb_sql`` are written from the business rules, independently of
the Spark code. Both sides run over the sf0.01 tables and over the small odd tables (NULLs,
repeated rows and repeated keys); rows are compared as order-insensitive multisets.
"""

from __future__ import annotations

import duckdb
import pytest

from helpers import rows_of, sorted_rows
from subscriber_analytics.plans import duckdb_sql, jobs

TABLES = ("subscriber_versions", "status_changes", "bill_lines", "product_orders", "view_records")
NAMES = sorted(n for n in duckdb_sql.QUERIES if hasattr(jobs, n))


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def cons(sf001, odd_dir):
    return {"sf0.01": (sf001, _duck(sf001)), "odd": (odd_dir, _duck(odd_dir))}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, cons, name, which):
    data_dir, con = cons[which]
    df = getattr(jobs, name)(spark, data_dir)
    rel = con.execute(duckdb_sql.QUERIES[name])
    assert df.columns == [d[0] for d in rel.description]
    got, expect = rows_of(df), sorted_rows(rel.fetchall())
    assert len(got) == len(expect)
    assert got == expect
