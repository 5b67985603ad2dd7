"""Each query with a SQL statement of its result is compared with DuckDB over the same tables."""

import os

import duckdb
import pytest

from quoteflow.plans import queries
from quoteflow.plans.oracle_sql import ORACLE_SQL

from .compare import diff, same_multiset

TABLES = ["index_catalog", "quote_pages", "quote_payloads", "landed_quotes", "arrival_notices", "index_history", "load_runs"]


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    expected = _duck(folder).execute(ORACLE_SQL[name]).fetchall()
    df = getattr(queries, f"{name}_query")(spark, folder)
    actual = [tuple(r) for r in df.collect()]
    assert same_multiset(actual, expected), diff(actual, expected)
