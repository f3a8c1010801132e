"""Every batch job that has reference SQL returns the same rows as that SQL run
in DuckDB over the same stored tables."""

from __future__ import annotations

import duckdb
import pytest

from helpers import as_bag, spark_bag
from reviewlens import jobs
from reviewlens.operators.sql import available, reference_sql

TABLES = ("review_rows", "review_exports", "export_lines")

BATCH_QUERIES = [name for name in available() if hasattr(jobs, name)]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, as_bag(cur.fetchall())


def test_every_reference_statement_has_a_query():
    missing = [name for name in available() if not hasattr(jobs, name) and not name.startswith("streaming_")]
    assert missing == []


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_query_matches_reference_sql(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    columns, expected = duckdb_rows(small_dir, reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    assert spark_bag(df) == expected
