"""Each job against its independent DuckDB statement, on regular and odd tables."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.outputs import OUTPUT_DDL
from marketlens.plans.duckdb_sql import QUERY_SQL

from conftest import assert_same_rows, duck_connect, duck_rows, spark_rows

NAMES = sorted(QUERY_SQL)


def _schema_ddl(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_regular_tables(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert _schema_ddl(df) == OUTPUT_DDL[name]
    con = duck_connect(sf01)
    assert_same_rows(spark_rows(df), duck_rows(con, QUERY_SQL[name]))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    con = duck_connect(odd_dir)
    assert_same_rows(spark_rows(df), duck_rows(con, QUERY_SQL[name]))
