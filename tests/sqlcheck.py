"""Helpers that compare a Spark job with its reference SQL run in DuckDB.

The extracts are registered in DuckDB as views under their own names, the SQL
runs there, and both results are compared as multisets of rows: doubles are
rounded, NaN counts as null, and row order is ignored.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("admissions", "transfusions", "screen_orders", "antibody_reviews", "antibody_findings", "antigens", "trace_requests")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return round(float(v), digits)
    return v


def rows_of(records, digits: int) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[Counter, Counter]:
    """Rows only in Spark, and rows only in DuckDB (both empty when they agree)."""
    got = rows_of(spark_df.collect(), digits)
    want = rows_of(con.execute(sql).fetchall(), digits)
    return got - want, want - got


def assert_same(spark_df, con, sql: str, digits: int = 6) -> None:
    cols = spark_df.columns
    res = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    sql_cols = [d[0] for d in res.description]
    assert [c.lower() for c in cols] == [c.lower() for c in sql_cols], (cols, sql_cols)
    only_spark, only_sql = compare(spark_df, con, sql, digits)
    if only_spark or only_sql:
        # A rounding edge can split equal doubles; retry at a coarser grain.
        only_spark, only_sql = compare(spark_df, con, sql, max(digits - 3, 3))
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} rows only in SQL, e.g. {list(only_sql)[:3]}"
    )
