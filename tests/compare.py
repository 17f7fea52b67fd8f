"""Comparing a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("customer_extract", "product_events", "invoices", "tickets", "etl_run_log")


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value, digits=9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalize_rows(rows, digits=9):
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, folder: str, digits=9):
    cols, expected = duckdb_rows(sql, folder)
    assert spark_df.columns == list(cols), f"columns differ: {spark_df.columns} vs {cols}"
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalize_rows(actual, digits), normalize_rows(expected, digits)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
