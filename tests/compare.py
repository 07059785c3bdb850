"""Run reference SQL in DuckDB over the same Parquet tables and compare results."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("topic_records", "domain_countries", "agent_strings", "browser", "os", "landed_events")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def norm(value):
    """One comparable form for a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return int(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False):
    columns, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = spark_df.collect()
    if ordered:
        assert [tuple(norm(v) for v in r) for r in got] == [
            tuple(norm(v) for v in r) for r in expected
        ]
        return
    got_set, expected_set = multiset(got), multiset(expected)
    if got_set != expected_set:
        missing = list((expected_set - got_set).items())[:5]
        extra = list((got_set - expected_set).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
        )
