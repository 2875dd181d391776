"""Running the SQL equivalents in DuckDB and comparing results with Spark's."""

import datetime as dt
import decimal
import math

import duckdb

from shelfwise.sources.raw import RAW_TABLES


def duckdb_over(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        return a == b
    return a == b


def compare(con, sql: str, df) -> str | None:
    """None when the Spark result equals the SQL result as a multiset, else a message."""
    rel = con.sql(sql)
    if rel.columns != df.columns:
        return f"columns differ: {rel.columns} vs {df.columns}"
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    if len(expected) != len(got):
        return f"{len(got)} rows, expected {len(expected)}"
    for e, g in zip(expected, got):
        if len(e) != len(g) or not all(_same(x, y) for x, y in zip(e, g)):
            return f"row differs: {g} vs expected {e}"
    return None
