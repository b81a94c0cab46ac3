"""Row-set comparison of Spark results with DuckDB results, independent of order."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import json

import duckdb

TABLES = ("sensor_messages", "reading_archive", "legacy_archive", "vehicle_positions", "poi_sites")


def duck(data_dir: str, time_zone: str = "America/Denver") -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables as views, in a non-UTC session zone on purpose."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, str) and v.startswith("{") and v.endswith("}"):
        try:
            return ("json", norm(json.loads(v)))
        except ValueError:
            return v
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], collections.Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, collections.Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def diff(expected: collections.Counter, got: collections.Counter, limit: int = 5) -> str:
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return f"missing {sum((expected - got).values())} e.g. {missing}; extra {sum((got - expected).values())} e.g. {extra}"
