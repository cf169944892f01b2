"""Comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["activity_log", "vehicle_registry", "vehicle_feed", "sensor_feed",
          "sensor_registry", "parking_space"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base_dir)
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


def assert_same(df, base_dir: str, sql: str):
    cols, expected = duck_rows(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
