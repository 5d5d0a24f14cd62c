"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("messages", "stored_events", "window_snapshots", "checkpoint_offsets", "event_types")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_col(name: str, dtype: T.DataType):
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).alias(name)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).alias(name)
    if isinstance(dtype, T.BinaryType):
        return F.hex(c).alias(name)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.DateType):
        return F.transform(c, lambda x: F.unix_date(x)).alias(name)
    return c.alias(name)


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df.select(*[_spark_col(c, types[c]) for c in columns])
    return [tuple(r) for r in out.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    types = dict(zip(rel.columns, [str(t) for t in rel.types]))
    exprs = []
    for c in columns:
        t = types[c]
        q = f'"{c}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q})")
        elif t == "DATE":
            exprs.append(f"date_diff('day', DATE '1970-01-01', {q})")
        elif t == "BLOB":
            exprs.append(f"hex({q})")
        elif t == "DATE[]":
            exprs.append(f"list_transform({q}, lambda d: date_diff('day', DATE '1970-01-01', d))")
        else:
            exprs.append(q)
    return [tuple(r) for r in con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    # Floats are rounded for ordering only; values are compared with a relative tolerance.
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert _same(a, b), f"row differs:\n got {a}\nwant {b}"


def check(df: DataFrame, tables_dir: str, sql: str) -> None:
    columns = df.columns
    assert_same_rows(spark_rows(df, columns), duck_rows(duck(tables_dir), sql, columns))
