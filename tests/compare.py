"""Compare a Spark result with a DuckDB result of the reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import pandas as pd

from tallyspark.schema import TABLE_SCHEMAS


def duckdb_views(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = os.path.join(table_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols_value=False):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, json_cols_value) for x in v)
    if json_cols_value and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str], json_cols: set[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, c in json_cols) for c, v in zip(columns, rec)))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, json_cols: set[str] = frozenset(), ordered: bool = False):
    got = spark_df.toPandas()
    cols = list(expected.columns)
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"columns missing from result: {missing}"
    g, e = rows_of(got, cols, json_cols), rows_of(expected, cols, json_cols)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    for a, b in zip(g, e):
        assert _close(a, b), f"row differs:\n got      {a}\n expected {b}"


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(b)))
    return a == b
