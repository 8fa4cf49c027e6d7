"""Result comparison between Spark DataFrames and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = ["call_records", "cdr_lines", "call_messages", "alert_messages", "alert_store",
          "window_alerts", "legacy_lines", "wide_records", "rule_specs"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got_cols, got, want_cols, want, float_cols=()):
    """Same column names and the same multiset of rows (floats approximately)."""
    assert list(got_cols) == list(want_cols), (got_cols, want_cols)
    fidx = {i for i, c in enumerate(got_cols) if c in float_cols}
    def sort_key(r):
        return _key(tuple(round(v, 4) if i in fidx and isinstance(v, float) else v
                          for i, v in enumerate(r)))

    def prep(rows):
        return sorted((tuple(_norm(v) for v in r) for r in rows), key=sort_key)
    g, w = prep(got), prep(want)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        for i, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"column {got_cols[i]}: {x!r} != {y!r}\n{a}\n{b}"


def compare_with_sql(df, tables_dir: str, sql: str, float_cols=()):
    gc, g = spark_rows(df)
    wc, w = duckdb_rows(tables_dir, sql)
    assert_same_rows(gc, g, wc, w, float_cols)
    return len(g)
