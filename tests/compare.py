"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["listings", "price_history", "quote_responses", "column_batches",
          "user_session_channel", "session_timestamp", "staged_csv_lines", "resent_csv_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 4))
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n",)
    return ("s", str(v))


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-4)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    if {a[0], b[0]} == {"f", "i"}:
        return math.isclose(float(a[1]), float(b[1]), rel_tol=1e-6, abs_tol=1e-4)
    return a == b


def _key(row):
    return tuple((x[0], str(x[1:])) if x[0] != "f" else ("f", "") for x in row)


def assert_same_rows(spark_df, con, sql: str, dates_as_timestamps: bool = False):
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    names = [d[0] for d in res.description]
    assert names == spark_df.columns, (names, spark_df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=lambda r: (_key(r), r))
    want.sort(key=lambda r: (_key(r), r))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
