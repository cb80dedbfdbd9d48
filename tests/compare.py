"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Empty when the DataFrame equals the SQL result as a multiset of rows."""
    names, expected = duckdb_rows(tables_dir, sql)
    problems = []
    if list(spark_df.columns) != names:
        problems.append(f"columns {spark_df.columns} != {names}")
    got = normalized(spark_df.collect())
    want = normalized(expected)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    gs, ws = set(got), set(want)
    for r in list(gs - ws)[:limit]:
        problems.append(f"extra {r}")
    for r in list(ws - gs)[:limit]:
        problems.append(f"missing {r}")
    if not problems and got != want:
        problems.append("multiplicities differ")
    return problems
