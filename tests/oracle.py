"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "page_views", "meter_minutes", "service_requests", "films", "ratings", "messages", "questions",
    "awards", "filing_facts", "quakes", "flights", "collisions", "exchange_rates", "food_products",
    "recall_notices", "machine_cycles",
]


def data_root(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_matches(spark_df, sql: str, root: str, digits: int = 9, columns=None) -> int:
    """Assert equal multisets of rows (floats to ``digits`` significant digits). Returns the row count."""
    con = duck(root)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = rel.fetchall()
    cols = columns or spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in names], (cols, names)
    got = [tuple(_norm(x, digits) for x in r) for r in spark_rows(spark_df.select(*cols))]
    want = [tuple(_norm(x, digits) for x in r) for r in expected]
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
